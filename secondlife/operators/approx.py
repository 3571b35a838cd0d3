"""Approximate aggregates: sketches that merge map-side instead of shuffling raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative-rank accuracy of percentile_approx: rank error <= n / accuracy, i.e. 0.1% of
# the group, well inside a 1% allowance, with a sketch small enough for many groups.
PERCENTILE_ACCURACY = 1_000


def approx_quantiles(rows: DataFrame, by: list[str], value: str, qs=(0.2, 0.5, 0.8),
                     names=("p20", "p50", "p80")) -> DataFrame:
    """Per group: exact count of non-NULL values and approximate quantiles (each a value
    of the group, rank error within n / PERCENTILE_ACCURACY)."""
    v = F.col(value)
    pct = F.percentile_approx(v, list(qs), PERCENTILE_ACCURACY)
    agg = (rows.filter(v.isNotNull()).groupBy(*by)
           .agg(F.count(v).alias("n"), pct.alias("_q")))
    dtype = dict(rows.dtypes)[value]
    return agg.select(*by, "n", *[F.col("_q")[i].cast(dtype).alias(nm) for i, nm in enumerate(names)])


def approx_distinct_per_group(rows: DataFrame, by: list, value: str, rsd: float = 0.01,
                              exact_below: int = 100) -> DataFrame:
    """HyperLogLog++ distinct counts per group; groups whose estimate is small enough to
    be unreliable are counted exactly (only their rows are shuffled again)."""
    est = rows.groupBy(*by).agg(F.approx_count_distinct(value, rsd).alias("approx"))
    keys = [c if isinstance(c, str) else c for c in by]
    small = est.filter(F.col("approx") < exact_below * 2).select(*[F.col(k) for k in est.columns if k != "approx"])
    key_names = [k for k in est.columns if k != "approx"]
    exact = (rows.join(small, key_names, "left_semi").groupBy(*key_names)
             .agg(F.countDistinct(value).alias("exact")))
    return (est.join(exact, key_names, "left")
            .select(*key_names, F.coalesce("exact", "approx").cast("bigint").alias("baskets")))
