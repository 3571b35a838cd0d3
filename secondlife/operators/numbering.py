"""Global ordinal numbering without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.  Instead
rows are placed in ordered buckets (a prefix of the sort key, e.g. the sale date),
numbered within their bucket in parallel, and shifted by the running count of the
buckets before them.  Only the bucket-count table, one row per bucket, is ordered
globally, so the work per task is bounded by the largest bucket, not the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order_by: list[Column], buckets: list[Column],
                name: str = "position", start: int = 1, total: str | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_by``.

    ``buckets`` must be a prefix of the ordering (the ordering within equal bucket
    values is ``order_by``); ties in ``order_by`` are numbered in an arbitrary order.
    ``total`` names a further column for the number of all rows.
    """
    bucket_names = [f"_b{i}" for i in range(len(buckets))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(buckets, bucket_names)])
    counts = tagged.groupBy(*bucket_names).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *bucket_names,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(*bucket_names)
                             .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"),
        *([F.sum("_n").over(Window.partitionBy()).alias(total)] if total else []))
    within = Window.partitionBy(*bucket_names).orderBy(*order_by)
    numbered = (tagged.join(offsets, on=bucket_names, how="inner")
                .withColumn(name, (F.row_number().over(within) + F.col("_offset") + (start - 1)).cast("bigint")))
    return numbered.drop("_offset", *bucket_names)


def id_block(id_col: Column, block: int = 1 << 24) -> Column:
    """A bucket for ordering by an integer id: ids in blocks of ``block``.

    Coarse enough that the bucket-offset table stays small (600 blocks per day even
    for 10^10 ids), fine enough that one day's rows spread over several tasks."""
    return F.floor(id_col / F.lit(block))
