"""Trailing 90-day sales history per product and grade.

For each sale of a (product, grade) group: how many sales of the group fall in the
trailing window ending at that sale (same-day sales up to and including itself) and
their mean days in stock; the same shifted back one sale; the latest snapshot; and
the as-of value attached to units.

A window over the raw sales of a group would put a hot product's sales into one
task.  Here sales are first reduced to one row per group and day; all range frames
run over that daily table (bounded by the number of days), and the per-sale values
are the daily value plus a running count within the day (partitioned by day too).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["product_id", "grade"]


def _day_window(daily: DataFrame, days: int) -> DataFrame:
    """Range frames over one row per (group, day) with its count c, day-sum s and
    non-NULL count nn: the window before the day, through the day, and earlier rows."""
    w = Window.partitionBy(*GROUP).orderBy(F.unix_date("transaction_date"))
    before = w.rangeBetween(-(days - 1), -1)
    through = w.rangeBetween(-(days - 1), 0)
    earlier_rows = w.rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        *GROUP, "transaction_date", "c", "s", "nn",
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias("pc"),
        F.coalesce(F.sum("s").over(before), F.lit(0)).alias("ps"),
        F.coalesce(F.sum("nn").over(before), F.lit(0)).alias("pn"),
        F.sum("c").over(through).alias("ec"),
        F.sum("s").over(through).alias("es"),
        F.sum("nn").over(through).alias("en"),
        F.coalesce(F.sum("c").over(earlier_rows), F.lit(0)).alias("offset"))


def _daily(sold: DataFrame, days: int) -> DataFrame:
    daily = (sold.groupBy(*GROUP, "transaction_date")
             .agg(F.count(F.lit(1)).alias("c"),
                  F.sum("days_in_stock").alias("s"),
                  F.count("days_in_stock").alias("nn")))
    return _day_window(daily, days)


def _avg(s, n):
    return F.when(n > 0, s.cast("double") / n.cast("double"))


def _per_sale(sold: DataFrame, days: int) -> DataFrame:
    # One shuffle by (group, day) gives both the running values within the day and the
    # day totals; the daily table is that result's first row per day, so the sold rows
    # are computed once and the second use reads the same shuffle output.
    w_day = Window.partitionBy(*GROUP, "transaction_date").orderBy("unit_id", "transaction_id")
    run = w_day.rowsBetween(Window.unboundedPreceding, 0)
    whole = w_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = sold.select(*GROUP, "unit_id", "transaction_id", "transaction_date", "days_in_stock",
                       F.row_number().over(w_day).alias("r"),
                       F.sum("days_in_stock").over(run).alias("rs"),
                       F.count("days_in_stock").over(run).alias("rn"),
                       F.count(F.lit(1)).over(whole).alias("c"),
                       F.sum("days_in_stock").over(whole).alias("s"),
                       F.count("days_in_stock").over(whole).alias("nn"))
    daily = _day_window(rows.filter(F.col("r") == 1).select(*GROUP, "transaction_date", "c", "s", "nn"), days)
    lag_w = Window.partitionBy(*GROUP).orderBy("transaction_date")
    daily = daily.select(*GROUP, "transaction_date", "pc", "ps", "pn", "offset",
                         F.lag("ec").over(lag_w).alias("lec"), F.lag("es").over(lag_w).alias("les"),
                         F.lag("en").over(lag_w).alias("len"))
    joined = rows.drop("c", "s", "nn").join(daily, GROUP + ["transaction_date"])
    prev_run_s = F.col("rs") - F.coalesce(F.col("days_in_stock"), F.lit(0))
    prev_run_n = F.col("rn") - F.when(F.col("days_in_stock").isNotNull(), 1).otherwise(0)
    first_of_day = F.col("r") == 1
    return joined.select(
        *GROUP, (F.col("offset") + F.col("r")).cast("bigint").alias("seq"),
        "unit_id", "transaction_id", "transaction_date", "days_in_stock",
        (F.col("pc") + F.col("r")).cast("bigint").alias("sales_last_90d"),
        _avg(F.col("ps") + F.coalesce(F.col("rs"), F.lit(0)), F.col("pn") + F.col("rn")).alias("avg_days_last_90d"),
        F.when(first_of_day, F.col("lec")).otherwise(F.col("pc") + F.col("r") - 1).cast("bigint")
        .alias("grade_specific_sales_last_90d"),
        F.when(first_of_day, _avg(F.col("les"), F.col("len")))
        .otherwise(_avg(F.col("ps") + F.coalesce(prev_run_s, F.lit(0)), F.col("pn") + prev_run_n))
        .alias("grade_specific_avg_days_last_90d"))


ROW_COLUMNS = ["product_id", "grade", "seq", "unit_id", "transaction_id", "transaction_date", "days_in_stock"]


def rolling_grade_history(sold: DataFrame, days: int = 90) -> DataFrame:
    return _per_sale(sold, days).select(*ROW_COLUMNS, "sales_last_90d", "avg_days_last_90d")


def lag_grade_history(sold: DataFrame, days: int = 90) -> DataFrame:
    return _per_sale(sold, days).select(*ROW_COLUMNS, "grade_specific_sales_last_90d",
                                        "grade_specific_avg_days_last_90d")


def latest_grade_history(sold: DataFrame, days: int = 90) -> DataFrame:
    """The lagged values of each group's last sale (partial aggregation, skew-safe)."""
    lagged = lag_grade_history(sold, days)
    last = lagged.groupBy(*GROUP).agg(F.max_by(F.struct("grade_specific_sales_last_90d",
                                                        "grade_specific_avg_days_last_90d"), "seq").alias("v"))
    return last.select(*GROUP, "v.grade_specific_sales_last_90d", "v.grade_specific_avg_days_last_90d")


def attach_grade_history(rows: DataFrame, sold: DataFrame, mode: str = "as_of", days: int = 90,
                         date_col: str = "acquisition_date", key: str = "unit_id") -> DataFrame:
    """The two grade-history features for each row, 0 where missing.

    ``latest``: the group's latest snapshot (later sales leak into earlier rows).
    ``as_of``: the window at the group's last sale strictly before the row's date.
    The as-of lookup runs on distinct (group, date) probes, never on raw units."""
    if mode == "latest":
        snap = latest_grade_history(sold, days)
        out = rows.select(key, *GROUP).join(snap, GROUP, "left")
    elif mode == "as_of":
        daily = _daily(sold, days).select(*GROUP, F.col("transaction_date").alias("d"),
                                          F.col("ec").alias("v_c"), _avg(F.col("es"), F.col("en")).alias("v_a"),
                                          F.lit(1).alias("kind"))
        probes = (rows.select(*GROUP, F.col(date_col).alias("d")).distinct()
                  .select(*GROUP, "d", F.lit(None).cast("bigint").alias("v_c"),
                          F.lit(None).cast("double").alias("v_a"), F.lit(0).alias("kind")))
        # Probes sort before sale days of the same date, so only earlier days count.
        w = (Window.partitionBy(*GROUP).orderBy(F.unix_date("d"), "kind")
             .rowsBetween(Window.unboundedPreceding, -1))
        last_c = F.last(F.when(F.col("kind") == 1, F.struct("v_c", "v_a")), ignorenulls=True).over(w)
        asof = (daily.unionByName(probes).select(*GROUP, "d", "kind", last_c.alias("v"))
                .filter(F.col("kind") == 0)
                .select(*GROUP, F.col("d").alias(date_col),
                        F.col("v.v_c").alias("grade_specific_sales_last_90d"),
                        F.col("v.v_a").alias("grade_specific_avg_days_last_90d")))
        out = rows.select(key, *GROUP, date_col).join(asof, GROUP + [date_col], "left")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return out.select(key,
                      F.coalesce("grade_specific_sales_last_90d", F.lit(0)).cast("bigint")
                      .alias("grade_specific_sales_last_90d"),
                      F.coalesce("grade_specific_avg_days_last_90d", F.lit(0.0)).cast("double")
                      .alias("grade_specific_avg_days_last_90d"))
