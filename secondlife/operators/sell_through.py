"""How fast phones sell, with those still in stock counted as not sold yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secondlife.functions import dates
from secondlife.schemas import SOLD


def days_until_sale(units: DataFrame, transactions: DataFrame, as_of) -> DataFrame:
    """Per unit ``product_id, grade, days, is_sold``: days from acquisition to the first sale, or to ``as_of`` if unsold then.

    Left out: units acquired later, units sold before their acquisition, and units marked as sold without any sale line."""
    end = dates.as_date(as_of)
    first_sale = (transactions.filter("unit_id is not null").groupBy("unit_id")
                  .agg(F.min("transaction_date").alias("first_sale")))
    is_sold = F.coalesce(F.col("first_sale") <= end, F.lit(False))
    return (units.filter(F.col("acquisition_date") <= end).join(first_sale, "unit_id", "left")
            .filter(~(F.col("first_sale").isNull() & F.col("status").eqNullSafe(SOLD)))
            .select("product_id", "grade", is_sold.alias("is_sold"),
                    F.datediff(F.when(is_sold, F.col("first_sale")).otherwise(end), "acquisition_date").alias("days"))
            .filter("days >= 0"))


def sell_through_curves(durations: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate of the unsold share per product, grade and day with a sale.

    Units are counted by day first, so a window holds one row per day, however many units a group has."""
    daily = durations.groupBy("product_id", "grade", "days").agg(
        F.count(F.lit(1)).alias("_units"), F.sum(F.col("is_sold").cast("long")).alias("sold"))
    group = Window.partitionBy("product_id", "grade")
    left = group.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = group.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.withColumn("at_risk", F.sum("_units").over(left)).filter("sold > 0")
            .select("product_id", "grade", "days", "at_risk", "sold",
                    F.product(1 - F.col("sold") / F.col("at_risk")).over(so_far).alias("unsold_share")))
