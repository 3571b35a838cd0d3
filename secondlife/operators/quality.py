"""Record-quality counts over sale lines and units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondlife.schemas import SOLD

ANOMALY_KINDS = ("repeated line", "unknown unit", "unit sold twice", "sold before acquisition",
                 "status mismatch", "missing price")


def sale_line_anomalies(transactions: DataFrame, units: DataFrame) -> DataFrame:
    """One row per anomaly kind, always all six, from two passes over the lines and one over the units.

    Lines and unit records are first counted per unit and day, so a unit's list holds at most
    one entry per day however often its rows repeat.  Rows are dealt out before they are counted:
    hardly any repeat, so counting them where they are read would hold a whole file split in memory."""
    n, total = F.count(F.lit(1)), lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    rows = (transactions.repartition(*transactions.columns).groupBy(*transactions.columns).agg(n.alias("_n"))
            .agg(total(F.col("_n") - 1).alias("repeated"),
                 total(F.when(F.col("final_sale_price").isNull(), F.col("_n"))).alias("missing_price")))
    sales = (transactions.filter(F.col("unit_id").isNotNull()).select("unit_id", "transaction_date", "transaction_id")
             .repartition("unit_id", "transaction_date").groupBy("unit_id", "transaction_date")
             .agg(n.alias("n"), F.min("transaction_id").alias("first"), F.max("transaction_id").alias("last"))
             .groupBy("unit_id").agg(F.sum("n").alias("lines"), (F.min("first") < F.max("last")).alias("twice"),
                                     F.collect_list(F.struct("transaction_date", "n")).alias("days")))
    records = (units.select("unit_id", "acquisition_date", "status").repartition("unit_id", "acquisition_date")
               .groupBy("unit_id", "acquisition_date", "status").agg(n.alias("n"))
               .groupBy("unit_id").agg(F.collect_list(F.struct("acquisition_date", "status", "n")).alias("records")))
    zero = F.lit(0).cast("bigint")

    def early(record):
        """Lines dated before this record of the unit was acquired."""
        return F.aggregate("days", zero, lambda sum_, day: sum_ + F.when(
            day["transaction_date"] < record["acquisition_date"], day["n"] * record["n"]).otherwise(zero))

    sold = F.col("lines").isNotNull()
    per_unit = sales.join(records, "unit_id", "full").select(
        F.when(F.col("records").isNull(), F.col("lines")).alias("unknown"), "twice",
        F.when(sold, F.aggregate("records", zero, lambda sum_, r: sum_ + early(r))).alias("early"),
        F.aggregate("records", zero, lambda sum_, r: sum_ + F.when(
            (r["status"] == SOLD) != sold, r["n"]).otherwise(zero)).alias("mismatched"))
    counts = per_unit.agg(total("unknown").alias("unknown"), F.count(F.when(F.col("twice"), 1)).alias("twice"),
                          total("early").alias("early"), total("mismatched").alias("mismatched"))
    found = ("repeated", "unknown", "twice", "early", "mismatched", "missing_price")
    return rows.crossJoin(F.broadcast(counts)).select(F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(c).alias("count")) for kind, c in zip(ANOMALY_KINDS, found)])))
