"""Per-product daily sale counts and revenue, kept current as sale lines stream in.

A streaming aggregation without a watermark: state is one row per (product, day),
bounded by products x days, so late lines for any past day are never dropped and
simply update their day.  Each micro-batch's updated groups are written to an epoch
folder; the current table is the latest version of every group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secondlife import schemas
from secondlife.streaming.common import all_epochs, file_stream, run_until_caught_up, write_epoch

UPDATE_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("transaction_date", T.DateType()),
    T.StructField("lines", T.LongType()), T.StructField("revenue", T.DecimalType(22, 2))])


def run_daily_sales_stream(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int | None = None) -> None:
    lines = file_stream(spark, source_dir, schemas.TRANSACTIONS, files_per_batch)
    agg = (lines.groupBy("product_id", "transaction_date")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("final_sale_price").alias("revenue")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_epoch(batch.select(*UPDATE_SCHEMA.fieldNames()), state_dir, "updates", batch_id)

    run_until_caught_up(agg, handle, f"{state_dir}/checkpoint", output_mode="update")


def current_daily_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest value of every (product, day) across the written updates."""
    updates = all_epochs(spark, state_dir, "updates", UPDATE_SCHEMA)
    latest = updates.groupBy("product_id", "transaction_date").agg(
        F.max_by(F.struct("lines", "revenue"), "batch_id").alias("v"))
    return latest.select("product_id", "transaction_date", "v.lines", "v.revenue")
