"""Intake requests and carts applied as they stream in.

Repeats are dropped by the stream itself (``dropDuplicates`` on the request key keeps
the seen keys in the checkpointed state store), so identical repeats count once
wherever they arrive.  Each micro-batch numbers its accepted requests after the
high-water mark left by the batches before it (a one-row table per batch), and writes
its report and new rows to its epoch folder.  The current tables are the starting
tables plus all epochs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secondlife import DEFAULT_AS_OF, schemas
from secondlife.operators import ledger
from secondlife.sources.sinks import write_tables
from secondlife.sources.tables import ResaleTables
from secondlife.streaming.common import (all_epochs, file_stream, high_water_mark_before, run_until_caught_up,
                                         write_epoch, write_high_water_mark)

INTAKE_REPORT = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("unit_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("error", T.StringType())])

CART_REPORT = T.StructType([
    T.StructField("cart_id", T.LongType()), T.StructField("transaction_id", T.LongType()),
    T.StructField("lines_written", T.IntegerType()), T.StructField("error", T.StringType()),
    T.StructField("store_id", T.LongType()), T.StructField("phone", schemas.CART_PHONE),
    T.StructField("accessories", T.ArrayType(schemas.CART_ACCESSORY))])

LINE_SCHEMA = T.StructType([f for f in schemas.TRANSACTIONS.fields])
SOLD_SCHEMA = T.StructType([T.StructField("unit_id", T.LongType())])
TAKEN_SCHEMA = T.StructType([T.StructField("store_id", T.LongType()), T.StructField("product_id", T.LongType()),
                             T.StructField("quantity", T.LongType())])


def run_intake_stream(spark: SparkSession, source_dir: str, tables_dir: str, state_dir: str,
                      as_of=DEFAULT_AS_OF, files_per_batch: int | None = None) -> None:
    t = ResaleTables(spark, tables_dir)
    base_max = t.units.agg(F.coalesce(F.max("unit_id"), F.lit(0))).first()[0]
    requests = file_stream(spark, source_dir, schemas.INTAKE_REQUESTS, files_per_batch).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = high_water_mark_before(spark, state_dir, batch_id, base_max)
        report = ledger.intake_report(batch, t.products, t.units, start_id=start).select(*INTAKE_REPORT.fieldNames())
        write_epoch(report, state_dir, "reports", batch_id)
        written = spark.read.parquet(f"{state_dir}/reports/batch_id={batch_id}")
        write_epoch(ledger.intake_new_units(written, batch, t.products, as_of), state_dir, "units", batch_id)
        write_high_water_mark(spark, state_dir, batch_id, written.agg(F.max("unit_id")).crossJoin(start)
                              .select(F.greatest(F.coalesce(F.col("max(unit_id)"), F.col("_max")), F.col("_max"))))

    run_until_caught_up(requests, handle, f"{state_dir}/checkpoint")


def intake_stream_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return all_epochs(spark, state_dir, "reports", INTAKE_REPORT).drop("batch_id")


def added_units(spark: SparkSession, state_dir: str) -> DataFrame:
    return all_epochs(spark, state_dir, "units", schemas.INVENTORY_UNITS).drop("batch_id")


def run_checkout_stream(spark: SparkSession, source_dir: str, tables_dir: str, state_dir: str,
                        as_of=DEFAULT_AS_OF, files_per_batch: int | None = None) -> None:
    t = ResaleTables(spark, tables_dir)
    base_max = t.transactions.agg(F.coalesce(F.max("transaction_id"), F.lit(0))).first()[0]
    carts = file_stream(spark, source_dir, schemas.CARTS, files_per_batch).dropDuplicates(["cart_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = high_water_mark_before(spark, state_dir, batch_id, base_max)
        report = ledger.cart_report(batch, t.units, t.transactions, start_id=start)
        write_epoch(report.select(*CART_REPORT.fieldNames(), "phone_product_id"), state_dir, "reports", batch_id)
        written = spark.read.parquet(f"{state_dir}/reports/batch_id={batch_id}")
        lines = ledger.cart_lines(written, as_of).drop("line_no").select(*LINE_SCHEMA.fieldNames())
        write_epoch(lines, state_dir, "lines", batch_id)
        write_epoch(ledger.sold_unit_ids(written), state_dir, "sold", batch_id)
        write_epoch(ledger.stock_taken(written), state_dir, "taken", batch_id)
        write_high_water_mark(spark, state_dir, batch_id, written.agg(F.max("transaction_id")).crossJoin(start)
                              .select(F.greatest(F.coalesce(F.col("max(transaction_id)"), F.col("_max")),
                                                 F.col("_max"))))

    run_until_caught_up(carts, handle, f"{state_dir}/checkpoint")
    write_tables(checkout_stream_tables(spark, tables_dir, state_dir), f"{state_dir}/current")


def checkout_stream_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return all_epochs(spark, state_dir, "reports", CART_REPORT).select("cart_id", "transaction_id", "lines_written",
                                                                      "error")


def checkout_stream_tables(spark: SparkSession, tables_dir: str, state_dir: str) -> dict[str, DataFrame]:
    """Current sale lines, unit statuses and stock: the start plus every epoch's changes."""
    t = ResaleTables(spark, tables_dir)
    sold = all_epochs(spark, state_dir, "sold", SOLD_SCHEMA).drop("batch_id")
    taken = all_epochs(spark, state_dir, "taken", TAKEN_SCHEMA).drop("batch_id")
    lines = all_epochs(spark, state_dir, "lines", LINE_SCHEMA).drop("batch_id")
    return {"transactions": t.transactions.unionByName(lines),
            "inventory_units": ledger.with_units_sold(t.units, sold),
            "accessory_inventory": ledger.without_stock_taken(t.stock, taken)}
