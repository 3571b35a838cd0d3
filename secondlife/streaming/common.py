"""Shared plumbing: file sources, epoch-folder sinks and run-to-completion triggers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from secondlife.sources import fs


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Files of a folder as a stream; a batch takes all new ones unless ``files_per_batch`` limits it."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def with_batch_id(schema: StructType) -> StructType:
    """The schema plus the epoch folder's ``batch_id`` partition column (a new object)."""
    return StructType(list(schema.fields) + [StructField("batch_id", LongType())])


def epoch_path(state_dir: str, part: str, batch_id: int) -> str:
    return f"{state_dir}/{part}/batch_id={batch_id}"


def write_epoch(df: DataFrame, state_dir: str, part: str, batch_id: int) -> None:
    """Write one micro-batch's output; a replay of the same batch overwrites it."""
    df.write.mode("overwrite").parquet(epoch_path(state_dir, part, batch_id))


def all_epochs(spark: SparkSession, state_dir: str, part: str, schema: StructType) -> DataFrame:
    path = f"{state_dir}/{part}"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(with_batch_id(schema)).parquet(path)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything available now, resuming from the checkpoint, then stop.

    A batch is kept while ``handler`` works on it, so its source and state are read once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


HWM_SCHEMA = StructType([StructField("hwm", LongType())])


def write_high_water_mark(spark: SparkSession, state_dir: str, batch_id: int, value: DataFrame) -> None:
    """Record the largest id handed out up to this batch (a one-row table)."""
    write_epoch(value.select(F.col(value.columns[0]).cast("long").alias("hwm")), state_dir, "hwm", batch_id)


def high_water_mark_before(spark: SparkSession, state_dir: str, batch_id: int, start: int) -> DataFrame:
    """One-row table (``_max``): the largest id handed out before ``batch_id``, or ``start``.

    Every batch leaves a mark that covers the ones before it, so only the last is read."""
    last = epoch_path(state_dir, "hwm", batch_id - 1)
    marks = spark.read.schema(HWM_SCHEMA).parquet(last) if batch_id else spark.createDataFrame([], HWM_SCHEMA)
    return marks.agg(F.greatest(F.coalesce(F.max("hwm"), F.lit(start)), F.lit(start)).cast("bigint").alias("_max"))
