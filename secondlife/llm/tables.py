"""Intermediate tables and joins whose small side is checked before it is broadcast."""

from __future__ import annotations

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife.session import work_dir

#: Rows of one or two numbers that may be broadcast: some hundred megabytes at most.
BROADCAST_ROWS = 2_000_000


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared work folder and read again: later jobs don't depend on executors that made them."""
    path = f"{work_dir(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, marked for broadcast if a count shows that they are few; else Spark shuffles both sides."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


#: Most texts that a Python worker holds at a time.
BATCH_TEXTS = 1000


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, once the session sends Python workers few enough long texts at a time to bound their memory."""
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_TEXTS:
        conf.set(name, str(BATCH_TEXTS))
    return docs


class _ByValue:
    """Is pickled together with its class, and unpickled as the value itself."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_by_value(spark: SparkSession, value) -> Broadcast:
    """Broadcasts an object of this package to workers that may not have the package."""
    return spark.sparkContext.broadcast(_ByValue(value))
