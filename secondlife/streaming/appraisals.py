"""Trade-in appraisal requests answered as they stream in, with models loaded once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from secondlife import DEFAULT_AS_OF, schemas
from secondlife.models.training import TrainedModels
from secondlife.plans.models import appraisal_lookups, appraise
from secondlife.sources.tables import ResaleTables
from secondlife.streaming.common import all_epochs, file_stream, run_until_caught_up, write_epoch

ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("error", T.StringType()),
    T.StructField("buy_low", schemas.MONEY), T.StructField("buy_median", schemas.MONEY),
    T.StructField("buy_high", schemas.MONEY), T.StructField("predicted_days", T.IntegerType()),
    T.StructField("velocity_label", T.StringType()), T.StructField("recent_sales_90d", T.LongType()),
    T.StructField("sell_low", schemas.MONEY), T.StructField("sell_median", schemas.MONEY),
    T.StructField("sell_high", schemas.MONEY), T.StructField("target_low", T.DecimalType(13, 2)),
    T.StructField("target_median", T.DecimalType(13, 2)), T.StructField("target_high", T.DecimalType(13, 2)),
    T.StructField("market_alert", T.BooleanType())])


def run_appraisal_stream(spark: SparkSession, source_dir: str, tables_dir: str, models_path: str, state_dir: str,
                         as_of=DEFAULT_AS_OF, files_per_batch: int | None = None) -> None:
    t = ResaleTables(spark, tables_dir)
    models = TrainedModels.load(spark, models_path)
    lookups = appraisal_lookups(t, as_of, f"{state_dir}/lookups")
    # Repeats are dropped by the stream's state store, wherever they arrive.
    requests = file_stream(spark, source_dir, schemas.APPRAISAL_REQUESTS, files_per_batch).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_epoch(appraise(batch, t, models, as_of, lookups), state_dir, "answers", batch_id)

    run_until_caught_up(requests, handle, f"{state_dir}/checkpoint")


STREAM_COLUMNS = ["request_id", "error", "buy_median", "predicted_days", "velocity_label", "recent_sales_90d",
                  "sell_median", "market_alert"]


def appraisal_stream_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return all_epochs(spark, state_dir, "answers", ANSWER_SCHEMA).select(*STREAM_COLUMNS)
