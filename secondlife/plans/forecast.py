"""Demand forecasting jobs: fit and store parameters, then forecast from the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife import DEFAULT_AS_OF
from secondlife.functions import dates
from secondlife.models import demand_levels as levels
from secondlife.models import forecast
from secondlife.operators.demand import daily_counts, daily_sales, forecast_errors, forecast_total as total
from secondlife.session import work_dir
from secondlife.sources.sinks import materialize, write_table
from secondlife.sources.tables import ResaleTables


def fit_demand(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit every phone series of the daily sales in one job and store the parameters."""
    t = ResaleTables(spark, tables_dir)
    params = forecast.fit_demand(daily_sales(t.transactions, t.products), t.products)
    path = write_table(params, out_dir or work_dir(spark, "forecast"), "demand_params")
    return spark.read.parquet(path)


def forecast_from_params(spark: SparkSession, params_path: str, periods: int = 90) -> DataFrame:
    """Forecast from a stored parameter table (a separate run from the fit)."""
    return forecast.forecast_demand(spark.read.parquet(params_path), periods)


def demand_forecast(spark: SparkSession, tables_dir: str, periods: int = 90) -> DataFrame:
    """Fit and store parameters, then forecast the days after each series' last sale."""
    out = work_dir(spark, "forecast")
    fit_demand(spark, tables_dir, out)
    return forecast_from_params(spark, f"{out}/demand_params.parquet", periods)


def forecast_total(spark: SparkSession, tables_dir: str, periods: int = 90) -> DataFrame:
    """Total forecast units per series over the horizon, clipped at zero after summing."""
    return total(demand_forecast(spark, tables_dir, periods))


def backtest_demand_forecast(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, periods: int = 90,
                             out_dir: str | None = None) -> DataFrame:
    """Forecast the last ``periods`` days from the sales before them, and report per series how far off that was.

    Writes every day's count, prediction and bounds; a day without sales counts as 0."""
    t = ResaleTables(spark, tables_dir)
    out, end = out_dir or work_dir(spark, "forecast-backtest"), dates.as_date(as_of)
    cutoff = F.date_sub(end, periods)
    known = t.transactions.filter(F.col("transaction_date") <= cutoff)
    params = materialize(forecast.fit_demand(daily_sales(known, t.products), t.products), out, "demand_params")
    later = t.transactions.filter((F.col("transaction_date") > cutoff) & (F.col("transaction_date") <= end))
    counts = daily_counts(later, t.products).select("product_id", F.col("ds").alias("date"), F.col("y").alias("actual"))
    daily = (forecast.forecast_dates(params, F.date_add(cutoff, 1), end).join(counts, ["product_id", "date"], "left")
             .withColumn("actual", F.coalesce("actual", F.lit(0))))
    return forecast_errors(materialize(daily, out, "daily_forecasts"))


def demand_levels(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """When demand for each phone model shifted, and its daily pace in between; days without sales count as 0."""
    t = ResaleTables(spark, tables_dir)
    known = t.transactions.filter(F.col("transaction_date") <= dates.as_date(as_of))
    return levels.demand_levels(daily_sales(known, t.products), as_of)
