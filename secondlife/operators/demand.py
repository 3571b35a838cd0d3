"""Daily demand series per phone model, with the lifecycle ceiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secondlife.functions import dates
from secondlife.schemas import PHONE


def daily_counts(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Sale lines per day of each distinct phone name, keyed by its lowest product id, from that product's release on."""
    phones = products.filter(F.col("product_type") == PHONE)
    series = (phones.groupBy("model_name")
              .agg(F.min_by(F.struct("product_id", "release_date", "successor_release_date"), "product_id").alias("s"))
              .select("model_name", "s.*")
              .filter(F.col("release_date").isNotNull()))
    member = phones.select(F.col("product_id").alias("member_id"), "model_name").join(series, "model_name")
    daily = (transactions.groupBy(F.col("product_id").alias("member_id"), F.col("transaction_date").alias("ds"))
             .agg(F.count(F.lit(1)).alias("n")))
    return (daily.join(member, "member_id").filter(F.col("ds") >= F.col("release_date"))
            .groupBy("product_id", "ds", "release_date", "successor_release_date")
            .agg(F.sum("n").alias("y")))


def daily_sales(transactions: DataFrame, products: DataFrame, min_lines: int = 20,
                cap_multiplier: float = 1.5) -> DataFrame:
    """One series per distinct phone name (keyed by its lowest product id), counting sale
    lines of every product of that name from the release on; series with fewer than
    ``min_lines`` lines or no release date are skipped."""
    per_series = daily_counts(transactions, products)
    w = Window.partitionBy("product_id")
    with_totals = per_series.select("*", F.sum("y").over(w).alias("_total"), F.max("y").over(w).alias("_max"))
    kept = with_totals.filter(F.col("_total") >= min_lines)
    return kept.select("product_id", "ds", F.col("y").cast("bigint").alias("y"),
                       dates.lifecycle_cap(F.col("ds"), F.col("release_date"), F.col("successor_release_date"),
                                           F.lit(cap_multiplier) * F.col("_max")).alias("cap"),
                       F.lit(0.0).alias("floor"))


def forecast_total(forecast: DataFrame) -> DataFrame:
    """Sum of daily predictions per series, clipped at zero after summing, half-even."""
    return (forecast.groupBy("product_id").agg(F.sum("prediction").alias("s"))
            .select("product_id", F.bround(F.greatest(F.lit(0.0), F.col("s")), 0).cast("bigint").alias("total_forecast")))


def forecast_errors(daily: DataFrame) -> DataFrame:
    """Per series, how far its daily predictions were off: ``daily`` has a row for every day, with ``actual`` 0 where nothing was sold."""
    inside = F.col("actual").between(F.col("lower_bound"), F.col("upper_bound"))
    return daily.groupBy("product_id").agg(
        F.sum("actual").alias("actual_units"), F.greatest(F.lit(0.0), F.sum("prediction")).alias("forecast_units"),
        F.avg(F.abs(F.col("prediction") - F.col("actual"))).alias("mae"), F.avg(inside.cast("int")).alias("covered_share"))
