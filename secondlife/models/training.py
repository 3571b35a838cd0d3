"""Training sets and the three trained models behind appraisal, pricing and velocity."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife.functions.policy import book_value
from secondlife.models import features as mf
from secondlife.models.quantile import QuantileModel, fit_quantile_model
from secondlife.models.velocity import VelocityModel, fit_velocity_model, velocity_rows
from secondlife.operators import features as fo
from secondlife.session import work_dir
from secondlife.sources.sinks import materialize
from secondlife.sources.tables import ResaleTables

SELL_EXTRA = ["num_market_demand_7d"]


def buy_rows(t: ResaleTables) -> DataFrame:
    """Every unit with a known product and a cost, split 80/20 by hashed id (seed 42), as a table written once."""
    if "priced_units" not in t.derived:
        units = t.units.filter(F.col("acquisition_price").isNotNull())
        feats = mf.with_model_features(units, t.products, "acquisition_date")
        t.derived["priced_units"] = materialize(fo.random_split(feats, "unit_id", 0.2, 42), work_dir(t.spark, "priced-units"),
                                                "priced_units")
    return t.derived["priced_units"]


def labelled_sales(t: ResaleTables) -> DataFrame:
    """Sold units in time order with their position and chronological split, as a table written once."""
    if "labelled_sales" not in t.derived:
        folder = work_dir(t.spark, "labelled-sales")
        sold = materialize(fo.sold_units(t.units, t.transactions, t.products), folder, "sold_units")
        t.derived["labelled_sales"] = materialize(fo.chronological_split(sold, 0.8), folder, "labelled_sales")
    return t.derived["labelled_sales"]


def with_price_scale(rows: DataFrame, as_of: str) -> DataFrame:
    """Adds what selling prices are learnt as a share of: the book value on the day, else the list price, else 1."""
    value = book_value(F.col("original_msrp"), F.col("release_date"), F.col("successor_release_date"), F.col("grade"),
                       F.col(as_of)).cast("double")
    msrp = F.col("original_msrp").cast("double")
    return rows.withColumn("price_scale", F.when(value > 0, value).when(msrp > 0, msrp).otherwise(1.0))


def fit_sell_model(t: ResaleTables, train: DataFrame) -> QuantileModel:
    """Selling-price quantiles, as shares of what such phones usually fetch."""
    return fit_quantile_model(sell_rows(t, train), "final_sale_price", "position", SELL_EXTRA, scale="price_scale")


def sell_rows(t: ResaleTables, labelled: DataFrame) -> DataFrame:
    feats = with_price_scale(mf.with_model_features(labelled, t.products, "transaction_date"), "transaction_date")
    demand = fo.market_demand(labelled.select("product_id", F.col("transaction_date").alias("probe_date")),
                              t.transactions)
    return (feats.join(demand.withColumnRenamed("probe_date", "transaction_date"), ["product_id", "transaction_date"],
                       "left")
            .withColumn("num_market_demand_7d", F.coalesce(F.col("market_demand_7d").cast("double"), F.lit(0.0))))


def velocity_training_rows(t: ResaleTables, rows: DataFrame, history: DataFrame) -> DataFrame:
    """Velocity inputs of labelled rows; the grade history comes from all sales but only
    those strictly before each row's acquisition date are used."""
    return velocity_rows(rows, t.products, history.select(*fo.SOLD_UNIT_COLUMNS), key="position")


@dataclass
class TrainedModels:
    buy: QuantileModel
    sell: QuantileModel
    velocity: VelocityModel
    velocity_median: float | None = None

    def save(self, path: str) -> None:
        self.buy.save(f"{path}/buy_price")
        self.sell.save(f"{path}/sell_price")
        self.velocity.save(f"{path}/velocity")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedModels":
        return cls(QuantileModel.load(spark, f"{path}/buy_price"), QuantileModel.load(spark, f"{path}/sell_price"),
                   VelocityModel.load(spark, f"{path}/velocity"))


def train_models(t: ResaleTables, algorithm: str = "gbt") -> TrainedModels:
    """Fits the three models side by side: each is a chain of short jobs that leaves most of a cluster idle."""
    def fit_buy():
        return fit_quantile_model(buy_rows(t).filter(F.col("split") == "train"), "acquisition_price", "unit_id")

    def fit_velocity():
        return fit_velocity_model(velocity_training_rows(t, train, labelled), algorithm)

    with ThreadPoolExecutor(3) as pool:
        buy = pool.submit(inheritable_thread_target(t.spark)(fit_buy))
        labelled = labelled_sales(t)
        train = labelled.filter(F.col("split") == "train")
        velocity = pool.submit(inheritable_thread_target(t.spark)(fit_velocity))
        sell = pool.submit(inheritable_thread_target(t.spark)(lambda: fit_sell_model(t, train)))
        return TrainedModels(buy.result(), sell.result(), velocity.result())
