"""Days-in-stock regression: boosted trees (default) or a random forest.

Features are those of the unit at its acquisition date, its cost, two ratios, and the
leak-free grade history (the product-and-grade window as of the last sale strictly
before acquisition), so a prediction never depends on later sales.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife.functions.labels import safe_ratio
from secondlife.models import features as mf
from secondlife.models.boosting import BoostedTrees, fit_boosted_trees
from secondlife.models.quantile import load_names, save_names
from secondlife.operators import grade_history
from secondlife.session import work_dir
from secondlife.sources.sinks import materialize

EXTRA = ["num_acquisition_price", "num_price_vs_msrp_ratio", "num_days_since_release_vs_tier",
         "num_grade_specific_sales_last_90d", "num_grade_specific_avg_days_last_90d"]

DEFAULT_GBT = {"maxIter": 60, "maxDepth": 5, "stepSize": 0.1, "subsamplingRate": 1.0, "featureSubsetStrategy": "all"}
DEFAULT_RF = {"numTrees": 100, "maxDepth": 10, "minInstancesPerNode": 2}


def velocity_rows(rows: DataFrame, products: DataFrame, sold: DataFrame, key: str) -> DataFrame:
    """Model inputs for rows with (key, product_id, grade, acquisition_date, acquisition_price)."""
    base = mf.with_model_features(rows, products, "acquisition_date")
    hist = grade_history.attach_grade_history(rows.select(key, "product_id", "grade", "acquisition_date"), sold,
                                              mode="as_of", key=key)
    return (base.join(hist, key, "left")
            .withColumn("num_acquisition_price", F.coalesce(F.col("acquisition_price").cast("double"), F.lit(0.0)))
            .withColumn("num_price_vs_msrp_ratio",
                        F.coalesce(safe_ratio(F.col("acquisition_price"), F.col("original_msrp")), F.lit(0.0)))
            .withColumn("num_days_since_release_vs_tier",
                        F.coalesce(safe_ratio(F.col("days_since_model_release"), F.col("model_tier")), F.lit(0.0)))
            .withColumn("num_grade_specific_sales_last_90d",
                        F.coalesce(F.col("grade_specific_sales_last_90d").cast("double"), F.lit(0.0)))
            .withColumn("num_grade_specific_avg_days_last_90d",
                        F.coalesce(F.col("grade_specific_avg_days_last_90d"), F.lit(0.0))))


def regressor(algorithm: str = "gbt", params: dict | None = None, seed: int = 42):
    if algorithm == "gbt":
        p = {**DEFAULT_GBT, **(params or {})}
        return GBTRegressor(featuresCol="features", labelCol="label", seed=seed, maxBins=64, **p)
    if algorithm in ("rf", "random_forest"):
        p = {**DEFAULT_RF, **(params or {})}
        return RandomForestRegressor(featuresCol="features", labelCol="label", seed=seed, maxBins=64, **p)
    raise ValueError(f"unknown algorithm {algorithm!r}")


@dataclass
class VelocityModel:
    """The pipeline up to the features, followed by ``trees``; without them it holds its regressor itself."""
    pipeline: PipelineModel
    names: list[str]
    trees: BoostedTrees | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        found = self.pipeline.transform(rows)
        if self.trees:
            found = found.withColumn("prediction", self.trees.prediction())
        return found.withColumnRenamed("prediction", "predicted_days").drop("features")

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        if self.trees:
            self.trees.save(SparkSession.getActiveSession(), f"{path}/trees")
        save_names(SparkSession.getActiveSession(), self.names, EXTRA, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VelocityModel":
        names, _ = load_names(spark, path)
        pipeline = PipelineModel.load(f"{path}/pipeline")
        trees = None
        if isinstance(pipeline.stages[-1], VectorAssembler):
            trees = BoostedTrees.load(spark, f"{path}/trees", *mf.tree_columns(pipeline, EXTRA))
        return cls(pipeline, names, trees)


def fit_velocity_model(train: DataFrame, algorithm: str = "gbt", params: dict | None = None,
                       seed: int = 42) -> VelocityModel:
    data = materialize(train.filter(F.col("days_in_stock").isNotNull())
                       .select(*mf.input_columns(EXTRA), F.col("days_in_stock").cast("double").alias("label")),
                       work_dir(train.sparkSession, "velocity-rows"), "velocity_rows")
    encoding = mf.fit_encoding(data, EXTRA)
    trees, stages = None, []
    if algorithm == "gbt" and not params:
        trees = fit_boosted_trees(encoding.transform(data), "label", *mf.tree_columns(encoding, EXTRA),
                                  DEFAULT_GBT["maxIter"], DEFAULT_GBT["maxDepth"], DEFAULT_GBT["stepSize"])
    else:
        stages = [regressor(algorithm, params, seed).fit(encoding.transform(data))]
    return VelocityModel(PipelineModel(stages=encoding.stages + stages), mf.feature_names(encoding, EXTRA), trees)
