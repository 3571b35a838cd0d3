"""Price quantiles (0.2 / 0.5 / 0.8) from boosted trees.

The boosted trees have no quantile loss, so the model is two parts:
squared-loss trees for the centre, and one shallow tree
fitted on a held-out calibration slice to the size of the centre's residuals.  Each
leaf of that tree stores the residual quantiles of its calibration rows, so the three predictions are centre + leaf offsets and
can never cross.  Everything is fitted and scored as distributed jobs;
the offset table has at most 2^depth rows.

Trees can't follow prices that keep falling after the training period.  A model may
therefore predict the price as a share of a column (``scale``) that follows them, times the
share that phones of the same model, tier and grade usually fetch.  That share hardly moves
over the years, so the trees only learn what makes a sale unusual, and the quantiles hold for
later sales too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife.models import features as mf
from secondlife.models.boosting import BoostedTrees, fit_boosted_trees
from secondlife.session import work_dir
from secondlife.sources.sinks import materialize

QUANTILES = (0.2, 0.5, 0.8)
#: Labels beyond these shares of all labels are taken for errors when the centre is fitted.
OUTER_PERCENTILES = (0.01, 0.99)
#: Phones alike in these columns usually fetch the same share of the scale; fewer than so many sales don't tell it.
ALIKE = ["cat_base_model", "cat_model_tier", "cat_grade", "_released"]
LEAST_ALIKE = 20
QUANTILE_NAMES = ("q_low", "q_median", "q_high")


@dataclass
class QuantileModel:
    encoding: PipelineModel
    centre: BoostedTrees
    offset_tree: BoostedTrees
    offsets: DataFrame
    names: list[str]
    extra_numeric: list[str]
    scale: str | None = None
    usual_shares: DataFrame | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Adds q_low, q_median, q_high (doubles) to every row."""
        x = self.encoding.transform(_with_scale(rows, self.scale, self.usual_shares))
        x = x.withColumns({"centre": self.centre.prediction(), "leaf": self.offset_tree.leaf()})
        x = x.join(F.broadcast(self.offsets), "leaf", "left")
        return x.select(*rows.columns, *[((F.col("centre") + F.col(f"o_{n}")) * F.col("_scale")).alias(n)
                                         for n in QUANTILE_NAMES])

    def save(self, path: str) -> None:
        self.encoding.write().overwrite().save(f"{path}/encoding")
        self.centre.save(self.offsets.sparkSession, f"{path}/centre")
        self.offset_tree.save(self.offsets.sparkSession, f"{path}/offset_tree")
        self.offsets.write.mode("overwrite").parquet(f"{path}/offsets")
        if self.usual_shares is not None:
            self.usual_shares.write.mode("overwrite").parquet(f"{path}/usual_shares")
        save_names(self.offsets.sparkSession, self.names, self.extra_numeric, path, self.scale)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QuantileModel":
        names, extra = load_names(spark, path)
        scale = spark.read.parquet(f"{path}/feature_names").filter("kind = 'scale'").first()
        encoding = PipelineModel.load(f"{path}/encoding")
        columns = mf.tree_columns(encoding, extra)
        return cls(encoding, BoostedTrees.load(spark, f"{path}/centre", *columns),
                   BoostedTrees.load(spark, f"{path}/offset_tree", *columns), spark.read.parquet(f"{path}/offsets"),
                   names, extra, scale and scale["name"], spark.read.parquet(f"{path}/usual_shares") if scale else None)


def _released():
    return F.col("release_date").isNotNull().alias("_released")


def _usual_shares(rows: DataFrame, label: str, scale: str) -> DataFrame:
    """The median share of ``scale`` for phones alike, and for all phones (in the row of nulls)."""
    share = F.percentile_approx(F.col(label).cast("double") / F.col(scale), 0.5, 10_000)
    found = (rows.select(label, scale, *ALIKE[:-1], _released()).rollup(F.struct(*ALIKE).alias("alike"))
             .agg(share.alias("share"), F.count(F.lit(1)).alias("sales")))
    return materialize(found.filter((F.col("sales") >= LEAST_ALIKE) | F.col("alike").isNull()).select("alike.*", "share"),
                       work_dir(rows.sparkSession, "usual-shares"), "usual_shares")


def _with_scale(rows: DataFrame, scale: str | None, usual_shares: DataFrame | None) -> DataFrame:
    """Adds ``_scale``, what a predicted share is multiplied by."""
    if scale is None:
        return rows.withColumn("_scale", F.lit(1.0))
    overall = usual_shares.filter("cat_grade is null").select(F.col("share").alias("_overall"))
    shares = usual_shares.withColumnRenamed("share", "_share").filter("cat_grade is not null")
    return (rows.withColumn("_released", _released()).join(shares, ALIKE, "left").join(F.broadcast(overall))
            .withColumn("_scale", F.col(scale) * F.coalesce("_share", "_overall")).drop("_released", "_share", "_overall"))


def save_names(spark: SparkSession, names: list[str], extra: list[str], path: str, scale: str | None = None) -> None:
    rows = [(i, n, "feature") for i, n in enumerate(names)] + [(i, n, "extra") for i, n in enumerate(extra)]
    rows += [(0, scale, "scale")] if scale else []
    spark.createDataFrame(rows, "position int, name string, kind string").coalesce(1) \
        .write.mode("overwrite").parquet(f"{path}/feature_names")


def load_names(spark: SparkSession, path: str):
    rows = spark.read.parquet(f"{path}/feature_names").orderBy("kind", "position").collect()
    return ([r["name"] for r in rows if r["kind"] == "feature"], [r["name"] for r in rows if r["kind"] == "extra"])


def calibration_flag(key: str, fraction: float, seed: int = 7):
    return (F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.col(key)), F.lit(1000)) < int(fraction * 1000))


def fit_quantile_model(rows: DataFrame, label: str, key: str, extra_numeric: list[str] = (),
                       max_iter: int = 40, max_depth: int = 5, step_size: float = 0.15,
                       offset_depth: int = 3, min_leaf_rows: int = 50, calibration_fraction: float = 0.25,
                       scale: str | None = None) -> QuantileModel:
    """Fits the centre on ``rows`` without a hashed slice, and the residual quantiles on that slice."""
    extra_numeric = list(extra_numeric)
    priced = materialize(rows.filter(F.col(label).isNotNull())
                         .select(*mf.input_columns(extra_numeric), F.col(label).cast("double").alias("_price"), "release_date",
                                 *([scale] if scale else []), calibration_flag(key, calibration_fraction).alias("_calib")),
                         work_dir(rows.sparkSession, "priced-rows"), "priced_rows")
    usual_shares = _usual_shares(priced, "_price", scale) if scale else None
    data = (_with_scale(priced, scale, usual_shares)
            .select(*mf.input_columns(extra_numeric), (F.col("_price") / F.col("_scale")).alias("label"), "_calib"))
    encoding = mf.fit_encoding(data, extra_numeric)
    target = F.col("label")
    if scale:
        low, high = data.agg(F.percentile_approx("label", list(OUTER_PERCENTILES), 10_000)).first()[0]
        target = F.greatest(F.lit(low), F.least(F.lit(high), target))
    categories, numbers = mf.tree_columns(encoding, extra_numeric)
    x = encoding.transform(data).select(*categories, *numbers, "label", target.alias("_target"), "_calib")
    centre = fit_boosted_trees(x.filter(~F.col("_calib")), "_target", categories, numbers, max_iter, max_depth, step_size)
    calib = (x.filter("_calib").withColumn("resid", F.col("label") - centre.prediction())
             .withColumn("abs_resid", F.abs("resid")).cache())
    offset_tree = fit_boosted_trees(calib, "abs_resid", categories, numbers, max_depth=offset_depth, min_rows=min_leaf_rows)
    scored = calib.withColumn("leaf", offset_tree.leaf())
    per_leaf = scored.groupBy("leaf").agg(F.percentile_approx("resid", list(QUANTILES), 10_000).alias("q"))
    offsets = per_leaf.select("leaf", *[F.col("q")[i].alias(f"o_{n}") for i, n in enumerate(QUANTILE_NAMES)])
    offsets = materialize_small(offsets)
    calib.unpersist()
    return QuantileModel(encoding, centre, offset_tree, offsets, mf.feature_names(encoding, extra_numeric), extra_numeric,
                         scale, usual_shares)


def materialize_small(df: DataFrame) -> DataFrame:
    """Turn a tiny result (here at most 2^depth rows) into a literal DataFrame."""
    spark = df.sparkSession
    return spark.createDataFrame(df.collect(), df.schema)
