"""Random search of velocity-model settings over three time-ordered folds.

Candidates are drawn from a seeded generator (same seed, same candidates).  Training
rows, in time order, are cut into contiguous folds; each candidate is scored by the
mean over folds of the held-out fold's MAE with MLlib's ``CrossValidator`` (fits run
in parallel), and the best is refitted on all training rows.
"""

from __future__ import annotations

import json
import random

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondlife.models import features as mf
from secondlife.models.velocity import EXTRA, VelocityModel, regressor

# Search spaces.  Unlimited forest depth maps to MLlib's maximum depth, 30.
GBT_SPACE = {"trees": (100, 499), "learning_rate": (0.01, 0.21), "depth": (3, 9),
             "row_fraction": (0.7, 1.0), "column_fraction": (0.7, 1.0)}
RF_SPACE = {"trees": (100, 499), "depth": (10, 20, 30, None), "min_split": (2, 10)}
MLLIB_MAX_DEPTH = 30


def draw_candidates(n_iter: int = 15, seed: int = 42, algorithm: str = "gbt") -> list[dict]:
    rng = random.Random(seed)
    out = []
    for _ in range(n_iter):
        if algorithm == "gbt":
            out.append({"trees": rng.randint(*GBT_SPACE["trees"]),
                        "learning_rate": round(rng.uniform(*GBT_SPACE["learning_rate"]), 4),
                        "depth": rng.randint(*GBT_SPACE["depth"]),
                        "row_fraction": round(rng.uniform(*GBT_SPACE["row_fraction"]), 3),
                        "column_fraction": round(rng.uniform(*GBT_SPACE["column_fraction"]), 3)})
        else:
            out.append({"trees": rng.randint(*RF_SPACE["trees"]), "depth": rng.choice(RF_SPACE["depth"]),
                        "min_split": rng.randint(*RF_SPACE["min_split"])})
    return out


def mllib_params(candidate: dict, algorithm: str) -> dict:
    if algorithm == "gbt":
        return {"maxIter": candidate["trees"], "stepSize": candidate["learning_rate"], "maxDepth": candidate["depth"],
                "subsamplingRate": candidate["row_fraction"],
                "featureSubsetStrategy": str(candidate["column_fraction"])}
    return {"numTrees": candidate["trees"], "maxDepth": candidate["depth"] or MLLIB_MAX_DEPTH,
            "minInstancesPerNode": max(1, candidate["min_split"] // 2)}


def tune(train: DataFrame, algorithm: str = "gbt", n_iter: int = 15, seed: int = 42, folds: int = 3,
         parallelism: int = 4):
    """Returns (one row per candidate, refitted best model)."""
    spark = train.sparkSession
    n = train.count()
    data = (train.filter(F.col("days_in_stock").isNotNull())
            .withColumn("label", F.col("days_in_stock").cast("double"))
            .withColumn("fold", F.floor((F.col("position") - 1) * folds / F.lit(n)).cast("int")))
    encoding = mf.fit_encoding(data, EXTRA)
    x = encoding.transform(data).select("features", "label", "fold").cache()
    est = regressor(algorithm, seed=seed)
    candidates = draw_candidates(n_iter, seed, algorithm)
    grid = [{getattr(est, k): v for k, v in mllib_params(c, algorithm).items()} for c in candidates]
    cv = CrossValidator(estimator=est, estimatorParamMaps=grid, foldCol="fold", numFolds=folds,
                        evaluator=RegressionEvaluator(metricName="mae", labelCol="label"),
                        parallelism=parallelism, seed=seed)
    fitted = cv.fit(x)
    maes = list(fitted.avgMetrics)
    best = min(range(len(maes)), key=lambda i: (maes[i], i))
    rows = [(i + 1, json.dumps(candidates[i], sort_keys=True), float(maes[i]), i == best) for i in range(len(maes))]
    table = spark.createDataFrame(rows, "candidate_id int, params string, mean_mae double, chosen boolean")
    x.unpersist()
    final = Pipeline(stages=mf.encoding_stages(EXTRA) + [regressor(algorithm, mllib_params(candidates[best], algorithm),
                                                                     seed)]).fit(data)
    from pyspark.ml import PipelineModel
    names = mf.feature_names(PipelineModel(stages=final.stages[:-1]), EXTRA)
    return table, VelocityModel(final, names)
