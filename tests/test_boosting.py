"""Boosted trees: the same fit as MLlib's, without a column per category."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from secondlife.models import boosting, features as mf, training, treeshap
from secondlife.models.boosting import BoostedTrees, fit_boosted_trees
from secondlife.session import work_dir
from secondlife.sources.tables import ResaleTables


@pytest.fixture(scope="module")
def encoded(spark):
    """Made-up phones: 40 models, a few grades, prices that fall with age."""
    rows = spark.range(0, 4000, 1, 4).select(
        F.concat(F.lit("m"), F.col("id") % 40).alias("cat_base_model"), F.concat(F.lit("g"), F.col("id") % 3).alias("cat_grade"),
        F.lit("1").alias("cat_model_tier"), (F.col("id") % 12).cast("string").alias("cat_month_of_year"),
        F.lit("0").alias("cat_is_holiday_season"), F.lit(64.0).alias("num_storage_gb"),
        (300.0 + F.col("id") % 7 * 100).alias("num_original_msrp"), (F.col("id") % 50 * 20.0).alias("num_days_since_model_release"),
        F.lit(0.0).alias("num_days_since_successor_release"), F.lit(0.0).alias("num_has_successor"))
    label = (F.col("num_original_msrp") * 0.6 - F.col("num_days_since_model_release") * 0.1
             + F.when(F.col("cat_base_model") == "m7", 250.0).otherwise(0.0) - F.substring("cat_grade", 2, 1).cast("int") * 31)
    rows = rows.withColumn("label", label)
    encoding = mf.fit_encoding(rows)
    return encoding.transform(rows).cache(), mf.tree_columns(encoding)


def test_trees_predict_what_mllib_predicts_from_the_assembled_vector(spark, encoded):
    rows, columns = encoded
    own = fit_boosted_trees(rows, "label", *columns, max_iter=12, max_depth=3, step_size=0.15)
    theirs = GBTRegressor(maxIter=12, maxDepth=3, stepSize=0.15, maxBins=64).fit(rows)
    gap = theirs.transform(rows).agg(F.max(F.abs(F.col("prediction") - own.prediction()))).first()[0]
    assert gap < 1e-6
    path = f"{work_dir(spark, 't-trees')}/trees"
    own.save(spark, path)
    loaded = BoostedTrees.load(spark, path, *columns)
    assert rows.filter(own.prediction() != loaded.prediction()).count() == 0


def test_work_per_row_does_not_grow_with_the_number_of_categories(encoded):
    rows, (categories, numbers) = encoded
    trees = fit_boosted_trees(rows, "label", categories, numbers, max_depth=2, min_rows=50)
    assert trees.column.shape == (1, 7) and trees.column.max() < len(categories) + len(numbers) < sum(categories.values())
    leaves = rows.groupBy(trees.leaf().alias("leaf")).count().collect()
    assert {r["leaf"]: r["count"] for r in leaves} == {i: trees.cover[0, i] for i in range(7) if trees.column[0, i] < 0 < trees.cover[0, i]}
    assert all(r["count"] >= 50 for r in leaves)


def test_rows_that_no_split_can_tell_apart_are_added_up_once(spark):
    # More combinations of codes than one 64-bit number holds.
    numbers = [f"n{i}" for i in range(14)]
    rows = spark.range(0, 600, 1, 3).select(*[(F.col("id") % 60 * (i + 1) % 61 + 0.25).alias(n) for i, n in enumerate(numbers)],
                                            F.col("id").cast("double").alias("label"))
    cuts = [np.arange(1.0, 61.0)] * 14
    batches = boosting._coded(rows, "label", numbers, cuts, np.full(14, 61)).collect()
    found = {tuple(codes[:, i]): (n[i], label[i]) for codes, n, label in batches for i in range(len(n))}
    want = {tuple(k * (i + 1) % 61 for i in range(14)): (10, sum(range(k, 600, 60))) for k in range(60)}
    assert sum(len(n) for _, n, _ in batches) == 60 and found == want


def test_contributions_are_worked_out_once_for_rows_on_the_same_sides(monkeypatch):
    tree = treeshap.Tree(np.array([1, 3, -1, -1, -1]), np.array([2, 4, -1, -1, -1]), np.array([0, 2, -1, -1, -1]),
                         np.array([0.5, 10.0, 0, 0, 0]), [None] * 5, np.array([0.0, 0.0, 5.0, 1.0, 2.0]),
                         np.array([10.0, 6.0, 4.0, 3.0, 3.0]), 1.0)
    x = np.random.default_rng(1).uniform(0, [1, 1, 20], (500, 3))
    want, got, worked_out, plain = np.zeros((500, 3)), np.zeros((500, 3)), [], treeshap.tree_shap
    plain(tree, x, want)
    monkeypatch.setattr(treeshap, "tree_shap", lambda t, rows, phi: (worked_out.append(len(rows)), plain(t, rows, phi)))
    known = treeshap._KnownSides(tree)
    for part in (slice(0, 250), slice(250, 500)):
        known.add(x[part], got[part])
    assert np.allclose(got, want) and sum(worked_out) == 4


def test_training_tables_are_written_once(spark, small_tables_dir):
    t = ResaleTables(spark, small_tables_dir)
    assert training.labelled_sales(t) is training.labelled_sales(t) and training.buy_rows(t) is training.buy_rows(t)
    assert training.buy_rows(t.up_to("2024-12-31")).count() < training.buy_rows(t).count()
