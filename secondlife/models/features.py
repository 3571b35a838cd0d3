"""Model inputs: the categorical and numeric features of a unit at a date.

Categorical features are encoded one slot per category seen when fitting (NULL is a
category of its own, an unseen value sets no slot); numeric features pass through
with NULL as 0.  The same columns feed every price and velocity model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondlife.functions import dates, names

CATEGORICAL = ["base_model", "grade", "model_tier", "month_of_year", "is_holiday_season"]
NUMERIC = ["storage_gb", "original_msrp", "days_since_model_release", "days_since_successor_release", "has_successor"]
NULL_CATEGORY = "NULL"


def with_model_features(rows: DataFrame, products: DataFrame, date_col: str) -> DataFrame:
    """Add the categorical (as text) and numeric (as double) model features at ``date_col``."""
    p = products.select("product_id", F.col("model_name").alias("_pname"), "model_tier", "storage_gb",
                        "original_msrp", "release_date", "successor_release_date")
    base = rows.drop(*[c for c in ("model_tier", "storage_gb", "original_msrp", "release_date",
                                   "successor_release_date") if c in rows.columns])
    j = base.join(p, "product_id")
    date_cols = dates.date_feature_columns(F.col(date_col), F.col("release_date"), F.col("successor_release_date"))
    j = j.select("*", names.base_model(F.col("_pname")).alias("base_model"), *date_cols)
    cat = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_CATEGORY)).alias(f"cat_{c}") for c in CATEGORICAL]
    num = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"num_{c}") for c in NUMERIC]
    return j.select("*", *cat, *num)


def encoding_stages(extra_numeric: list[str] = ()):
    """Index, one-hot and assemble: the fitted stages expose the feature names.

    The indexer sends unseen values (and only those) to its extra last index, which
    the encoder drops, so an unseen value sets no slot."""
    indexer = StringIndexer(inputCols=[f"cat_{c}" for c in CATEGORICAL], outputCols=[f"idx_{c}" for c in CATEGORICAL],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"idx_{c}" for c in CATEGORICAL],
                            outputCols=[f"ohe_{c}" for c in CATEGORICAL], dropLast=True, handleInvalid="error")
    assembler = VectorAssembler(inputCols=[f"ohe_{c}" for c in CATEGORICAL] + [f"num_{c}" for c in NUMERIC]
                                + list(extra_numeric), outputCol="features", handleInvalid="keep")
    return [indexer, encoder, assembler]


def _seen_categories(encoding_model) -> list[tuple[str, list[str]]]:
    indexer = next(s for s in encoding_model.stages if s.__class__.__name__ == "StringIndexerModel")
    return list(zip(CATEGORICAL, indexer.labelsArray))


def feature_names(encoding_model, extra_numeric: list[str] = ()) -> list[str]:
    """Slot names of the assembled vector: '<column>=<value>' then numeric column names."""
    out = [f"{c}={label}" for c, labels in _seen_categories(encoding_model) for label in labels]
    return out + NUMERIC + [c.removeprefix("num_") for c in extra_numeric]


def tree_columns(encoding_model, extra_numeric: list[str] = ()) -> tuple[dict[str, int], list[str]]:
    """The columns behind the assembled vector: category numbers with how many were seen, and numbers."""
    return ({f"idx_{c}": len(labels) for c, labels in _seen_categories(encoding_model)},
            [*[f"num_{c}" for c in NUMERIC], *extra_numeric])


def input_columns(extra_numeric: list[str] = ()) -> list[str]:
    """The columns that the encoding reads."""
    return [*[f"cat_{c}" for c in CATEGORICAL], *[f"num_{c}" for c in NUMERIC], *extra_numeric]


def fit_encoding(rows: DataFrame, extra_numeric: list[str] = ()):
    return Pipeline(stages=encoding_stages(extra_numeric)).fit(rows)


def encode_long(rows: DataFrame, fit_rows: DataFrame | None = None, key: str = "unit_id") -> DataFrame:
    """Long form of the encoding: (key, feature, value) for every non-zero slot.

    Categories are those of ``fit_rows``; without it ``rows`` are the fitting table too, so each
    of their values has a slot and one pass over them is enough."""
    slots = [F.concat(F.lit(f"{c}="), F.col(f"cat_{c}")) for c in CATEGORICAL]
    values = ([F.struct(s.alias("feature"), F.lit(1.0).alias("value")) for s in slots]
              + [F.struct(F.lit(c).alias("feature"), F.col(f"num_{c}").alias("value")) for c in NUMERIC])
    out = rows.select(key, F.inline(F.array(*values))).filter(F.col("value") != 0.0)
    if fit_rows is None:
        return out
    seen = fit_rows.select(F.explode(F.array(*slots, *[F.lit(c) for c in NUMERIC])).alias("feature")).distinct()
    return out.join(seen, "feature", "left_semi").select(key, "feature", "value")
