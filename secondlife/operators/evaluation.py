"""Model-quality metrics as aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondlife.schemas import AGING, PRIME


def mean_absolute_error(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    rows = scored.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return rows.agg(F.count(F.lit(1)).alias("n"),
                    F.avg(F.abs(F.col(label) - F.col(prediction))).cast("double").alias("mae"))


def classification_report(scored: DataFrame, label: str, prediction: str,
                          classes=(AGING, PRIME)) -> DataFrame:
    """Per-class precision/recall/F1/support, macro and weighted averages, accuracy.

    One aggregation pass gives the confusion counts; zero denominators give 0."""
    aggs = [F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col(label) == F.col(prediction), 1)).alias("correct")]
    for i, c in enumerate(classes):
        aggs += [F.count(F.when((F.col(label) == c) & (F.col(prediction) == c), 1)).alias(f"tp{i}"),
                 F.count(F.when(F.col(prediction) == c, 1)).alias(f"pp{i}"),
                 F.count(F.when(F.col(label) == c, 1)).alias(f"sup{i}")]
    counts = scored.agg(*aggs)

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    per_class = []
    for i, c in enumerate(classes):
        p = ratio(F.col(f"tp{i}"), F.col(f"pp{i}"))
        r = ratio(F.col(f"tp{i}"), F.col(f"sup{i}"))
        f1 = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
        per_class.append((c, p, r, f1, F.col(f"sup{i}")))
    n = F.col("n")
    macro = [sum(pc[k] for pc in per_class) / len(per_class) for k in (1, 2, 3)]
    weighted = [ratio(sum(pc[k] * pc[4] for pc in per_class), n) for k in (1, 2, 3)]
    rows = [F.struct(F.lit(c).alias("label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                     f1.cast("double").alias("f1"), s.cast("bigint").alias("support")) for c, p, r, f1, s in per_class]
    rows.append(F.struct(F.lit("macro avg").alias("label"), macro[0].cast("double").alias("precision"),
                         macro[1].cast("double").alias("recall"), macro[2].cast("double").alias("f1"),
                         n.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("label"), weighted[0].cast("double").alias("precision"),
                         weighted[1].cast("double").alias("recall"), weighted[2].cast("double").alias("f1"),
                         n.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), ratio(F.col("correct"), n).cast("double").alias("f1"),
                         n.cast("bigint").alias("support")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
