"""Toxicity by a classifier chain.

Categories are predicted one after the other.  Each is a linear model over the words (and
beginnings of words) that tell the category best, and over the probabilities of all earlier categories.
While learning, those probabilities come from models that haven't seen the row (out of
fold), as they will when predicting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secondlife.llm.tables import broadcast_by_value
from secondlife.llm.texts import add_text_columns, mixed, word_hashes

#: Words of a model, and how many standard errors their share must differ between labels.
MOST_WORDS, LEAST_EVIDENCE = 200, 6.0
#: Length of the beginnings of words that count as features.
STEM_BYTES = 6


def text_features(text: str | None, words: np.ndarray | None = None) -> np.ndarray:
    """Sorted hashes of the distinct words of a whole text and of their beginnings, as insults are inflected and compounded."""
    words = word_hashes(text) if words is None else words
    return np.unique(np.concatenate([words, word_hashes(text, STEM_BYTES) + np.uint64(1)]))


@dataclass
class LinearModel:
    """Logistic model: ``words`` are sorted hashes; ``weights`` has theirs, then those of earlier categories, then the bias."""
    words: np.ndarray
    weights: np.ndarray

    def inputs(self, rows: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        found = np.zeros((len(rows), len(self.weights)))
        for n, row in enumerate(rows):
            if len(self.words) and len(row):
                places = np.minimum(np.searchsorted(self.words, row), len(self.words) - 1)
                found[n, places[self.words[places] == row]] = 1
        found[:, len(self.words):-1] = earlier
        found[:, -1] = 1
        return found

    def probabilities(self, rows: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(rows, earlier) @ self.weights, -30, 30)))


@dataclass
class ToxicityChain:
    """A model for each category, in the order of prediction."""
    categories: list[str]
    models: list[LinearModel]

    def probabilities(self, rows: list[np.ndarray]) -> np.ndarray:
        found = np.zeros((len(rows), 0))
        for model in self.models:
            found = np.column_stack([found, model.probabilities(rows, found)])
        return found


def _least_passage(row: np.ndarray) -> int:
    """Smallest hash of three words in a row: copies of a text, changed a little, mostly share it."""
    if len(row) < 3:
        return int(row.sum(dtype=np.uint64).astype(np.int64))
    return int(mixed(row[:-2] + row[1:-1] * np.uint64(3) + row[2:] * np.uint64(5)).min().astype(np.int64))


def _telling_words(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Sorted hashes of the words whose share of rows differs most clearly between the labels."""
    positive, negative = labels.sum(), len(labels) - labels.sum()
    if not positive or not negative:
        return np.zeros(0, np.uint64)
    words, place = np.unique(np.concatenate(rows), return_inverse=True)
    with_label = np.bincount(place, np.repeat(labels, [len(r) for r in rows]), len(words))
    count = np.bincount(place, minlength=len(words))
    share = count / len(labels)
    error = np.sqrt(np.maximum(share * (1 - share), 1 / len(labels)) * (1 / positive + 1 / negative))
    evidence = np.abs(with_label / positive - (count - with_label) / negative) / error
    best = np.lexsort([words, -evidence])[:MOST_WORDS]
    return np.sort(words[best[evidence[best] >= LEAST_EVIDENCE]])


def _fit(rows: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray, penalty: float = 0.2) -> LinearModel:
    """Ridge-penalised logistic regression by Newton's method; the bias starts at the labels' share."""
    words = _telling_words(rows, labels)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = LinearModel(words, np.zeros(len(words) + earlier.shape[1] + 1))
    model.weights[-1] = np.log(share / (1 - share))
    if len(labels):
        inputs, ridge = model.inputs(rows, earlier), np.full(len(model.weights), penalty)
        ridge[-1] = 1e-3
        for _ in range(15):
            expected = 1 / (1 + np.exp(-np.clip(inputs @ model.weights, -30, 30)))
            curve = (inputs * (expected * (1 - expected))[:, None]).T @ inputs + np.diag(ridge)
            model.weights += np.linalg.solve(curve, inputs.T @ (labels - expected) - ridge * model.weights)
    return model


def fit_chain(labelled: DataFrame, categories: list[str], folds: int = 4, sample_rows: int = 10_000) -> ToxicityChain:
    """Learns from ``labelled`` (``doc_id, text`` and a 0/1 column for each category).

    Rows with a null in one of these don't count, and copies of a text, even if changed a
    little, mostly count once, so that no copied text makes its own words tell.  The models are
    fitted on about ``sample_rows`` rows, picked by a hash of their id.  Without rows every
    text gets the probability one half.
    """
    known = labelled.select("doc_id", *(F.col(c).cast("double").alias(f"label_{n}") for n, c in enumerate(categories)), "text")
    # One condition for each column: Spark then checks texts before a join that made the rows, and counting moves no text.
    for column in known.columns:
        known = known.filter(F.col(column).isNotNull())
        if column.startswith("label_"):
            known = known.filter(~F.isnan(column))
    share = min(1.0, sample_rows / max(1, known.drop("text").count()))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(10 ** 15)) < int(share * 10 ** 15))

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashed = [word_hashes(text) for text in batch["text"]]
            yield batch.assign(text=[text_features(text, row).tobytes() for text, row in zip(batch["text"], hashed, strict=True)], passage=[_least_passage(row) for row in hashed])

    schema = T.StructType([*picked.schema.fields[:-1], T.StructField("text", T.BinaryType()), T.StructField("passage", T.LongType())])
    sample = picked.mapInPandas(words, schema).toPandas().sort_values("doc_id").drop_duplicates("passage")
    rows = [np.frombuffer(row, np.uint64) for row in sample["text"]]
    fold = np.arange(len(rows)) % folds
    earlier, models = np.zeros((len(rows), 0)), []
    for n in range(len(categories)):
        labels = sample[f"label_{n}"].to_numpy(float)
        models.append(_fit(rows, earlier, labels))
        unseen = np.zeros(len(rows))
        for k in range(folds if n + 1 < len(categories) else 0):
            own, others = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
            part = _fit([rows[i] for i in others], earlier[others], labels[others])
            unseen[own] = part.probabilities([rows[i] for i in own], earlier[own])
        earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(list(categories), models)


def predict_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``docs`` (``text`` and more) with ``<category>_probability`` for every category of the chain.

    Existing columns of those names are replaced.  Null texts count as empty.
    """
    shared = broadcast_by_value(docs.sparkSession, chain)

    def predict(texts: list[str | None]) -> list[list]:
        return [list(column) for column in shared.value.probabilities([text_features(text) for text in texts]).T]

    return add_text_columns(docs, [T.StructField(f"{c}_probability", T.DoubleType()) for c in chain.categories], predict)
