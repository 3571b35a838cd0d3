"""Language identification by nearest centroid.

A text is a normalised TF-IDF vector of its letter trigrams.  Every language has several
centroids, found by clustering, and a text gets the language of the centroid with the
largest cosine.  Texts too far from every centroid are rejected; how far is too far is learnt
for each size of text, as short texts are further from their language than long ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secondlife.llm.tables import broadcast_by_value, in_small_batches
from secondlife.llm.texts import add_text_columns, words_as_bytes

UNKNOWN = "und"
GRAMS = 1 << 13
#: A text is rejected below this share of the lowest cosine of labelled texts of its size.
LEAST_SHARE = 0.5


@dataclass
class LanguageModel:
    """``centroids`` has a unit vector in each row, ``languages`` the language of each row, ``lowest`` the
    lowest cosine of labelled texts of each size (see ``_size``)."""
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    lowest: np.ndarray


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed letter trigrams in a whole text; None if it has no letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    letters, _ = words_as_bytes(text.lower())
    letters = letters[(letters < 48) | (letters > 57)].astype(np.int64)
    padded = np.concatenate([[32], letters, [32, 32]])
    return np.bincount((padded[:-2] * 40503 + padded[1:-1] * 1597 + padded[2:] * 31) % GRAMS, minlength=GRAMS)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts.astype(np.float32)) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _size(counts: np.ndarray) -> np.ndarray:
    """How often the number of distinct grams of each text can be halved."""
    return np.log2(np.maximum(np.count_nonzero(counts, axis=1), 1)).astype(int)


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts with letters, and in how many each gram occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(GRAMS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                if (counts := gram_counts(text)) is not None:
                    total[:-1] += counts > 0
                    total[-1] += 1
        yield pd.DataFrame({"gram": np.arange(GRAMS + 1), "docs": total})

    rows = texts.mapInPandas(count, "gram long, docs long").groupBy("gram").agg(F.sum("docs")).collect()
    found = np.zeros(GRAMS + 1)
    for gram, docs in rows:
        found[gram] = docs
    return int(found[-1]), found[:-1]


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids by spherical k-means; starts from vectors far from each other."""
    chosen = [vectors.mean(axis=0)]
    while len(chosen) <= min(clusters, len(vectors)):
        chosen.append(vectors[np.argmin(np.max(vectors @ np.stack(chosen).T, axis=1))])
    centroids = np.stack(chosen[1:])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.stack([vectors[nearest == k].sum(axis=0) if np.any(nearest == k) else centroids[k]
                              for k in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


def fit_languages(labelled: DataFrame, clusters: int = 4, sample_per_language: int = 400) -> LanguageModel:
    """Learns from ``labelled`` (``doc_id, text, lang``); rows without text, letters or language don't count.

    Document frequencies cover all rows.  Centroids are clustered on at most
    ``sample_per_language`` texts of each language, picked by a hash of their id; the same texts
    tell how similar a text of some size is at least.  Sizes without any take the next smaller one's value.
    """
    labelled = in_small_batches(labelled).select("doc_id", "text", "lang").filter("lang is not null and text is not null")
    total, frequencies = _document_frequencies(labelled.select("text"))
    idf = np.log((1 + total) / (1 + frequencies)).astype(np.float32) + 1
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= sample_per_language).select("doc_id").distinct())

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(lang, counts) for text, lang in zip(batch["text"], batch["lang"], strict=True)
                     if (counts := gram_counts(text)) is not None]
            yield pd.DataFrame({"lang": [lang for lang, _ in found],
                                "counts": [np.minimum(c, 65535).astype(np.uint16).tobytes() for _, c in found]})

    # A bounded number of ids for each language, so the picked side fits a broadcast.
    rows = (labelled.join(F.broadcast(picked), "doc_id", "left_semi").select("text", "lang")
            .mapInPandas(vectors, "lang string, counts binary").toPandas())
    centroids, languages = [np.zeros((0, GRAMS), np.float32)], []
    lowest = np.full(GRAMS.bit_length(), np.inf)
    for lang, own in sorted(rows.groupby("lang")):
        counts = np.stack([np.frombuffer(c, np.uint16) for c in sorted(own["counts"])])
        vectors_of_lang = _weighted(counts, idf)
        centroids.append(_cluster(vectors_of_lang, clusters))
        languages += [lang] * len(centroids[-1])
        np.minimum.at(lowest, _size(counts), (vectors_of_lang @ centroids[-1].T).max(axis=1))
    for size, cosine in enumerate(lowest):
        if np.isinf(cosine):
            lowest[size] = lowest[size - 1] if size else 0
    return LanguageModel(idf, np.concatenate(centroids), languages, lowest)


def predict_languages(docs: DataFrame, model: LanguageModel, least_share: float = LEAST_SHARE) -> DataFrame:
    """``docs`` (``text`` and more) with ``lang_pred, score, rejected``; existing columns of those names are replaced.

    ``score`` is the cosine to the nearest centroid.  A text is rejected if that is less than ``least_share``
    of the lowest one among labelled texts of about its size.  Repeated rows get equal results.  A null text, or one without a letter,
    gets ``und``, 0 and is rejected; so does every text if the model learnt no language.
    """
    shared = broadcast_by_value(docs.sparkSession, model)

    def predict(texts: list[str | None]) -> list[list]:
        languages, scores, rejected, fit = [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts), shared.value
        for start in range(0, len(texts), 256):
            found = [(start + n, counts) for n, text in enumerate(texts[start:start + 256])
                     if (counts := gram_counts(text)) is not None]
            if found and fit.languages:
                counts = np.stack([c for _, c in found])
                cosines = _weighted(counts, fit.idf) @ fit.centroids.T
                least = least_share * fit.lowest[_size(counts)]
                for (n, _), best, cosine, limit in zip(found, cosines.argmax(axis=1), cosines.max(axis=1), least, strict=True):
                    languages[n], scores[n], rejected[n] = fit.languages[best], float(min(1, max(0, cosine))), bool(cosine < limit)
        return [languages, scores, rejected]

    return add_text_columns(docs, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                                   T.StructField("rejected", T.BooleanType())], predict)
