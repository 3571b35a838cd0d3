"""Benchmark passages in documents, found by q-gram filtering.

A passage of ``LENGTH`` characters that was edited in at most ``e`` places still shares
``LENGTH + 1 - q (e + 1)`` q-grams with its source (the q-gram lemma), all close to one
diagonal.  Shared q-grams are counted in overlapping diagonal bands; regions that reach the
bound are verified by an alignment within the band.  Nothing that meets the edit budget is
missed, and most text is passed over after one table look-up per character.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondlife.llm.tables import broadcast_by_value, in_small_batches
from secondlife.llm.texts import words_as_bytes

#: Characters of a gram, of a passage that counts as contamination, and its edits per character.
Q, LENGTH, EDITS_PER_CHAR = 12, 80, 0.05
#: Benchmark characters that are matched at a time, so that their index fits every task.
BLOCK_CHARS = 8_000_000
_FILTER_BITS = 20


def _grams(letters: np.ndarray) -> np.ndarray:
    """A hash of each run of Q bytes."""
    if len(letters) < Q:
        return np.zeros(0, np.uint64)
    eight = np.lib.stride_tricks.as_strided(np.ascontiguousarray(letters).view(np.uint8)[:8].view("<u8"),
                                            (len(letters) - 7,), (1,))
    size = len(letters) - Q + 1
    return (eight[:size] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[Q - 8:Q - 8 + size] * np.uint64(0xC2B2AE3D27D4EB4F))


def banded_edits(passage: np.ndarray, text: np.ndarray, start: int, slack: int) -> int:
    """Fewest edits that turn ``passage`` into a stretch of ``text`` starting within ``slack`` of ``start``.

    Aligns in the band of diagonals ``start - slack`` to ``start + slack``; a result above
    ``slack`` means more than that many.
    """
    width, far = 2 * slack + 1, len(passage) + 1
    shifts = np.arange(width)
    row = np.where((start - slack + shifts >= 0) & (start - slack + shifts <= len(text)), 0, far)
    for n, letter in enumerate(passage):
        at = start - slack + n + shifts  # the text's letter that stands against this one on each diagonal
        inside = (at >= 0) & (at < len(text))
        same = inside & (text[np.clip(at, 0, max(len(text) - 1, 0))] == letter)
        best = np.where(inside, row + ~same, far)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - shifts) + shifts  # letters that only the text has
    return int(row.min())


class BenchmarkIndex:
    """The q-grams of benchmark passages."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.items, self.letters = [], []
        for item, text in items:
            letters, _ = words_as_bytes(text)
            letters = letters[:-1] if len(letters) and letters[-1] == 32 else letters
            if len(letters) >= 2 * Q:
                self.items.append(item)
                self.letters.append(letters)
        grams = [_grams(letters) for letters in self.letters]
        every = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, text: str | None) -> list[tuple[object, int, int, int]]:
        """Item, first byte in the text, length in bytes and edits of one passage of each item found in ``text``."""
        letters, places = words_as_bytes(text)
        grams = _grams(letters)
        at = np.flatnonzero(self.seen[grams >> np.uint64(64 - _FILTER_BITS)])
        if not len(at) or not len(self.grams):
            return []
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[slot] == grams[at]
        at, slot = at[real], slot[real]
        times = self.count[slot]
        entry = np.arange(times.sum()) + np.repeat(self.first[slot] - (np.cumsum(times) - times), times)
        at = np.repeat(at, times)
        item, place = self.item[entry], self.place[entry]
        found = []
        order = np.argsort(item, kind="stable")
        cuts = np.flatnonzero(np.diff(item[order])) + 1
        for part in np.split(order, cuts) if len(order) else []:
            passage = self.letters[item[part[0]]]
            length = min(LENGTH, len(passage))
            budget = math.floor(length * EDITS_PER_CHAR)
            needed = max(1, length + 1 - Q * (budget + 1))
            if len(part) >= needed and (hit := self._verified(passage, letters, place[part], at[part], length, budget, needed)):
                start, edits = hit
                end = min(start + length, len(places)) - 1
                found.append((self.items[item[part[0]]], int(places[start]), int(places[end] - places[start] + 1), edits))
        return found

    @staticmethod
    def _verified(passage, letters, place, at, length, budget, needed) -> tuple[int, int] | None:
        """Start in the text and edits of a passage within the budget, from the shared grams of one item."""
        diagonal, width = at - place, max(1, 2 * budget)
        for shift in (0, width // 2 + 1) if budget else (0,):  # overlapping bands: every spread of `budget` lies whole in one
            band = (diagonal + shift) // (width + 1)
            order = np.lexsort([place, band])
            for part in np.split(order, np.flatnonzero(np.diff(band[order])) + 1):
                where, keep = np.unique(place[part], return_index=True)
                full = np.flatnonzero(where[needed - 1:] - where[:len(where) - needed + 1] <= length - Q) if len(where) >= needed else []
                tried = -1
                for k in full:
                    low = max(tried + 1, where[k + needed - 1] + Q - length, 0)
                    for start in range(min(int(where[k]), len(passage) - length), int(low) - 1, -1):
                        begins = int(start + diagonal[part[keep[k]]])
                        edits = banded_edits(passage[start:start + length], letters, begins, budget + width)
                        if edits <= budget:
                            return max(0, begins), edits
                    tried = max(tried, int(where[k]))
        return None


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Benchmark items (``item_id, text``) of which a passage stands in a document (``doc_id, text``).

    A passage has 80 characters of an item, or all of a shorter one, and at most 5% edits;
    case, punctuation and white space don't count.  Items under 24 characters are left out,
    as they say too little.  Null texts match nothing.
    Returns ``doc_id, item_id, start_byte, n_bytes, edits``: one passage for each pair.
    The benchmark is matched in blocks of about ``block_chars`` characters, each against all
    documents, so it may be of any size.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").filter("text is not null")
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    texts = in_small_batches(docs).select("doc_id", "text")
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, start_byte long, n_bytes long, edits long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        shared = broadcast_by_value(spark, BenchmarkIndex([tuple(row) for row in rows]))

        def match(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = [(doc, *hit) for doc, text in zip(batch["doc_id"], batch["text"], strict=True) for hit in shared.value.matches(text)]
                yield pd.DataFrame(hits, columns=["doc_id", "item_id", "start_byte", "n_bytes", "edits"])

        found = found.unionByName(texts.mapInPandas(match, schema))
    return found
