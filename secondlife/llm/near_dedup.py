"""Near duplicates by probability Jaccard similarity of weighted shingles.

A text is a set of five-word shingles, weighted by how often they occur.  ProbMinHash
samples it: every shingle sends arrivals at a rate of its weight, each to a random slot, and
a slot keeps its first arrival; sampling ends early, once no later arrival can win a slot.
Two texts agree in a slot with a probability that equals their probability Jaccard
similarity.  Texts that agree in a band of slots are candidates, and candidates are verified
with the exact similarity.  First, everyone in a band is compared with its most central text,
which joins most copies at little cost; then all pairs that are still in different classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secondlife.llm.components import connected_components
from secondlife.llm.tables import broadcast_if_small, written
from secondlife.llm.texts import add_text_columns, mixed, word_hashes

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: 25 bands of 4 slots miss two texts of similarity 0.8 twice in a million times.
BANDS, BAND_SLOTS = 25, 4
_TEXTS_AT_ONCE = 256
#: Texts of a band that are compared with as many others at a time, so that a large band is shared by many tasks.
BLOCK_TEXTS = 256
_KEYS_AT_ONCE = 4096
_PAIRS_AT_ONCE = 65_536


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of all runs of five words, repeats included; a shorter text is one shingle, an empty one none."""
    words = word_hashes(text)
    if 0 < len(words) < SHINGLE_WORDS:
        words = np.concatenate([words, np.zeros(SHINGLE_WORDS - len(words), np.uint64)])
    size = max(0, len(words) - SHINGLE_WORDS + 1)
    return np.sort(mixed(sum((words[k:k + size] * np.uint64(2 * k + 3) ** np.uint64(9) for k in range(SHINGLE_WORDS)),
                             np.zeros(size, np.uint64))))


def prob_min_hash(keys: np.ndarray, weights: np.ndarray, sets: np.ndarray, n_sets: int, slots: int) -> np.ndarray:
    """The winning key of each slot, for many weighted sets at once; ``sets`` has the set of each key."""
    first = np.full(n_sets * slots, np.inf)
    winner = np.zeros(n_sets * slots, np.uint64)
    clock, arrival = np.zeros(len(keys)), 0
    while len(keys):
        arrival += 1
        luck = mixed(keys + np.uint64(arrival * 0x9E3779B97F4A7C15 % 2 ** 64))
        clock = clock - np.log(((luck >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53) / weights
        slot = sets * slots + (mixed(luck) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, clock)
        won = first[slot] == clock
        winner[slot[won]] = keys[won]
        open_sets = clock < first.reshape(n_sets, slots).max(axis=1)[sets]
        keys, weights, sets, clock = keys[open_sets], weights[open_sets], sets[open_sets], clock[open_sets]
    return winner.reshape(n_sets, slots)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact similarity of two texts given as sorted shingles with repeats."""
    if not len(a) or not len(b):
        return 0.0
    keys, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(place[:len(a)], minlength=len(keys)), np.bincount(place[len(a):], minlength=len(keys))
    with np.errstate(divide="ignore"):
        ratio = x / y
    order = np.argsort(ratio, kind="stable")
    x, y, ratio = x[order].astype(float), y[order].astype(float), ratio[order]
    lower = np.searchsorted(ratio, ratio, "left")  # keys for which the second text's share decides
    x_above, y_below = len(a) - np.concatenate([[0], np.cumsum(x)])[lower], np.concatenate([[0], np.cumsum(y)])[lower]
    both = (x > 0) & (y > 0)
    return float(np.sum(1 / (x_above[both] / x[both] + y_below[both] / y[both])))


def _sketches(texts: list[str | None]) -> list[list]:
    contents, bands = [], []
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        sets = [np.unique(shingles(text), return_counts=True) for text in texts[start:start + _TEXTS_AT_ONCE]]
        for keys, counts in sets:
            marked = keys * (2 * counts.astype(np.uint64) + np.uint64(1))
            contents.append(np.array([mixed(marked).sum(), mixed(~marked).sum(), len(keys)], np.uint64).tobytes())
        sizes = [len(keys) for keys, _ in sets]
        winners = prob_min_hash(np.concatenate([k for k, _ in sets]), np.concatenate([c for _, c in sets]).astype(float),
                                np.repeat(np.arange(len(sets)), sizes), len(sets), BANDS * BAND_SLOTS)
        powers = np.uint64(0x9E3779B97F4A7C15) * np.arange(1, 2 * BAND_SLOTS, 2).astype(np.uint64)
        keyed = mixed((winners.reshape(len(sets), BANDS, BAND_SLOTS) * powers).sum(axis=2) + np.arange(BANDS).astype(np.uint64))
        bands += [list(row) if size else [] for row, size in zip(keyed.astype(np.int64), sizes, strict=True)]
    return [contents, bands]


def _band_members(texts: DataFrame) -> DataFrame:
    """``id, band, center`` from ``id, bands``: everyone in a band that several texts share, but its most central text, which is ``center``.

    The most central text is the one with the most companions over all bands.  A group of
    copies gathers around its original, so comparing with it finds most links.
    """
    agreeing = texts.select("id", F.explode("bands").alias("band"))
    sizes = agreeing.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    agreeing = written(agreeing.join(sizes, "band"), "bands")
    companions = agreeing.groupBy("id").agg(F.sum("size").alias("companions"))
    central = (agreeing.join(companions, "id").groupBy("band")
               .agg(F.max(F.struct("companions", (-F.col("id")).alias("id")))["id"].alias("minus")).select("band", (-F.col("minus")).alias("center")))
    return written(agreeing.join(central, "band").filter("id <> center").select("id", "band", "center"), "members")


def _hashed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, shingles`` of the texts in ``pairs`` (``id, center``)."""
    needed = broadcast_if_small(pairs.select("id").union(pairs.select("center")).distinct())
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(needed, "id", "left_semi")
    return written(add_text_columns(texts, [T.StructField("shingles", T.BinaryType())],
                                    lambda found: [[shingles(text).tobytes() for text in found]]).drop("text"), "shingles")


def _similar(pairs: DataFrame, hashed: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``id, center``) whose texts have at least the given exact similarity, as ``a, b``."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [probability_jaccard(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) >= similarity
                     for a, b in zip(batch["shingles"], batch["others"], strict=True)]
            yield batch.loc[alike, ["id", "center"]].rename(columns={"id": "a", "center": "b"})

    others = hashed.select(F.col("id").alias("center"), F.col("shingles").alias("others"))
    return pairs.join(hashed, "id").join(others, "center").mapInPandas(compare, "a long, b long")


def _common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles, repeats included, each text of ``left`` has in common with each of ``right``.

    If both are the same list, only pairs of different texts are counted.
    """
    def numbered(sets: list[np.ndarray]) -> list[np.ndarray]:  # the n-th repeat of a shingle is a key of its own
        return [mixed(s + (np.arange(len(s)) - np.searchsorted(s, s)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for s in sets]

    def places(sets: list[np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and key number of every key that a text has, by key number."""
        own = np.concatenate(sets)
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        found = np.flatnonzero(keys[at] == own)
        found = found[np.argsort(at[found], kind="stable")]
        return np.repeat(np.arange(len(sets)), [len(s) for s in sets])[found], at[found]

    def table(n_texts: int, text: np.ndarray, key: np.ndarray, start: int) -> np.ndarray:
        some = slice(*np.searchsorted(key, [start, start + _KEYS_AT_ONCE]))
        held = np.zeros((n_texts, _KEYS_AT_ONCE), np.float32)
        held[text[some], key[some] - start] = 1
        return held

    alone, common = left is right, np.zeros((len(left), len(right)))
    left = numbered(left)
    if alone:
        keys, times = np.unique(np.concatenate(left), return_counts=True)
        keys = keys[times > 1]
    else:
        right = numbered(right)
        keys = np.intersect1d(np.concatenate(left), np.concatenate(right))
    if len(keys):
        of_left = places(left, keys)
        of_right = of_left if alone else places(right, keys)
        for start in range(0, len(keys), _KEYS_AT_ONCE):
            held = table(len(left), *of_left, start)
            common += held @ (held if alone else table(len(right), *of_right, start)).T
    return common


def highest_similarity(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """An upper bound of the similarity of each text of ``left`` with each of ``right``.

    A shingle that both texts have once counts as one of all shingles together, which is exact;
    one that either text repeats counts as its share of the shorter text at most.  If both are
    the same list, only pairs of different texts are compared.
    """
    def repeats(shingle_set: np.ndarray) -> np.ndarray:
        return shingle_set[1:][shingle_set[1:] == shingle_set[:-1]]

    def common(choose: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        chosen = [choose(s) for s in left]
        return _common_shingles(chosen, chosen if left is right else [choose(s) for s in right])

    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    repeated = np.unique(np.concatenate([repeats(s) for s in (left if left is right else [*left, *right])]))
    every = common(lambda s: s)
    several = once_here = 0
    if len(repeated):
        several = common(lambda s: s[np.isin(s, repeated)])
        once_here = common(lambda s: s[np.isin(s, repeated) & ~np.isin(s, repeats(s))])
    return (every - several + once_here) / (np.add.outer(*sizes) - every) + (several - once_here) / np.minimum.outer(*sizes)


def linked_classes(left: pd.DataFrame, right: pd.DataFrame, band: int, similarity: float) -> list[tuple[int, int]]:
    """Pairs of classes that a similar pair of texts joins; both tables have ``class_id, shingles, bands`` of members of ``band``.

    Pairs that can't be similar, that share an earlier band or whose classes are joined already
    aren't compared.  If both tables are the same one, each pair is compared once.
    """
    sets = [[np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in ([left] if left is right else [left, right])]
    sets = [sets[0], sets[-1]]
    bands = [np.array(side["bands"].to_list()) for side in (left, right)]
    classes = [side["class_id"].to_numpy() for side in (left, right)]
    possible = (highest_similarity(*sets) >= similarity - 1e-9) & np.not_equal.outer(*classes)
    pairs = np.argwhere(np.triu(possible) if left is right else possible)
    for some in np.array_split(np.arange(len(pairs)), len(pairs) // _PAIRS_AT_ONCE + 1):
        shared = bands[0][pairs[some, 0]] == bands[1][pairs[some, 1]]
        first = bands[0][pairs[some, 0], shared.argmax(axis=1)]
        pairs[some[shared.any(axis=1) & (first != band)]] = -1
    joined: dict[int, int] = {}

    def root(node: int) -> int:
        while node in joined:
            node = joined[node]
        return node

    links = []
    for n, m in pairs[pairs[:, 0] >= 0]:
        a, b = root(int(classes[0][n])), root(int(classes[1][m]))
        if a != b and probability_jaccard(sets[0][n], sets[1][m]) >= similarity:
            joined[max(a, b)] = min(a, b)
            links.append((a, b))
    return links


def _links_between_classes(members: DataFrame, classes: DataFrame, hashed: DataFrame, similarity: float, block_texts: int) -> DataFrame:
    """Links ``a, b`` between classes (``node, component``) from all pairs of ``members`` that share a band but no class.

    The members of a band are dealt into blocks, and every two blocks are compared by one
    call.  Centers are left out, as everyone in their band was compared with them.
    """
    members = members.join(classes, members["id"] == classes["node"], "left").select("id", "band", F.coalesce("component", "id").alias("class_id"))
    mixed_bands = (members.groupBy("band").agg(F.count("*").alias("size"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
                   .filter("low < high").select("band", F.ceil(F.col("size") / block_texts).alias("blocks")))
    dealt = (members.join(mixed_bands, "band").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "class_id", "band", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))

    def compare(texts: pd.DataFrame) -> pd.DataFrame:
        left, right = texts[texts["block"] == texts["first"]], texts[texts["block"] == texts["second"]]
        if texts["first"].iat[0] == texts["second"].iat[0]:
            right = left
        links = linked_classes(left, right, texts["band"].iat[0], similarity) if len(left) and len(right) else []
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.join(hashed, "id").groupBy("band", "first", "second").applyInPandas(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """One row per row of ``docs`` (integer ``doc_id``, ``text``): ``doc_id, class_id, n_copies``.

    Documents linked by a similarity of at least ``similarity``, directly or through others,
    form a class, named by its smallest id.  ``n_copies`` counts the documents with just the
    same shingles.  Null texts and texts without words are alone.  Rows that repeat an id
    count as one document with several texts; rows without id get a null class unless a copy
    has an id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = written(add_text_columns(texts, [T.StructField("content", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))],
                                        _sketches).drop("text"), "sketches")
    with_words = F.size("bands") > 0
    copies = written(sketches.filter(with_words).groupBy("content").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("n_copies"), F.first("bands").alias("bands")), "copies")
    members = _band_members(copies.filter("id is not null"))
    pairs = written(members.select("id", "center").distinct(), "pairs")
    hashed = _hashed(pairs, texts)
    classes = written(connected_components(_similar(pairs, hashed, similarity)), "classes")
    merged = (connected_components(_links_between_classes(members, classes, hashed.join(copies.select("id", "bands"), "id"), similarity, block_texts))
              .select(F.col("node").alias("class_id"), "component"))
    named = (copies.join(classes.withColumnRenamed("component", "class_id"), copies["id"] == classes["node"], "left")
             .select("content", F.coalesce("class_id", "id").alias("class_id"), "n_copies").join(merged, "class_id", "left")
             .select("content", F.coalesce("component", "class_id").alias("class_id"), "n_copies"))
    return (sketches.withColumn("content", F.when(with_words, F.col("content"))).join(named, "content", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_copies", F.lit(1)).alias("n_copies")))
