"""Hard negatives for contrastive training, found with bounds along a spanning tree of the anchors.

The score of a row and an anchor is their inner product.  Anchors near each other score alike:
a row's score with an anchor is its score with the anchor's parent in the tree, give or take
the length of the edge between them times the row's norm.  Only rows whose bounds reach into
the scores an anchor needs are scored exactly; the bounds of the others are handed on.

Anchors are dealt into trees and rows into shards of bounded size, and every pair of a tree
and a shard is one task's work.  So no task holds all anchors, and a label or vector that many
rows share weighs on no task more than on others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondlife.llm.tables import written
from secondlife.llm.vectors import matrix, with_whole_vectors

#: About as many anchors in a tree and rows in a shard; equal sizes need the fewest copies of both.
TREE_ANCHORS = SHARD_ROWS = 8192
#: A negative scores between these percentages of its positive.
NEGATIVE_WINDOW = (50, 95)

#: Which rows an anchor needs: gets the anchor's place in the tree and the lowest and highest score each row can have.
Needed = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree of vectors: their order in it, and the parent's place in that order and its distance for each.

    Parents come before their children; the first vector is the root and its own parent.
    """
    norms = (vectors ** 2).sum(axis=1)
    nearest, parents = np.full(len(vectors), np.inf), np.zeros(len(vectors), np.int64)
    nearest[0], outside, order = 0, np.ones(len(vectors), bool), []
    for place in range(len(vectors)):
        at = int(np.where(outside, nearest, np.inf).argmin())
        outside[at] = False
        order.append(at)
        apart = np.maximum(norms + norms[at] - 2 * (vectors @ vectors[at]), 0)
        closer = outside & (apart < nearest)
        nearest[closer], parents[closer] = apart[closer], place
    order = np.array(order)
    return order, parents[order], np.sqrt(nearest[order])


def bounded_scores(anchors: np.ndarray, parents: np.ndarray, edges: np.ndarray, rows: np.ndarray,
                   needed: Needed) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every anchor of a tree, the places of the rows it needs and their exact scores.

    An anchor's bounds are kept until its last child has taken them over.  Children with few
    descendants go first, so that the bounds of only a few anchors exist at a time.
    """
    norms = np.linalg.norm(rows, axis=1) * (1 + 1e-9)
    children, descendants = [[] for _ in anchors], np.ones(len(anchors), np.int64)
    for place in range(len(anchors) - 1, 0, -1):
        children[parents[place]].append(place)
        descendants[parents[place]] += descendants[place]
    at_root = rows @ anchors[0]
    waiting = [(0, at_root, at_root)]
    while waiting:
        place, low, high = waiting.pop()
        low, high = low - edges[place] * norms, high + edges[place] * norms
        found = np.flatnonzero(needed(place, low - 1e-3, high + 1e-3))
        scores = rows[found] @ anchors[place]
        low[found] = high[found] = scores
        yield place, found, scores
        waiting += [(child, low, high) for child in sorted(children[place], key=lambda c: -descendants[c])]


def _first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores; among equals the smaller id comes first."""
    if len(scores) > n:
        places = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
        return places[np.lexsort((ids[places], -scores[places]))[:n]]
    return np.lexsort((ids, -scores))


def _all_numbers(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def _in_trees(anchors: DataFrame, trees: int) -> DataFrame:
    """Anchors with ``tree, place, parent, edge``."""
    def grow(members: pa.Table) -> pa.Table:
        order, parents, edges = spanning_tree(matrix(members["vector"]))
        grown = members.take(pa.array(order))
        for name, values in (("place", np.arange(len(order))), ("parent", parents), ("edge", edges)):
            grown = grown.append_column(name, pa.array(values))
        return grown

    dealt = anchors.withColumn("tree", F.pmod(F.xxhash64("row"), F.lit(trees)))
    schema = ", ".join(f"{name} {kind}" for name, kind in dealt.dtypes) + ", place long, parent long, edge double"
    return written(dealt.groupBy("tree").applyInArrow(grow, schema), "anchor-trees")


def _searched(anchors: DataFrame, rows: DataFrame, trees: int, shards: int, search: Callable[[pa.Table, pa.Table], list],
              schema: str) -> DataFrame:
    """What ``search`` finds for every tree of anchors in every shard of rows."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = search(anchors.sort_by("place"), candidates) if len(anchors) and len(candidates) else []
        columns = [np.concatenate(column) if found else np.zeros(0, np.int64) for column in zip(*found)] or [np.zeros(0, np.int64)] * len(names)
        return pa.table([pa.array(column, pa.int64()) for column in columns], names=names)

    sharded = rows.select("*", F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"), _all_numbers(trees).alias("tree"))
    return (anchors.select("*", _all_numbers(shards).alias("shard")).groupBy("tree", "shard")
            .cogroup(sharded.groupBy("tree", "shard")).applyInArrow(run, schema))


def _find_positives(n: int) -> Callable[[pa.Table, pa.Table], list]:
    def search(anchors: pa.Table, rows: pa.Table) -> list:
        own, own_label = anchors["row"].to_numpy(), anchors["label"].to_numpy()
        row, ids, label = (rows[c].to_numpy() for c in ("row", "vec_id", "label"))

        def needed(place: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = (label == own_label[place]) & (row != own[place])
            lows = low[same]
            return same & (high >= np.partition(lows, -n)[-n]) if len(lows) > n else same

        found = []
        for place, at, scores in bounded_scores(matrix(anchors["vector"]), anchors["parent"].to_numpy(), anchors["edge"].to_numpy(),
                                                matrix(rows["vector"]), needed):
            best = _first(scores, ids[at], n)
            found.append([np.full(len(best), own[place]), ids[at[best]], scores[best].astype(np.int64)])
        return found

    return search


def _find_negatives(n: int, window: tuple[int, int]) -> Callable[[pa.Table, pa.Table], list]:
    def search(anchors: pa.Table, rows: pa.Table) -> list:
        own, own_label, wanted = anchors["row"].to_numpy(), anchors["label"].to_numpy(), anchors["positive_scores"].to_pylist()
        ids, label = rows["vec_id"].to_numpy(), rows["label"].to_numpy()

        def needed(place: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return ((label != own_label[place]) & (100 * high >= window[0] * min(wanted[place]))
                    & (100 * low <= window[1] * max(wanted[place])))

        found = []
        for place, at, scores in bounded_scores(matrix(anchors["vector"]), anchors["parent"].to_numpy(), anchors["edge"].to_numpy(),
                                                matrix(rows["vector"]), needed):
            for positive in wanted[place]:
                fits = np.flatnonzero((100 * scores >= window[0] * positive) & (100 * scores <= window[1] * positive))
                best = fits[_first(scores[fits], ids[at[fits]], n)]
                found.append([np.full(len(best), own[place]), np.full(len(best), positive), ids[at[best]], scores[best].astype(np.int64)])
        return found

    return search


def _ranked(found: DataFrame, keys: list[str], score: str, vec_id: str, n: int) -> DataFrame:
    """The first ``n`` of all that the shards found for each key."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = 256, n_positives: int = 5, n_negatives: int = 3,
                   window: tuple[int, int] = NEGATIVE_WINDOW, tree_anchors: int = TREE_ANCHORS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The hardest negatives of every anchor and each of its nearest positives.

    ``rows`` has whole numbers ``vec_id`` and ``label``, and ``embedding``; its components count as
    ``floor(scale * x)``.  An anchor's positives are the ``n_positives`` other rows of its label
    with the highest scores; the negatives of a positive are the ``n_negatives`` rows of other
    labels that score highest within ``window`` percent of the positive's score.  Among equal
    scores the smaller ``vec_id`` comes first.  Anchors or positives with fewer such rows get
    all there are; a positive with a negative score has no negatives.

    Rows without id, label or whole vector take no part.  Rows that repeat an id are rows of
    their own.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    kept = with_whole_vectors(rows.filter("vec_id is not null and label is not null"), scale)
    kept = written(kept.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                               F.col("label").cast("long").alias("label"), "vector", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "vectors")
    n_rows, n_anchors = kept.agg(F.count("*"), F.count_if("is_anchor")).first()
    shards, trees = max(1, -(-n_rows // shard_rows)), max(1, -(-n_anchors // tree_anchors))
    anchors, rows = _in_trees(kept.filter("is_anchor").drop("is_anchor"), trees), kept.drop("is_anchor")
    positives = _searched(anchors, rows, trees, shards, _find_positives(n_positives), "anchor long, positive_id long, positive_score long")
    positives = written(_ranked(positives, ["anchor"], "positive_score", "positive_id", n_positives).drop("rank"), "positives")
    wanted = positives.groupBy(F.col("anchor").alias("row")).agg(F.collect_set("positive_score").alias("positive_scores"))
    negatives = _searched(anchors.join(wanted, "row"), rows, trees, shards, _find_negatives(n_negatives, window),
                          "anchor long, positive_score long, negative_id long, negative_score long")
    negatives = _ranked(negatives, ["anchor", "positive_score"], "negative_score", "negative_id", n_negatives)
    return (positives.join(negatives, ["anchor", "positive_score"])
            .join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"))
