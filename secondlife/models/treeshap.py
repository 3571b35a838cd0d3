"""Exact path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018) for MLlib tree models.

Tree structure (splits, leaf values, node covers) is read from the saved model's
Parquet data: its size depends on the model, never on the data, so it is collected and
shipped to the tasks.  Rows are explained in Arrow batches inside ``mapInPandas``.

The recursion is vectorised over a batch of rows: instead of following the "hot"
branch of each row, both children are visited with a per-row one-fraction (1 where the
row goes that way, 0 where it does not), which is the same algebra with the row's
choice turned into a vector.  Rows that take the same side at every split of a tree get the
same contributions from it, so a task works these out once and looks them up for later rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife.models.boosting import BoostedTrees
from secondlife.session import ship_with_closures, work_dir


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    categories: list
    value: np.ndarray
    cover: np.ndarray
    weight: float

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float(np.sum(self.cover[leaves] / self.cover[0] * self.value[leaves]))


def _tree_from_rows(rows, weight: float, leaf_values: dict | None = None) -> Tree:
    rows = sorted(rows, key=lambda r: r["id"])
    n = len(rows)
    pos = {r["id"]: i for i, r in enumerate(rows)}
    left = np.full(n, -1)
    right = np.full(n, -1)
    feature = np.full(n, -1)
    threshold = np.zeros(n)
    categories = [None] * n
    value = np.zeros(n)
    cover = np.zeros(n)
    leaf_ordinal = 0
    for i, r in enumerate(rows):
        cover[i] = r["impurityStats"][0] if r["impurityStats"] else float(r["rawCount"])
        if r["leftChild"] < 0:
            value[i] = leaf_values[leaf_ordinal] if leaf_values is not None else r["prediction"]
            leaf_ordinal += 1
            continue
        left[i], right[i] = pos[r["leftChild"]], pos[r["rightChild"]]
        s = r["split"]
        feature[i] = s["featureIndex"]
        if s["numCategories"] is not None and s["numCategories"] > 0:
            categories[i] = set(s["leftCategoriesOrThreshold"])
        else:
            threshold[i] = s["leftCategoriesOrThreshold"][0]
    return Tree(left, right, feature, threshold, categories, value, cover, weight)


def _boosted_trees(model: BoostedTrees, leaf_values: dict | None = None) -> list[Tree]:
    """The same trees over the assembled vector, where every category has a slot of 0 or 1."""
    seen = list(model.categories.values())
    first = np.cumsum([0, *seen])
    trees = []
    for column, cut, value, cover in zip(model.column, model.cut, model.value, model.cover):
        node, split, category = np.arange(len(column)), column >= 0, column < len(seen)
        slot = first[np.clip(column, 0, len(seen))] + np.where(category, cut, column - len(seen)).astype(int)
        if leaf_values is not None:
            value = np.array([leaf_values.get(i, 0.0) for i in node])
        trees.append(Tree(np.where(split, 2 * node + 1, -1), np.where(split, 2 * node + 2, -1), np.where(split, slot, -1),
                          np.where(category, 0.5, cut), [None] * len(node), value, cover, 1.0))
    return trees


def load_trees(spark: SparkSession, model, kind: str, leaf_values: dict | None = None) -> list[Tree]:
    """Trees of a fitted GBT or decision-tree regressor, with their ensemble weights."""
    if isinstance(model, BoostedTrees):
        return _boosted_trees(model, leaf_values)
    path = f"{work_dir(spark, 'treeshap')}/model"
    model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    if kind == "gbt":
        weights = list(model.treeWeights)
        rows = data.select("treeID", "nodeData.*").collect()
        by_tree: dict[int, list] = {}
        for r in rows:
            by_tree.setdefault(r["treeID"], []).append(r)
        return [_tree_from_rows(by_tree[i], weights[i]) for i in sorted(by_tree)]
    return [_tree_from_rows(data.collect(), 1.0, leaf_values)]


def _extend(path, zero, one, feature, batch):
    feats, zs, os_, ws = path
    d = len(feats)
    feats = feats + [feature]
    zs = zs + [zero]
    os_ = os_ + [one]
    ws = [w.copy() for w in ws] + [np.ones(batch) if d == 0 else np.zeros(batch)]
    for i in range(d - 1, -1, -1):
        ws[i + 1] += one * ws[i] * (i + 1) / (d + 1)
        ws[i] = zero * ws[i] * (d - i) / (d + 1)
    return feats, zs, os_, ws


def _unwound_sum(path, i):
    feats, zs, os_, ws = path
    depth = len(feats) - 1
    one, zero = os_[i], zs[i]
    nz = one != 0
    safe_one = np.where(nz, one, 1.0)
    next_one = ws[depth].copy()
    total_a = np.zeros_like(next_one)
    total_b = np.zeros_like(next_one)
    for j in range(depth - 1, -1, -1):
        tmp = next_one / ((j + 1) * safe_one)
        total_a += tmp
        next_one = ws[j] - tmp * zero * (depth - j)
        total_b += ws[j] / (zero * (depth - j))
    return np.where(nz, total_a, total_b) * (depth + 1)


def _unwind(path, i):
    feats, zs, os_, ws = path
    depth = len(feats) - 1
    one, zero = os_[i], zs[i]
    nz = one != 0
    safe_one = np.where(nz, one, 1.0)
    next_one = ws[depth].copy()
    new_ws = [w.copy() for w in ws[:depth]]
    for j in range(depth - 1, -1, -1):
        tmp = new_ws[j]
        a = next_one * (depth + 1) / ((j + 1) * safe_one)
        b = tmp * (depth + 1) / (zero * (depth - j))
        next_one = tmp - a * zero * (depth - j) / (depth + 1)
        new_ws[j] = np.where(nz, a, b)
    keep = [k for k in range(depth + 1) if k != i]
    return [feats[k] for k in keep], [zs[k] for k in keep], [os_[k] for k in keep], new_ws


def tree_shap(tree: Tree, x: np.ndarray, phi: np.ndarray) -> None:
    """Add ``tree``'s weighted contributions for every row of ``x`` into ``phi``."""
    batch = x.shape[0]

    def recurse(node, path, zero, one, feature):
        path = _extend(path, zero, one, feature, batch)
        if tree.left[node] < 0:
            feats, zs, os_, _ = path
            for i in range(1, len(feats)):
                w = _unwound_sum(path, i)
                phi[:, feats[i]] += tree.weight * w * (os_[i] - zs[i]) * tree.value[node]
            return
        f = tree.feature[node]
        if tree.categories[node] is not None:
            goes_left = np.isin(x[:, f], list(tree.categories[node])).astype(float)
        else:
            goes_left = (x[:, f] <= tree.threshold[node]).astype(float)
        in_zero, in_one = 1.0, np.ones(batch)
        if f in path[0]:
            k = path[0].index(f)
            in_zero, in_one = path[1][k], path[2][k]
            path = _unwind(path, k)
        c = tree.cover[node]
        recurse(tree.left[node], path, tree.cover[tree.left[node]] / c * in_zero, in_one * goes_left, f)
        recurse(tree.right[node], path, tree.cover[tree.right[node]] / c * in_zero, in_one * (1 - goes_left), f)

    recurse(0, ([], [], [], []), 1.0, np.ones(batch), -1)


class _KnownSides:
    """Contributions of one tree for each set of sides that rows have taken at its splits so far."""

    def __init__(self, tree: Tree):
        self.tree = tree
        self.splits = np.flatnonzero(tree.left >= 0)
        self.features = np.unique(tree.feature[self.splits])
        self.place: dict[bytes, int] = {}
        self.found = np.zeros((0, len(self.features)))

    def add(self, x: np.ndarray, phi: np.ndarray) -> None:
        """Add the tree's contributions for every row of ``x`` into ``phi``."""
        if not len(self.splits):
            return
        tree, sides = self.tree, np.empty((len(self.splits), len(x)), bool)
        for side, node in zip(sides, self.splits):
            values = x[:, tree.feature[node]]
            side[:] = values <= tree.threshold[node] if tree.categories[node] is None else np.isin(values, list(tree.categories[node]))
        bits = np.packbits(sides, axis=0)
        words = np.zeros((-(-len(bits) // 8) * 8, len(x)), np.uint8)
        words[:len(bits)] = bits
        keys = np.ascontiguousarray(words.T).view(np.uint64)
        _, first, group = np.unique(keys[:, 0] if keys.shape[1] == 1 else keys, axis=0, return_index=True, return_inverse=True)
        names = [key.tobytes() for key in keys[first]]
        new = [i for i, name in enumerate(names) if name not in self.place]
        if new:
            made = np.zeros((len(new), x.shape[1]))
            tree_shap(tree, x[first[new]], made)
            self.place.update((names[i], len(self.found) + n) for n, i in enumerate(new))
            self.found = np.concatenate([self.found, made[:, self.features]])
        phi[:, self.features] += self.found[[self.place[name] for name in names]][group.ravel()]


def explain(rows: DataFrame, key: str, trees: list[Tree], names: list[str]) -> DataFrame:
    """(key, feature, contribution) for every non-zero contribution, plus a '(base)' row
    per key holding the shared base value."""
    base = float(sum(t.weight * t.expected_value() for t in trees))
    width = len(names)
    vec = rows.select(F.col(key).cast("long").alias("key"), vector_to_array("features").alias("x"))

    def per_batch(batches):
        known = [_KnownSides(t) for t in trees]
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy())
            phi = np.zeros((x.shape[0], width))
            for tree in known:
                tree.add(x, phi)
            rows_i, cols_i = np.nonzero(phi)
            keys = pdf["key"].to_numpy()
            yield pd.DataFrame({"key": np.concatenate([keys[rows_i], keys]),
                                "slot": np.concatenate([cols_i, np.full(len(keys), width)]),
                                "contribution": np.concatenate([phi[rows_i, cols_i], np.full(len(keys), base)])})

    out = vec.mapInPandas(per_batch, "key long, slot long, contribution double")
    named = F.array(*[F.lit(name) for name in [*names, "(base)"]])
    return out.select(F.col("key").alias(key), F.get(named, F.col("slot")).alias("feature"), "contribution")


ship_with_closures(__import__(__name__, fromlist=["tree_shap"]))
