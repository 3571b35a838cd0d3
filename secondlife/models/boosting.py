"""Boosted regression trees over categories and numbers, grown with one Spark job per tree level.

The trees split as on the assembled one-hot vector: a category column by "is this value or not", a
number column at a cut.  The sums behind every such split are read from one count per category, so a
row costs one addition per column and level, however many categories (phone models) there are.
Rows that no split can tell apart, such as phones of one model and grade bought in the same weeks, are
added up once before the first tree.  Tasks add up the rest; only sums, bounded by categories and cuts,
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife.session import ship_with_closures

#: Number columns are cut at most so often, between values found at this many equal shares of the rows.
MAX_CUTS = 63
SHARES = 2000
#: So many partial sums are added up by the driver; more are first added up in tasks.
PARTIAL_SUMS = 64
#: A task adds up so many entries at least; starting more tasks takes longer than the sums do.
LEAST_ENTRIES = 100_000
#: After so many trees, what is left over is worked out from the labels again.
FRESH_START = 10
#: Gains that differ by less than this share are equal.
EQUAL_GAIN = 1e-9


@dataclass
class BoostedTrees:
    """Trees in heap order (children of node i are 2i+1 and 2i+2), one row of each array per tree.

    ``categories`` has the columns of category numbers with how many were seen, ``numbers`` those after
    them.  ``column`` is the position of the split column, -1 in leaves.  Rows go right where a category
    equals ``cut``, or a number exceeds it."""
    categories: dict[str, int]
    numbers: list[str]
    column: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def prediction(self) -> Column:
        """The sum of all trees' values."""
        return self._scored("double", lambda x: sum(v[leaf_of(x, c, t, len(self.categories))]
                                                    for c, t, v in zip(self.column, self.cut, self.value)))

    def leaf(self) -> Column:
        """The leaf of the first tree that a row falls into."""
        return self._scored("long", lambda x: leaf_of(x, self.column[0], self.cut[0], len(self.categories)))

    def _scored(self, kind: str, score) -> Column:
        @F.pandas_udf(kind)
        def scored(x: pd.DataFrame) -> pd.Series:
            return pd.Series(score(x.to_numpy(float).T))

        return scored(F.struct(*[F.col(c).cast("double") for c in [*self.categories, *self.numbers]]))

    def save(self, spark: SparkSession, path: str) -> None:
        nodes = [(tree, node, int(self.column[tree, node]), *[float(a[tree, node]) for a in (self.cut, self.value, self.cover)])
                 for tree, node in np.ndindex(self.column.shape)]
        spark.createDataFrame(nodes, "tree int, node int, column int, cut double, value double, cover double") \
            .coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, categories: dict[str, int], numbers: list[str]) -> "BoostedTrees":
        nodes = spark.read.parquet(path).toPandas().sort_values(["tree", "node"])
        shape = nodes["tree"].max() + 1, nodes["node"].max() + 1
        return cls(categories, numbers, *[nodes[c].to_numpy().reshape(shape) for c in ("column", "cut", "value", "cover")])


def leaf_of(x: np.ndarray, column: np.ndarray, cut: np.ndarray, n_categories: int) -> np.ndarray:
    """The node at which each row stops; ``x`` has one row per column."""
    rows = np.arange(x.shape[1])
    node = np.zeros(x.shape[1], dtype=np.int64)
    for _ in range(len(column).bit_length() - 1):
        at, limit = column[node], cut[node]
        if (at < 0).all():
            break
        found = x[at, rows]
        right = np.where(at < n_categories, found == limit, found > limit)
        node = np.where(at < 0, node, 2 * node + 1 + right)
    return node


def _cuts(values: list[float]) -> np.ndarray:
    """Cuts halfway between neighbouring values; if there are too many values, about equal shares of the rows apart.

    A value that many rows have takes several shares, and the cuts after it lie closer, as in MLlib."""
    found, counts = np.unique(values, return_counts=True)
    halfway = (found[1:] + found[:-1]) / 2
    if len(halfway) <= MAX_CUTS:
        return halfway
    upto = counts.cumsum()
    share = target = len(values) / (MAX_CUTS + 1)
    kept = []
    for i, cut in enumerate(halfway):
        if abs(upto[i] - target) < abs(upto[i + 1] - target):
            kept.append(cut)
            target += share
    return np.array(kept)


def _packed(sizes: np.ndarray) -> list[list[int]]:
    """Columns dealt to 64-bit numbers, each wide enough for every combination of its columns' codes."""
    dealt, room = [[]], 2 ** 63
    for column, size in enumerate(int(s) for s in sizes):
        if room < size:
            dealt.append([])
            room = 2 ** 63
        dealt[-1].append(column)
        room //= size
    return dealt


def _coded(rows: DataFrame, label: str, columns: list[str], cuts: list[np.ndarray], sizes: np.ndarray):
    """Batches of (codes per column, rows, sum of labels), one entry for all rows that no split can tell apart.

    Categories are coded by number, numbers by how many cuts they exceed."""
    n_categories, dealt, code = len(columns) - len(cuts), _packed(sizes), np.min_scalar_type(int(sizes.max()))
    keys = [f"key{i}" for i in range(len(dealt))]

    def encode(frames):
        for frame in frames:
            x = frame.to_numpy(float).T
            codes = [*x[:n_categories].astype(np.int64), *[np.searchsorted(c, v) for c, v in zip(cuts, x[n_categories:-1])]]
            found = {}
            for key, own in zip(keys, dealt):
                found[key] = np.zeros(len(frame), np.int64)
                for column in own:
                    found[key] = found[key] * sizes[column] + codes[column]
            yield pd.DataFrame({**found, "label": x[-1]})

    def decode(frames):
        for frame in frames:
            codes = np.empty((len(columns), len(frame)), code)
            for key, own in zip(keys, dealt):
                left = frame[key].to_numpy()
                for column in reversed(own):
                    left, codes[column] = np.divmod(left, sizes[column])
            yield pd.DataFrame({"codes": [codes.tobytes()], "rows": [frame["rows"].to_numpy(float).tobytes()],
                                "label": [frame["label"].to_numpy(float).tobytes()]})

    coded = (rows.select(*[F.col(c).cast("double") for c in [*columns, label]])
             .mapInPandas(encode, ", ".join(f"{k} long" for k in keys) + ", label double")
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum("label").alias("label"))
             .mapInPandas(decode, "codes binary, rows binary, label binary")
             .repartition(rows.sparkSession.sparkContext.defaultParallelism))
    width = len(columns)
    return coded.rdd.map(lambda r: (np.frombuffer(r["codes"], code).reshape(width, -1), np.frombuffer(r["rows"]), np.frombuffer(r["label"])))


def _level_sums(column, cut, n_categories, first, nodes, offsets, sizes):
    """A function that adds up rows and labels per node of one level and slot (category, or range between cuts)."""
    def add_up(batches):
        total = np.zeros((2, nodes, int(sizes.sum())))
        for codes, rows, rest in batches:
            node = leaf_of(codes, column, cut, n_categories) - first
            if node.size and node.min() < 0:
                inside = node >= 0
                codes, rows, rest, node = codes[:, inside], rows[inside], rest[inside], node[inside]
            for own, start, size in zip(codes, offsets, sizes):
                at = node * size + own
                for part, weight in zip(total, (rows, rest)):
                    part[:, start:start + size] += np.bincount(at, weight, nodes * size).reshape(nodes, size)
        yield total

    return add_up


def _grown(rest, sizes: np.ndarray, n_categories: int, max_depth: int, min_rows: int):
    """One tree over what is ``rest`` to explain: its columns, cuts (in codes), mean rests and row counts per node."""
    offsets = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    column, cut, sums = np.full(2 ** (max_depth + 1) - 1, -1), np.zeros(2 ** (max_depth + 1) - 1), np.zeros((2, 2 ** (max_depth + 1) - 1))
    for depth in range(max_depth):
        first, nodes = 2 ** depth - 1, 2 ** depth
        add_up = _level_sums(column, cut, n_categories, first, nodes, offsets, sizes)
        right = rest.mapPartitions(add_up).treeReduce(np.add, 1 if rest.getNumPartitions() <= PARTIAL_SUMS else 2)
        if depth == 0:
            sums[:, 0] = right[:, 0, :sizes[0]].sum(axis=-1)
        whole = sums[:, first:first + nodes, None]
        for start, size in zip(offsets[n_categories:], sizes[n_categories:]):
            right[:, :, start:start + size] = whole - right[:, :, start:start + size].cumsum(axis=-1)
        left = whole - right
        split = (left[0] >= min_rows) & (right[0] >= min_rows)
        count = lambda part: np.maximum(part[0], 1)
        gain = np.where(split, left[1] ** 2 / count(left) + right[1] ** 2 / count(right) - whole[1] ** 2 / count(whole), 0)
        # Splits that part the rows alike differ by rounding only: the first of them is taken.
        for k, best in enumerate((gain >= gain.max(axis=1, keepdims=True) * (1 - EQUAL_GAIN)).argmax(axis=1)):
            if gain[k, best] > 0:
                node = first + k
                column[node], cut[node] = owner[best], best - offsets[owner[best]]
                sums[:, 2 * node + 1], sums[:, 2 * node + 2] = left[:, k, best], right[:, k, best]
    return column, cut, sums[1] / np.maximum(sums[0], 1), sums[0]


def fit_boosted_trees(rows: DataFrame, label: str, categories: dict[str, int], numbers: list[str], max_iter: int = 1,
                      max_depth: int = 5, step_size: float = 1.0, min_rows: int = 1) -> BoostedTrees:
    """Fits trees to the squared error, each to what the ones before left over.

    ``categories`` has the columns of category numbers with their counts.  As in MLlib, the first tree
    counts in full and later ones follow the slope of the error, twice what is left over, by ``step_size``."""
    columns, n = [*categories, *numbers], len(categories)
    shares = F.array(*[F.lit(i / SHARES) for i in range(SHARES + 1)])
    found = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 10_000) for c in numbers]).first()
    cuts = [_cuts(values) for values in found]
    sizes = np.array([*[seen + 1 for seen in categories.values()], *[len(c) + 1 for c in cuts]])
    coded = _coded(rows, label, columns, cuts, sizes).persist(StorageLevel.MEMORY_AND_DISK)
    tasks = max(1, coded.map(lambda batch: len(batch[1])).sum() // LEAST_ENTRIES)
    labels = coded.coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK) if tasks < coded.getNumPartitions() else coded
    rest, before, trees, real_cuts = labels, None, [], []
    for i in range(max_iter):
        column, cut, value, cover = _grown(rest, sizes, n, max_depth, min_rows)
        trees.append((column, cut, value * (2 * step_size if i else 1.0), cover))
        real_cuts.append([cuts[c - n][int(k)] if c >= n else k for c, k in zip(column, cut)])
        if before not in (None, labels):
            before.unpersist()
        before = rest
        if i + 1 < max_iter:
            # Now and then from the labels again, so that a lost batch never takes more than a few steps to make anew.
            rest = _left_over(labels, trees, n) if i % FRESH_START == 0 else _left_over(rest, trees[-1:], n)
            rest.persist(StorageLevel.MEMORY_AND_DISK)
    for kept in (before, labels, coded):
        kept.unpersist()
    column, _, value, cover = map(np.array, zip(*trees))
    return BoostedTrees(categories, numbers, column, np.array(real_cuts), value, cover)


def _left_over(rest, trees, n_categories):
    """What ``trees`` leave of ``rest`` to explain."""
    return rest.map(lambda b: (b[0], b[1], b[2] - b[1] * sum(value[leaf_of(b[0], column, cut, n_categories)]
                                                             for column, cut, value, _ in trees)))


ship_with_closures(__import__(__name__, fromlist=["leaf_of"]))
