"""Vector codes: every part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are refined in rounds of assignment and averaging.  The vectors of a batch lie in
metric trees, one for each part position, which are built from the middle out: distant points
become anchors that gather the points around them, anchors are merged upwards into larger
balls, and large anchors are divided again.  A ball keeps the sum and count of its points.

A round sends the codebook down every tree.  A ball inherits the entries that may be nearest
to one of its points, and drops those that are farther than another one for all of them.  If
one entry is left, it owns the ball, and the kept sum and count stand for all its points.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondlife.llm.tables import written
from secondlife.llm.vectors import matrix, with_whole_vectors

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Points of a ball that isn't divided further.
LEAF_POINTS = 24
_STORED = ("places", "points", "shape", "centers", "totals")


@dataclass
class Ball:
    """Points ``order[start:end]`` of a tree, within ``radius`` of ``center``."""

    start: int
    end: int
    center: np.ndarray
    radius: float
    total: np.ndarray
    children: tuple[int, int] | None = None


def _gather(points: np.ndarray, anchors: int) -> np.ndarray:
    """The anchor of each point, for up to so many anchors: each new one is the point farthest from its anchor."""
    pivots, owner = [0], np.zeros(len(points), np.int64)
    away = np.linalg.norm(points - points[0], axis=1)
    while len(pivots) < anchors and away.max() > 0:
        new = int(away.argmax())
        half_way = np.linalg.norm(points[pivots] - points[new], axis=1) / 2
        near = np.flatnonzero(away >= half_way[owner])  # others can't be nearer to the new anchor
        apart = np.linalg.norm(points[near] - points[new], axis=1)
        won = apart < away[near]
        owner[near[won]], away[near[won]] = len(pivots), apart[won]
        pivots.append(new)
    return owner


def grow_tree(points: np.ndarray) -> tuple[np.ndarray, list[Ball]]:
    """The order of the points in the tree, and its balls; the last ball holds all points."""
    balls: list[Ball] = []

    def ball(members: np.ndarray, start: int) -> tuple[int, np.ndarray]:
        """Adds the ball of ``members`` and all balls in it; its number, and the members in the order of the tree."""
        own = points[members]
        owner = _gather(own, int(np.ceil(np.sqrt(len(members))))) if len(members) > LEAF_POINTS else np.zeros(len(members), np.int64)
        groups = [members[owner == k] for k in range(owner.max() + 1)]
        if len(groups) == 1:
            center = own.mean(axis=0)
            balls.append(Ball(start, start + len(own), center, float(np.linalg.norm(own - center, axis=1).max()), own.sum(axis=0)))
            return len(balls) - 1, members
        centers = np.array([points[g].mean(axis=0) for g in groups])
        radii = np.array([np.linalg.norm(points[g] - c, axis=1).max() for g, c in zip(groups, centers, strict=True)])
        merges, trees = _merge_order(centers, radii, np.array([len(g) for g in groups], float)), {}
        sequence = _leaves(merges, len(groups))
        ordered = []
        for k in sequence:
            trees[k], part = ball(groups[k], start + sum(map(len, ordered)))
            ordered.append(part)
        members = np.concatenate(ordered)
        for n, (a, b) in enumerate(merges):
            left, right = balls[trees[a]], balls[trees[b]]
            first, last, total = min(left.start, right.start), max(left.end, right.end), left.total + right.total
            center = total / (last - first)
            radius = float(np.linalg.norm(points[members[first - start:last - start]] - center, axis=1).max())
            balls.append(Ball(first, last, center, radius, total, (trees[a], trees[b])))
            trees[len(groups) + n] = len(balls) - 1
        return len(balls) - 1, members

    _, order = ball(np.arange(len(points)), 0)
    return order, balls


def _merge_order(centers: np.ndarray, radii: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Pairs to merge until one ball is left, each time the two that fit in the smallest ball; merged ones get new numbers."""
    centers, radii, sizes, names, merges = centers.copy(), radii.copy(), sizes.copy(), list(range(len(radii))), []
    apart = np.linalg.norm(centers[:, None] - centers[None], axis=2) + radii[:, None] + radii[None]
    np.fill_diagonal(apart, np.inf)
    for n in range(len(radii) - 1):
        a, b = np.unravel_index(apart.argmin(), apart.shape)
        merges.append((names[a], names[b]))
        names[a], radii[a] = len(radii) + n, apart[a, b] / 2
        centers[a] = (centers[a] * sizes[a] + centers[b] * sizes[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        alone = np.isinf(apart[a])
        apart[a] = apart[:, a] = np.where(alone, np.inf, np.linalg.norm(centers - centers[a], axis=1) + radii + radii[a])
        apart[b] = apart[:, b] = np.inf
    return merges


def _leaves(merges: list[tuple[int, int]], groups: int) -> list[int]:
    """The first ``groups`` numbers, so that whatever is merged stands side by side."""
    waiting, found = [groups + len(merges) - 1], []
    while waiting:
        k = waiting.pop()
        if k < groups:
            found.append(k)
        else:
            waiting += merges[k - groups]
    return found


def owned(balls: list[Ball], points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[Ball, int | np.ndarray]]:
    """Balls that hold every point once, each with the entry nearest to all its points, or with one entry for each point.

    ``points`` are in the order of the tree.  Of equally near entries the first one counts.
    """
    between = np.linalg.norm(entries[:, None] - entries[None], axis=2)
    lengths = (entries ** 2).sum(axis=1)
    waiting = [(len(balls) - 1, np.arange(len(entries)))]
    while waiting:
        number, candidates = waiting.pop()
        ball = balls[number]
        apart = ((entries[candidates] - ball.center) ** 2).sum(axis=1)
        nearest = int(apart.argmin())
        reach = 2 * ball.radius * between[candidates[nearest], candidates]
        candidates = candidates[apart - apart[nearest] <= reach + 1e-9 * (1 + apart)]
        if len(candidates) == 1:
            yield ball, int(candidates[0])
        elif ball.children:
            waiting += [(child, candidates) for child in ball.children]
        else:
            scores = lengths[candidates] - 2 * (points[ball.start:ball.end] @ entries[candidates].T)
            yield ball, candidates[scores.argmin(axis=1)]


def _plant(parts: int):
    """Batches of ``row, vector`` become one row each: all rows, and the points and balls of each part."""
    stored = pa.list_(pa.struct([(name, pa.binary()) for name in _STORED]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            whole = matrix(batch.column(1))
            forest = []
            for points in np.split(whole, parts, axis=1):
                order, balls = grow_tree(points)
                plain = np.array([(b.start, b.end, b.radius, *(b.children or (-1, -1))) for b in balls])
                forest.append({"places": order.astype("<i4").tobytes(), "points": points[order].astype("<i8").tobytes(), "shape": plain.tobytes(),
                               "centers": np.array([b.center for b in balls]).tobytes(), "totals": np.array([b.total for b in balls]).tobytes()})
            rows = batch.column(0)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.array([forest], stored)],
                                             names=["rows", "forest"])
    return run


def _tree(stored: dict, width: int) -> tuple[np.ndarray, np.ndarray, list[Ball]]:
    """Places, points and balls of a stored tree."""
    centers, totals = (np.frombuffer(stored[k]).reshape(-1, width) for k in ("centers", "totals"))
    balls = [Ball(int(start), int(end), center, radius, total, (int(left), int(right)) if left >= 0 else None) for
             (start, end, radius, left, right), center, total in zip(np.frombuffer(stored["shape"]).reshape(-1, 5), centers, totals, strict=True)]
    return np.frombuffer(stored["places"], "<i4"), np.frombuffer(stored["points"], "<i8").reshape(-1, width).astype(float), balls


def _averages(forests: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after each entry is replaced by the rounded-down average of the parts that are nearest to it."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(codebooks.shape), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for forest in batch.column(0):
                for part, stored in enumerate(forest.as_py()):
                    _, points, balls = _tree(stored, width)
                    for ball, entry in owned(balls, points, codebooks[part]):
                        if isinstance(entry, int):
                            totals[part, entry] += ball.total
                            counts[part, entry] += ball.end - ball.start
                        else:
                            np.add.at(totals[part], entry, points[ball.start:ball.end])
                            np.add.at(counts[part], entry, 1)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                                          pa.array(list(totals[part, entry].astype(np.int64)), pa.list_(pa.int64()))],
                                         names=["part", "entry", "size", "total"])

    sums = [F.sum(F.col("total")[n]).alias(f"_{n}") for n in range(width)]
    found = (forests.select("forest").mapInArrow(add, "part long, entry long, size long, total array<long>")
             .groupBy("part", "entry").agg(F.sum("size"), *sums).collect())
    codebooks = codebooks.copy()
    for part, entry, size, *total in found:
        codebooks[part, entry] = [t // size for t in total]
    return codebooks


def vector_codes(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                 scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component).

    ``rows`` has ``vec_id`` and ``embedding``; components count as ``floor(scale * x)``, and
    vectors are cut into ``parts`` equal consecutive parts.  Codebooks start as the parts of the
    ``entries`` smallest ids (at most 256) and are averaged ``rounds`` times, rounded down; an entry
    that is nearest to no part stays.  Of equally near entries the first one counts.

    Returns ``row`` (all columns of the input but the vector, as one struct), ``code`` (two hex
    digits for each part) and ``error`` (squared distance to the chosen entries).  Rows whose
    vector is null or has a null or non-finite component are left out; repeated rows are coded
    alike.  Without any vector, the codebooks are empty.
    """
    others = F.struct(*(c for c in rows.columns if c != "embedding")).alias("row")
    kept = with_whole_vectors(rows.select(others, "vec_id", "embedding"), scale, parts=parts)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first:
        empty = kept.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).limit(0)
        return empty, np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array([r[0] for r in first], float).reshape(len(first), parts, -1).transpose(1, 0, 2)
    row_type = kept.schema["row"].dataType.simpleString()
    tree_type = "array<struct<" + ",".join(f"{name}:binary" for name in _STORED) + ">>"
    forests = written(kept.select("row", "vector").mapInArrow(_plant(parts), f"rows array<{row_type}>, forest {tree_type}"), "metric-trees")
    for _ in range(rounds):
        codebooks = _averages(forests, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                members = batch.column(0).slice(n, 1).flatten()
                codes, errors = np.zeros((len(members), parts), np.uint8), np.zeros(len(members))
                for part, stored in enumerate(batch.column(1)[n].as_py()):
                    places, points, balls = _tree(stored, codebooks.shape[2])
                    for ball, entry in owned(balls, points, codebooks[part]):
                        codes[places[ball.start:ball.end], part] = entry
                    errors[places] += ((points - codebooks[part][codes[places, part]]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([members, pa.array([code.tobytes().hex() for code in codes]), pa.array(errors.astype(np.int64))],
                                                 names=["row", "code", "error"])

    return forests.mapInArrow(encode, f"row {row_type}, code string, error long"), codebooks.astype(np.int64)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
