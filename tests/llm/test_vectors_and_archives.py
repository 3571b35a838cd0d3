"""Hard negatives, vector codes and web archives against brute force.  All rows are made up for the tests."""

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from secondlife.llm.hard_negatives import bounded_scores, hard_negatives, spanning_tree
from secondlife.llm.vector_codes import vector_codes
from secondlife.llm.warc import build_index, find_captures, read_records, write_archives
from secondlife.session import work_dir

#: Extra columns have names that the operators use themselves.
VECTORS = "vec_id long, label int, embedding array<float>, row string, vector string, tree string, code string"
PAGES = "page_id long, url string, html string, key string, content string, file string"


def vector_rows(n: int, width: int, seed: int) -> list[tuple]:
    luck = np.random.default_rng(seed)
    around = luck.normal(size=(5, width))
    rows = [(k, int(k % 5), [float(x) for x in (around[k % 5] + luck.normal(size=width)) / 4]) for k in range(n)]
    rows += [(n + k, 1, rows[1][2]) for k in range(n // 3)]  # a third of all vectors are equal
    rows += [(3, 3, rows[3][2]), (7, None, rows[0][2]), (8, 2, None), (9, 2, [None] * width), (10, 2, [float("nan")] * width),
             (11, 2, [float("inf")] * width), (12, 4, rows[12][2][:-1])]
    return rows


def usable(rows: list[tuple], scale: int) -> list[tuple]:
    found = [(i, label, [int(np.floor(float(np.float32(x)) * scale)) for x in v]) for i, label, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for *_, v in found)
    return [(i, label, np.array(v + [0] * (width - len(v)))) for i, label, v in found]


def vectors_of(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", "z", "c") for row in rows], VECTORS)


def test_hard_negatives_equal_brute_force(spark):
    rows = vector_rows(150, 6, 1)
    kept = [r for r in usable(rows, 256) if r[1] is not None]
    expected = []
    for k, (anchor, label, vector) in enumerate(kept):
        if anchor % 10:
            continue
        ranked = sorted(((-int(vector @ other), i, n) for n, (i, _, other) in enumerate(kept) if n != k))
        for score, positive, _ in [r for r in ranked if kept[r[2]][1] == label][:5]:
            fits = [r for r in ranked if kept[r[2]][1] != label and 50 * -score <= 100 * -r[0] <= 95 * -score][:3]
            expected += [(anchor, positive, rank + 1, i, -score, -low) for rank, (low, i, _) in enumerate(fits)]
    found = hard_negatives(vectors_of(spark, rows), F.col("vec_id") % 10 == 0, tree_anchors=6, shard_rows=40)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 50


def test_bounds_leave_out_rows_that_cannot_matter():
    luck = np.random.default_rng(2)
    anchors = np.round(luck.normal(size=(40, 8)) + np.repeat([[900.0], [-900.0]], 20, axis=0))
    rows = np.round(luck.normal(size=(500, 8)) * 100)
    order, parents, edges = spanning_tree(anchors)
    anchors, limit, scored = anchors[order], 200_000, 0
    for place, found, scores in bounded_scores(anchors, parents, edges, rows, lambda place, low, high: high >= limit):
        every = rows @ anchors[place]
        assert set(np.flatnonzero(every >= limit)) <= set(found) and (scores == every[found]).all()
        scored += len(found)
    assert scored < 40 * 500 / 2


def test_hard_negatives_of_no_rows(spark):
    rows = vectors_of(spark, [])
    assert hard_negatives(rows, F.col("vec_id") % 10 == 0).count() == 0


def test_vector_codes_equal_brute_force(spark):
    rows = vector_rows(400, 8, 3)
    kept = sorted(((i, label, v.tolist()) for i, label, v in usable(rows, 64)), key=lambda r: (r[0], r[2]))
    parts = np.array([v for *_, v in kept]).reshape(len(kept), 4, 2)
    books = parts[:16].transpose(1, 0, 2).copy()

    def apart(part: int) -> np.ndarray:
        return ((parts[:, part, None] - books[part][None]) ** 2).sum(axis=2)

    for _ in range(4):
        for part in range(4):
            nearest = apart(part).argmin(axis=1)
            for entry in set(nearest):
                books[part, entry] = parts[nearest == entry, part].sum(axis=0) // (nearest == entry).sum()
    expected = sorted((i, "".join(f"{apart(p)[n].argmin():02x}" for p in range(4)), int(sum(apart(p)[n].min() for p in range(4))))
                      for n, (i, *_) in enumerate(kept))
    coded, codebooks = vector_codes(vectors_of(spark, rows), entries=16, scale=64)
    assert (codebooks == books).all()
    found = coded.collect()
    assert sorted((r["row"]["vec_id"], r["code"], r["error"]) for r in found) == expected
    assert {(r["row"]["vector"], r["row"]["code"]) for r in found} == {("y", "c")}


def test_vector_codes_of_no_rows(spark):
    coded, codebooks = vector_codes(vectors_of(spark, []))
    assert coded.count() == 0 and codebooks.size == 0


def archived(spark, pages, **kwargs):
    folder = work_dir(spark, "test-archive")
    rows = spark.createDataFrame([(*page, "x", "y", "z") for page in pages], PAGES)
    return build_index(write_archives(rows, folder), folder, **kwargs), rows


def test_archives_give_back_every_page(spark):
    luck = random.Random(4)
    same = "<p>the same page</p>\r\n\r\nWARC/1.1\r\n"
    pages = [(n, f"https://{'www.' * (n % 2)}site{luck.randint(0, 9)}.example/{n}?q=a b", luck.choice([same, f"page {n} é"])) for n in range(200)]
    pages += [(200 + n, "https://hot.example/", f"version {n}") for n in range(100)]  # a third of all pages have one address
    pages += [(300, None, None), (301, "", ""), (302, "no host\n", None), (303, "https://x.example/" + "long" * 5000, "y" * 3_000_000), (None, "https://x.example/", same)]
    first = {}
    for number, _, html in sorted(pages[:-1]):
        first.setdefault(html or "", number)
    expected = {(number, len((html or "").encode()), base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
                 None if number is None or first[html or ""] == number else first[html or ""]) for number, _, html in pages}
    index, rows = archived(spark, pages, block_lines=7)
    assert len(index.blocks) > 40
    found = read_records(find_captures(index, rows)).collect()
    assert len(found) == len(pages)
    assert {(r["page_id"], r["payload_bytes"], r["payload_digest"], r["refers_to"]) for r in found} == expected
    text = {number: (html or "").encode() for number, _, html in pages}
    assert all(r["payload"] == (text[r["page_id"]] if r["record_type"] == "response" else None) for r in found)


def test_lookup_returns_only_captures_of_the_url(spark):
    index, _ = archived(spark, [(n, f"http://a.example/{n // 3}", f"text {n}") for n in range(60)], block_lines=4)
    asked = spark.createDataFrame([("https://A.example/7#part",), ("http://a.example/7",), ("http://a.example/missing",), (None,)], "url string")
    assert sorted(r["page_id"] for r in read_records(find_captures(index, asked)).collect()) == [21, 22, 23]


def test_archives_of_no_pages(spark):
    index, rows = archived(spark, [])
    assert not index.blocks and read_records(find_captures(index, rows)).count() == 0
