"""Passages that repeat across documents, found with merged Burrows-Wheeler transforms.

Two steps bring together what can be equal.  Winnowing picks anchors, so that equal 50-byte
strings hold the same anchor; anchors seen in one document only are dropped.  The bytes
around every other anchor go to the bucket of that anchor.  In a bucket, the strings are
dealt to shards, each with a Burrows-Wheeler transform.  The transforms are merged by
refining their interleave: after ``k`` rounds suffixes are in the order of their first ``k``
symbols, and the blocks of that order are the common prefixes.  A symbol is a run of five
bytes, so after ten rounds each block is one repeated string of 50 bytes, and the smallest
document in it keeps its copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secondlife.llm.tables import written
from secondlife.llm.texts import add_text_columns, mixed

#: Bytes of a repeated string, and of the grams that anchors are picked from.
LENGTH, GRAM = 50, 16
BEFORE = LENGTH - GRAM
CONTEXT = BEFORE + LENGTH
#: Bytes that UTF-8 never has: the end of a string, and what lies outside a document.
END, OUTSIDE = 0xFE, 0xFF
#: Bytes of a symbol of the transforms; LENGTH is a multiple of it.
SYMBOL = 5
#: Bytes of texts whose anchors are picked together: few enough for a processor's cache.
CHUNK_BYTES = 1 << 16
#: Text bytes for each bucket, and strings of one merge.
BUCKET_BYTES, MERGED_STRINGS = 4_000_000, 1_500
#: Bytes of the filter of shared anchors for each byte of text, and at most; and how many bits mark an anchor.
FILTER_SHARE, FILTER_BYTES, ANCHOR_BITS = 1 / 32, 256 << 20, 4


def anchors(texts: list[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
    """Grams with the smallest hash in some run of 50 bytes of a text, for some texts at a time.

    Yields the texts' bytes, with OUTSIDE around each, and the smallest hash of the run from each byte; then per
    anchor its place there, its text and its place in the text."""
    found, size, first = [], 0, 0
    for n, text in enumerate(texts, 1):
        found.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(found[-1])
        if size >= CHUNK_BYTES or n == len(texts):
            letters, least, places, own, starts = _anchors_of(found)
            yield letters, least, places, own + first, starts
            found, size, first = [], 0, n


def _anchors_of(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    gap = bytes([OUTSIDE]) * LENGTH
    letters = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    ends = np.cumsum([LENGTH + len(text) for text in texts])
    hashed = _gram_hashes(letters, slice(0, len(letters) - GRAM + 1))
    short = _short(hashed)
    least = _sliding(np.minimum, short)
    # Runs and grams that are not inside one text have no anchors.
    least[:LENGTH] = 0
    outside = (ends[:, None] + np.arange(1 - LENGTH, LENGTH)).ravel()
    least[outside[outside < len(least)]] = 0
    short[:LENGTH] = 1
    outside = (ends[:, None] + np.arange(1 - GRAM, LENGTH)).ravel()
    short[outside[outside < len(short)]] = 1
    edge = np.zeros(BEFORE, np.uint32)
    places = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge])) == short)
    own = np.searchsorted(ends, places, "right")
    return letters, least, places, own, places - (ends - [len(text) for text in texts])[own]


def _short(hashed: np.ndarray) -> np.ndarray:
    return (hashed >> np.uint64(32)).astype(np.uint32)


def contexts_of(letters: np.ndarray, least: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The bytes around each anchor that belong to 50-byte strings in which it has the smallest hash; OUTSIDE elsewhere.

    Equal strings have their smallest hash at the same place, so it is enough to compare each around that anchor."""
    around = np.lib.stride_tricks.sliding_window_view
    chosen = around(least, BEFORE + 1)[places - BEFORE] == _short(_gram_hashes(letters, places))[:, None]
    first = chosen.argmax(axis=1).astype(np.uint8)[:, None]
    width = (chosen.sum(axis=1) + LENGTH - 1).astype(np.uint8)[:, None]
    return np.where(np.arange(CONTEXT, dtype=np.uint8) - first < width, around(letters, CONTEXT)[places - BEFORE], np.uint8(OUTSIDE))


def _gram_hashes(letters: np.ndarray, places: slice | np.ndarray) -> np.ndarray:
    """Hashes of the grams at ``places``."""
    eight = np.lib.stride_tricks.as_strided(letters[:8].view("<u8"), (len(letters) - 7,), (1,))
    return eight[places] * np.uint64(0x9E3779B97F4A7C15) ^ eight[8:][places] * np.uint64(0xC2B2AE3D27D4EB4F)


def _sliding(best: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``best`` of every run of BEFORE + 1 values."""
    width = 1
    while 2 * width <= BEFORE + 1:
        values = best(values[:-width], values[width:])
        width *= 2
    rest = BEFORE + 1 - width
    return best(values[:-rest], values[rest:]) if rest else values


def transform(rank: np.ndarray) -> np.ndarray:
    """The sorted order of all rotations of distinct, equally long strings that end in END.

    ``rank`` has the rank of the symbol from each place.  Ranks of neighbours make ranks of longer and longer runs."""
    width = SYMBOL
    while True:
        bits = max(1, int(rank.max()).bit_length())
        keys = rank.astype(np.uint64)
        for n in range(1, 64 // bits):
            keys = keys << np.uint64(bits) | np.roll(rank, -n * width, axis=1)
        width *= 64 // bits
        order = np.argsort(keys, axis=None)
        if width >= rank.shape[1]:
            return order
        flat = keys.ravel()[order]
        found = np.empty(len(flat), np.uint64)
        found[order] = np.concatenate([[0], np.cumsum(flat[1:] != flat[:-1])]).astype(np.uint64)
        rank = found.reshape(rank.shape)


def _gram_keys(strings: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` (up to 8) bytes from each place of each string, read in a circle, as a number."""
    keys = np.zeros(strings.shape, np.uint64)
    for n in range(size):
        keys = keys << np.uint64(8) | np.roll(strings, -n, axis=1)
    return keys


def merge(transforms: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The interleave of several transforms, sorted by ``rounds`` symbols: shard and block of each suffix.

    A transform holds the symbol before each of its sorted suffixes.  A round reads these
    symbols in the order so far and sorts them stably: suffixes one symbol longer then stand
    in order.  Suffixes of one block share their first ``rounds`` symbols.
    """
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint8), [len(t) for t in transforms])
    block = np.zeros(len(shard), np.int32)
    before = np.empty(len(shard), np.result_type(*transforms))
    for _ in range(rounds):
        for n, own in enumerate(transforms):
            before[shard == n] = own
        order = np.argsort(before, kind="stable")
        shard, block, symbols = shard[order], block[order], before[order]
        new = (block[1:] != block[:-1]) | (symbols[1:] != symbols[:-1])
        block = np.concatenate([[0], np.cumsum(new, dtype=np.int32)]).astype(np.int32)
    return shard, block


def first_documents(contexts: np.ndarray, documents: np.ndarray, shards: int = 2) -> np.ndarray:
    """For each start in each of some distinct contexts, the smallest document with the same 50 bytes."""
    strings = np.column_stack([contexts, np.full(len(contexts), END, np.uint8)])
    known, symbols = np.unique(_gram_keys(strings, SYMBOL), return_inverse=True)
    ranks = symbols.reshape(strings.shape).astype(np.uint64)
    symbols = np.roll(ranks.astype(np.min_scalar_type(len(known))), SYMBOL, axis=1)
    parts = [part for part in np.array_split(np.arange(len(strings)), shards) if len(part)]
    orders = [transform(ranks[part]) for part in parts]
    shard, block = merge([symbols[part].ravel()[order] for part, order in zip(parts, orders, strict=True)], LENGTH // SYMBOL)
    suffix = np.empty(len(shard), np.int64)
    for n, (part, order) in enumerate(zip(parts, orders, strict=True)):
        suffix[shard == n] = order + part[0] * strings.shape[1]
    starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
    least = np.minimum.reduceat(documents[suffix // strings.shape[1]], starts)[block]
    found = np.empty(strings.size, documents.dtype)
    found[suffix] = least
    return found.reshape(strings.shape)[:, :CONTEXT - LENGTH + 1]


def _spans(rows: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Key, first and end byte of the bytes covered by strings that start where ``rows`` is true."""
    edges = np.diff(np.pad(rows, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    return np.column_stack([keys[row], starts[row] + first, starts[row] + end - 1 + LENGTH])


def _hashed(rows: np.ndarray) -> np.ndarray:
    """64-bit hashes of rows of bytes."""
    parts = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))).view("<u8")
    hashed = np.zeros(len(rows), np.uint64)
    for n in range(parts.shape[1]):
        hashed = mixed(hashed + parts[:, n])
    return hashed


def _same_context(contexts: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row of each distinct context, the distinct context of each row, and its smallest document."""
    _, first, group = np.unique(_hashed(contexts), return_index=True, return_inverse=True)
    least = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(least, group, documents)
    return first, group, least


def _may_repeat(contexts: np.ndarray) -> np.ndarray:
    """Whether some 50 bytes of a context can stand at the same place of another one.

    Strings that start at one of seven neighbouring places all hold the same 44 bytes, so a
    context that shares none of these runs repeats nothing and needs no merge.
    """
    found = np.zeros(len(contexts), bool)
    for start in range(0, BEFORE + 1, 7):
        inside = np.flatnonzero((contexts[:, start + 6] != OUTSIDE) & (contexts[:, start + LENGTH - 1] != OUTSIDE))
        _, run, times = np.unique(_hashed(contexts[inside, start + 6:start + LENGTH]), return_inverse=True, return_counts=True)
        found[inside] |= times[run] > 1
    return found


def _inside(contexts: np.ndarray) -> np.ndarray:
    """Whether the 50 bytes from each start lie within the document."""
    outside = np.pad(np.cumsum(contexts == OUTSIDE, axis=1, dtype=np.int16), ((0, 0), (1, 0)))
    return outside[:, LENGTH:] == outside[:, :-LENGTH]


def _repeated_in(contexts: np.ndarray, documents: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Spans of the strings around shared anchors that also start in a smaller document."""
    first, group, least = _same_context(contexts, documents)
    unique = contexts[first]
    _, anchor, times = np.unique(np.ascontiguousarray(unique[:, BEFORE:LENGTH]).view("<u8")[:, 0]
                                 ^ mixed(np.ascontiguousarray(unique[:, BEFORE:LENGTH]).view("<u8")[:, 1]),
                                 return_inverse=True, return_counts=True)
    owner = np.repeat(least[:, None], CONTEXT - LENGTH + 1, axis=1)
    several = np.flatnonzero(times[anchor] > 1)
    several = several[_may_repeat(unique[several])]
    several = several[np.argsort(anchor[several], kind="stable")]
    cuts, done = [0], 0  # contexts of one anchor stay in one merge
    ends = np.flatnonzero(np.diff(anchor[several], append=-1)) + 1
    for end in ends:
        if end - done >= MERGED_STRINGS or end == len(several):
            cuts.append(int(end))
            done = end
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        own = several[low:high]
        owner[own] = first_documents(unique[own], least[own])
    return _spans((owner[group] < documents[:, None]) & _inside(contexts), keys, starts)


def _letters(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _marks(anchor: np.ndarray, slice_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte and bit of each mark that anchors have in their bucket's slice of the filter."""
    for n in range(ANCHOR_BITS):
        place = (mixed(anchor + np.uint64(n * 0x9E3779B97F4A7C15 % 2 ** 64)) % np.uint64(8 * slice_bytes)).astype(np.int64)
        yield place >> 3, np.uint8(1) << (place & 7).astype(np.uint8)


def _shared_anchors(docs: DataFrame, buckets: int, slice_bytes: int) -> np.ndarray:
    """A Bloom filter of the anchors that occur in several documents, with a slice for each bucket.

    Its size is bounded.  Where it gets crowded it lets through more anchors that only one
    document has, which costs time but changes no result."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            picked = [(mixed(_gram_hashes(letters, places)), own) for letters, _, places, own, _ in anchors(list(batch["text"]))]
            found, own = map(np.concatenate, zip(*picked, strict=True))
            order = np.argsort(found)
            found, own = found[order], own[order]
            new = np.flatnonzero(np.diff(found, prepend=~found[:1]))
            several = np.minimum.reduceat(own, new) < np.maximum.reduceat(own, new) if len(new) else np.zeros(0, bool)
            found = np.repeat(found[new], 1 + several)  # two are enough to tell
            bucket = (found % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []
            yield pd.DataFrame({"bucket": [int(bucket[p[0]]) for p in parts],
                                "anchors": [(found[p] >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for p in parts]})

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        packed = np.frombuffer(b"".join(rows["anchors"]), np.uint8).reshape(-1, 5)
        found, times = np.unique(np.pad(packed, ((0, 0), (0, 3))).view("<u8")[:, 0], return_counts=True)
        marked = np.zeros(slice_bytes, np.uint8)
        for byte, bit in _marks(found[times > 1], slice_bytes):
            np.bitwise_or.at(marked, byte, bit)
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "marked": [marked.tobytes()]})

    found = written(docs.select("text").mapInPandas(send, "bucket long, anchors binary").groupBy("bucket")
                    .applyInPandas(shared, "bucket long, marked binary"), "anchors")
    slices = np.zeros((buckets, slice_bytes), np.uint8)
    for bucket, marked in found.toLocalIterator():
        slices[bucket] = np.frombuffer(marked, np.uint8)
    return slices


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans of ``docs`` (``key, doc_id, text``) covered by 50-byte strings that also start in a document
    with a smaller id: ``key, start, end``, overlapping."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, math.ceil(size / BUCKET_BYTES))
    slice_bytes = max(64, math.ceil(min(size * FILTER_SHARE, FILTER_BYTES) / buckets))
    shared = docs.sparkSession.sparkContext.broadcast(_shared_anchors(docs, buckets, slice_bytes))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            contexts, hashes, documents, keys, starts = [], [], [], [], []
            for letters, least, places, own, inside in anchors(list(batch["text"])):
                found = mixed(_gram_hashes(letters, places))
                slot = (found % np.uint64(buckets)).astype(np.int64)
                keep = np.ones(len(found), bool)
                for byte, bit in _marks(found >> np.uint64(24), slice_bytes):
                    keep &= (known[slot, byte] & bit) > 0
                contexts.append(contexts_of(letters, least, places[keep]))
                hashes.append(found[keep])
                documents.append(batch["doc_id"].to_numpy()[own[keep]])
                keys.append(batch["key"].to_numpy()[own[keep]])
                starts.append(inside[keep] - BEFORE)
            if not any(map(len, contexts)):
                continue
            contexts, hashes, documents, keys, starts = map(np.concatenate, (contexts, hashes, documents, keys, starts))
            # Of equal contexts only the smallest document's go on; the others are repeats already.
            _, group, first = _same_context(contexts, documents)
            later = documents > first[group]
            done = _spans(_inside(contexts[later]), keys[later], starts[later])
            yield pd.DataFrame({"bucket": [-1 - int(keys[0]) % buckets], "contexts": [b""], "documents": [b""], "keys": [b""], "starts": [done.tobytes()]})
            rest = np.flatnonzero(~later)
            bucket = (hashes[rest] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
                own = rest[part]
                yield pd.DataFrame({"bucket": [int(bucket[part[0]])], "contexts": [contexts[own].tobytes()], "documents": [documents[own].tobytes()],
                                    "keys": [keys[own].tobytes()], "starts": [starts[own].tobytes()]})

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        starts = np.frombuffer(b"".join(rows["starts"]), np.int64)
        if rows["bucket"].iloc[0] < 0:
            spans = starts.reshape(-1, 3)
        else:
            contexts = np.frombuffer(b"".join(rows["contexts"]), np.uint8).reshape(-1, CONTEXT)
            spans = _repeated_in(contexts, np.frombuffer(b"".join(rows["documents"]), np.int64), np.frombuffer(b"".join(rows["keys"]), np.int64), starts)
        return pd.DataFrame(spans, columns=["key", "start", "end"])

    return (docs.mapInPandas(send, "bucket long, contexts binary, documents binary, keys binary, starts binary")
            .groupBy("bucket").applyInPandas(judge, "key long, start long, end long"))


def _kept(text: str | None, spans: np.ndarray) -> tuple[bytes, int]:
    """The bytes of ``text`` outside ``spans``, and the number of runs removed."""
    letters = _letters(text)
    change = np.zeros(len(letters) + 1, np.int64)
    np.add.at(change, spans[:, 0], 1)
    np.add.at(change, spans[:, 1], -1)
    removed = np.cumsum(change)[:-1] > 0
    return letters[~removed].tobytes(), int(np.count_nonzero(np.diff(removed, prepend=False) & removed))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (integer ``doc_id``, ``text``) without the bytes that repeat an earlier document.

    A byte goes if a 50-byte string covers it that also starts in a document with a smaller
    id; strings are judged on the input.  Returns ``doc_id, n_bytes, n_removed, n_spans``
    (runs removed) and ``kept`` (the remaining UTF-8 bytes).  Null texts count as empty.
    Rows without id are the last documents and repeat each other's id.
    """
    last = 2 ** 63 - 1
    rows = docs.select("doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))
    numbered = rows.select("key", F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"), "text")
    spans = (repeated_spans(numbered.filter("text is not null")).groupBy("key")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    joined = rows.join(spans, "key", "left").select(
        "doc_id", F.struct("text", F.col("spans.start").alias("start"), F.col("spans.end").alias("end")).alias("text"))

    def cut(found: list[dict]) -> list[list]:
        made = []
        for row in found:
            kept, runs = _kept(row["text"], np.column_stack([row["start"] or [], row["end"] or []]).astype(np.int64))
            size = len(_letters(row["text"]))
            made.append((size, size - len(kept), runs, kept))
        return [list(column) for column in zip(*made, strict=True)] or [[]] * 4

    names = {"n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType(), "kept": T.BinaryType()}
    return add_text_columns(joined, [T.StructField(name, kind) for name, kind in names.items()], cut).drop("text")
