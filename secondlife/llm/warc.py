"""Web archives with a two-level capture index.

Pages become records of WARC files; a page whose payload was archived before becomes a short
revisit record.  The index has one line for each record, sorted by the URL with its host
reversed, so a site's captures stand together.  Its lines lie in compressed blocks, and a
sparse directory has the first key of each block.  A lookup searches the directory by halves,
reads only the blocks that may hold the key, searches them by halves, and then reads only the
byte ranges of the records it found.

Files are written and read by Spark's tasks under the session's shared work folder.  A file
counts only if the table made by the same task names it, so a task that is run again leaves no
record twice.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondlife.llm.tables import broadcast_if_small, in_small_batches, written
from secondlife.llm.url_filter import url_host
from secondlife.session import work_dir

#: Lines of an index block.  Blocks get longer where there would be more than ``MAX_BLOCKS``, so that the directory always fits in memory.
BLOCK_LINES, MAX_BLOCKS = 3000, 100_000
#: Characters of a block's first key that the directory keeps.
DIRECTORY_KEY_CHARS = 100
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACES = "file string, offset long, length long"


def capture_key(url: Column) -> Column:
    """The host's labels in reverse order, then path and query: ``org,example)/shop?id=1``.

    White space and control characters count as ``%20``.  A URL without host is its own path.
    """
    host, trimmed = url_host(url), F.coalesce(F.trim(url), F.lit(""))
    rest = F.when(host.isNull(), trimmed).otherwise(F.regexp_extract(trimmed, r"^[^/?#]*//[^/?#]*([^#]*)", 1))
    reverse = F.array_join(F.reverse(F.split(F.coalesce(host, F.lit("")), r"\.")), ",")
    return F.regexp_replace(F.concat(reverse, F.lit(")"), rest), r"[\x00-\x20\x7F]", "%20")


class _Writer:
    """A new file in ``folder``, made when the first bytes are written."""

    def __init__(self, folder: str, suffix: str):
        self.uri, self.size, self.stream = f"{folder}/{uuid.uuid4().hex}{suffix}", 0, None

    def add(self, data: bytes) -> tuple[str, int, int]:
        """Where the data stands: file, offset and length."""
        if self.stream is None:
            system, path = pyarrow.fs.FileSystem.from_uri(self.uri)
            system.create_dir(path.rsplit("/", 1)[0])
            self.stream = system.open_output_stream(path, compression=None)
        self.stream.write(data)
        self.size += len(data)
        return self.uri, self.size - len(data), len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()


class _Reader:
    """Byte ranges of files; the last file stays open."""

    def __init__(self):
        self.uri, self.file = None, None

    def read(self, uri: str, offset: int, length: int) -> bytes:
        if uri != self.uri:
            system, path = pyarrow.fs.FileSystem.from_uri(uri)
            self.uri, self.file = uri, system.open_input_file(path)
        return self.file.read_at(length, offset)


def payload_digest(payload: bytes) -> str:
    """Base-32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A WARC record; with ``refers_to`` it is a revisit of that page and has the HTTP headers, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
               f"WARC-Target-URI: {quote(url or '', safe='!#$%&()*+,/:;=?@[]~' + chr(39))}",
               "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    headers += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """What ``record_bytes`` was given, with type and digest; ``payload`` is null for a revisit."""
    head, rest = record.split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    number = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, ""))) else None
    revisit = headers["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, smallest_revisit: int = 0) -> DataFrame:
    """Writes a record for every page (``page_id, url, html``); returns where each one stands: ``key, file, offset, length``.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the smallest
    ``page_id`` is archived as a response and the others revisit it.  Null html is an empty
    payload.  Pages without id are responses of their own; so are all rows that share that
    smallest id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = in_small_batches(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                                          capture_key(F.col("url")).alias("key"), F.sha2(payload, 256).alias("content")))
    first = (pages.filter(F.octet_length("payload") >= smallest_revisit).groupBy("content")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("size")).filter("size > 1 and first_id is not null"))
    first = broadcast_if_small(written(first.drop("size"), "first-captures"))
    revisits = F.when(F.col("page_id") > F.col("first_id"), F.col("first_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = _Writer(folder, ".warc.gz")
        for batch in batches:
            places = [file.add(gzip.compress(record_bytes(*row), 6, mtime=0)) for row in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True)]
            yield _with_places([batch.column(0)], ["key"], places)
        file.close()

    rows = pages.join(first, "content", "left").select("key", "page_id", "url", "payload", revisits.alias("refers_to"))
    return written(rows.mapInArrow(write, f"key string, {_PLACES}"), "captures")


def _with_places(columns: list[pa.Array], names: list[str], places: list[tuple[str, int, int]]) -> pa.RecordBatch:
    files, offsets, lengths = zip(*places) if places else ((), (), ())
    return pa.RecordBatch.from_arrays([*columns, pa.array(files, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                                      names=[*names, "file", "offset", "length"])


@dataclass(frozen=True)
class CaptureIndex:
    """The directory: the beginning of each block's first key, in order, and where the blocks stand."""

    keys: list[bytes]
    blocks: list[tuple[str, int, int]]


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES, max_blocks: int = MAX_BLOCKS) -> CaptureIndex:
    """Writes the sorted index blocks of ``captures`` (``key, file, offset, length``) and returns their directory."""
    block_lines = max(block_lines, -(-2 * captures.count() // max_blocks))
    order = ["key", "file", "offset"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, lines, firsts, places = _Writer(folder, ".cdx.gz"), [], [], []

        def end_block() -> None:
            firsts.append(lines[0])
            places.append(file.add(gzip.compress("\n".join(f"{key} {json.dumps(place)}" for key, *place in lines).encode(), mtime=0)))
            lines.clear()

        for batch in batches:
            for line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                lines.append(line)
                if len(lines) == block_lines:
                    end_block()
        if lines:
            end_block()
        file.close()
        yield _with_places([pa.array([first[n] for first in firsts], kind) for n, kind in enumerate((pa.string(), pa.string(), pa.int64()))],
                           ["first_key", "first_file", "first_offset"], places)

    written_blocks = written(captures.select(*order, "length").repartitionByRange(*order).sortWithinPartitions(*order)
                             .mapInArrow(write, f"first_key string, first_file string, first_offset long, {_PLACES}"), "index-directory")
    rows = (written_blocks.orderBy("first_key", "first_file", "first_offset")
            .select(F.substring("first_key", 1, DIRECTORY_KEY_CHARS), "file", "offset", "length").collect())
    return CaptureIndex([row[0].encode() for row in rows], [tuple(row[1:]) for row in rows])


def candidate_blocks(index: CaptureIndex, key: str) -> range:
    """Numbers of the blocks that may hold ``key``: from the last one that begins before it to the last that doesn't begin after it."""
    start = key[:DIRECTORY_KEY_CHARS].encode()
    return range(max(0, bisect.bisect_left(index.keys, start) - 1), bisect.bisect_right(index.keys, start))


def find_captures(index: CaptureIndex, urls: DataFrame) -> DataFrame:
    """All captures of the ``url`` in each row: ``key, file, offset, length``.

    Each different key is looked up once, and a URL's captures are returned once however
    often it is asked for.  URLs without captures return nothing.  A key whose captures fill
    many blocks is looked up in each of them on its own.
    """
    directory = urls.sparkSession.sparkContext.broadcast((index.keys, index.blocks))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sparse = CaptureIndex(*directory.value)
        for batch in batches:
            found = [(number, key) for key in batch.column(0).to_pylist() for number in candidate_blocks(sparse, key)]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())],
                                             names=["block", "key"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, reader, current, lines = directory.value[1], _Reader(), None, []
        for batch in batches:
            keys, places = [], []
            for number, key in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if number != current:
                    current, lines = number, gzip.decompress(reader.read(*blocks[number])).split(b"\n")
                wanted = key.encode() + b" "
                for at in range(bisect.bisect_left(lines, wanted), len(lines)):
                    if not lines[at].startswith(wanted):
                        break
                    keys.append(key)
                    places.append(tuple(json.loads(lines[at][len(wanted):])))
            yield _with_places([pa.array(keys, pa.string())], ["key"], places)

    keys = urls.select(capture_key(F.col("url")).alias("key")).distinct()
    return (keys.mapInArrow(search, "block long, key string").repartitionByRange("block", "key").sortWithinPartitions("block", "key")
            .mapInArrow(look_up, f"key string, {_PLACES}"))


def read_records(captures: DataFrame, with_payload: bool = True) -> DataFrame:
    """The archived record of each capture, read by its byte range.

    Returns ``page_id, url, record_type, refers_to, payload_digest, payload_bytes`` and, unless
    left out, ``payload`` (null for revisits, whose digest and size are those of the payload they
    refer to).  A record whose payload doesn't have its digest raises an error.
    """
    fields = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_digest": pa.string(),
              "payload_bytes": pa.int64()} | ({"payload": pa.binary()} if with_payload else {})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader()
        for batch in batches:
            records = []
            for place in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                record = parse_record(gzip.decompress(reader.read(*place)))
                if record["payload"] is not None and payload_digest(record["payload"]) != record["payload_digest"]:
                    raise ValueError(f"damaged record: {place}")
                records.append({name: record[name] for name in fields})
            yield pa.RecordBatch.from_arrays([pa.array([r[name] for r in records], kind) for name, kind in fields.items()], names=list(fields))

    schema = ("page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"
              + (", payload binary" if with_payload else ""))
    places = in_small_batches(captures).select("file", "offset", "length")
    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, schema)


def archive_pages(pages: DataFrame, smallest_revisit: int = 0) -> tuple[CaptureIndex, str]:
    """Archives ``pages`` (``page_id, url, html``) in a new folder; returns their index and the folder."""
    folder = work_dir(pages.sparkSession, "web-archive")
    return build_index(write_archives(pages, folder, smallest_revisit), folder), folder
