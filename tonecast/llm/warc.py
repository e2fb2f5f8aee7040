"""Web archives (WARC) with a two-level capture index.

Pages are sorted by their URL with the host reversed (``org,example,www)/path``) and written in
that order, one compressed record each. The index lists the captures in the same order, in
compressed blocks; a sparse directory keeps the first key of each block. To find a URL, the
directory and then one block are searched by halving, and the records are read by their range.
"""

from __future__ import annotations

import base64
import bisect
import functools
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.llm.tables import map_rows, stored

# Captures in a block, and the most blocks for which blocks keep that size. A larger archive gets
# larger blocks, so that the directory fits in the memory of every task.
BLOCK_CAPTURES = 1000
MOST_BLOCKS = 100_000
# Captures that one task reads.
TASK_CAPTURES = 16_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """Reversed host and path, so that pages of a host and its subdomains sort together. A text
    that is no URL is its own key; null is the empty key."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^[^:]*://[^/?#]*([^#]*)", 1)
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.coalesce(F.when(host != "", F.concat(reversed_host, F.lit(")"), path)).otherwise(url),
                      F.lit(""))


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """A folder's file system and its path there; plain paths are local."""
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder.removeprefix("file:")


def record(kind: str, page_id: int | None, url: str | None, payload: bytes, digest: str,
           original: int | None, date: str) -> bytes:
    """One WARC record. A revisit has no payload of its own and names the record that has it."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
              ("WARC-Date", date),
              ("WARC-Target-URI", " ".join((url or "about:blank").split())),
              ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"),
              ("Page-ID", json.dumps(page_id))]
    if kind == "revisit":
        fields += [("WARC-Profile", REVISIT_PROFILE), ("Refers-To-Page", json.dumps(original))]
    block = head if kind == "revisit" else head + payload
    fields.append(("Content-Length", str(len(block))))
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parsed(raw: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's header fields, the payload's length by its HTTP header, and the payload."""
    header, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rpartition(b"Content-Length: ")[2]), payload


DIRECTORY = "first_key string, file string, offset bigint, length bigint, captures bigint"


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` to archives and index files in ``folder``, a place that every
    executor can write to; returns the stored directory of index blocks.

    Of pages with equal payloads, the one with the largest page_id is written whole and the others
    revisit it; rows that repeat that page_id and payload are written whole too. Null html is an
    empty payload, null urls have the empty key. A task's files have names of their own, and the
    directory lists only those of tasks that ended well, so a task that is run again does no harm.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"),
                        url_key(F.col("url")).alias("key"))
    repeated = stored(rows.groupBy("sha1").agg(F.max("page_id").alias("original"),
                                               F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "repeated-payloads")
    size = max(BLOCK_CAPTURES, -(-pages.count() // MOST_BLOCKS))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        system, path = file_system(folder)
        name = uuid.uuid4().hex
        archive = f"{name}.warc.gz"
        at, index_at, lines = 0, 0, []
        with (system.open_output_stream(f"{path}/{archive}", compression=None) as records,
              system.open_output_stream(f"{path}/{name}.index.gz", compression=None) as index):

            def end_block() -> tuple:
                nonlocal index_at, lines
                packed = gzip.compress("\n".join(map(json.dumps, lines)).encode())
                index.write(packed)
                row = lines[0][0], f"{name}.index.gz", index_at, len(packed), len(lines)
                index_at, lines = index_at + len(packed), []
                return row

            for batch in batches:
                columns = [batch.column(i) for i in range(5)]
                for key, page_id, url, body, original in zip(*columns):
                    page_id, original, body = page_id.as_py(), original.as_py(), body.as_py()
                    kind = "response" if original in (None, page_id) else "revisit"
                    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                    packed = gzip.compress(record(kind, page_id, url.as_py(), body, digest,
                                                  original, date), 6)
                    records.write(packed)
                    lines.append((key.as_py(), archive, at, len(packed)))
                    at += len(packed)
                    if len(lines) == size:
                        yield end_block()
            if lines:
                yield end_block()

    in_order = (rows.join(repeated, "sha1", "left")
                .select("key", "page_id", "url", "payload", "original")
                .repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id"))
    return stored(map_rows(in_order, write, DIRECTORY), "capture-directory")


CAPTURE = ("key string, page_id bigint, record_type string, refers_to bigint, "
           "payload_bytes bigint, payload_digest string, payload binary")


def read_captures(keys: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """All captures of the URL keys in ``keys.key``: one row per record, as read from the archive.
    ``payload`` is null for a revisit. Unknown keys give no rows, repeated ones count once.

    Keys are first looked up in the directory. Each index block that may list one is then searched
    on its own, so the captures of a key that fills many blocks are read by many tasks."""
    rows = directory.select("first_key", "file", "offset", "length", "captures").collect()
    # Keys are compared as Spark orders them, by their bytes.
    blocks = sorted((r[0].encode(), *r[1:4]) for r in rows)
    context = keys.sparkSession.sparkContext
    shared = context.broadcast(blocks)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        first_keys = [b[0] for b in shared.value]
        for batch in batches:
            for key in batch.column(0).to_pylist():
                wanted = key.encode()
                # The key may begin in the last block that starts below it.
                first = max(0, bisect.bisect_left(first_keys, wanted) - 1)
                for number in range(first, bisect.bisect_right(first_keys, wanted)):
                    yield number, key

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        system, path = file_system(folder)
        blocks = shared.value

        @functools.lru_cache(maxsize=16)
        def opened(name: str) -> pa.NativeFile:
            return system.open_input_file(f"{path}/{name}")

        def part(name: str, offset: int, length: int) -> bytes:
            return gzip.decompress(opened(name).read_at(length, offset))

        @functools.lru_cache(maxsize=2)
        def captures(number: int) -> list[tuple]:
            return [(key.encode(), *place) for key, *place in
                    map(json.loads, part(*blocks[number][1:]).decode().split("\n"))]

        for batch in batches:
            for number, key in zip(*(column.to_pylist() for column in batch.columns)):
                wanted, lines = key.encode(), captures(number)
                for i in range(bisect.bisect_left(lines, (wanted,)), len(lines)):
                    if lines[i][0] != wanted:
                        break
                    yield key, *capture(part(*lines[i][1:]))

    found = map_rows(keys.where("key is not null").select("key").distinct(), look_up,
                     "block int, key string")
    # A stated number of tasks: Spark would size them by the keys, which are short, and not by the
    # records behind them.
    tasks = max(context.defaultParallelism, -(-sum(r["captures"] for r in rows) // TASK_CAPTURES))
    return map_rows(found.repartitionByRange(tasks, "block", "key")
                    .sortWithinPartitions("block", "key"), read, CAPTURE)


def capture(raw: bytes) -> tuple:
    """What a record says of its page, with digest and length taken anew from a whole payload."""
    fields, length, payload = parsed(raw)
    page_id = json.loads(fields["Page-ID"])
    if fields["WARC-Type"] == "revisit":
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        return page_id, "revisit", json.loads(fields["Refers-To-Page"]), length, digest, None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page_id, "response", None, len(payload), digest, payload
