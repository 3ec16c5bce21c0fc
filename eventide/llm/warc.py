"""Web archives: one gzip member per record, written and read by many tasks.

The writer stores each distinct payload once, as a ``response``; other pages with the same
payload become ``revisit`` records that name it. The reader goes through an archive member by
member and inflates it block by block, so that memory is bounded by the longest record. It
takes payloads by their declared length and checks them against their digests.

Archives lie in a folder that all executors reach, named by a URI that pyarrow can open
(``file:``, ``s3:``, ``gs:``, ``hdfs:`` or a plain path). Every attempt of a task writes a file
of its own, and a manifest lists the files of the attempts that counted; a lost executor
leaves at most files that no manifest names.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

VERSION = b"WARC/1.1"
BLOCK = 1 << 20
SLICES = 16
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
READ_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
               "payload_bytes long, payload binary, intact boolean")


def digest(data: bytes) -> str:
    """Upper-case base32 SHA-1, as archives give it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, record_id: str, uri: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP head but not the payload."""
    head = HTTP.format(len(payload)).encode()
    block = head if kind == "revisit" else head + payload
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Target-URI", uri), ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("WARC-Block-Digest", f"sha1:{digest(block)}")]
    if kind == "revisit":
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<{refers_to}>")]
    fields.append(("Content-Length", str(len(block))))
    lines = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields).encode()
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(VERSION + b"\r\n" + lines + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def members(source: BinaryIO) -> Iterator[bytes]:
    """The inflated gzip members of a stream, read a block at a time."""
    held = source.read(BLOCK)
    while held:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not held and not (held := source.read(BLOCK)):
                raise ValueError("the archive ends within a record")
            parts.append(unpack.decompress(held))
            held = unpack.unused_data
        yield b"".join(parts)
        held = held or source.read(BLOCK)


def headers(data: bytes) -> tuple[dict[str, str], int]:
    """The ``name: value`` lines after the first, names in lower case, and where the body starts."""
    end = data.index(b"\r\n\r\n")
    lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, end + 4


def parse(member: bytes) -> tuple:
    """A row of :data:`READ_SCHEMA`; ``intact`` is false if length or digests disagree."""
    head, start = headers(member)
    length = int(head["content-length"])
    block = member[start:start + length]
    http, body = headers(block)
    payload = block[body:]
    kind, said = head["warc-type"], head["warc-payload-digest"].removeprefix("sha1:")
    intact = (member.startswith(VERSION) and len(block) == length and member[start + length:] == b"\r\n\r\n"
              and head["warc-block-digest"] == f"sha1:{digest(block)}"
              and (kind == "revisit" or said == digest(payload) and len(payload) == int(http["content-length"])))
    return (head["warc-record-id"].strip("<>"), kind, head["warc-target-uri"],
            head["warc-refers-to"].strip("<>") if kind == "revisit" else None,
            said, int(http["content-length"]), None if kind == "revisit" else payload, intact)


def place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the manifest.

    Of the pages with equal payloads, that with the largest id becomes the response and the
    others revisit it; rows that repeat this very id are responses too. A null ``html`` is an
    empty payload. A null id loses to any other, and its record id ends in ``null``. The
    manifest (``path, records``) is a Parquet table beside the archives.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("null")))
    keyed = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"),
                         F.sha1(payload).alias("same"),
                         F.pmod(F.xxhash64("page_id", "url"), F.lit(SLICES)).alias("slice"))
    # One payload may be that of a third of all pages: its pages are dealt to many tasks, each
    # of which gets the few bytes that name the response.
    kept = (keyed.groupBy("same").agg(F.max("page_id").alias("kept"))
            .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)).cast("array<long>"))))
    rows = keyed.join(kept, ["same", "slice"]).select(name("page_id").alias("id"), name("kept").alias("kept"), "url", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        system, top = place(folder)
        system.create_dir(top, recursive=True)
        file, n = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{top}/{file}", compression=None) as out:
            while batch is not None:
                for page, kept_page, url, data in zip(*(batch[c].to_pylist() for c in ("id", "kept", "url", "payload"))):
                    kind = "response" if page == kept_page else "revisit"
                    out.write(record(kind, page, url, data, kept_page))
                n += batch.num_rows
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{file}"], "records": [n]})

    manifest = f"{folder}/manifest"
    rows.mapInArrow(run, "path string, records long").write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives that ``manifest`` lists, as :data:`READ_SCHEMA`.

    Without ``payloads`` they are checked but not returned. An archive that ends within a
    record raises an error.
    """
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.bool_()]
    names = [f.split()[0] for f in READ_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path in batch["path"].to_pylist():
                system, at = place(path)
                rows, held = [], 0
                with system.open_input_stream(at, compression=None) as source:
                    for member in members(source):
                        row = parse(member)
                        rows.append(row if payloads else (*row[:6], None, row[7]))
                        held += len(member) if payloads else 200
                        if held > 8 * BLOCK:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    tasks = 4 * manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.select("path").repartition(tasks).mapInArrow(run, READ_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read the archives back: one row per page with its record's type and digest."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    read = read_archives(write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder), payloads=False)
    page = lambda c: F.nullif(F.regexp_replace(c, "^urn:page:", ""), F.lit("null")).cast("long")
    whole = F.when(F.col("intact"), F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("damaged record "), "record_id")).cast("string"))
    return read.select(page("record_id").alias("page_id"), "payload_bytes", whole.alias("payload_digest"),
                       "record_type", page("refers_to").alias("refers_to"))
