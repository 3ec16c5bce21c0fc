"""Removing passages that occur more than once anywhere in a corpus, byte for byte.

Every string of ``LENGTH`` bytes has an anchor: of the ``ANCHOR``-byte strings inside it, the
first with the smallest hash. Equal strings have equal anchors, so it is enough to compare the
strings of one anchor. Consecutive strings of a document with the same anchor form a segment.
Segments whose anchor occurs nowhere else are done. Of the others each distinct one is taken
once; their suffixes are sorted, and neighbours in that order with a common prefix of
``LENGTH`` bytes are repeats. All copies of a segment then share its result.

An anchor may lie in very many different segments, as where a common passage meets other text.
Strings of such an anchor are parted by how far they start before it, and by the bytes that all
strings of that range have; equal strings agree in both. A stretch that repeats a few bytes over
and over, such as a ruled line, gives equal segments one after the other, kept as one row that
counts them. Where the distinct segments of a range are still too large for one task, each of
their strings is hashed and counted by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.suffix_sort import Strings
from eventide.llm.tables import stored
from eventide.llm.textbytes import Hasher, Piece, mix, pieces

LENGTH = 400
ANCHOR = 128
PART_BYTES = 2_000_000
#: Starts in a range when the strings of a large anchor are parted.
RANGE = 32


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` consecutive values, by running minima from both block borders."""
    n = values.size - size + 1
    padded = np.full(-(-values.size // size) * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:values.size] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[size - 1:size - 1 + n])


def segments(piece: Piece, hasher: Hasher, length: int, anchor: int, large: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, first start, number of starts, key, digest, times and whether it may repeat itself.

    A segment's text reaches from its first start to ``length`` bytes after its last one. Its key
    is the hash of its anchor. If there are ``large`` keys, only their strings are returned, parted
    by :data:`RANGE`. Equal segments that follow each other are one, and ``times`` counts them.
    """
    sizes = np.diff(piece.edges)
    starts = np.maximum(sizes - length + 1, 0)
    doc = np.repeat(np.arange(piece.rows), starts)
    start = np.arange(doc.size) - (np.cumsum(starts) - starts)[doc] + piece.edges[doc]
    if doc.size:
        running = hasher.running(piece.data)
        at = np.arange(piece.data.size - anchor + 1)
        keys = hasher.spans(running, at, at + anchor)
        least = window_minimum((keys & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), length - anchor + 1)
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)[start]
        key = keys[place]
        group = key
        if large.size:
            held = np.flatnonzero(np.isin(key, large))
            doc, start, place = doc[held], start[held], place[held]
            size = min(RANGE, length)
            group = place = place - (place - start) // size * size
            key = hasher.spans(running, place, place + length - size + 1)
    if not doc.size:
        return tuple(np.empty(0, k) for k in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.int64, bool))
    new = (group[1:] != group[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    opens = np.flatnonzero(np.append(True, new))
    count = np.diff(np.append(opens, doc.size))
    own = place[opens] != place[opens + count - 1]
    doc, lo, key = doc[opens], start[opens], key[opens]
    digest = hasher.spans(running, lo, lo + count + length - 1)
    again = ((digest[1:] == digest[:-1]) & (count[1:] == count[:-1]) & (doc[1:] == doc[:-1])
             & (lo[1:] == lo[:-1] + count[:-1]))
    first = np.flatnonzero(np.append(True, ~again))
    times = np.diff(np.append(first, lo.size))
    return doc[first], (lo - piece.edges[doc])[first], count[first], key[first], digest[first], times, own[first]


def all_segments(documents: DataFrame, length: int, anchor: int, large: np.ndarray) -> DataFrame:
    """``row, start, count, key, digest, times, own`` for the :func:`segments` of all texts of at least ``length`` bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            rows = batch["row"].to_numpy()
            for piece in pieces(batch["text"]):
                doc, start, count, key, digest, times, own = segments(piece, hasher, length, anchor, large)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (rows[piece.lo:piece.hi][doc], start.astype(np.int32), count.astype(np.int32),
                                           key.view(np.int64), digest.view(np.int64), times.astype(np.int32), own)],
                    ["row", "start", "count", "key", "digest", "times", "own"])

    return documents.select("row", "text").mapInArrow(
        run, "row long, start int, count int, key long, digest long, times int, own boolean")


def with_cuts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text, cuts``: texts that ``wanted`` segments lie in, with these segments. Equal rows come once."""
    of_row = wanted.groupBy("row").agg(F.collect_list(F.struct("key", "digest", "copies", "count", "start")).alias("cuts"))
    return (documents.select("row", "text").join(of_row, "row")
            .groupBy("row").agg(F.first("text").alias("text"), F.first("cuts").alias("cuts")).select("text", "cuts"))


def cut_texts(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``key, digest, copies, count, text`` for ``wanted`` segments, whose bytes lie in ``documents``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["text"].cast(pa.binary())
            for k, cuts in enumerate(batch["cuts"].to_pylist()):
                data = text[k].as_buffer()
                columns = {c: [cut[c] for cut in cuts] for c in ("key", "digest", "copies", "count")}
                columns["text"] = [data[cut["start"]:cut["start"] + cut["count"] + length - 1].to_pybytes() for cut in cuts]
                yield pa.RecordBatch.from_pydict(columns, schema=kinds)

    kinds = pa.schema([("key", pa.int64()), ("digest", pa.int64()), ("copies", pa.int64()), ("count", pa.int32()),
                       ("text", pa.binary())])
    return with_cuts(documents, wanted).mapInArrow(run, "key long, digest long, copies long, count int, text binary")


def single_strings(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``key, digest, copies, at, string``: the start within its segment and the hash of each string of ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            text = batch["text"].cast(pa.binary())
            for k, cuts in enumerate(batch["cuts"].to_pylist()):
                running = hasher.running(np.frombuffer(text[k].as_buffer(), np.uint8))
                key, digest, copies, count, start = (np.array([cut[c] for cut in cuts], np.int64)
                                                     for c in ("key", "digest", "copies", "count", "start"))
                of = np.repeat(np.arange(count.size), count)
                at = np.arange(of.size) - (np.cumsum(count) - count)[of]
                string = hasher.spans(running, start[of] + at, start[of] + at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key[of], digest[of], copies[of], at.astype(np.int32), string)],
                                                 ["key", "digest", "copies", "at", "string"])

    return with_cuts(documents, wanted).mapInArrow(run, "key long, digest long, copies long, at int, string long")


def repeated_singles(strings: DataFrame) -> DataFrame:
    """What :func:`repeated_starts` returns, from :func:`single_strings`, whose keys may be of any size."""
    twice = strings.groupBy("key", "string").agg(F.sum("copies").alias("all")).where("all > 1").select("key", "string")
    return strings.join(twice, ["key", "string"]).groupBy("key", "digest").agg(
        F.collect_list(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("ranges"))


def repeated_starts(length: int):
    """A function that finds, among all segments of some keys, the strings that occur twice.

    It returns ``key, digest, ranges``: the first and last start of each repeated stretch of a segment.
    """
    def run(found: pa.Table) -> pa.Table:
        texts = pa.concat_arrays(found["text"].cast(pa.large_binary()).chunks)
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[edges[0]:edges[-1]]
        strings = Strings(data, edges - edges[0], length)
        count, copies = found["count"].to_numpy(), found["copies"].to_numpy()
        segment = np.repeat(np.arange(count.size), count)
        inner = np.arange(segment.size) - np.repeat(np.cumsum(count) - count, count)
        position = strings.starts[segment] + inner
        wanted = np.zeros(strings.chars.size, dtype=bool)
        wanted[position] = True
        order = strings.suffixes(wanted)
        nth = np.zeros(strings.chars.size, dtype=np.int64)
        nth[position] = np.arange(position.size)
        same = np.append(False, strings.common_prefix(order[1:], order[:-1]) >= length)
        run_of = np.cumsum(~same) - 1
        times = np.bincount(run_of, copies[segment[nth[order]]])
        twice = np.zeros(position.size, dtype=bool)
        twice[nth[order]] = times[run_of] > 1
        first = np.flatnonzero(twice & ~np.append(False, twice[:-1] & (segment[1:] == segment[:-1])))
        last = np.flatnonzero(twice & ~np.append(twice[1:] & (segment[1:] == segment[:-1]), False))
        cuts = np.searchsorted(segment[first], np.arange(count.size + 1)).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(inner[x].astype(np.int32)) for x in (first, last)], ["first", "last"])
        ranges = pa.ListArray.from_arrays(pa.array(cuts), pairs)
        out = pa.table({"key": found["key"], "digest": found["digest"], "ranges": ranges})
        return out.filter(pc.greater(pc.list_value_length(out["ranges"]), 0))

    return run


def shared_segments(found: DataFrame) -> DataFrame:
    """Each distinct segment once, ``key, digest, copies, row, start, count``, where its key may hold repeats."""
    distinct = found.groupBy("key", "digest").agg(
        F.sum("times").alias("copies"), F.max("own").alias("own"), F.min(F.struct("row", "start", "count")).alias("at"))
    shared = distinct.groupBy("key").agg(F.sum("copies").alias("all"), F.max("own").alias("any")).where("all > 1 or any")
    return distinct.join(shared, "key").select("key", "digest", "copies", "at.*")


def large_keys(wanted: DataFrame, length: int) -> DataFrame:
    """``key`` of those whose distinct segments are too large for one task."""
    held = wanted.groupBy("key").agg(F.sum(F.col("count") + length).alias("bytes"), F.count("*").alias("n"))
    return held.where((F.col("bytes") > PART_BYTES) & (F.col("n") > 1)).select("key")


def repeats(documents: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``row, spans``: byte ranges (start, end, end exclusive) of repeated passages per document.

    ``documents`` has a ``text`` and a ``row`` that only equal texts share. Documents without repeats are left out;
    spans may touch and overlap. Segments are stored in a table, so texts are hashed once, and once more if an
    anchor is parted.
    """
    found = stored(all_segments(documents, length, anchor, np.empty(0, np.uint64)))
    wanted = stored(shared_segments(found))
    singles = None
    if keys := [r["key"] for r in large_keys(wanted, length).collect()]:
        large = documents.sparkSession.createDataFrame([(k,) for k in keys], "key long")
        parted = stored(all_segments(documents, length, anchor, np.array(keys, np.int64).view(np.uint64)))
        shared = stored(shared_segments(parted))
        found, wanted = (t.join(F.broadcast(large), "key", "left_anti").select(t.columns).unionByName(more)
                         for t, more in ((found, parted), (wanted, shared)))
        if keys := [r["key"] for r in large_keys(shared, length).collect()]:
            large = F.broadcast(documents.sparkSession.createDataFrame([(k,) for k in keys], "key long"))
            singles = stored(single_strings(documents, shared.join(large, "key", "left_semi"), length))
            wanted = wanted.join(large, "key", "left_anti")
    size = wanted.agg(F.coalesce(F.sum(F.col("count") + length), F.lit(0))).first()[0]
    parts = 1 + size // PART_BYTES
    ranges = (cut_texts(documents, wanted, length).groupBy(F.pmod("key", F.lit(parts)).alias("part"))
              .applyInArrow(repeated_starts(length), "key long, digest long, ranges array<struct<first:int,last:int>>"))
    if singles is not None:
        ranges = ranges.unionByName(repeated_singles(singles))
    more = (F.col("times") - 1) * F.col("count")  # all strings of a segment that follows itself are repeats
    pairs = F.transform("ranges", lambda r: F.struct(
        (F.col("start") + r["first"]).alias("start"), (F.col("start") + r["last"] + length + more).alias("end")))
    return (found.select("row", "start", "count", "times", "key", "digest").join(ranges, ["key", "digest"])
            .groupBy("row").agg(F.flatten(F.collect_set(pairs)).alias("spans")))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Sorted spans, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document ``doc_id, n_bytes, spans`` and the bytes ``kept`` outside its repeated passages.

    Every occurrence of a passage goes, the first one too. A null text counts as an empty one.
    Rows are matched by a hash of id and text, so equal rows, which repeat each other, share
    their spans, and the order of the input does not matter.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    numbered = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, found in zip(batch["text"], batch["spans"].to_pylist()):
                data = b"" if text.as_py() is None else text.as_py().encode()
                cuts = merged(found)
                borders = [0, *(x for cut in cuts for x in cut), len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in cuts])
                kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return numbered.join(repeats(numbered, length), "row", "left").select("doc_id", "text", "spans").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes that occur elsewhere."""
    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
