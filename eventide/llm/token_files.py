"""Token ids of a corpus in compact files: written in order of document id, read by blocks.

Ids are stored in blocks of 256. A block keeps its smallest id and, for each id, what lies above
it, packed at the width that most of them need; the few that need more are patched in from a list.
Each file ends with the start of every block and with its documents, so a range of ids is read
without the rest.

======== =======================================================================================
block    minimum (4 bytes), width in bits (1), exceptions (1), packed ids, positions of exceptions
         (1 each), their values above the minimum (4 each)
footer   block starts (8 each), documents as an Arrow stream (``doc_id``, ``n_tokens``)
trailer  ids, blocks, bytes of the documents (8 each), magic
======== =======================================================================================

All numbers are little-endian. Files lie in a folder that all executors reach (see
:mod:`eventide.llm.warc`); a manifest lists those of the task attempts that counted.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.warc import place
from eventide.session import checkpoint_root

MAGIC = b"TOKFILE1"
BLOCK = 256
#: Share of a block's ids that fit its width; the others are exceptions, 25 at most.
FITTING = 0.9
HEAD, TRAILER = 6, 24 + len(MAGIC)
#: Ids held in memory at a time while a file is written or read.
GROUP = 1 << 20
#: A task that knows more distinct words than this forgets them before it takes more texts.
KEPT_WORDS = 1_000_000
END = 0

#: Bytes that may follow a space at which a text can be cut: all but white space and the first
#: bytes of the characters in whose ranges Unicode has more white space.
FOLLOWS = np.zeros(256, dtype=bool)
FOLLOWS[0x21:0x7F] = FOLLOWS[0xC3:0xF5] = True
FOLLOWS[0xE1:0xE4] = False


def bits(values: np.ndarray) -> np.ndarray:
    """How many bits each value needs."""
    return np.frexp(values.astype(np.float64))[1]


def packed(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Whole blocks of ids as bytes, and the length of each block."""
    blocks = ids.reshape(-1, BLOCK).astype(np.uint32)
    low = blocks.min(axis=1)
    above = blocks - low[:, None]
    fits = int(np.ceil(FITTING * BLOCK)) - 1
    width = bits(np.partition(above, fits, axis=1)[:, fits])
    row, at = np.nonzero(above >= (np.int64(1) << width.astype(np.int64))[:, None])
    patches = np.bincount(row, minlength=len(blocks))
    sizes = HEAD + BLOCK // 8 * width + 5 * patches
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    for k in range(4):
        out[starts + k] = low >> np.uint32(8 * k)
    out[starts + 4], out[starts + 5] = width, patches
    for w in np.unique(width[width > 0]):
        some = np.flatnonzero(width == w)
        planes = np.unpackbits(above[some].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :w]
        body = np.packbits(planes.reshape(some.size, -1), axis=1, bitorder="little")
        out[(starts[some] + HEAD)[:, None] + np.arange(body.shape[1])] = body
    rank = np.arange(row.size) - (np.cumsum(patches) - patches)[row]
    first = (starts + HEAD + BLOCK // 8 * width)[row]
    out[first + rank] = at
    values = above[row, at]
    for k in range(4):
        out[first + patches[row] + 4 * rank + k] = values >> np.uint32(8 * k)
    return out.tobytes(), sizes


def unpacked(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    number = lambda at: sum(raw[at + k].astype(np.uint32) << np.uint32(8 * k) for k in range(4))
    width, patches = raw[starts + 4].astype(np.int64), raw[starts + 5].astype(np.int64)
    above = np.zeros((starts.size, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        some = np.flatnonzero(width == w)
        body = raw[(starts[some] + HEAD)[:, None] + np.arange(BLOCK // 8 * w)]
        planes = np.zeros((some.size * BLOCK, 32), np.uint8)
        planes[:, :w] = np.unpackbits(body, axis=1, bitorder="little").reshape(-1, w)
        above[some] = np.packbits(planes, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
    row = np.repeat(np.arange(starts.size), patches)
    rank = np.arange(row.size) - (np.cumsum(patches) - patches)[row]
    first = (starts + HEAD + BLOCK // 8 * width)[row]
    above[row, raw[first + rank]] = number(first + patches[row] + 4 * rank)
    return (above + number(starts)[:, None]).ravel()


class Encoder:
    """Encodes many texts with a tokenizer, each followed by the end id.

    A byte-level tokenizer starts a new unit at any single space before a word. So its texts are
    cut there, and each distinct word of a batch is encoded once; the ids are those of the whole
    texts. Other tokenizers get the texts as they are.
    """

    def __init__(self, definition: str, end: int = END):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end = Tokenizer.from_str(definition), end
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                        and split.get("use_regex", True) and not parts.get("normalizer"))
        if self.by_word:
            names = self.tokenizer.get_vocab(with_added_tokens=True)
            self.n_bytes = np.zeros(max(names.values()) + 1, np.int64)
            self.n_bytes[list(names.values())] = [len(name) for name in names]
            self.forget()

    def forget(self) -> None:
        """Drop the words known so far; the first entry is the end of a document."""
        self.known, self.ids, self.counts = pa.array([b""], pa.large_binary()), np.array([self.end], np.uint32), np.ones(1, np.int64)

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each has."""
        # Words behind a cut start with a space, so any of them may stand in a row and be encoded at once.
        borders = np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        opens = np.ones(len(words), dtype=bool)
        after = np.flatnonzero(np.diff(borders) > 1)
        opens[after] = (data[borders[after]] != 32) | ~FOLLOWS[data[borders[after] + 1]]
        opens |= np.diff(borders >> 14) > 0
        opens[:1] = True
        heads = borders[np.append(np.flatnonzero(opens), len(words))]
        rows = [data[a:b].tobytes().decode() for a, b in zip(heads, heads[1:])]
        ids = np.concatenate([np.empty(0, np.uint32), *self.whole(rows)])
        ends = np.concatenate([[0], np.cumsum(self.n_bytes[ids])])
        at = np.searchsorted(ends, borders)
        if ends[-1] != borders[-1] or (ends[at] != borders).any():
            raise ValueError("the tokenizer joins words across a space")
        return ids, np.diff(at)

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each word stands among those known; new ones are encoded and added."""
        if len(self.known) > KEPT_WORDS:
            self.forget()
        named = words.dictionary_encode()
        at = pc.index_in(named.dictionary, value_set=self.known)
        fresh = named.dictionary.filter(at.is_null())
        places = pc.fill_null(at, -1).to_numpy().copy()
        places[places < 0] = len(self.known) + np.arange(len(fresh))
        ids, counts = self.words(fresh)
        self.known = pa.concat_arrays([self.known, fresh])
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        return places[named.indices.to_numpy()]

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For some documents at a time: first and last row, all their ids, and how many each has."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word:
            for lo in range(0, len(texts), 256):
                found = [np.append(ids, np.uint32(self.end)) for ids in self.whole(texts[lo:lo + 256].to_pylist())]
                yield lo, lo + len(found), np.concatenate(found), np.array([f.size for f in found])
            return
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        base, edges = edges[0], edges - edges[0]
        held = texts.buffers()[2]
        data = np.frombuffer(held, np.uint8)[base:base + edges[-1]] if held is not None else np.empty(0, np.uint8)
        cut = np.zeros(data.size + 1, dtype=bool)
        cut[:-2] = (data[:-1] == 32) & FOLLOWS[data[1:]] if data.size > 1 else False
        inner = edges[(edges > 0) & (edges < data.size)]
        cut[inner - 1] = False
        cut[edges] = True
        starts = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_binary(), starts.size - 1,
                                      [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
        which = self.places(words)
        ids, counts = self.ids, self.counts
        first = np.cumsum(counts) - counts
        bounds = np.searchsorted(starts, edges)
        lo = 0
        while lo < len(texts):
            hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + GROUP // 4, "right")) - 1)
            part = np.insert(which[bounds[lo]:bounds[hi]], bounds[lo + 1:hi + 1] - bounds[lo], 0)
            n = counts[part]
            ends = np.cumsum(n)
            at = np.repeat(first[part] - ends + n, n) + np.arange(ends[-1])
            last = np.cumsum(np.diff(bounds[lo:hi + 1]) + 1) - 1
            yield lo, hi, ids[at], np.diff(ends[last], prepend=0)
            lo = hi


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end: int = END) -> DataFrame:
    """Encode ``text`` and write all ids in ascending order of ``doc_id``; returns the manifest.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file, read by the driver. A null text has only
    the end id. Null ids come first; rows with equal ids come by text. The manifest (``part, path,
    n_ids``) has a row per file, in order of ``part``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        encode = Encoder(definition, end)
        system, top = place(folder)
        system.create_dir(top, recursive=True)
        name = f"ids-{uuid.uuid4().hex}.tok"
        waiting, n_ids, lengths, keys, counts = np.empty(0, np.uint32), 0, [], [], []
        with system.open_output_stream(f"{top}/{name}", compression=None) as out:
            while batch is not None:
                keys.append(batch["doc_id"])
                for _, _, ids, n in encode(batch["text"]):
                    counts.append(n)
                    n_ids += ids.size
                    ids = np.concatenate([waiting, ids])
                    whole = ids.size // BLOCK * BLOCK
                    data, sizes = packed(ids[:whole]) if whole else (b"", np.empty(0, np.int64))
                    out.write(data)
                    lengths.append(sizes)
                    waiting = ids[whole:]
                batch = next(batches, None)
            if waiting.size:
                data, sizes = packed(np.pad(waiting, (0, BLOCK - waiting.size), mode="edge"))
                out.write(data)
                lengths.append(sizes)
            index = pa.table({"doc_id": pa.chunked_array(keys), "n_tokens": np.concatenate(counts).astype(np.int64)})
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, index.schema) as writer:
                writer.write_table(index)
            held, sizes = stream.getvalue(), np.concatenate(lengths)
            out.write((np.cumsum(sizes) - sizes).astype("<i8").tobytes())
            out.write(held)
            out.write(np.array([n_ids, sizes.size, held.size], "<i8").tobytes() + MAGIC)
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()),
                                          "path": [f"{folder}/{name}"], "n_ids": pa.array([n_ids], pa.int64())})

    rows = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(run, "part long, path string, n_ids long").write.parquet(f"{folder}/manifest")
    return documents.sparkSession.read.parquet(f"{folder}/manifest")


class TokenFile:
    """One file opened for reading: its documents, and any range of its ids."""

    def __init__(self, path: str):
        system, at = place(path)
        self.file = system.open_input_file(at)
        size = self.file.size()
        trailer = self.file.read_at(TRAILER, size - TRAILER) if size >= TRAILER else b""
        if trailer[24:] != MAGIC:
            raise ValueError(f"not a whole token file: {path}")
        self.n_ids, n_blocks, n_index = np.frombuffer(trailer[:24], "<i8").tolist()
        self.body = size - TRAILER - n_index - 8 * n_blocks
        footer = self.file.read_at(8 * n_blocks + n_index, self.body)
        self.starts = np.append(np.frombuffer(footer[:8 * n_blocks], "<i8"), self.body)
        self.documents = pa.ipc.open_stream(footer[8 * n_blocks:]).read_all()

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from ``first`` to ``last`` (exclusive); only their blocks are read."""
        if first >= last:
            return np.empty(0, np.uint32)
        lo, hi = first // BLOCK, (last - 1) // BLOCK + 1
        begin = int(self.starts[lo])
        data = self.file.read_at(int(self.starts[hi]) - begin, begin)
        return unpacked(data, self.starts[lo:hi] - begin)[first - lo * BLOCK:last - lo * BLOCK]


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` per document of the files that ``manifest`` lists.

    ``start`` counts the ids of all documents before; ``ids`` are unsigned 32-bit integers, the end
    id included.
    """
    spark = manifest.sparkSession
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, begin in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                source = TokenFile(path)
                keys = source.documents["doc_id"].combine_chunks().cast(pa.int64())
                edges = np.concatenate([[0], np.cumsum(source.documents["n_tokens"].to_numpy())])
                lo = 0
                while lo < len(keys):
                    hi = max(lo + 1, int(np.searchsorted(edges, edges[lo] + GROUP, "right")) - 1)
                    ids = source.ids(int(edges[lo]), int(edges[hi])).astype("<u4")
                    cuts = (4 * (edges[lo:hi + 1] - edges[lo])).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [keys[lo:hi], pa.array(begin + edges[lo:hi]), pa.array(np.diff(edges[lo:hi + 1])),
                         pa.Array.from_buffers(pa.binary(), hi - lo, [None, pa.py_buffer(cuts), pa.py_buffer(ids)])],
                        ["doc_id", "start", "n_tokens", "ids"])
                    lo = hi

    tasks = 4 * spark.sparkContext.defaultParallelism
    return files.repartition(tasks).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents, write them as token files and read these back: place, length and checksum of each.

    The default tokenizer is ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"{checkpoint_root(spark).rstrip('/')}/token-ids-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    read = read_token_files(write_token_files(documents, folder, tokenizer))
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
