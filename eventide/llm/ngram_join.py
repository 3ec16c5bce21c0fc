"""Near-duplicate documents by the Jaccard similarity of their word n-gram sets.

Documents and n-grams form a sparse incidence matrix, and its product with its own transpose holds
the overlap of each pair of documents. Only a few parts of the product are needed:

1. The incidences are dealt out by n-gram, which gives the exact number of documents of each.
   An n-gram of one document is in no overlap, and a document with many of those has no partner.
2. Two sets of similarity t share one of the first ``n - ceil(t * n) + 1`` n-grams of each in any common
   order. With rare n-grams first, few of these lie in several documents. Documents that meet in them
   form clusters, and pairs of different clusters are not similar.
3. Within a cluster, blocks of documents are multiplied, a stretch of n-grams at a time. Pairs whose
   sizes lie too far apart are left out. A large cluster is first compared with one of its documents;
   those that are similar to it need no comparison with each other.

A block hands on only the groups that it finds, so copies are never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.tables import stored
from eventide.llm.textbytes import Hasher, Piece, gram_starts, grams, mix, pack, pieces, unpack
from eventide.operators.groups import changes, whole_groups

SIZE, PERCENT = 4, 85
#: Bytes of text for each share of the n-grams, and of an n-gram's hash beside the number of its share.
SHARE_BYTES, KEY_BYTES = 12 << 20, 5
#: n-grams sent on together, with their documents numbered from 0.
SENT, MOST_DOCUMENTS = 3_000_000, 1 << 16
#: Documents and n-grams multiplied at a time.
BLOCK, COLUMNS = 512, 4096


def gram_sets(piece: Piece, hasher: Hasher, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of a piece, sorted within each document, and their borders.

    A text of fewer words than ``size`` has all of them as its only n-gram.
    """
    words = hasher.spans(hasher.running(piece.data), piece.starts, piece.ends)
    own, at = grams(words, size), np.flatnonzero(gram_starts(piece.bounds, size))
    doc, keys = piece.of_words()[at], own[at]
    for row in np.flatnonzero((piece.n_words > 0) & (piece.n_words < size)):
        short = words[piece.bounds[row]:piece.bounds[row + 1]]
        doc, keys = np.append(doc, row), np.append(keys, grams(short, short.size) + np.uint64(short.size))
    order = np.lexsort((keys, doc))
    doc, keys = doc[order], keys[order]
    fresh = np.ones(keys.size, dtype=bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    return keys[fresh], np.searchsorted(doc[fresh], np.arange(piece.rows + 1))


def digests(keys: np.ndarray, edges: np.ndarray) -> list[bytes]:
    """Sixteen bytes that stand for the set of each document."""
    sums = np.cumsum([mix(keys), mix(keys ^ np.uint64(0x5851F42D4C957F2D))], axis=1)
    sums = np.concatenate([np.zeros((2, 1), np.uint64), sums], axis=1)
    return [d.tobytes() for d in (sums[:, edges[1:]] - sums[:, edges[:-1]]).T]


PARCEL = "share long, origin long, about boolean, documents binary, keys binary, same binary"
PARCEL_COLUMNS = ["share", "origin", "about", "documents", "keys", "same"]


def incidences(documents: DataFrame, size: int, bits: int) -> DataFrame:
    """The n-grams of all documents in parcels, by origin (some documents of a task) and share of the hashes.

    A parcel holds the number of the document within the origin, and the n-gram, for each incidence.
    One more parcel for each origin has ids, set sizes and digests of its documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, number = Hasher(), TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, ...]] = []

        def parcels() -> pa.RecordBatch:
            ids, n, same, keys = (np.concatenate(x) for x in zip(*held))
            document = np.repeat(np.arange(n.size, dtype=np.uint16), n)
            share = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(keys.size, np.int64)
            order = np.argsort(share, kind="stable")
            shares, starts = np.unique(share[order], return_index=True)
            short = (keys[order] << np.uint64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
            cuts = [slice(a, b) for a, b in zip(starts, [*starts[1:], keys.size])]
            return pa.RecordBatch.from_arrays(
                [pa.array([number % (1 << max(bits, 1)), *shares], pa.int64()), pa.array([number] * (len(cuts) + 1), pa.int64()),
                 pa.array([True, *[False] * len(cuts)]),
                 pa.array([pack(ids), *(pack(document[order[c]]) for c in cuts)], pa.binary()),
                 pa.array([pack(n), *(short[c].tobytes() for c in cuts)], pa.binary()),
                 pa.array([b"".join(same), *[None] * len(cuts)], pa.binary())],
                PARCEL_COLUMNS)

        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for piece in pieces(batch["text"], lower=True):
                if held and sum(h[3].size for h in held) > SENT or sum(h[0].size for h in held) + piece.rows > MOST_DOCUMENTS:
                    yield parcels()
                    held, number = [], number + 1
                keys, edges = gram_sets(piece, hasher, size)
                held.append((ids[piece.lo:piece.hi], np.diff(edges), np.array(digests(keys, edges), dtype=object), keys))
        if held:
            yield parcels()

    return documents.mapInArrow(run, PARCEL)


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Each group of sorted batches as a table of its own."""
    for table in whole_groups(batches, keys):
        starts = [0, *changes([table[k].combine_chunks() for k in keys]), table.num_rows]
        for a, b in zip(starts, starts[1:]):
            yield table.slice(int(a), int(b - a))


def shared_only(parcels: DataFrame) -> DataFrame:
    """The parcels with only those n-grams that several documents have, each with a level of how many.

    The level has four steps to a doubling and comes in ``same``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches, ["share"]):
            yield from table.filter(table["about"]).to_batches()
            table = table.filter(pc.invert(table["about"]))
            if not table.num_rows:
                continue
            short = [np.frombuffer(k.as_buffer(), np.uint8).reshape(-1, KEY_BYTES) for k in table["keys"]]
            sizes = [len(k) for k in short]
            wide = np.zeros((sum(sizes), 8), np.uint8)
            wide[:, :KEY_BYTES] = np.concatenate(short)
            _, which, counts = np.unique(wide.view(">u8").ravel().astype(np.uint64), return_inverse=True, return_counts=True)
            level = np.minimum(4 * np.log2(counts), 255).astype(np.uint8)[which]
            shared, at = (counts > 1)[which], np.cumsum([0, *sizes])
            columns = [[], [], []]
            for row, (a, b) in enumerate(zip(at, at[1:])):
                keep = shared[a:b]
                for column, value in zip(columns, (pack(unpack(table["documents"][row].as_py(), np.uint16)[keep]),
                                                   short[row][keep].tobytes(), level[a:b][keep].tobytes())):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([*(table[c].combine_chunks() for c in PARCEL_COLUMNS[:3]),
                                              *(pa.array(c, pa.binary()) for c in columns)], PARCEL_COLUMNS)

    return parcels.repartition("share").sortWithinPartitions("share").mapInArrow(run, PARCEL)


def indexed(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, same, first, grams`` for every document.

    ``same`` is a digest of the set. A document that may have a partner also has the n-grams to look up
    (``first``) and all that others have too (``grams``, eight bytes each).
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(total // SHARE_BYTES).bit_length()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches, ["origin"]):
            about, table = table.filter(table["about"]), table.filter(pc.invert(table["about"]))
            ids, n = unpack(about["documents"][0].as_py(), np.int64), unpack(about["keys"][0].as_py(), np.int64)
            digest = about["same"][0].as_py()
            document, key, level = [np.empty(0, np.uint16)], [np.empty(0, np.uint64)], [np.empty(0, np.uint8)]
            for share, d, k, l in zip(*(table[c] for c in ("share", "documents", "keys", "same"))):
                wide = np.zeros((len(l.as_buffer()), 8), np.uint8)
                wide[:, :KEY_BYTES] = np.frombuffer(k.as_buffer(), np.uint8).reshape(-1, KEY_BYTES)
                top = np.uint64(share.as_py() << (64 - bits) if bits else 0)
                key.append((wide.view(">u8").ravel().astype(np.uint64) >> np.uint64(bits)) | top)
                document.append(unpack(d.as_py(), np.uint16))
                level.append(np.frombuffer(l.as_buffer(), np.uint8))
            document, key, level = map(np.concatenate, (document, key, level))
            order = np.lexsort((key, level, document))
            document, key = document[order], key[order]
            edges = np.searchsorted(document, np.arange(ids.size + 1))
            # Those that only this document has come first in the order, and find nothing.
            most = np.where(n > 0, n - -(-n * percent // 100) + 1 - (n - np.diff(edges)), 0)
            firsts = [key[a:a + m].view(np.int64) if m > 0 else None for a, m in zip(edges, most)]
            wholes = [np.sort(key[a:b]).tobytes() if m > 0 else None for a, b, m in zip(edges, edges[1:], most)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(n), pa.array([digest[k:k + 16] for k in range(0, len(digest), 16)], pa.binary()),
                 pa.array(firsts, pa.list_(pa.int64())), pa.array(wholes, pa.binary())],
                ["doc_id", "n_shingles", "same", "first", "grams"])

    parcels = shared_only(incidences(documents, size, bits))
    return (parcels.repartition("origin").sortWithinPartitions("origin")
            .mapInArrow(run, "doc_id long, n_shingles long, same binary, first array<long>, grams binary"))


def clusters(single: DataFrame) -> DataFrame:
    """``doc, cluster``: documents that meet in the n-grams they look up, directly or through others."""
    places = single.select("doc", F.explode("first").alias("gram"))
    several = places.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    places = stored(places.join(several, "gram"))
    labels = places.select("doc", F.col("doc").alias("cluster")).distinct()
    while True:
        lowest = places.join(labels, "doc").groupBy("gram").agg(F.min("cluster").alias("low"))
        near = places.join(lowest, "gram").groupBy("doc").agg(F.min("low").alias("low"))
        beyond = near.select(F.col("doc").alias("low"), F.col("low").alias("beyond"))
        after = stored(labels.join(near.join(beyond, "low"), "doc").select("doc", "cluster", "beyond"))
        labels = after.select("doc", F.col("beyond").alias("cluster"))
        if not after.where("cluster <> beyond").limit(1).count():
            return labels


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each of ``left`` shares with each of ``right``, both sorted sets."""
    found = np.zeros((len(left), len(right)), np.float32)
    sides = [(np.concatenate(side), np.repeat(np.arange(len(side)), [s.size for s in side])) for side in (left, right)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    if not common.size:
        return found
    entries = []
    for keys, row in sides:
        at = np.minimum(np.searchsorted(common, keys), common.size - 1)
        real = common[at] == keys
        order = np.argsort(at[real], kind="stable")
        entries.append((at[real][order], row[real][order]))
    for start in range(0, common.size, COLUMNS):
        width = min(COLUMNS, common.size - start)
        parts = []
        for (at, row), side in zip(entries, (left, right)):
            a, b = np.searchsorted(at, [start, start + width])
            part = np.zeros((len(side), width), np.float32)
            part[row[a:b], at[a:b] - start] = 1
            parts.append(part)
        found += parts[0] @ parts[1].T
    return found


def linked(sizes: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """The lowest document that each one reaches by links between side 0 and side 1, or within a single side."""
    label, crossing = np.arange(sizes.size), side.any() and not side.all()
    order = np.argsort(sizes, kind="stable")
    left = order[side[order] == side.min()]
    right = order[side[order] == side.max()]
    pairs = [np.empty((2, 0), np.int64)]
    for start in range(0, left.size, 64):
        some = left[start:start + 64]
        low, high = sizes[some[0]] * percent / 100, sizes[some[-1]] * 100 / percent
        a, b = np.searchsorted(sizes[right], [np.floor(low), np.ceil(high) + 1])
        a = a if crossing else max(a, start)
        if a < b:
            others = right[a:b]
            both = overlaps([sets[k] for k in some], [sets[k] for k in others]).astype(np.int64)
            i, j = np.nonzero((100 + percent) * both >= percent * (sizes[some][:, None] + sizes[others]))
            pairs.append(np.stack([some[i], others[j]]))
    a, b = np.concatenate(pairs, axis=1)
    while True:
        after = label.copy()
        np.minimum.at(after, a, label[b])
        np.minimum.at(after, b, label[a])
        after = after[after]
        if (after == label).all():
            return label
        label = after


def products(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join the similar documents of each ``cluster`` and pair of blocks ``x, y``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cluster", "x", "y"]):
            starts = [0, *changes([table[k].combine_chunks() for k in ("cluster", "x", "y")]), table.num_rows]
            doc, size, side = (table[c].to_numpy() for c in ("doc", "size", "side"))
            sets = [np.frombuffer(g.as_buffer(), np.uint64) for g in table["grams"]]
            found = np.concatenate([a + linked(size[a:b], sets[a:b], side[a:b], percent) for a, b in zip(starts, starts[1:])])
            moved = np.flatnonzero(found != np.arange(doc.size))
            yield pa.RecordBatch.from_arrays([pa.array(doc[moved]), pa.array(doc[found[moved]])], ["a", "b"])

    keys = ["cluster", "x", "y"]
    return (members.select(*keys, "side", "doc", "size", "grams").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, "a long, b long"))


def links(single: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join all similar documents, directly or through others."""
    of_cluster = stored(clusters(single))
    sizes = of_cluster.groupBy("cluster").agg(F.count("*").alias("n"), F.min_by("doc", F.xxhash64("doc")).alias("lead"))
    members = single.select("doc", "size", "grams").join(of_cluster, "doc").join(sizes.where("n > 1"), "cluster")

    # Those of a large cluster that are similar to its lead are settled: they need no look at each other.
    large = members.where(F.col("n") > BLOCK)
    lead = large.where("doc = lead").select("cluster", F.struct("doc", "size", "grams").alias("first"))
    beside = large.where("doc <> lead").join(lead, "cluster")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for size, grams_, first in zip(batch["size"].to_pylist(), batch["grams"], batch["first"]):
                x, y = (np.frombuffer(g.as_buffer(), np.uint64) for g in (grams_, first["grams"]))
                both = np.intersect1d(x, y, assume_unique=True).size
                keep.append((100 + percent) * both >= percent * (size + first["size"].as_py()))
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["lead"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    settled = stored(beside.select("doc", "lead", "size", "grams", "first").mapInArrow(compare, "a long, b long"))
    done = settled.select(F.col("a").alias("doc"), F.lit(1).alias("settled")).union(
        settled.select("b", F.lit(1)).distinct())
    rows = members.join(done, "doc", "left").withColumn("settled", F.coalesce("settled", F.lit(0)))
    counts = (of_cluster.join(done, "doc", "left").groupBy("cluster")
              .agg(F.count("settled").alias("n_settled"), F.count("*").alias("all")))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK)
    counts = counts.select("cluster", blocks("n_settled").alias("closed"), F.ceil((F.col("all") - F.col("n_settled")) / BLOCK).alias("open"))
    rows = rows.join(counts, "cluster").withColumn(
        "own", F.pmod(F.xxhash64("doc"), F.when(F.col("settled") == 1, F.col("closed")).otherwise(F.col("open")))
        + F.when(F.col("settled") == 1, F.col("open")).otherwise(0))
    # An open block meets all blocks, a settled one only the open ones.
    other = F.explode(F.expr("CASE WHEN settled = 0 THEN sequence(0L, open + closed - 1) "
                             "WHEN open > 0 THEN sequence(0L, open - 1) ELSE array() END"))
    met = rows.withColumn("other", other).withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})
    met = met.withColumn("side", (F.col("own") > F.col("x")).cast("long"))
    return settled.union(products(met, percent))


def near_duplicates(documents: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document with an id.

    Two documents link when the Jaccard similarity of their sets is at least ``percent`` / 100;
    a component is named by its smallest id. Null and empty texts link with nothing. Ids are
    integers, each of one text; a repeated row gives a repeated result.
    """
    index = stored(indexed(documents.where(F.col("doc_id").isNotNull()), size, percent))
    worded = index.where("n_shingles > 0")
    single = stored(worded.where("first IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("doc"), F.first("n_shingles").alias("size"), F.first("first").alias("first"), F.first("grams").alias("grams")))
    labels = components(stored(links(single, percent)))
    sets = worded.groupBy("same").agg(F.min("doc_id").alias("doc"))
    of_set = sets.join(labels, F.col("doc") == F.col("node"), "left").select(
        "same", F.coalesce("component", "doc").alias("component_id"))
    return (worded.select("doc_id", "n_shingles", "same").join(of_set, "same").drop("same")
            .union(index.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")))


def one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Rows without an id stay.
    """
    gone = near_duplicates(documents, size, percent).where("doc_id <> component_id").select("doc_id")
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document, by four-word shingles and a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
