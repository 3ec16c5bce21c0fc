"""Removing benchmark passages from training text by exact word windows.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. Every
benchmark text gives its windows of ten consecutive words, or a single shorter one. The
windows of all documents are looked up among them by hash, and hits are verified on the words
themselves. Up to :data:`BROADCAST_WINDOWS` windows, each task holds their hashes; beyond that,
it holds a table of bits, of at most :data:`FILTER_BITS`, with one set for each hash. Either way
nearly all places of a document that match nothing are dropped before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import unused

WINDOW = 10
BROADCAST_WINDOWS = 100_000
FILTER_BITS = 1 << 28
BITS_PER_WINDOW = 32
MARKERS = 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for null. Only A-Z are lower-cased."""
    plain = F.length(text) == F.octet_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(F.coalesce(lower, F.lit("")), NO_WORD), lambda w: w != "")


def windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``gram, length, item_ids`` for each distinct window of the benchmark texts."""
    found = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
    return (found.where(F.size("w") > 0)
            .select("item_id", F.explode(F.transform(
                F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - size + 1)),
                lambda i: F.slice("w", i, size))).alias("gram"))
            .groupBy("gram").agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("length", F.size("gram")))


def bit_filter(grams: DataFrame, count: int):
    """A test of a gram that holds for all of ``grams`` and, while they fit, for few others.

    Spark sets the bits in pieces of 4 KB; what comes to the driver is bounded by ``FILTER_BITS``.
    """
    piece = 32_768
    size = min(max(piece, 1 << (count * BITS_PER_WINDOW).bit_length()), FILTER_BITS)
    place = lambda gram: F.pmod(F.xxhash64(gram), F.lit(size))
    bit = place("gram") + 1
    pieces = grams.groupBy(F.bitmap_bucket_number(bit).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = bytearray(size // 8)
    for r in pieces.toLocalIterator():
        table[(r["piece"] - 1) * piece // 8:r["piece"] * piece // 8] = r["bits"]
    held = F.lit(bytes(table))

    def maybe(gram: Column) -> Column:
        byte = F.substring(held, F.shiftright(place(gram), 3).cast("int") + 1, F.lit(1))
        return F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(
            F.element_at(F.lit([1, 2, 4, 8, 16, 32, 64, 128]), F.pmod(place(gram), F.lit(8)).cast("int") + 1)) != 0

    return maybe


def hits(documents: DataFrame, benchmark: DataFrame, keys: list[str], size: int = WINDOW) -> DataFrame:
    """Every place of a document where a benchmark window occurs, and one row besides.

    Returns ``keys, n_words, start, length, item_ids``. The further row of each document has a
    null ``start``, so that documents without a hit stay and each is read only once.
    """
    grams = windows(benchmark, size)
    by_length = {r["length"]: r["count"] for r in grams.groupBy("length").count().collect()}  # at most ``size`` rows
    count = sum(by_length.values())
    if count <= BROADCAST_WINDOWS:
        held = [r["hash"] for r in grams.select(F.xxhash64("gram").alias("hash")).distinct().collect()]
        maybe = lambda gram: F.xxhash64(gram).isin(held)
    else:
        maybe = bit_filter(grams, count)

    def places(n: int) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size("w") - n + 1), lambda i: maybe(F.slice("w", i, n)))
        return F.when(F.size("w") >= n, F.transform(starts, lambda i: F.struct(
            i.alias("start"), F.slice("w", i, n).alias("gram")))).otherwise(F.array())

    # The further rows join with markers, which no words can equal. There are many, so that no task gets all documents.
    mark = lambda number: F.array(F.concat(F.lit(" "), number.cast("string")))
    of_text = F.pmod(F.xxhash64(*keys, F.size("w")), F.lit(MARKERS))
    marker = F.array(F.struct(F.lit(None).cast("int").alias("start"), mark(of_text).alias("gram")))
    known = grams.select("gram", "item_ids").unionByName(grams.sparkSession.range(MARKERS).select(
        mark(F.col("id")).alias("gram"), F.lit(None).cast("array<string>").alias("item_ids")))
    # Each text goes through an explode of one element: else the optimiser would put the
    # splitting of the whole text in place of every use of its words.
    return (documents.select(*keys, F.explode_outer(F.array(words(F.col("text")))).alias("w"))
            .select(*keys, F.size("w").alias("n_words"), F.concat(marker, *map(places, sorted(by_length))).alias("places"))
            .select(*keys, "n_words", F.explode_outer("places").alias("at"))
            .select(*keys, "n_words", "at.start", "at.gram").join(known, "gram")
            .select(*keys, "n_words", "start", F.size("gram").alias("length"), "item_ids"))


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for every row of ``documents``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, each once, and
    ``item_ids`` are the benchmark items (as sorted strings) whose windows occur. Rows are told
    apart by their place in the input, so repeated ids and null ids keep a row each. Benchmark
    items without an id mark words but are not listed.
    """
    numbered = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    ends = F.max(F.col("start") + F.col("length")).over(
        Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.col("start") + F.col("length") - F.greatest("start", F.coalesce(ends, F.lit(0)))
    return (hits(numbered, benchmark, ["doc_id", "row"], size)
            .withColumn("fresh", F.greatest(fresh, F.lit(0)))
            .groupBy("row").agg(
                F.first("doc_id").alias("doc_id"), F.first("n_words").cast("long").alias("n_words"),
                F.coalesce(F.sum(F.when(F.col("start").isNotNull(), F.col("fresh"))), F.lit(0)).cast("long").alias("n_hit"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
            .drop("row"))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents, all their columns kept, that hold no benchmark window.

    The ids of contaminated documents are joined back, so every row of such an id goes; rows
    with a null id are judged by their text.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2(F.coalesce("text", F.lit("")), 256)))
    found = unused("found", documents)
    bad = (hits(documents.select(key.alias(found), "text"), benchmark, [found], size)
           .where(F.col("start").isNotNull()).select(found).distinct())
    return documents.join(bad, key == F.col(found), "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark texts, and which items."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contamination(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
