"""Mixing text sources to target weights by weighted fair queueing.

Every document gets a virtual finish time: the words its source has handed out up to and with
it, in a shuffled order, divided by the source's target. Taking documents in the order of
these times keeps all sources in step with their targets at any point; the mix ends where the
word budget is used up. A source may be gone through several times.

No running total is taken over a whole source or over the whole mix. Both are cut into ranges
of their order, the ranges are summed first, and rows are only summed within a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import stored, unused

RANGES = 4096
SPACES = "\t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return; 0 for null."""
    flat = F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES))
    return F.size(F.filter(F.split(flat, " ", -1), lambda w: w != "")).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, size``.

    Sources in code-point order, null last, take the weights in turn and divide ``share`` times
    all words among them. No target exceeds ``most`` times its source's size: sources whose
    limit is lowest for their weight reach it first, and the others divide the rest.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source from here on
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    by_limit = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    up_to, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(Window.partitionBy())
    return (each.withColumn("weight", weight.cast("double")).withColumn("limit", most * F.col("source_size"))
            .withColumn("ratio", F.col("limit") / F.col("weight")).withColumn("budget", budget)
            .withColumn("level", (F.col("budget") - F.coalesce(F.sum("limit").over(up_to), F.lit(0.0)))
                        / F.sum("weight").over(rest))
            # the first source that its level does not fill sets the level of all after it
            .withColumn("level", -F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", -F.col("level"))))
                        .over(Window.partitionBy())["col2"])
            .select("source", "source_size", F.least(
                F.col("limit"), F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target")))


def running_total(rows: DataFrame, group: list[str], order: list[str], part: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of a group up to and with each, in ``order``.

    ``part`` numbers ranges of that order; only sums of ranges meet in one place.
    """
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy(*group, part).agg(F.sum(value).alias("_sum"))
              .select(*[F.col(g).alias(f"_{g}") for g in group], F.col(part).alias("_part"),
                      F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    same = F.col(part) == F.col("_part")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    inside = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_inside", F.sum(value).over(inside)).join(ranges, same)
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_inside", "_before", "_part", *[f"_{g}" for g in group]))


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, shuffle, size, source_size, target, times``.

    ``shuffle`` is a hash of id and text that gives the order within a source, so that reruns
    agree. Documents without words never count. ``most`` is how often a source is gone
    through, and so the most that a document is repeated. The word counts are stored in
    a table, so that each text is read once.
    """
    sizes = stored(documents.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("shuffle"),
                                    word_count(F.col("text")).alias("size")))
    own = targets(sizes, weights, share, most).withColumnRenamed("source", "of")
    placed = running_total(sizes.withColumn("part", F.shiftrightunsigned("shuffle", 52)), ["source"],
                           ["shuffle", "doc_id"], "part", "size", "served")
    placed = placed.join(own, F.col("source").eqNullSafe(F.col("of"))).drop("of", "part")
    passes = [(F.col("served") + n * F.col("source_size")) / F.nullif("target", F.lit(0.0)) for n in range(most)]
    placed = placed.withColumn("finish", F.array(*passes))
    queue = (placed.where("size > 0").select("size", "shuffle", F.explode("finish").alias("finish"))
             .where("finish is not null").withColumn("part", F.floor(F.col("finish") * RANGES)))
    budget = own.agg(F.sum("target")).first()[0] or 0.0
    ordered = running_total(queue, [], ["finish", "shuffle"], "part", "size", "taken")
    last = ordered.where(F.col("taken") <= budget).agg(F.max("finish")).first()[0]
    times = F.size(F.filter("finish", lambda f: f <= F.lit(last).cast("double")))
    return placed.withColumn("times", F.when(F.col("size") > 0, times).otherwise(0)).drop("served")


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                    most: int = 2) -> DataFrame:
    """The mix itself: the documents taken, repeats included, sorted by virtual ``finish`` time.

    Documents are matched by id and hash of the text, so rows that repeat both count once each. If
    the documents have a column ``finish``, it stays and the time is called ``finish_``.
    """
    key, order, finish = (unused(name, documents) for name in ("_id", "_shuffle", "finish"))
    plan = (mix(documents, weights, share, most).where("times > 0").groupBy("doc_id", "shuffle")
            .agg(F.min_by("finish", "times").alias("finish"), F.min("times").alias("times"))
            .select(F.col("doc_id").alias(key), F.col("shuffle").alias(order),
                    F.explode(F.slice("finish", F.lit(1), F.col("times"))).alias(finish)))
    return (documents.join(plan, F.col("doc_id").eqNullSafe(F.col(key)) & (F.xxhash64("doc_id", "text") == F.col(order)))
            .drop(key, order).orderBy(finish, "doc_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes of each document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix(documents).select("doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.col("times")).alias("taken"))
