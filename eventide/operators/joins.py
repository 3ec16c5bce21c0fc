"""Two-input operators: window joins, interval joins, as-of joins and checked broadcasts.

All joins are equi-joins on the key plus a time bucket, so a key holding a large share of
the rows is still spread over many tasks, and no join degenerates into a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, running, time_chunk

# Rows a replicated side may hold; above it the join falls back to a shuffled join.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for replication to every task, but only after counting it.

    Beyond ``max_rows`` the input is returned unmarked and Spark plans a shuffled join
    (which adaptive execution may still turn into a broadcast at runtime).
    """
    return F.broadcast(small) if small.limit(max_rows + 1).count() <= max_rows else small


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str,
                  right_time: str, lower_seconds: int, upper_seconds: int,
                  lower_inclusive: bool = True, upper_inclusive: bool = True) -> DataFrame:
    """Pairs with equal keys and ``left_time + lower <= right_time <= left_time + upper``.

    The right side is bucketed by ``right_time`` in buckets as wide as the interval and each
    left row is copied to the (at most two) buckets its interval touches, so the join is on
    ``keys`` plus bucket and each pair is found exactly once. Columns must not clash apart
    from ``keys``.
    """
    width_us = max(upper_seconds - lower_seconds, 1) * 1_000_000
    lo_us, hi_us = lower_seconds * 1_000_000, upper_seconds * 1_000_000
    lt = F.unix_micros(F.col(left_time))
    first_b = F.floor((lt + F.lit(lo_us)) / F.lit(width_us)).cast("long")
    last_b = F.floor((lt + F.lit(hi_us)) / F.lit(width_us)).cast("long")
    lb = left.withColumn("_b", F.explode(F.sequence(first_b, last_b)))
    rb = right.withColumn("_b", F.floor(F.unix_micros(F.col(right_time)) / F.lit(width_us)).cast("long"))
    j = lb.join(rb, on=[*keys, "_b"])
    delta = F.unix_micros(F.col(right_time)) - F.unix_micros(F.col(left_time))
    cond = (delta >= F.lit(lo_us)) if lower_inclusive else (delta > F.lit(lo_us))
    cond = cond & ((delta <= F.lit(hi_us)) if upper_inclusive else (delta < F.lit(hi_us)))
    return j.where(cond).drop("_b")


def asof_join(facts: DataFrame, versions: DataFrame, keys: list[str], fact_time: str,
              version_time: str, version_cols: list[str], tie_col: str,
              chunk_seconds: int = 3600) -> DataFrame:
    """Each fact with the key's version in force at its time.

    The version in force is the latest with ``version_time <= fact_time``; among versions
    at one instant the larger ``tie_col`` wins. Both inputs are merged into one time-ordered
    stream per key and the latest version is carried forward by a chunked scan, so a key
    with many rows is split by time. Facts with no earlier version get nulls.
    """
    v = F.struct(*[F.col(c) for c in [tie_col, *version_cols] if c in versions.columns])
    fact_cols = facts.columns
    f = facts.select(*[F.col(c) for c in fact_cols],
                     F.col(fact_time).alias("_t"), F.lit(1).alias("_side"),
                     F.lit(None).cast("long").alias("_tie"), F.lit(None).alias("_v"))
    vv = versions.select(*[F.col(k) for k in keys], F.col(version_time).alias("_t"),
                         F.lit(0).alias("_side"), F.col(tie_col).cast("long").alias("_tie"), v.alias("_v"))
    f = f.withColumn("_v", F.lit(None).cast(vv.schema["_v"].dataType))
    u = f.unionByName(vv, allowMissingColumns=True)
    order = [F.col("_t"), F.col("_side"), F.col("_tie")]
    r = running(u, keys, order, time_chunk("_t", chunk_seconds), [Agg("_cur", "last_nonnull", "_v")])
    out = r.where(F.col("_side") == 1)
    return out.select(*fact_cols, *[F.col(f"_cur.{c}").alias(c) for c in [tie_col, *version_cols]])
