"""Ordered scans per key that stay parallel when one key holds a large share of the rows.

A running aggregate over ``Window.partitionBy(key).orderBy(t)`` puts every row of a key in
one task. Here each key is cut further into *chunks*, a bucket expression that never
decreases along the order (for example the hour of the first order column):

1. the running aggregate is computed inside each ``(key, chunk)`` group,
2. each group's totals come from an aggregate that combines partially before its shuffle;
   the totals of earlier chunks are combined by a second, much smaller window per key,
3. that prefix is joined back and merged with the local value.

Only summaries (one row per key and chunk) cross chunk borders, so the hot key of a skewed
feed is spread over as many tasks as it has chunks. With no key the same plan gives exact
global positions and prefix maxima without a single-partition window over raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


@dataclass(frozen=True)
class Agg:
    """One running value.

    kind: ``count`` (rows), ``count_nonnull``, ``sum``, ``max``, ``min``, ``prev`` (value of
    the row just before, null kept), ``last_nonnull`` (latest non-null value so far) or
    ``first`` (value of the first row of the key).
    inclusive: whether the current row takes part (``prev`` is always exclusive).
    """

    name: str
    kind: str
    col: object = None
    inclusive: bool = True

    def column(self) -> Column:
        if self.col is None:
            return F.lit(1)
        return F.col(self.col) if isinstance(self.col, str) else self.col


def time_chunk(ts, width_seconds: int) -> Column:
    """Bucket number of a timestamp, usable as a chunk for orders that start with it."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(width_seconds * 1_000_000)).cast("long")


def running(df: DataFrame, keys: list[str], order: list[Column], chunk: Column,
            aggs: list[Agg], reverse: bool = False) -> DataFrame:
    """Add one column per ``Agg``, each evaluated over the key's rows in ``order``.

    ``order`` lists ascending sort expressions giving a total order within a key, up to
    interchangeable rows; ``chunk`` must not decrease along it. ``reverse`` scans from the
    end (so ``prev`` becomes the next row). Key columns must not be null.

    One shuffle by ``(keys, chunk)`` feeds a window inside each chunk. Each chunk's totals
    come from a partial aggregate of the same input (one row per key and chunk); only those
    are combined across chunks (a window per key over one row per chunk) and joined back.
    """
    order_cols = [o.desc() for o in order] if reverse else list(order)
    chunk_order = F.col(CHUNK).desc() if reverse else F.col(CHUNK).asc()
    # Position along the scan, for picking a chunk's last (or first) row in an aggregate.
    ord_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    latest, earliest = (F.min_by, F.max_by) if reverse else (F.max_by, F.min_by)

    base = df.withColumn(CHUNK, chunk)
    local_w = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)
    incl = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = local_w.rowsBetween(Window.unboundedPreceding, -1)

    local_cols, total_cols = {}, {}
    for a in aggs:
        v = a.column()
        frame = incl if a.inclusive else excl
        n = a.name
        if a.kind == "count":
            local_cols[n] = F.count(F.lit(1)).over(frame)
            total_cols[n] = F.count(F.lit(1))
        elif a.kind == "count_nonnull":
            local_cols[n] = F.count(v).over(frame)
            total_cols[n] = F.count(v)
        elif a.kind in ("sum", "max", "min"):
            fn = {"sum": F.sum, "max": F.max, "min": F.min}[a.kind]
            local_cols[n] = fn(v).over(frame)
            total_cols[n] = fn(v)
        elif a.kind == "prev":
            local_cols[n] = F.lag(F.struct(v.alias("v")), 1).over(local_w)
            total_cols[n] = latest(F.struct(v.alias("v")), ord_key)
        elif a.kind == "last_nonnull":
            local_cols[n] = F.last(v, ignorenulls=True).over(frame)
            total_cols[n] = latest(v, F.when(v.isNotNull(), ord_key))
        elif a.kind == "first":
            local_cols[n] = F.lit(None)
            total_cols[n] = earliest(F.struct(v.alias("v")), ord_key)
        else:
            raise ValueError(f"unknown running aggregate {a.kind!r}")

    local = base.withColumns({f"_l_{n}": c for n, c in local_cols.items()})
    # Chunk totals straight from the input rows: a partial aggregate before the shuffle, so
    # only one row per key and chunk is exchanged besides the one shuffle of the window.
    summary = base.groupBy(*keys, CHUNK).agg(*[c.alias(n) for n, c in total_cols.items()])

    chunk_w = Window.partitionBy(*keys).orderBy(chunk_order)
    before = chunk_w.rowsBetween(Window.unboundedPreceding, -1)
    upto = chunk_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix_cols = []
    for a in aggs:
        s = F.col(a.name)
        if a.kind in ("count", "count_nonnull", "sum"):
            p = F.sum(s).over(before)
        elif a.kind == "max":
            p = F.max(s).over(before)
        elif a.kind == "min":
            p = F.min(s).over(before)
        elif a.kind == "prev":
            p = F.last(s).over(before)
        elif a.kind == "last_nonnull":
            p = F.last(s, ignorenulls=True).over(before)
        else:
            p = F.first(s).over(upto)
        prefix_cols.append(p.alias(f"_p_{a.name}"))
    prefix = summary.select(*keys, CHUNK, *prefix_cols)

    joined = local.join(prefix, on=[*keys, CHUNK], how="inner")
    out = {}
    for a in aggs:
        lv, pv = F.col(f"_l_{a.name}"), F.col(f"_p_{a.name}")
        if a.kind in ("count", "count_nonnull"):
            out[a.name] = (F.coalesce(pv, F.lit(0)) + lv).cast("long")
        elif a.kind == "sum":
            out[a.name] = F.when(pv.isNull(), lv).when(lv.isNull(), pv).otherwise(pv + lv)
        elif a.kind == "max":
            out[a.name] = F.greatest(pv, lv)
        elif a.kind == "min":
            out[a.name] = F.least(pv, lv)
        elif a.kind == "prev":
            out[a.name] = F.coalesce(lv, pv).getField("v")
        elif a.kind == "last_nonnull":
            out[a.name] = F.coalesce(lv, pv)
        else:
            out[a.name] = pv.getField("v")
    drop = [f"_l_{a.name}" for a in aggs] + [f"_p_{a.name}" for a in aggs] + [CHUNK]
    return joined.withColumns(out).drop(*drop)


def sequence_number(df: DataFrame, order: list[Column], chunk: Column, name: str = "seq",
                    keys: list[str] | None = None) -> DataFrame:
    """1-based position in ``order`` (per key, or over the whole input when no key)."""
    return running(df, keys or [], order, chunk, [Agg(name, "count")])


def sessionize(df: DataFrame, keys: list[str], ts: str, gap_seconds: int, chunk: Column,
               start: str = "session_start") -> DataFrame:
    """Tag each row with the start of its activity session.

    Sorted by ``ts`` within a key, a row more than ``gap_seconds`` after the previous one
    opens a new session; a row exactly one gap later continues it. The session is named by
    the time of its first row. Hot keys are split by ``chunk`` as in :func:`running`.
    """
    gap_us = gap_seconds * 1_000_000
    t = F.unix_micros(F.col(ts))
    base = df.withColumn(CHUNK, chunk)
    w = Window.partitionBy(*keys, CHUNK).orderBy(F.col(ts))
    prev_t = F.lag(t, 1).over(w)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (base
             .withColumn("_opens", prev_t.isNotNull() & ((t - prev_t) > F.lit(gap_us)))
             .withColumn("_local_start", F.max(F.when(F.col("_opens"), F.col(ts))).over(upto))
             .withColumn("_chunk_first", F.first(ts).over(upto))
             .withColumn("_is_last", F.lead(F.lit(1), 1).over(w).isNull()))
    summary = local.where(F.col("_is_last")).select(
        *keys, CHUNK, F.col("_chunk_first").alias("_first"), F.col(ts).alias("_last"),
        F.col("_local_start").alias("_inner_start"))
    cw = Window.partitionBy(*keys).orderBy(CHUNK)
    prev_last = F.lag(F.unix_micros(F.col("_last")), 1).over(cw)
    summary = summary.withColumn(
        "_first_opens", prev_last.isNull() | ((F.unix_micros(F.col("_first")) - prev_last) > F.lit(gap_us)))
    summary = summary.withColumn(
        "_chunk_start", F.coalesce(F.col("_inner_start"), F.when(F.col("_first_opens"), F.col("_first"))))
    summary = summary.withColumn(
        "_carried", F.max("_chunk_start").over(cw.rowsBetween(Window.unboundedPreceding, -1)))
    summary = summary.select(*keys, CHUNK, "_first", "_first_opens", "_carried")
    joined = local.join(summary, on=[*keys, CHUNK], how="inner")
    session = F.coalesce(F.col("_local_start"),
                         F.when(F.col("_first_opens"), F.col("_first")).otherwise(F.col("_carried")))
    return joined.withColumn(start, session).drop(
        CHUNK, "_opens", "_local_start", "_chunk_first", "_is_last", "_first", "_first_opens", "_carried")
