"""Window bounds and timestamp helpers shared by the windowed operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_window(df: DataFrame, ts, size: str, slide: str | None = None, offset: str | None = None,
                start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Assign epoch-aligned, half-open ``[start, end)`` event-time windows.

    Tumbling when ``slide`` is omitted; sliding windows give one row per window holding
    the timestamp. ``offset`` shifts the alignment (for example ``"16 hours"`` for days
    that start at midnight UTC+8).
    """
    args = [col(ts), size, slide or size]
    if offset:
        args.append(offset)
    w = F.window(*args)
    return (df.withColumn("_w", w)
            .withColumn(start, F.col("_w.start")).withColumn(end, F.col("_w.end")).drop("_w"))


def window_time(end) -> Column:
    """Timestamp a window result carries: its end minus one microsecond."""
    return col(end) - F.expr("INTERVAL 1 MICROSECOND")


def micros(c) -> Column:
    return F.unix_micros(col(c))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((micros(later) - micros(earlier)) / F.lit(1_000_000)).cast("long")


def month_start(ts) -> Column:
    return F.date_trunc("month", col(ts))


def plus(ts, interval: str) -> Column:
    return col(ts) + F.expr(f"INTERVAL {interval}")


def span(start: Column, end: Column) -> Column:
    """One window, for :func:`with_windows`."""
    return F.struct(start.alias("window_start"), end.alias("window_end"))


def calendar_window(ts, unit: str) -> Column:
    """The calendar ``week``, ``month``, ``quarter`` or ``year`` that holds a time."""
    start = F.date_trunc(unit, col(ts))
    length = {"week": "7 DAYS", "month": "1 MONTH", "quarter": "3 MONTHS", "year": "1 YEAR"}[unit]
    return span(start, start + F.expr(f"INTERVAL {length}"))


def with_windows(df: DataFrame, *windows: Column) -> DataFrame:
    """One row for each window that a row is assigned to.

    ``windows`` are :func:`span` expressions over the row's columns. They may differ in length and
    overlap; one that is null does not hold the row, and a row in no window is dropped.
    """
    return df.withColumn("_w", F.explode(F.array_compact(F.array(*windows)))).select(*df.columns, "_w.*")
