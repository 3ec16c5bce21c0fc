"""Streaming forms of the windowed fare jobs, with checkpoints and exactly-once sinks.

Windows are emitted in append mode once the event-time watermark passes their end; the
second stage of the top-driver job windows the first stage's results by their result
time (window end minus one microsecond), as chained event-time windows do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.values import tip_sum


def stream_tips_per_driver(fares: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per driver and tumbling window, the tip sum, emitted once when the window closes.

    ``fares`` has a watermark on ``start_time``. Redelivered copies are dropped within the watermark (copies are byte-for-byte equal,
    so they share ``start_time``).
    """
    f = fares.dropDuplicatesWithinWatermark(["ride_id"])
    g = f.groupBy(F.window("start_time", size).alias("window"), "driver_id").agg(tip_sum().alias("tip_sum"))
    return g


def stream_top_driver(tips: DataFrame, size: str = "1 minute") -> DataFrame:
    """Second window stage: per window, the driver with the largest tip sum."""
    best = F.max(F.struct(F.col("tip_sum"), (-F.col("driver_id")).alias("neg"), F.col("driver_id")))
    g = tips.groupBy(F.window(F.window_time("window"), size).alias("w2")).agg(best.alias("b"))
    return g.select(F.col("w2.start").alias("window_start"), F.col("w2.end").alias("window_end"),
                    F.col("b.driver_id").alias("driver_id"), F.col("b.tip_sum").alias("tip_sum"))


def flatten_window(tips: DataFrame) -> DataFrame:
    return tips.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                       "driver_id", "tip_sum")
