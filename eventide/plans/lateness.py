"""Watermarks and late data over the feeds, evaluated exactly on stored input.

A bounded-disorder watermark before an arrival is ``h - 1 us``, with ``h`` the largest event
time among earlier arrivals less the delay. That is a prefix maximum over the whole feed in
arrival order; it is computed by the chunked scan of :mod:`eventide.operators.scan`
(per-minute maxima, a prefix over the minutes, and a window inside each minute), never by
a single-partition window over raw rows.

Lateness comes in two kinds: a *row* is late when its own time is behind the watermark, a
*window* is late when the watermark has passed its end. Both are decided per arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import with_window
from eventide.functions.values import tip_sum
from eventide.operators.scan import Agg, running, time_chunk
from eventide.plans.fare_windows import fares
from eventide.sources.tables import read_table


def _ride_arrival():
    return [F.col("ingest_time"), F.col("ride_id"), ~F.col("is_start")]


def _fare_arrival():
    return [F.col("ingest_time"), F.col("ride_id")]


ARRIVAL_CHUNK_SECONDS = 60


def with_watermark_column(df: DataFrame, event_time: str, arrival: list[Column], delay_seconds: int,
                          chunk_seconds: int = ARRIVAL_CHUNK_SECONDS) -> DataFrame:
    """Add ``seq`` (arrival position), ``h`` (max earlier event time less the delay) and
    ``watermark`` (``h - 1 us``, null for the first arrival)."""
    r = running(df, [], arrival, time_chunk("ingest_time", chunk_seconds),
                [Agg("seq", "count"), Agg("_max_before", "max", event_time, inclusive=False)])
    h = F.col("_max_before") - F.expr(f"INTERVAL {delay_seconds} SECONDS")
    return (r.withColumn("h", h).withColumn("watermark", F.col("h") - F.expr("INTERVAL 1 MICROSECOND"))
            .drop("_max_before"))


def behind(event_time: str) -> Column:
    return F.coalesce(F.col(event_time) <= F.col("watermark"), F.lit(False))


def watermark_bounded(spark: SparkSession, data_dir: str, delay_seconds: int = 20) -> DataFrame:
    """Per ride event in arrival order: the 20-second bounded-disorder watermark and lag flag."""
    r = with_watermark_column(read_table(spark, data_dir, "taxi_rides"), "event_time", _ride_arrival(),
                              delay_seconds)
    return r.select("seq", "ride_id", "is_start", "event_time", "watermark",
                    behind("event_time").alias("behind"))


def watermark_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fare in arrival order: the zero-delay watermark and whether the fare is behind it."""
    r = with_watermark_column(read_table(spark, data_dir, "taxi_fares"), "start_time", _fare_arrival(), 0)
    return r.select("seq", "ride_id", "start_time", "watermark", behind("start_time").alias("behind"))


def classified_fares(spark: SparkSession, data_dir: str, delay_seconds: int = 300,
                     size: str = "1 hour") -> DataFrame:
    """Distinct fares with their hourly window and ``h`` at arrival (no ``h`` for the first)."""
    f = with_watermark_column(fares(spark, data_dir), "start_time", _fare_arrival(), delay_seconds)
    return with_window(f, "start_time", size)


def drop_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly tip sums per driver; fares whose window had closed on arrival are dropped."""
    f = classified_fares(spark, data_dir)
    kept = f.where(F.col("h").isNull() | (F.col("window_end") > F.col("h")))
    return kept.groupBy("driver_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("fares"), tip_sum().alias("tip_sum"))


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fares too late for their hourly window under a five-minute watermark."""
    f = classified_fares(spark, data_dir)
    return f.where(F.col("window_end") <= F.col("h")).select(
        "ride_id", "driver_id", "start_time", "ingest_time", "window_start")


def allowed_lateness(spark: SparkSession, data_dir: str, lateness_hours: int = 1) -> DataFrame:
    """Hourly tip sums fired when the window closes, then once more per late fare.

    A fare is on time while ``h`` is before the window end, a late update while ``h`` is
    within the allowed lateness after it, and dropped beyond. The first firing covers the
    on-time fares; each late update fires over everything not dropped so far. A window
    with no on-time fare first fires at its first late update.
    """
    f = classified_fares(spark, data_dir)
    end_plus = F.col("window_end") + F.expr(f"INTERVAL {lateness_hours} HOURS")
    on_time = f.where(F.col("h").isNull() | (F.col("h") < F.col("window_end")))
    late = f.where((F.col("h") >= F.col("window_end")) & (F.col("h") < end_plus))
    keys = ["driver_id", "window_start"]
    first = on_time.groupBy(*keys).agg(F.count(F.lit(1)).alias("on_n"),
                                       F.sum(F.col("tip").cast("double")).alias("on_tips"))
    late = running(late.withColumn("tipd", F.col("tip").cast("double")), keys, _fare_arrival(),
                   time_chunk("ingest_time", 3600), [Agg("k", "count"), Agg("late_tips", "sum", "tipd")])
    upd = late.join(first, on=keys, how="left").select(
        *keys,
        (F.when(F.col("on_n").isNotNull(), F.lit(1)).otherwise(F.lit(0)) + F.col("k")).cast("int").alias("firing"),
        (F.coalesce(F.col("on_n"), F.lit(0)) + F.col("k")).alias("fares"),
        F.when(F.col("on_tips").isNull(), F.col("late_tips")).when(F.col("late_tips").isNull(), F.col("on_tips"))
        .otherwise(F.col("on_tips") + F.col("late_tips")).alias("tip_sum"))
    base = first.select(*keys, F.lit(1).alias("firing"), F.col("on_n").alias("fares"),
                        F.col("on_tips").alias("tip_sum"))
    return base.unionByName(upd)


def tips_with_late_fares_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fares tagged ``late`` when behind the zero-delay watermark on arrival."""
    f = with_watermark_column(fares(spark, data_dir), "start_time", _fare_arrival(), 0)
    return f.withColumn("late", F.coalesce(F.col("start_time") < F.col("h"), F.lit(False)))


def late_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output: fares that arrived behind the watermark, columns unchanged."""
    cols = read_table(spark, data_dir, "taxi_fares").columns
    return tips_with_late_fares_split(spark, data_dir).where("late").select(*cols)


def tips_with_late_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and minute, tips of on-time fares; late fares go to :func:`late_fares`."""
    f = with_window(tips_with_late_fares_split(spark, data_dir).where(~F.col("late")), "start_time", "1 minute")
    return f.groupBy("driver_id", "window_start", "window_end").agg(tip_sum().alias("tip_sum"))


_ARR = "ORDER BY ingest_time, ride_id"
_H5 = f"max(start_time) OVER ({_ARR} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 MINUTE"
_CLASSIFIED = f"""(
  SELECT *, window_start + INTERVAL 1 HOUR AS window_end FROM (
    SELECT *, {_H5} AS h, to_timestamp((epoch_us(start_time) // 3600000000) * 3600) AS window_start
    FROM (SELECT DISTINCT * FROM taxi_fares)))"""

WATERMARK_BOUNDED_SQL = """
SELECT seq, ride_id, is_start, event_time, watermark, coalesce(event_time <= watermark, false) AS behind FROM (
  SELECT row_number() OVER w AS seq, *,
         max(event_time) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 20 SECOND - INTERVAL 1 MICROSECOND AS watermark
  FROM taxi_rides WINDOW w AS (ORDER BY ingest_time, ride_id, is_start DESC))
"""

WATERMARK_MONOTONIC_SQL = """
SELECT seq, ride_id, start_time, watermark, coalesce(start_time <= watermark, false) AS behind FROM (
  SELECT row_number() OVER w AS seq, *,
         max(start_time) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MICROSECOND AS watermark
  FROM taxi_fares WINDOW w AS (ORDER BY ingest_time, ride_id))
"""

DROP_LATE_ROWS_SQL = f"""
SELECT driver_id, window_start, window_end, count(*) AS fares, coalesce(sum(CAST(tip AS DOUBLE)), 0) AS tip_sum
FROM {_CLASSIFIED} WHERE h IS NULL OR window_end > h
GROUP BY driver_id, window_start, window_end
"""

LATE_SIDE_OUTPUT_SQL = f"""
SELECT ride_id, driver_id, start_time, ingest_time, window_start FROM {_CLASSIFIED} WHERE window_end <= h
"""

ALLOWED_LATENESS_SQL = f"""
WITH c AS {_CLASSIFIED},
o AS (SELECT driver_id, window_start, count(*) AS on_n, sum(CAST(tip AS DOUBLE)) AS on_tips
      FROM c WHERE h IS NULL OR h < window_end GROUP BY 1, 2),
l AS (SELECT driver_id, window_start,
             row_number() OVER w AS k,
             sum(CAST(tip AS DOUBLE)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS late_tips
      FROM c WHERE h >= window_end AND h < window_end + INTERVAL 1 HOUR
      WINDOW w AS (PARTITION BY driver_id, window_start ORDER BY ingest_time, ride_id))
SELECT driver_id, window_start, 1 AS firing, on_n AS fares, on_tips AS tip_sum FROM o
UNION ALL
SELECT l.driver_id, l.window_start, CAST((CASE WHEN o.on_n IS NULL THEN 0 ELSE 1 END) + k AS INTEGER),
       coalesce(o.on_n, 0) + k,
       CASE WHEN o.on_tips IS NULL THEN late_tips WHEN late_tips IS NULL THEN o.on_tips ELSE o.on_tips + late_tips END
FROM l LEFT JOIN o USING (driver_id, window_start)
"""

TIPS_WITH_LATE_FARES_SQL = f"""
SELECT driver_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       coalesce(sum(CAST(tip AS DOUBLE)), 0) AS tip_sum
FROM (SELECT *, to_timestamp((epoch_us(start_time) // 60000000) * 60) AS window_start,
             max(start_time) OVER ({_ARR} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h
      FROM (SELECT DISTINCT * FROM taxi_fares))
WHERE h IS NULL OR start_time >= h
GROUP BY driver_id, window_start
"""
