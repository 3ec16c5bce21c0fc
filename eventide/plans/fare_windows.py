"""Windowed jobs over the fare feed: tips per driver and window, and what builds on them.

Each job reads ``taxi_fares`` with its declared schema, removes redelivered copies and
aggregates per driver and event-time window of ``start_time``. Aggregates are built-ins,
so Spark combines partial results before the shuffle; the hot driver is split by window.
"""

from __future__ import annotations

import math
from statistics import median

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import window_time, with_window
from eventide.functions.values import payment_type_norm, tip_sum
from eventide.operators.windows import apply_to_windows
from eventide.sources.tables import drop_copies, read_table


def fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fares: each delivered ride's fare once."""
    return drop_copies(read_table(spark, data_dir, "taxi_fares"), "taxi_fares")


def tips_per_driver(fare_rows: DataFrame, size: str = "1 minute") -> DataFrame:
    """``(window_start, window_end, driver_id, tip_sum)`` per tumbling window of start time."""
    return (with_window(fare_rows, "start_time", size)
            .groupBy("window_start", "window_end", "driver_id")
            .agg(tip_sum().alias("tip_sum")))


def top_driver(tips: DataFrame) -> DataFrame:
    """Per window, the row with the largest tip sum; the smaller driver id wins a tie."""
    best = F.max(F.struct(F.col("tip_sum"), (-F.col("driver_id")).alias("neg_driver"),
                          F.col("driver_id")))
    return (tips.groupBy("window_start", "window_end").agg(best.alias("b"))
            .select("window_start", "window_end", F.col("b.driver_id").alias("driver_id"),
                    F.col("b.tip_sum").alias("tip_sum")))


def tips_per_driver_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip sum of each driver in each one-minute window of fare start times."""
    return tips_per_driver(fares(spark, data_dir))


def top_driver_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each one-minute window, the driver with the largest tip sum."""
    return top_driver(tips_per_driver(fares(spark, data_dir)))


def chained_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second, hourly window stage over per-driver one-minute tip sums.

    A first-stage result is timed at its window end minus one microsecond, so it falls in
    the hour its fares came from.
    """
    stage_one = tips_per_driver(fares(spark, data_dir)).withColumn("at", window_time("window_end"))
    return (with_window(stage_one, "at", "1 hour")
            .groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("results"), F.max("tip_sum").alias("max_tip_sum")))


def window_min_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and hour, the whole fare with the largest and with the smallest tip.

    Ties go to the earliest start time, then the smallest ride id.
    """
    f = with_window(fares(spark, data_dir).where(F.col("tip").isNotNull()), "start_time", "1 hour")
    hi = F.max(F.struct(F.col("tip"), (-F.unix_micros("start_time")).alias("t"),
                        (-F.col("ride_id")).alias("r"), F.col("ride_id")))
    lo = F.min(F.struct(F.col("tip"), F.col("start_time"), F.col("ride_id")))
    return (f.groupBy("driver_id", "window_start", "window_end").agg(hi.alias("hi"), lo.alias("lo"))
            .select("driver_id", "window_start", "window_end",
                    F.col("hi.ride_id").alias("max_ride_id"), F.col("hi.tip").alias("max_tip"),
                    F.col("lo.ride_id").alias("min_ride_id"), F.col("lo.tip").alias("min_tip")))


def window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the fares of each driver-hour into one fare-shaped record.

    The reduce keeps the smaller ride id and adds tip (null as 0), tolls and total fare. It
    is associative and commutative, so it runs as built-in partial aggregates.
    """
    f = with_window(fares(spark, data_dir), "start_time", "1 hour")
    return (f.groupBy("driver_id", "window_start", "window_end")
            .agg(F.min("ride_id").alias("ride_id"),
                 F.sum(F.coalesce(F.col("tip").cast("double"), F.lit(0.0))).alias("tip"),
                 F.sum(F.col("tolls").cast("double")).alias("tolls"),
                 F.sum(F.col("total_fare").cast("double")).alias("total_fare")))


def window_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares and their median tip per driver and hour, from a function over each window's rows."""
    rows = fares(spark, data_dir)
    tip = rows.columns.index("tip")

    def median_tip(driver, start, end, window):
        tips = [row[tip] for row in window if row[tip] is not None and not math.isnan(row[tip])]
        return [(driver, start, end, len(window), median(tips) if tips else None)]

    return apply_to_windows(rows, "driver_id", "start_time", "1 hour", median_tip,
                            "driver_id long, window_start timestamp, window_end timestamp, fares long, median_tip double")


def window_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver-hour window, one summary row per payment type present.

    The per-window function (count and tip sum by normalised payment type, null as
    UNKNOWN) is expressible as a grouped aggregate, so no rows are buffered per window.
    Opaque functions use :func:`eventide.operators.windows.apply_to_windows`.
    """
    f = with_window(fares(spark, data_dir), "start_time", "1 hour").withColumn(
        "payment_type", F.coalesce(payment_type_norm(), F.lit("UNKNOWN")))
    return (f.groupBy("driver_id", "window_start", "window_end", "payment_type")
            .agg(F.count(F.lit(1)).alias("fares"), tip_sum().alias("tip_sum")))


def window_aggregate_with_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate per driver-hour, then attach key and window start to the result."""
    f = with_window(fares(spark, data_dir), "start_time", "1 hour")
    return (f.groupBy("driver_id", "window_start")
            .agg(F.min("total_fare").alias("min_total_fare"),
                 F.avg(F.col("tip").cast("double")).alias("avg_tip")))


def window_top_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each hour, the ``k`` drivers with the largest tip sums (ties: smaller id first).

    ``row_number() <= k`` lets Spark keep only k rows per window before the final sort.
    """
    tips = tips_per_driver(fares(spark, data_dir), "1 hour")
    w = Window.partitionBy("window_start").orderBy(F.col("tip_sum").desc(), F.col("driver_id"))
    return (tips.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("window_start", "window_end", F.col("rank").cast("int"), "driver_id", "tip_sum"))


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver, tip sums over one-hour windows sliding every fifteen minutes."""
    f = with_window(fares(spark, data_dir), "start_time", "1 hour", "15 minutes")
    return (f.groupBy("driver_id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("fares"), tip_sum().alias("tip_sum")))


def processing_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares and tips per ten-minute window of arrival time (``ingest_time``)."""
    f = with_window(fares(spark, data_dir), "ingest_time", "10 minutes")
    return (f.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("fares"), tip_sum().alias("tip_sum")))


def global_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """One window per driver holding all its fares, fired once at the end of input."""
    return (fares(spark, data_dir).groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("fares"), tip_sum().alias("tip_sum"),
                 F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start")))


def window_firing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly tip sums per driver carrying state across the driver's windows.

    The cross-window window runs over one row per driver and hour, not over raw fares.
    """
    tips = tips_per_driver(fares(spark, data_dir), "1 hour")
    w = Window.partitionBy("driver_id").orderBy("window_start")
    return tips.select(
        "driver_id", "window_start",
        F.row_number().over(w).cast("int").alias("window_no"), "tip_sum",
        F.lag("tip_sum", 1).over(w).alias("prev_tip_sum"),
        F.sum("tip_sum").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("running_tip_sum"))


_FARES = "(SELECT DISTINCT * FROM taxi_fares)"


def _bucket(ts: str, seconds: int) -> str:
    return f"to_timestamp((epoch_us({ts}) // {seconds * 1_000_000}) * {seconds})"


TIPS_PER_DRIVER_WINDOW_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, driver_id,
       coalesce(sum(CAST(tip AS DOUBLE)), 0) AS tip_sum
FROM (SELECT {_bucket('start_time', 60)} AS window_start, driver_id, tip FROM {_FARES})
GROUP BY window_start, driver_id
"""

TOP_DRIVER_PER_WINDOW_SQL = f"""
WITH t AS ({TIPS_PER_DRIVER_WINDOW_SQL})
SELECT window_start, window_end, driver_id, tip_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY tip_sum DESC, driver_id) AS rn FROM t)
WHERE rn = 1
"""

CHAINED_WINDOWS_SQL = f"""
WITH t AS ({TIPS_PER_DRIVER_WINDOW_SQL})
SELECT {_bucket('window_end - INTERVAL 1 MICROSECOND', 3600)} AS window_start,
       {_bucket('window_end - INTERVAL 1 MICROSECOND', 3600)} + INTERVAL 1 HOUR AS window_end,
       count(*) AS results, max(tip_sum) AS max_tip_sum
FROM t GROUP BY 1, 2
"""

WINDOW_MIN_MAX_BY_SQL = f"""
SELECT driver_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       arg_max(ride_id, (tip, -epoch_us(start_time), -ride_id)) AS max_ride_id, max(tip) AS max_tip,
       arg_min(ride_id, (tip, epoch_us(start_time), ride_id)) AS min_ride_id, min(tip) AS min_tip
FROM (SELECT *, {_bucket('start_time', 3600)} AS window_start FROM {_FARES} WHERE tip IS NOT NULL)
GROUP BY driver_id, window_start
"""

WINDOW_REDUCE_SQL = f"""
SELECT driver_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, min(ride_id) AS ride_id,
       sum(coalesce(CAST(tip AS DOUBLE), 0)) AS tip, sum(CAST(tolls AS DOUBLE)) AS tolls,
       sum(CAST(total_fare AS DOUBLE)) AS total_fare
FROM (SELECT *, {_bucket('start_time', 3600)} AS window_start FROM {_FARES})
GROUP BY driver_id, window_start
"""

WINDOW_PROCESS_SQL = f"""
SELECT driver_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       coalesce(upper(trim(payment_type)), 'UNKNOWN') AS payment_type,
       count(*) AS fares, coalesce(sum(CAST(tip AS DOUBLE)), 0) AS tip_sum
FROM (SELECT *, {_bucket('start_time', 3600)} AS window_start FROM {_FARES})
GROUP BY 1, 2, 3, 4
"""

WINDOW_AGGREGATE_WITH_META_SQL = f"""
SELECT driver_id, window_start, min(total_fare) AS min_total_fare, avg(CAST(tip AS DOUBLE)) AS avg_tip
FROM (SELECT *, {_bucket('start_time', 3600)} AS window_start FROM {_FARES})
GROUP BY driver_id, window_start
"""

_HOURLY_TIPS = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, driver_id,
       coalesce(sum(CAST(tip AS DOUBLE)), 0) AS tip_sum
FROM (SELECT {_bucket('start_time', 3600)} AS window_start, driver_id, tip FROM {_FARES})
GROUP BY window_start, driver_id
"""

WINDOW_TOP_K_SQL = f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, driver_id, tip_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY tip_sum DESC, driver_id) AS rank
  FROM ({_HOURLY_TIPS}))
WHERE rank <= 3
"""

SLIDING_WINDOW_SQL = f"""
SELECT driver_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS fares, coalesce(sum(CAST(tip AS DOUBLE)), 0) AS tip_sum
FROM (SELECT f.*, {_bucket('start_time', 900)} - k * INTERVAL 15 MINUTE AS window_start
      FROM {_FARES} f, range(0, 4) r(k))
GROUP BY driver_id, window_start
"""

PROCESSING_TIME_WINDOW_SQL = f"""
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS fares, coalesce(sum(CAST(tip AS DOUBLE)), 0) AS tip_sum
FROM (SELECT *, {_bucket('ingest_time', 600)} AS window_start FROM {_FARES})
GROUP BY window_start
"""

GLOBAL_WINDOW_SQL = f"""
SELECT driver_id, count(*) AS fares, coalesce(sum(CAST(tip AS DOUBLE)), 0) AS tip_sum,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM {_FARES} GROUP BY driver_id
"""

WINDOW_FIRING_STATE_SQL = f"""
SELECT driver_id, window_start,
       CAST(row_number() OVER w AS INTEGER) AS window_no, tip_sum,
       lag(tip_sum) OVER w AS prev_tip_sum,
       sum(tip_sum) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_tip_sum
FROM ({_HOURLY_TIPS})
WINDOW w AS (PARTITION BY driver_id ORDER BY window_start)
"""

WINDOW_USER_FUNCTION_SQL = """
SELECT driver_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS fares,
       median(CAST(tip AS DOUBLE)) AS median_tip
FROM (SELECT *, to_timestamp((epoch_us(start_time) // 3600000000) * 3600) AS window_start
      FROM (SELECT DISTINCT * FROM taxi_fares))
GROUP BY driver_id, window_start
"""
