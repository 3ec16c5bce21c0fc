"""Count-based firing, evictors, rolling per-driver folds and the decrement loop over fares.

A trigger that fires on the n-th arrival of a window reports a prefix of the window in
arrival order, so every firing is a row of a running aggregate per window. Those running
aggregates use the chunked scan, which keeps the busiest driver's day spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import with_window
from eventide.operators.scan import Agg, running, sequence_number, time_chunk
from eventide.plans.fare_windows import fares


def _arrival():
    return [F.col("ingest_time"), F.col("ride_id")]


HOUR = 3600


def _arrival_chunk():
    return time_chunk("ingest_time", HOUR)


def _tipped(df: DataFrame) -> DataFrame:
    return df.withColumn("tipd", F.col("tip").cast("double"))


def count_trigger(spark: SparkSession, data_dir: str, every: int = 10) -> DataFrame:
    """Per driver and UTC day, a cumulative tip sum fired after every ``every``-th fare."""
    f = _tipped(with_window(fares(spark, data_dir), "start_time", "1 day"))
    r = running(f, ["driver_id", "window_start"], _arrival(), _arrival_chunk(),
                [Agg("n", "count"), Agg("tips", "sum", "tipd")])
    return r.where(F.col("n") % every == 0).select(
        "driver_id", "window_start", (F.col("n") / every).cast("int").alias("firing"),
        F.col("n").alias("fares"), F.col("tips").alias("tip_sum"))


def purging_count_window(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Per driver, disjoint groups of ``size`` arrivals; each full group's tip sum."""
    f = _tipped(fares(spark, data_dir))
    r = running(f, ["driver_id"], _arrival(), _arrival_chunk(), [Agg("n", "count")])
    r = r.withColumn("group_no", (F.floor((F.col("n") - 1) / size) + 1).cast("int"))
    g = r.groupBy("driver_id", "group_no").agg(
        F.count(F.lit(1)).alias("c"),
        F.min(F.struct("ingest_time", "ride_id")).getField("ride_id").alias("first_ride_id"),
        F.max(F.struct("ingest_time", "ride_id")).getField("ride_id").alias("last_ride_id"),
        F.sum("tipd").alias("tip_sum"))
    return g.where(F.col("c") == size).drop("c")


def early_firing_window(spark: SparkSession, data_dir: str, large_tip: float = 50.0) -> DataFrame:
    """Per driver and hour: an early firing at each tip of ``large_tip`` or more, then a final one."""
    f = _tipped(with_window(fares(spark, data_dir), "start_time", "1 hour"))
    f = f.withColumn("big", F.when(F.col("tip") >= large_tip, F.lit(1)).otherwise(F.lit(0)))
    keys = ["driver_id", "window_start"]
    r = running(f, keys, _arrival(), _arrival_chunk(),
                [Agg("n", "count"), Agg("tips", "sum", "tipd"), Agg("bigs", "sum", "big")])
    early = r.where(F.col("big") == 1).select(
        *keys, F.col("bigs").cast("int").alias("firing"), F.lit("early").alias("kind"),
        F.col("n").alias("fares"), F.col("tips").alias("tip_sum"))
    final = f.groupBy(*keys).agg(
        (F.sum("big") + 1).cast("int").alias("firing"), F.count(F.lit(1)).alias("fares"),
        F.sum("tipd").alias("tip_sum")).select(*keys, "firing", F.lit("final").alias("kind"),
                                               "fares", "tip_sum")
    return early.unionByName(final)


def evict_after(spark: SparkSession, data_dir: str, every: int = 5, keep: int = 3) -> DataFrame:
    """Per driver and day: fire every ``every``-th fare, then keep only the last ``keep``.

    Firing k sees the fares from arrival ``every*k - every - keep + 1`` to ``every*k``, so
    its tip sum is a difference of two running sums; the earlier one is found by an
    equi-join on the arrival number.
    """
    f = with_window(fares(spark, data_dir), "start_time", "1 day").withColumn(
        "tip0", F.coalesce(F.col("tip").cast("double"), F.lit(0.0)))
    keys = ["driver_id", "window_start"]
    r = running(f, keys, _arrival(), _arrival_chunk(),
                [Agg("n", "count"), Agg("s", "sum", "tip0"), Agg("c", "count_nonnull", "tip")])
    span = every + keep
    fire = r.where(F.col("n") % every == 0).select(*keys, "n", "s", "c")
    base = (r.where(F.pmod(F.col("n") - F.lit(every * 2 - span), F.lit(every)) == 0)
            .select(*keys, (F.col("n") + span).alias("n"), F.col("s").alias("s0"), F.col("c").alias("c0")))
    j = fire.join(base, on=[*keys, "n"], how="left")
    seen = F.least(F.col("n"), F.lit(span)).cast("int")
    cnt = F.col("c") - F.coalesce(F.col("c0"), F.lit(0))
    tips = F.when(cnt > 0, F.col("s") - F.coalesce(F.col("s0"), F.lit(0.0)))
    return j.select(*keys, (F.col("n") / every).cast("int").alias("firing"), seen.alias("rows_seen"),
                    tips.alias("tip_sum"))


def count_evictor(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Per driver and hour, tips of only the last ``keep`` arrived fares.

    ``row_number() <= keep`` lets Spark keep ``keep`` rows per window before the shuffle.
    """
    f = with_window(fares(spark, data_dir), "start_time", "1 hour")
    keys = ["driver_id", "window_start", "window_end"]
    w = Window.partitionBy(*keys).orderBy(F.col("ingest_time").desc(), F.col("ride_id").desc())
    last = f.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= keep)
    return last.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("kept"),
        F.array_sort(F.collect_list("ride_id")).alias("kept_ride_ids"),
        F.coalesce(F.sum(F.col("tip").cast("double")), F.lit(0.0)).alias("tip_sum"))


def delta_evictor(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Per driver and hour, evict fares whose tip differs from the last fare's by ``threshold``."""
    f = with_window(fares(spark, data_dir).where(F.col("tip").isNotNull()), "start_time", "1 hour")
    keys = ["driver_id", "window_start", "window_end"]
    last = f.groupBy(*keys).agg(F.max(F.struct("ingest_time", "ride_id", "tip")).getField("tip").alias("last_tip"))
    kept = f.join(last, on=keys).where(F.abs(F.col("tip") - F.col("last_tip")) < threshold)
    return kept.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("kept"),
                                   F.sum(F.col("tip").cast("double")).alias("tip_sum"))


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running tip total per driver, one row per fare in arrival order.

    Other fields stay as in the driver's first fare, as a running sum keeps them.
    """
    f = _tipped(fares(spark, data_dir))
    r = running(f, ["driver_id"], _arrival(), _arrival_chunk(),
                [Agg("tip_total", "sum", "tipd"), Agg("first", "first", F.struct("ride_id", "payment_type"))])
    r = sequence_number(r, _arrival(), time_chunk("ingest_time", 60))
    return r.select("seq", "ride_id", "driver_id", F.col("first.ride_id").alias("first_ride_id"),
                    F.col("first.payment_type").alias("first_payment_type"), "tip_total")


def iterate_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fare's whole tip fed back through ``v -> v - 1`` while positive, every step emitted.

    The step is known, so the k iterations of a start value k unroll into one generated
    sequence per fare; :func:`eventide.operators.iterate.iterate_until` runs opaque steps.
    """
    f = fares(spark, data_dir).where(F.col("tip").isNotNull()).withColumn("v0", F.col("tip").cast("int"))
    steps = F.sequence(F.lit(1), F.greatest(F.col("v0"), F.lit(1)))
    e = f.select("ride_id", "v0", F.explode(steps).alias("step"))
    return e.select("ride_id", F.col("step").cast("int"), (F.col("v0") - F.col("step")).cast("int").alias("value"),
                    ((F.col("v0") - F.col("step")) <= 0).alias("exits"))


_FARES = "(SELECT DISTINCT * FROM taxi_fares)"
_DAY = "to_timestamp((epoch_us(start_time) // 86400000000) * 86400)"
_HOUR = "to_timestamp((epoch_us(start_time) // 3600000000) * 3600)"
_RUN = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

COUNT_TRIGGER_SQL = f"""
SELECT driver_id, window_start, CAST(n // 10 AS INTEGER) AS firing, n AS fares, tips AS tip_sum FROM (
  SELECT *, row_number() OVER w AS n, sum(CAST(tip AS DOUBLE)) OVER (w {_RUN}) AS tips
  FROM (SELECT *, {_DAY} AS window_start FROM {_FARES})
  WINDOW w AS (PARTITION BY driver_id, window_start ORDER BY ingest_time, ride_id))
WHERE n % 10 = 0
"""

PURGING_COUNT_WINDOW_SQL = f"""
SELECT driver_id, CAST(g AS INTEGER) AS group_no, arg_min(ride_id, (ingest_time, ride_id)) AS first_ride_id,
       arg_max(ride_id, (ingest_time, ride_id)) AS last_ride_id, sum(CAST(tip AS DOUBLE)) AS tip_sum
FROM (SELECT *, (row_number() OVER (PARTITION BY driver_id ORDER BY ingest_time, ride_id) - 1) // 10 + 1 AS g
      FROM {_FARES})
GROUP BY driver_id, g HAVING count(*) = 10
"""

EARLY_FIRING_WINDOW_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER w AS n, sum(CAST(tip AS DOUBLE)) OVER (w {_RUN}) AS tips,
         sum(CASE WHEN tip >= 50 THEN 1 ELSE 0 END) OVER (w {_RUN}) AS bigs
  FROM (SELECT *, {_HOUR} AS window_start FROM {_FARES})
  WINDOW w AS (PARTITION BY driver_id, window_start ORDER BY ingest_time, ride_id))
SELECT driver_id, window_start, CAST(bigs AS INTEGER) AS firing, 'early' AS kind, n AS fares, tips AS tip_sum
FROM r WHERE tip >= 50
UNION ALL
SELECT driver_id, window_start, CAST(sum(CASE WHEN tip >= 50 THEN 1 ELSE 0 END) + 1 AS INTEGER), 'final',
       count(*), sum(CAST(tip AS DOUBLE))
FROM r GROUP BY driver_id, window_start
"""

EVICT_AFTER_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id, window_start ORDER BY ingest_time, ride_id) AS n
  FROM (SELECT *, {_DAY} AS window_start FROM {_FARES}))
SELECT a.driver_id, a.window_start, CAST(a.n // 5 AS INTEGER) AS firing,
       CAST(count(*) AS INTEGER) AS rows_seen, sum(CAST(b.tip AS DOUBLE)) AS tip_sum
FROM r a JOIN r b ON a.driver_id = b.driver_id AND a.window_start = b.window_start
  AND b.n <= a.n AND b.n > a.n - (CASE WHEN a.n = 5 THEN 5 ELSE 8 END)
WHERE a.n % 5 = 0
GROUP BY a.driver_id, a.window_start, a.n
"""

COUNT_EVICTOR_SQL = f"""
SELECT driver_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS INTEGER) AS kept,
       list_sort(list(ride_id)) AS kept_ride_ids, coalesce(sum(CAST(tip AS DOUBLE)), 0) AS tip_sum
FROM (SELECT *, row_number() OVER (PARTITION BY driver_id, window_start ORDER BY ingest_time DESC, ride_id DESC) AS rn
      FROM (SELECT *, {_HOUR} AS window_start FROM {_FARES}))
WHERE rn <= 3
GROUP BY driver_id, window_start
"""

DELTA_EVICTOR_SQL = f"""
SELECT driver_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS INTEGER) AS kept,
       sum(CAST(tip AS DOUBLE)) AS tip_sum
FROM (SELECT *, arg_max(tip, (ingest_time, ride_id)) OVER (PARTITION BY driver_id, window_start) AS last_tip
      FROM (SELECT *, {_HOUR} AS window_start FROM {_FARES} WHERE tip IS NOT NULL))
WHERE abs(tip - last_tip) < 5
GROUP BY driver_id, window_start
"""

ROLLING_SUM_SQL = f"""
SELECT row_number() OVER (ORDER BY ingest_time, ride_id) AS seq, ride_id, driver_id,
       first_value(ride_id) OVER w AS first_ride_id, first_value(payment_type) OVER w AS first_payment_type,
       sum(CAST(tip AS DOUBLE)) OVER (w {_RUN}) AS tip_total
FROM {_FARES}
WINDOW w AS (PARTITION BY driver_id ORDER BY ingest_time, ride_id)
"""

ITERATE_UNTIL_SQL = f"""
SELECT ride_id, CAST(step AS INTEGER) AS step, CAST(v0 - step AS INTEGER) AS value, v0 - step <= 0 AS exits
FROM (SELECT ride_id, CAST(tip AS INTEGER) AS v0 FROM {_FARES} WHERE tip IS NOT NULL),
     LATERAL (SELECT unnest(range(1, greatest(v0, 1) + 1)) AS step)
"""
