"""Jobs that combine the ride feed with fares, driver versions or driver master data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.functions.time import plus, seconds_between, window_time, with_window
from eventide.functions.values import tip_sum
from eventide.operators.groups import cogroup
from eventide.operators.joins import asof_join, broadcast_if_small, interval_join
from eventide.operators.scan import Agg, running, sessionize, time_chunk
from eventide.plans.fare_windows import fares
from eventide.plans.rides import cleanse, distinct_starts, rides
from eventide.sources.tables import FARE_RECORD, RIDE_RECORD, SCHEMAS, drop_copies, read_table

MINUTE = 60


def _start_side(spark, data_dir):
    return distinct_starts(spark, data_dir).select("driver_id", "ride_id", F.col("event_time").alias("t"))


def _fare_side(spark, data_dir):
    return fares(spark, data_dir).select("driver_id", F.col("ride_id").alias("fare_ride_id"),
                                         F.col("start_time").alias("ft"))


def tumbling_window_join(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """START events paired with same-driver fares in the same tumbling window.

    Both sides get their window and the join is on ``(driver_id, window_start)``, so each
    window's pairs are formed independently.
    """
    a = with_window(_start_side(spark, data_dir), "t", size)
    b = with_window(_fare_side(spark, data_dir), "ft", size).drop("window_end")
    return (a.join(b, on=["driver_id", "window_start"])
            .select("window_start", "window_end", "driver_id", "ride_id", "fare_ride_id",
                    window_time("window_end").alias("pair_time")))


def sliding_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per shared two-minute window sliding by one minute; a pair repeats per window."""
    a = with_window(_start_side(spark, data_dir), "t", "2 minutes", "1 minute")
    b = with_window(_fare_side(spark, data_dir), "ft", "2 minutes", "1 minute").drop("window_end")
    return (a.join(b, on=["driver_id", "window_start"])
            .select("window_start", "window_end", "driver_id", "ride_id", "fare_ride_id"))


def session_window_join(spark: SparkSession, data_dir: str, gap_seconds: int = 10) -> DataFrame:
    """Pairs of rides and fares in one activity session formed over both inputs per driver."""
    u = (_start_side(spark, data_dir).select("driver_id", "t", "ride_id", F.lit("r").alias("side"))
         .unionByName(_fare_side(spark, data_dir)
                      .select("driver_id", F.col("ft").alias("t"), F.col("fare_ride_id").alias("ride_id"),
                              F.lit("f").alias("side"))))
    s = sessionize(u, ["driver_id"], "t", gap_seconds, time_chunk("t", MINUTE))
    ends = s.groupBy("driver_id", "session_start").agg(
        plus(F.max("t"), f"{gap_seconds} SECONDS").alias("session_end"))
    r = s.where(F.col("side") == "r").select("driver_id", "session_start", "ride_id")
    f = s.where(F.col("side") == "f").select("driver_id", "session_start",
                                             F.col("ride_id").alias("fare_ride_id"))
    return (r.join(f, on=["driver_id", "session_start"]).join(ends, on=["driver_id", "session_start"])
            .select("driver_id", "session_start", "session_end", "ride_id", "fare_ride_id"))


def interval_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """START events and same-driver fares from two minutes before to one minute after."""
    a = _start_side(spark, data_dir)
    b = _fare_side(spark, data_dir)
    j = interval_join(a, b, ["driver_id"], "t", "ft", -120, 60)
    return j.select("driver_id", "ride_id", "fare_ride_id", F.greatest("t", "ft").alias("pair_time"))


def window_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and hour, START count, fare count and fare total, either side may be empty."""
    r = distinct_starts(spark, data_dir).select("driver_id", F.col("event_time").alias("t"),
                                                F.lit(1).alias("is_ride"), F.lit(None).cast("double").alias("fare"))
    f = fares(spark, data_dir).select("driver_id", F.col("start_time").alias("t"),
                                      F.lit(0).alias("is_ride"), F.col("total_fare").cast("double").alias("fare"))
    u = with_window(r.unionByName(f), "t", "1 hour")
    return u.groupBy("window_start", "window_end", "driver_id").agg(
        F.sum("is_ride").cast("long").alias("rides"),
        F.sum(1 - F.col("is_ride")).cast("long").alias("fares"),
        F.coalesce(F.sum("fare"), F.lit(0.0)).alias("fare_total"))


def totals_of_both(key: tuple, rides: list[tuple], fares: list[tuple]) -> list[tuple]:
    """One row for a driver and hour: how many rides and fares, and what the fares add up to."""
    return [(*key, len(rides), len(fares), math.fsum(total for total, in fares))]


def window_user_cogroup(spark: SparkSession, data_dir: str, function=totals_of_both,
                        result: str = "rides long, fares long, fare_total double") -> DataFrame:
    """Per driver and hour, the STARTs and the fares handed to one function that the caller supplies.

    The function gets ride ids and fare totals; either side may be empty.
    """
    keys = ["window_start", "window_end", "driver_id"]
    r = with_window(distinct_starts(spark, data_dir), "event_time", "1 hour").select(*keys, "ride_id")
    f = with_window(fares(spark, data_dir), "start_time", "1 hour").select(*keys, F.col("total_fare").cast("double"))
    return cogroup(r, f, keys, function, f"window_start timestamp, window_end timestamp, driver_id long, {result}")


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "driver_status_changes")


def ride_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """START events with the driver's status version in force at the event time."""
    starts = distinct_starts(spark, data_dir).select("ride_id", "driver_id", "event_time")
    return asof_join(starts, status_changes(spark, data_dir), ["driver_id"], "event_time",
                     "changed_at", ["status", "vehicle_class"], "change_id")


def asof_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each START event enriched with the driver's status version in force at that time."""
    return ride_status(spark, data_dir).select("ride_id", "driver_id", "event_time", "change_id",
                                               "status", "vehicle_class")


def off_duty(ride_statuses: DataFrame) -> DataFrame:
    """Of rides with the status in force (:func:`ride_status`), those whose status is not ON_DUTY."""
    s = ride_statuses.withColumn("status", F.upper(F.trim("status")))
    return (s.where(F.col("change_id").isNotNull() & (F.col("status") != "ON_DUTY"))
            .select("ride_id", "driver_id", "event_time", "status", "change_id"))


def keyed_co_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides started while the driver's status in force was not ON_DUTY."""
    return off_duty(ride_status(spark, data_dir))


def drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drivers")


def broadcast_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """START events enriched with driver master data replicated to every task.

    The driver table is counted first and replicated only below a row limit.
    """
    d = broadcast_if_small(drivers(spark, data_dir).select("driver_id", "driver_name", "home_base", "rating"))
    s = distinct_starts(spark, data_dir).select("ride_id", "driver_id", "event_time")
    return s.join(d, on="driver_id", how="left").select(
        "ride_id", "driver_id", "event_time", "driver_name", "home_base", "rating")


def connect_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and fares in one stream; each row keeps its own record type, tagged by side."""
    r = rides(spark, data_dir)
    f = read_table(spark, data_dir, "taxi_fares")
    ride_t, fare_t = RIDE_RECORD, FARE_RECORD
    a = r.select(F.lit("ride").alias("side"), "ride_id",
                 F.struct(*ride_t.fieldNames()).alias("ride"),
                 F.lit(None).cast(fare_t).alias("fare"), "ingest_time")
    b = f.select(F.lit("fare").alias("side"), "ride_id", F.lit(None).cast(ride_t).alias("ride"),
                 F.struct(*fare_t.fieldNames()).alias("fare"), "ingest_time")
    return a.unionByName(b)


def co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and fares, each mapped by its own function into one activity record."""
    r = rides(spark, data_dir).select(
        "ride_id", "driver_id", F.col("event_time").alias("at"),
        F.when(F.col("is_start"), F.lit("ride_start")).otherwise(F.lit("ride_end")).alias("kind"),
        F.lit(None).cast("double").alias("amount"))
    f = read_table(spark, data_dir, "taxi_fares").select(
        "ride_id", "driver_id", F.col("start_time").alias("at"), F.lit("fare").alias("kind"),
        F.col("total_fare").cast("double").alias("amount"))
    return r.unionByName(f)


def ride_facts(ride_events: DataFrame, fare_rows: DataFrame) -> DataFrame:
    """One row per ride with both a START and an END, with its fare when there is one.

    Rides are grouped by ride id (at most two events each, copies harmless to max) and
    the distinct fares are joined on the same key, so both sides share one partitioning.
    """
    g = ride_events.groupBy("ride_id").agg(
        F.max(F.when(F.col("is_start"), F.struct(
            "event_time", "driver_id", "passenger_cnt",
            geo.ride_in_box().alias("in_box")))).alias("s"),
        F.max(F.when(~F.col("is_start"), F.col("event_time"))).alias("end_time"))
    done = g.where(F.col("s").isNotNull() & F.col("end_time").isNotNull())
    f = fare_rows.select("ride_id", "tip", "total_fare")
    return done.join(f, on="ride_id", how="left").select(
        "ride_id", F.col("s.driver_id").alias("driver_id"), F.col("s.event_time").alias("start_time"),
        "end_time",
        F.floor((F.unix_micros("end_time") - F.unix_micros("s.event_time")) / F.lit(60_000_000))
        .cast("long").alias("duration_minutes"),
        F.col("s.passenger_cnt").alias("passenger_cnt"), F.col("s.in_box").alias("in_box"),
        "tip", "total_fare")


def completed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per completed ride from its START, END and fare."""
    return ride_facts(rides(spark, data_dir), fares(spark, data_dir))


def _arrivals(spark, data_dir):
    """START rides and fares as delivered, in one table keyed by ride id.

    ``side`` is 0 for a ride and 1 for a fare. The columns after ``side`` only make the
    arrival order total among rows of one side that share an arrival time.
    """
    r = rides(spark, data_dir).where(F.col("is_start") & F.col("ride_id").isNotNull())
    f = read_table(spark, data_dir, "taxi_fares").where(F.col("ride_id").isNotNull())
    ride_t, fare_t = SCHEMAS["taxi_rides"], SCHEMAS["taxi_fares"]
    a = r.select("ride_id", F.lit(0).alias("side"), "ingest_time", F.col("event_time").alias("t"),
                 "driver_id", "taxi_id", *[F.col(c).cast("double").alias(n) for c, n in
                                           [("passenger_cnt", "o1"), ("start_lon", "o2"), ("start_lat", "o3"),
                                            ("end_lon", "o4"), ("end_lat", "o5")]],
                 F.lit(None).cast("string").alias("o6"),
                 F.struct(*ride_t.fieldNames()).alias("ride"), F.lit(None).cast(fare_t).alias("fare"))
    b = f.select("ride_id", F.lit(1).alias("side"), "ingest_time", F.col("start_time").alias("t"),
                 "driver_id", "taxi_id", *[F.col(c).cast("double").alias(n) for c, n in
                                           [("tip", "o1"), ("tolls", "o2"), ("total_fare", "o3")]],
                 F.lit(None).cast("double").alias("o4"), F.lit(None).cast("double").alias("o5"),
                 F.col("payment_type").alias("o6"),
                 F.lit(None).cast(ride_t).alias("ride"), F.struct(*fare_t.fieldNames()).alias("fare"))
    return a.unionByName(b)


def ride_fare_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each START ride paired with its fare by ride id, in whichever order the two arrive.

    Per ride id the feeds are read in arrival order (ride before fare on equal arrival
    times). A row waits until a row of the other side comes; a newer row of the same side
    replaces the waiting one, a match consumes the waiting row, and unmatched rows never
    pair. With one START and one fare per ride this is the inner join; with redelivered
    or repeated rows it pairs exactly as the one-shot rule does.

    The rule needs no per-key loop: a row pairs only with the row just before it, and only
    when it opens a run of its side. Along the key's rows, after any run of two or more
    rows the next run always pairs; across single-row runs pairing alternates. So a row
    opening a run pairs when the number of rows between it and the last row that repeated
    its predecessor's side is even (with position -1 standing in when there is none).
    Both running values come from chunked scans, so a hot ride id is spread over tasks.
    """
    u = _arrivals(spark, data_dir)
    order = [F.col(c) for c in ["ingest_time", "side", "t", "driver_id", "taxi_id",
                                "o1", "o2", "o3", "o4", "o5", "o6"]]
    chunk = time_chunk("ingest_time", 3600)
    u = running(u, ["ride_id"], order, chunk,
                [Agg("pos", "count"), Agg("prev", "prev", F.struct("side", "ride", "fare"))])
    u = u.withColumns({"prev_side": F.col("prev.side"), "prev_ride": F.col("prev.ride"),
                       "prev_fare": F.col("prev.fare")})
    u = u.withColumn("opens", F.col("prev_side").isNull() | (F.col("prev_side") != F.col("side")))
    # The second scan follows the positions of the first: copies tie in ``order``, and a
    # fresh sort could interleave them differently from the positions already given.
    u = running(u, ["ride_id"], [F.col("pos")], chunk,
                [Agg("last_repeat", "max", F.when(~F.col("opens"), F.col("pos")), inclusive=False)])
    gap = F.col("pos") - F.coalesce(F.col("last_repeat"), F.lit(-1)) - 1
    pairs = u.where(F.col("opens") & F.col("prev_side").isNotNull() & (F.pmod(gap, F.lit(2)) == 0))
    ride = F.coalesce(F.col("ride"), F.col("prev_ride"))
    fare = F.coalesce(F.col("fare"), F.col("prev_fare"))
    return pairs.select(
        "ride_id", ride["driver_id"].alias("driver_id"), ride["taxi_id"].alias("taxi_id"),
        ride["event_time"].alias("start_time"), ride["passenger_cnt"].alias("passenger_cnt"),
        ride["start_lon"].alias("start_lon"), ride["start_lat"].alias("start_lat"),
        ride["end_lon"].alias("end_lon"), ride["end_lat"].alias("end_lat"),
        fare["payment_type"].alias("payment_type"), fare["tip"].alias("tip"), fare["tolls"].alias("tolls"),
        fare["total_fare"].alias("total_fare"), ride["ingest_time"].alias("ride_ingest_time"),
        fare["ingest_time"].alias("fare_ingest_time"))


def cell_tips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips and ride counts per start grid cell and hour for in-box STARTs and their fares."""
    s = cleanse(distinct_starts(spark, data_dir)).select(
        "ride_id", "event_time", geo.grid_cell("start_lon", "start_lat").alias("cell"))
    f = fares(spark, data_dir).select("ride_id", "tip", F.lit(1).alias("paid"))
    j = with_window(s.join(f, on="ride_id", how="left"), "event_time", "1 hour")
    return j.groupBy("cell", "window_start").agg(
        F.count(F.lit(1)).alias("rides"), F.count("paid").alias("paid"), tip_sum().alias("tip_sum"))


def driver_shift_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Per driver, shifts of started rides separated by more than an hour, with the name."""
    s = sessionize(distinct_starts(spark, data_dir).select("driver_id", "event_time"), ["driver_id"],
                   "event_time", gap_minutes * 60, time_chunk("event_time", 3600))
    shifts = s.groupBy("driver_id", "session_start").agg(
        plus(F.max("event_time"), f"{gap_minutes} MINUTES").alias("shift_end"),
        F.count(F.lit(1)).alias("rides"))
    names = drivers(spark, data_dir).select("driver_id", "driver_name")
    return shifts.join(names, on="driver_id", how="left").select(
        "driver_id", "driver_name", F.col("session_start").alias("shift_start"), "shift_end", "rides")


def keyed_process(spark: SparkSession, data_dir: str, idle_hours: int = 2) -> DataFrame:
    """Per driver: each START's gap since the previous START, and idle marks after 2 hours."""
    s = distinct_starts(spark, data_dir).select("driver_id", "ride_id", "event_time")
    order = [F.col("event_time"), F.col("ride_id")]
    chunk = time_chunk("event_time", 3600)
    s = running(s, ["driver_id"], order, chunk, [Agg("prev_t", "prev", F.col("event_time"))])
    s = running(s, ["driver_id"], order, chunk, [Agg("next_t", "prev", F.col("event_time"))], reverse=True)
    starts = s.select(F.lit("start").alias("kind"), "driver_id", "ride_id", F.col("event_time").alias("at"),
                      seconds_between("event_time", "prev_t").alias("gap_seconds"))
    idle_us = idle_hours * 3600 * 1_000_000
    idle = s.where(F.col("next_t").isNull()
                   | ((F.unix_micros("next_t") - F.unix_micros("event_time")) > F.lit(idle_us)))
    idles = idle.select(F.lit("idle").alias("kind"), "driver_id", "ride_id",
                        plus("event_time", f"{idle_hours} HOURS").alias("at"),
                        F.lit(None).cast("long").alias("gap_seconds"))
    return starts.unionByName(idles)


_STARTS = "(SELECT DISTINCT ride_id, driver_id, event_time AS t FROM taxi_rides WHERE is_start)"
_FARES = "(SELECT DISTINCT driver_id, ride_id AS fare_ride_id, start_time AS ft, total_fare, tip FROM taxi_fares)"

TUMBLING_WINDOW_JOIN_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, a.driver_id, ride_id, fare_ride_id,
       window_start + INTERVAL 1 MINUTE - INTERVAL 1 MICROSECOND AS pair_time
FROM (SELECT *, to_timestamp((epoch_us(t) // 60000000) * 60) AS window_start FROM {_STARTS}) a
JOIN (SELECT *, to_timestamp((epoch_us(ft) // 60000000) * 60) AS window_start FROM {_FARES}) b
USING (driver_id, window_start)
"""

SLIDING_WINDOW_JOIN_SQL = f"""
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, driver_id, ride_id, fare_ride_id
FROM (SELECT a.*, to_timestamp((epoch_us(t) // 60000000) * 60) - k * INTERVAL 1 MINUTE AS window_start
      FROM {_STARTS} a, range(0, 2) r(k)) a
JOIN (SELECT b.*, to_timestamp((epoch_us(ft) // 60000000) * 60) - k * INTERVAL 1 MINUTE AS window_start
      FROM {_FARES} b, range(0, 2) r(k)) b
USING (driver_id, window_start)
"""

SESSION_WINDOW_JOIN_SQL = f"""
WITH u AS (SELECT driver_id, t, ride_id, 'r' AS side FROM {_STARTS}
           UNION ALL SELECT driver_id, ft, fare_ride_id, 'f' FROM {_FARES}),
o AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 10000000
                     THEN 1 ELSE 0 END AS opens FROM u WINDOW w AS (PARTITION BY driver_id ORDER BY t)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY driver_id ORDER BY t, opens DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
b AS (SELECT driver_id, sid, min(t) AS session_start, max(t) + INTERVAL 10 SECOND AS session_end
      FROM s GROUP BY driver_id, sid)
SELECT driver_id, session_start, session_end, r.ride_id, f.ride_id AS fare_ride_id
FROM s r JOIN s f USING (driver_id, sid) JOIN b USING (driver_id, sid)
WHERE r.side = 'r' AND f.side = 'f'
"""

INTERVAL_PAIRS_SQL = f"""
SELECT a.driver_id, ride_id, fare_ride_id, greatest(t, ft) AS pair_time
FROM {_STARTS} a JOIN {_FARES} b
  ON a.driver_id = b.driver_id AND b.ft >= a.t - INTERVAL 2 MINUTE AND b.ft <= a.t + INTERVAL 1 MINUTE
"""

WINDOW_COGROUP_SQL = WINDOW_USER_COGROUP_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, driver_id,
       sum(is_ride) AS rides, sum(1 - is_ride) AS fares, coalesce(sum(fare), 0) AS fare_total
FROM (SELECT driver_id, to_timestamp((epoch_us(t) // 3600000000) * 3600) AS window_start, 1 AS is_ride,
             CAST(NULL AS DOUBLE) AS fare FROM {_STARTS}
      UNION ALL
      SELECT driver_id, to_timestamp((epoch_us(ft) // 3600000000) * 3600), 0, CAST(total_fare AS DOUBLE)
      FROM {_FARES})
GROUP BY window_start, driver_id
"""

_ASOF = f"""
SELECT a.ride_id, a.driver_id, a.t AS event_time, c.change_id, c.status, c.vehicle_class FROM (
  SELECT a.*, (SELECT max((c.changed_at, c.change_id)) FROM driver_status_changes c
               WHERE c.driver_id = a.driver_id AND c.changed_at <= a.t) AS best FROM {_STARTS} a) a
LEFT JOIN driver_status_changes c ON c.change_id = a.best[2]
"""

ASOF_ENRICHMENT_SQL = _ASOF

KEYED_CO_PROCESS_SQL = f"""
SELECT ride_id, driver_id, event_time, upper(trim(status)) AS status, change_id FROM ({_ASOF})
WHERE change_id IS NOT NULL AND upper(trim(status)) <> 'ON_DUTY'
"""

BROADCAST_ENRICHMENT_SQL = f"""
SELECT ride_id, a.driver_id, t AS event_time, driver_name, home_base, rating
FROM {_STARTS} a LEFT JOIN drivers d ON a.driver_id = d.driver_id
"""

CO_MAP_SQL = """
SELECT ride_id, driver_id, event_time AS at, CASE WHEN is_start THEN 'ride_start' ELSE 'ride_end' END AS kind,
       CAST(NULL AS DOUBLE) AS amount FROM taxi_rides
UNION ALL
SELECT ride_id, driver_id, start_time, 'fare', CAST(total_fare AS DOUBLE) FROM taxi_fares
"""

COMPLETED_RIDES_SQL = """
WITH s AS (SELECT DISTINCT * FROM taxi_rides WHERE is_start),
e AS (SELECT DISTINCT ride_id, event_time FROM taxi_rides WHERE NOT is_start),
f AS (SELECT DISTINCT ride_id, tip, total_fare FROM taxi_fares)
SELECT s.ride_id, s.driver_id, s.event_time AS start_time, e.event_time AS end_time,
  CAST(floor((epoch_us(e.event_time) - epoch_us(s.event_time)) / 60000000) AS BIGINT) AS duration_minutes,
  s.passenger_cnt,
  coalesce(NOT isnan(start_lon) AND NOT isnan(start_lat) AND NOT isnan(end_lon) AND NOT isnan(end_lat)
    AND CAST(start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
    AND CAST(end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0,
    false) AS in_box,
  f.tip, f.total_fare
FROM s JOIN e USING (ride_id) LEFT JOIN f USING (ride_id)
"""

# Pairs each START ride with its fare by replaying the one-shot pairing rule row by row
# for every ride id (the state after each row: the waiting side and position, if any).
RIDE_FARE_ENRICHMENT_SQL = """
WITH RECURSIVE ev AS (
  SELECT ride_id, 0 AS side, ingest_time, event_time AS t, driver_id, taxi_id,
         CAST(passenger_cnt AS DOUBLE) AS o1, CAST(start_lon AS DOUBLE) AS o2, CAST(start_lat AS DOUBLE) AS o3,
         CAST(end_lon AS DOUBLE) AS o4, CAST(end_lat AS DOUBLE) AS o5, CAST(NULL AS VARCHAR) AS o6,
         passenger_cnt, start_lon, start_lat, end_lon, end_lat,
         CAST(NULL AS VARCHAR) AS payment_type, CAST(NULL AS FLOAT) AS tip, CAST(NULL AS FLOAT) AS tolls,
         CAST(NULL AS FLOAT) AS total_fare
  FROM taxi_rides WHERE is_start AND ride_id IS NOT NULL
  UNION ALL
  SELECT ride_id, 1, ingest_time, start_time, driver_id, taxi_id,
         CAST(tip AS DOUBLE), CAST(tolls AS DOUBLE), CAST(total_fare AS DOUBLE), NULL, NULL, payment_type,
         NULL, NULL, NULL, NULL, NULL, payment_type, tip, tolls, total_fare
  FROM taxi_fares WHERE ride_id IS NOT NULL
), seq AS (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time NULLS FIRST, side,
      t NULLS FIRST, driver_id NULLS FIRST, taxi_id NULLS FIRST, o1 NULLS FIRST, o2 NULLS FIRST,
      o3 NULLS FIRST, o4 NULLS FIRST, o5 NULLS FIRST, o6 NULLS FIRST) AS pos
  FROM ev
), walk(ride_id, pos, w_side, w_pos, partner) AS (
  SELECT ride_id, pos, side, pos, CAST(NULL AS BIGINT) FROM seq WHERE pos = 1
  UNION ALL
  SELECT s.ride_id, s.pos,
         CASE WHEN w.w_side IS NOT NULL AND w.w_side <> s.side THEN NULL ELSE s.side END,
         CASE WHEN w.w_side IS NOT NULL AND w.w_side <> s.side THEN NULL ELSE s.pos END,
         CASE WHEN w.w_side IS NOT NULL AND w.w_side <> s.side THEN w.w_pos END
  FROM walk w JOIN seq s ON s.ride_id = w.ride_id AND s.pos = w.pos + 1
), pairs AS (
  SELECT a.*, b.side AS b_side, b.ingest_time AS b_ingest, b.t AS b_t, b.driver_id AS b_driver,
         b.taxi_id AS b_taxi, b.passenger_cnt AS b_pc, b.start_lon AS b_slon, b.start_lat AS b_slat,
         b.end_lon AS b_elon, b.end_lat AS b_elat, b.payment_type AS b_pay, b.tip AS b_tip,
         b.tolls AS b_tolls, b.total_fare AS b_total
  FROM walk w JOIN seq a ON a.ride_id = w.ride_id AND a.pos = w.pos
  JOIN seq b ON b.ride_id = w.ride_id AND b.pos = w.partner
)
SELECT ride_id,
  CASE WHEN side = 0 THEN driver_id ELSE b_driver END, CASE WHEN side = 0 THEN taxi_id ELSE b_taxi END,
  CASE WHEN side = 0 THEN t ELSE b_t END, CASE WHEN side = 0 THEN passenger_cnt ELSE b_pc END,
  CASE WHEN side = 0 THEN start_lon ELSE b_slon END, CASE WHEN side = 0 THEN start_lat ELSE b_slat END,
  CASE WHEN side = 0 THEN end_lon ELSE b_elon END, CASE WHEN side = 0 THEN end_lat ELSE b_elat END,
  CASE WHEN side = 1 THEN payment_type ELSE b_pay END, CASE WHEN side = 1 THEN tip ELSE b_tip END,
  CASE WHEN side = 1 THEN tolls ELSE b_tolls END, CASE WHEN side = 1 THEN total_fare ELSE b_total END,
  CASE WHEN side = 0 THEN ingest_time ELSE b_ingest END, CASE WHEN side = 1 THEN ingest_time ELSE b_ingest END
FROM pairs
"""

CELL_TIPS_PER_HOUR_SQL = """
WITH s AS (SELECT DISTINCT * FROM taxi_rides WHERE is_start
  AND start_lon IS NOT NULL AND start_lat IS NOT NULL AND end_lon IS NOT NULL AND end_lat IS NOT NULL
  AND NOT isnan(start_lon) AND NOT isnan(start_lat) AND NOT isnan(end_lon) AND NOT isnan(end_lat)
  AND CAST(start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
  AND CAST(end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0),
f AS (SELECT DISTINCT ride_id, tip FROM taxi_fares)
SELECT CAST(floor((74.05e0 - abs(CAST(start_lon AS DOUBLE))) / 0.0014e0)
            + 250 * floor((41.0e0 - CAST(start_lat AS DOUBLE)) / 0.00125e0) AS INTEGER) AS cell,
       to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS window_start,
       count(*) AS rides, count(f.ride_id) AS paid, coalesce(sum(CAST(f.tip AS DOUBLE)), 0) AS tip_sum
FROM s LEFT JOIN f USING (ride_id)
GROUP BY 1, 2
"""

DRIVER_SHIFT_SESSIONS_SQL = f"""
WITH o AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 3600000000
                          THEN 1 ELSE 0 END AS opens
           FROM {_STARTS} WINDOW w AS (PARTITION BY driver_id ORDER BY t)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY driver_id ORDER BY t, opens DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT s.driver_id, d.driver_name, min(t) AS shift_start, max(t) + INTERVAL 1 HOUR AS shift_end, count(*) AS rides
FROM s LEFT JOIN drivers d ON s.driver_id = d.driver_id
GROUP BY s.driver_id, d.driver_name, sid
"""

KEYED_PROCESS_SQL = f"""
WITH s AS (SELECT *, lag(t) OVER w AS prev_t, lead(t) OVER w AS next_t
           FROM {_STARTS} WINDOW w AS (PARTITION BY driver_id ORDER BY t, ride_id))
SELECT 'start' AS kind, driver_id, ride_id, t AS at,
       CAST(floor((epoch_us(t) - epoch_us(prev_t)) / 1000000) AS BIGINT) AS gap_seconds FROM s
UNION ALL
SELECT 'idle', driver_id, ride_id, t + INTERVAL 2 HOUR, CAST(NULL AS BIGINT) FROM s
WHERE next_t IS NULL OR epoch_us(next_t) - epoch_us(t) > 7200000000
"""
