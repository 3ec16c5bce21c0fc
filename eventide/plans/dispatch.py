"""How the fleet is used: rides at once, busy time, free cabs near a pick-up, rides against fares.

Sweeps over time run as chunked scans (:mod:`eventide.operators.scan`), so neither a busy hour nor
a busy driver lies in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.functions.time import micros, plus
from eventide.operators.nearest import nearest_in_time
from eventide.operators.scan import Agg, running, time_chunk
from eventide.plans.fare_windows import fares
from eventide.plans.rides import MINUTE, rides

WAIT_SECONDS = 600


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides with a START and a later END: ``ride_id, driver_id, begins, ends``."""
    g = rides(spark, data_dir).groupBy("ride_id").agg(
        F.max(F.when(F.col("is_start"), F.struct("event_time", "driver_id"))).alias("s"),
        F.max(F.when(~F.col("is_start"), F.col("event_time"))).alias("ends"))
    return (g.where(F.col("ends") > F.col("s.event_time"))
            .select("ride_id", F.col("s.driver_id").alias("driver_id"), F.col("s.event_time").alias("begins"), "ends"))


def _hours(begins: str, ends: str) -> Column:
    """The starts of the hours that ``[begins, ends)`` touches."""
    last = F.col(ends) - F.expr("INTERVAL 1 MICROSECOND")
    return F.sequence(F.date_trunc("hour", begins), F.date_trunc("hour", last), F.expr("INTERVAL 1 HOUR"))


def peak_rides_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the most rides in progress at one instant and when that was first so.

    A START adds one ride and an END takes one off. All changes of an instant are summed before the
    scan, so an END never overlaps a START of the same instant. Rides that go on past an hour leave a
    change of zero at its start, where the count carried over may be the peak.
    """
    change = lambda at, by: F.struct(at.alias("t"), F.lit(by).alias("change"))
    carried = F.transform(F.filter(_hours("begins", "ends"), lambda h: h > F.col("begins")), lambda h: change(h, 0))
    changes = trips(spark, data_dir).select(F.explode(F.concat(
        F.array(change(F.col("begins"), 1), change(F.col("ends"), -1)), carried)).alias("c")).select("c.*")
    instants = changes.groupBy("t").agg(F.sum("change").alias("change"))
    level = running(instants, [], [F.col("t")], time_chunk("t", MINUTE), [Agg("n", "sum", "change")])
    peak = F.max(F.struct("n", (-micros("t")).alias("earlier")))
    return (level.groupBy(F.date_trunc("hour", "t").alias("window_start")).agg(peak.alias("p")).where(F.col("p.n") > 0)
            .select("window_start", F.col("p.n").alias("peak_rides"),
                    F.timestamp_micros(-F.col("p.earlier")).alias("peak_at")))


def driver_utilisation_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and hour, minutes summed over rides and minutes covered by at least one ride.

    Rides are cut at the hours. By their starts, each piece covers only what lies behind the furthest
    end of the pieces before it.
    """
    hour = F.explode(_hours("begins", "ends")).alias("window_start")
    pieces = trips(spark, data_dir).select("driver_id", "begins", "ends", hour).select(
        "driver_id", "window_start", F.greatest("begins", "window_start").alias("a"),
        F.least("ends", plus("window_start", "1 HOUR")).alias("b"))
    by_start = pieces.groupBy("driver_id", "window_start", "a").agg(
        F.max("b").alias("b"), F.sum(micros("b") - micros("a")).alias("ridden"))
    s = running(by_start, ["driver_id", "window_start"], [F.col("a")], time_chunk("a", MINUTE),
                [Agg("covered", "max", "b", inclusive=False)])
    fresh = F.greatest(micros("b") - micros(F.greatest("a", "covered")), F.lit(0))
    return s.groupBy("driver_id", "window_start").agg(
        (F.sum("ridden") / F.lit(60_000_000.0)).alias("ride_minutes"),
        (F.sum(fresh) / F.lit(60_000_000.0)).alias("busy_minutes"))


def free_cabs(spark: SparkSession, data_dir: str, wait_seconds: int = WAIT_SECONDS) -> DataFrame:
    """Where and when drivers stand free: ``cab_driver_id, lon, lat, since, until`` (``until`` excluded).

    A driver is free from an END to the next event of any kind, but no longer than ``wait_seconds``.
    """
    end = F.max(F.when(~F.col("is_start"), F.struct("ride_id", "end_lon", "end_lat")))
    events = (rides(spark, data_dir).groupBy(F.col("driver_id").alias("cab_driver_id"), F.col("event_time").alias("since"))
              .agg(end.alias("last")))
    s = running(events, ["cab_driver_id"], [F.col("since")], time_chunk("since", 3600),
                [Agg("next", "prev", F.col("since"))], reverse=True)
    patience = F.timestamp_micros(micros("since") + F.lit(wait_seconds * 1_000_000 + 1))
    return (s.where(F.col("last").isNotNull() & geo.valid("last.end_lon", "last.end_lat"))
            .select("cab_driver_id", F.col("last.end_lon").cast("double").alias("lon"),
                    F.col("last.end_lat").cast("double").alias("lat"), "since", F.least("next", patience).alias("until")))


def nearest_free_cab(spark: SparkSession, data_dir: str, cell: float | None = None) -> DataFrame:
    """For each START, the free cab of another driver nearest to the pick-up point, if there is one.

    ``cell`` sets the width of the finest search cells in degrees; by default it follows from how
    densely cabs stand.
    """
    starts = rides(spark, data_dir).where(F.col("is_start")).dropDuplicates(["ride_id"]).select(
        "ride_id", "driver_id", F.col("event_time").alias("t"), F.col("start_lon").cast("double").alias("at_lon"),
        F.col("start_lat").cast("double").alias("at_lat"))
    placed = geo.valid("at_lon", "at_lat")
    found = nearest_in_time(starts.where(placed), free_cabs(spark, data_dir), "ride_id", "cab_driver_id",
                            F.col("driver_id") != F.col("cab_driver_id"), WAIT_SECONDS, cell)
    nowhere = starts.where(~placed).select("ride_id", F.lit(None).cast("long").alias("cab_driver_id"),
                                           F.lit(None).cast("double").alias("distance"))
    return found.unionByName(nowhere)


def ride_fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and fares that lack each other or disagree, one row per ride and issue.

    Both feeds meet in one grouping by ride id, where copies change nothing. A total is checked only
    if all its amounts are known.
    """
    r = rides(spark, data_dir).select(
        "ride_id", F.when(F.col("is_start"), F.struct("driver_id", "event_time")).alias("s"),
        F.when(~F.col("is_start"), F.col("event_time")).alias("e"))
    f = fares(spark, data_dir).select("ride_id", F.struct(
        "driver_id", "start_time", *[F.col(c).cast("double").alias(c) for c in ("tip", "tolls", "total_fare")]).alias("f"))
    g = r.unionByName(f, allowMissingColumns=True).groupBy("ride_id").agg(*[F.max(c).alias(c) for c in "sef"])
    minutes = (micros("e") - micros("s.event_time")) / F.lit(60_000_000.0)
    off = F.abs(F.col("f.total_fare") - (3 + minutes + F.col("f.tip") + F.col("f.tolls")))
    issues = {"no_fare": F.col("s").isNotNull() & F.col("f").isNull(),
              "no_start": F.col("f").isNotNull() & F.col("s").isNull(),
              "driver": F.col("s.driver_id") != F.col("f.driver_id"),
              "start_time": F.col("s.event_time") != F.col("f.start_time"),
              "total": ~F.isnan(off) & (off > 0.01)}
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in issues.items()]))
    return g.select("ride_id", F.explode(found).alias("issue"))


_TRIPS = """(SELECT ride_id, s.driver_id, s.event_time AS a, e.event_time AS b
  FROM (SELECT DISTINCT ride_id, driver_id, event_time FROM taxi_rides WHERE is_start) s
  JOIN (SELECT DISTINCT ride_id, event_time FROM taxi_rides WHERE NOT is_start) e USING (ride_id)
  WHERE e.event_time > s.event_time)"""
_PIECES = f"""(SELECT driver_id, w, greatest(a, w) AS a, least(b, w + INTERVAL 1 HOUR) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS w FROM {_TRIPS}) WHERE w < b)"""

PEAK_RIDES_PER_HOUR_SQL = f"""
WITH t AS {_TRIPS}, i AS (SELECT DISTINCT w, a AS x FROM {_PIECES}),
n AS (SELECT w, i.x, (SELECT count(*) FROM t WHERE t.a <= i.x AND i.x < t.b) AS n FROM i)
SELECT w AS window_start, max(n) AS peak_rides, min(x) FILTER (n = top) AS peak_at
FROM (SELECT *, max(n) OVER (PARTITION BY w) AS top FROM n) GROUP BY w
"""

# Busy time by brute force: between neighbouring borders of pieces, is there a piece that covers it?
DRIVER_UTILISATION_PER_HOUR_SQL = f"""
WITH p AS {_PIECES},
c AS (SELECT driver_id, w, x, lead(x) OVER (PARTITION BY driver_id, w ORDER BY x) AS y
      FROM (SELECT driver_id, w, a AS x FROM p UNION SELECT driver_id, w, b FROM p)),
busy AS (SELECT driver_id, w, sum(epoch_us(y) - epoch_us(x)) AS us FROM c WHERE EXISTS (
  SELECT 1 FROM p WHERE p.driver_id = c.driver_id AND p.w = c.w AND p.a <= c.x AND c.y <= p.b) GROUP BY driver_id, w)
SELECT driver_id, w AS window_start, sum(epoch_us(b) - epoch_us(a)) / 6e7 AS ride_minutes, any_value(us) / 6e7 AS busy_minutes
FROM p JOIN busy USING (driver_id, w) GROUP BY driver_id, w
"""

NEAREST_FREE_CAB_SQL = """
WITH r AS (SELECT DISTINCT ride_id, is_start, driver_id, event_time AS t, start_lon, start_lat, end_lon, end_lat FROM taxi_rides),
s AS (SELECT * FROM r WHERE is_start), e AS (SELECT * FROM r WHERE NOT is_start),
free AS (
  SELECT s.ride_id, e.driver_id, 110.25e0 * sqrt((CAST(e.end_lat AS DOUBLE) - CAST(s.start_lat AS DOUBLE)) ^ 2
    + ((CAST(e.end_lon AS DOUBLE) - CAST(s.start_lon AS DOUBLE)) * cos(CAST(s.start_lat AS DOUBLE))) ^ 2) AS distance
  FROM s JOIN e ON e.driver_id <> s.driver_id AND e.t <= s.t AND e.t >= s.t - INTERVAL 10 MINUTE
  WHERE NOT EXISTS (SELECT 1 FROM e l WHERE l.driver_id = e.driver_id AND l.t <= s.t AND (l.t, l.ride_id) > (e.t, e.ride_id))
    AND NOT EXISTS (SELECT 1 FROM s l WHERE l.driver_id = e.driver_id AND l.t <= s.t AND l.t > e.t)
    AND NOT isnan(e.end_lon) AND NOT isnan(e.end_lat) AND NOT isnan(s.start_lon) AND NOT isnan(s.start_lat)
    AND e.end_lon + e.end_lat + s.start_lon + s.start_lat IS NOT NULL),
best AS (SELECT ride_id, min((distance, driver_id)) AS b FROM free GROUP BY ride_id)
SELECT ride_id, b[2] AS cab_driver_id, b[1] AS distance FROM s LEFT JOIN best USING (ride_id)
"""

RIDE_FARE_RECONCILIATION_SQL = """
WITH s AS (SELECT DISTINCT ride_id, driver_id, event_time FROM taxi_rides WHERE is_start),
e AS (SELECT DISTINCT ride_id, event_time AS end_time FROM taxi_rides WHERE NOT is_start),
f AS (SELECT DISTINCT ride_id, driver_id, start_time, tip, tolls, total_fare FROM taxi_fares)
SELECT ride_id, 'no_fare' AS issue FROM s ANTI JOIN f USING (ride_id)
UNION ALL SELECT ride_id, 'no_start' FROM f ANTI JOIN s USING (ride_id)
UNION ALL SELECT ride_id, 'driver' FROM s JOIN f USING (ride_id) WHERE s.driver_id <> f.driver_id
UNION ALL SELECT ride_id, 'start_time' FROM s JOIN f USING (ride_id) WHERE start_time <> event_time
UNION ALL SELECT ride_id, 'total' FROM s JOIN e USING (ride_id) JOIN f USING (ride_id)
WHERE NOT isnan(tip) AND NOT isnan(tolls) AND NOT isnan(total_fare)
  AND abs(CAST(total_fare AS DOUBLE) - (3 + (epoch_us(end_time) - epoch_us(event_time)) / 6e7
                                        + CAST(tip AS DOUBLE) + CAST(tolls AS DOUBLE))) > 0.01e0
"""
