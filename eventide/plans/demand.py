"""Where and how rides run: pick-up hotspots, and travel times predicted at the start of a ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.functions.time import micros
from eventide.operators.scan import Agg, running, time_chunk
from eventide.plans.rides import distinct_starts, rides

GRID_ROWS = 400


def travel_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per START in the city, its travel time at the mean pace of the rides to the same cell that had ended.

    Each ride is a point at its START, where the totals so far are read, and one at its END, where its
    own distance and duration are added. ENDs come first at equal times. Durations are whole
    microseconds and distances decimals, so the totals do not depend on the order of partial sums.
    """
    start = F.struct("event_time", "start_lon", "start_lat", "end_lon", "end_lat")
    trips = rides(spark, data_dir).groupBy("ride_id").agg(
        F.max(F.when(F.col("is_start"), start)).alias("s"), F.max(F.when(~F.col("is_start"), F.col("event_time"))).alias("ends"))
    placed = trips.select("ride_id", "s.*", "ends").where(geo.ride_in_box()).select(
        "ride_id", F.col("event_time").alias("begins"), "ends", geo.grid_cell("end_lon", "end_lat").alias("end_cell"),
        geo.flat_distance("end_lon", "end_lat", geo._d("start_lon"), geo._d("start_lat")).alias("distance"))
    took = micros("ends") - micros("begins")
    asks = F.struct(F.col("begins").alias("t"), F.lit(1).alias("asks"), F.lit(None).cast("long").alias("took"),
                    F.lit(None).cast("decimal(28,14)").alias("went"))
    ended = F.when(took > 0, F.struct(F.col("ends").alias("t"), F.lit(0).alias("asks"), took.alias("took"),
                                      F.col("distance").cast("decimal(28,14)").alias("went")))
    points = placed.select("ride_id", "end_cell", "distance", F.explode(F.array_compact(F.array(asks, ended))).alias("p"))
    past = running(points.select("ride_id", "end_cell", "distance", "p.*"), ["end_cell"], [F.col("t"), F.col("asks")],
                   time_chunk("t", 3600),
                   [Agg("past_rides", "count_nonnull", "took"), Agg("minutes", "sum", "took"), Agg("km", "sum", "went")])
    pace = F.col("minutes") / F.lit(60_000_000.0) / F.nullif(F.col("km").cast("double"), F.lit(0.0))
    return past.where(F.col("asks") == 1).select("ride_id", "end_cell", "past_rides",
                                                 (F.col("distance") * pace).alias("predicted_minutes"))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Getis-Ord score of each grid cell and day with a pick-up: how far the rides around it exceed chance.

    Rides are summed by cell and day first. Each sum is then added to its up to 27 neighbours in space
    and time, so nothing after the first step grows with the number of rides.
    """
    place = geo.grid_place("start_lon", "start_lat")
    cells = (distinct_starts(spark, data_dir).where(geo.point_in_box("start_lon", "start_lat"))
             .select(F.floor(place["x"]).cast("int").alias("x"), F.floor(place["y"]).cast("int").alias("y"),
                     F.datediff("event_time", F.lit("1970-01-01")).alias("day"))
             .where((F.col("x") < geo.GRID_COLS) & (F.col("y") < GRID_ROWS))
             .groupBy("x", "y", "day").agg(F.count(F.lit(1)).alias("rides")))
    total = cells.agg(F.min("day").alias("first"), F.max("day").alias("last"), F.sum("rides").alias("n"),
                      F.sum(F.col("rides").cast("double") ** 2).alias("squares")).first()
    if total["n"] is None:
        first, last, mean, deviation, everywhere = 0, 0, 0.0, 0.0, 0
    else:
        first, last = total["first"], total["last"]
        everywhere = geo.GRID_COLS * GRID_ROWS * (last - first + 1)
        mean = total["n"] / everywhere
        deviation = (total["squares"] / everywhere - mean * mean) ** 0.5
    near = lambda c: F.explode(F.array(*[F.col(c) + d for d in (-1, 0, 1)]))
    spread = (cells.select("x", "y", "day", "rides", near("x").alias("nx")).select("*", near("y").alias("ny"))
              .select("*", near("day").alias("nday")))
    own = (F.col("x") == F.col("nx")) & (F.col("y") == F.col("ny")) & (F.col("day") == F.col("nday"))
    around = (spread.groupBy("nx", "ny", "nday").agg(F.max(F.when(own, F.col("rides"))).alias("rides"), F.sum("rides").alias("r"))
              .where(F.col("rides").isNotNull()))
    inside = lambda c, low, high: 3 - (F.col(c) == low).cast("int") - (F.col(c) == high).cast("int")
    k = (inside("nx", 0, geo.GRID_COLS - 1) * inside("ny", 0, GRID_ROWS - 1) * inside("nday", first, last)).cast("double")
    chance = F.lit(deviation) * F.sqrt((everywhere * k - k * k) / F.lit(max(everywhere - 1, 1)))
    return around.select((F.col("nx") + geo.GRID_COLS * F.col("ny")).alias("cell"),
                         F.timestamp_seconds(F.col("nday").cast("long") * 86_400).alias("window_start"), "rides",
                         ((F.col("r") - mean * k) / F.nullif(chance, F.lit(0.0))).alias("z_score"))


TRAVEL_TIME_PREDICTION_SQL = """
WITH s AS (SELECT DISTINCT ride_id, event_time, CAST(start_lon AS DOUBLE) AS a, CAST(start_lat AS DOUBLE) AS b,
                  CAST(end_lon AS DOUBLE) AS c, CAST(end_lat AS DOUBLE) AS d FROM taxi_rides WHERE is_start),
r AS (SELECT ride_id, event_time AS t, e.ends,
             CAST(floor((74.05e0 - abs(c)) / 0.0014e0) + 250 * floor((41.0e0 - d) / 0.00125e0) AS INTEGER) AS end_cell,
             110.25e0 * sqrt((b - d) ^ 2 + ((a - c) * cos(d)) ^ 2) AS distance
      FROM s LEFT JOIN (SELECT DISTINCT ride_id, event_time AS ends FROM taxi_rides WHERE NOT is_start) e USING (ride_id)
      WHERE a BETWEEN -74.05e0 AND -73.7e0 AND c BETWEEN -74.05e0 AND -73.7e0
        AND b BETWEEN 40.5e0 AND 41.0e0 AND d BETWEEN 40.5e0 AND 41.0e0)
SELECT r.ride_id, r.end_cell, count(p.ride_id) AS past_rides,
       r.distance * sum((epoch_us(p.ends) - epoch_us(p.t)) / 6e7) / nullif(sum(p.distance), 0) AS predicted_minutes
FROM r LEFT JOIN r p ON p.end_cell = r.end_cell AND p.ends > p.t AND p.ends <= r.t
GROUP BY r.ride_id, r.end_cell, r.distance
"""

PICKUP_HOTSPOTS_SQL = """
WITH p AS (SELECT DISTINCT ride_id, event_time, floor((74.05e0 - abs(CAST(start_lon AS DOUBLE))) / 0.0014e0) AS x,
                  floor((41.0e0 - CAST(start_lat AS DOUBLE)) / 0.00125e0) AS y FROM taxi_rides
           WHERE is_start AND start_lon BETWEEN -74.05e0 AND -73.7e0 AND start_lat BETWEEN 40.5e0 AND 41.0e0),
c AS (SELECT x, y, CAST(event_time AS DATE) AS day, count(*) AS rides FROM p WHERE x <= 249 AND y <= 399 GROUP BY ALL),
g AS (SELECT 100000e0 * (max(day) - min(day) + 1) AS n, sum(rides) / n AS m, sqrt(sum(rides * rides) / n - m * m) AS s,
             min(day) AS first, max(day) AS last FROM c),
a AS (SELECT c.x, c.y, c.day, c.rides, sum(o.rides) AS r FROM c JOIN c o
      ON abs(c.x - o.x) <= 1 AND abs(c.y - o.y) <= 1 AND abs(c.day - o.day) <= 1 GROUP BY ALL),
k AS (SELECT *, (least(x + 1, 249) - greatest(x - 1, 0) + 1) * (least(y + 1, 399) - greatest(y - 1, 0) + 1)
                * (least(day + 1, last) - greatest(day - 1, first) + 1) AS k FROM a, g)
SELECT CAST(x + 250 * y AS INTEGER) AS cell, CAST(day AS TIMESTAMP) AS window_start, rides,
       (r - m * k) / (s * sqrt((n * k - k * k) / (n - 1))) AS z_score FROM k
"""
