"""Nearest neighbours among things that stay at a place for a limited time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.functions.time import micros
from eventide.session import scratch_dir

#: A slice of time with fewer places than this on average is searched without cells.
PLACES_A_SLICE = 64
GROWTH = 4


def cell_width(places: DataFrame, slice_us: int) -> float | None:
    """Cells, in degrees, that hold about one place a slice of time; None if cells are not worth it."""
    spread = [F.percentile_approx(c, [0.05, 0.95]).alias(c) for c in ("lon", "lat")]
    n, first, last, lon, lat = places.agg(F.count("*"), F.min(micros("since")), F.max(micros("since")), *spread).first()
    a_slice = n / (1 + (last - first) // slice_us) if n else 0
    if a_slice < PLACES_A_SLICE:
        return None
    return max(math.sqrt((lon[1] - lon[0]) * (lat[1] - lat[0]) / a_slice), 1e-6)


def nearest_in_time(points: DataFrame, places: DataFrame, key: str, name: str, allowed: Column,
                    stay_seconds: int, cell: float | None = None) -> DataFrame:
    """For each point, the nearest place that is taken at its time: ``key, name, distance``.

    ``points`` have ``key, t, at_lon, at_lat``; ``places`` have ``name, lon, lat, since, until`` and last
    ``stay_seconds`` at most. ``allowed`` may rule out pairs. Ties go to the smaller ``name``; a point
    without any place gets nulls.

    Points meet places in slices of time and in their own and the eight cells around. What is found
    is the nearest if it is no further than a cell is wide, as all else lies further away. The points
    left over try again with wider cells, and the last of them without cells. So a point meets
    few places both where they stand densely and where they do not.
    """
    slice_us = stay_seconds * 1_000_000
    time_slice = lambda c: F.floor(micros(c) / F.lit(slice_us))
    root = scratch_dir(points.sparkSession, "nearest")

    def stored(rows: DataFrame, part: str) -> DataFrame:
        rows.write.parquet(f"{root}/{part}")
        return points.sparkSession.read.schema(rows.schema).parquet(f"{root}/{part}")

    last = F.greatest("since", F.col("until") - F.expr("INTERVAL 1 MICROSECOND"))
    places = stored(places.withColumn("slice", F.explode(F.sequence(time_slice("since"), time_slice(last)))), "places")
    left, done, step = points.withColumn("slice", time_slice("t")), [], 0
    width = cell or cell_width(places, slice_us)
    while True:
        a, b, on = left, places, ["slice"]
        if width is not None:
            number = lambda c: F.floor(F.col(c) / F.lit(width))
            around = lambda c: F.explode(F.sequence(number(c) - 1, number(c) + 1))
            a = a.withColumn("x", around("at_lon")).withColumn("y", around("at_lat"))
            b, on = b.withColumns({"x": number("lon"), "y": number("lat")}), ["slice", "x", "y"]
        distance = geo.flat_distance("at_lon", "at_lat", F.col("lon"), F.col("lat"))
        best = (a.join(b, on).where((F.col("since") <= F.col("t")) & (F.col("t") < F.col("until")) & allowed)
                .groupBy(key).agg(F.min(F.struct(distance.alias("distance"), name)).alias("best")))
        if width is None:
            done.append(left.join(best, key, "left"))
            break
        reach = F.lit(geo.DEGREE * width) * F.abs(F.cos("at_lat"))
        tried = stored(left.join(best, key, "left").withColumn(
            "sure", F.coalesce(F.col("best.distance") <= reach, F.lit(False))), f"step-{step}")
        done.append(tried.where("sure"))
        left, step, width = tried.where("NOT sure").drop("sure", "best"), step + 1, width * GROWTH
        if left.isEmpty():
            break
        width = width if width < 90 else None
    result = None
    for rows in done:
        rows = rows.select(key, F.col(f"best.{name}").alias(name), F.col("best.distance").alias("distance"))
        result = rows if result is None else result.unionByName(rows)
    return result
