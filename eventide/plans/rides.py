"""Jobs over the ride event feed: cleansing, grid enrichment, per-row maps, alerts and orders.

A ride has a START and an END event; both carry all four coordinates. The feed arrives out
of event-time order and holds redelivered copies, which jobs remove where the result
counts rides rather than deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.functions.text import float_text, iso_instant, nullable_text
from eventide.functions.time import micros, with_window
from eventide.operators.scan import Agg, running, sequence_number, time_chunk
from eventide.sources.tables import SCHEMAS, drop_copies, read_table

RIDE_COLUMNS = SCHEMAS["taxi_rides"].fieldNames()


def _arrival():
    return [F.col("ingest_time"), F.col("ride_id"), ~F.col("is_start")]


def _event_order():
    return [F.col("event_time"), ~F.col("is_start"), F.col("ride_id")]
MINUTE = 60


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_rides")


def distinct_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """START events, each ride once."""
    return drop_copies(rides(spark, data_dir).where(F.col("is_start")), "taxi_rides")


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """START events only, copies kept."""
    return rides(spark, data_dir).where(F.col("is_start"))


def cleanse(df: DataFrame) -> DataFrame:
    """Rows whose start and end points both lie in the city box (null or NaN fails)."""
    return df.where(geo.ride_in_box())


def with_cells(df: DataFrame) -> DataFrame:
    return df.withColumns({"start_cell": geo.grid_cell("start_lon", "start_lat"),
                           "end_cell": geo.grid_cell("end_lon", "end_lat")})


def ride_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events with both points inside the box; the four bounds reach the Parquet scan."""
    return cleanse(rides(spark, data_dir))


def ride_grid_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-box ride events plus the grid cells of their start and end points."""
    return with_cells(cleanse(rides(spark, data_dir)))


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride event mapped one-to-one to its start and end cells, unfiltered."""
    return with_cells(rides(spark, data_dir)).select("ride_id", "is_start", "event_time",
                                                     "start_cell", "end_cell")


def flat_map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per passenger seat of each START event (none for 0 or null passengers)."""
    n = F.col("passenger_cnt").cast("int")
    seats = F.when(n > 0, F.sequence(F.lit(1), n))
    return (filter_rows(spark, data_dir)
            .select("ride_id", "driver_id", "event_time", F.explode(seats).alias("seat")))


def key_by(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition the ride stream by driver; all events of a driver share a partition."""
    df = rides(spark, data_dir)
    parted = df.repartition(partitions, "driver_id") if partitions else df.repartition("driver_id")
    return parted.withColumn("partition_id", F.spark_partition_id())


def ride_line(prefix: str = "") -> Column:
    """The feed's text form: ``id,START|END,time,lon,lat,lon,lat,passengers,taxi,driver``."""
    parts = [nullable_text(F.col("ride_id").cast("string")),
             F.when(F.col("is_start"), F.lit("START")).when(~F.col("is_start"), F.lit("END"))
             .otherwise(F.lit("null")),
             nullable_text(iso_instant("event_time"))]
    parts += [nullable_text(float_text(c)) for c in ("start_lon", "start_lat", "end_lon", "end_lat")]
    parts += [nullable_text(F.col(c).cast("string")) for c in ("passenger_cnt", "taxi_id", "driver_id")]
    line = F.concat_ws(",", *parts)
    return F.concat(F.lit(prefix), line) if prefix else line


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride event rendered as its comma-separated text line."""
    return rides(spark, data_dir).select("ride_id", "is_start", ride_line().alias("line"))


def output_tag() -> Column:
    """``invalid`` (a coordinate null or NaN), ``main`` (in the box) or ``outside``."""
    ok = geo.valid("start_lon", "start_lat", "end_lon", "end_lat")
    return (F.when(~ok, F.lit("invalid")).when(geo.ride_in_box(), F.lit("main"))
            .otherwise(F.lit("outside")))


def split_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride event tagged with the one output it is routed to.

    :func:`eventide.sources.sinks.write_split` delivers each tag to its own folder.
    """
    return rides(spark, data_dir).select("ride_id", "is_start", "event_time", "driver_id",
                                         output_tag().alias("output"))


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the START stream, the END stream and the START stream again."""
    r = rides(spark, data_dir)
    starts, ends = r.where(F.col("is_start")), r.where(~F.col("is_start"))
    return starts.unionByName(ends).unionByName(starts)


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per passenger count, the largest start cell seen so far, for every event in arrival order.

    Passenger counts have few values, so each is a hot key; the running maximum is split
    into one-minute chunks of arrival time.
    """
    kept = (rides(spark, data_dir)
            .where(F.col("passenger_cnt").isNotNull() & geo.valid("start_lon", "start_lat"))
            .withColumn("start_cell", geo.grid_cell("start_lon", "start_lat")))
    chunk = time_chunk("ingest_time", MINUTE)
    r = running(kept, ["passenger_cnt"], _arrival(), chunk, [Agg("max_start_cell", "max", "start_cell")])
    r = sequence_number(r, _arrival(), chunk)
    return r.select("seq", "ride_id", "is_start", "passenger_cnt", F.col("max_start_cell").cast("int"))


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-arriving event of each ride (arrival time, START before END on ties)."""
    first = F.min(F.struct(F.col("ingest_time").alias("_t"), (~F.col("is_start")).alias("_e"),
                           F.struct(*RIDE_COLUMNS).alias("row")))
    return (rides(spark, data_dir).groupBy("ride_id").agg(first.alias("f"))
            .select([F.col(f"f.row.{c}").alias(c) for c in RIDE_COLUMNS]))


def order_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride event with its position in event-time order, START before END on ties."""
    r = sequence_number(rides(spark, data_dir), _event_order(), time_chunk("event_time", MINUTE))
    return r.select("seq", *RIDE_COLUMNS)


def long_ride_alerts(spark: SparkSession, data_dir: str, max_minutes: int = 30) -> DataFrame:
    """Rides with a START whose END is missing or more than ``max_minutes`` later.

    One group per ride id holds at most its two events, so the grouping never skews.
    """
    g = rides(spark, data_dir).groupBy("ride_id").agg(
        F.max(F.when(F.col("is_start"), F.struct("event_time", "driver_id"))).alias("s"),
        F.max(F.when(~F.col("is_start"), F.col("event_time"))).alias("end_time"))
    too_long = (micros("end_time") - micros("s.event_time")) > F.lit(max_minutes * 60 * 1_000_000)
    return (g.where(F.col("s").isNotNull() & (F.col("end_time").isNull() | too_long))
            .select("ride_id", F.col("s.driver_id").alias("driver_id"),
                    F.col("s.event_time").alias("start_time"),
                    F.when(F.col("end_time").isNull(), F.lit("no_end")).otherwise(F.lit("too_long"))
                    .alias("reason")))


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Started rides and their passengers per fifteen-minute event-time bucket."""
    s = with_window(distinct_starts(spark, data_dir), "event_time", "15 minutes")
    return s.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("rides"),
        F.coalesce(F.sum(F.col("passenger_cnt").cast("long")), F.lit(0)).alias("passengers"))


def grid_cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides starting in each grid cell of the box, with the cell's centre point."""
    s = cleanse(distinct_starts(spark, data_dir)).withColumn("cell", geo.grid_cell("start_lon", "start_lat"))
    return (s.groupBy("cell").agg(F.count(F.lit(1)).alias("rides"))
            .withColumns({"center_lon": geo.cell_center_lon("cell"),
                          "center_lat": geo.cell_center_lat("cell")}))


def lines_per_cell(lines: DataFrame) -> DataFrame:
    """How many of the straight lines from start to end touch each grid cell, each counted once.

    A line is cut at the borders of grid columns; within a column it touches all rows between where
    it enters and where it leaves. It counts one up at the first of these rows and one down behind
    the last, so that what is shuffled are sums by cell and never the cells of each line.
    Coordinates must be valid.
    """
    a, b = geo.grid_place("start_lon", "start_lat"), geo.grid_place("end_lon", "end_lat")
    s = lines.select(F.least(a, b).alias("west"), F.greatest(a, b).alias("east"))
    first, last = F.floor("west.x"), F.floor("east.x")
    s = s.select("west", "east", F.explode(F.sequence(first, last)).alias("x"))
    x, slope = F.col("x"), (F.col("east.y") - F.col("west.y")) / F.nullif(F.col("east.x") - F.col("west.x"), F.lit(0.0))
    s = s.select("x", F.when(x == first, F.col("west.y")).otherwise(F.col("west.y") + (x - F.col("west.x")) * slope).alias("enters"),
                 F.when(x == last, F.col("east.y")).otherwise(F.col("west.y") + (x + 1 - F.col("west.x")) * slope).alias("leaves"))
    steps = F.array(F.struct(F.floor(F.least("enters", "leaves")).alias("y"), F.lit(1).alias("step")),
                    F.struct((F.floor(F.greatest("enters", "leaves")) + 1).alias("y"), F.lit(-1).alias("step")))
    by_row = s.select("x", F.inline(steps)).groupBy("x", "y").agg(F.sum("step").alias("step"))
    down = Window.partitionBy("x").orderBy("y")  # at most one row per cell of a column
    runs = by_row.select("x", "y", F.sum("step").over(down).alias("lines"), F.lead("y").over(down).alias("next"))
    cells = runs.where(F.col("lines") > 0).select("x", "lines", F.explode(F.sequence(F.col("y"), F.col("next") - 1)).alias("y"))
    return cells.groupBy((F.col("x") + F.lit(geo.GRID_COLS) * F.col("y")).cast("int").alias("cell")).agg(
        F.sum("lines").alias("lines"))


def route_cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose straight start-to-end path crosses each grid cell (in-box STARTs)."""
    return lines_per_cell(cleanse(distinct_starts(spark, data_dir))).withColumnRenamed("lines", "rides")


def rides_near_point(spark: SparkSession, data_dir: str, lon: float = -73.875, lat: float = 40.75,
                     radius: float = 5.0) -> DataFrame:
    """Ride events whose place (start for START, end for END) lies within ``radius``."""
    r = drop_copies(rides(spark, data_dir), "taxi_rides")
    p_lon = F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))
    p_lat = F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))
    r = r.withColumns({"p_lon": p_lon, "p_lat": p_lat}).where(geo.valid("p_lon", "p_lat"))
    r = r.withColumn("distance", geo.flat_distance("p_lon", "p_lat", lon, lat))
    return r.where(F.col("distance") <= radius).select("ride_id", "is_start", "driver_id",
                                                       "event_time", "distance")


def ride_heading_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per integer heading from start to end point."""
    s = distinct_starts(spark, data_dir).where(geo.valid("start_lon", "start_lat", "end_lon", "end_lat"))
    h = s.select(geo.heading("start_lon", "start_lat", "end_lon", "end_lat").alias("heading"))
    return h.groupBy("heading").agg(F.count(F.lit(1)).alias("rides"))


def read_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parallel integer range 1..N, N being the number of ride events."""
    n = rides(spark, data_dir).count()
    return spark.range(1, n + 1).withColumnRenamed("id", "value")


_R = "taxi_rides"
_STARTS = "(SELECT DISTINCT * FROM taxi_rides WHERE is_start)"


def _ok(*cols: str) -> str:
    return " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in cols)


def _cell(lon: str, lat: str) -> str:
    return (f"CAST(floor((74.05e0 - abs(CAST({lon} AS DOUBLE))) / 0.0014e0) "
            f"+ 250 * floor((41.0e0 - CAST({lat} AS DOUBLE)) / 0.00125e0) AS INTEGER)")


def _cell_or_null(lon: str, lat: str) -> str:
    inner = _cell(lon, lat).replace("CAST(floor", "TRY_CAST(floor", 1)
    return f"CASE WHEN {_ok(lon, lat)} THEN {inner} END"


_IN_BOX = ("(" + _ok("start_lon", "start_lat", "end_lon", "end_lat")
           + " AND CAST(start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0"
           + " AND CAST(start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0"
           + " AND CAST(end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0"
           + " AND CAST(end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0)")

FILTER_ROWS_SQL = f"SELECT * FROM {_R} WHERE is_start"

RIDE_CLEANSING_SQL = f"SELECT * FROM {_R} WHERE {_IN_BOX}"

RIDE_GRID_ENRICHMENT_SQL = f"""
SELECT *, {_cell('start_lon', 'start_lat')} AS start_cell, {_cell('end_lon', 'end_lat')} AS end_cell
FROM {_R} WHERE {_IN_BOX}
"""

MAP_ROWS_SQL = f"""
SELECT ride_id, is_start, event_time, {_cell_or_null('start_lon', 'start_lat')} AS start_cell,
       {_cell_or_null('end_lon', 'end_lat')} AS end_cell
FROM {_R}
"""

FLAT_MAP_ROWS_SQL = f"""
SELECT ride_id, driver_id, event_time, CAST(seat AS INTEGER) AS seat
FROM {_R}, LATERAL (SELECT unnest(range(1, passenger_cnt + 1)) AS seat)
WHERE is_start AND passenger_cnt > 0
"""


def _ftxt(c: str) -> str:
    """Shortest ``%g`` text that reads back to the same float, with a fraction digit."""
    cands = ", ".join(f"printf('%.{n}g', CAST({c} AS DOUBLE))" for n in range(1, 10))
    short = f"list_filter([{cands}], lambda s: NOT contains(s, 'e') AND CAST(s AS FLOAT) = {c})[1]"
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN isnan({c}) THEN 'NaN' "
            f"WHEN contains({short}, '.') THEN {short} ELSE {short} || '.0' END")


def _itxt(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), 'null')"


_ISO = "strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || 'Z'"

FORMAT_RECORDS_SQL = f"""
SELECT ride_id, is_start,
  concat_ws(',', {_itxt('ride_id')}, CASE WHEN is_start THEN 'START' ELSE 'END' END, {_ISO},
    {_ftxt('start_lon')}, {_ftxt('start_lat')}, {_ftxt('end_lon')}, {_ftxt('end_lat')},
    {_itxt('passenger_cnt')}, {_itxt('taxi_id')}, {_itxt('driver_id')}) AS line
FROM {_R}
"""

SPLIT_OUTPUTS_SQL = f"""
SELECT ride_id, is_start, event_time, driver_id,
  CASE WHEN NOT ({_ok('start_lon', 'start_lat', 'end_lon', 'end_lat')}) THEN 'invalid'
       WHEN {_IN_BOX} THEN 'main' ELSE 'outside' END AS output
FROM {_R}
"""

UNION_STREAMS_SQL = f"""
SELECT * FROM {_R} WHERE is_start UNION ALL SELECT * FROM {_R} WHERE NOT is_start
UNION ALL SELECT * FROM {_R} WHERE is_start
"""

ROLLING_MAX_BY_SQL = f"""
SELECT row_number() OVER (ORDER BY ingest_time, ride_id, is_start DESC) AS seq, ride_id, is_start, passenger_cnt,
  max(start_cell) OVER (PARTITION BY passenger_cnt ORDER BY ingest_time, ride_id, is_start DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_start_cell
FROM (SELECT *, {_cell('start_lon', 'start_lat')} AS start_cell FROM {_R}
      WHERE passenger_cnt IS NOT NULL AND {_ok('start_lon', 'start_lat')})
"""

DEDUP_FIRST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time, is_start DESC) AS rn FROM {_R})
WHERE rn = 1
"""

ORDER_RIDE_EVENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY event_time, is_start DESC, ride_id) AS seq, * FROM {_R}
"""

LONG_RIDE_ALERTS_SQL = f"""
WITH s AS (SELECT DISTINCT ride_id, driver_id, event_time FROM {_R} WHERE is_start),
e AS (SELECT DISTINCT ride_id, event_time FROM {_R} WHERE NOT is_start)
SELECT s.ride_id, s.driver_id, s.event_time AS start_time,
       CASE WHEN e.ride_id IS NULL THEN 'no_end' ELSE 'too_long' END AS reason
FROM s LEFT JOIN e USING (ride_id)
WHERE e.ride_id IS NULL OR epoch_us(e.event_time) - epoch_us(s.event_time) > 1800000000
"""

TUMBLING_WINDOW_SQL = f"""
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS rides,
       coalesce(sum(CAST(passenger_cnt AS BIGINT)), 0) AS passengers
FROM (SELECT *, to_timestamp((epoch_us(event_time) // 900000000) * 900) AS window_start FROM {_STARTS})
GROUP BY window_start
"""

GRID_CELL_DENSITY_SQL = f"""
SELECT cell, count(*) AS rides,
  CAST(-(74.05e0 - 0.0014e0 * (cell % 250) - 0.0007e0) AS FLOAT) AS center_lon,
  CAST(41.0e0 - 0.00125e0 * ((cell - cell % 250) // 250) - 0.000625e0 AS FLOAT) AS center_lat
FROM (SELECT {_cell('start_lon', 'start_lat')} AS cell FROM {_STARTS} WHERE {_IN_BOX})
GROUP BY cell
"""

RIDES_NEAR_POINT_SQL = f"""
SELECT ride_id, is_start, driver_id, event_time, distance FROM (
  SELECT *, 110.25e0 * sqrt((40.75e0 - CAST(p_lat AS DOUBLE)) ^ 2
            + ((-73.875e0 - CAST(p_lon AS DOUBLE)) * cos(CAST(p_lat AS DOUBLE))) ^ 2) AS distance
  FROM (SELECT *, CASE WHEN is_start THEN start_lon ELSE end_lon END AS p_lon,
                  CASE WHEN is_start THEN start_lat ELSE end_lat END AS p_lat
        FROM (SELECT DISTINCT * FROM {_R}))
  WHERE {_ok('p_lon', 'p_lat')})
WHERE distance <= 5.0e0
"""

RIDE_HEADING_HISTOGRAM_SQL = f"""
SELECT CAST(trunc(degrees(atan2(CAST(end_lat AS DOUBLE) - CAST(start_lat AS DOUBLE),
         (CAST(end_lon AS DOUBLE) - CAST(start_lon AS DOUBLE)) * cos(CAST(start_lat AS DOUBLE))))) + 179 AS INTEGER)
         AS heading, count(*) AS rides
FROM {_STARTS} WHERE {_ok('start_lon', 'start_lat', 'end_lon', 'end_lat')}
GROUP BY 1
"""

READ_SEQUENCE_SQL = f"SELECT range AS value FROM range(1, (SELECT count(*) FROM {_R}) + 1)"
