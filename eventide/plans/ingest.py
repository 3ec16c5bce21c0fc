"""Feed ingestion: declared schema, quarantine with a reason, redelivery removal, clean tables.

The ingest jobs are Structured Streaming queries over the landed feed files with an
exactly-once file sink and a checkpoint, so rerunning or resuming a job after a stop
adds no row twice. The keys taken in stay in the query's state, so a redelivered copy is told
however late it comes, and no row is lost for coming late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import geo
from eventide.functions.text import float_text, iso_instant, nullable_text
from eventide.functions.values import payment_type_norm
from eventide.session import scratch_dir
from eventide.sources.tables import COPY_KEYS, FARE_RECORD, SCHEMAS, read_table
from eventide.streaming.files import run_available, sink_paths, stream_table


def ride_rejection(df: DataFrame) -> Column:
    """Reason a ride event is unusable, or null when it is accepted."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing {c}"))
               for c in ("ride_id", "is_start", "event_time", "driver_id")]
    coords = F.when(~geo.valid("start_lon", "start_lat", "end_lon", "end_lat"), F.lit("bad coordinates"))
    return F.coalesce(*missing, coords)


def fare_rejection(df: DataFrame) -> Column:
    """Reason a fare is unusable, or null; payment type must normalise to CARD or CASH."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing {c}"))
               for c in ("ride_id", "driver_id", "start_time", "tip")]
    pay = F.when(payment_type_norm().isNull() | ~payment_type_norm().isin("CARD", "CASH"),
                 F.lit("bad payment_type"))
    return F.coalesce(*missing, pay)


def _ingest(feed: DataFrame, table: str, reason: Column, out_root: str) -> str:
    """One pass over the feed: each distinct row goes to the partition of its verdict."""
    rows, checkpoint = sink_paths(out_root, table)
    judged = (feed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
              .dropDuplicates([*COPY_KEYS[table], "reason"]))
    run_available(judged.writeStream.format("parquet").option("path", rows).partitionBy("accepted")
                  .option("checkpointLocation", checkpoint), f"{table}_ingest")
    return rows


def ingest_rides(spark: SparkSession, source_dir: str, out_root: str) -> str:
    """Run (or resume) the ride feed ingest; returns the folder that :func:`ingested` reads."""
    feed = stream_table(spark, source_dir, "taxi_rides")
    return _ingest(feed, "taxi_rides", ride_rejection(feed), out_root)


def ingest_fares(spark: SparkSession, source_dir: str, out_root: str) -> str:
    """Run (or resume) the fare feed ingest; returns the folder that :func:`ingested` reads."""
    feed = stream_table(spark, source_dir, "taxi_fares")
    return _ingest(feed, "taxi_fares", fare_rejection(feed), out_root)


def ingested(spark: SparkSession, folder: str, table: str, accepted: bool = True) -> DataFrame:
    """The clean rows of an ingest, or the quarantined ones with their ``reason``.

    Payment types of clean fares are trimmed and upper-cased.
    """
    schema = T.StructType([*SCHEMAS[table], T.StructField("reason", T.StringType()),
                           T.StructField("accepted", T.BooleanType())])
    rows = spark.read.schema(schema).parquet(folder).where(F.col("accepted") == accepted).drop("accepted")
    if not accepted:
        return rows
    clean = rows.drop("reason")
    return clean.withColumn("payment_type", payment_type_norm()) if "payment_type" in clean.columns else clean


def ride_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ride event table written by one ingest run over the feed."""
    return ingested(spark, ingest_rides(spark, data_dir, scratch_dir(spark, "ride_feed_ingest")), "taxi_rides")


def fare_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean fare table, one row per ride, written by one ingest run over the feed."""
    return ingested(spark, ingest_fares(spark, data_dir, scratch_dir(spark, "fare_feed_ingest")), "taxi_fares")


def fare_line() -> Column:
    """A fare's text form: eight fields joined by commas, ISO times, null as ``null``."""
    ints = [nullable_text(F.col(c).cast("string")) for c in ("ride_id", "taxi_id", "driver_id")]
    floats = [nullable_text(float_text(c)) for c in ("tip", "tolls", "total_fare")]
    return F.concat_ws(",", *ints, nullable_text(iso_instant("start_time")),
                       nullable_text(F.col("payment_type")), *floats)


def write_fare_text(fares: DataFrame, folder: str) -> None:
    """Write each fare's text form as a line; the commit protocol leaves no partial files."""
    fares.select(fare_line().alias("value")).write.mode("errorifexists").text(folder)


def write_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares written as text lines to a folder, read back as ``line``."""
    folder = scratch_dir(spark, "write_text") + "/fares"
    write_fare_text(read_table(spark, data_dir, "taxi_fares"), folder)
    return spark.read.text(folder).withColumnRenamed("value", "line")


def parse_fare_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Typed fare records from text lines; a field that does not parse becomes null."""
    parts = F.split(F.col(column), ",", -1)

    def field(i):
        v = parts.getItem(i)
        return F.when(v != "null", v)

    types = {f.name: f.dataType.simpleString() for f in FARE_RECORD.fields}
    cols = []
    for i, name in enumerate(["ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip",
                              "tolls", "total_fare"]):
        v = field(i)
        if name == "start_time":
            v = F.try_to_timestamp(F.regexp_replace(v, "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]"))
        elif name != "payment_type":
            v = v.try_cast(types[name])
        cols.append(v.alias(name))
    return lines.select(*cols)


_INGEST_COORDS = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})"
                              for c in ("start_lon", "start_lat", "end_lon", "end_lat"))

RIDE_FEED_INGEST_SQL = f"""
SELECT DISTINCT * FROM taxi_rides
WHERE ride_id IS NOT NULL AND is_start IS NOT NULL AND event_time IS NOT NULL AND driver_id IS NOT NULL
  AND {_INGEST_COORDS}
"""

FARE_FEED_INGEST_SQL = """
SELECT DISTINCT ride_id, taxi_id, driver_id, start_time, upper(trim(payment_type)) AS payment_type, tip, tolls,
       total_fare, ingest_time
FROM taxi_fares
WHERE ride_id IS NOT NULL AND driver_id IS NOT NULL AND start_time IS NOT NULL AND tip IS NOT NULL
  AND upper(trim(payment_type)) IN ('CARD', 'CASH')
"""


def _ftxt(c: str) -> str:
    cands = ", ".join(f"printf('%.{n}g', CAST({c} AS DOUBLE))" for n in range(1, 10))
    short = f"list_filter([{cands}], lambda s: NOT contains(s, 'e') AND CAST(s AS FLOAT) = {c})[1]"
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN isnan({c}) THEN 'NaN' "
            f"WHEN contains({short}, '.') THEN {short} ELSE {short} || '.0' END")


WRITE_TEXT_SQL = f"""
SELECT concat_ws(',', coalesce(CAST(ride_id AS VARCHAR), 'null'), coalesce(CAST(taxi_id AS VARCHAR), 'null'),
  coalesce(CAST(driver_id AS VARCHAR), 'null'),
  coalesce(strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || 'Z', 'null'),
  coalesce(payment_type, 'null'), {_ftxt('tip')}, {_ftxt('tolls')}, {_ftxt('total_fare')}) AS line
FROM taxi_fares
"""

PARSE_LINES_SQL = """
SELECT ride_id, taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare FROM taxi_fares
"""
