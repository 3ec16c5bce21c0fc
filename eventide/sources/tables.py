"""Declared schemas of the feed tables and a reader that never infers anything."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, B, TS, F32, F64, S, I16, I32 = (T.LongType(), T.BooleanType(), T.TimestampType(), T.FloatType(),
                                   T.DoubleType(), T.StringType(), T.ShortType(), T.IntegerType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RIDE_FIELDS = [("ride_id", L), ("is_start", B), ("event_time", TS), ("start_lon", F32),
               ("start_lat", F32), ("end_lon", F32), ("end_lat", F32), ("passenger_cnt", I16),
               ("taxi_id", L), ("driver_id", L)]
FARE_FIELDS = [("ride_id", L), ("taxi_id", L), ("driver_id", L), ("start_time", TS),
               ("payment_type", S), ("tip", F32), ("tolls", F32), ("total_fare", F32)]

SCHEMAS: dict[str, T.StructType] = {
    "taxi_rides": _schema(*RIDE_FIELDS, ("ingest_time", TS)),
    "taxi_fares": _schema(*FARE_FIELDS, ("ingest_time", TS)),
    "drivers": _schema(("driver_id", L), ("taxi_id", L), ("driver_name", S), ("license_no", S),
                       ("home_base", S), ("hired_at", TS), ("rating", F64)),
    "driver_status_changes": _schema(("change_id", L), ("driver_id", L), ("changed_at", TS),
                                     ("status", S), ("vehicle_class", S), ("ingest_time", TS)),
    "card_transactions": _schema(("txn_id", L), ("account_id", L), ("amount", F64), ("ts", TS),
                                 ("ingest_time", TS)),
    "text_lines": _schema(("line_id", L), ("file_name", S), ("line_no", I32), ("line", S),
                          ("ingest_time", TS)),
    "word_controls": _schema(("control_id", L), ("word", S), ("ts", TS)),
}

RIDE_RECORD = _schema(*RIDE_FIELDS)
FARE_RECORD = _schema(*FARE_FIELDS)

# Columns whose equality makes two rows copies of one delivery (a redelivered row is
# byte-for-byte equal, so deduplicating on these keys equals deduplicating whole rows).
COPY_KEYS: dict[str, list[str]] = {
    "taxi_rides": ["ride_id", "is_start"],
    "taxi_fares": ["ride_id"],
    "card_transactions": ["txn_id"],
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def drop_copies(df: DataFrame, table: str) -> DataFrame:
    """Remove redelivered copies, keyed on the columns that identify a delivery."""
    return df.dropDuplicates(COPY_KEYS[table])
