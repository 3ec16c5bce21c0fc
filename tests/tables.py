"""Tiny feed tables written by tests, for golden and boundary cases.

Every row here is made up for the tests.
"""

import datetime as dt
import os

from eventide.sources.tables import SCHEMAS

T0 = dt.datetime(2020, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def write_tables(spark, folder, **tables):
    """Write each ``name=[rows]`` as ``folder/name.parquet`` with the declared schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def fare(ride_id, driver_id, start_s, tip, ingest_s=None, payment="CARD", tolls=0.0, total=10.0):
    return (ride_id, driver_id, driver_id, at(start_s), payment, tip, tolls, total,
            at(start_s if ingest_s is None else ingest_s))


def ride(ride_id, is_start, t_s, driver_id=1, ingest_s=None, lon=-73.9, lat=40.7, passengers=1):
    return (ride_id, is_start, at(t_s), lon, lat, lon, lat, passengers, driver_id, driver_id,
            at(t_s if ingest_s is None else ingest_s))


def txn(txn_id, account_id, t_s, amount, ingest_s=None):
    return (txn_id, account_id, amount, at(t_s), at(t_s if ingest_s is None else ingest_s))
