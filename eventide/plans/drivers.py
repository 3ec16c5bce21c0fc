"""Jobs over driver master data and driver status versions, and placement jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import calendar_window, with_windows
from eventide.operators import distribution
from eventide.sources.tables import SCHEMAS, read_table


def changes_per_window(changes: DataFrame, *windows: Column) -> DataFrame:
    """Status changes of each driver, and those to off duty, in windows of the caller's choice."""
    return with_windows(changes, *windows).groupBy("driver_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.upper(F.trim("status")) == "OFF_DUTY", F.lit(1))).alias("off_duty"))


def custom_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes per driver in calendar-month buckets, a window of uneven length."""
    return changes_per_window(read_table(spark, data_dir, "driver_status_changes"), calendar_window("changed_at", "month"))


def replicate_rows(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Each driver row copied to each of four partitions."""
    return distribution.replicate(read_table(spark, data_dir, "drivers"), partitions)


def gather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All control rows in one partition."""
    return distribution.gather(read_table(spark, data_dir, "word_controls"))


def read_collection(spark: SparkSession, records: list, schema: T.StructType = SCHEMAS["drivers"]) -> DataFrame:
    """A dataset made from records held by the client, with a declared schema."""
    return spark.createDataFrame(records, schema)


CUSTOM_WINDOW_SQL = """
SELECT driver_id, window_start, window_start + INTERVAL 1 MONTH AS window_end, count(*) AS changes,
       count(*) FILTER (WHERE upper(trim(status)) = 'OFF_DUTY') AS off_duty
FROM (SELECT *, date_trunc('month', changed_at) AS window_start FROM driver_status_changes)
GROUP BY driver_id, window_start
"""

REPLICATE_ROWS_SQL = """
SELECT d.*, CAST(p AS INTEGER) AS partition_id FROM drivers d, range(0, 4) r(p)
"""

GATHER_ROWS_SQL = "SELECT *, 0 AS partition_id FROM word_controls"

_VERSIONS = """(SELECT * FROM driver_status_changes
  QUALIFY row_number() OVER (PARTITION BY driver_id, changed_at ORDER BY change_id DESC) = 1)"""

DRIVER_STATUS_HISTORY_SQL = f"""
SELECT driver_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY driver_id ORDER BY changed_at) AS valid_to,
       change_id, status, vehicle_class FROM {_VERSIONS}
"""

DUTY_LIMIT_ALERTS_SQL = f"""
WITH v AS (SELECT *, coalesce(upper(trim(status)) = 'ON_DUTY', false) AS is_on FROM {_VERSIONS}),
b AS (SELECT *, lag(is_on, 1, false) OVER (PARTITION BY driver_id ORDER BY changed_at) AS was_on FROM v),
s AS (SELECT *, (SELECT min(changed_at) FROM v WHERE v.driver_id = b.driver_id AND v.changed_at > b.changed_at AND NOT is_on) AS off
      FROM b WHERE is_on AND NOT was_on)
SELECT driver_id, changed_at AS on_duty_since, change_id, changed_at + INTERVAL 10 HOUR AS alert_time
FROM s WHERE off IS NULL OR off > changed_at + INTERVAL 10 HOUR
"""

FIRST_RIDE_WAIT_SQL = f"""
WITH v AS (SELECT *, coalesce(upper(trim(status)) = 'ON_DUTY', false) AS is_on FROM {_VERSIONS}),
c AS (SELECT * FROM v QUALIFY is_on AND NOT lag(is_on, 1, false) OVER (PARTITION BY driver_id ORDER BY changed_at)),
r AS (SELECT c.change_id, min((event_time, ride_id)) AS first FROM c JOIN taxi_rides r ON r.driver_id = c.driver_id AND is_start
        AND event_time BETWEEN changed_at AND changed_at + INTERVAL 4 HOUR GROUP BY c.change_id)
SELECT change_id, driver_id, changed_at, first[2] AS ride_id, (epoch_us(first[1]) - epoch_us(changed_at)) / 6e7 AS wait_minutes
FROM c LEFT JOIN r USING (change_id)
"""
