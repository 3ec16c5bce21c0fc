"""Driver duty from a stream of status changes: alarms for long stints, waits for a first ride, and a history table."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, running, time_chunk
from eventide.streaming.ordered import utc
from eventide.streaming.process import KeyedProcess, run_process

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR = 3_600_000_000
DUTY_ALERT_SCHEMA = "driver_id long, on_duty_since timestamp, change_id long, alert_time timestamp"


class DutyLimit(KeyedProcess):
    """An alarm set when a driver comes on duty, and called off when the driver leaves it in time.

    Of several changes at one instant the last counts, so each of them is judged by what held before
    that instant.
    """

    states = {"instant": "at long", "before": "since long, change long", "stint": "since long, change long"}

    def __init__(self, hours: int):
        self.limit = hours * HOUR

    def on_row(self, driver, row, values, timers):
        at, change, on_duty = row
        if values.get("instant") != (at,):
            values["instant"] = (at,)
            values.pop("before", None)
            if "stint" in values:
                values["before"] = values["stint"]
        values.pop("stint", None)
        timers.pop("limit", None)
        if on_duty:
            since, _ = values["stint"] = values.get("before", (at, change))
            if since + self.limit >= at:
                timers["limit"] = since + self.limit
        return []

    def on_timer(self, driver, name, at, values, timers):
        since, change = values["stint"]
        return [(driver, utc(since), change, utc(at))]


def _on_duty() -> Column:
    return F.coalesce(F.upper(F.trim("status")) == "ON_DUTY", F.lit(False))


def stream_duty_alerts(changes: DataFrame, hours: int = 10) -> DataFrame:
    """Stints on duty of more than ``hours``; ``changes`` has a watermark on ``changed_at``."""
    return run_process(changes.withColumn("on_duty", _on_duty()), "driver_id", "changed_at",
                       {"change_id": "long", "on_duty": "boolean"}, DutyLimit(hours), DUTY_ALERT_SCHEMA)


FIRST_RIDE_SCHEMA = "change_id long, driver_id long, changed_at timestamp, ride_id long, wait_minutes double"


class FirstRide(KeyedProcess):
    """Waits of a driver who came on duty: each is a timer, named by the change, that the next ride ends.

    At one instant changes come before rides, and the last of several changes counts.
    """

    states = {"status": "at long, on_duty boolean, before boolean"}

    def __init__(self, hours: int):
        self.limit = hours * HOUR

    def on_row(self, driver, row, values, timers):
        at, is_ride, number, on_duty = row
        if is_ride:
            waits = sorted(timers.items())
            timers.clear()
            return [(int(change), driver, utc(end - self.limit), number, (at - end + self.limit) / (HOUR / 60))
                    for change, end in waits]
        last, was_on, before = values.get("status", (None, False, False))
        if last != at:
            before = was_on
        for change in [c for c, end in timers.items() if end == at + self.limit]:
            del timers[change]
        if on_duty and not before:
            timers[str(number)] = at + self.limit
        values["status"] = (at, on_duty, before)
        return []

    def on_timer(self, driver, name, at, values, timers):
        return [(int(name), driver, utc(at - self.limit), None, None)]


def stream_first_rides(rides: DataFrame, changes: DataFrame, hours: int = 4) -> DataFrame:
    """The first START within ``hours`` of each time that a driver comes on duty, or nulls once they are over.

    Both streams have watermarks on their event times. Copies of a ride change nothing.
    """
    came = changes.select("driver_id", F.col("changed_at").alias("at"), F.lit(False).alias("is_ride"),
                          F.col("change_id").alias("number"), _on_duty().alias("on_duty"))
    starts = rides.where("is_start").select("driver_id", F.col("event_time").alias("at"), F.lit(True).alias("is_ride"),
                                            F.col("ride_id").alias("number"), F.lit(True).alias("on_duty"))
    return run_process(came.unionByName(starts), "driver_id", "at",
                       {"is_ride": "boolean", "number": "long", "on_duty": "boolean"}, FirstRide(hours), FIRST_RIDE_SCHEMA)


VERSION = ["change_id", "status", "vehicle_class"]
HISTORY_SCHEMA = ("driver_id long, valid_from timestamp, change_id long, status string, vehicle_class string, "
                  "valid_to timestamp")


def current_history(log: DataFrame) -> DataFrame:
    """The history table from its log: of each version's rows, that of the latest batch."""
    last = F.max_by(F.struct("valid_to", *VERSION), "batch").alias("v")
    return log.groupBy("driver_id", "valid_from").agg(last).select("driver_id", "valid_from", "v.*")


def history_writer(folder: str):
    """A ``foreachBatch`` function that fits status changes into a history table, however late they come.

    The table is a log (read it by :func:`current_history`). A batch looks up the history of its
    drivers and writes its new versions and those whose end they move, so that what is written grows
    with the batch, not with the table. A repeated batch replaces its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = batch.select("driver_id", F.col("changed_at").alias("valid_from"), *VERSION)
        log = spark.read.schema(f"{HISTORY_SCHEMA}, batch long").parquet(folder).where(F.col("batch") < batch_id)
        held = (current_history(log).join(changes.select("driver_id").distinct(), "driver_id", "left_semi")
                .withColumn("told", F.struct("change_id", "valid_to")).drop("valid_to"))
        versions = (held.unionByName(changes, allowMissingColumns=True).groupBy("driver_id", "valid_from")
                    .agg(F.max_by(F.struct(*VERSION), "change_id").alias("v"), F.max("told").alias("told"))
                    .select("driver_id", "valid_from", "v.*", "told"))
        spans = running(versions, ["driver_id"], [F.col("valid_from")], time_chunk("valid_from", 86_400),
                        [Agg("valid_to", "prev", F.col("valid_from"))], reverse=True)
        news = spans.where(~F.struct("change_id", "valid_to").eqNullSafe(F.col("told"))).drop("told")
        news.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    def start(writer):
        SparkSession.active().createDataFrame([], HISTORY_SCHEMA).write.mode("ignore").parquet(f"{folder}/batch=-1")
        return writer.foreachBatch(write)

    return start
