"""Keyed streaming detectors with state and event-time timers.

Detectors that depend on event order hold a key's rows until the watermark has passed them;
the others take rows as they arrive, in aggregates that the state store keeps.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.streaming.ordered import in_event_order, utc
from eventide.streaming.process import KeyedProcess, run_process

cloudpickle.register_pickle_by_value(sys.modules[__name__])

US = 1_000_000


def stream_dedup_first(rides: DataFrame) -> DataFrame:
    """The first-arriving event of each ride; every later event of the ride is dropped.

    Within a batch the earliest arrival wins, START before END on ties. The first event is kept per
    ride for as long as the query runs, with the time of the batch that brought it: only that batch
    hands it on. The result is for output mode ``update``.
    """
    others = [c for c in rides.columns if c not in ("ride_id", "ingest_time")]
    arrival = F.struct("ingest_time", (~F.col("is_start")).alias("is_end"), *others)
    firsts = (rides.withColumn("batch_time", F.current_timestamp()).groupBy("ride_id")
              .agg(F.min(arrival).alias("r"), F.min("batch_time").alias("batch_time")))
    return firsts.where(F.col("batch_time") == F.current_timestamp()).select(
        *[F.col("ride_id") if c == "ride_id" else F.col(f"r.{c}") for c in rides.columns])


KEYED_PROCESS_SCHEMA = "kind string, driver_id long, ride_id long, at timestamp, gap_seconds long"


class GapsAndIdleMarks(KeyedProcess):
    """Per driver: each START's gap since the previous one, and a mark when none comes for some hours.

    Each START moves two timers. The first gives the idle mark; the second ends the state of a driver
    who has stopped driving, whose next START then counts as a first one.
    """

    states = {"last": "at long, ride long"}

    def __init__(self, idle_hours: int, forget_days: int):
        self.idle, self.forget = idle_hours * 3600 * US, forget_days * 86_400 * US

    def on_row(self, driver, row, values, timers):
        last = values.get("last")
        if row == last:  # a redelivered copy
            return []
        at, ride = values["last"] = row
        timers["idle"], timers["forget"] = at + self.idle, at + self.forget
        return [("start", driver, ride, utc(at), None if last is None else (at - last[0]) // US)]

    def on_timer(self, driver, name, at, values, timers):
        if name == "idle":
            return [("idle", driver, values["last"][1], utc(at), None)]
        values.clear()
        return []


def stream_keyed_process(starts: DataFrame, idle_hours: int = 2, forget_days: int = 400) -> DataFrame:
    """:class:`GapsAndIdleMarks` over a stream of STARTs with a watermark on ``event_time``."""
    return run_process(starts, "driver_id", "event_time", {"ride_id": "long"}, GapsAndIdleMarks(idle_hours, forget_days),
                       KEYED_PROCESS_SCHEMA)


INACTIVITY_SCHEMA = "account_id long, count long, last_modified timestamp, emit_time timestamp"


def stream_inactivity_count(txns: DataFrame, timeout_seconds: int = 60) -> DataFrame:
    """Per account, the running count emitted by a timer once the account stays quiet.

    The count is never reset; the timer is pushed back by each new transaction. ``txns`` has a
    watermark on ``ts``.
    """
    quiet = timeout_seconds * US

    def due(account, carry, now):
        count, last, txn, told = carry
        if told:
            return carry, [], None
        if last + quiet < now:
            return (count, last, txn, True), [(account, count, utc(last), utc(last + quiet))], None
        return carry, [], last + quiet

    def step(account, carry, row):
        t, txn = row
        if carry is None:
            return (1, t, txn, False), []
        if carry[1:3] == (t, txn):
            return carry, []
        carry, told, _ = due(account, carry, t)
        return (carry[0] + 1, t, txn, False), told

    return in_event_order(txns, "account_id", "ts", {"txn_id": "long"}, "count long, last long, txn long, told boolean",
                          INACTIVITY_SCHEMA, step, due)


def stream_ride_facts(parts: DataFrame) -> DataFrame:
    """The fact row of each completed ride, upserted as START, END and fare arrive in any order.

    ``parts`` is the tagged union of ride events and fares (:func:`ride_fact_parts`). Copies of a part
    are equal, so the maximum of each field is its value. In output mode ``update`` a batch gives the
    rows of the rides that it touched; the latest row of each ride is the fact table.
    """
    def of(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    facts = parts.groupBy("ride_id").agg(
        of("start", "driver_id").alias("driver_id"), of("start", "at").alias("start_time"), of("end", "at").alias("end_time"),
        of("start", "passenger_cnt").alias("passenger_cnt"), of("start", "in_box").alias("in_box"),
        of("fare", "tip").alias("tip"), of("fare", "total_fare").alias("total_fare"))
    return facts.where("start_time IS NOT NULL AND end_time IS NOT NULL").select(*_fact_columns())


def _fact_columns() -> list[str | Column]:
    minutes = F.floor((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(60 * US))
    return ["ride_id", "driver_id", "start_time", "end_time", minutes.alias("duration_minutes"), "passenger_cnt", "in_box",
            "tip", "total_fare"]


def latest_ride_facts(rows: DataFrame) -> DataFrame:
    """The latest of the rows that :func:`stream_ride_facts` gave for each ride.

    Its fields are maxima over all parts so far, so the latest value is also the greatest.
    """
    fields = [c for c in rows.columns if c not in ("ride_id", "duration_minutes", "batch")]
    return rows.groupBy("ride_id").agg(*[F.max(c).alias(c) for c in fields]).select(*_fact_columns())


def ride_fact_parts(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Ride events and fares as one stream of tagged parts keyed by ride id."""
    from eventide.functions import geo

    r = rides.select("ride_id", F.when(F.col("is_start"), F.lit("start")).otherwise(F.lit("end")).alias("side"),
                     "driver_id", F.col("event_time").alias("at"), "passenger_cnt", geo.ride_in_box().alias("in_box"))
    f = fares.select("ride_id", F.lit("fare").alias("side"), "tip", "total_fare")
    return r.unionByName(f, allowMissingColumns=True)


def settled_alerts(alerts: DataFrame) -> DataFrame:
    """One row per alerting ride: ``too_long`` if its END came at all, else ``no_end``."""
    ended = F.bool_or(F.col("raised_by") != "timer")
    return (alerts.groupBy("ride_id").agg(F.max("driver_id").alias("driver_id"), F.max("start_time").alias("start_time"),
                                          F.when(ended, "too_long").otherwise("no_end").alias("reason"))
            .where("start_time IS NOT NULL"))
