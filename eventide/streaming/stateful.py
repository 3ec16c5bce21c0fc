"""Fraud alerts, ride statuses and blocked words from settled rows and what earlier batches left behind."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.joins import asof_join
from eventide.operators.scan import Agg, running, time_chunk
from eventide.plans import cards, words
from eventide.streaming.settled import carrying_writer, settled


def settled_transactions(txns: DataFrame) -> DataFrame:
    """Distinct transactions with an amount, once the watermark on ``ts`` has passed them."""
    return settled(txns.where("amount IS NOT NULL").select("account_id", "ts", "txn_id", "amount"), distinct=True)


def fraud_alert_writer(folder: str, within_seconds: int = 60):
    """Writes the alerts of :func:`eventide.plans.cards.fraud_alerts` on :func:`settled_transactions`.

    State per account is the last transaction; it expires ``within_seconds`` later, since no
    transaction to come could pair with it.
    """
    def step(txns: DataFrame, last: DataFrame) -> tuple[DataFrame, DataFrame]:
        known = last.unionByName(txns)
        newest = F.max(F.struct("ts", "txn_id", "amount")).alias("t")
        until = txns.agg(F.max("ts")).first()[0]
        kept = known if until is None else known.where(F.col("ts") > F.lit(until) - F.expr(f"INTERVAL {within_seconds} SECONDS"))
        return (cards.fraud_alerts(known, within_seconds=within_seconds),
                kept.groupBy("account_id").agg(newest).select("account_id", "t.*"))

    return carrying_writer(folder, step, "account_id long, ts timestamp, txn_id long, amount double")


CHANGE_SCHEMA = "driver_id long, changed_at timestamp, change_id long, status string, vehicle_class string"
CHANGE = ["driver_id", "changed_at", "change_id", "status", "vehicle_class"]


def settled_rides_and_changes(rides: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct STARTs that the watermark of both streams has passed, and all changes as they come."""
    starts = settled(rides.where("is_start").select("event_time", "ride_id", "driver_id"), distinct=True)
    return starts.unionByName(changes.select(*CHANGE), allowMissingColumns=True)


def ride_status_writer(folder: str, result: Callable[[DataFrame], DataFrame] = lambda rides: rides):
    """Writes ``result`` of the rides of :func:`settled_rides_and_changes` with their driver's status in force.

    State per driver is the status in force at the last settled ride, and changes after it.
    """
    def step(rows: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
        rides = rows.where("ride_id IS NOT NULL").select("ride_id", "driver_id", "event_time")
        versions = known.unionByName(rows.where("change_id IS NOT NULL").select(*CHANGE))
        until = rides.agg(F.max("event_time")).first()[0]
        kept = versions
        if until is not None:
            after = running(versions, ["driver_id"], [F.col("changed_at"), F.col("change_id")], time_chunk("changed_at", 86_400),
                            [Agg("next", "prev", F.col("changed_at"))], reverse=True)
            kept = after.where(F.col("next").isNull() | (F.col("next") > F.lit(until))).select(*CHANGE)
        return result(asof_join(rides, versions, ["driver_id"], "event_time", "changed_at", ["status", "vehicle_class"],
                                "change_id")), kept

    return carrying_writer(folder, step, CHANGE_SCHEMA)


def settled_lines_and_controls(lines: DataFrame, controls: DataFrame) -> DataFrame:
    """Lines that the watermark of both streams has passed, and all control words as they come."""
    return settled(lines.select("ingest_time", "line_id", "line")).unionByName(
        controls.select("word", "ts"), allowMissingColumns=True)


def unblocked_writer(folder: str):
    """Writes the words of :func:`settled_lines_and_controls` that no control word had blocked.

    State is the time since which each word is blocked.
    """
    def step(rows: DataFrame, blocked: DataFrame) -> tuple[DataFrame, DataFrame]:
        controls = blocked.unionByName(rows.where("word IS NOT NULL").select("word", "ts"))
        kept = words.drop_blocked(words.tokenize_lines(rows.where("line IS NOT NULL")), controls)
        return (kept.select("line_id", "pos", "word"),
                words.blocked_since(controls).withColumnRenamed("blocked_at", "ts"))

    return carrying_writer(folder, step, "word string, ts timestamp")
