"""Processes and windows of a caller on streams, over several batches that a test lands one by one."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.streaming.duty import stream_duty_alerts, stream_first_rides
from eventide.streaming.files import run_available
from eventide.streaming.firing import FIRE, FIRE_AND_PURGE, PURGE, FiringWindows, fire_windows
from eventide.streaming.process import KeyedProcess, run_process

SECOND = 1_000_000
START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
ORIGIN = int(START.timestamp()) * SECOND


class Landing:
    """A stream of ``key, at, n`` rows (``at`` in seconds) that runs once for each batch landed."""

    def __init__(self, spark, folder, delay, build):
        self.spark, self.folder, self.delay, self.build, self.seen = spark, str(folder), delay, build, set()

    def __call__(self, *rows):
        schema = "key string, at timestamp, n long"
        made = [(k, START + dt.timedelta(seconds=t), n) for k, t, n in rows]
        self.spark.createDataFrame(made, schema).coalesce(1).write.mode("append").parquet(f"{self.folder}/in")
        stream = self.spark.readStream.schema(schema).parquet(f"{self.folder}/in").withWatermark("at", self.delay)
        self.query = run_available(self.build(stream).writeStream.format("parquet").option("path", f"{self.folder}/out")
                      .option("checkpointLocation", f"{self.folder}/checkpoint"))
        found = {tuple(r) for r in self.spark.read.parquet(f"{self.folder}/out").collect()}
        new, self.seen = found - self.seen, found
        return sorted(new, key=lambda row: [(v is not None, v) for v in row])


class Quiet(KeyedProcess):
    """Counts rows; tells when 10 seconds pass without one, unless a row of -1 calls that off."""

    states = {"count": "rows long", "last": "n long"}

    def on_row(self, key, row, values, timers):
        at, n = row
        values["count"] = (values.get("count", (0,))[0] + 1,)
        values["last"] = (n,)
        timers["quiet"], timers["end"] = at + 10 * SECOND, at + 60 * SECOND
        if n == -1:
            del timers["quiet"]
        return [("row", key, (at - ORIGIN) // SECOND, n)]

    def on_timer(self, key, name, at, values, timers):
        told = (name, key, (at - ORIGIN) // SECOND, values["count"][0])
        if name == "end":
            values.clear()
        return [told]


def test_process_resumes_with_its_timers(spark, tmp_path):
    land = Landing(spark, tmp_path, "5 seconds", lambda s: run_process(
        s, "key", "at", {"n": "long"}, Quiet(), "kind string, key string, at long, n long"))
    assert land(("a", 3, 2), ("a", 1, 1), ("b", 2, 7)) == []
    # The watermark is at 15: the rows come in order, and both keys were quiet from then on.
    assert land(("a", 20, 3)) == [("quiet", "a", 13, 2), ("quiet", "b", 12, 1), ("row", "a", 1, 1), ("row", "a", 3, 2), ("row", "b", 2, 7)]
    # A row of -1 deletes the timer; the state of b ends.
    assert land(("a", 21, -1), ("c", 70, 0)) == [("end", "b", 62, 1), ("row", "a", 20, 3), ("row", "a", 21, -1)]
    assert land(("c", 200, 0)) == [("end", "a", 81, 4), ("end", "c", 130, 1), ("quiet", "c", 80, 1), ("row", "c", 70, 0)]
    # What ended starts anew.
    assert land(("a", 201, 5), ("c", 220, 0)) == [
        ("quiet", "a", 211, 1), ("quiet", "c", 210, 1), ("row", "a", 201, 5), ("row", "c", 200, 0)]


class Sums(FiringWindows):
    """Sums by ten seconds. A row of 50 fires early; one of 60 also purges, one of 70 only purges."""

    gathered, across = "rows long, total long", "windows long"

    def windows(self, at):
        start = at // (10 * SECOND) * 10 * SECOND
        return [(start, start + 10 * SECOND)]

    def add(self, gathered, row):
        rows, total = gathered or (0, 0)
        return rows + 1, total + row[1]

    def early(self, gathered, row):
        return {50: FIRE, 60: FIRE_AND_PURGE, 70: PURGE}.get(row[1])

    def result(self, key, start, end, gathered, firing, across):
        number = (across or (0,))[0] + (firing.number == 1)
        return [(key, (start - ORIGIN) // SECOND, firing.number, firing.kind, *gathered, firing.before and firing.before[1], number)], (number,)


FIRED = "key string, start long, firing long, kind string, rows long, total long, before long, window long"


def test_late_rows_fire_again_until_lateness_ends(spark, tmp_path):
    # The disorder is 2 seconds and the lateness 10.
    land = Landing(spark, tmp_path, "12 seconds", lambda s: fire_windows(s, "key", "at", ["n"], Sums(), FIRED, ["n"], 10))
    assert land(("a", 1, 1), ("a", 2, 2), ("a", 11, 5)) == []
    assert land(("b", 13, 1)) == [("a", 0, 1, "on time", 2, 3, None, 1)]
    assert land(("a", 9, 4), ("a", 3, 6)) == [("a", 0, 2, "late", 3, 7, 3, 1), ("a", 0, 3, "late", 4, 13, 7, 1)]
    # A window that no row reached in time first fires for a late one.
    assert land(("b", 4, 9)) == [("b", 0, 1, "late", 1, 9, None, 1)]
    # At 22 the second windows close, and the lateness of the first ones is over.
    assert land(("a", 24, 1)) == [("a", 10, 1, "on time", 1, 5, None, 2), ("b", 10, 1, "on time", 1, 1, None, 2)]
    assert land(("a", 5, 100), ("b", 5, 100)) == []


def test_early_firings_and_purges(spark, tmp_path):
    land = Landing(spark, tmp_path, "0 seconds", lambda s: fire_windows(s, "key", "at", ["n"], Sums(), FIRED, ["n"]))
    assert land(("a", 1, 1), ("a", 2, 50), ("a", 3, 60), ("b", 1, 70), ("c", 1, 2), ("c", 1, 70)) == [
        ("a", 0, 1, "early", 2, 51, None, 1), ("a", 0, 2, "early", 3, 111, 51, 1)]
    assert land(("a", 4, 3), ("c", 5, 4), ("a", 30, 1)) == [("a", 0, 3, "on time", 1, 3, 111, 1), ("c", 0, 1, "on time", 1, 4, None, 1)]


class Shifts(Sums):
    """Uneven windows that overlap: the first 7 seconds, seconds 5 to 20, and nothing after 20."""

    def windows(self, at):
        return [w for w in ((ORIGIN, ORIGIN + 7 * SECOND), (ORIGIN + 5 * SECOND, ORIGIN + 20 * SECOND)) if w[0] <= at < w[1]]


def test_uneven_windows(spark, tmp_path):
    land = Landing(spark, tmp_path, "0 seconds", lambda s: fire_windows(s, "key", "at", ["n"], Shifts(), FIRED, ["n"]))
    assert land(("a", 1, 1), ("a", 6, 2), ("a", 15, 4), ("a", 25, 8)) == [("a", 0, 1, "on time", 2, 3, None, 1), ("a", 5, 1, "on time", 2, 6, None, 2)]


def test_duty_alarm_is_called_off(spark, tmp_path):
    """Keys are statuses here and ``n`` is ten times the driver plus a change number."""
    def alerts(s):
        changes = s.select((F.col("n") / 10).cast("long").alias("driver_id"), F.col("n").alias("change_id"),
                           F.col("key").alias("status"), F.col("at").alias("changed_at"))
        return stream_duty_alerts(changes).select("driver_id", "change_id", F.hour("alert_time"))

    land = Landing(spark, tmp_path, "1 hour", alerts)
    hours = lambda *rows: [(status, 3600 * at, n) for status, at, n in rows]
    # 1 leaves after ten hours, 2 stays on and repeats it, 3 has a break, 4 is off by a later change of one instant.
    assert land(*hours(("ON_DUTY", 1, 10), ("on_duty ", 1, 20), ("ON_DUTY", 1, 30), ("ON_DUTY", 1, 40), ("BREAK", 1, 41))) == []
    assert land(*hours(("OFF_DUTY", 11, 11), ("ON_DUTY", 11, 21), ("BREAK", 5, 31), ("ON_DUTY", 6, 32))) == []
    # A break of 2 that a later change of the same instant takes back changes nothing.
    assert land(*hours(("BREAK", 12, 22), ("ON_DUTY", 12, 23), ("OFF_DUTY", 40, 59))) == [(2, 20, 11), (3, 32, 16)]
    assert land(*hours(("OFF_DUTY", 90, 59))) == []


def test_first_ride_ends_all_waits_of_a_driver(spark, tmp_path):
    """Keys are statuses, or "ride", here and ``n`` is ten times the driver plus a number of the row."""
    def waits(s):
        driver = (F.col("n") / 10).cast("long").alias("driver_id")
        changes = s.where("key <> 'ride'").select(driver, F.col("n").alias("change_id"), F.col("key").alias("status"),
                                                  F.col("at").alias("changed_at"))
        rides = s.where("key = 'ride'").select(driver, F.col("n").alias("ride_id"), F.lit(True).alias("is_start"),
                                               F.col("at").alias("event_time"))
        return stream_first_rides(rides, changes).select("change_id", "ride_id", "wait_minutes")

    land = Landing(spark, tmp_path, "1 hour", waits)
    hours = lambda *rows: [(status, int(3600 * at), n) for status, at, n in rows]
    # 1 comes on duty twice before a ride, 2 gets one exactly after four hours, 3 too late, 4 stays off by a later change.
    assert land(*hours(("ON_DUTY", 1, 10), ("on_duty ", 1, 20), ("ON_DUTY", 1, 30), ("ON_DUTY", 1, 40), ("BREAK", 1, 41))) == []
    assert land(*hours(("ride", 5, 25), ("ride", 5, 26), ("ride", 5.5, 35), ("ride", 2, 45), ("BREAK", 2, 11), ("ON_DUTY", 3, 12),
                       ("ride", 4, 15), ("ride", 4, 15))) == [(10, 15, 180.0), (12, 15, 60.0)]
    assert land(*hours(("OFF_DUTY", 40, 99))) == [(20, 25, 240.0), (30, None, None)]
