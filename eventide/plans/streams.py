"""Jobs that run as Structured Streaming queries over the stored feeds.

Each job reads its feeds in the order in which they lie, with a watermark behind their disorder,
runs with a checkpoint into a Parquet sink (exactly once per batch), is stopped and resumed
once to close what is still open, and returns the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import with_window
from eventide.functions.values import money_sum, tip_sum
from eventide.operators.joins import broadcast_if_small
from eventide.plans import lateness, rides, two_streams, words
from eventide.session import scratch_dir
from eventide.sources.sinks import batch_writer
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming import buffered
from eventide.streaming.duty import current_history, history_writer, stream_duty_alerts, stream_first_rides
from eventide.streaming.feeds import Feed, run_feeds
from eventide.streaming.files import run_available, stream_table
from eventide.streaming.keyed import (latest_ride_facts, ride_fact_parts, settled_alerts, stream_dedup_first,
                                      stream_inactivity_count, stream_keyed_process, stream_ride_facts)
from eventide.streaming.joins import stream_interval_join, stream_long_ride_alerts, stream_sessions
from eventide.streaming.replay import write_replay
from eventide.streaming.stateful import (fraud_alert_writer, ride_status_writer, settled_lines_and_controls,
                                         settled_rides_and_changes, settled_transactions, unblocked_writer)
from eventide.streaming.summaries import percentiles_by_period, summary_writer
from eventide.streaming.windows import flatten_window, stream_tips_per_driver, stream_top_driver


def _parquet(path: str):
    return lambda writer: writer.format("parquet").option("path", path)


def _run(spark: SparkSession, data_dir: str, name: str, inputs: list[tuple[str, str | None]], build,
         writer=None, max_files: int | None = None) -> DataFrame:
    """Run ``build`` over the feeds in ``inputs`` (table and time column) and read the sink back."""
    root = scratch_dir(spark, name)
    feeds = [Feed(spark, data_dir, table, root, time_col, max_files=max_files) for table, time_col in inputs]
    run_feeds(feeds, build, (writer or _parquet)(f"{root}/sink"), f"{root}/checkpoint", name)
    return spark.read.parquet(f"{root}/sink")


def _batches(path: str):
    return lambda writer: writer.foreachBatch(batch_writer(path))


def _updates(path: str):
    return lambda writer: writer.outputMode("update").foreachBatch(batch_writer(path))


def top_driver_per_window(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """For each one-minute window, the driver with the largest tip sum, from a fare stream."""
    return _run(spark, data_dir, "top_driver_per_window", [("taxi_fares", "start_time")],
                lambda fares: stream_top_driver(stream_tips_per_driver(fares)), max_files=max_files)


def tips_per_driver_window_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Per driver and minute, tip sums, each window written once when it closes."""
    return _run(spark, data_dir, "tips_per_driver_window", [("taxi_fares", "start_time")],
                lambda fares: flatten_window(stream_tips_per_driver(fares)), max_files=max_files)


def resumable_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and minute, tip sums from a named, checkpointed query stopped and resumed.

    All stored files form one batch, since part files may lie in any order and the watermark moves
    only between batches. The stop leaves the last windows open in the checkpoint.
    """
    return _run(spark, data_dir, "resumable_stream", [("taxi_fares", "start_time")],
                lambda fares: flatten_window(stream_tips_per_driver(fares)))


def replay_events(spark: SparkSession, data_dir: str, duration: str = "1 day", slices: int = 8) -> DataFrame:
    """The fare table replayed as a stream in start-time order, cut at ``duration`` after the first fare."""
    f = read_table(spark, data_dir, "taxi_fares")
    begin = f.select(F.min("start_time")).scalar()
    cut = f.where(F.col("start_time") < begin + F.expr(f"INTERVAL {duration}"))
    root = scratch_dir(spark, "replay_events")
    data = write_replay(cut, f"{root}/replay", "start_time", [F.col("start_time"), F.col("ride_id")], slices)
    schema = T.StructType([*SCHEMAS["taxi_fares"], T.StructField("seq", T.LongType())])
    run_available(_parquet(f"{root}/sink")(spark.readStream.schema(schema).parquet(data).writeStream)
                  .option("checkpointLocation", f"{root}/checkpoint"), "replay_events")
    return spark.read.parquet(f"{root}/sink").select("seq", *SCHEMAS["taxi_fares"].fieldNames())


def print_sink(spark: SparkSession, data_dir: str, prefix: str = "rides") -> DataFrame:
    """The ride stream printed with a prefix; returns the rows handed to the printer."""
    root = scratch_dir(spark, "print_sink")
    run_available(stream_table(spark, data_dir, "taxi_rides").writeStream
                  .foreachBatch(batch_writer(f"{root}/delivered", prefix))
                  .option("checkpointLocation", f"{root}/checkpoint"), "print_sink")
    return spark.read.parquet(f"{root}/delivered").select(*SCHEMAS["taxi_rides"].fieldNames())


def write_alerts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Fraud alerts from a transaction stream, delivered once per batch to an alert sink.

    Each batch's alerts are written under the batch id, so a retried batch replaces its own
    delivery.
    """
    return _run(spark, data_dir, "write_alerts", [("card_transactions", "ts")], settled_transactions, fraud_alert_writer,
                max_files).select("account_id", "txn_id", "ts", "amount", "small_txn_id")


def dedup_first_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """First-arriving event per ride from the ride stream."""
    return _run(spark, data_dir, "dedup_first", [("taxi_rides", None)], stream_dedup_first, _updates,
                max_files).drop("batch")


def keyed_process_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Per-driver START gaps and timer-driven idle marks from the START stream."""
    return _run(spark, data_dir, "keyed_process", [("taxi_rides", "event_time")],
                lambda r: stream_keyed_process(r.where("is_start")), max_files=max_files)


def inactivity_count_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Running counts per account emitted by 60-second quiet timers."""
    return _run(spark, data_dir, "inactivity_count", [("card_transactions", "ts")], stream_inactivity_count,
                max_files=max_files)


def interval_join_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """START events and same-driver fares from two minutes before to one minute after, paired as both feeds arrive."""
    def build(r, f):
        starts = r.where("is_start").dropDuplicatesWithinWatermark(["ride_id"]).select("driver_id", "ride_id", "event_time")
        paid = f.dropDuplicatesWithinWatermark(["ride_id"]).select("driver_id", F.col("ride_id").alias("fare_ride_id"), "start_time")
        pairs = stream_interval_join(starts, paid, ["driver_id"], "event_time", "start_time", -120, 60)
        return pairs.select("driver_id", "ride_id", "fare_ride_id", F.greatest("event_time", "start_time").alias("pair_time"))

    return _run(spark, data_dir, "interval_join", [("taxi_rides", "event_time"), ("taxi_fares", "start_time")], build,
                max_files=max_files)


def session_window_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Bursts of card activity per account, 30 minutes apart, from the transaction stream."""
    return _run(spark, data_dir, "session_window", [("card_transactions", "ts")], lambda t: stream_sessions(
        t.dropDuplicatesWithinWatermark(["txn_id"]), "account_id", "ts", 1800, F.count(F.lit(1)).alias("n"),
        money_sum(zero_when_empty=True).alias("amount_sum")), max_files=max_files).select(
        "account_id", "session_start", "session_end", "n", "amount_sum")


def completed_rides_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Completed-ride facts upserted from the ride and fare streams.

    Each batch writes the rows that it changed under its own number; the fact table is the latest
    row per ride.
    """
    return latest_ride_facts(_run(spark, data_dir, "completed_rides", [("taxi_rides", None), ("taxi_fares", None)],
                                  lambda r, f: stream_ride_facts(ride_fact_parts(r, f)), _updates, max_files))


def running_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts over the line stream; the query is stopped and resumed once.

    The count state lives in the checkpoint. Each batch writes the complete result under its
    own id, so a failed write leaves the one before it whole; the last one counts.
    """
    counts = _run(spark, data_dir, "running_word_count", [("text_lines", "ingest_time")],
                  lambda s: words.count_words(words.tokenize_lines(s)),
                  lambda path: lambda writer: writer.outputMode("complete").foreachBatch(batch_writer(path)))
    last = counts.agg(F.max("batch")).first()[0]
    return counts.where(F.col("batch") == last).drop("batch")


def window_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per five-second window of read time, emitted as each window closes."""
    def build(lines):
        g = (words.tokenize_lines(lines).groupBy(F.window("ingest_time", "5 seconds").alias("w"), "word")
             .agg(F.count(F.lit(1)).alias("count")))
        return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")

    return _run(spark, data_dir, "window_word_count", [("text_lines", "ingest_time")], build)


def _long_rides(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return _run(spark, data_dir, "long_ride_alerts", [("taxi_rides", "event_time")], stream_long_ride_alerts, _batches,
                max_files)


def long_ride_alerts_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Rides of more than 30 minutes or without an END, from alerts that a stream delivers to a sink."""
    return settled_alerts(_long_rides(spark, data_dir, max_files))


def timed_ride_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same alerts with the time at which each is raised, and whether an END or a timer raised it."""
    return _long_rides(spark, data_dir).where("raised_by <> 'ended'").select(
        "ride_id", "driver_id", "start_time", "alert_time", "raised_by")


def _deliver(spark: SparkSession, data_dir: str, name: str, transform) -> DataFrame:
    root = scratch_dir(spark, name)
    run_available(_parquet(f"{root}/sink")(transform(stream_table(spark, data_dir, "taxi_rides")).writeStream)
                  .option("checkpointLocation", f"{root}/checkpoint"), name)
    return spark.read.parquet(f"{root}/sink")


def ride_cleansing_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-box ride events from the ride stream, delivered to a file sink."""
    return _deliver(spark, data_dir, "ride_cleansing", rides.cleanse).select(*SCHEMAS["taxi_rides"].fieldNames())


def ride_grid_enrichment_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-box ride events with grid cells, delivered to a file sink."""
    out = _deliver(spark, data_dir, "ride_grid_enrichment", lambda s: rides.with_cells(rides.cleanse(s)))
    return out.select(*SCHEMAS["taxi_rides"].fieldNames(), "start_cell", "end_cell")


def split_outputs_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events routed to one folder per output (main, outside, invalid); read back tagged."""
    root = scratch_dir(spark, "split_outputs")
    tagged = stream_table(spark, data_dir, "taxi_rides").select(
        "ride_id", "is_start", "event_time", "driver_id", rides.output_tag().alias("output"))
    run_available(_parquet(f"{root}/outputs")(tagged.writeStream).partitionBy("output")
                  .option("checkpointLocation", f"{root}/checkpoint"), "split_outputs")
    return spark.read.schema(tagged.schema).parquet(f"{root}/outputs").select(*tagged.columns)


STATUS_INPUTS = [("taxi_rides", "event_time"), ("driver_status_changes", "changed_at")]


def asof_enrichment_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """START events enriched with the status version in force, from two streams.

    Rides wait in the state store until the watermark of both streams passes them.
    """
    return _run(spark, data_dir, "asof_enrichment", STATUS_INPUTS, settled_rides_and_changes, ride_status_writer,
                max_files).drop("batch")


def keyed_co_process_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Rides started while not on duty, from the ride and status-change streams sharing state."""
    return _run(spark, data_dir, "keyed_co_process", STATUS_INPUTS, settled_rides_and_changes,
                lambda path: ride_status_writer(path, two_streams.off_duty), max_files).drop("batch")


def duty_limit_alerts_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Drivers on duty for more than ten hours without a break, by alarms that other statuses call off."""
    return _run(spark, data_dir, "duty_limit_alerts", [("driver_status_changes", "changed_at")], stream_duty_alerts,
                max_files=max_files)


def first_ride_wait_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """For each time a driver comes on duty, the first ride within four hours and the wait until then."""
    return _run(spark, data_dir, "first_ride_wait", STATUS_INPUTS, stream_first_rides, max_files=max_files)


def fare_percentiles_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Percentiles of fare amounts by hour, day and month, from hourly summaries that a stream adds to.

    The watermark lies on the time of arrival: a fare counts however late it comes, and copies, which
    share that time, are told without keeping all fares in state.
    """
    def amounts(fares):
        return (fares.dropDuplicatesWithinWatermark(["ride_id"]).where(~F.isnan("total_fare"))
                .select("start_time", F.col("total_fare").cast("double").alias("amount")))

    summaries = _run(spark, data_dir, "fare_percentiles", [("taxi_fares", "ingest_time")], amounts,
                     lambda path: summary_writer(path, "start_time", "amount"), max_files)
    return percentiles_by_period(summaries, ["hour", "day", "month"], {"p50": 0.5, "p90": 0.9, "p99": 0.99}).withColumnRenamed(
        "n", "fares")


def driver_status_history_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Driver status versions with the spans in which they hold, kept up to date by a stream of changes."""
    log = _run(spark, data_dir, "driver_status_history", [("driver_status_changes", "changed_at")], lambda changes: changes,
               history_writer, max_files)
    return current_history(log).select("driver_id", "valid_from", "valid_to", "change_id", "status", "vehicle_class")


def control_stream_filter_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Word tokens kept after the control stream's blocks, from both inputs as streams."""
    return _run(spark, data_dir, "control_stream_filter", [("text_lines", "ingest_time"), ("word_controls", "ts")],
                settled_lines_and_controls, unblocked_writer, max_files).drop("batch")


def broadcast_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """START events from the ride stream enriched with driver data replicated to every task.

    Each micro-batch re-reads the driver table, so a changed table is picked up by the next
    batch; the table is replicated only after its size is checked.
    """
    def enrich(path):
        write = batch_writer(path)

        def run(batch, batch_id):
            drivers = broadcast_if_small(read_table(spark, data_dir, "drivers")
                                         .select("driver_id", "driver_name", "home_base", "rating"))
            write(batch.select("ride_id", "driver_id", "event_time").join(drivers, "driver_id", "left"), batch_id)

        return lambda writer: writer.foreachBatch(run)

    return _run(spark, data_dir, "broadcast_enrichment", [("taxi_rides", "ingest_time")],
                lambda r: r.where("is_start").dropDuplicatesWithinWatermark(["ride_id"]), enrich).select(
        "ride_id", "driver_id", "event_time", "driver_name", "home_base", "rating")


def ride_fare_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """START rides paired with their fares from both feeds in arrival order.

    Rows wait in the ride's state until the watermark of both streams passes their arrival
    time, so the pairing follows arrival order however the two streams interleave.
    """
    ride_cols = [c for c in SCHEMAS["taxi_rides"].fieldNames() if c != "is_start"]

    def build(r, f):
        return buffered.pair_rides_with_fares(
            buffered.tagged(r.where("is_start AND ride_id IS NOT NULL"), "ride_id", "ingest_time", 0, 0, ride_cols),
            buffered.tagged(f.where("ride_id IS NOT NULL"), "ride_id", "ingest_time", 1, 0, SCHEMAS["taxi_fares"].fieldNames()))

    return _run(spark, data_dir, "ride_fare_enrichment", [("taxi_rides", "ingest_time"), ("taxi_fares", "ingest_time")], build)


def _split_late_fares(spark: SparkSession, data_dir: str, name: str, delay_seconds: int, size: str,
                      late) -> tuple[DataFrame, DataFrame]:
    """Write on-time and late fares of the fare stream to sinks of their own and read both.

    ``late`` judges a fare by the columns of :func:`eventide.plans.lateness.with_watermark_column`
    and its window. Each batch also leaves its highest start time, from which the next one goes on.
    """
    root = scratch_dir(spark, name)
    top_schema = "highest timestamp, batch long"

    def write(batch, batch_id):
        before = (spark.read.schema(top_schema).parquet(f"{root}/top").where(F.col("batch") < batch_id)
                  .agg(F.max("highest")).first()[0])
        batch.agg(F.max("start_time").alias("highest"), F.lit(batch_id).cast("long").alias("batch")).write.mode(
            "overwrite").parquet(f"{root}/top/of={batch_id}")
        rows = lateness.with_watermark_column(batch, "start_time", [F.col("ingest_time"), F.col("ride_id")], delay_seconds)
        carried = F.lit(before).cast("timestamp") - F.expr(f"INTERVAL {delay_seconds} SECONDS")
        rows = with_window(rows.withColumn("h", F.greatest("h", carried)), "start_time", size)
        rows = rows.withColumn("late", F.coalesce(late, F.lit(False))).drop("seq", "h", "watermark")
        rows.write.mode("overwrite").partitionBy("late").parquet(f"{root}/fares/batch={batch_id}")

    spark.createDataFrame([], top_schema).write.parquet(f"{root}/top/of=-1")
    feed = Feed(spark, data_dir, "taxi_fares", root, "ingest_time")
    run_feeds([feed], lambda fares: fares.dropDuplicatesWithinWatermark(["ride_id"]),
              lambda writer: writer.foreachBatch(write), f"{root}/checkpoint", name)
    fares = spark.read.parquet(f"{root}/fares")
    late_ones = F.col("late").cast("boolean")
    return fares.where(~late_ones), fares.where(late_ones)


def tips_with_late_fares_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and minute, tips of fares ahead of the watermark; late fares go to their own sink."""
    on_time, _ = _split_late_fares(spark, data_dir, "tips_with_late_fares", 0, "1 minute", F.col("start_time") < F.col("h"))
    return on_time.groupBy("driver_id", "window_start", "window_end").agg(tip_sum().alias("tip_sum"))


def late_side_output_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares too late for their hourly window, from their own sink; the others go to the main one."""
    _, late = _split_late_fares(spark, data_dir, "late_side_output", 300, "1 hour", F.col("window_end") <= F.col("h"))
    return late.select("ride_id", "driver_id", "start_time", "ingest_time", "window_start")
