"""Streaming forms give the batch results: replayed, stopped part-way and resumed."""

import glob
import os

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same
from eventide.plans import cards, drivers, fare_windows, lateness, rides, streams, two_streams, words

CASES = [
    (streams.top_driver_per_window, fare_windows.TOP_DRIVER_PER_WINDOW_SQL),
    (streams.tips_per_driver_window_stream, fare_windows.TIPS_PER_DRIVER_WINDOW_SQL),
    (streams.long_ride_alerts_stream, rides.LONG_RIDE_ALERTS_SQL),
    (streams.tips_with_late_fares_stream, lateness.TIPS_WITH_LATE_FARES_SQL),
    (streams.late_side_output_stream, lateness.LATE_SIDE_OUTPUT_SQL),
    (streams.resumable_stream, fare_windows.TIPS_PER_DRIVER_WINDOW_SQL),
    (streams.write_alerts, cards.FRAUD_DETECTION_SQL),
    (streams.keyed_process_stream, two_streams.KEYED_PROCESS_SQL),
    (streams.inactivity_count_stream, cards.INACTIVITY_COUNT_SQL),
    (streams.interval_join_stream, two_streams.INTERVAL_PAIRS_SQL),
    (streams.session_window_stream, cards.SESSION_WINDOW_SQL),
    (streams.completed_rides_stream, two_streams.COMPLETED_RIDES_SQL),
    (streams.dedup_first_stream, rides.DEDUP_FIRST_SQL),
    (streams.running_word_count_stream, words.RUNNING_WORD_COUNT_SQL),
    (streams.window_word_count_stream, words.WINDOW_WORD_COUNT_SQL),
    (streams.ride_cleansing_delivered, rides.RIDE_CLEANSING_SQL),
    (streams.split_outputs_delivered, rides.SPLIT_OUTPUTS_SQL),
    (streams.asof_enrichment_stream, two_streams.ASOF_ENRICHMENT_SQL),
    (streams.keyed_co_process_stream, two_streams.KEYED_CO_PROCESS_SQL),
    (streams.control_stream_filter_stream, words.CONTROL_STREAM_FILTER_SQL),
    (streams.broadcast_enrichment_stream, two_streams.BROADCAST_ENRICHMENT_SQL),
    (streams.duty_limit_alerts_stream, drivers.DUTY_LIMIT_ALERTS_SQL),
    (streams.driver_status_history_stream, drivers.DRIVER_STATUS_HISTORY_SQL),
    (streams.first_ride_wait_stream, drivers.FIRST_RIDE_WAIT_SQL),
    (streams.ride_fare_enrichment_stream, two_streams.RIDE_FARE_ENRICHMENT_SQL),
]


@pytest.mark.parametrize("job,sql", [pytest.param(j, s, id=j.__name__) for j, s in CASES])
def test_stream_equals_batch(spark, data_root, job, sql):
    data_dir = os.path.join(data_root, "sf0.001")
    assert_same(job(spark, data_dir), data_dir, sql)


DENSE = [
    (streams.top_driver_per_window, fare_windows.TOP_DRIVER_PER_WINDOW_SQL),
    (streams.keyed_process_stream, two_streams.KEYED_PROCESS_SQL),
    (streams.inactivity_count_stream, cards.INACTIVITY_COUNT_SQL),
    (streams.long_ride_alerts_stream, rides.LONG_RIDE_ALERTS_SQL),
    (streams.interval_join_stream, two_streams.INTERVAL_PAIRS_SQL),
    (streams.write_alerts, cards.FRAUD_DETECTION_SQL),
]


@pytest.fixture(scope="module")
def dense_parts(spark, data_root, tmp_path_factory):
    """Feeds as folders of part files, with a thousand times as many events a second.

    Rows stay in arrival order, so rows of one second lie in different files.
    """
    folder = str(tmp_path_factory.mktemp("dense"))
    for name, times in (("taxi_rides", ["event_time", "ingest_time"]), ("taxi_fares", ["start_time", "ingest_time"]),
                        ("card_transactions", ["ts", "ingest_time"])):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        closer = {c: F.timestamp_seconds(F.floor(F.unix_seconds(c) / 1000) + 1_577_000_000) for c in times}
        rows = table.withColumns(closer).withColumn("part", F.ntile(3).over(Window.orderBy("ingest_time")))
        for part in (1, 2, 3):
            rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(
                os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job,sql", [pytest.param(j, s, id=j.__name__) for j, s in DENSE])
def test_no_row_is_lost_between_batches(spark, dense_parts, job, sql):
    assert_same(job(spark, dense_parts, max_files=1), dense_parts, sql)


@pytest.fixture(scope="module")
def parts(spark, data_root, tmp_path_factory):
    """Feeds as folders of three part files in arrival order."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name, came in (("taxi_rides", "ingest_time"), ("taxi_fares", "ingest_time"), ("driver_status_changes", "ingest_time"),
                       ("text_lines", "ingest_time"), ("word_controls", "ts")):
        table = spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
        rows = table.withColumn("part", F.ntile(3).over(Window.orderBy(came)))
        for part in (1, 2, 3):
            rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


PARTED = [
    (streams.completed_rides_stream, two_streams.COMPLETED_RIDES_SQL),
    (streams.dedup_first_stream, rides.DEDUP_FIRST_SQL),
    (streams.control_stream_filter_stream, words.CONTROL_STREAM_FILTER_SQL),
    (streams.keyed_co_process_stream, two_streams.KEYED_CO_PROCESS_SQL),
    (streams.asof_enrichment_stream, two_streams.ASOF_ENRICHMENT_SQL),
    (streams.first_ride_wait_stream, drivers.FIRST_RIDE_WAIT_SQL),
]


@pytest.mark.parametrize("job,sql", [pytest.param(j, s, id=j.__name__) for j, s in PARTED])
def test_later_batches_go_on_from_earlier_ones(spark, parts, job, sql):
    assert_same(job(spark, parts, max_files=1), parts, sql)


@pytest.mark.parametrize("job", [j for j, _ in PARTED[:5]] + [streams.write_alerts], ids=lambda j: j.__name__)
def test_state_of_frequent_keys_stays_out_of_python(spark, data_root, monkeypatch, job):
    """A word, driver or account may have a tenth of all rows, so no process takes a key's rows whole."""
    plans = []

    def note(feeds, build, *_):
        plans.append(build(*(feed.stream() for feed in feeds))._jdf.queryExecution().toString())
        raise StopIteration

    monkeypatch.setattr(streams, "run_feeds", note)
    with pytest.raises(StopIteration):
        job(spark, os.path.join(data_root, "sf0.001"))
    assert "Aggregate" in plans[0] and "InPandas" not in plans[0]


def test_part_files_may_lie_in_any_order(spark, data_root, tmp_path):
    fares = spark.read.parquet(os.path.join(data_root, "sf0.001", "taxi_fares.parquet"))
    rows = fares.withColumn("part", F.ntile(3).over(Window.orderBy("ingest_time"))).cache()
    for part in (3, 2, 1):
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{tmp_path}/taxi_fares.parquet")
    assert_same(streams.resumable_stream(spark, str(tmp_path)), str(tmp_path), fare_windows.TIPS_PER_DRIVER_WINDOW_SQL)


def test_percentiles_of_hours_merge_into_days_and_months(spark, dense_parts):
    """Every percentile is within one percent of rank of the fares themselves, and counts add up."""
    got = streams.fare_percentiles_stream(spark, dense_parts, max_files=1).toPandas()
    fares = spark.read.parquet(f"{dense_parts}/taxi_fares.parquet").dropDuplicates(["ride_id"]).toPandas()
    fares = fares[fares.total_fare.notna()]
    assert set(got.groupby("level").fares.sum()) == {len(fares)} and set(got.level) == {"hour", "day", "month"}
    for row in got.itertuples():
        start = row.window_start
        end = start + {"hour": pd.DateOffset(hours=1), "day": pd.DateOffset(days=1), "month": pd.DateOffset(months=1)}[row.level]
        amounts = fares[(fares.start_time >= start) & (fares.start_time < end)].total_fare
        assert len(amounts) == row.fares and row.p50 <= row.p90 <= row.p99
        for value, q in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert (amounts < value).mean() <= q + 0.01 and (amounts <= value).mean() >= q - 0.01


def test_status_history_takes_changes_of_any_age(spark, data_root, tmp_path):
    changes = spark.read.parquet(os.path.join(data_root, "sf0.001", "driver_status_changes.parquet"))
    rows = changes.withColumn("part", F.pmod(F.hash("change_id"), F.lit(3))).cache()
    for part in (0, 1, 2):
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/driver_status_changes.parquet")
    assert_same(streams.driver_status_history_stream(spark, str(tmp_path), max_files=1), str(tmp_path),
                drivers.DRIVER_STATUS_HISTORY_SQL)


def test_state_is_cut_by_cores_not_by_shuffle_partitions(spark, data_root):
    """A stream opens and saves each part of its state in every batch, so needless parts and batches cost most."""
    from eventide.session import checkpoint_root

    before = spark.conf.get("spark.sql.shuffle.partitions")
    known = set(glob.glob(f"{checkpoint_root(spark)}/completed_rides-*"))
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        data_dir = os.path.join(data_root, "sf0.001")
        assert_same(streams.completed_rides_stream(spark, data_dir), data_dir, two_streams.COMPLETED_RIDES_SQL)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    root, = set(glob.glob(f"{checkpoint_root(spark)}/completed_rides-*")) - known
    assert len(glob.glob(f"{root}/checkpoint/state/0/[0-9]*")) <= max(24, 2 * spark.sparkContext.defaultParallelism)
    assert len(glob.glob(f"{root}/sink/batch=*")) == 2


def test_steps_read_a_settled_batch_from_its_table(spark, tmp_path):
    """A step may read its batch several times, and a stored one never goes through the stream's state again."""
    from eventide.streaming.settled import carrying_writer

    files, written = [], []

    def step(rows, state):
        files.extend(rows.inputFiles())
        return rows, state.unionByName(rows)

    carrying_writer(f"{tmp_path}/sink", step, "n long")(
        type("Writer", (), {"foreachBatch": lambda self, write: written.append(write)})())
    written[0](spark.createDataFrame([(1,), (2,)], "n long"), 0)
    assert files and all("/sink-settled/batch=0/" in f for f in files)
    assert sorted(r["n"] for r in spark.read.parquet(f"{tmp_path}/sink/batch=0").collect()) == [1, 2]
