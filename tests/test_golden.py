"""Golden cases of the example jobs and boundary cases of each rule, on made-up rows."""

import pytest
from pyspark.sql import functions as F
from eventide.functions.text import tokens
from eventide.operators import distribution
from eventide.operators.joins import interval_join
from eventide.operators.scan import Agg, running, sessionize, time_chunk
from eventide.plans import cards, rides, triggers, words
from tables import at, fare, ride, txn, write_tables


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def test_tokenizer_rules(spark):
    df = spark.createDataFrame([(" a  b ",), ("   ",), ("",), ("x\ty",)], "line string")
    got = [r[0] for r in df.select(tokens("line")).collect()]
    assert got == [["", "a", "", "b"], [], [""], ["x\ty"]]


def test_running_matches_plain_window_on_hot_key(spark):
    rows = [(k, i, float(i % 7)) for i in range(400) for k in (["hot"] * 3 + ["a", "b"])[i % 5:i % 5 + 1]]
    df = spark.createDataFrame(rows, "k string, t long, v double").withColumn("ts", F.timestamp_seconds("t"))
    r = running(df, ["k"], [F.col("ts")], time_chunk("ts", 17),
                [Agg("n", "count"), Agg("s", "sum", "v"), Agg("m", "max", "v", inclusive=False),
                 Agg("p", "prev", F.col("t")), Agg("f", "first", F.col("t"))])
    from pyspark.sql import Window
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select("k", "t", F.row_number().over(w).alias("n"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
                     F.lag("t").over(w).alias("p"), F.first("t").over(w).alias("f"))
    assert sorted(r.select("k", "t", "n", "s", "m", "p", "f").collect()) == sorted(want.collect())


def test_session_gap_is_inclusive(spark):
    df = spark.createDataFrame([(1, 0), (1, 10), (1, 21)], "k int, t long").withColumn("ts", F.timestamp_seconds("t"))
    s = sessionize(df, ["k"], "ts", 10, time_chunk("ts", 5))
    got = sorted((r["t"], r["s"]) for r in s.select("t", F.unix_seconds("session_start").alias("s")).collect())
    assert got == [(0, 0), (10, 0), (21, 21)]


def test_interval_join_bounds(spark):
    left = spark.createDataFrame([(1, 10)], "k int, a long").withColumn("ta", F.timestamp_seconds("a"))
    right = spark.createDataFrame([(1, s) for s in (7, 8, 11, 12)], "k int, b long").withColumn(
        "tb", F.timestamp_seconds("b"))
    inc = interval_join(left, right, ["k"], "ta", "tb", -2, 1)
    assert sorted(r["b"] for r in inc.collect()) == [8, 11]
    exc = interval_join(left, right, ["k"], "ta", "tb", -2, 1, lower_inclusive=False, upper_inclusive=False)
    assert exc.count() == 0


def test_fraud_boundaries(spark):
    def alerts(rows):
        df = spark.createDataFrame(rows, "txn_id long, account_id long, amount double, ts timestamp, "
                                         "ingest_time timestamp")
        return [r["txn_id"] for r in cards.fraud_alerts(df).collect()]

    assert alerts([txn(1, 1, 0, 0.5), txn(2, 1, 59, 501.0)]) == [2]
    assert alerts([txn(1, 1, 0, 0.5), txn(2, 1, 60, 501.0)]) == []
    assert alerts([txn(1, 1, 0, 1.0), txn(2, 1, 1, 501.0)]) == []
    assert alerts([txn(1, 1, 0, 0.5), txn(2, 1, 1, 500.0)]) == []
    assert alerts([txn(1, 1, 0, 0.5), txn(2, 1, 1, 20.0), txn(3, 1, 2, 501.0)]) == []
    assert alerts([txn(1, 1, 0, 0.5), txn(2, 1, 50, 0.5), txn(3, 1, 70, 501.0)]) == [3]


def test_long_ride_cases(spark, folder):
    m = 60
    rows = [ride(1, True, 0), ride(1, False, 30 * m),
            ride(2, True, 0), ride(2, False, 31 * m),
            ride(3, False, 31 * m, ingest_s=0), ride(3, True, 0, ingest_s=10),
            ride(4, True, 0), ride(4, False, 180 * m),
            ride(5, True, 0), ride(6, False, 0)]
    write_tables(spark, folder, taxi_rides=rows + rows[:2])
    got = {r["ride_id"]: r["reason"] for r in rides.long_ride_alerts(spark, folder).collect()}
    assert got == {2: "too_long", 3: "too_long", 4: "too_long", 5: "no_end"}


def test_inactivity_count_emits_after_each_gap(spark, folder):
    write_tables(spark, folder, card_transactions=[txn(1, 7, 0, 1.0), txn(2, 7, 30, 2.0), txn(3, 7, 200, 3.0)])
    got = sorted((r["count"], r["emit_time"]) for r in cards.inactivity_count(spark, folder).collect())
    assert [c for c, _ in got] == [2, 3]
    assert [e.replace(tzinfo=None) for _, e in got] == [at(90).replace(tzinfo=None), at(260).replace(tzinfo=None)]


def test_count_and_purging_triggers(spark, folder):
    write_tables(spark, folder, taxi_fares=[fare(i, 1, i, float(i), ingest_s=i) for i in range(1, 6)])
    ct = sorted(r["tip_sum"] for r in triggers.count_trigger(spark, folder, every=2).collect())
    assert ct == [3.0, 10.0]
    pc = sorted(r["tip_sum"] for r in triggers.purging_count_window(spark, folder, size=2).collect())
    assert pc == [3.0, 7.0]


def test_delta_evictor_keeps_close_tips(spark, folder):
    write_tables(spark, folder, taxi_fares=[fare(i, 1, i, t, ingest_s=i) for i, t in enumerate([1.0, 5.0, 8.0, 10.0])])
    r = triggers.delta_evictor(spark, folder).collect()[0]
    assert (r["kept"], r["tip_sum"]) == (2, 18.0)


def test_iterate_law(spark, folder):
    write_tables(spark, folder, taxi_fares=[fare(i, 1, i, float(i)) for i in range(0, 11)])
    out = triggers.iterate_until(spark, folder)
    assert out.count() == 56
    assert out.agg(F.sum("value")).collect()[0][0] == 164
    assert out.where("exits").count() == 11


def test_tokens_lose_trailing_spaces_only(spark):
    # Made-up lines: trailing spaces go, a carriage return behind spaces keeps them.
    lines = spark.createDataFrame([("a  ",), ("a  \r",), ("  ",), ("",)], "line string")
    assert [r[0] for r in lines.select(tokens("line")).collect()] == [["a"], ["a", "", "\r"], [], [""]]


def test_partition_custom_and_replicate(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 8)], "k long")
    got = distribution.partition_custom(df, 10, F.col("k") % 2).collect()
    assert sorted(r["k"] for r in got if r["partition_id"] == 0) == [2, 4, 6]
    assert sorted(r["k"] for r in got if r["partition_id"] == 1) == [1, 3, 5, 7]
    one = spark.createDataFrame([("Fred", 35)], "name string, age int")
    assert sorted(r["partition_id"] for r in distribution.replicate(one, 2).collect()) == [0, 1]
    assert {r["partition_id"] for r in distribution.gather(df.repartition(4)).collect()} == {0}


def test_rescale_keeps_locality(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 21)], "v long").repartitionById(2, (F.col("v") % 2).cast("int"))
    got = distribution.rescale(df, 4).collect()
    assert {r["partition_id"] for r in got if r["v"] % 2 == 0} <= {0, 1}
    assert {r["partition_id"] for r in got if r["v"] % 2 == 1} <= {2, 3}


def test_control_filter_control_wins_ties(spark, folder):
    write_tables(spark, folder,
                 text_lines=[(1, "f", 1, "DROP keep IGNORE", at(10)), (2, "f", 2, "DROP", at(5))],
                 word_controls=[(1, "DROP", at(5)), (2, "IGNORE", at(11))])
    got = sorted((r["line_id"], r["word"]) for r in words.control_stream_filter(spark, folder).collect())
    assert got == [(1, "IGNORE"), (1, "keep")]


def test_generic_feedback_loop_matches_unrolled_form(spark):
    from eventide.operators.iterate import iterate_until as loop

    seed = spark.createDataFrame([(i, i) for i in range(0, 11)], "id long, v long")
    every = loop(seed, lambda d: d.withColumn("v", F.col("v") - 1), F.col("v") > 0, max_rounds=20)
    assert every.count() == 56 and every.agg(F.sum("v")).collect()[0][0] == 164
    exits = loop(seed, lambda d: d.withColumn("v", F.col("v") - 1), F.col("v") > 0, max_rounds=20, emit="exits")
    assert sorted(r["v"] for r in exits.collect()) == [-1] + [0] * 10


def _pair_by_rule(events):
    """Replays the one-shot pairing rule over ``(ride_id, ingest_s, side, label)`` rows."""
    out, waiting = [], {}
    for rid, _, side, label in sorted(events, key=lambda e: (e[0], e[1], e[2])):
        w = waiting.get(rid)
        if w is not None and w[0] != side:
            out.append((rid, w[1], label) if side == "fare" else (rid, label, w[1]))
            del waiting[rid]
        else:
            waiting[rid] = (side, label)
    return sorted(out)


def test_ride_fare_pairing_follows_the_one_shot_rule(spark, folder):
    import random

    from eventide.plans import two_streams

    rnd = random.Random(7)
    events = []
    for rid in range(1, 41):
        n = 60 if rid == 1 else rnd.randint(1, 7)
        times = rnd.sample(range(0, 5 * 3600 if rid == 1 else 900), n)
        for i, t in enumerate(times):
            events.append((rid, t, rnd.choice(["ride", "fare"]), rid * 100 + i))
    # Fixed sequences: repeats, alternation and a fare first, one ride id each.
    for rid, sides in [(101, "RRFFR"), (102, "RFRF"), (103, "FR"), (104, "FFR"), (105, "RFFR"), (106, "RRR")]:
        for i, c in enumerate(sides):
            events.append((rid, i * 10, "ride" if c == "R" else "fare", rid * 100 + i))
    # The label goes into passenger_cnt for rides and tip for fares.
    write_tables(spark, folder,
                 taxi_rides=[ride(rid, True, t, ingest_s=t, passengers=lab) for rid, t, s, lab in events
                             if s == "ride"],
                 taxi_fares=[fare(rid, 1, t, float(lab), ingest_s=t) for rid, t, s, lab in events if s == "fare"])
    got = sorted((r["ride_id"], r["passenger_cnt"], int(r["tip"]))
                 for r in two_streams.ride_fare_enrichment(spark, folder).collect())
    assert got == _pair_by_rule(events)
    assert [g for g in got if g[0] == 101] == [(101, 10101, 10102), (101, 10104, 10103)]
