"""Functions of a caller over keyed rows, against plain loops. All rows are made up for the tests."""

import datetime as dt
import random
from functools import reduce

from pyspark.sql import functions as F

from eventide.functions.time import calendar_window, span, with_windows
from eventide.operators.groups import Accumulator, accumulate, cogroup, running_fold
from eventide.operators.windows import apply_to_windows


def made_up(n=3000):
    rng = random.Random(7)
    return [(rng.choice(["hot"] * 8 + ["a", "b", None]), k, rng.choice("xyz")) for k in range(n)]


def test_a_hot_key_is_merged_from_many_tasks(spark):
    rows = made_up()
    letters = Accumulator(dict, lambda s, row: {**s, row[0]: s.get(row[0], 0) + 1},
                          lambda a, b: {c: a.get(c, 0) + b.get(c, 0) for c in {*a, *b}}, lambda s: (max(s.values()), "".join(sorted(s))))
    table = spark.createDataFrame(rows, "key string, n long, letter string").repartition(7)
    got = {r["key"]: (r["most"], r["letters"]) for r in accumulate(table, ["key"], ["letter"], letters, "most long, letters string").collect()}
    want = {key: [c for k, _, c in rows if k == key] for key in {r[0] for r in rows}}
    assert got == {key: (max(map(found.count, "xyz")), "xyz") for key, found in want.items()}


def test_running_fold_of_a_hot_key_equals_a_plain_one(spark):
    rows = made_up(400)
    table = spark.createDataFrame(rows, "key string, n long, letter string").repartition(5)
    # Joining texts is associative but not commutative, so any wrong order shows.
    got = running_fold(table, ["key"], ["n"], F.floor(F.col("n") / 50), ["n", "letter"], lambda a, b: (b[0], a[1] + b[1])).collect()
    want = [(key, n, reduce(str.__add__, (c for k, m, c in rows if k == key and m <= n))) for key, n, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_cogroup_gets_keys_of_either_side(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, n long")
    right = spark.createDataFrame([("a", "x"), ("c", "y"), ("c", "z"), (None, "w")], "key string, n string")
    got = cogroup(left, right, ["key"], lambda key, a, b: [(*key, sorted(n for n, in a), "".join(sorted(c for c, in b)))],
                  "key string, numbers array<long>, letters string").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("a", [1, 2], "x"), ("b", [3], ""), ("c", [], "yz"), (None, [4], "w")], key=str)
    assert cogroup(left.limit(0), right.limit(0), ["key"], lambda *_: [], "key string").count() == 0


def test_windows_may_overlap_and_differ_in_length(spark):
    days = spark.sql("SELECT id, timestamp'2020-02-20 12:00:00' + make_interval(0, 0, 0, CAST(5 * id AS INT)) AS at FROM range(4)")
    sale = F.when(F.col("at") >= "2020-03-01", span(F.lit("2020-03-01").cast("timestamp"), F.lit("2020-03-04").cast("timestamp")))
    got = with_windows(days, calendar_window("at", "month"), calendar_window("at", "week"), sale)
    text = lambda c: F.date_format(c, "MM-dd")
    assert sorted(map(tuple, got.select("id", text("window_start"), text("window_end")).collect())) == [
        (0, "02-01", "03-01"), (0, "02-17", "02-24"), (1, "02-01", "03-01"), (1, "02-24", "03-02"),
        (2, "02-24", "03-02"), (2, "03-01", "03-04"), (2, "03-01", "04-01"),
        (3, "03-01", "03-04"), (3, "03-01", "04-01"), (3, "03-02", "03-09")]


def test_a_window_function_gets_key_bounds_and_all_rows(spark):
    at = [dt.datetime(2020, 1, 1, h, m, tzinfo=dt.timezone.utc) for h, m in ((0, 0), (0, 59), (1, 0), (0, 30))]
    rows = spark.createDataFrame(list(zip("aaab", at, [3, None, 5, 7])), "key string, at timestamp, n int")

    def told(key, start, end, window):
        hours = (end - start).total_seconds() / 3600
        return [(key, start.astimezone(dt.timezone.utc).hour, hours, n) for _, _, n in window] + [(key, None, None, len(window))]

    found = apply_to_windows(rows, "key", "at", "1 hour", told, "key string, hour int, hours double, n int")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("a", 0, 1.0, 3), ("a", 0, 1.0, None), ("a", None, None, 2), ("a", 1, 1.0, 5), ("a", None, None, 1),
        ("b", 0, 1.0, 7), ("b", None, None, 1)], key=repr)
