"""Fleet jobs on busy made-up feeds: many rides at once, dense and remote places, disagreeing fares."""

import random

import pytest

from compare import assert_same
from eventide.plans import dispatch
from tables import at, fare, ride, write_tables


def busy_feed(rnd: random.Random, n: int) -> list[tuple]:
    """Made-up rides of 40 drivers in three hours: ties in time, shared places, odd coordinates."""
    def place():
        kind = rnd.random()
        if kind < 0.05:
            return rnd.choice([(float("nan"), 40.7), (None, 40.7), (-73.9, None), (0.0, 0.0), (10.0, 89.0)])
        if kind < 0.3:
            return -73.8, 40.65
        return -73.9 + rnd.gauss(0, 0.03), 40.7 + rnd.gauss(0, 0.03)

    rows = []
    for i in range(1, n + 1):
        begin, length, driver = 60 * rnd.randrange(180), 60 * rnd.choice([-5, 0, 3, 7, 15, 40, 100]), rnd.randrange(40)
        places = (*place(), *place())
        for is_start, t in ((True, begin), (False, begin + length)):
            if rnd.random() < 0.95:
                rows += [(i, is_start, at(t), *places, 1, driver, driver, at(t))] * rnd.choice([1, 1, 1, 2])
    return rows


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("busy")), taxi_rides=busy_feed(random.Random(5), 600))


def test_nearest_cab_is_the_same_for_any_cells(spark, busy):
    for cell in (0.002, 0.05, None):
        assert_same(dispatch.nearest_free_cab(spark, busy, cell), busy, dispatch.NEAREST_FREE_CAB_SQL)


def test_peaks_and_busy_time_of_overlapping_rides(spark, busy):
    assert_same(dispatch.peak_rides_per_hour(spark, busy), busy, dispatch.PEAK_RIDES_PER_HOUR_SQL)
    assert_same(dispatch.driver_utilisation_per_hour(spark, busy), busy, dispatch.DRIVER_UTILISATION_PER_HOUR_SQL)


def test_a_ride_that_ends_as_another_starts_is_no_overlap(spark, tmp_path):
    rows = [ride(1, True, 0), ride(1, False, 3600), ride(2, True, 3600), ride(2, False, 3660)]
    write_tables(spark, str(tmp_path), taxi_rides=rows)
    got = {r["window_start"].hour: r["peak_rides"] for r in dispatch.peak_rides_per_hour(spark, str(tmp_path)).collect()}
    assert list(got.values()) == [1, 1]


def test_every_issue_of_rides_and_fares(spark, tmp_path):
    rides = [r for i in (1, 2, 4, 5, 6, 7) for r in (ride(i, True, 0), ride(i, False, 600))] + [ride(8, False, 0)]
    fares = [fare(1, 1, 0, 2.0, total=15.0), fare(3, 1, 0, 2.0), fare(4, 9, 0, 2.0, total=15.0),
             fare(5, 1, 60, 2.0, total=15.0), fare(6, 1, 0, 2.0, total=15.5), fare(7, 1, 0, None, total=99.0)]
    write_tables(spark, str(tmp_path), taxi_rides=rides + rides[:3], taxi_fares=fares + fares[:2])
    got = sorted(map(tuple, dispatch.ride_fare_reconciliation(spark, str(tmp_path)).collect()))
    assert got == [(2, "no_fare"), (3, "no_start"), (4, "driver"), (5, "start_time"), (6, "total")]
