"""Rides and fares paired in keyed state that holds rows until the watermark has passed them.

Both arrive as one tagged stream keyed by ride. Each row waits in the ride's state until the
watermark, the minimum over both inputs, is past its time; then the waiting rows are taken in
order, so the pairing does not depend on how the two inputs interleave.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PENDING = "pending array<struct<t:long, side:int, tie:long, payload:string>>"


def _released(pending: list, batches, state) -> tuple[list, list, int]:
    """Rows that the watermark has passed, in order, those that still wait, and the watermark."""
    pending = [tuple(p) for p in pending]
    for pdf in batches:
        pending += zip(*(pdf[c].tolist() for c in ("t_us", "side", "tie", "payload")))
    pending.sort(key=lambda p: p[:3])
    now = state.getCurrentWatermarkMs() * 1000
    ready = next((k for k, p in enumerate(pending) if p[0] >= now), len(pending))
    return pending[:ready], pending[ready:], now


def tagged(df: DataFrame, key: str, time_col: str, side: int, tie, payload_cols: list[str]) -> DataFrame:
    """One input prepared for :func:`pair_rides_with_fares` (side 0: rides, 1: fares).

    Each input has a watermark on ``time_col``; the state below sees the minimum of both.
    """
    return df.select(F.col(key).alias("k"), F.col(time_col).alias("event_time"), F.unix_micros(time_col).alias("t_us"),
                     F.lit(side).alias("side"), (F.col(tie) if isinstance(tie, str) else F.lit(tie)).cast("long").alias("tie"),
                     F.to_json(F.struct(*payload_cols),
                               {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("payload"))


PAIR_STATE = f"side int, waiting string, {PENDING}"
JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

RIDE_FARE_SCHEMA = ("ride_id long, driver_id long, taxi_id long, start_time timestamp, passenger_cnt smallint, "
                    "start_lon float, start_lat float, end_lon float, end_lat float, payment_type string, "
                    "tip float, tolls float, total_fare float, ride_ingest_time timestamp, "
                    "fare_ingest_time timestamp")


def _pair_row(ride: dict, fare: dict) -> str:
    # Values stay as in the JSON payloads (null fields absent, NaN as text), so NaN and
    # null stay apart until Spark parses the row.
    r, f = ride.get, fare.get
    row = {"ride_id": r("ride_id"), "driver_id": r("driver_id"), "taxi_id": r("taxi_id"),
           "start_time": r("event_time"), "passenger_cnt": r("passenger_cnt"),
           **{c: r(c) for c in ("start_lon", "start_lat", "end_lon", "end_lat")},
           **{c: f(c) for c in ("payment_type", "tip", "tolls", "total_fare")},
           "ride_ingest_time": r("ingest_time"), "fare_ingest_time": f("ingest_time")}
    return json.dumps(row)


def _pair_fn(key, batches, state):
    """One-shot pairing per ride: rows are released in arrival order once the watermark
    passes them; a row pairs with a waiting row of the other side, else becomes the
    waiting row (replacing one of its own side)."""
    *waiting, pending = state.get if state.exists else (None, None, [])
    waiting = None if waiting[0] is None else waiting
    ready, rest, now = _released(pending, batches, state)
    out = []
    for _t, side, _tie, payload in ready:
        if waiting is not None and waiting[0] != side:
            ride, fare = (waiting[1], payload) if side == 1 else (payload, waiting[1])
            out.append((_pair_row(json.loads(ride), json.loads(fare)),))
            waiting = None
        else:
            waiting = [side, payload]
    if waiting is None and not rest:
        state.remove()
    else:
        state.update((*(waiting or (None, None)), rest))
        if rest:
            state.setTimeoutTimestamp(max(rest[0][0], now) // 1000 + 1)
    yield pd.DataFrame(out, columns=["row"])


def pair_rides_with_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """START rides paired with their fares by ride id under the one-shot rule.

    Both inputs come from :func:`tagged` with the arrival time as time column (rides side
    0, fares side 1, so a ride goes first on equal arrival times). Unmatched rows wait in
    the ride's state for as long as the query runs, as the rule requires.
    """
    u = rides.unionByName(fares)
    rows = u.groupBy("k").applyInPandasWithState(_pair_fn, "row string", PAIR_STATE, "append",
                                                 GroupStateTimeout.EventTimeTimeout)
    return rows.select(F.from_json("row", RIDE_FARE_SCHEMA, JSON_TIME).alias("p")).select("p.*")
