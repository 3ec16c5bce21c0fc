"""Keyed stream state that takes rows in event order, however they arrive.

A key's rows wait in its state until the watermark has passed them. Then they are handed on by
time, and timers fire that lie before the watermark. So results do not depend on how rows were
cut into batches, and state holds no more than the rows of the feed's disorder.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def utc(us: int) -> pd.Timestamp:
    return pd.Timestamp(us * 1000, tz="UTC")


def in_event_order(rows: DataFrame, key: str, time_col: str, columns: dict[str, str], carried: str,
                   result: str, step: Callable, due: Callable) -> DataFrame:
    """Run ``step`` for each row of a key by time, and ``due`` once all rows up to a time are in.

    ``step(key, carry, row)`` gets the row as ``(microseconds, *columns)`` and returns the new
    carry (a tuple of ``carried``, None at first) and result rows. ``due(key, carry, now)``
    returns the carry, result rows, and when it wants to be called again (or None). ``columns``
    also break ties in time. A carry of None frees the key's state.
    """
    names, out = list(columns), [f.split()[0] for f in result.split(", ")]
    held_type = ", ".join(f"{n}: {t}" for n, t in {"t": "long", **columns}.items())
    width = len(carried.split(", "))

    def run(keys, batches, state):
        *carry, full, held = state.get if state.exists else (*[None] * width, False, [])
        carry = tuple(carry) if full else None
        held = [tuple(r) for r in held]
        for batch in batches:
            held += [tuple(None if pd.isna(v) else v for v in r) for r in zip(*(batch[c].tolist() for c in ("t", *names)))]
        now = state.getCurrentWatermarkMs() * 1000
        held.sort(key=lambda r: tuple((v is not None, v) for v in r))
        ready = next((k for k, r in enumerate(held) if r[0] >= now), len(held))
        found = []
        for row in held[:ready]:
            carry, more = step(keys[0], carry, row)
            found += more
        carry, more, timer = due(keys[0], carry, now) if carry is not None else (None, [], None)
        found += more
        held = held[ready:]
        if carry is None and not held:
            if state.exists:
                state.remove()
        else:
            state.update((*(carry or [None] * width), carry is not None, held))
            timers = [t for t in (timer, held[0][0] if held else None) if t is not None]
            if timers:
                state.setTimeoutTimestamp(max(min(timers) // 1000, now // 1000) + 1)
        yield pd.DataFrame(found, columns=out)

    return (rows.select(key, time_col, F.unix_micros(time_col).alias("t"), *names).groupBy(key)
            .applyInPandasWithState(run, result, f"{carried}, full boolean, held array<struct<{held_type}>>", "append",
                                    GroupStateTimeout.EventTimeTimeout))
