"""Keyed processes that a caller writes: named state, any number of timers, rows in event order.

A process says which values it keeps for a key and what happens on a row and when a timer is due.
Rows wait until the watermark has passed them and are then taken by time, with due timers between
them, so a process sees the same sequence however the feed was cut into batches. State and timers
lie in the query's checkpoint and come back when it is resumed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from eventide.operators.groups import BATCH_ROWS, arrow, tuples
from eventide.session import ship

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Waiting rows in one entry of a key's state.
STORED_ROWS = 100_000


class KeyedProcess:
    """What a caller supplies. Times are microseconds since 1970.

    ``states`` names the values kept for a key and their fields. Both methods get the key's values
    (tuples by name) and timers (times by name) as dictionaries and change them at will: an entry set
    again is replaced, one deleted is gone. A key without values, timers and waiting rows takes no room.
    """

    states: dict[str, str] = {}

    def on_row(self, key, row: tuple, values: dict[str, tuple], timers: dict[str, int]) -> Iterable[tuple]:
        """Take a row, ``(time, *columns)``, and return rows of the result."""
        raise NotImplementedError

    def on_timer(self, key, name: str, at: int, values: dict[str, tuple], timers: dict[str, int]) -> Iterable[tuple]:
        """Take a timer that is due; it is no longer in ``timers``. Rows of its very time came before."""
        raise NotImplementedError


class InEventOrder(StatefulProcessor):
    """Runs a :class:`KeyedProcess` behind the watermark."""

    def __init__(self, process: KeyedProcess, columns: dict[str, str], result: list[str]):
        self.process, self.result = process, result
        self.schema = arrow(StructType.fromDDL(", ".join(f"{n} {t}" for n, t in {"t": "long", **columns}.items())))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "rows binary")
        self.timers = handle.getMapState("timers", "name string", "at long")
        self.values = {name: handle.getValueState(name, fields) for name, fields in self.process.states.items()}

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = [pa.RecordBatch.from_arrays([pa.array(frame[f.name], f.type, from_pandas=True) for f in self.schema],
                                          schema=self.schema) for frame in rows]
        yield from self.advance(key[0], new, timerValues.getCurrentWatermarkInMs() * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.advance(key[0], [], timerValues.getCurrentWatermarkInMs() * 1000)

    def advance(self, key, new: list[pa.RecordBatch], now: int) -> Iterator[pd.DataFrame]:
        """Take all rows and timers before ``now`` in order, and keep the rest.

        Rows stay in columns but for a few thousand at a time, as one key may have many millions.
        """
        waited = [pa.ipc.read_record_batch(pa.py_buffer(state[0]), self.schema) for state in self.waiting.get()]
        rows = pa.Table.from_batches([*waited, *new], self.schema)
        order = [(name, "ascending") for name in rows.column_names]
        rows = rows.take(pc.sort_indices(rows, sort_keys=order, null_placement="at_start"))
        ready = pc.sum(pc.less(rows["t"], now)).as_py() or 0
        values = {name: tuple(held) for name, state in self.values.items() if (held := state.get()) is not None}
        timers = {name[0]: at[0] for name, at in self.timers.iterator()}
        values_before, timers_before = dict(values), dict(timers)
        found: list[tuple] = []

        def ring(until: int) -> None:
            while timers and (due := min(timers.items(), key=lambda t: (t[1], t[0])))[1] < until:
                del timers[due[0]]
                found.extend(self.process.on_timer(key, *due, values, timers))

        for batch in rows[:ready].to_batches(max_chunksize=BATCH_ROWS):
            for row in tuples(batch, batch.schema.names):
                ring(row[0])
                found.extend(self.process.on_row(key, row, values, timers))
            if len(found) >= BATCH_ROWS:
                yield pd.DataFrame(found, columns=self.result)
                found.clear()
        ring(now)

        for name, state in self.values.items():
            if name not in values and name in values_before:
                state.clear()
            elif values.get(name) != values_before.get(name):
                state.update(values[name])
        for name in timers_before.keys() - timers.keys():
            self.timers.removeKey((name,))
        for name, at in timers.items():
            if timers_before.get(name) != at:
                self.timers.updateValue((name,), (at,))
        rest = rows[ready:]
        if rest.num_rows:
            self.waiting.put([(batch.serialize().to_pybytes(),) for batch in rest.combine_chunks().to_batches(max_chunksize=STORED_ROWS)])
        elif waited:
            self.waiting.clear()
        self.wake([*timers.values(), *rest["t"][:1].to_pylist()], now)
        if found:
            yield pd.DataFrame(found, columns=self.result)

    def wake(self, times: list[int], now: int) -> None:
        """Be called when the watermark passes the first of ``times``."""
        wanted = {max(min(times), now) // 1000 + 1} if times else set()
        present = set(self.handle.listTimers())
        for at in present - wanted:
            self.handle.deleteTimer(at)
        for at in wanted - present:
            self.handle.registerTimer(at)

    def close(self) -> None:
        pass


def run_process(rows: DataFrame, key: str, time_col: str, columns: dict[str, str], process: KeyedProcess,
                result: str) -> DataFrame:
    """Run a process for each key of a stream that has a watermark on ``time_col``.

    ``columns`` (name and type) are handed on with each row and break ties in time. ``result`` lists
    the fields of the rows that the process returns.
    """
    ship(process)
    names = [field.split()[0] for field in result.split(", ")]
    return (rows.select(key, time_col, F.unix_micros(time_col).alias("t"), *columns).groupBy(key)
            .transformWithStateInPandas(InEventOrder(process, columns, names), result, "append", "eventTime"))
