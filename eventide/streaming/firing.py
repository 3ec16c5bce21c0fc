"""Windows on a stream that fire more than once, by rules of the caller.

A window fires when the watermark reaches its end, again for every late row within the allowed
lateness, and early where the caller says so. A firing may purge what was gathered. State has two
levels: what a window gathered, with its firings so far, and what the key keeps across windows. A
window's state ends with its lateness.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.session import ship

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRE, PURGE, FIRE_AND_PURGE = "fire", "purge", "fire and purge"


@dataclass(frozen=True)
class Firing:
    """One firing: its number in the window, from 1; ``early``, ``on time`` or ``late``; and what the one before had gathered."""

    number: int
    kind: str
    before: tuple | None


class FiringWindows:
    """What a caller supplies. Times are microseconds since 1970.

    ``gathered`` lists the fields that a window gathers, ``across`` those that a key keeps from
    window to window (none by default).
    """

    gathered: str
    across = "unused long"

    def windows(self, at: int) -> Iterable[tuple[int, int]]:
        """Start and end of all windows that hold a time; they may overlap and differ in length."""
        raise NotImplementedError

    def add(self, gathered: tuple | None, row: tuple) -> tuple:
        """What a window has gathered with one more row, ``(time, *columns)``; None before the first."""
        raise NotImplementedError

    def early(self, gathered: tuple, row: tuple) -> str | None:
        """Whether to fire, purge or do both after a row that came before the window's end."""
        return None

    def result(self, key, start: int, end: int, gathered: tuple, firing: Firing,
               across: tuple | None) -> tuple[Iterable[tuple], tuple | None]:
        """The rows that a firing gives, and what the key keeps after it."""
        raise NotImplementedError


@dataclass
class Held:
    """The state of one window."""

    gathered: tuple | None = None
    before: tuple | None = None
    firings: int = 0
    closed: bool = False


class Runner(StatefulProcessor):
    def __init__(self, rules: FiringWindows, columns: list[str], order: list[str], lateness: int, result: list[str]):
        self.rules, self.columns, self.lateness, self.names = rules, columns, lateness, result
        self.order = [columns.index(c) + 1 for c in order]
        self.width = len(rules.gathered.split(", "))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        again = ", ".join(f"before_{field}" for field in self.rules.gathered.split(", "))
        self.state = handle.getMapState(
            "windows", "start long, end long",
            f"firings long, closed boolean, filled boolean, {self.rules.gathered}, fired boolean, {again}")
        self.across = handle.getValueState("across", self.rules.across)

    def load(self) -> None:
        self.open, n = {}, self.width
        for window, (firings, closed, filled, *rest) in self.state.iterator():
            self.open[tuple(window)] = Held(tuple(rest[:n]) if filled else None, tuple(rest[n + 1:]) if rest[n] else None,
                                            firings, closed)
        held = self.across.get()
        self.kept = None if held is None else tuple(held)
        self.stored, self.touched, self.found = set(self.open), set(), []

    def store(self) -> None:
        none = (None,) * self.width
        for window in self.touched:
            if window in self.open:
                h = self.open[window]
                self.state.updateValue(window, (h.firings, h.closed, h.gathered is not None, *(h.gathered or none),
                                                h.before is not None, *(h.before or none)))
            elif window in self.stored:
                self.state.removeKey(window)
        if self.kept is not None:
            self.across.update(self.kept)

    def fire(self, key, window: tuple[int, int], held: Held, kind: str) -> None:
        held.firings += 1
        rows, self.kept = self.rules.result(key, *window, held.gathered, Firing(held.firings, kind, held.before), self.kept)
        self.found.extend(rows)
        held.before = held.gathered

    def settle(self, key, now: int) -> None:
        """Close the windows that the watermark has reached, and drop those whose lateness is over."""
        for window, held in sorted(self.open.items(), key=lambda item: item[0][::-1]):
            if not held.closed and now >= window[1] - self.lateness:
                held.closed = True
                self.touched.add(window)
                if held.gathered is not None:
                    self.fire(key, window, held, "on time")
            if now >= window[1]:
                del self.open[window]
                self.touched.add(window)

    def take(self, key, row: tuple, now: int) -> None:
        for window in self.rules.windows(row[0]):
            if now >= window[1]:
                continue
            held = self.open.get(window)
            if held is None:
                held = self.open[window] = Held(closed=now >= window[1] - self.lateness)
                for at in (window[1] - self.lateness, window[1]):
                    if at > now:
                        self.handle.registerTimer(-(-at // 1000))
            self.touched.add(window)
            held.gathered = self.rules.add(held.gathered, row)
            if held.closed:
                self.fire(key, window, held, "late")
            elif action := self.rules.early(held.gathered, row):
                if action != PURGE:
                    self.fire(key, window, held, "early")
                if action != FIRE:
                    held.gathered = None

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        new = [tuple(None if pd.isna(v) else v for v in row) for frame in rows
               for row in zip(*(frame[c].tolist() for c in ("t", *self.columns)))]
        self.load()
        self.settle(key[0], now)
        for row in sorted(new, key=lambda r: [(r[k] is not None, r[k]) for k in self.order]):
            self.take(key[0], row, now)
        self.store()
        if self.found:
            yield pd.DataFrame(self.found, columns=self.names)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.load()
        self.settle(key[0], timerValues.getCurrentWatermarkInMs() * 1000)
        self.store()
        if self.found:
            yield pd.DataFrame(self.found, columns=self.names)

    def close(self) -> None:
        pass


def fire_windows(rows: DataFrame, key: str, time_col: str, columns: list[str], rules: FiringWindows, result: str,
                 order: list[str], lateness_seconds: int = 0) -> DataFrame:
    """Run ``rules`` over the windows of each key of a stream.

    Spark drops rows behind its watermark. So the stream's watermark on ``time_col`` must lag by the
    feed's disorder and ``lateness_seconds`` together; a window counts as ended that much before the
    watermark reaches its end. Rows of a batch are taken by ``order``, some of ``columns``.
    """
    ship(rules)
    names = [field.split()[0] for field in result.split(", ")]
    return (rows.select(key, time_col, F.unix_micros(time_col).alias("t"), *columns).groupBy(key)
            .transformWithStateInPandas(Runner(rules, columns, order, lateness_seconds * 1_000_000, names), result, "append",
                                        "eventTime"))
