"""Functions that a caller supplies, run over whole windows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventide.functions.time import with_window
from eventide.operators.groups import arrow, changes, packed, tuples, whole_groups
from eventide.session import ship


def apply_to_windows(rows: DataFrame, key: str, time_col: str, size: str,
                     function: Callable[[object, dt.datetime, dt.datetime, list[tuple]], Iterable[tuple]],
                     schema: str) -> DataFrame:
    """Call ``function(key, window start, window end, rows)`` for each key and tumbling window.

    It gets every row of the window at once, as tuples in the order of the columns of ``rows``, and
    returns any number of rows of ``schema``. A window must fit in one task; for sums and the like
    use grouped aggregates, which need not.
    """
    ship(function)
    names, group = rows.columns, [key, "window_start", "window_end"]
    result = arrow(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for table in whole_groups(batches, group):
                starts = np.concatenate([[0], changes([table[c].combine_chunks() for c in group])])
                bounds = tuples(table.select(group).take(pa.array(starts)), group)
                held = tuples(table, names)
                for (k, start, end), a, b in zip(bounds, starts.tolist(), [*starts[1:].tolist(), len(held)]):
                    yield from function(k, start, end, held[a:b])

        return packed(found(), result)

    windows = with_window(rows, time_col, size)
    return windows.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, schema)
