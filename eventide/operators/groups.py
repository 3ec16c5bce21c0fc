"""Aggregates, running folds and co-groups by functions of a caller.

Rows reach Python sorted by key, in batches that are cut at key borders or read as they come, so a
call costs little and no more is held than a function needs. Built-in aggregates are faster where
they can say the same.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.session import ship

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Groups that a task aggregates before it hands its partial states on.
GROUPS_HELD = 100_000
BATCH_ROWS = 10_000


def changes(columns: list[pa.Array]) -> np.ndarray:
    """Where sorted key columns take new values, the first row aside."""
    def same(column: pa.Array) -> pa.Array:
        left, right = column[:-1], column[1:]
        return pc.or_(pc.fill_null(pc.equal(left, right), False), pc.and_(left.is_null(), right.is_null()))

    return np.flatnonzero(~reduce(pc.and_, map(same, columns)).to_numpy(zero_copy_only=False)) + 1


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted batches cut anew, so that no table ends within a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        joined = [pa.concat_arrays([*(held[-1][k][-1:] for _ in held[:1]), batch[k]]) for k in keys]
        at = changes(joined) - len(held[:1])
        if at.size:
            yield pa.Table.from_batches([*held, batch[:int(at[-1])]])
            held = []
        held.append(batch[int(at[-1]) if at.size else 0:])
    if held:
        yield pa.Table.from_batches(held)


def tuples(batch: pa.RecordBatch | pa.Table, names: list[str]) -> list[tuple]:
    return list(zip(*(batch[n].to_pylist() for n in names))) if names else [()] * batch.num_rows


def packed(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of a schema."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def arrow(schema: StructType) -> pa.Schema:
    return to_arrow_schema(schema)


@dataclass(frozen=True)
class Accumulator:
    """An aggregate of a caller: input, state and result may be of different kinds.

    ``add`` takes the state and a row (a tuple); ``merge`` joins two states in any order; ``result``
    turns the last state into the fields of the result. States travel pickled.
    """

    create: Callable[[], object]
    add: Callable[[object, tuple], object]
    merge: Callable[[object, object], object]
    result: Callable[[object], tuple]


def accumulate(rows: DataFrame, keys: list[str], columns: list[str], by: Accumulator, result: str) -> DataFrame:
    """Aggregate ``columns`` for each key; ``result`` lists the fields that ``by.result`` returns.

    Each task adds its own rows first, so a key that holds a large share of them reaches the shuffle
    as a few states from every task.
    """
    ship(by.add)
    kept = rows.select(*keys, *columns)
    key_schema = kept.select(*keys).schema
    partial = StructType([*key_schema]).add("state", "binary")
    final = StructType([*key_schema, *StructType.fromDDL(result)])
    partial_arrow, final_arrow = arrow(partial), arrow(final)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, object] = {}
        flushed = lambda: packed(((*key, pickle.dumps(state)) for key, state in states.items()), partial_arrow)
        for batch in batches:
            for key, row in zip(tuples(batch, keys), tuples(batch, columns)):
                states[key] = by.add(states[key] if key in states else by.create(), row)
            if len(states) > GROUPS_HELD:
                yield from flushed()
                states = {}
        yield from flushed()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged() -> Iterator[tuple]:
            last, state = None, None
            for batch in batches:
                for key, data in zip(tuples(batch, keys), batch["state"]):
                    other = pickle.loads(data.as_buffer())
                    if key == last:
                        state = by.merge(state, other)
                        continue
                    if last is not None:
                        yield *last, *by.result(state)
                    last, state = key, other
            if last is not None:
                yield *last, *by.result(state)

        return packed(merged(), final_arrow)

    return (kept.mapInArrow(add, partial).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, final))


def running_fold(rows: DataFrame, keys: list[str], order: list[str], chunk: Column, record: list[str],
                 fold: Callable[[tuple, tuple], tuple]) -> DataFrame:
    """For each row, its key's records up to it folded into one of the same fields.

    ``fold`` takes two records (tuples of the columns ``record``) and must be associative, as a running
    fold over a hot key is a parallel prefix scan: each chunk of a key (see
    :mod:`eventide.operators.scan`) is folded alone, the few totals are folded along the key, and
    each chunk starts again from the total before it. ``order`` must give a total order within a key.
    """
    ship(fold)
    sort = [c for c in order if c not in record]
    base = rows.select(*keys, chunk.alias("chunk"), *sort, *record)
    of_key, of_chunk = base.select(*keys).schema, base.select(*keys, "chunk", *record).schema
    folded = StructType([*of_key, *base.select(*record).schema])
    total_arrow, folded_arrow = arrow(of_chunk), arrow(folded)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            last, total = None, None
            for batch in batches:
                for group, row in zip(tuples(batch, [*keys, "chunk"]), tuples(batch, record)):
                    if group == last:
                        total = fold(total, row)
                        continue
                    if last is not None:
                        yield *last, *total
                    last, total = group, row
            if last is not None:
                yield *last, *total

        return packed(found(), total_arrow)

    def before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            last, total = None, None
            for batch in batches:
                for group, row in zip(tuples(batch, [*keys, "chunk"]), tuples(batch, record)):
                    if last == group[:-1]:
                        yield *group, *total
                        total = fold(total, row)
                    else:
                        last, total = group[:-1], row

        return packed(found(), total_arrow)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            last, total = None, None
            for batch in batches:
                for group, real, row in zip(tuples(batch, [*keys, "chunk"]), batch["real"].to_pylist(), tuples(batch, record)):
                    total = fold(total, row) if group == last else row
                    last = group
                    if real:
                        yield *group[:-1], *total

        return packed(found(), folded_arrow)

    place = [*keys, "chunk"]
    first = base.repartition(*place).sortWithinPartitions(*place, *order).mapInArrow(totals, of_chunk)
    leads = first.repartition(*keys).sortWithinPartitions(*place).mapInArrow(before, of_chunk)
    led = base.withColumn("real", F.lit(True)).unionByName(leads.withColumn("real", F.lit(False)), allowMissingColumns=True)
    return led.repartition(*place).sortWithinPartitions(*place, "real", *order).mapInArrow(follow, folded)


def cogroup(left: DataFrame, right: DataFrame, keys: list[str],
            function: Callable[[tuple, list[tuple], list[tuple]], Iterable[tuple]], result: str) -> DataFrame:
    """Call ``function(key, left rows, right rows)`` for every key that either side has.

    Rows are tuples of a side's other columns; one of the lists may be empty. The function returns
    any number of rows of ``result``. The rows of one key must fit in a task.
    """
    ship(function)
    sides = [[c for c in side.columns if c not in keys] for side in (left, right)]
    both = None
    for number, (side, names) in enumerate(zip((left, right), sides)):
        rows = side.select(*keys, F.lit(number).alias("side"), *[F.col(c).alias(f"{number}_{c}") for c in names])
        both = rows if both is None else both.unionByName(rows, allowMissingColumns=True)
    schema = StructType.fromDDL(result)
    as_arrow = arrow(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for table in whole_groups(batches, keys):
                columns = [table[k].combine_chunks() for k in keys]
                starts = np.concatenate([[0], changes(columns)])
                side = table["side"].to_numpy()
                rights = np.concatenate([[0], np.cumsum(side)])
                ends = np.append(starts[1:], side.size)
                middles = ends - (rights[ends] - rights[starts])
                rows = [tuples(table, [f"{n}_{c}" for c in names]) for n, names in enumerate(sides)]
                group = zip(*(c.take(pa.array(starts)).to_pylist() for c in columns))
                for key, a, m, b in zip(group, starts.tolist(), middles.tolist(), ends.tolist()):
                    yield from function(key, rows[0][a:m], rows[1][m:b])

        return packed(found(), as_arrow)

    return both.repartition(*keys).sortWithinPartitions(*keys, "side").mapInArrow(run, schema)
