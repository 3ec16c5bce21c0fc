"""Enrichment from an external lookup service with bounded concurrency and timeouts.

Each task runs an asyncio loop over its Arrow batches: at most ``max_in_flight`` lookups
are outstanding, and a lookup unanswered after ``timeout_ms`` counts as timed out. A
client is made once per task by ``client_factory`` (for example opening a connection).
Lookups must be safe to repeat, because a retried task looks its rows up again.
"""

from __future__ import annotations

import asyncio
import sys
from collections.abc import Awaitable, Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_FOUND = None


def async_lookup(df: DataFrame, key: str, client_factory: Callable[[], Callable[[object], Awaitable[dict | None]]],
                 fields: T.StructType, max_in_flight: int = 100, timeout_ms: int = 1000) -> DataFrame:
    """``df`` plus ``fields`` from the service and ``lookup_ok``.

    ``lookup_ok`` is true when the service answered (found or not); on not-found or a
    timeout the looked-up fields are null, and a timeout sets ``lookup_ok`` false.
    Output order within a task is the input order.
    """
    out_schema = T.StructType(df.schema.fields + fields.fields + [T.StructField("lookup_ok", T.BooleanType())])
    names = fields.fieldNames()

    def run(batches):
        lookup = client_factory()
        loop = asyncio.new_event_loop()
        try:
            for pdf in batches:
                keys = pdf[key].tolist()

                async def one(k, gate):
                    async with gate:
                        try:
                            return True, await asyncio.wait_for(lookup(k), timeout_ms / 1000)
                        except asyncio.TimeoutError:
                            return False, NOT_FOUND

                async def all_keys():
                    gate = asyncio.Semaphore(max_in_flight)
                    return await asyncio.gather(*(one(k, gate) for k in keys))

                answers = loop.run_until_complete(all_keys())
                res = pdf.copy()
                for n in names:
                    res[n] = [(a or {}).get(n) if ok else None for ok, a in answers]
                res["lookup_ok"] = [ok for ok, _ in answers]
                yield res
        finally:
            loop.close()

    return df.mapInPandas(run, out_schema)


def table_client(rows: dict) -> Callable[[], Callable[[object], Awaitable[dict | None]]]:
    """A client factory answering from an in-memory snapshot ``{key: {field: value}}``."""
    def factory():
        async def lookup(k):
            await asyncio.sleep(0)
            return rows.get(k)
        return lookup
    return factory


def frame_to_rows(pdf: pd.DataFrame, key: str) -> dict:
    return {r[key]: r for r in pdf.to_dict("records")}
