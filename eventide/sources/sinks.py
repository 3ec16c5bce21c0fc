"""Sinks: printing, one folder per routed output, and batch-idempotent delivery."""

from __future__ import annotations

import os
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Helpers defined here run on Spark's Python workers; they travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _printer(prefix: str):
    def print_partition(rows):
        for r in rows:
            line = ",".join("null" if v is None else str(v) for v in r)
            print(f"{prefix}> {line}" if prefix else line)
    return print_partition


def print_rows(df: DataFrame, prefix: str = "") -> DataFrame:
    """Print every row (``prefix> a,b,c``) from the tasks holding it; returns ``df`` unchanged."""
    df.foreachPartition(_printer(prefix))
    return df


def batch_writer(folder: str, prefix: str | None = None):
    """A ``foreachBatch`` function writing batch ``n`` to ``folder/batch=n``.

    A retried batch overwrites its own folder, so each row is delivered once. With
    ``prefix`` the batch is printed as well.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if prefix is not None:
            print_rows(batch, prefix)
        batch.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))
    return write


def write_split(df: DataFrame, tag: str, folder: str) -> None:
    """Deliver each routed output (distinct ``tag`` values) to its own folder."""
    df.write.mode("overwrite").partitionBy(tag).parquet(folder)
