"""Replay a stored table as a stream of rows numbered in time order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from eventide.operators.scan import sequence_number, time_chunk


def write_replay(df: DataFrame, folder: str, time_col: str, order: list[Column], slices: int) -> str:
    """Write ``df`` with its position ``seq`` as files that each hold a range of it, in order.

    Returns the folder. Results never depend on how a stream cuts the files into batches,
    because every row carries its position.
    """
    data = f"{folder}/data"
    (sequence_number(df, order, time_chunk(time_col, 60)).repartitionByRange(slices, "seq")
     .sortWithinPartitions("seq").write.parquet(data))
    return data
