"""A pluggable parallel stream source over a partitioned, append-only log.

The log is a folder with one sub-folder per reader partition (``partition=<n>``), each
holding Parquet segments whose names sort in append order. A segment is a file, or a
folder of files as Spark writes it. The reader's offset is, per
partition, the number of segments already served, so a restarted query resumes each
partition exactly where it stopped. Every micro-batch reads each partition's new
segments in its own task with Arrow, as a message-queue connector reads its partitions.

Register once per session with :func:`register`, then
``spark.readStream.format("partitioned_log").schema(s).option("path", p).load()``.
"""

from __future__ import annotations

import json
import os
import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _partitions(path: str) -> list[str]:
    return sorted(p for p in os.listdir(path) if p.startswith("partition="))


def _segments(path: str, part: str) -> list[str]:
    return sorted(f for f in os.listdir(os.path.join(path, part)) if f.endswith(".parquet"))


class SegmentRange(InputPartition):
    def __init__(self, folder: str, segments: list[str]):
        self.folder = folder
        self.segments = segments


class PartitionedLogReader(DataSourceStreamReader):
    def __init__(self, path: str, schema):
        self.path = path
        self.schema = schema

    def initialOffset(self) -> dict:
        return {p: 0 for p in _partitions(self.path)}

    def latestOffset(self) -> dict:
        return {p: len(_segments(self.path, p)) for p in _partitions(self.path)}

    def partitions(self, start: dict, end: dict):
        out = []
        for p, stop in end.items():
            begin = start.get(p, 0)
            segs = _segments(self.path, p)[begin:stop]
            if segs:
                out.append(SegmentRange(os.path.join(self.path, p), segs))
        return out

    def read(self, partition: SegmentRange):
        import pyarrow.dataset as ds
        from pyspark.sql.pandas.types import to_arrow_schema

        declared = to_arrow_schema(self.schema)
        for seg in partition.segments:
            # Timestamps may be stored in other units than Spark takes.
            for batch in ds.dataset(os.path.join(partition.folder, seg)).to_batches(columns=declared.names):
                yield batch.cast(declared)

    def commit(self, end: dict) -> None:
        return None


class PartitionedLogSource(DataSource):
    """Streaming source ``partitioned_log``; option ``path``; the schema must be declared."""

    @classmethod
    def name(cls) -> str:
        return "partitioned_log"

    def schema(self):
        raise ValueError("declare the schema of a partitioned_log source with .schema(...)")

    def streamReader(self, schema):
        return PartitionedLogReader(self.options["path"], schema)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PartitionedLogSource)


def describe_offsets(offsets: dict) -> str:
    return json.dumps(offsets, sort_keys=True)
