"""Streaming reads of stored tables and helpers to run a query to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A feed table, one file or a folder of part files, read as a stream with the declared schema."""
    # Streams take a single file only by a pattern; this one matches the table's name alone.
    return stream_folder(spark, table_path(data_dir, f"[{name[0]}]{name[1:]}"), name, max_files)


def stream_folder(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A folder of Parquet files with a feed table's schema, read as a stream."""
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def run_available(writer: DataStreamWriter, name: str | None = None) -> StreamingQuery:
    """Start ``writer`` on everything available now and wait until it is processed."""
    if name:
        writer = writer.queryName(name)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def sink_paths(root: str, name: str) -> tuple[str, str]:
    """Output and checkpoint folders of one sink below ``root``."""
    return f"{root}/{name}", f"{root}/_checkpoints/{name}"
