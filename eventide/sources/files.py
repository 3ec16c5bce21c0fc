"""File sources: landed text files, delimited fare files, watched folders and line feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.streaming.files import run_available


def _lines_of(content: Column) -> Column:
    """Lines of a file's text: split on newlines, the final newline ending the last line."""
    parts = F.split(content, "\n", -1)
    ends_nl = content.endswith("\n")
    return (F.when(content == "", F.array().cast("array<string>"))
            .when(ends_nl, F.slice(parts, 1, F.size(parts) - 1))
            .otherwise(parts))


def _relative(path: Column, folder: str) -> Column:
    root = folder.rstrip("/") + "/"
    return F.substring_index(path, root, -1)


def _explode_files(files: DataFrame, folder: str) -> DataFrame:
    with_path = files.select(F.col("_metadata.file_path").alias("_path"), F.col("value").alias("_content"))
    return with_path.select(
        _relative(F.col("_path"), folder).alias("file_name"),
        F.posexplode(_lines_of(F.col("_content"))).alias("_pos", "value")
    ).select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "value")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``, read once: ``(file_name, line_no, value)``.

    Each file is read whole so that line numbers are exact; landed files are small. Folder
    names such as ``day=...`` are kept in the path, not turned into columns.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return _explode_files(files, folder)


def read_delimited(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.csv",
                   header: bool = True) -> DataFrame:
    """Comma-separated files matching ``glob`` read once with an explicit schema.

    Empty fields read as null; spaces inside fields are kept.
    """
    return (spark.read.schema(schema).option("header", header).option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True).option("mode", "PERMISSIVE").csv(folder))


def watch_text_files(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                     max_files: int | None = None, interval: str | None = None) -> StreamingQuery:
    """Take in each new text file below ``folder`` once, as ``(file_name, line_no, value)``.

    The file source records taken files in the checkpoint, so rescans and restarts never
    take a file twice; the Parquet sink commits each batch exactly once. With ``interval``
    the query keeps rescanning and is returned running; without it, it processes what has
    landed and stops.
    """
    r = spark.readStream.option("recursiveFileLookup", "true")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    lines = _explode_files(r.text(folder, wholetext=True), folder)
    w = (lines.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .queryName("watch_files"))
    if interval:
        return w.trigger(processingTime=interval).start()
    return run_available(w)


def read_line_feed(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                   separator: str = "\n", max_files: int | None = None) -> StreamingQuery:
    """An unbounded feed of separator-ended records landing as chunks in ``folder``."""
    r = spark.readStream.option("lineSep", separator)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    w = (r.text(folder).writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).queryName("line_feed"))
    return run_available(w)
