"""Stored feeds read as streams in the order in which they lie."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import STATE_STORE
from eventide.sources.tables import SCHEMAS
from eventide.streaming.files import run_available, stream_table

#: Feeds deliver rows up to three hours late; a watermark this far behind loses none.
DISORDER = "4 hours"
CLOSING_TIME = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
#: Parts of a stream's state at least, and for each core; fewer if the session shuffles into fewer.
STATE_PARTS, PARTS_PER_CORE = 24, 2
#: Counting the rows of a stream's state costs one more read for each write, so feeds run without it.
COUNT_STATE = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
FILLER = {T.BooleanType(): True, T.StringType(): "", T.TimestampType(): CLOSING_TIME}


class Feed:
    """A feed table as a stream with a watermark, and a way to say that it has ended.

    A stream that ends leaves its last windows open. :meth:`close` adds one more row from a
    side folder; it is told from data by a column of its own, moves the watermark past all
    real times, and is dropped before any job sees it.

    Without ``time_col`` there is no watermark, for jobs that keep their state for good: each
    step of a watermark costs such a job one more batch that changes nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str, table: str, root: str, time_col: str | None,
                 delay: str = DISORDER, max_files: int | None = None):
        self.spark, self.data_dir, self.table, self.time_col = spark, data_dir, table, time_col
        self.delay, self.max_files = delay, max_files
        self.schema = T.StructType([*SCHEMAS[table], T.StructField("closing", T.BooleanType())])
        self.side = f"{root}/closing-{table}"
        spark.createDataFrame([], self.schema).write.parquet(self.side)

    def stream(self) -> DataFrame:
        rows = stream_table(self.spark, self.data_dir, self.table, self.max_files).withColumn("closing", F.lit(False))
        marked = rows.unionByName(self.spark.readStream.schema(self.schema).parquet(self.side))
        if self.time_col is None:
            return marked.where("NOT closing").drop("closing")
        # The condition reads the time column, so that it stays behind the watermark.
        return (marked.withWatermark(self.time_col, self.delay)
                .where(F.when(F.col("closing"), F.col(self.time_col)).isNull()).drop("closing"))

    def close(self) -> None:
        # Filters of a job may run before the watermark, so the row has a value in every column.
        row = [FILLER.get(f.dataType, 0.0 if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else 0)
               for f in self.schema]
        self.spark.createDataFrame([row], self.schema).write.mode("append").parquet(self.side)


def state_parts(spark: SparkSession) -> int:
    """Into how many parts a stream's state is cut.

    Each part is opened and saved in every batch, which takes some half a second however few rows it
    has, and streams don't merge small parts as other jobs do.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")),
               max(STATE_PARTS, PARTS_PER_CORE * spark.sparkContext.defaultParallelism))


def run_feeds(feeds: list[Feed], build, sink_writer, checkpoint: str, name: str) -> None:
    """Run a query over all that the feeds hold, stop it, and resume it to close what is open.

    ``build`` maps the feeds' streams to the result; ``sink_writer`` configures the writer.
    """
    spark = feeds[0].spark
    for setting, value in STATE_STORE.items():
        spark.conf.set(setting, value)
    shuffled, counted = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get(COUNT_STATE, "true")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_parts(spark)))
    spark.conf.set(COUNT_STATE, "false")
    try:
        for last in (False, True):
            if last:
                for feed in feeds:
                    feed.close()
            result = build(*(feed.stream() for feed in feeds))
            run_available(sink_writer(result.writeStream).option("checkpointLocation", checkpoint), name)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
        spark.conf.set(COUNT_STATE, counted)
