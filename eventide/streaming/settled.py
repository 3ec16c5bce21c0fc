"""Rows of a stream handed on in batches once the watermark has passed them.

Until then each row lies in the state store under a key of its own, so a driver, account or word
with a large share of a feed is spread over all tasks and never read into one process. A batch of
settled rows is complete up to its watermark: jobs on whole tables can take it, if they are told
what earlier batches left behind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"


def settled(rows: DataFrame, distinct: bool = False) -> DataFrame:
    """``rows`` (one column of which has a watermark) as the watermark passes them.

    With ``distinct``, copies count once.
    """
    once = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(COPIES))
    if distinct:
        return once.drop(COPIES)
    return once.withColumn(COPIES, F.explode(F.sequence(F.lit(1), F.col(COPIES)))).drop(COPIES)


def carrying_writer(folder: str, step: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]], carried: str):
    """A ``foreachBatch`` function that writes ``step(batch, state)`` to ``folder/batch=n``.

    ``step`` returns the result and the state for the next batch, a table with the fields ``carried``
    that is empty at first. Both are written under the batch's number, so a repeated batch starts
    from the same state and replaces its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        states = f"{folder}-state/batch="
        state = spark.read.schema(carried).parquet(f"{states}{batch_id - 1}") if batch_id else spark.createDataFrame([], carried)
        # Stored, as the batch is read several times and each time would go through the stream's own state again.
        batch.write.mode("overwrite").parquet(f"{folder}-settled/batch={batch_id}")
        rows = spark.read.schema(batch.schema).parquet(f"{folder}-settled/batch={batch_id}")
        result, left = step(rows, state)
        left.write.mode("overwrite").parquet(f"{states}{batch_id}")
        result.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return lambda writer: writer.foreachBatch(write)
