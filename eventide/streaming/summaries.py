"""Hourly summaries of a measure, kept as small sketches that merge into percentiles of longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.sinks import batch_writer

#: Size of a sketch. Ranks are then off by about 0.3 percent, however many sketches are merged.
SKETCH_SIZE = 1000


def summary_writer(folder: str, time: str, measure: str):
    """Sets a writer up to add a batch's rows to a table of hourly summaries, ``hour, n, sketch``.

    Late rows become further summaries of their hour, so nothing written before is read again.
    """
    write = batch_writer(folder)

    def summarise(batch: DataFrame, batch_id: int) -> None:
        hours = batch.where(F.col(measure).isNotNull()).groupBy(F.date_trunc("hour", time).alias("hour"))
        write(hours.agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(measure, SKETCH_SIZE).alias("sketch")), batch_id)

    return lambda writer: writer.foreachBatch(summarise)


def percentiles_by_period(summaries: DataFrame, levels: list[str], ranks: dict[str, float]) -> DataFrame:
    """``level, window_start, n`` and one column per rank, merged from hourly summaries alone."""
    periods = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), F.date_trunc(level, "hour").alias("window_start"))
                                  for level in levels]))
    merged = (summaries.select(periods.alias("p"), "n", "sketch").groupBy("p.level", "p.window_start")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    return merged.select("level", "window_start", "n",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in ranks.items()])
