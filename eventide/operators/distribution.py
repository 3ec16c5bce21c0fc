"""Placement operators: they move rows between partitions and never change a row.

Each returns the rows with ``partition_id``, the partition holding the row afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _tagged(df: DataFrame) -> DataFrame:
    return df.withColumn("partition_id", F.spark_partition_id())


def shuffle(df: DataFrame, partitions: int, seed: int = 42) -> DataFrame:
    """Uniform spread by a seeded hash of the whole row, so retries place rows identically."""
    return _tagged(df.repartition(partitions, F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])))


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Round-robin spread; each input partition deals its rows to the outputs in turn."""
    return _tagged(df.repartition(partitions))


def key_by(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Hash partitioning by key: all rows of a key share one partition."""
    return _tagged(df.repartition(partitions, *keys) if partitions else df.repartition(*keys))


def partition_custom(df: DataFrame, partitions: int, target: Column) -> DataFrame:
    """Exactly the partition ``target`` names (an int in ``0..partitions-1``), not a hash of it."""
    return _tagged(df.repartitionById(partitions, target.cast("int")))


def rescale(df: DataFrame, partitions: int) -> DataFrame:
    """Change parallelism keeping locality.

    Down: whole input partitions are merged without a shuffle. Up by a factor f: input
    partition i feeds only outputs ``i*f .. i*f + f - 1``, its rows dealt in turn.
    """
    n = df.rdd.getNumPartitions()
    if partitions <= n:
        return _tagged(df.coalesce(partitions))
    f = partitions // n
    pid = F.spark_partition_id()
    target = pid * F.lit(f) + F.pmod(F.monotonically_increasing_id(), F.lit(f))
    return _tagged(df.withColumn("_target", target.cast("int"))
                   .repartitionById(partitions, F.col("_target")).drop("_target"))


def replicate(df: DataFrame, partitions: int) -> DataFrame:
    """Every row once in each of ``partitions`` partitions (each task holds the whole input)."""
    copies = df.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
    return _tagged(copies.repartitionById(partitions, F.col("_copy"))).drop("_copy")


def gather(df: DataFrame) -> DataFrame:
    """All rows in partition 0, for a small final output."""
    return _tagged(df.repartition(1))
