"""Splitting labelled documents into folds and drawing the bounded sample a model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, parts: int, fold: int) -> Column:
    """Whether a row's key falls in one of ``parts`` folds; a null key falls in none."""
    part = F.crc32(F.col(key).cast("string").cast("binary")) % parts
    return F.coalesce(part == fold, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``most`` labelled documents, the same on each run.

    The sample is drawn by a hash of the id. Ids with several labels count by the majority;
    labels other than 0 and 1 and null ids are left out. As ``most`` bounds the chosen ids,
    they are broadcast, and the documents are read once and not shuffled.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.round(F.avg(label)).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label")))
