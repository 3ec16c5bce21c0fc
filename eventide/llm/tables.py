"""Intermediate tables in the shared folder, and names for their columns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from eventide.session import checkpoint_root


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once as a Parquet table below ``spark.checkpoint.dir`` and read it from there.

    This cuts the lineage like a checkpoint, but computes the rows once and keeps them
    compressed.
    """
    path = f"{checkpoint_root(rows.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def unused(name: str, documents: DataFrame) -> str:
    """A column name that ``documents`` does not have, whatever the case of its letters."""
    taken = {c.lower() for c in documents.columns}
    while name.lower() in taken:
        name += "_"
    return name
