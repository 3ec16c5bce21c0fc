"""Ingest of made-up feeds: quarantine, redelivered copies, and a run resumed on new files."""

from eventide.plans import ingest
from tables import fare, write_tables


def test_resumed_ingest_adds_each_row_once(spark, tmp_path):
    feed, out = f"{tmp_path}/feed", f"{tmp_path}/out"
    first, late = fare(1, 1, 0, 5.0, ingest_s=90_000, payment=" card"), fare(2, 1, 0, 1.0, ingest_s=10)
    write_tables(spark, feed, taxi_fares=[first, first, fare(3, 1, 0, None)])
    folder = ingest.ingest_fares(spark, feed, out)
    more = spark.createDataFrame([late, first, fare(4, 1, 0, 2.0, payment="SHELL")], ingest.SCHEMAS["taxi_fares"])
    more.coalesce(1).write.mode("append").parquet(f"{feed}/taxi_fares.parquet")
    assert ingest.ingest_fares(spark, feed, out) == folder
    clean = ingest.ingested(spark, folder, "taxi_fares").collect()
    assert sorted((r["ride_id"], r["payment_type"]) for r in clean) == [(1, "CARD"), (2, "CARD")]
    bad = ingest.ingested(spark, folder, "taxi_fares", accepted=False).collect()
    assert sorted((r["ride_id"], r["reason"]) for r in bad) == [(3, "missing tip"), (4, "bad payment_type")]
