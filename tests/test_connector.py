"""The partitioned log as a stream source: what was served is not served again."""

from eventide.sources import connector
from eventide.sources.tables import SCHEMAS
from eventide.streaming.files import run_available
from tables import txn


def test_log_goes_on_where_it_stopped(spark, tmp_path):
    connector.register(spark)
    schema, log = SCHEMAS["card_transactions"], f"{tmp_path}/log"

    def land(partition, segment, *ids):
        """A segment of made-up transactions, in several files of a folder."""
        rows = spark.createDataFrame([txn(i, 1, i, None if i % 2 else 1.5) for i in ids], schema)
        rows.repartition(2).write.parquet(f"{log}/partition={partition}/seg-{segment}.parquet")

    def served():
        stream = spark.readStream.format("partitioned_log").schema(schema).option("path", log).load()
        run_available(stream.writeStream.format("parquet").option("path", f"{tmp_path}/out")
                      .option("checkpointLocation", f"{tmp_path}/checkpoint"))
        return sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect()))

    land(0, 0, 1, 2, 3)
    land(1, 0, 4)
    assert [r[0] for r in served()] == [1, 2, 3, 4]
    land(1, 1, 5, 6)
    land(2, 0, 7)
    assert served() == sorted(map(tuple, spark.createDataFrame(
        [txn(i, 1, i, None if i % 2 else 1.5) for i in range(1, 8)], schema).collect()))
