"""Session settings the jobs rely on, and a shared scratch location."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# State of streams lies on disk, not in the JVM heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
# Settings every job assumes: UTC wall clock and adaptive execution, which coalesces small
# shuffle partitions, splits skewed join partitions and turns a sort-merge join into a
# broadcast join only once the runtime size of the small side is known.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **STATE_STORE,
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "eventide",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above; the web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for k, v in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_session_conf(spark)
    return spark


def ensure_session_conf(spark: SparkSession) -> None:
    """Pin the UTC session zone; event-time buckets are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to durable shared storage, else an error is raised. Local
    runs and tests get a fresh folder, registered for the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="eventide-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the checkpoint root for one run of one job.

    Spark creates it with the first table written there.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ship(code) -> None:
    """Let a caller's function or object reach the workers although they have no copy of its module."""
    module = sys.modules.get(getattr(code, "__module__", ""))
    if module is not None and module.__name__ != "__main__":
        cloudpickle.register_pickle_by_value(module)
