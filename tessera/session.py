"""Session settings and shared working folders.

Jobs never pick a machine-local folder on their own: anything they write that is
not a named output goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which must be reachable from every executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Settings the jobs are tuned for. Adaptive execution re-plans joins from
# runtime sizes (broadcasting only sides measured under the threshold),
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Many small landing files are looked up in a few tasks, not in one for each file.
    LISTING_TASKS: "32",
    # Streaming state (running totals, ids seen) grows with the data: keep it in
    # RocksDB on local disk with changelog checkpoints rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_session(app_name: str = "tessera", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs, with the recommended settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Within the block the session has ``settings``; afterwards it has its own again."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The cluster's own setting always wins. Only a local session without one gets
    a fresh temporary folder, since a local folder is shared by all its tasks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoints-"))
    return sc.getCheckpointDir()


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint folder, unique to this call."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/tessera/{purpose}-{uuid.uuid4().hex[:12]}"


def stored_models_dir(spark: SparkSession, name: str) -> str:
    """The folder of the tables that jobs store under ``name``. It lies in the session's
    warehouse, as the catalog's own tables do, so later sessions find it again."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/tessera/{name}"
