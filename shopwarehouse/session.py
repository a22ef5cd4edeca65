"""Session settings and the shared work folder.

Jobs that write (stores, merges, streams) put their output under the folder the
cluster names in ``spark.checkpoint.dir``.  It must be shared storage (HDFS, S3,
ABFS, ...), because executors write there and lost executors are replaced by
new ones that must see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (one product holds a large
# share of all order lines) and turns a join into a broadcast only when the
# measured size of one side is under the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.ansi.enabled": "true",
    # Streaming state (the first row of each line for live revenue, movement
    # ids) lives in RocksDB on local disk, not on the JVM heap, and is checkpointed
    # as changelogs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shopwarehouse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        return None


def _is_local(spark: SparkSession) -> bool:
    sc = _context(spark)
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    return master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, scratch copies and stream checkpoints.

    Taken from the session's checkpoint folder (``spark.checkpoint.dir``).  Only
    a local-mode session without one gets a fresh folder of its own; on a
    cluster an unset checkpoint folder is an error.
    """
    sc = _context(spark)
    folder = sc.getCheckpointDir() if sc is not None else None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder and sc is not None:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir() or folder
    if not folder:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        folder = tempfile.mkdtemp(prefix="shopwarehouse-")
        if sc is not None:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder name that no earlier run used, under the work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
