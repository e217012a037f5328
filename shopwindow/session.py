"""Session helpers: a tuned local/cluster session and the shared work folder.

Jobs that materialise intermediate tables, stream checkpoints or snapshot
versions put them under the folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent and Spark runs in local mode (tests, a laptop)
does the library create a private temporary folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every shopwindow session wants, whatever its size.
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shopwindow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``master`` is left to ``spark-submit`` when None. ``shuffle_partitions``
    should be sized so one shuffle partition stays well inside executor memory
    at the target data volume (about 100-200 MB of shuffle data each).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(_DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


MB = 1024 * 1024


def partitions_for(shuffle_bytes: int, partition_bytes: int = 128 * MB) -> int:
    """Shuffle partitions that keep each one near ``partition_bytes`` of shuffle data."""
    return max(1, -(-int(shuffle_bytes) // partition_bytes))


def cluster_conf(largest_shuffle_bytes: int, partition_bytes: int = 128 * MB,
                 scan_split_bytes: int = 256 * MB) -> dict[str, str]:
    """Settings for a large cluster, sized from the largest expected shuffle.

    ``spark.sql.shuffle.partitions`` becomes an upper bound that adaptive
    execution coalesces down to ``partition_bytes`` per task; scans split files
    at ``scan_split_bytes``; streaming state lives in RocksDB with changelog
    checkpointing, so state larger than executor memory spills to local disk
    and checkpoints stay incremental.
    """
    return {
        "spark.sql.shuffle.partitions": str(partitions_for(largest_shuffle_bytes, partition_bytes)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(scan_split_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset and the
    session runs in local mode, a private temporary folder is created and
    registered as the checkpoint directory. On a cluster an unset directory is
    an error: a machine-local folder would not survive a lost executor.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can reach (HDFS, object store) before running shopwindow jobs")
    root = tempfile.mkdtemp(prefix="shopwindow-")
    spark.sparkContext.setCheckpointDir(root)
    return _checkpoint_dir(spark).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the work root for one run of a job."""
    return f"{work_root(spark)}/shopwindow/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def job_description(spark: SparkSession, text: str):
    """Label the Spark jobs started inside the block (shown in event logs and history)."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        yield
        return
    previous = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(text)
    try:
        yield
    finally:
        sc.setJobDescription(previous)
