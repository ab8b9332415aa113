"""Where jobs keep what they write: a run folder inside the cluster's shared folder."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Jobs read and write UTC instants; pin the session time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When no folder is configured and Spark runs in local mode, a folder is created and set
    as the checkpoint folder. On a cluster an unset folder is an error: a machine-local
    folder would not be seen by the executors and would not survive losing one.
    """
    existing = None
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None:
        existing = sc.getCheckpointDir()
    if not existing:
        existing = spark.conf.get("spark.checkpoint.dir", None)
        if existing and sc is not None:
            sc.setCheckpointDir(existing)
    if existing:
        return existing.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if sc is None or not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="eventloom-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/eventloom-runs/{name}-{uuid.uuid4().hex[:12]}"


def cluster_settings(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Session settings the jobs are designed for on a large cluster.

    Adaptive execution coalesces small shuffle partitions, splits skewed join partitions
    and lets the merge's date list prune partitions at run time; ``shuffle_partitions``
    is an upper bound that adaptive execution reduces. Pass the result to
    ``SparkSession.builder.config(map=...)``, together with ``spark.checkpoint.dir``.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
