"""Spark session settings and the shared work folder.

The settings here are the ones every job in the package relies on: adaptive
query execution (runtime re-planning, partition coalescing and skew-join
splitting), a UTC session clock so that ``timestamp_ntz`` arithmetic never
depends on the host zone, and Arrow for the few pandas steps.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Target post-shuffle partition size; AQE merges smaller ones and splits skew.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Streams remember every event id; this store keeps them on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings.

    On a cluster leave ``master`` unset so that spark-submit decides.  Size
    ``shuffle_partitions`` generously for the largest shuffle (for example,
    shuffle bytes / 128 MB): AQE coalesces partitions that come out small and
    splits skewed join partitions, so over-provisioning costs little while
    too few partitions spill.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  Jobs write lineage cuts and intermediate tables below it, so it
    must be storage every executor can reach.  A local session, whose executor is this
    process, gets a temporary folder if none is named.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root and sc.master.startswith("local") and "cluster" not in sc.master:
        root = tempfile.mkdtemp(prefix="tessera-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tessera-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table below the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint (a lost executor
    re-reads the table instead of recomputing earlier rounds) but computes
    ``df`` only once, where an eager ``checkpoint()`` computes it twice.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
