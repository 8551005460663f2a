"""Session settings and the shared folder that jobs write state and results to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  AQE re-plans joins and coalesces
# shuffle partitions at run time and splits skewed join partitions; shuffle
# partitions start high and are coalesced towards the advisory size, so one
# setting serves small and very large logs; the RocksDB provider keeps
# streaming state (one entry per commit key, forever) off the JVM heap and
# spills it to local disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "commitscope", conf=None) -> SparkSession:
    """A session with the recommended settings (used by the command line)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set to shared storage.  Only a local session may
    leave it unset; a fresh local folder is then chosen and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        # The setting cannot change on a running session; register the
        # folder with the context, where later calls find it.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="commitscope-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/commitscope/{name}-{uuid.uuid4().hex[:12]}"
