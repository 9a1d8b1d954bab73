"""Spark session and shared work-folder helpers.

Jobs that write (sinks, streams, warehouse tables) need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session. Only a local session that has no such setting gets
a fresh temporary folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "fleetstream", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing, no web UI. ``shuffle_partitions`` should be sized so
    one partition of the largest shuffle fits comfortably in executor memory
    (about 128-256 MB each); adaptive execution coalesces small ones; streaming
    state keeps the count it had when a query first started. ``rocksdb_state``
    keeps streaming state in RocksDB (off-heap, spills to disk), for long-running
    queries whose state is large (de-duplication keys, per-district documents).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a new temporary folder; a cluster
    session without one is an error, because a machine-local folder is not
    visible to other executors and does not survive losing them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: no local context; the setting is required
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="fleetstream-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, job: str) -> str:
    """Path of a new, unique folder for one run of ``job`` under the checkpoint root; its first writer creates it."""
    return f"{checkpoint_root(spark)}/fleetstream/{job}/{uuid.uuid4().hex}"


def application_folder(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint root that belongs to this Spark application.

    Warehouse tables and day-partitioned outputs of one application live here:
    reruns within the application see its earlier writes (a rerun of a day
    replaces only that day), while another application starts with empty tables
    instead of adopting files it did not write. Production jobs pass explicit
    locations instead.
    """
    try:
        app = spark.sparkContext.applicationId
    except Exception:  # Spark Connect: no local context
        app = spark.conf.get("spark.app.id", None) or "app"
    return f"{checkpoint_root(spark)}/fleetstream/{app}/{name}"
