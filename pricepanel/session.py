"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, ANSI arithmetic, adaptive execution
# with skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Partition sizing for large inputs: scan splits of 256 MB, and shuffle output
# that adaptive execution coalesces towards 128 MB per partition (by size, not
# by the number of cores), so one task's input fits executor memory at any
# scale.  Values already set when the application was submitted win.
SIZING_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}
# On a cluster, coalesce by size rather than keeping one partition per core
# (locally, small inputs would collapse onto a single task).
CLUSTER_SIZING_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}

# Initial shuffle partitions per core on a cluster; adaptive execution merges
# the small ones, and skewed ones are split, so starting high is cheap.
SHUFFLE_PARTITIONS_PER_CORE = 3

TABLE_STORE_CONF = "spark.pricepanel.tableStore"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "pricepanel", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_sql_defaults(spark)
    apply_sizing(spark, shuffle_partitions is None)
    return spark


def apply_sizing(spark: SparkSession, size_shuffle: bool = True) -> None:
    """Partition-size settings not given at submission; on a cluster also the initial shuffle partitions."""
    submitted = spark.sparkContext.getConf()
    sizing = dict(SIZING_CONF) if _is_local(spark) else {**SIZING_CONF, **CLUSTER_SIZING_CONF}
    for key, value in sizing.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
    if size_shuffle and not _is_local(spark) and not submitted.contains("spark.sql.shuffle.partitions"):
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.shuffle.partitions", str(max(200, SHUFFLE_PARTITIONS_PER_CORE * cores)))


def apply_sql_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled"):
        spark.conf.set(key, DEFAULT_CONF[key])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a local session without one gets a fresh
    folder of its own; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="pricepanel-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def table_store(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.pricepanel.tableStore`` wins; otherwise a ``pricepanel-tables``
    folder beside the checkpoints, which is shared storage on a cluster.
    """
    configured = spark.conf.get(TABLE_STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    # the configured checkpoint folder is shared by applications; the context's
    # checkpoint directory adds a per-application leaf
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/pricepanel-tables"


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of a job that writes (never reused)."""
    return f"{table_store(spark)}/{kind}/run-{uuid.uuid4().hex}"


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Deletes a folder that the running job has made itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def input_folder(spark: SparkSession, kind: str, tables_dir: str) -> str:
    """The lasting folder of one kind of state that jobs keep for a folder of input tables."""
    return f"{table_store(spark)}/{kind}/input-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"
