"""Session settings the library relies on.

All event times are UTC, so every job pins the session time zone to UTC.
Scratch and checkpoint locations come from ``spark.checkpoint.dir`` when the
cluster names one; only a session without it (a test or a laptop) gets a
fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SPLIT_BYTES = 32 << 20


def build_session(master: str | None = None, app: str = "shoplake", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the library expects (UTC, AQE, no UI).

    Without ``master`` and ``shuffle_partitions`` the cluster's own settings stay in force.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; the library's dates and times assume it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_splits(spark: SparkSession) -> None:
    """Let a task read at most :data:`SPLIT_BYTES` of files, for operators that sort or hash whole rows.

    Rows take some fifteen times the space in memory that they take in a Parquet or gzip file, so a
    task with Spark's usual 128 MB would not hold them and would write them to disk again.
    """
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > SPLIT_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set to a new local one only when unset.

    On a cluster ``spark.checkpoint.dir`` must name storage every executor can
    reach (HDFS, S3, ...). A session without it is a local one, where a fresh
    folder under the system temp directory is fine.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="shoplake-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one job's outputs."""
    root = shared_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job made itself under a new name."""
    files, target = file_system(spark, path)
    files.delete(target, True)


__all__ = ["build_session", "use_utc", "use_small_splits", "shared_dir", "scratch_path", "file_system", "remove_made", "CHECKPOINT_CONF"]
