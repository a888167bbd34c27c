"""Spark session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that setting must be
present (a machine-local folder would vanish with its executor); only a local
session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"
_SHUFFLE_KEY = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str = "plantwatch",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict | None = None,
    driver_memory: str | None = "16g",
) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if driver_memory and (master or "").startswith("local"):
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  A local session without the setting
    gets a new folder, which is then recorded in the session.
    """
    root = spark.conf.get(_CONF_KEY, None) or spark.sparkContext.getConf().get(_CONF_KEY, None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="plantwatch-")
    spark.conf.set(_CONF_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder below the checkpoint root that no earlier run has used."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


@contextmanager
def shuffle_partitions(spark: SparkSession, number: int | None):
    """Start streaming queries with this number of shuffle partitions; None leaves the session's."""
    before = spark.conf.get(_SHUFFLE_KEY)
    spark.conf.set(_SHUFFLE_KEY, str(number or before))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_KEY, before)


def partitions_for_cores(spark: SparkSession) -> int:
    """Two shuffle partitions per core, or the session's number if that is smaller."""
    return min(int(spark.conf.get(_SHUFFLE_KEY)), 2 * spark.sparkContext.defaultParallelism)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder on any Hadoop-compatible file system, unless it exists."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(jvm_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished folder to its place, which must be free."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    moved = jvm_path(source).getFileSystem(spark._jsc.hadoopConfiguration()).rename(jvm_path(source), jvm_path(target))
    if not moved:
        raise OSError(f"could not move {source} to {target}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    if not path_exists(spark, folder):
        return []
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(jvm_path)]


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Create a new small text file; fails if it exists already."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(jvm_path, False)
    out.write(bytearray(content.encode()))
    out.close()
