"""Locations for tables that jobs store.

Jobs that must persist something (a staged table, a history, a stream
checkpoint) write below the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see the
same files. Only a local-mode session without that setting falls back to a
fresh folder on the local disk.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def lasting_folder(spark: SparkSession, name: str, root: str) -> str:
    """The folder below the shared checkpoint folder that keeps ``name`` for the tables of ``root``.

    It is the same in every run, so a rerun replaces a table, continues a history
    and resumes a stream.
    """
    return f"{_job_root(spark)}/{name}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for ``name`` below the session's shared checkpoint folder."""
    return f"{_job_root(spark)}/{name}/{uuid.uuid4().hex}"


def _job_root(spark: SparkSession) -> str:
    """Folder below which jobs store.

    Raises on a cluster without ``spark.checkpoint.dir``: a machine-local
    folder would not be visible to the executors or survive the driver.
    """
    root = _checkpoint_root(spark)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs store tables and "
                "checkpoints below it"
            )
        root = tempfile.mkdtemp(prefix="carelake-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/carelake"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping any folder the cluster set."""
    if _checkpoint_root(spark) is None:
        shared_folder(spark, "checkpoint")
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_checkpoint_root(spark))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a folder on its (possibly remote) file system."""
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
