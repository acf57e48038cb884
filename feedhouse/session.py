"""Where jobs keep state: the shared folder the cluster names in
``spark.checkpoint.dir``.

Loads write their tables, staging, audit log and stream checkpoints into a
*warehouse* folder.  Callers normally pass one; jobs that are run without one
take a fresh folder under the session's checkpoint folder, which on a cluster is
shared storage every executor can reach.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.  When the session names none, one is set
    under the session's warehouse folder (never under a machine-local temp)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        d = f"{base}/_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/feedhouse/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def _hadoop_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the cluster's file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, unless it exists."""
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p.getParent())
    fs.createNewFile(p)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating the target's parent folder."""
    p, fs = _hadoop_path(spark, source)
    to, _ = _hadoop_path(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(p, to):
        raise OSError(f"could not move {source} to {target}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder.  Only for those that the same run has made."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)
