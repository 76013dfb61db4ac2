"""Work folders for report outputs and lineage cuts.

Outputs and checkpoints go under the session's checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which a
cluster points at shared storage, so any executor can read what another
wrote.  When the session has none, a folder under the SQL warehouse is
registered as the checkpoint folder first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registering one when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        configured = warehouse.rstrip("/") + "/_logtally_checkpoints"
        if not sc.master.startswith("local") and _is_local(sc, configured):
            raise ValueError("executors on other machines cannot read %s: set spark.checkpoint.dir to shared storage" % configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def _is_local(sc, path: str) -> bool:
    """Whether ``path`` lies on the machine's own file system."""
    if "://" not in path and not path.startswith("file:"):
        path = sc._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    return path.startswith("file:")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return "%s/logtally/%s-%s" % (checkpoint_root(spark), name, uuid.uuid4().hex[:12])


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit a glob, from the folder listing alone."""
    path, files = _file_system(spark, pattern)
    return [str(found.getPath()) for found in files.globStatus(path) or []]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for folders that the calling job has made in the same run."""
    found, files = _file_system(spark, path)
    files.delete(found, True)


def _file_system(spark: SparkSession, path: str):
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(sc._jsc.hadoopConfiguration())
