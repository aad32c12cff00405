"""Session helpers: where durable intermediate data goes."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and all
    checkpoints, stream state and job outputs of this library go below it.
    Only when a session on one machine has no such setting is a private folder
    created and registered in its place; on a cluster that raises, as other
    machines could not read it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="beatgrid-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path below the checkpoint root (not created)."""
    root = full_path(spark, checkpoint_root(spark)).rstrip("/")
    return "/".join([root, "beatgrid", *parts, uuid.uuid4().hex])


def stored(frame: DataFrame, *parts: str) -> DataFrame:
    """The rows, written below the checkpoint root and read back, so that several uses compute them once."""
    folder = fresh_folder(frame.sparkSession, *parts)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def full_path(spark: SparkSession, path: str) -> str:
    """A path with the scheme and host of its storage, as Spark itself would complete it.

    Without a scheme a path lies on the cluster's default storage, which code
    other than Spark's readers can't know. A scheme that Hadoop has no driver
    for is left as it is.
    """
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path):
        return path
    system, folder = _folder(spark, path)
    return folder.makeQualified(system.getUri(), system.getWorkingDirectory()).toString()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used by Python's ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Hadoop so any shared file system works."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _folder(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, through Hadoop; none if it does not exist."""
    system, folder = _folder(spark, path)
    return [f.getPath().getName() for f in system.listStatus(folder)] if system.exists(folder) else []


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to a name that is not taken yet."""
    system, folder = _folder(spark, source)
    if system.exists(_folder(spark, target)[1]) or not system.rename(folder, _folder(spark, target)[1]):
        raise FileExistsError(f"{target} can't be created; another job may have written it")
