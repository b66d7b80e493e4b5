"""Minimal file utilities for any file system that Spark supports.

This module never deletes files.
"""

import re
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and scratch tables.

    On a cluster, set it with `spark.checkpoint.dir`. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ledgerloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def literal_path(path: str) -> str:
    """Escape glob characters so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def file_bytes(self, name: str = "") -> int | None:
        """Return the size in bytes of an entry (this path by default), or None if it is a directory."""
        status = self._system.getFileStatus(self._entry(name))
        return status.getLen() if status.isFile() else None

    def create(self) -> None:
        self._system.mkdirs(self._entry(""))

    def copy_out(self, name: str, target: str) -> None:
        """Copy an entry to a new path, which may be on another file system."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        target_path = self._path_class(target)
        copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            self._system,
            self._entry(name),
            target_path.getFileSystem(hadoop_conf),
            target_path,
            False,
            hadoop_conf,
        )

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or `subdir`, or an empty list if it does not exist."""
        if not self.holds(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._entry(subdir))
        )

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig", errors="replace")

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically, raising FileExistsError instead of overwriting an existing one."""
        temp_path = self._entry(f"draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.holds(name) or not self._system.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name}")
