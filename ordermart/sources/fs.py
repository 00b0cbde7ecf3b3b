"""File-system operations through Hadoop's FileSystem API, so any Hadoop URI works."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; the parent of ``dst`` must exist."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (never an input path)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty file anew, which sets its time of modification."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file in one atomic step; False if ``path`` exists already."""
    fs, p = _fs_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system looks first and creates afterwards.
        return bool(spark.sparkContext._jvm.java.io.File(p.toUri().getPath()).createNewFile())
    try:
        fs.create(p, False).close()
        return True
    except Py4JJavaError as error:
        if "Already" in error.java_exception.getClass().getSimpleName():
            return False
        raise


def modified(spark: SparkSession, path: str) -> int | None:
    """When a file was last written, by the storage's clock; None if it is gone."""
    fs, p = _fs_path(spark, path)
    try:
        return fs.getFileStatus(p).getModificationTime()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileNotFoundException":
            return None
        raise
