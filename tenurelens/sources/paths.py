"""Path checks through the session's Hadoop file system, so they work the
same on local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file; an error if it exists."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, False).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made, with all it holds."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def single_file_glob(path: str) -> tuple[str, str]:
    """A glob matching exactly one file, and its folder.

    A file-stream source watches a folder; to stream a single file, it is
    given a glob whose last character is a one-character class, which
    matches that file and nothing else.
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/{name[:-1]}[{name[-1]}]", parent


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]
