"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    return [status.getPath().getName() for status in statuses if status.isDirectory()]


def find_first_data_file(spark: SparkSession, path: str) -> str:
    """Return the first non-hidden file name found under ``path``, or an empty string if none."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        name = file_iterator.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return ""


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
