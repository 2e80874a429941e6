"""Hadoop FileSystem helpers for operations that Spark's API lacks. The file system is resolved from each path."""

import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path. The catalog would resolve a relative path against its own directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        path if hadoop_path.isAbsolute() else fs.makeQualified(hadoop_path).toString()
    )


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a ``_SUCCESS`` marker."""
    fs, marker_glob = _get_filesystem_and_path(spark, f"{parent}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or []
    )


def list_subfolder_suffixes(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """Return the names of the subfolders that start with ``prefix``, with the prefix removed."""
    fs, pattern = _get_filesystem_and_path(spark, f"{parent}/{prefix}*")
    return [
        status.getPath().getName().removeprefix(prefix)
        for status in fs.globStatus(pattern) or []
    ]


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that this process named and created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent``. It is deleted when the application exits."""
    folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
