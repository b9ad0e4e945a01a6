"""Helpers for output directories and marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Override session defaults: overwrite all partitions and write a _SUCCESS marker on commit.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites only this library's previous output at or below ``path``.

    The first call creates an ownership marker next to the directory. An existing directory without a marker
    is treated as external data, such as an input, and raises FileExistsError.
    """
    spark = df.sparkSession
    parent, name = posixpath.split(path.rstrip("/"))
    marker = posixpath.join(parent, f"_{name}.growthloom")
    if not exists(spark, marker):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} exists and is not an earlier output, so it will not be replaced"
            )
        touch(spark, marker)
    return df.write.mode("overwrite").options(**_WRITE_OPTIONS)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.create(hadoop_path).close()


def list_committed_outputs(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent`` that contain a _SUCCESS marker."""
    return sorted(
        marker.split("/")[-2] for marker in glob_paths(spark, f"{parent}/*/_SUCCESS")
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the file and directory paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or below the paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
