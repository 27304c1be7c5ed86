"""Path utilities for any file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory or a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the files and subdirectories directly inside ``directory``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_binary_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Read the ``path`` and ``content`` of a file, or of all files with ``extension`` under a directory."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*.{extension}", recursiveFileLookup=True
    )
    return reader.load(path).select("path", "content")
