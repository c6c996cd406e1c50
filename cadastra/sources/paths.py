"""Paths in whatever file system Spark uses for them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    files, hadoop_path = _located(spark, path)
    return files.exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none for a folder that does not exist."""
    files, hadoop_path = _located(spark, path)
    if not files.exists(hadoop_path):
        return []
    return sorted(x.getPath().getName() for x in files.listStatus(hadoop_path))
