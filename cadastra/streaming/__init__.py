"""Structured Streaming jobs: live quarter counts and incremental ingest."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def source_is_file(spark: SparkSession, path: str) -> bool:
    """Whether a stream source path names one file rather than a folder.

    A file source then needs its folder as ``basePath``.
    """
    if "://" not in path and os.path.exists(path):
        return os.path.isfile(path)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Path and base path for a file stream over ``path``.

    A folder streams as it is.  A single file is named through a one-name
    glob below its folder, which then serves as the base path (a file
    source otherwise takes the file itself as its base path and fails).
    """
    if not source_is_file(spark, path):
        return path, None
    folder, name = path.rstrip("/").rsplit("/", 1)
    return f"{folder}/{{{name}}}", folder
