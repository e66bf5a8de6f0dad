"""Questions about paths, asked through Spark's own filesystems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, on any filesystem Spark can read."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(where) and files.getFileStatus(where).isDirectory()
