"""Intermediate results written to the shared folder and read back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from delaylens.session import run_dir

#: Folders that a task writes to at once; with more, Spark sorts the rest of its rows.
OPEN_FOLDERS = 16


@contextmanager
def folders_written_at_once(spark: SparkSession) -> Iterator[None]:
    """Writes with ``partitionBy`` in this block keep a file open per folder.

    Otherwise each task first sorts all its rows by folder, which takes memory
    and spills for large inputs.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder, and read from there.

    Cuts the plan's lineage: later steps, retries and lost executors reread
    the files instead of recomputing, every use sees the same rows, and the
    optimizer knows the table's size.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
