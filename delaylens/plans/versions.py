"""Published tables as numbered versions, each visible as a whole or not at all.

Every publishing run writes its tables into a folder of its own.  Only when
all are written does one row of the list of versions name that folder, in a
single file, which shows all tables at once.  Runs that stop before leave no
row, so readers never see them, and earlier versions stay readable.  One
publishing run may end at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.plans.refresh import PUBLISHED
from delaylens.sources.paths import is_folder
from delaylens.sources.warehouse import Warehouse

VERSIONS_SCHEMA = "version int, run string"


def visible_versions(spark: SparkSession, root: str) -> DataFrame:
    """(version, run) of every complete version under ``root``."""
    if not is_folder(spark, f"{root}/versions"):
        return spark.createDataFrame([], VERSIONS_SCHEMA)
    return spark.read.schema(VERSIONS_SCHEMA).parquet(f"{root}/versions")


def publish_version(spark: SparkSession, root: str, write: Callable[[Warehouse], object]) -> int:
    """Let ``write`` fill a new warehouse, then make all of it visible; the new version's number."""
    run = uuid.uuid4().hex
    write(Warehouse(spark, f"{root}/runs/{run}"))
    version = visible_versions(spark, root).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0] + 1
    spark.createDataFrame([(version, run)], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version


def open_version(spark: SparkSession, root: str, version: int | None = None) -> Warehouse:
    """The tables of one version, by default the newest."""
    found = visible_versions(spark, root).where(F.lit(version is None) | (F.col("version") == version))
    newest = found.orderBy(F.desc("version")).first()
    if newest is None:
        raise LookupError(f"there is no version {version or ''} under {root}".replace("  ", " "))
    return Warehouse(spark, f"{root}/runs/{newest['run']}")


def version_sizes(spark: SparkSession, root: str) -> DataFrame:
    """(version, table_name, row_count) of every visible version, read back from its tables."""
    out = spark.createDataFrame([], "version int, table_name string, row_count bigint")
    for row in visible_versions(spark, root).collect():
        sizes = open_version(spark, root, row["version"]).row_counts(PUBLISHED)
        out = out.unionByName(sizes.select(F.lit(row["version"]).alias("version"), "table_name", "row_count"))
    return out
