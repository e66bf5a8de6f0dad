"""The raw incident feeds: declared schemas, per-feed rules and readers.

Each feed is one sheet per year, landed as rows whose column names are the
sheet headers in lower case.  The three feeds differ only in a few column
names, so one declarative spec per feed drives ingest and cleaning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(names_and_types: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in names_and_types])


S, L, TS = StringType(), LongType(), TimestampNTZType()

BUS_RAW_SCHEMA = _schema([
    ("date", TS), ("route", S), ("time", S), ("day", S), ("location", S),
    ("incident", S), ("min_delay", L), ("min_gap", L), ("direction", S),
    ("vehicle", L), ("source_file", S)])

STREETCAR_RAW_SCHEMA = _schema([
    ("date", TS), ("line", S), ("time", S), ("day", S), ("location", S),
    ("incident", S), ("min_delay", L), ("min_gap", L), ("bound", S),
    ("vehicle", L), ("source_file", S)])

SUBWAY_RAW_SCHEMA = _schema([
    ("date", TS), ("time", S), ("day", S), ("station", S), ("code", S),
    ("min_delay", L), ("min_gap", L), ("bound", S), ("line", S),
    ("vehicle", L), ("source_file", S)])

CODE_SHEET_SCHEMA = _schema([(f"unnamed_{i}", S) for i in range(8)])

SOURCE_LINKS_SCHEMA = StructType([
    StructField("service", S, True), StructField("url", S, True),
    StructField("position", IntegerType(), True)])


@dataclass(frozen=True)
class FeedSpec:
    """How one incident feed is named, filtered at ingest and cleaned.

    ``route_column`` is the column that must hold a number for a row to be
    stored (None: every row is stored).
    """

    service: str
    raw_table: str
    schema: StructType
    route_column: str | None

    @property
    def lake_folder(self) -> str:
        return f"{self.service}_delay_data"


BUS = FeedSpec("bus", "bus_delay_raw", BUS_RAW_SCHEMA, "route")
STREETCAR = FeedSpec("streetcar", "streetcar_delay_raw", STREETCAR_RAW_SCHEMA, "line")
SUBWAY = FeedSpec("subway", "subway_delay_raw", SUBWAY_RAW_SCHEMA, None)

FEEDS = {spec.service: spec for spec in (BUS, STREETCAR, SUBWAY)}
CODE_SHEET_TABLE = "delay_code_sheet"
SOURCE_LINKS_TABLE = "source_links"
WORKBOOK_TABLE = "workbook_files"
PLACE_TABLE = "place_points"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, tables_dir: str, service: str) -> DataFrame:
    return read_table(spark, tables_dir, FEEDS[service].raw_table)


def read_code_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CODE_SHEET_TABLE)


def read_source_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SOURCE_LINKS_TABLE)
