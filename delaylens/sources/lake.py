"""The Parquet lake: raw incident rows per service, partitioned by sheet year.

Layout under a lake root::

    <service>_delay_data/year=<Y>/part-*.parquet     stored incident rows
    subway_delay_data/delay_codes/part-*.parquet      the code sheet, as its own object
    quarantine/<service>_delay_data/year=<Y>/         rows set aside for a bad route
    _ingest_log/service=<s>/year=<Y>/                 which load finished the service-year, if any

Writes use dynamic partition overwrite: only the sheet years present in a
write are replaced, and Spark stages each job's files outside the visible
partitions and moves them in at commit, so a reader never sees a
partially written year.  A service-year is logged as unfinished before its
write and as finished by its load afterwards; a load started again under the
same name skips the years that it has finished and redoes the rest, so any
number of restarts ends with every year stored exactly once, also in a lake
that holds earlier loads.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from delaylens.functions import file_year, is_numeric
from delaylens.operators.storing import folders_written_at_once
from delaylens.plans.quality import non_numeric_route_rows, require_schema
from delaylens.sources.paths import is_folder
from delaylens.sources.raw import CODE_SHEET_SCHEMA, FEEDS, SUBWAY, FeedSpec
from delaylens.sources.workbook import read_workbooks

CODE_SHEET_FOLDER = "delay_codes"
LOG_FOLDER = "_ingest_log"
QUARANTINE_FOLDER = "quarantine"

LOG_SCHEMA = "load string, rows bigint, logged_at timestamp, service string, year int"


def feed_path(lake_root: str, spec: FeedSpec) -> str:
    return f"{lake_root.rstrip('/')}/{spec.lake_folder}"


def code_sheet_path(lake_root: str) -> str:
    return f"{feed_path(lake_root, SUBWAY)}/{CODE_SHEET_FOLDER}"


def quarantine_path(lake_root: str, spec: FeedSpec) -> str:
    return f"{lake_root.rstrip('/')}/{QUARANTINE_FOLDER}/{spec.lake_folder}"


def log_path(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/{LOG_FOLDER}"


def _overwrite_years(df: DataFrame, path: str, *partition_by: str) -> None:
    with folders_written_at_once(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(path))


def stored_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw rows the lake keeps, unchanged, plus their sheet ``year``."""
    rows = raw.select(*[F.col(f.name) for f in spec.schema.fields])
    if spec.route_column:
        rows = rows.where(is_numeric(F.col(spec.route_column)))
    return rows.withColumn("year", file_year(F.col("source_file")))


def completed_years(spark: SparkSession, lake_root: str, load: str) -> dict[str, set[int]]:
    """Service-years that the load of this name has finished, from the ingest log."""
    if not is_folder(spark, log_path(lake_root)):
        return {}
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path(lake_root))
    done: dict[str, set[int]] = {}
    for row in log.where((F.col("load") == load) & F.col("year").isNotNull()).collect():
        done.setdefault(row["service"], set()).add(row["year"])
    return done


def _log_years(spark: SparkSession, lake_root: str, service: str, rows: Mapping[int | None, int],
               load: str | None) -> None:
    """Note each year's stored rows and the load that finished it (None: unfinished)."""
    marks = [(load, n, service, year) for year, n in rows.items()]
    marked = spark.createDataFrame(marks, "load string, rows bigint, service string, year int")
    _overwrite_years(marked.withColumn("logged_at", F.current_timestamp()).coalesce(1),
                     log_path(lake_root), "service", "year")


def _clear_years(spark: SparkSession, path: str, schema: StructType, years: Iterable[int | None]) -> None:
    """Replace years that have no rows any more, which a dynamic overwrite leaves as they were."""
    for year in years:
        folder = f"{path}/year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"
        if is_folder(spark, folder):
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)


def _sheets_of(include: list[int] | None, exclude: list[int]) -> Column:
    """Whether a row's sheet is of an included year and not of an excluded one."""
    year = file_year(F.col("source_file"))
    cond = ~F.coalesce(year.isin(exclude), F.lit(False))
    if include is not None:
        # the plain text test is one that Parquet files can be pruned by
        named = reduce(operator.or_, [F.col("source_file").contains(f"{y}.xlsx") for y in include])
        cond = cond & named & year.isin(include)
    return cond


def lake_counts(spark: SparkSession, lake_root: str, spec: FeedSpec) -> DataFrame:
    """Stored rows per sheet year of one service (reads only row counts)."""
    rows = lake_scan(spark, lake_root, spec.service)
    return rows.groupBy(F.lit(spec.service).alias("service"), "year").agg(
        F.count(F.lit(1)).alias("rows"))


def ingest_feed(spark: SparkSession, raw: DataFrame, spec: FeedSpec, lake_root: str,
                years: Iterable[int] | None = None, load: str | None = None,
                quarantine: bool = True) -> None:
    """Land one feed's sheet rows in the lake.

    The feed must match its declared schema (otherwise nothing is loaded).
    Only ``years`` are loaded when given; one without rows in ``raw`` is
    emptied.  With a name in ``load``, years that a load of this name has
    finished are skipped.  Bus and streetcar rows whose route is not a number
    are stored under the quarantine folder instead.
    """
    require_schema(spec.raw_table, spec.schema, raw)
    exclude = sorted(completed_years(spark, lake_root, load).get(spec.service, set())) if load else []
    include = None if years is None else sorted({int(y) for y in years} - set(exclude))
    if include is not None and not include:
        return
    raw = raw.where(_sheets_of(include, exclude))
    kept = F.coalesce(is_numeric(F.col(spec.route_column)), F.lit(False)) if spec.route_column else F.lit(True)
    found = {r["year"]: r for r in raw.groupBy(file_year(F.col("source_file")).alias("year")).agg(
        F.count_if(kept).alias("stored"), F.count_if(~kept).alias("aside")).collect()}
    stored = {y: found[y]["stored"] if y in found else 0 for y in {*found, *(include or [])}}
    if not stored:
        return
    _log_years(spark, lake_root, spec.service, stored, None)
    rows = stored_rows(raw, spec)
    _overwrite_years(rows, feed_path(lake_root, spec), "year")
    _clear_years(spark, feed_path(lake_root, spec), rows.drop("year").schema, [y for y, n in stored.items() if not n])
    if quarantine and spec.route_column:
        rejected = non_numeric_route_rows(spec, raw)
        _overwrite_years(rejected.withColumn("year", file_year(F.col("source_file"))),
                         quarantine_path(lake_root, spec), "year")
        _clear_years(spark, quarantine_path(lake_root, spec), rejected.schema,
                     [y for y in stored if y not in found or not found[y]["aside"]])
    _log_years(spark, lake_root, spec.service, stored, load)


def ingest_feeds(spark: SparkSession, raws: Mapping[str, DataFrame], lake_root: str,
                 years: Mapping[str, Iterable[int]] | None = None, load: str | None = None,
                 stop_requested: Callable[[], bool] | None = None) -> DataFrame:
    """Land several feeds (keyed by service) and return stored rows per service-year.

    Feeds are loaded one after another; ``stop_requested`` is consulted
    between feeds so a scheduler can end a run early, to be resumed later by
    a run with the same ``load``.
    """
    for service, raw in raws.items():
        if stop_requested is not None and stop_requested():
            break
        chosen = None if years is None else years.get(service, [])
        ingest_feed(spark, raw, FEEDS[service], lake_root, chosen, load=load)
    return stored_counts(spark, lake_root, list(raws))


def stored_counts(spark: SparkSession, lake_root: str, services: Iterable[str]) -> DataFrame:
    """Stored rows per service and sheet year, read back from the lake."""
    return reduce(DataFrame.unionByName, [lake_counts(spark, lake_root, FEEDS[s]) for s in services])


def lake_scan(spark: SparkSession, lake_root: str, service: str,
              years: Iterable[int] | None = None, tolerate_drift: bool = False) -> DataFrame:
    """Every stored row of one service with its sheet ``year``, without ``source_file``.

    Only ``year=`` partition folders are read, so the code sheet stored in
    the subway folder never appears among incidents.  Restricting ``years``
    prunes partitions.  With ``tolerate_drift``, each year's files are read
    with their own column types and cast to the declared ones before the
    years are combined, for lakes where a column was stored as ``double``
    one year and ``bigint`` the next.  A lake that does not exist is an error;
    a service without data in an existing lake has no rows.
    """
    if not is_folder(spark, lake_root):
        raise FileNotFoundError(f"there is no lake at {lake_root}")
    spec = FEEDS[service]
    base = feed_path(lake_root, spec)
    schema = StructType(list(spec.schema.fields) + [StructField("year", IntegerType(), True)])
    try:
        rows = spark.read.schema(schema).option("basePath", base).parquet(f"{base}/year=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], schema)
    if years is not None:
        rows = rows.where(F.col("year").isin([int(y) for y in years]))
    if tolerate_drift:
        rows = _scan_years_separately(spark, rows, base, schema)
    return rows.drop("source_file")


def _scan_years_separately(spark: SparkSession, rows: DataFrame, base: str,
                           schema: StructType) -> DataFrame:
    folders = sorted({f.rsplit("/", 1)[0] for f in rows.inputFiles()})
    if not folders:
        return rows
    parts = []
    for folder in folders:
        year = int(folder.rsplit("year=", 1)[1])
        found = spark.read.parquet(folder)
        parts.append(found.select(
            *[(F.col(f.name).try_cast(f.dataType) if f.name in found.columns
               else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields if f.name != "year"],
            F.lit(year).alias("year")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_code_sheet(sheet: DataFrame, lake_root: str) -> str:
    """Store the code sheet unfiltered beside the subway incidents; returns its path."""
    path = code_sheet_path(lake_root)
    cols = [F.col(f.name).cast(f.dataType) for f in CODE_SHEET_SCHEMA.fields]
    sheet.select(*cols).write.mode("overwrite").parquet(path)
    return path


def read_code_sheet(spark: SparkSession, lake_root: str) -> DataFrame:
    """The stored code sheet."""
    return spark.read.schema(CODE_SHEET_SCHEMA).parquet(code_sheet_path(lake_root))


def read_quarantine(spark: SparkSession, lake_root: str, services: Iterable[str]) -> DataFrame:
    """Rows set aside at ingest, with their origin."""
    def rows(spec: FeedSpec) -> DataFrame:
        # the declared columns, as a feed may have had nothing to set aside
        schema = non_numeric_route_rows(spec, spark.createDataFrame([], spec.schema)).schema
        path = quarantine_path(lake_root, spec)
        return spark.read.schema(schema).parquet(path) if is_folder(spark, path) else spark.createDataFrame([], schema)

    parts = [rows(FEEDS[s]) for s in services]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("service_type", "source_file", "route_value", "Date", "Location", "Incident")


def ingest_workbooks(spark: SparkSession, workbook_dir: str, service: str, lake_root: str,
                     years: Iterable[int] | None = None, load: str | None = None) -> None:
    """Decode one service's downloaded workbooks on the executors and land their rows."""
    spec = FEEDS[service]
    ingest_feed(spark, read_workbooks(spark, workbook_dir, spec.schema), spec, lake_root,
                years, load=load)
