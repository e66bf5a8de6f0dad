"""The scheduled transforms that publish the five delay tables.

``refresh_tables`` rebuilds and overwrites them; the bus, subway and
streetcar tables are written first and the road and all-services tables
are then built from those written tables, so the raw sheets are cleaned
and the codes decoded once instead of once per output.
``refresh_tables_append`` is the variant that skips decoding and appends.
``end_to_end_refresh`` ingests the chosen workbooks into the lake and
publishes from the lake, in that order; ``refresh_from_workbooks`` decodes
the downloaded workbook files first.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.operators.storing import stored
from delaylens.plans import tables
from delaylens.sources import lake
from delaylens.sources.manifest import DEFAULT_YEARS, source_select
from delaylens.sources.raw import CODE_SHEET_SCHEMA, CODE_SHEET_TABLE, FEEDS
from delaylens.sources.warehouse import Warehouse
from delaylens.sources.workbook import decode_workbooks

BUS_TABLE = "bus_delays_table"
SUBWAY_TABLE = "subway_delays_table"
STREETCAR_TABLE = "streetcar_delays_table"
ROAD_TABLE = "road_delays_table"
ALL_TABLE = "all_delays_table"
PUBLISHED = [BUS_TABLE, SUBWAY_TABLE, STREETCAR_TABLE, ROAD_TABLE, ALL_TABLE]


def refresh_tables(bus_raw: DataFrame, streetcar_raw: DataFrame, subway_raw: DataFrame,
                   code_sheet: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the five published tables; returns their sizes read back."""
    warehouse.overwrite(tables.bus_delays(bus_raw), BUS_TABLE)
    lookup = tables.delay_code_lookup(code_sheet)
    warehouse.overwrite(tables.subway_delays(subway_raw, lookup), SUBWAY_TABLE)
    warehouse.overwrite(tables.streetcar_delays(streetcar_raw), STREETCAR_TABLE)
    bus, streetcar, subway = (warehouse.read(BUS_TABLE), warehouse.read(STREETCAR_TABLE),
                              warehouse.read(SUBWAY_TABLE))
    warehouse.overwrite(tables.road_delays(bus, streetcar), ROAD_TABLE)
    warehouse.overwrite(tables.all_delays(bus, streetcar, subway), ALL_TABLE)
    return warehouse.row_counts(PUBLISHED)


def published_rows(raws: Mapping[str, DataFrame], code_sheet: DataFrame) -> dict[str, DataFrame]:
    """What sheet rows per service add to each published table; a service may be missing."""
    spark = code_sheet.sparkSession
    raw = {s: raws[s] if s in raws else spark.createDataFrame([], spec.schema) for s, spec in FEEDS.items()}
    bus, streetcar = tables.bus_delays(raw["bus"]), tables.streetcar_delays(raw["streetcar"])
    subway = tables.subway_delays(raw["subway"], tables.delay_code_lookup(code_sheet))
    return {BUS_TABLE: bus, SUBWAY_TABLE: subway, STREETCAR_TABLE: streetcar,
            ROAD_TABLE: tables.road_delays(bus, streetcar), ALL_TABLE: tables.all_delays(bus, streetcar, subway)}


def refresh_tables_append(bus_raw: DataFrame, streetcar_raw: DataFrame, subway_raw: DataFrame,
                          warehouse: Warehouse) -> DataFrame:
    """Append this run's rows (subway undecoded) to the five tables; returns their sizes.

    Appending cannot build the combined tables from the published ones
    (those hold earlier runs too), so each combined table is built from
    this run's cleaned rows.
    """
    bus = tables.bus_delays(bus_raw)
    streetcar = tables.streetcar_delays(streetcar_raw)
    subway = tables.subway_delays_undecoded(subway_raw)
    warehouse.append(bus, BUS_TABLE)
    warehouse.append(subway, SUBWAY_TABLE)
    warehouse.append(streetcar, STREETCAR_TABLE)
    warehouse.append(tables.road_delays(bus, streetcar), ROAD_TABLE)
    warehouse.append(tables.all_delays(bus, streetcar, subway), ALL_TABLE)
    return warehouse.row_counts(PUBLISHED)


def chosen_years(links: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> dict[str, list[int]]:
    """Sheet years to load per service, as chosen from the download list.

    The result holds at most one entry per service and wanted year, so it
    is small whatever the size of the incident data.
    """
    chosen: dict[str, list[int]] = {}
    for row in source_select(links, years).select("service", "year").collect():
        chosen.setdefault(row["service"], []).append(int(row["year"]))
    return {s: sorted(ys) for s, ys in chosen.items()}


def end_to_end_refresh(spark: SparkSession, raws: dict[str, DataFrame], code_sheet: DataFrame,
                       links: DataFrame, lake_root: str, warehouse: Warehouse,
                       years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Ingest the chosen workbooks and the code sheet, then publish from the lake."""
    chosen = chosen_years(links, years)
    lake.ingest_feeds(spark, raws, lake_root, chosen)
    lake.store_code_sheet(code_sheet, lake_root)
    scans = {s: lake.lake_scan(spark, lake_root, s, chosen.get(s, [])).drop("year")
             for s in ("bus", "streetcar", "subway")}
    return refresh_tables(scans["bus"], scans["streetcar"], scans["subway"],
                          lake.read_code_sheet(spark, lake_root), warehouse)


def decoded_workbooks(files: DataFrame) -> dict[str, DataFrame]:
    """Rows of downloaded workbooks, (path, content), per feed and for the code sheet.

    File names tell them apart.  Few large files may share one input
    partition, so they are first dealt out over the tasks.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sheets = {spec.raw_table: (f"-{service}-delay-data-", spec.schema) for service, spec in FEEDS.items()}
    sheets[CODE_SHEET_TABLE] = ("-delay-codes", CODE_SHEET_SCHEMA)
    return {name: decode_workbooks(files.where(F.col("path").contains(part)).repartition(tasks, "path"), schema)
            for name, (part, schema) in sheets.items()}


def refresh_from_workbooks(spark: SparkSession, files: DataFrame, links: DataFrame, lake_root: str,
                           warehouse: Warehouse, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Decode downloaded workbooks, land the chosen ones in the lake and publish from it.

    The lake reads its input more than once, so decoded rows are stored first.
    """
    decoded = {name: stored(rows, f"decoded-{name}") for name, rows in decoded_workbooks(files).items()}
    raws = {service: decoded[spec.raw_table] for service, spec in FEEDS.items()}
    return end_to_end_refresh(spark, raws, decoded[CODE_SHEET_TABLE], links, lake_root, warehouse, years)
