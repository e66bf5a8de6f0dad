"""Runnable jobs: each takes a session and the folder holding the landed
tables (``<folder>/<table>.parquet``) and returns a lazy DataFrame.

``DelayTables`` builds the raw and published tables once per job so that
reports compose the same plans the scheduled transform publishes.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions import file_year
from delaylens.operators.profile import preview
from delaylens.operators.storing import stored
from delaylens.plans import (approx, follow_ups, increments, learn, lookup_audit, patterns, places, quality, refresh,
                             reports, spelling, summaries, tables, vocabulary)
from delaylens.plans.incidents import stored_incidents
from delaylens.session import run_dir
from delaylens.sources import lake, layout
from delaylens.sources import manifest
from delaylens.sources import raw as rawsrc
from delaylens.sources.raw import BUS, FEEDS, STREETCAR, SUBWAY
from delaylens.sources.warehouse import Warehouse
from delaylens.streaming import daily_counts, hotspot_alerts, joint_disruptions, monthly_totals
from delaylens.streaming.feeds import stream_landed_tables


class DelayTables:
    """Lazily built raw and published tables of one landed-tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @cached_property
    def bus_raw(self) -> DataFrame:
        return rawsrc.read_feed(self.spark, self.tables_dir, "bus")

    @cached_property
    def streetcar_raw(self) -> DataFrame:
        return rawsrc.read_feed(self.spark, self.tables_dir, "streetcar")

    @cached_property
    def subway_raw(self) -> DataFrame:
        return rawsrc.read_feed(self.spark, self.tables_dir, "subway")

    @cached_property
    def code_sheet(self) -> DataFrame:
        return rawsrc.read_code_sheet(self.spark, self.tables_dir)

    @cached_property
    def source_links(self) -> DataFrame:
        return rawsrc.read_source_links(self.spark, self.tables_dir)

    @cached_property
    def bus(self) -> DataFrame:
        return tables.bus_delays(self.bus_raw)

    @cached_property
    def streetcar(self) -> DataFrame:
        return tables.streetcar_delays(self.streetcar_raw)

    @cached_property
    def lookup(self) -> DataFrame:
        return tables.delay_code_lookup(self.code_sheet)

    @cached_property
    def subway(self) -> DataFrame:
        return tables.subway_delays(self.subway_raw, self.lookup)

    @cached_property
    def subway_undecoded(self) -> DataFrame:
        return tables.subway_delays_undecoded(self.subway_raw)

    @cached_property
    def road(self) -> DataFrame:
        return tables.road_delays(self.bus, self.streetcar)

    @cached_property
    def all(self) -> DataFrame:
        return tables.all_delays(self.bus, self.streetcar, self.subway)

    def incidents(self, *services: str) -> DataFrame:
        """The rows that the lake keeps of these services, under shared names."""
        raws = {"bus": self.bus_raw, "streetcar": self.streetcar_raw, "subway": self.subway_raw}
        return stored_incidents({service: raws[service] for service in services})

    def raws(self) -> dict[str, DataFrame]:
        return {BUS.raw_table: self.bus_raw, STREETCAR.raw_table: self.streetcar_raw,
                SUBWAY.raw_table: self.subway_raw}


# --- published tables ----------------------------------------------------------

def bus_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned bus table."""
    return DelayTables(spark, tables_dir).bus


def streetcar_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned streetcar table."""
    return DelayTables(spark, tables_dir).streetcar


def subway_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned and decoded subway table."""
    return DelayTables(spark, tables_dir).subway


def subway_delays_undecoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned subway table with raw codes and every row."""
    return DelayTables(spark, tables_dir).subway_undecoded


def road_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus and streetcar combined."""
    return DelayTables(spark, tables_dir).road


def all_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three services combined."""
    return DelayTables(spark, tables_dir).all


def delay_code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delay-code lookup from the code sheet."""
    return DelayTables(spark, tables_dir).lookup


def delay_code_lookup_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup keeping right-block codes beside an empty left code."""
    return tables.delay_code_lookup(DelayTables(spark, tables_dir).code_sheet, null_safe=True)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every derived table, including the code lookup; each raw table is read once."""
    t = DelayTables(spark, tables_dir)
    rows = F.count(F.lit(1))
    # decoding gives a subway row as often as the lookup lists its code
    codes = (t.subway_undecoded.groupBy("Code").agg(rows.alias("used"))
             .join(t.lookup.groupBy("Delay_Code").agg(rows.alias("listed")),
                   F.col("Code") == F.col("Delay_Code"), "full"))
    decoded = codes.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in (
        ("lookup", F.col("listed")), ("subway", F.col("used") * F.col("listed")), ("undecoded", F.col("used")))])

    def shares(counted: DataFrame, column: str, *names: str) -> DataFrame:
        return counted.select(F.explode(F.array(*map(F.lit, names))).alias("table_name"), F.col(column).alias("n"))

    parts = [shares(t.bus.agg(rows.alias("n")), "n", "bus_delays", "road_delays", "all_delays"),
             shares(t.streetcar.agg(rows.alias("n")), "n", "streetcar_delays", "road_delays", "all_delays"),
             decoded.select(F.inline(F.array(*[
                 F.struct(F.lit(name).alias("table_name"), F.col(column).alias("n")) for name, column in (
                     ("delay_code_lookup", "lookup"), ("subway_delays", "subway"), ("all_delays", "subway"),
                     ("subway_delays_undecoded", "undecoded"))])))]
    return (parts[0].unionByName(parts[1]).unionByName(parts[2])
            .groupBy("table_name").agg(F.sum("n").alias("row_count")))


def nonzero_vehicle_buses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus incidents with a known (non-zero) bus number next to all bus incidents."""
    bus = DelayTables(spark, tables_dir).bus
    return bus.agg(F.count_if(F.col("Bus_Number") != 0).alias("known_vehicle_rows"),
                   F.count(F.lit(1)).alias("all_rows"))


def bus_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five bus rows, ordered by all their columns so the preview is repeatable."""
    return preview(DelayTables(spark, tables_dir).bus, 5)


# --- reports -----------------------------------------------------------------------

def count_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road incidents per service after bus and streetcar are combined."""
    return reports.count_by_service(DelayTables(spark, tables_dir).road)


def delay_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, total and mean delay per service and month."""
    return reports.delay_by_month(DelayTables(spark, tables_dir).all)


def day_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and delay per service and weekday name as typed."""
    return reports.day_of_week_profile(DelayTables(spark, tables_dir).all)


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and delay per service and hour, reading both clock forms."""
    return reports.hour_of_day_profile(DelayTables(spark, tables_dir).all)


def weekday_weekend_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday against weekend incidents and delay, judged from the date."""
    return reports.weekday_weekend_split(DelayTables(spark, tables_dir).all)


def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, delay and active days per service and year of occurrence."""
    return reports.yearly_summary(DelayTables(spark, tables_dir).all)


def service_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service's share of all incidents and all delay minutes."""
    return reports.service_share(DelayTables(spark, tables_dir).all)


def direction_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per service and direction spelling exactly as stored."""
    return reports.direction_spellings(DelayTables(spark, tables_dir).all)


def direction_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and delay per service and direction folded to five codes."""
    return reports.direction_normalised(DelayTables(spark, tables_dir).all)


def service_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per month with each service's incident count side by side."""
    return reports.service_month_pivot(DelayTables(spark, tables_dir).all)


def delay_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay per service and month with service subtotals and a grand total."""
    return reports.delay_rollup(DelayTables(spark, tables_dir).all)


def month_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months without incidents between a service's first and last month."""
    return reports.month_coverage_gaps(DelayTables(spark, tables_dir).all)


def monthly_change_vs_prior_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly incidents next to the same month a year earlier."""
    return reports.monthly_change_vs_prior_year(DelayTables(spark, tables_dir).all)


def daily_running_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delay per service with a running total that restarts each year."""
    return reports.daily_running_delay(DelayTables(spark, tables_dir).all)


def delay_hotspots(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k road locations with the most delay (the heat-map data)."""
    return reports.delay_hotspots(DelayTables(spark, tables_dir).road, k)


def station_delay_ranking(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k subway stations with the most delay."""
    return reports.station_delay_ranking(DelayTables(spark, tables_dir).subway, k)


def hotspot_geocode_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every suffixed road location with totals per service, for the map layer."""
    return reports.hotspot_geocode_points(DelayTables(spark, tables_dir).road)


def location_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last report date and active days of each road location."""
    return reports.location_first_last_seen(DelayTables(spark, tables_dir).road)


def incident_type_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly incidents and delay per road service and incident type."""
    return reports.incident_type_monthly_trend(DelayTables(spark, tables_dir).road)


def delay_root_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay per service and cause (incident type, or decoded code text underground)."""
    t = DelayTables(spark, tables_dir)
    return reports.delay_root_causes(t.road, t.subway)


def top_causes_per_service(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent causes of each service."""
    t = DelayTables(spark, tables_dir)
    return reports.top_causes_per_service(t.road, t.subway, k)


def subway_cause_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly subway incidents, delay and codes per decoded cause."""
    return reports.subway_cause_monthly_trend(DelayTables(spark, tables_dir).subway)


def route_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, delay and distinct buses per bus route."""
    return reports.route_delay_summary(DelayTables(spark, tables_dir).bus)


def streetcar_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, delay and distinct streetcars per streetcar line."""
    return reports.streetcar_line_summary(DelayTables(spark, tables_dir).streetcar)


def subway_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, delay and stations per published subway line name."""
    return reports.subway_line_summary(DelayTables(spark, tables_dir).subway)


def top_routes_per_month(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k bus routes with the most delay in each month."""
    return reports.top_routes_per_month(DelayTables(spark, tables_dir).bus, k)


def vehicle_incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, delay and first/last dates per vehicle of each service."""
    t = DelayTables(spark, tables_dir)
    return reports.vehicle_incident_counts(t.bus, t.streetcar, t.subway_undecoded)


def vehicle_repeat_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bus and day: that day's incidents and the trailing week's."""
    return reports.vehicle_repeat_incidents(DelayTables(spark, tables_dir).bus)


def delay_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of a bus route's incidents on one day within 30 minutes of each other."""
    return reports.delay_cascades(DelayTables(spark, tables_dir).bus)


# --- vocabularies ----------------------------------------------------------------------

def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct incident causes and locations of the bus and streetcar tables."""
    t = DelayTables(spark, tables_dir)
    return vocabulary.distinct_values(t.bus, t.streetcar)


def vocabulary_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cause and location values more frequent in one road feed, with the surplus."""
    t = DelayTables(spark, tables_dir)
    return vocabulary.vocabulary_difference(t.bus, t.streetcar)


def vocabulary_intersection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cause and location values the two road feeds share."""
    t = DelayTables(spark, tables_dir)
    return vocabulary.vocabulary_intersection(t.bus, t.streetcar)


def vocabulary_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per column comparing the two road feeds' vocabularies."""
    t = DelayTables(spark, tables_dir)
    return vocabulary.vocabulary_overlap_report(t.bus, t.streetcar)


def uncommon_value_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column, the values whose frequency differs between the road feeds."""
    t = DelayTables(spark, tables_dir)
    return vocabulary.uncommon_value_count(t.bus, t.streetcar)


def common_value_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column, the distinct values present in both road feeds."""
    t = DelayTables(spark, tables_dir)
    return vocabulary.common_value_count(t.bus, t.streetcar)


# --- lookup checks -----------------------------------------------------------------------

def duplicate_lookup_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay codes listed more than once in the lookup."""
    return lookup_audit.duplicate_lookup_codes(DelayTables(spark, tables_dir).lookup)


def join_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subway rows lost or multiplied by decoding codes against the lookup."""
    t = DelayTables(spark, tables_dir)
    return lookup_audit.join_fanout_audit(t.subway_raw, t.lookup)


def unmatched_delay_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes the lookup cannot decode, their rows, and whether a tidied code matches."""
    t = DelayTables(spark, tables_dir)
    return lookup_audit.unmatched_delay_codes(t.subway_raw, t.lookup)


# --- raw sheet checks -------------------------------------------------------------------

def duplicate_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated sheet rows per raw table and workbook."""
    return quality.duplicate_incidents(DelayTables(spark, tables_dir).raws())


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and blank counts of every column of every raw feed."""
    return quality.null_profile(DelayTables(spark, tables_dir).raws())


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows filed in a later year's workbook, per workbook and month of occurrence."""
    return quality.late_row_report(DelayTables(spark, tables_dir).raws())


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of dirt per raw table and workbook."""
    t = DelayTables(spark, tables_dir)
    return quality.feed_quality_report({
        BUS.raw_table: (BUS, t.bus_raw), STREETCAR.raw_table: (STREETCAR, t.streetcar_raw),
        SUBWAY.raw_table: (SUBWAY, t.subway_raw)})


def feed_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw feed's columns and types against its declared schema."""
    t = DelayTables(spark, tables_dir)
    return quality.feed_schema_check(spark, {
        BUS.raw_table: (BUS.schema, t.bus_raw), STREETCAR.raw_table: (STREETCAR.schema, t.streetcar_raw),
        SUBWAY.raw_table: (SUBWAY.schema, t.subway_raw)})


# --- download list --------------------------------------------------------------------------

def source_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource id and link per service and sheet year; the last listed link wins."""
    return manifest.source_manifest(DelayTables(spark, tables_dir).source_links)


def source_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link to fetch per service and wanted year (2022, 2023); the first listed wins."""
    return manifest.source_select(DelayTables(spark, tables_dir).source_links)


def non_numeric_route_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus and streetcar rows whose route is missing or not a number."""
    t = DelayTables(spark, tables_dir)
    return quality.non_numeric_route_rows(BUS, t.bus_raw).unionByName(
        quality.non_numeric_route_rows(STREETCAR, t.streetcar_raw))


# --- lake and published tables -------------------------------------------------------------
# These jobs write: each run uses a new folder under the session's shared
# folder, so repeated calls never see each other's output.

def _raw_feeds(t: DelayTables) -> dict[str, DataFrame]:
    return {"bus": t.bus_raw, "streetcar": t.streetcar_raw, "subway": t.subway_raw}


def ingest_feeds_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the three feeds in a new lake; stored rows per service and sheet year."""
    t = DelayTables(spark, tables_dir)
    return lake.ingest_feeds(spark, _raw_feeds(t), run_dir(spark, "lake"))


def ingest_code_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the code sheet in a new lake and read it back."""
    root = run_dir(spark, "lake")
    lake.store_code_sheet(DelayTables(spark, tables_dir).code_sheet, root)
    return lake.read_code_sheet(spark, root)


def lake_scan(spark: SparkSession, tables_dir: str, service: str = "subway") -> DataFrame:
    """Store a feed and the code sheet in a new lake, then scan the feed back."""
    t = DelayTables(spark, tables_dir)
    root = run_dir(spark, "lake")
    lake.ingest_feeds(spark, {service: _raw_feeds(t)[service]}, root)
    lake.store_code_sheet(t.code_sheet, root)
    return lake.lake_scan(spark, root, service)


def reload_one_year(spark: SparkSession, tables_dir: str, service: str = "bus",
                    year: int = 2022) -> DataFrame:
    """Load a new lake, then reload one service-year; stored rows per service-year."""
    t = DelayTables(spark, tables_dir)
    root = run_dir(spark, "lake")
    feeds = _raw_feeds(t)
    lake.ingest_feeds(spark, feeds, root)
    lake.ingest_feed(spark, feeds[service], FEEDS[service], root, years=[year])
    return lake.stored_counts(spark, root, list(feeds))


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop an ingest after its first feed, restart it twice; stored rows per service-year."""
    t = DelayTables(spark, tables_dir)
    root = run_dir(spark, "lake")
    feeds = _raw_feeds(t)
    finished: list[str] = []

    def stop_after_first() -> bool:
        finished.append("feed")
        return len(finished) > 1

    lake.ingest_feeds(spark, feeds, root, load="nightly", stop_requested=stop_after_first)
    lake.ingest_feeds(spark, feeds, root, load="nightly")
    return lake.ingest_feeds(spark, feeds, root, load="nightly")


def non_numeric_route_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest bus and streetcar into a new lake and read back the rows set aside."""
    t = DelayTables(spark, tables_dir)
    root = run_dir(spark, "lake")
    lake.ingest_feeds(spark, {"bus": t.bus_raw, "streetcar": t.streetcar_raw}, root)
    return lake.read_quarantine(spark, root, ["bus", "streetcar"])


def refresh_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the five tables into a new warehouse folder; their sizes."""
    t = DelayTables(spark, tables_dir)
    warehouse = Warehouse(spark, run_dir(spark, "warehouse"))
    return refresh.refresh_tables(t.bus_raw, t.streetcar_raw, t.subway_raw, t.code_sheet, warehouse)


def refresh_tables_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one run to five new tables; their sizes."""
    t = DelayTables(spark, tables_dir)
    warehouse = Warehouse(spark, run_dir(spark, "warehouse"))
    return refresh.refresh_tables_append(t.bus_raw, t.streetcar_raw, t.subway_raw, warehouse)


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the chosen workbooks into a new lake and publish from it; table sizes."""
    t = DelayTables(spark, tables_dir)
    return refresh.end_to_end_refresh(
        spark, _raw_feeds(t), t.code_sheet, t.source_links, run_dir(spark, "lake"),
        Warehouse(spark, run_dir(spark, "warehouse")))


def publish_new_workbooks(spark: SparkSession, tables_dir: str, first_new_year: int = 2023) -> DataFrame:
    """Publish the workbooks before ``first_new_year``, then add the others; rows added per table."""
    t = DelayTables(spark, tables_dir)
    warehouse = Warehouse(spark, run_dir(spark, "warehouse"))
    feeds = _raw_feeds(t)
    earlier = {s: raw.where(file_year(F.col("source_file")) < first_new_year) for s, raw in feeds.items()}
    refresh.refresh_tables(earlier["bus"], earlier["streetcar"], earlier["subway"], t.code_sheet, warehouse)
    increments.note_published(earlier, warehouse)
    return increments.publish_new_workbooks(feeds, t.code_sheet, warehouse)


def workbook_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the downloaded workbooks; rows per kind of sheet and workbook name."""
    files = rawsrc.read_table(spark, tables_dir, rawsrc.WORKBOOK_TABLE)
    return reduce(DataFrame.unionByName, [
        rows.groupBy(F.lit(name).alias("table_name"), "source_file").agg(F.count(F.lit(1)).alias("rows"))
        for name, rows in refresh.decoded_workbooks(files).items()])


def refresh_from_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the downloaded workbooks into a new lake and publish from it; table sizes."""
    files = rawsrc.read_table(spark, tables_dir, rawsrc.WORKBOOK_TABLE)
    return refresh.refresh_from_workbooks(
        spark, files, DelayTables(spark, tables_dir).source_links, run_dir(spark, "lake"),
        Warehouse(spark, run_dir(spark, "warehouse")))


# --- the map ---

def delay_map_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road incidents and delay at the coordinates of their place, for the heat map."""
    t = DelayTables(spark, tables_dir)
    incidents = [lake.stored_rows(raw, spec).select("location", "min_delay")
                 for raw, spec in ((t.bus_raw, BUS), (t.streetcar_raw, STREETCAR))]
    return places.delay_map_layer(incidents[0].unionByName(incidents[1]),
                                  rawsrc.read_table(spark, tables_dir, rawsrc.PLACE_TABLE))


def hotspot_areas(spark: SparkSession, tables_dir: str, metres: float = 200.0) -> DataFrame:
    """Road incidents and delay per area of places that lie close together."""
    return places.hotspot_areas(delay_map_layer(spark, tables_dir), metres)


def unplaced_location_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed places most similar to the road locations that the map layer cannot place."""
    return places.unplaced_location_candidates(DelayTables(spark, tables_dir).incidents("bus", "streetcar"),
                                               rawsrc.read_table(spark, tables_dir, rawsrc.PLACE_TABLE))


# --- what follows what, and patterns over time ---

def preceding_subway_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bus and streetcar incident with the latest subway incident before it."""
    t = DelayTables(spark, tables_dir)
    return follow_ups.preceding_subway_incidents(t.incidents("bus", "streetcar"), t.incidents("subway"))


def delay_spread_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road places ranked by how much delay elsewhere on their routes follows theirs."""
    return follow_ups.delay_spread_rank(DelayTables(spark, tables_dir).incidents("bus", "streetcar"))


def cause_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Causes of road delays that tend to occur together at one place on one day."""
    return patterns.cause_itemsets(DelayTables(spark, tables_dir).incidents("bus", "streetcar"), min_support)


def route_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods between lasting shifts of each bus route's share of long delays."""
    return patterns.route_change_points(DelayTables(spark, tables_dir).incidents("bus"))


def vehicle_failure_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of vehicles still without a new incident so many days after the last one."""
    return patterns.vehicle_failure_survival(DelayTables(spark, tables_dir).incidents("bus", "streetcar", "subway"))


def delay_summary_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily summaries of road delays; percentiles and distinct locations per month, quarter and year from them."""
    daily = stored(summaries.daily_summaries(DelayTables(spark, tables_dir).incidents("bus", "streetcar")), "daily-summaries")
    return summaries.summarise_ranges(daily, summaries.calendar_ranges(daily))


def lake_clustered_layout(spark: SparkSession, tables_dir: str, files: int = 64) -> DataFrame:
    """Rewrite the stored bus incidents clustered by day and route; what each file spans."""
    path = run_dir(spark, "clustered-bus")
    rows = lake.stored_rows(DelayTables(spark, tables_dir).bus_raw, BUS).drop("year")
    layout.write_clustered(rows, path, "date", "route", files)
    return layout.file_ranges(spark.read.parquet(path), "date", "route")


# --- streams ------------------------------------------------------------------------------------
# The landed feed files are streamed as they are; each run keeps its
# checkpoint and output in a new folder under the session's shared folder.

def stream_monthly_delay_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals kept by a streaming aggregation over the three feeds."""
    root = run_dir(spark, "stream-monthly")
    streams = stream_landed_tables(spark, tables_dir, ["bus", "streetcar", "subway"])
    return monthly_totals.run_monthly_totals(spark, streams, DelayTables(spark, tables_dir).lookup,
                                             f"{root}/totals", f"{root}/checkpoint")


def stream_hotspot_alerts(spark: SparkSession, tables_dir: str, threshold: int = 10) -> DataFrame:
    """Location-days that reached ``threshold`` incidents, with their final counts."""
    root = run_dir(spark, "stream-alerts")
    streams = stream_landed_tables(spark, tables_dir, ["bus", "streetcar"])
    return hotspot_alerts.run_hotspot_alerts(spark, streams, f"{root}/out", f"{root}/checkpoint",
                                             threshold)


def stream_watermarked_daily_counts(spark: SparkSession, tables_dir: str,
                                    allowed_lateness: str = "7 days") -> DataFrame:
    """Daily counts per service finalised after the lateness allowance."""
    root = run_dir(spark, "stream-daily")
    streams = stream_landed_tables(spark, tables_dir, ["bus", "streetcar", "subway"])
    return daily_counts.run_daily_counts(spark, streams, f"{root}/out", f"{root}/checkpoint",
                                         allowed_lateness)


def joint_disruptions_stream(spark: SparkSession, tables_dir: str, within: int = 30) -> DataFrame:
    """Places and times where buses and streetcars were disrupted within ``within`` minutes of each other."""
    root = run_dir(spark, "stream-joint")
    streams = stream_landed_tables(spark, tables_dir, ["bus", "streetcar"])
    return joint_disruptions.run_joint_disruptions(spark, streams, f"{root}/out", f"{root}/checkpoint", within)


# --- approximate summaries, clusters and models ----------------------------------------------

def delay_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per service."""
    return approx.delay_percentiles_approx(DelayTables(spark, tables_dir).all)


def distinct_locations_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct location spellings per road service."""
    return approx.distinct_locations_approx(DelayTables(spark, tables_dir).road)


def distinct_vehicles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct known vehicles per service."""
    t = DelayTables(spark, tables_dir)
    return approx.distinct_vehicles_approx(t.bus, t.streetcar, t.subway_undecoded)


def frequent_locations_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road locations holding at least 1% of road incidents, with their counts."""
    return approx.frequent_locations(DelayTables(spark, tables_dir).road)


def location_spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of road location spellings linked by single edits, transitively."""
    t = DelayTables(spark, tables_dir)
    return spelling.location_spelling_groups(spelling.raw_road_spellings(t.bus_raw, t.streetcar_raw))


def long_delay_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores 2023 road incidents for a delay of 30 minutes or more, trained on earlier ones."""
    return learn.long_delay_classifier(DelayTables(spark, tables_dir).road)


def monthly_incident_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly incident forecasts per service for January to June 2023."""
    return learn.monthly_incident_forecast(DelayTables(spark, tables_dir).all)


def station_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and delay per subway station and hour of day."""
    return reports.station_hour_heatmap(DelayTables(spark, tables_dir).subway)


def code_usage_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per raw delay code and month, flagged when the lookup cannot decode it."""
    t = DelayTables(spark, tables_dir)
    return reports.code_usage_trend(t.subway_undecoded, t.lookup)


def route_direction_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, delay and share per bus route and folded direction."""
    return reports.route_direction_balance(DelayTables(spark, tables_dir).bus)


def delay_severity_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, delay and share per service and delay band."""
    return reports.delay_severity_bands(DelayTables(spark, tables_dir).all)


def route_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and delay per bus route and hour of day."""
    return reports.route_hour_heatmap(DelayTables(spark, tables_dir).bus)
