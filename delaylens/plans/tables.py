"""The five published delay tables (and the code lookup they depend on).

Raw sheet rows become typed, tidied tables: routes must be numbers, counts
are narrowed to ``int``, place names are capitalised, dates lose their
time of day, and columns get their published names.  The subway feed is
decoded against the delay-code lookup; the road table combines bus and
streetcar, the all-services table combines all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.functions import (append_suffix, is_numeric, line_name, narrow_to_int,
                                 title_case)
from delaylens.functions.text import GEOCODE_SUFFIX
from delaylens.functions.codes import CODE_SHEET_HEADER
from delaylens.operators.combine import align_and_tag, lookup_join, stack_column_blocks

BUS_COLUMNS = ["Date", "Bus_Route", "Time", "Day", "Location", "Incident",
               "Min Delay", "Min Gap", "Direction", "Bus_Number"]
STREETCAR_COLUMNS = ["Date", "Strcar_Route", "Time", "Day", "Location", "Incident",
                     "Min Delay", "Min Gap", "Direction", "Strcar_Number"]
SUBWAY_UNDECODED_COLUMNS = ["Date", "Time", "Day", "Station", "Code", "Min Delay",
                            "Min Gap", "Direction", "Line", "Train_Num"]
SUBWAY_COLUMNS = ["Date", "Time", "Day", "Station", "Min Delay", "Min Gap", "Direction",
                  "Line", "Train_Num", "Delay_Code", "Code_Description"]
ROAD_COLUMNS = ["Date", "Time", "Day", "Location", "Incident", "Min Delay", "Min Gap",
                "Direction", "service_type"]
ALL_COLUMNS = ["Date", "Time", "Day", "Min Delay", "Min Gap", "Direction", "service_type"]


def numeric_row_filter(raw: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` text is a number (the ingest rule)."""
    return raw.where(is_numeric(F.col(column)))


def _road_feed(raw: DataFrame, route_col: str, dir_col: str, route_name: str,
               vehicle_name: str) -> DataFrame:
    kept = numeric_row_filter(raw, route_col)
    return kept.select(
        F.to_date("date").alias("Date"),
        narrow_to_int(F.col(route_col), from_text=True).alias(route_name),
        F.col("time").alias("Time"),
        F.col("day").alias("Day"),
        title_case(F.col("location")).alias("Location"),
        F.col("incident").alias("Incident"),
        narrow_to_int(F.col("min_delay")).alias("Min Delay"),
        narrow_to_int(F.col("min_gap")).alias("Min Gap"),
        F.col(dir_col).alias("Direction"),
        narrow_to_int(F.col("vehicle")).alias(vehicle_name),
    )


def bus_delays(bus_raw: DataFrame) -> DataFrame:
    """Cleaned bus incidents: numeric routes only, published names and types."""
    return _road_feed(bus_raw, "route", "direction", "Bus_Route", "Bus_Number")


def streetcar_delays(streetcar_raw: DataFrame) -> DataFrame:
    """Cleaned streetcar incidents: numeric lines only, published names and types."""
    return _road_feed(streetcar_raw, "line", "bound", "Strcar_Route", "Strcar_Number")


def subway_delays_undecoded(subway_raw: DataFrame) -> DataFrame:
    """Cleaned subway incidents with the raw delay ``Code`` kept; every row stays."""
    return subway_raw.select(
        F.to_date("date").alias("Date"),
        F.col("time").alias("Time"),
        F.col("day").alias("Day"),
        title_case(F.col("station")).alias("Station"),
        F.col("code").alias("Code"),
        narrow_to_int(F.col("min_delay")).alias("Min Delay"),
        narrow_to_int(F.col("min_gap")).alias("Min Gap"),
        F.col("bound").alias("Direction"),
        line_name(F.col("line")).alias("Line"),
        narrow_to_int(F.col("vehicle")).alias("Train_Num"),
    )


def delay_code_lookup(code_sheet: DataFrame, null_safe: bool = False) -> DataFrame:
    """The code-to-description lookup from the sheet's two side-by-side blocks.

    The header row (left code equal to the sheet's header marker) is removed
    before the blocks are stacked; by default that filter also removes rows
    whose left code is empty, losing a right-block code beside it.  With
    ``null_safe`` only the header row goes.  Pairs with no code are dropped;
    nothing is trimmed or deduplicated.
    """
    left = F.col("unnamed_2")
    keep = ~left.eqNullSafe(CODE_SHEET_HEADER) if null_safe else left != CODE_SHEET_HEADER
    stacked = stack_column_blocks(
        code_sheet.where(keep),
        [["unnamed_2", "unnamed_3"], ["unnamed_6", "unnamed_7"]],
        ["Delay_Code", "Code_Description"])
    return stacked.where(F.col("Delay_Code").isNotNull())


def subway_delays(subway_raw: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Subway incidents decoded against the lookup on the exact code.

    With the default inner join, rows with unknown or NULL codes are lost;
    ``how="left"`` keeps them with NULL code and description.  A code listed
    twice in the lookup yields two rows either way.
    """
    decoded = lookup_join(subway_delays_undecoded(subway_raw), lookup, "Code", "Delay_Code", how=how)
    return decoded.select(*SUBWAY_COLUMNS)


def road_delays(bus: DataFrame, streetcar: DataFrame, suffix: str = GEOCODE_SUFFIX) -> DataFrame:
    """Bus and streetcar on their shared columns, tagged, with geocodable locations.

    ``suffix`` is appended to every location (', Toronto' by default; the
    exploratory road table uses ', Ontario').
    """
    road = align_and_tag([(bus, "bus"), (streetcar, "streetcar")], order_from=streetcar)
    return road.withColumn("Location", append_suffix(F.col("Location"), suffix))


def all_delays(bus: DataFrame, streetcar: DataFrame, subway: DataFrame) -> DataFrame:
    """All three services on the columns they share, tagged by service."""
    return align_and_tag([(bus, "bus"), (streetcar, "streetcar"), (subway, "subway")],
                         order_from=subway)
