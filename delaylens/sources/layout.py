"""A file layout in which a filter on a day or on a route opens few files.

Rows are dealt to the cells of a grid: slices of days, and in each of them
slices of routes, with about as many rows each.  Every cell is one file whose
Parquet statistics cover few days and few routes, so that readers skip the
others.  Whole days and whole routes stay together, as a cut through one would
make a filter open both sides.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions import narrow_to_int
from delaylens.operators.storing import folders_written_at_once, stored

CELL = "cell"


def _sliced(counts: DataFrame, key: str, slices: int, within: list[str], name: str) -> DataFrame:
    """``counts`` (one row per key and ``within``) with the slice, from 0, that each key belongs to."""
    groups = Window.partitionBy(*within)
    up_to = groups.orderBy(F.asc_nulls_first(key)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.sum("rows").over(up_to) - F.col("rows") / 2
    return counts.withColumn(name, F.floor(middle * slices / F.sum("rows").over(groups)).cast("int"))


def write_clustered(rows: DataFrame, path: str, day: str, route: str, files: int = 64) -> None:
    """Write ``rows`` as at most ``files`` files, clustered by the day of one column and the number in another.

    Choose ``files`` so that one holds a few hundred megabytes, as a task
    writes each.  Missing days and routes go first.  The folders of the cells
    add a column ``cell``; all other columns are written as they are.
    """
    slices = max(1, math.isqrt(files))
    keyed = rows.withColumns({"_day": F.to_date(day), "_route": narrow_to_int(F.col(route), from_text=True)})
    # one row per day and route of the calendar and network, however many rows there are
    counts = stored(keyed.groupBy("_day", "_route").agg(F.count(F.lit(1)).alias("rows")), "layout-counts")
    days = _sliced(counts.groupBy("_day").agg(F.sum("rows").alias("rows")), "_day", slices, [], "_days")
    in_days = counts.join(days.select(F.col("_day").alias("of"), "_days"), F.col("_day").eqNullSafe(F.col("of")))
    routes = _sliced(in_days.groupBy("_days", "_route").agg(F.sum("rows").alias("rows")), "_route", files // slices,
                     ["_days"], "_routes")
    cells = in_days.select("_days", F.col("_day").alias("in_day"), F.col("_route").alias("in_route")).join(
        routes.select(F.col("_days").alias("of"), F.col("_route").alias("of_route"), "_routes"),
        F.col("_days").eqNullSafe(F.col("of")) & F.col("in_route").eqNullSafe(F.col("of_route")))
    cells = stored(cells.select("in_day", "in_route", (F.col("_days") * (files // slices) + F.col("_routes")).alias(CELL)), "layout-cells")
    placed = keyed.join(cells, F.col("_day").eqNullSafe(F.col("in_day")) & F.col("_route").eqNullSafe(F.col("in_route")))
    # a task per cell; hashed, several cells would meet in one task
    with folders_written_at_once(rows.sparkSession):
        placed.select(*rows.columns, CELL).repartitionById(files, CELL).write.partitionBy(CELL).parquet(path)


def file_ranges(rows: DataFrame, day: str, route: str) -> DataFrame:
    """Per file of a table just read: its rows and the days and route numbers they span."""
    name = F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+)$", 1)
    number = narrow_to_int(F.col(route), from_text=True)
    return rows.groupBy(name.alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.to_date(day)).alias("first_day"), F.max(F.to_date(day)).alias("last_day"),
        F.min(number).alias("first_route"), F.max(number).alias("last_route"))
