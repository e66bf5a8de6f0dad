"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one ordered window holds on average, whatever the size of a group.
CELL_ROWS = 20_000


def numbered(rows: DataFrame, group: str, by: list[str], name: str) -> DataFrame:
    """``rows`` with a long column ``name``: 0, 1, 2, ... within each value of ``group``.

    A group is cut into cells by a hash of the columns ``by``, which should
    tell its rows apart.  Rows are numbered within their cell and start
    after the rows of the group's earlier cells, so one group may hold all
    rows.  ``rows`` is read three times and should be a stored table.
    ``group`` must not be null.  An empty table stays empty.
    """
    cells = rows.count() // CELL_ROWS + 1
    celled = rows.withColumn("_cell", F.pmod(F.xxhash64(*by), F.lit(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (celled.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_rows"))
              .select(group, "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_cell").orderBy(*by)
    return (celled.withColumn("_place", F.row_number().over(within) - 1)
            .join(starts, [group, "_cell"])
            .withColumn(name, F.col("_start") + F.col("_place"))
            .drop("_cell", "_start", "_place"))
