"""Publishing only new workbooks: rows are added to the five tables once per workbook.

The table ``published_workbooks`` is the record of it.  A load first notes
its workbooks together with the size that each table has before it, then
appends to one table after another, and notes its end.  A load that was
stopped is finished by the next run: a table that still has its noted size
lacks the load's rows, and one that has grown by them is left alone.  One
publishing job may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.plans.refresh import PUBLISHED, published_rows
from delaylens.sources.warehouse import Warehouse

#: (load, source_file, sizes, ended): a row per workbook when a load starts, and one with ``ended`` when it is over.
WORKBOOK_LOG = "published_workbooks"


def _workbooks(raws: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [raw.select("source_file") for raw in raws.values()]).distinct()


def _named(log: DataFrame) -> tuple[DataFrame, Column]:
    """The log's workbooks and the condition that joins a row to its own."""
    return log.select(F.col("source_file").alias("_logged")), F.col("source_file").eqNullSafe(F.col("_logged"))


def _sizes(warehouse: Warehouse) -> dict[str, int]:
    return {r["table_name"]: r["row_count"] for r in warehouse.row_counts(PUBLISHED).collect()}


def _size_map(sizes: Mapping[str, int]) -> Column:
    return F.create_map(*[x for name, rows in sizes.items() for x in (F.lit(name), F.lit(rows).cast("bigint"))])


def _note_start(workbooks: DataFrame, sizes: Mapping[str, int], warehouse: Warehouse) -> str:
    load = uuid.uuid4().hex
    noted = _size_map(sizes)
    # one file, so that a load is noted as a whole or not at all
    warehouse.append(workbooks.select(F.lit(load).alias("load"), "source_file", noted.alias("sizes"),
                                      F.lit(False).alias("ended")).coalesce(1), WORKBOOK_LOG)
    return load


def _note_end(load: str, warehouse: Warehouse) -> None:
    end = warehouse.spark.createDataFrame([(load, None, None, True)],
                                          "load string, source_file string, sizes map<string,bigint>, ended boolean")
    warehouse.append(end.coalesce(1), WORKBOOK_LOG)


def note_published(raws: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    """Record that the tables hold all workbooks of ``raws``, as after a full refresh from them."""
    _note_end(_note_start(_workbooks(raws), _sizes(warehouse), warehouse), warehouse)


def _append_load(load: str, before: Mapping[str, int], raws: Mapping[str, DataFrame], code_sheet: DataFrame,
                 warehouse: Warehouse) -> None:
    own = warehouse.read(WORKBOOK_LOG).where((F.col("load") == load) & ~F.col("ended"))
    new = {s: raw.join(*_named(own), "left_semi") for s, raw in raws.items()}
    rows = published_rows(new, code_sheet)
    now = _sizes(warehouse)
    for name, added in rows.items():
        if now[name] == before[name]:
            warehouse.append(added, name)
        elif now[name] != before[name] + added.count():
            raise RuntimeError(f"{name} has {now[name]} rows, which an append from {before[name]} does not explain; "
                               "refresh the tables in full")
    _note_end(load, warehouse)


def publish_new_workbooks(raws: Mapping[str, DataFrame], code_sheet: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the rows of workbooks not published yet; each table's size before and after, and the rows added.

    ``raws`` holds the sheet rows per service.  The workbook decides whether
    a row is new, not its date; rows without one count as one workbook.  The tables and their record must exist (see
    ``note_published``).
    """
    at_start = _sizes(warehouse)
    log = warehouse.read(WORKBOOK_LOG)
    stopped = (log.groupBy("load").agg(F.count_if("ended").alias("ends"),
                                       F.first("sizes", ignorenulls=True).alias("sizes"))
               .where("ends = 0").collect())  # at most one: a run finishes it before it starts another
    for load in stopped:
        _append_load(load["load"], load["sizes"], raws, code_sheet, warehouse)
    new = _workbooks(raws).join(*_named(log.where("not ended")), "left_anti")
    if not new.isEmpty():
        before = _sizes(warehouse)
        _append_load(_note_start(new, before, warehouse), before, raws, code_sheet, warehouse)
    return (warehouse.row_counts(PUBLISHED).withColumn("rows_before", _size_map(at_start)[F.col("table_name")])
            .select("table_name", "rows_before", (F.col("row_count") - F.col("rows_before")).alias("rows_added"),
                    "row_count"))
