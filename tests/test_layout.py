"""Clustered files: all rows unchanged, and filters on a day or route open few files."""

from __future__ import annotations

from statistics import mean

from delaylens.plans import jobs
from delaylens.sources import lake, layout
from delaylens.sources.raw import BUS


def test_filters_open_few_files(spark, sf01):
    files = jobs.lake_clustered_layout(spark, sf01).collect()
    rows = jobs.DelayTables(spark, sf01).incidents("bus")
    assert len(files) <= 64 and sum(f.rows for f in files) == rows.count()
    days, routes = ({r[0] for r in rows.select(c).distinct().collect()} - {None} for c in ("day", "route"))
    assert mean(sum(f.first_day <= d <= f.last_day for f in files) for d in days) <= 0.3 * len(files)
    assert mean(sum(f.first_route <= r <= f.last_route for f in files) for r in routes) <= 0.3 * len(files)


def test_rows_are_unchanged(spark, odd, scratch):
    rows = lake.stored_rows(jobs.DelayTables(spark, odd).bus_raw, BUS).drop("year")
    for files in (1, 10):
        layout.write_clustered(rows, f"{scratch}/{files}", "date", "route", files)
        back = spark.read.parquet(f"{scratch}/{files}")
        assert layout.file_ranges(back, "date", "route").count() <= files
        back = back.select(*rows.columns)
        assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()
