"""Ranges answered from daily summaries stay within the error of the sketches."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from delaylens.plans import jobs, summaries


def check(answers, rows):
    exact = defaultdict(list)
    for r in rows:
        exact[r.service_type].append(r)
    for a in answers:
        inside = [r for r in exact[a.service_type] if a.first_day <= r.day <= a.last_day]
        delays = [r.min_delay for r in inside if r.min_delay is not None]
        places = len({r.location for r in inside} - {None})
        assert a.incidents == len(inside)
        assert abs(a.distinct_locations - places) <= max(1, 0.05 * places)
        for q, value in ((0.5, a.p50), (0.9, a.p90)):
            if delays:
                assert value in delays
                assert sum(d <= value for d in delays) >= (q - 0.02) * len(delays)
                assert sum(d < value for d in delays) <= (q + 0.02) * len(delays)
            else:
                assert value is None


def test_calendar_ranges_of_the_landed_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = jobs.DelayTables(spark, folder).incidents("bus", "streetcar").where("day is not null").collect()
        answers = jobs.delay_summary_cube(spark, folder).collect()
        check(answers, rows)
        assert {(a.service_type, a.first_day) for a in answers} >= {(r.service_type, r.day.replace(day=1)) for r in rows}


def test_any_range_and_a_day_without_delays(spark):
    day = dt.date(2022, 1, 31)
    rows = [("bus", day, None, "a"), ("bus", day + dt.timedelta(days=1), 5, None), ("bus", day + dt.timedelta(days=9), 7, "b")]
    incidents = spark.createDataFrame(rows + rows[:1], "service_type string, day date, min_delay bigint, location string")
    daily = summaries.daily_summaries(incidents)
    ranges = spark.createDataFrame([(day, day), (day, day + dt.timedelta(days=1)), (day, day), (day.replace(year=2000), day.replace(year=2001))],
                                   "first_day date, last_day date")
    got = {(r.first_day, r.last_day): tuple(r)[3:] for r in summaries.summarise_ranges(daily, ranges).collect()}
    assert got == {(day, day): (2, None, None, 1), (day, day + dt.timedelta(days=1)): (3, 5, 5, 1)}


def test_summaries_stay_small(spark):
    many = spark.range(300_000).selectExpr("'bus' service_type", "date'2022-01-01' day", "id min_delay", "string(id) location")
    row = summaries.daily_summaries(many).first()
    assert row.incidents == 300_000 and len(row.delay_sketch) + len(row.location_sketch) < 60_000
