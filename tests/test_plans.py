"""Plan shapes: per-row tables never shuffle, decoding broadcasts the small lookup."""

from __future__ import annotations

from delaylens.plans.jobs import DelayTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaned_and_combined_road_tables_do_not_shuffle(spark, sf001):
    t = DelayTables(spark, sf001)
    for df in (t.bus, t.streetcar, t.road, t.subway_undecoded):
        assert "Exchange" not in _plan(df)


def test_subway_decoding_broadcasts_the_lookup(spark, sf001):
    plan = _plan(DelayTables(spark, sf001).subway)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    from delaylens.plans import reports
    plan = _plan(reports.count_by_service(DelayTables(spark, sf001).road))
    schemas = [part.split()[0].rstrip(",") for part in plan.split("ReadSchema: ")[1:]]
    assert sorted(schemas) == ["struct<line:string>", "struct<route:string>"]


WRITING_JOBS = {"ingest_feeds_to_lake", "ingest_code_sheet", "lake_scan", "reload_one_year",
                "resume_ingest_after_stop", "non_numeric_route_quarantine", "refresh_tables",
                "refresh_tables_append", "end_to_end_refresh", "stream_monthly_delay_totals",
                "stream_hotspot_alerts", "stream_watermarked_daily_counts", "long_delay_classifier",
                "location_spelling_groups"}


def test_no_report_plans_a_cross_join_or_python_rows(spark, sf001):
    import inspect

    from delaylens.plans import jobs
    names = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITING_JOBS]
    assert len(names) > 50
    for name in names:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert node not in plan, (name, node)
