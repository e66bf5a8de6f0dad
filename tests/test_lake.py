"""The lake: round trips, idempotent reruns, one-year reloads and resumed ingests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from delaylens.operators.storing import folders_written_at_once
from delaylens.plans.jobs import DelayTables
from delaylens.sources import lake
from delaylens.sources.raw import BUS, FEEDS


def _feeds(spark, folder):
    t = DelayTables(spark, folder)
    return t, {"bus": t.bus_raw, "streetcar": t.streetcar_raw, "subway": t.subway_raw}


def _counts(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_twice_equals_once_and_round_trips(spark, odd, scratch):
    t, feeds = _feeds(spark, odd)
    once = _counts(lake.ingest_feeds(spark, feeds, scratch))
    twice = _counts(lake.ingest_feeds(spark, feeds, scratch))
    assert once == twice
    stored = lake.lake_scan(spark, scratch, "bus")
    expected = lake.stored_rows(t.bus_raw, BUS).drop("source_file")
    assert stored.exceptAll(expected).count() == 0
    assert expected.exceptAll(stored).count() == 0


def test_quarantine_plus_stored_is_every_raw_row(spark, odd, scratch):
    t, feeds = _feeds(spark, odd)
    lake.ingest_feeds(spark, {"bus": feeds["bus"], "streetcar": feeds["streetcar"]}, scratch)
    aside = lake.read_quarantine(spark, scratch, ["bus", "streetcar"])
    for service, raw in (("bus", t.bus_raw), ("streetcar", t.streetcar_raw)):
        kept = lake.lake_scan(spark, scratch, service).count()
        held = aside.where(F.col("service_type") == service).count()
        assert kept + held == raw.count()


def test_reload_replaces_only_its_year(spark, odd, scratch):
    _, feeds = _feeds(spark, odd)
    before = _counts(lake.ingest_feeds(spark, feeds, scratch))
    other = f"{scratch}/bus_delay_data/year=2021"
    files_before = sorted(os.listdir(other))
    lake.ingest_feed(spark, feeds["bus"], FEEDS["bus"], scratch, years=[2022])
    lake.ingest_feed(spark, feeds["bus"], FEEDS["bus"], scratch, years=[2022])
    assert _counts(lake.stored_counts(spark, scratch, list(feeds))) == before
    assert sorted(os.listdir(other)) == files_before


def test_resume_after_stop_and_torn_write(spark, odd, scratch):
    _, feeds = _feeds(spark, odd)
    expected = _counts(lake.ingest_feeds(spark, feeds, f"{scratch}/clean"))
    root = f"{scratch}/resumed"
    calls = []
    lake.ingest_feeds(spark, feeds, root, load="nightly",
                      stop_requested=lambda: calls.append(1) or len(calls) > 1)
    assert set(lake.completed_years(spark, root, "nightly")) == {"bus"}
    # a write that died before its commit leaves only a staging folder behind
    torn = f"{root}/streetcar_delay_data/.spark-staging-dead/year=2022"
    os.makedirs(torn)
    feeds["streetcar"].limit(3).toPandas().to_parquet(f"{torn}/part-0.parquet")
    lake.ingest_feeds(spark, feeds, root, load="nightly")
    assert _counts(lake.ingest_feeds(spark, feeds, root, load="nightly")) == expected


def test_code_sheet_stays_out_of_subway_scans(spark, odd, scratch):
    t, feeds = _feeds(spark, odd)
    lake.ingest_feeds(spark, {"subway": feeds["subway"]}, scratch)
    lake.store_code_sheet(t.code_sheet, scratch)
    lake.store_code_sheet(t.code_sheet, scratch)
    assert lake.lake_scan(spark, scratch, "subway").count() == t.subway_raw.count()
    stored = lake.read_code_sheet(spark, scratch)
    assert stored.exceptAll(t.code_sheet).count() == 0 and t.code_sheet.exceptAll(stored).count() == 0


def test_drift_tolerant_scan_reads_years_stored_with_other_types(spark, odd, scratch):
    _, feeds = _feeds(spark, odd)
    lake.ingest_feeds(spark, {"bus": feeds["bus"]}, scratch)
    # a year stored by an older writer with delay minutes as double
    drifted = (lake.stored_rows(feeds["bus"], FEEDS["bus"]).where(F.col("year") == 2021)
               .withColumn("min_delay", F.col("min_delay").cast("double")).drop("year"))
    drifted.write.mode("overwrite").parquet(f"{scratch}/bus_delay_data/year=2021")
    plain = lake.lake_scan(spark, scratch, "bus")
    with pytest.raises(Exception):
        plain.agg(F.sum("min_delay")).collect()
    tolerant = lake.lake_scan(spark, scratch, "bus", tolerate_drift=True)
    assert dict(tolerant.dtypes)["min_delay"] == "bigint"
    expected = lake.stored_rows(feeds["bus"], FEEDS["bus"]).drop("source_file")
    assert tolerant.exceptAll(expected.select(*tolerant.columns)).count() == 0
    assert expected.select(*tolerant.columns).exceptAll(tolerant).count() == 0


def test_a_missing_lake_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        lake.lake_scan(spark, f"{scratch}/no-such-lake", "bus")


def test_a_feed_with_nothing_set_aside_reads_as_no_rows(spark, odd, scratch):
    clean = DelayTables(spark, odd).bus_raw.where("route = '52'")
    lake.ingest_feeds(spark, {"bus": clean}, scratch)
    assert lake.read_quarantine(spark, scratch, ["bus"]).count() == 0


def test_a_new_load_does_not_take_an_older_one_for_its_own(spark, odd, scratch):
    bus = DelayTables(spark, odd).bus_raw
    lake.ingest_feeds(spark, {"bus": bus.limit(50)}, scratch, load="monday")
    resumed = _counts(lake.ingest_feeds(spark, {"bus": bus}, scratch, load="tuesday"))
    assert resumed == _counts(lake.ingest_feeds(spark, {"bus": bus}, f"{scratch}/clean"))


def test_a_reload_that_dies_is_redone(spark, odd, scratch, monkeypatch):
    bus = DelayTables(spark, odd).bus_raw
    expected = _counts(lake.ingest_feeds(spark, {"bus": bus}, scratch, load="monday"))

    def dies(*_):
        raise OSError("the cluster is gone")

    with monkeypatch.context() as broken:
        broken.setattr(lake, "stored_rows", dies)
        with pytest.raises(OSError):
            lake.ingest_feed(spark, bus, BUS, scratch, years=[2022])
    assert 2022 not in lake.completed_years(spark, scratch, "monday")["bus"]
    assert _counts(lake.ingest_feeds(spark, {"bus": bus}, scratch, load="monday")) == expected


def test_a_corrected_year_leaves_nothing_of_the_old_one(spark, odd, scratch):
    bus = DelayTables(spark, odd).bus_raw
    lake.ingest_feeds(spark, {"bus": bus}, scratch)
    year = F.col("source_file").contains("2022.xlsx")

    def held():
        return (lake.lake_scan(spark, scratch, "bus", [2022]).count(),
                lake.read_quarantine(spark, scratch, ["bus"]).where(year).count())

    assert all(held())
    lake.ingest_feed(spark, bus.where(year).withColumn("route", F.lit("52")), BUS, scratch, years=[2022])
    assert held() == (bus.where(year).count(), 0)
    lake.ingest_feed(spark, bus.where(year).withColumn("route", F.lit("RAD")), BUS, scratch, years=[2022])
    assert held() == (0, bus.where(year).count())
    lake.ingest_feed(spark, bus.where("false"), BUS, scratch, years=[2022])
    assert held() == (0, 0)


def test_years_are_written_without_sorting_all_rows(spark, scratch):
    """Each task keeps a file per year open, and the session's own setting is as before."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with folders_written_at_once(spark):
        assert int(spark.conf.get(name)) > 1
        spark.range(100).selectExpr("id", "id % 3 as year").write.partitionBy("year").parquet(f"{scratch}/rows")
    assert spark.conf.get(name) == before
    assert spark.read.parquet(f"{scratch}/rows").count() == 100
