"""Streams over feeds split into several micro-batches agree with the batch plans."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from delaylens.plans import reports
from delaylens.plans.jobs import DelayTables
from delaylens.sources.raw import FEEDS
from delaylens.streaming import daily_counts, hotspot_alerts, joint_disruptions, monthly_totals
from delaylens.streaming.feeds import stream_feed, stream_landed_tables


def _split_streams(spark, t, scratch, parts=4):
    streams = {}
    for service, raw in (("bus", t.bus_raw), ("streetcar", t.streetcar_raw), ("subway", t.subway_raw)):
        folder = f"{scratch}/in/{service}"
        raw.repartition(parts).write.parquet(folder)
        streams[service] = stream_feed(spark, folder, service, "*.parquet", max_files_per_trigger=1)
    return streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_monthly_totals_equal_the_batch_report(spark, odd, scratch):
    t = DelayTables(spark, odd)
    got = monthly_totals.run_monthly_totals(spark, _split_streams(spark, t, scratch), t.lookup,
                                            f"{scratch}/out", f"{scratch}/ckpt")
    assert spark.read.parquet(f"{scratch}/out").select("epoch").distinct().count() > 1
    want = reports.delay_by_month(t.all)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_hotspot_alerts_are_raised_once_and_end_with_final_counts(spark, odd, scratch):
    t = DelayTables(spark, odd)
    got = hotspot_alerts.run_hotspot_alerts(spark, _split_streams(spark, t, scratch),
                                            f"{scratch}/out", f"{scratch}/ckpt", threshold=3)
    want = (t.road.where(F.col("Location").isNotNull() & F.col("Date").isNotNull())
            .groupBy("Location", "Date").agg(F.count(F.lit(1)).alias("incidents"))
            .where(F.col("incidents") >= 3))
    assert want.count() > 0
    assert _rows(got) == _rows(want)
    log = hotspot_alerts.alert_log(spark, f"{scratch}/out")
    assert log.count() == want.count()
    assert log.select("Location", "Date").distinct().count() == want.count()


def test_daily_counts_never_exceed_the_true_counts(spark, odd, scratch):
    t = DelayTables(spark, odd)
    got = daily_counts.run_daily_counts(spark, _split_streams(spark, t, scratch),
                                        f"{scratch}/out", f"{scratch}/ckpt", "3 days")
    truth = (t.all.where(F.col("Date").isNotNull()).groupBy("service_type", F.col("Date").alias("day"))
             .agg(F.count(F.lit(1)).alias("true_incidents")))
    joined = got.join(truth, ["service_type", "day"], "left")
    assert got.count() > 0
    assert joined.where(F.col("true_incidents").isNull()).count() == 0
    assert joined.where(F.col("incidents") > F.col("true_incidents")).count() == 0
    assert got.groupBy("service_type", "day").count().where(F.col("count") > 1).count() == 0


def test_restart_from_checkpoint_adds_only_new_files(spark, odd, scratch):
    t = DelayTables(spark, odd)
    halves = {}
    for service, raw in (("bus", t.bus_raw), ("streetcar", t.streetcar_raw), ("subway", t.subway_raw)):
        halves[service] = raw.randomSplit([0.5, 0.5], seed=7)
        halves[service][0].write.parquet(f"{scratch}/in/{service}")

    def run():
        streams = {s: stream_feed(spark, f"{scratch}/in/{s}", s, "*.parquet", max_files_per_trigger=2)
                   for s in halves}
        return monthly_totals.run_monthly_totals(spark, streams, t.lookup, f"{scratch}/out",
                                                 f"{scratch}/ckpt")

    run()
    for service, (_, second) in halves.items():
        second.write.mode("append").parquet(f"{scratch}/in/{service}")
    got = run()
    want = reports.delay_by_month(t.all)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_tables_stream_alike_as_one_file_and_as_a_folder(spark, odd, scratch):
    t = DelayTables(spark, odd)
    t.bus_raw.repartition(3).write.parquet(f"{scratch}/bus_delay_raw.parquet")
    counts = []
    for at, folder in enumerate((odd, scratch)):
        stream = stream_landed_tables(spark, folder, ["bus"])["bus"]
        query = (stream.writeStream.format("memory").queryName(f"landed_{at}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        counts.append(spark.table(f"landed_{at}").count())
    assert counts == [t.bus_raw.count()] * 2


def test_joint_disruptions_in_any_split(spark, scratch):
    """Made-up incidents of both feeds, in order of day, each feed in its own number of files."""
    rng = random.Random(9)
    first = dt.datetime(2022, 12, 30)
    clocks = {m: f"{m // 60 % 12 or 12}:{m % 60:02}:00 {'AM' if m < 720 else 'PM'}" for m in (0, 1, 20, 30, 31, 700, 730, 1410, 1439)}
    rows, seen = {}, {}
    for service, column in (("bus", "route"), ("streetcar", "line")):
        found = [(first + dt.timedelta(days=rng.randint(0, 5)), rng.choice(list(clocks)), rng.choice(["King St", "KING  ST ", "Queen"]))
                 for _ in range(120)]
        seen[service] = Counter((" ".join(p.upper().split()), d + dt.timedelta(minutes=m)) for d, m, p in found)
        found = [(d, "1", clocks[m], p) for d, m, p in sorted(found, key=lambda r: r[0])]
        rows[service] = (column, [*found, (first + dt.timedelta(days=5), "1", "soon", "Queen"), (first + dt.timedelta(days=5), "RAD", "1:00:00 AM", "Queen")])
    near = dt.timedelta(minutes=30)
    expected = {}
    for (place, at), n in seen["bus"].items():
        others = sum(m for (p, t), m in seen["streetcar"].items() if p == place and abs(t - at) <= near)
        if others:
            expected[place, at] = (n, others)

    for split in ({"bus": 1, "streetcar": 1}, {"bus": 2, "streetcar": 5}):
        streams, root = {}, f"{scratch}/{split['bus']}"
        for service, (column, found) in rows.items():
            names = [f.name for f in FEEDS[service].schema.fields]
            size = -(-len(found) // split[service])
            for start in range(0, len(found), size):
                part = [tuple(dict(zip(("date", column, "time", "location"), r)).get(n) for n in names) for r in found[start:start + size]]
                spark.createDataFrame(part, FEEDS[service].schema).coalesce(1).write.mode("append").parquet(f"{root}/in/{service}")
            streams[service] = stream_feed(spark, f"{root}/in/{service}", service, "*.parquet", max_files_per_trigger=1)
        got = joint_disruptions.run_joint_disruptions(spark, streams, f"{root}/out", f"{root}/ckpt")
        assert {(r.place, r.bus_time): (r.bus_incidents, r.streetcar_incidents) for r in got.collect()} == expected
        # another run finds nothing new and changes nothing
        again = joint_disruptions.run_joint_disruptions(spark, streams, f"{root}/out", f"{root}/ckpt")
        assert again.count() == len(expected) > 0


def test_nothing_joint(spark, scratch):
    streams = {}
    for service in ("bus", "streetcar"):
        spark.createDataFrame([], FEEDS[service].schema).coalesce(1).write.parquet(f"{scratch}/{service}")
        streams[service] = stream_feed(spark, f"{scratch}/{service}", service, "*.parquet")
    assert joint_disruptions.run_joint_disruptions(spark, streams, f"{scratch}/out", f"{scratch}/ckpt").count() == 0


def test_joint_disruptions_keep_only_what_may_still_match(spark, scratch):
    """Made-up incidents, all in one batch: those of the last day remain for the next one, whatever the batch held."""
    streams, days = {}, [dt.datetime(2022, 1, 1) + dt.timedelta(days=n) for n in range(20)]
    for service, column in (("bus", "route"), ("streetcar", "line")):
        names = [f.name for f in FEEDS[service].schema.fields]
        rows = [tuple({"date": d, column: "1", "time": "9:05:00 AM", "location": "King"}.get(n) for n in names) for d in days]
        spark.createDataFrame(rows, FEEDS[service].schema).coalesce(1).write.parquet(f"{scratch}/{service}")
        streams[service] = stream_feed(spark, f"{scratch}/{service}", service, "*.parquet")
    got = joint_disruptions.run_joint_disruptions(spark, streams, f"{scratch}/out", f"{scratch}/ckpt")
    assert got.count() == len(days)
    kept = spark.read.parquet(f"{scratch}/out/kept/batch-0")
    assert {r.at.day for r in kept.collect()} == {19, 20} and kept.count() == 4
