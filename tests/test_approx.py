"""Approximate summaries stay inside their error bounds against exact counts."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from delaylens.plans import approx
from delaylens.plans.jobs import DelayTables


def test_percentiles_within_one_percent_of_rank(spark, sf01):
    t = DelayTables(spark, sf01)
    got = {r["service_type"]: r for r in approx.delay_percentiles_approx(t.all).collect()}
    for service in ("bus", "streetcar", "subway"):
        values = sorted(r[0] for r in t.all.where((F.col("service_type") == service)
                                                   & F.col("Min Delay").isNotNull())
                        .select("Min Delay").collect())
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[service][name]
            assert v in values
            at_most = bisect.bisect_right(values, v)
            below = bisect.bisect_left(values, v)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n


def test_distinct_counts_within_bounds(spark, sf01):
    t = DelayTables(spark, sf01)
    exact_loc = {r[0]: r[1] for r in t.road.groupBy("service_type")
                 .agg(F.count_distinct("Location")).collect()}
    for r in approx.distinct_locations_approx(t.road).collect():
        assert abs(r["distinct_locations"] - exact_loc[r["service_type"]]) <= 0.05 * exact_loc[r["service_type"]]
    fleets = {"bus": (t.bus, "Bus_Number"), "streetcar": (t.streetcar, "Strcar_Number"),
              "subway": (t.subway_undecoded, "Train_Num")}
    for r in approx.distinct_vehicles_approx(t.bus, t.streetcar, t.subway_undecoded).collect():
        df, col = fleets[r["service_type"]]
        exact = df.where(F.col(col) != 0).select(col).distinct().count()
        assert abs(r["distinct_vehicles"] - exact) <= 0.02 * exact


def test_frequent_locations_bounds(spark, odd):
    t = DelayTables(spark, odd)
    n = t.road.count()
    counts = {r[0]: r[1] for r in t.road.where(F.col("Location").isNotNull())
              .groupBy("Location").count().collect()}
    got = {r["Location"]: r["est_incidents"] for r in approx.frequent_locations(t.road).collect()}
    assert got
    for loc, c in counts.items():
        if c >= 0.01 * n:
            assert loc in got
        if c < 0.005 * n:
            assert loc not in got
    for loc, est in got.items():
        assert abs(est - counts[loc]) <= 0.005 * n
