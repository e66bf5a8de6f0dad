"""Held-out quality of the long-delay scores and the monthly forecast."""

from __future__ import annotations

from pyspark.sql import functions as F

from delaylens.plans import learn, reports
from delaylens.plans.jobs import DelayTables


def _auc(rows) -> float:
    """Area under the ROC curve; tied scores count half."""
    pos = [p for p, y in rows if y]
    neg = [p for p, y in rows if not y]
    scored = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    rank_sum, i = 0.0, 0
    while i < len(scored):
        j = i
        while j < len(scored) and scored[j][0] == scored[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if scored[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_classifier_scores_every_test_row_with_useful_ranking(spark, sf01):
    t = DelayTables(spark, sf01)
    out = learn.long_delay_classifier(t.road)
    test_rows = t.road.where(F.col("Date").isNotNull() & F.col("Min Delay").isNotNull()
                             & (F.col("Date") >= F.lit("2023-01-01").cast("date"))).count()
    rows = [(r["probability"], r["label"]) for r in out.select("probability", "label").collect()]
    assert len(rows) == test_rows
    assert all(0.0 <= p <= 1.0 for p, _ in rows)
    assert _auc(rows) >= 0.65


def test_forecast_error_and_history_only(spark, sf01):
    t = DelayTables(spark, sf01)
    fc = learn.monthly_incident_forecast(t.all)
    actual = reports.monthly_counts(t.all)
    joined = fc.join(actual, ["service_type", "month"]).where(F.col("incidents") > 0)
    errors = [abs(r["forecast"] - r["incidents"]) / r["incidents"] for r in joined.collect()]
    assert len(errors) == 18 and sum(errors) / len(errors) <= 0.20
    history_only = t.all.where(F.col("Date") < F.lit("2023-01-01").cast("date"))
    again = learn.monthly_incident_forecast(history_only)
    assert sorted(map(tuple, fc.collect())) == sorted(map(tuple, again.collect()))


def test_a_history_without_long_delays_or_incidents_still_scores(spark, sf001):
    road = DelayTables(spark, sf001).road
    new = F.col("Date") >= F.lit("2023-01-01").cast("date")
    for history in (F.col("Min Delay") < 30, F.lit(False)):
        out = learn.long_delay_classifier(road.where(new | history))
        assert out.where("probability between 0 and 1").count() == road.where(
            new & F.col("Min Delay").isNotNull()).count()
