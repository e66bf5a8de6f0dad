"""Itemsets, change points and survival against enumeration and hand-worked examples."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from delaylens.plans import patterns
from tests.test_follow_ups import SCHEMA

DAY = dt.date(2022, 3, 1)


def test_itemsets_equal_counting_all_subsets(spark):
    rng = random.Random(5)
    rows = [("bus", 1, DAY + dt.timedelta(days=rng.randint(0, 9)), None, rng.choice(["King  St", "KING ST", "Queen ", None]),
             rng.choice(["Mechanical", "MECHANICAL ", "Security", "Diversion", "Held", None]), 1, None) for _ in range(60)]
    held = defaultdict(set)
    for row in rows:
        if row[4] and row[5]:
            held[" ".join(row[4].upper().split()), row[2]].add(row[5].strip().upper())
    causes = sorted(set().union(*held.values()))
    counts = {s: sum(set(s) <= day for day in held.values()) for k in range(1, 6) for s in combinations(causes, k)}
    for support in (0.1, 0.5):
        expected = {s: (n, n / len(held), n / max(counts[c,] for c in s)) for s, n in counts.items()
                    if n and n / len(held) >= support}
        got = patterns.cause_itemsets(spark.createDataFrame(rows + rows, SCHEMA), support).collect()
        assert {tuple(r.causes): tuple(r)[1:] for r in got} == expected and expected
    assert patterns.cause_itemsets(spark.createDataFrame([], SCHEMA)).collect() == []


def test_periods_equal_trying_every_cut():
    rng = np.random.default_rng(6)
    for _ in range(150):
        values = rng.choice([0, 0.25, 0.5, 1], rng.integers(1, 10)) if rng.random() < 0.5 else rng.random(rng.integers(1, 10))
        n = len(values)
        price = math.log(n) * np.mean(np.diff(values) ** 2) if n > 1 else 0
        options = []
        for k in range(n):
            for cuts in combinations(range(1, n), k):
                parts = np.split(values, cuts)
                options.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + k * price, k, cuts))
        least = min(options)[0]
        assert patterns.periods(values) == [0, *min(o[1:] for o in options if o[0] <= least + 1e-9)[1]]


def test_a_planted_shift_is_found(spark):
    """A tenth of the delays is long until day 40, then most are; the route's median is a short one."""
    rng = random.Random(7)
    rows = []
    for day in range(80):
        for _ in range(20):
            long = rng.random() < (0.1 if day < 40 else 0.7)
            rows.append(("bus", 7, DAY + dt.timedelta(days=day), None, None, None, 30 if long else 5, None))
    rows += [("bus", route, day, None, None, None, 3, None) for route, day in ((8, DAY), (None, DAY), (9, None))]
    got = patterns.route_change_points(spark.createDataFrame(rows + rows, SCHEMA)).collect()
    seven = sorted(r for r in got if r.route == 7)
    assert [r.first_day for r in seven] == [DAY, DAY + dt.timedelta(days=40)] and [r.days for r in seven] == [40, 40]
    assert sorted((tuple(r) for r in got if r.route != 7), key=repr) == [(8, DAY, DAY, 1, 0.0), (None, DAY, DAY, 1, 0.0)]


def test_survival_by_hand(spark):
    """Waits of bus 1: 2 and 3 days, then 5 to the last day; bus 2: 3 days, then 7; bus 3: only the last day."""
    days = {1: [0, 2, 5], 2: [0, 3], 3: [10], 0: [4], None: [4]}
    rows = [("bus", 1, DAY + dt.timedelta(days=d), None, None, None, 1, bus) for bus, seen in days.items() for d in seen]
    rows += [("bus", 1, None, None, None, None, 1, 1), ("subway", None, DAY, None, None, None, 1, 1)]
    got = patterns.vehicle_failure_survival(spark.createDataFrame(rows + rows, SCHEMA)).collect()
    assert sorted((r.service_type, r.days, r.at_risk, r.ended, round(r.survival, 9)) for r in got) == [
        ("bus", 2, 5, 1, 0.8), ("bus", 3, 4, 2, 0.4)]
