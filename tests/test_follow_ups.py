"""As-of join and spread ranks against plain Python over small random incidents."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np

from delaylens.operators import walks
from delaylens.operators.storing import stored
from delaylens.operators.walks import walk_shares
from delaylens.plans import follow_ups

SCHEMA = ("service_type string, route int, day date, minute int, location string, cause string, min_delay bigint, "
          "vehicle bigint")
FIRST = dt.date(2022, 12, 30)


def incidents(rng, service, n, days, minutes):
    """Made-up incidents, some without a day, time, place or delay."""
    def some(value):
        return None if rng.random() < 0.05 else value

    return [(service, some(rng.randint(1, 3)), some(FIRST + dt.timedelta(days=rng.choice(days))), some(rng.choice(minutes)),
             some(rng.choice("abcde")), some(rng.choice("xyz")), some(rng.randint(0, 3)), None) for _ in range(n)]


def moment(row):
    return None if row[2] is None or row[3] is None else dt.datetime.combine(row[2], dt.time()) + dt.timedelta(minutes=row[3])


def test_preceding_incident_equals_searching_all(spark):
    rng = random.Random(1)
    road = incidents(rng, "bus", 300, [0, 1, 2, 5, 9], [0, 5, 10, 11, 1439])
    subway = incidents(rng, "subway", 60, [1, 2, 6], [0, 5, 9, 10, 1439])
    subway += subway[:20]
    last = (lambda v: (v is None, v))
    expected = Counter()
    for row in road:
        at = moment(row)
        earlier = [s for s in subway if at and moment(s) and moment(s) < at]
        best = min(earlier, default=None, key=lambda s: (
            at - moment(s), last(s[6] and -s[6]), last(s[4]), last(s[5])))
        expected[("bus", at, row[4], row[6], *((moment(best), best[4], best[5], best[6]) if best else [None] * 4))] += 1
    got = follow_ups.preceding_subway_incidents(spark.createDataFrame(road, SCHEMA), spark.createDataFrame(subway, SCHEMA))
    assert Counter(tuple(r) for r in got.collect()) == expected
    none = follow_ups.preceding_subway_incidents(spark.createDataFrame(road, SCHEMA), spark.createDataFrame([], SCHEMA))
    assert none.count() == 300 and none.where("subway_time is not null").count() == 0


def shares(nodes, links):
    """The walk's shares by solving the whole system at once."""
    at = {n: i for i, n in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in links.items():
        step[at[dst], at[src]] = weight
    out = step.sum(0)
    step = np.where(out > 0, step / np.where(out > 0, out, 1), 1 / len(nodes))
    right = np.full(len(nodes), 0.15 / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, right)))


def test_spread_rank_equals_solving_the_system(spark):
    rows = incidents(random.Random(2), "bus", 150, [0, 1, 2], range(0, 1440, 90))
    rows = [(*r[:4], r[4] and rng_case(r[4]), *r[5:]) for r in rows]
    timed = [r for r in rows if moment(r) and r[4]]
    order = defaultdict(list)
    for r in timed:
        order[r[1], r[2]].append((r[3], r[4].strip().upper()))
    links = Counter()
    for stops in order.values():
        stops.sort()
        links.update((b, a) for (_, a), (_, b) in zip(stops, stops[1:]) if a != b)
    places = Counter(r[4].strip().upper() for r in timed)
    expected = shares(sorted(places), links)
    got = follow_ups.delay_spread_rank(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.place: r.incidents for r in got} == places
    assert all(abs(r.spread_rank - expected[r.place]) < 1e-9 for r in got)


def rng_case(text):
    return f" {text}" if ord(text) % 2 else text.upper()


def test_walks_solved_in_many_blocks(spark):
    rng = random.Random(3)
    nodes = [f"n{i}" for i in range(30)]
    links = {(a, b): rng.randint(1, 5) for a in nodes[:25] for b in rng.sample(nodes, 3)}
    got = walk_shares(spark.createDataFrame([(n,) for n in nodes], "node string"),
                      spark.createDataFrame([(*k, v) for k, v in links.items()], "src string, dst string, weight bigint"),
                      tolerance=1e-6, block_links=20)
    expected = shares(nodes, links)
    assert sum(abs(r.share - expected[r.node]) for r in got.collect()) < 1e-6


def test_no_incidents(spark):
    assert follow_ups.delay_spread_rank(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_well_mixed_walk_needs_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(walks, "stored", lambda df, label: rounds.append(label) or stored(df, label))
    nodes = [(n,) for n in range(20)]
    links = [(a, b, 1 + a * b % 3) for a in range(20) for b in range(20) if a != b]
    got = walk_shares(spark.createDataFrame(nodes, "node int"), spark.createDataFrame(links, "src int, dst int, weight int"),
                      tolerance=1e-6, block_links=100)
    assert abs(sum(r.share for r in got.collect()) - 1) < 1e-9
    assert rounds.count("walk-visits") <= 15
