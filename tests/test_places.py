"""Map layer and hotspot areas: places matched by spelling, neighbours chained into areas."""

from __future__ import annotations

import math
from collections import Counter

from delaylens.plans import jobs, places


def test_places_match_by_case_and_white_space_only(spark):
    points = spark.createDataFrame(
        [(1, "King  St ", 1.0, 2.0), (2, "KING ST", 3.0, 4.0), (3, "Queen", None, 1.0), (4, "Quiet", 0.0, 0.0)],
        "place_id bigint, place string, latitude double, longitude double")
    rows = spark.createDataFrame([("king st", 5), ("King St", None), ("Queen", 7), (None, None)],
                                 "location string, min_delay bigint")
    got = {tuple(r) for r in places.delay_map_layer(rows, points).collect()}
    assert got == {(1, "King  St ", 1.0, 2.0, 2, 5), (None, None, None, None, 2, 7)}


def _metres(a, b):
    (la, lo), (lb, lp) = [[math.radians(x) for x in (p.latitude, p.longitude)] for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def _areas(points):
    """Lowest place of each place's area, by spreading over all pairs."""
    area = {p.place_id: p.place_id for p in points}
    links = [(a.place_id, b.place_id) for a in points for b in points if a is not b and _metres(a, b) <= 200]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if area[a] < area[b]:
                area[b], changed = area[a], True
    return area


def test_areas_equal_all_pairs(spark, sf001):
    layer = [r for r in jobs.delay_map_layer(spark, sf001).collect() if r.place_id is not None]
    area = _areas(layer)
    got = {r.area_id: r for r in jobs.hotspot_areas(spark, sf001).collect()}
    assert set(got) == set(area.values()) and len(got) < len(layer)
    for area_id, row in got.items():
        own = [p for p in layer if area[p.place_id] == area_id]
        assert (row.places, row.incidents) == (len(own), sum(p.incidents for p in own))
        delays = [p.total_delay for p in own if p.total_delay is not None]
        assert row.total_delay == (sum(delays) if delays else None)
        assert math.isclose(row.latitude, sum(p.latitude for p in own) / len(own))


def test_many_places_on_one_point_need_few_links(spark):
    layer = spark.range(3000).selectExpr("id place_id", "43.0 latitude", "-79.0 longitude").unionByName(
        spark.createDataFrame([(9000, 43.0015, -79.0), (9001, 43.01, -79.0)], "place_id bigint, latitude double, longitude double"))
    links = places._links(layer, 200.0)
    assert links.count() == 3000 and links.where("src = 9000 or dst = 9000").count() == 1


def test_areas_across_the_date_line(spark):
    layer = spark.createDataFrame([(1, 0.0, 179.9999, 1, 1), (2, 0.0, -179.9999, 1, None), (3, 89.99999, 0.0, 1, 1),
                                   (4, 89.99999, 180.0, 1, 1), (5, 0.0, 0.0, 1, None)],
                                  "place_id bigint, latitude double, longitude double, incidents bigint, total_delay bigint")
    got = {(r.area_id, r.places, r.total_delay) for r in places.hotspot_areas(layer).collect()}
    assert got == {(1, 2, 1), (3, 2, 2), (5, 1, None)}


def test_candidates_equal_all_pairs(spark, sf001):
    """Every unplaced location against every listed place, by the weights of shared three-character runs."""
    def form(text):
        return " ".join(text.upper().replace("\u00a0", " ").split())

    points = [(1, "King St"), (2, "KING  ST AND QUEEN AVE"), (3, "Queen Ave"), (4, "king st"), (5, "Ab"), (6, None), (7, "Dock")]
    points = spark.createDataFrame([(i, p, None if i == 7 else 1.0, 1.0) for i, p in points],
                                   "place_id bigint, place string, latitude double, longitude double")
    notes = ["King St", "long note: bus held at  king st and queen ave until noon", "KING STREET", "queen", "ab", "Dock", "", None, "Queen Ave."]
    made_up = spark.createDataFrame([(n,) for n in notes + notes[:3]], "location string")
    landed = jobs.DelayTables(spark, sf001)
    for incidents, listed in ((made_up, points), (landed.incidents("bus", "streetcar").select("location"),
                                                  spark.read.parquet(f"{sf001}/place_points.parquet"))):
        entries = {}
        for p in sorted(listed.collect(), key=lambda p: p.place_id):
            if None not in (p.place, p.latitude, p.longitude):
                entries.setdefault(form(p.place), p)
        grams = {f: {f[i:i + 3] for i in range(len(f) - 2)} for f in entries}
        held = Counter(g for own in grams.values() for g in own)
        seen = Counter(form(r.location) for r in incidents.collect() if r.location is not None)
        expected = set()
        for place in set(seen) - set(entries):
            has, found = {place[i:i + 3] for i in range(len(place) - 2)}, []
            for f, own in grams.items():
                weight = {g: math.log(len(entries) / held[g]) for g in own}
                similarity = round(sum(w for g, w in weight.items() if g in has) / (sum(weight.values()) or math.inf), 6)
                if similarity >= 0.6:
                    found.append((-similarity, entries[f].place_id, entries[f].place))
            expected |= {(place, rank, i, p, -s, seen[place]) for rank, (s, i, p) in enumerate(sorted(found)[:3], 1)}
        assert {tuple(r) for r in places.unplaced_location_candidates(incidents, listed).collect()} == expected and expected


def test_many_pairs_of_few_places_are_dealt_out(spark, monkeypatch):
    """Made-up locations, all of them like all places, so that small tables make many pairs."""
    points = spark.createDataFrame([(n, f"KINGSTON ROAD {n:03}", 43.0, -79.0) for n in range(40)],
                                   "place_id bigint, place string, latitude double, longitude double")
    incidents = spark.createDataFrame([(f"kingston road {n:03} x",) for n in range(40)], "location string")
    whole = sorted(places.unplaced_location_candidates(incidents, points).collect())
    monkeypatch.setattr(places, "TASK_PAIRS", 200)
    assert sorted(places.unplaced_location_candidates(incidents, points).collect()) == whole != []
