"""Location spelling clusters agree with a brute-force check of all pairs."""

from __future__ import annotations

import re


from delaylens.operators.components import connected_components
from delaylens.plans import spelling
from delaylens.plans.jobs import DelayTables


def _normal(s: str) -> str:
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", s.upper().replace(" ", " ")).strip(" ")


def _one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i:] == b[i + 1:]


def _brute_groups(spellings: list[str]) -> dict[str, tuple[str, int]]:
    parent = list(range(len(spellings)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    forms = [_normal(s) for s in spellings]
    for i in range(len(spellings)):
        for j in range(i + 1, len(spellings)):
            a, b = forms[i], forms[j]
            if a == b or (len(a) >= 8 and len(b) >= 8 and _one_edit(a, b)):
                parent[find(i)] = find(j)
    members: dict[int, list[str]] = {}
    for i, s in enumerate(spellings):
        members.setdefault(find(i), []).append(s)
    return {s: (min(ms), len(ms)) for ms in members.values() for s in ms}


def test_matches_brute_force_on_made_up_names(spark):
    # invented place names: a chain linked by single edits, case and space
    # variants, short names that must not link, and a no-break space
    names = ["MAIN ST STATION", "MAIN ST STATIONS", "MAIN SP STATIONS", "main st  station ",
             "Main St Station", "KING/BAY", "KING/BAX", "KING/BAYY", "QUEEN LOOP",
             "QUEEN LOOPS", "ABCDEFGH", "ABCDEFG", "XBCDEFGH", "ZZZZZZZZZZ"]
    df = spark.createDataFrame([(n,) for n in names], "Location string")
    got = {r["Location"]: (r["group_id"], r["group_size"])
           for r in spelling.location_spelling_groups(df).collect()}
    assert got == _brute_groups(names)


def test_matches_brute_force_on_landed_rows(spark, sf001):
    t = DelayTables(spark, sf001)
    spellings = spelling.raw_road_spellings(t.bus_raw, t.streetcar_raw)
    names = [r[0] for r in spellings.collect()]
    got = {r["Location"]: (r["group_id"], r["group_size"])
           for r in spelling.location_spelling_groups(spellings).collect()}
    assert got == _brute_groups(names)


def test_components_of_a_long_chain_and_isolated_nodes(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, n - 1) if i != 150], "src long, dst long")
    nodes = spark.range(n + 5).withColumnRenamed("id", "node")
    comps = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert all(comps[i] == 0 for i in range(151))
    assert all(comps[i] == 151 for i in range(151, n))
    assert all(comps[i] == i for i in range(n, n + 5))


def test_forms_are_varied_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_FORMS", 10)
    forms = spark.createDataFrame([(f"KING STREET {n:03}",) for n in range(200)], "nf string").coalesce(1)
    links = spelling.spelling_links(forms)
    assert links.rdd.getNumPartitions() >= 20
    assert links.where("src != dst").count() > 0
