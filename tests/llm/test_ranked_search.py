"""The ranked search equals scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from delaylens.llm import ranked_search
from delaylens.llm.ranked_search import index_documents, search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_all, length = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * n_all // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * held[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text)), i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "été", "ÀB", "z😀", "k9"]
    shares = 1 / np.arange(1, len(vocabulary) + 1)
    docs = [(i, rng.choice([" ", ", ", "_"]).join(rng.choices(vocabulary, shares, k=rng.randint(1, 60)))) for i in range(3000)]
    docs += [(3000, None), (3001, ""), (3002, "?!"), (3003, "w1 " * 70_000), (3004, "w300"), (3005, "w300")]
    docs += [docs[7], docs[7], (None, docs[7][1])]
    rng.shuffle(docs)
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(25)]
    items += [(30, None), (31, "..."), (32, "unknown"), (33, "W300 w300"), (34, "w0"), items[2], (3, "w5 w6"), (None, "w7")]
    return docs, items


@pytest.mark.parametrize("shard", [100, 16_384])
def test_equal_to_scoring_all(spark, corpus, shard, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", shard)
    docs, items = corpus
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, shard int").repartition(2)
    index = index_documents(table)
    for k in (1, 20):
        got = search(index, spark.createDataFrame(items, "item_id long, text string"), k).collect()
        assert sorted((tuple(r) for r in got), key=repr) == brute_force(docs, items, k)


def test_blocks_that_cannot_matter_stay_packed(corpus, monkeypatch):
    """A rare term decides; most blocks of a frequent one are never unpacked."""
    read = []
    unpack = ranked_search._Postings.unpack
    monkeypatch.setattr(ranked_search._Postings, "unpack", lambda self, wanted: (read.extend(wanted), unpack(self, wanted)))
    size = 20_000
    texts = [b"common rare" if i % 1000 == 0 else b"common filler" for i in range(size)]
    rows = ranked_search._shard(0, list(range(size)), texts, size, 2 * size).to_pylist()
    lists = {r["term"]: ranked_search._Postings(r["documents"], np.array(r["last"]), np.array(r["peak"]), r["blocks"])
             for r in rows[1:]}
    top, _ = ranked_search.best_documents([(5, lists["common"]), (9000, lists["rare"])], size, 10)
    assert top.tolist() == list(range(0, 10_000, 1000))
    assert len(read) < len(lists["common"].blocks) / 2


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(index_documents(docs), items).count() == 0
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert search(index_documents(docs), items.limit(0)).count() == 0
    assert [r.doc_id for r in search(index_documents(docs), items).collect()] == [1]
