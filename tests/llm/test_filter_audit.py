"""The filter audit equals applying the filters in every order, document by document."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from delaylens.llm import queries


def failed(docs):
    """The filters that each row fails."""
    out = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs)}
        out.append({f for f, bad in fails.items() if bad})
    return out


def brute_force(docs, labels):
    fails, out, shapley = failed(docs), {}, defaultdict(int)
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    for part in {p or "" for _, _, p in docs}:
        own = [(i, f) for (i, _, p), f in zip(docs, fails) if (p or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [x for x in left if f in x[1]], [x for x in left if f not in x[1]]
                shapley[part, f] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in x[1] for x in own) - len(gone), sum(x[1] == {f} for x in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_equal_to_every_order(spark, scratch):
    rng = random.Random(8)
    texts = [None, "", " \t\n", "A" * 5000, "a\x0bb c\x0cd", "é é é", "word " * 30_000]
    for _ in range(60):
        vocabulary = rng.choice([["one", "two", "Three"], [f"w{i}" for i in range(500)], ["FOUR", "#tag", "x"]])
        texts.append(" ".join(rng.choices(vocabulary, k=rng.choice([20, 199, 200, 400]))))
    texts += texts[:20]
    docs = [(i, t, rng.choice(["a", "a", "b", "", None])) for i, t in enumerate(texts)]
    docs += [docs[9], docs[9], (None, texts[9], "b"), (1000, "clean", "only")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, len(texts), 2)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("fails", F.lit("x")).write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in queries.filter_interactions(spark, scratch).collect()}
    assert got == brute_force(docs, labels)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert queries.filter_interactions(spark, scratch).count() == 0
