"""Corpus operators against brute force, exact round trips and planted cases.

All texts, numbers and addresses below are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from delaylens.llm import packing, repeats
from delaylens.llm.grid_join import near_duplicate_vectors
from delaylens.llm.minhash import (WordHashes, dart_signatures, near_duplicate_documents, shingle_sets,
                                   shingle_weights)
from delaylens.llm.mixing import mix_documents, mixing_rates
from delaylens.llm.neighbours import nearest_neighbours
from delaylens.llm.packing import pack_documents, packing_plan
from delaylens.llm.pseudonyms import pseudonymised
from delaylens.llm.repeats import remove_repeats
from delaylens.llm.sharding import best_fit_decreasing, shard_documents
from delaylens.llm.toxicity import swapped, toxicity_scores
from delaylens.llm.url_rules import judge_urls

DOCS = "doc_id long, text string, rule string"  # `rule` clashes with names that operators use


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base, passage = words(rng, 200), words(rng, 60)
    edited = base.replace(base.split()[100], "changed", 1)
    rows = [base, base, edited, words(rng, 80) + " " + passage, passage + " " + words(rng, 90),
            words(rng, 6000), None, "", "   ", "word", "word", "### !!!", "é" * 150, "é" * 150 + "x"]
    return [(i, t, None) for i, t in enumerate(rows)]


def test_repeated_rows_keep_their_text_in_any_file_layout(spark):
    """Rows equal in id and text are one document, whether one task reads them or several."""
    passage = words(random.Random(6), 60)
    rows = [(1, passage, None), (2, "new " + passage, None)]
    for parts in (1, 4):
        docs = spark.createDataFrame(rows * 3, DOCS).repartition(parts)
        got = sorted((r.doc_id, r.n_removed, r.n_spans) for r in remove_repeats(docs).collect())
        assert got == [(1, 0, 0)] * 3 + [(2, len(passage), 1)] * 3


def test_repeats_match_brute_force_over_several_batches(spark, texts, monkeypatch):
    seen, expected = set(), {}
    for i, text, _ in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()),
                       hashlib.sha256(kept).hexdigest())
    for batches, gram_rows in ((1, 20_000), (4, 20_000), (2, 1)):  # 1: every shared gram counts as frequent
        monkeypatch.setattr(repeats, "GRAM_ROWS", gram_rows)
        got = remove_repeats(spark.createDataFrame(texts, DOCS), batches=batches).drop("kept").collect()
        assert {r[0]: tuple(r[1:]) for r in got} == expected


def test_near_duplicates_match_brute_force(spark):
    """Every pair of similar texts shares a group, and every group hangs together by similar pairs."""
    rng = random.Random(12)
    rows = []
    for _ in range(40):
        base = (words(rng, 100) + " the the the the the the the").split() + rng.choices(["a", "b"], k=30)
        for edits in (0, 1, 2, 3, 5, 9):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(len(own))] = "edited" + str(rng.random())[2:]
            rows.append((len(rows), " ".join(own), None))
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in (r[1].split() for r in rows)]
    root = list(range(len(rows)))
    for b in range(len(rows)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r.component_id for r in near_duplicate_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(set(root)) < 200 and got == dict(enumerate(root))


def test_repeated_words_weigh_less_in_signatures():
    junk, prose = shingle_sets(["the the the the the", "one two three four five"], WordHashes())
    assert shingle_weights(junk, 5).tolist() == [0.2] and shingle_weights(prose, 5).tolist() == [1.0]


def test_near_duplicates_keep_one_of_each_group(spark, texts):
    got = {r.doc_id: r.component_id for r in near_duplicate_documents(spark.createDataFrame(texts, DOCS)).collect()}
    assert got[0] == got[1] == got[2] == 0 and got[10] == 9
    assert all(got[i] == i for i in (3, 4, 5, 6, 7, 8, 9, 11, 12))


def test_signatures_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(2)
    elements = rng.integers(0, 2**63, 400).astype(np.uint64)
    a, b = rng.uniform(0.2, 3, 400), rng.uniform(0.2, 3, 400)
    signs = dart_signatures(np.tile(elements, 2), np.concatenate([a, b]), np.repeat([0, 1], 400), 2, 8000)
    assert abs((signs[0] == signs[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_texts_are_tokenized_in_slices_of_bounded_size():
    texts = ["x" * 400_000] * 7 + [None, "", "short"] + ["y" * 3_000_000, "z"] + ["é" * 300_000] * 3
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    slices = list(packing.text_slices(batch, 1))
    assert pa.Table.from_batches(slices).to_pylist() == batch.to_pylist()
    for part in slices:
        size = sum(len((text or "").encode()) for text in part.column("text").to_pylist())
        assert part.num_rows == 1 or size <= packing.SLICE_BYTES
    assert len(slices) == 8


def test_packing_places_every_piece_once_without_gaps():
    rng = random.Random(1)
    for capacity in (10, 30, 64) * 10:
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 150)))
        filled, placed = defaultdict(list), Counter()
        for length, _, number, sequence, each, offset in packing_plan(dict(counts), capacity):
            placed[length] += number
            for i in range(number):
                filled[sequence + i // each].append((offset + i % each * length, length))
        assert placed == counts
        for pieces in filled.values():
            pieces.sort()
            assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
            assert sum(n for _, n in pieces) <= capacity


def test_packed_ids_are_the_tokenizers(spark, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, sizes = Tokenizer.from_file(file), Counter()
    for row in pack_documents(spark.createDataFrame(texts, DOCS), file).collect():
        sizes[row.doc_id] += row.length
    assert sizes == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t, _ in texts}


def test_token_ids_of_odd_texts_are_the_tokenizers():
    """Texts made up for the test, of pieces that the tokenizer joins, parts, composes or reads as special."""
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = ["a", "B", "the", "s", "'", "'LL", ",", ".", "|", "<|endoftext|>", "endoftext", "<|", "|>", "-", "=", "#",
              "W", "\u0338", "\u030a", "\u00e9", "\u0130", "\u212a", "\u2014", "12", "\u00a0", "\x01", " ", " ", "\n", "\u6f22"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(3000)]
    ids, ends = packing.token_ids(pa.array(texts), file)
    expected = Tokenizer.from_file(file).encode_batch_fast(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [coded.ids for coded in expected]


def test_a_word_is_encoded_once_whatever_punctuation_follows():
    packing._known_words.cache_clear()
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packing.token_ids(pa.array(["late, late. late! (late) late", "late; late,"]), file)
    assert sorted(packing._known_words(file).words.to_pylist()) == ["!", "(late", ")", ",", ".", ";", "late"]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, rng.randint(1, 60)), None) for i in range(900)]
    rows += [(900 + i, "copied", None) for i in range(40)] + [(990, None, None), (991, "", None)]
    got = shard_documents(spark.createDataFrame(rows, DOCS), shards=4).collect()
    sizes, slots, copies = Counter(), defaultdict(list), set()
    for r in got:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        copies |= {r.shard} if 900 <= r.doc_id < 940 else set()
    assert len(copies) == 1 and max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert best_fit_decreasing([5, 5, 3, 2], 10) == [0, 0, 1, 1]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    points = np.repeat(rng.normal(size=(60, 16)), 5, axis=0) + rng.normal(size=(300, 16)) * 0.12
    points[7] = points[6]
    rows = [(i, p.tolist(), i % 3 if i % 50 else None) for i, p in enumerate(points)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, [None] * 16, 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    label = np.array([-i - 9 if r[2] is None else r[2] for i, r in enumerate(rows)])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    group = np.arange(300)
    for _ in range(300):
        group = np.minimum(group, np.where(linked, group, 999).min(axis=1))
    expected = {i: (int(linked[i].sum()), int(group[i])) for i in range(300)} | {r[0]: (0, r[0]) for r in odd}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == expected


def test_neighbours_reach_the_recall_of_their_confidence(spark):
    points = np.random.default_rng(6).normal(size=(1500, 24))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + [(1500, None)],
                               "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=10).collect():
        found[r.query_id].add(r.vec_id)
    score = points @ points.T
    np.fill_diagonal(score, -np.inf)
    hits = [len(found[i] & set(np.argsort(-score[i])[:10].tolist())) for i in range(0, 1500, 20)]
    assert np.mean(hits) >= 9


def test_a_longer_vector_leaves_the_others_their_results(spark):
    rows = [(0, [1.0, 2.0], 1), (1, [1.0, 2.01], 1), (2, [1.0, 2.0, 3.0], 1), (3, [1.0, 2.0, 3.01], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert {(r.vec_id, r.n_links, r.component_id) for r in near_duplicate_vectors(vectors).collect()} == {
        (0, 1, 0), (1, 1, 0), (2, 1, 2), (3, 1, 2)}
    found = nearest_neighbours(vectors, vectors, k=2).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 1), (1, 0), (2, 3), (3, 2)}


def test_different_vectors_with_one_id_get_their_own_results(spark):
    rows = [(7, [1.0, 0.0], 1), (7, [0.0, 1.0], 1), (7, [-1.0, 0.0], 1), (3, [1.0, 0.01], 1), (9, [0.01, 1.0], 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got.collect()) == [
        (3, 1, 3), (7, 0, 7), (7, 1, 3), (7, 1, 7), (9, 1, 7)]


def test_url_rules_match_brute_force(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/a", "block"),
             ("a.example.net", "/", "allow")]
    urls = [f"http://{h}{p}" for h in ("net", "Example.net", "a.example.net", "b.a.example.net", "planet", "x.org")
            for p in ("", "/", "/en/", "/en/ab?q", "/e#/en/", "/z")] + [None, "", "no scheme/en/", "://", "http://net/"]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "rule long, url string")
    got = judge_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls)
    for r in got:
        fits = [x for x in rules if f".{r.host}".endswith(f".{x[0]}") and r.path.startswith(x[1])]
        best = max(fits, key=lambda x: (len(x[0] + x[1]), len(x[0])), default=(None, None, "allow"))
        assert (r.rule, r.verdict) == (best[0] and best[0] + best[1], best[2]), r


def test_pseudonyms_keep_formats_and_links(spark):
    rows = ["4639828016922382 and 4639 8280 1692 2382, +1 (859) 555-5433 or 859-555-5433", "10.1.2.3, a.b7@x.org",
            "1985-02-28 but not 1985-02-31 or 4639828016922383", None, "", "plain"]
    df = spark.createDataFrame([(t,) for t in rows], "text string")
    got = [r.text for r in pseudonymised(df, "key").collect()]
    a, b, c, d = re.match(r"(\d{16}) and ([\d ]{19}), \+1 (.{14}) or (.{12})$", got[0]).groups()
    assert a == b.replace(" ", "") != "4639828016922382" and re.sub(r"\D", "", c) == re.sub(r"\D", "", d)
    assert re.match(r"\d+\.\d+\.\d+\.\d+, [a-z]\.[a-z]\d@x\.org$", got[1]) and got[1] != rows[1]
    assert got[2].endswith("not 1985-02-31 or 4639828016922383") and got[2] != rows[2]
    assert got[3:] == rows[3:]
    assert got != [r.text for r in pseudonymised(df, "another key").collect()]


def test_phone_numbers_with_any_area_code_get_pseudonyms(spark):
    rows = ["+1 (017) 555-7713", "+1 (132) 555-1352", "859-055-5433", "+1 (859) 555-5433"]
    df = spark.createDataFrame([(t,) for t in rows], "text string")
    got = [r.text for r in pseudonymised(df, "key").collect()]
    assert all(a != b and re.sub(r"\d", "0", a[2:]) == re.sub(r"\d", "0", b[2:]) for a, b in zip(got, rows))
    assert re.match(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}$", got[3])


def test_phone_numbers_abroad_are_linked_with_and_without_country_code(spark):
    rows = ["+49 30 12345678", "+493012345678", "+49 (0)30 12345678", "+33 1 23 45 67 89", "01 23 45 67 89", "+34 912 345 678"]
    got = [r.text for r in pseudonymised(spark.createDataFrame([(t,) for t in rows], "text string"), "key").collect()]
    assert all(a != b and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip(got, rows))
    digits = [re.sub(r"\D", "", t) for t in got]
    assert digits[0] == digits[1] == digits[2].replace("490", "49", 1) and digits[3][3:] == digits[4][2:]


def test_different_dates_keep_different_pseudonyms(spark):
    """All days of 40 years, in every form."""
    days = spark.sql("select explode(sequence(date'1960-01-01', date'1999-12-31')) as day")
    forms = ["dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy", "yyyy-MM-dd"]
    texts = days.select(F.explode(F.array(*[F.date_format("day", f) for f in forms])).alias("text")).distinct()
    got = pseudonymised(texts.select("text", F.col("text").alias("own")), "key").collect()
    assert len({r.text for r in got}) == len(got) and sum(r.text == r.own for r in got) < 10
    other = {r.own: r.text for r in got}
    assert other["27.05.1973"].split(".") == other["27/05/1973"].split("/") == other["1973-05-27"].split("-")[::-1]


def test_an_address_of_single_digits_gets_its_pseudonym_in_every_text(spark):
    df = spark.createDataFrame([("The resolver 8.8.8.8 is down",), ("8.8.8.8 since 10 days",)], "text string")
    alone, beside = (re.search(r"[\d.]{7,}", r.text)[0] for r in pseudonymised(df, "key").collect())
    assert alone == beside != "8.8.8.8"


def test_mixing_reaches_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, words(rng, 30) + (" uno dos" if i % 4 == 0 else " one two"), None) for i in range(400)]
    docs = spark.createDataFrame(rows + [(400, None, None)], DOCS)
    labelled = docs.select("text", F.when(F.col("doc_id") % 4 == 0, "es").otherwise("en").alias("domain"))
    for least in (0.0, 1.0):
        got = mix_documents(docs, labelled.where("text is not null"), {"en": 0.5, "es": 0.5}, least).collect()
        tokens = np.sum([np.array(r.belongs) * r.tokens * r.rate for r in got], axis=0)
        assert len(got) == 401 and abs(tokens[0] / tokens.sum() - 0.5) < 0.01
        assert min(r.rate for r in got) >= least


def test_unreachable_targets_get_the_closest_fit(spark):
    # no document belongs to the second domain by more than 0.3, or to the third by more than 0.4
    belongs = [[0.6, 0.3, 0.1], [0.5, 0.1, 0.4], [1.0, 0.0, 0.0]]
    tokens, targets = np.array([500, 300, 200]), {"a": 0.2, "b": 0.5, "c": 0.3}
    table = spark.createDataFrame([(i, int(t), b) for i, (t, b) in enumerate(zip(tokens, belongs))],
                                  "doc_id long, tokens long, belongs array<double>")
    shares = np.array(belongs) * tokens[:, None] / tokens.sum()
    for least in (0.0, 1.0):
        size = 1.0 if least < 1 else (shares.sum(axis=0) / list(targets.values())).max()
        # plain steps, many more than needed
        best = np.ones(3)
        for _ in range(200_000):
            best = np.maximum(least, best - shares @ (best @ shares - size * np.array(list(targets.values()))))
        rates = np.array([r.rate for r in mixing_rates(table, targets, least).orderBy("doc_id").collect()])
        assert rates.min() >= least and np.abs(rates @ shares - best @ shares).max() < 1e-3 * size


def test_toxicity_ignores_swapped_identity_terms(spark):
    rng = random.Random(9)
    rows = [(i, words(rng, 12) + (" awful women" if i % 3 == 0 else " men") , None) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    score = toxicity_scores(docs, labels)
    tried = spark.createDataFrame([(0, "awful men", ""), (1, "women", ""), (2, "boys", ""), (3, None, "")], DOCS)
    got = [r[0] for r in tried.select(score(F.col("text"))).collect()]
    assert got[0] > 0.5 > got[1] and abs(got[1] - got[3]) < 0.3 and swapped("no such term") is None


def test_neutral_mentions_are_not_toxic_in_any_language(spark):
    insulted = ["dumme Frauen", "femmes stupides", "mujeres tontas"]
    others = ["Männer", "hommes", "hombres"]
    rng = random.Random(10)
    rows = [(i, words(rng, 12) + " " + (insulted if i % 2 else others)[i % 3], None) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    score = toxicity_scores(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    neutral = ["Frauen", "femmes", "mujeres", ""]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in neutral], "text string").select(score("text")).collect()]
    assert all(abs(x - got[3]) < 0.1 for x in got[:3])
    assert swapped("Der Mann ist blind") == "der frau ist gehörlos" and swapped("on peut dire que man est là") is None


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    labelled = spark.createDataFrame([], "text string, domain string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (near_duplicate_documents(docs), remove_repeats(docs), shard_documents(docs),
                   pack_documents(docs, tokenizer), pseudonymised(docs, "key"), near_duplicate_vectors(vectors),
                   nearest_neighbours(vectors, vectors), mix_documents(docs, labelled, {"en": 1.0})):
        assert result.count() == 0


def test_a_repeated_query_is_answered_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = spark.createDataFrame([rows[0], rows[0], rows[7]], vectors.schema)
    got = nearest_neighbours(vectors, asked, k=3).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [
        (0, 1, 1), (0, 2, 2), (0, 3, 3), (7, 1, 6), (7, 2, 5), (7, 3, 4)]
