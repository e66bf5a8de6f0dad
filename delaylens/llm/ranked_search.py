"""Ranked lexical search over an inverted index with block maxima.

``index_documents`` splits the documents into shards and stores, per shard and
term, the documents that hold the term, in compressed blocks, each with the
largest impact that the term has in it.  ``search`` runs Block-Max MaxScore in
every shard: terms whose bounds together cannot lift a document into the best
found so far are not essential, and only documents with an essential term are
looked at; the maxima of the other terms' blocks then rule most of them out
before those blocks are unpacked.  The best of each shard are merged.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.operators.storing import stored

#: A term is a run of ASCII letters and digits and of any other characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same in lower-cased UTF-8.
_TERM_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")
#: A shard ends with the document that brings it to this many, or to this many bytes of text.
SHARD_DOCUMENTS, SHARD_BYTES = 16_384, 24 << 20
#: Documents of a term that are compressed together.
BLOCK = 256
#: Queries that search a shard together.
QUERIES_AT_ONCE = 1000
#: Documents looked at before a first threshold is set; each further step takes twice as many.
FIRST_STEP = 512

SHARD_SCHEMA = "shard long, doc_ids array<long>"
POSTINGS_SCHEMA = "shard long, term string, documents int, last array<int>, peak array<int>, blocks array<binary>"
_CODEC = "lz4_raw"


class SearchIndex(NamedTuple):
    """``postings`` has a row per shard and term, ``shards`` the ids of each shard's documents."""

    postings: DataFrame
    shards: DataFrame
    documents: int


def terms_of(text: Column) -> Column:
    """The terms of a text in order, with A to Z in lower case."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))


def _as_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that have terms, and their terms, of each batch."""
    for batch in batches:
        sizes = [len(_TERM_BYTES.findall(text.lower())) for text in _as_bytes(batch)]
        yield pa.record_batch({"documents": [sum(map(bool, sizes))], "terms": [sum(sizes)]})


def _shard(number: int, ids: list[int | None], texts: list[bytes], documents: int, length: int) -> pa.RecordBatch:
    """The postings of one shard, and a first row without a term that holds its documents' ids."""
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i]))
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    terms, times, distinct, sizes = array("i"), array("i"), [], []
    for i in order:
        counted = Counter(_TERM_BYTES.findall(texts[i].lower()))
        terms.extend(map(numbers.__getitem__, counted))
        times.extend(counted.values())
        distinct.append(len(counted))
        sizes.append(counted.total())
    # by term, and by document within a term
    by_term = np.argsort(np.frombuffer(terms, np.int32), kind="stable")
    terms, times = (np.frombuffer(x, np.int32)[by_term] for x in (terms, times))
    docs = np.repeat(np.arange(len(order), dtype=np.int32), distinct)[by_term]
    del by_term
    norms = 75 + 25 * np.array(sizes, np.int64) * documents // max(length, 1)
    impacts = (1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 12 * norms[docs])).astype(np.int32)

    starts = np.searchsorted(terms, np.arange(len(numbers) + 1))
    counts = np.diff(starts)
    blocks = -(-counts // BLOCK)
    first = np.cumsum(blocks) - blocks
    at = np.repeat(starts[:-1], blocks) + BLOCK * (np.arange(blocks.sum()) - np.repeat(first, blocks))
    ends = np.r_[at[1:], len(docs)].astype(np.int64) if len(at) else at
    codec = pa.Codec(_CODEC)
    data = [codec.compress(docs[a:b].tobytes() + impacts[a:b].tobytes(), asbytes=True)
            for a, b in zip(at.tolist(), ends.tolist())]
    offsets = pa.array(np.r_[0, np.cumsum(blocks)].astype(np.int32))
    peaks = np.maximum.reduceat(impacts, at) if len(at) else impacts
    postings = pa.record_batch({
        "shard": pa.array(np.full(len(numbers), number), pa.int64()),
        "term": pa.array([t.decode() for t in numbers], pa.string()),
        "documents": pa.array(counts.astype(np.int32)),
        "last": pa.ListArray.from_arrays(offsets, pa.array(docs[ends - 1])),
        "peak": pa.ListArray.from_arrays(offsets, pa.array(peaks)),
        "blocks": pa.ListArray.from_arrays(offsets, pa.array(data, pa.binary())),
        "doc_ids": pa.nulls(len(numbers), pa.list_(pa.int64())),
    })
    head = pa.record_batch({name: pa.array([value], kind) for (name, kind), value in zip(
        [(f.name, f.type) for f in postings.schema], [number, None, len(order), None, None, None, [ids[i] for i in order]])})
    return pa.Table.from_batches([head, postings]).combine_chunks().to_batches()[0]


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SearchIndex:
    """A stored search index of all documents.

    Null texts have no terms.  Repeated rows are documents of their own.  Texts
    are read whole.  Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    documents, length = (docs.select("text").mapInArrow(_counted, "documents long, terms long")
                         .agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first())

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), _as_bytes(batch)):
                ids.append(doc_id)
                texts.append(text)
                held += len(texts[-1])
                if len(ids) == SHARD_DOCUMENTS or held >= SHARD_BYTES:
                    yield _shard(number, ids, texts, documents, length)
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield _shard(number, ids, texts, documents, length)

    rows = stored(docs.mapInArrow(shards, f"{POSTINGS_SCHEMA}, doc_ids array<long>"), "search-index")
    return SearchIndex(rows.where("term is not null").drop("doc_ids"),
                       rows.where("term is null").select(F.col("shard").alias("shard"), "doc_ids"), documents)


class _Postings:
    """One term's documents in a shard; blocks are unpacked when they are first read."""

    def __init__(self, count: int, last: np.ndarray, peak: np.ndarray, blocks: list[bytes]):
        self.count, self.last, self.peak, self.blocks = count, last, peak.astype(np.int64), blocks
        self.most = int(self.peak.max())
        self.docs, self.impacts = np.zeros(count, np.int32), np.zeros(count, np.int64)
        self.unpacked = np.zeros(len(blocks), bool)

    def unpack(self, wanted: np.ndarray) -> None:
        for i in wanted[~self.unpacked[wanted]]:
            size = min(BLOCK, self.count - BLOCK * i)
            data = np.frombuffer(pa.decompress(self.blocks[i], 8 * size, _CODEC), np.int32)
            self.docs[BLOCK * i:BLOCK * i + size], self.impacts[BLOCK * i:BLOCK * i + size] = data[:size], data[size:]
        self.unpacked[wanted] = True

    def between(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents from ``start`` to before ``end``, with the term's impacts."""
        low, high = np.searchsorted(self.last, [start, end])
        high = min(high + 1, len(self.last))
        self.unpack(np.arange(low, high))
        a, b = BLOCK * low + np.searchsorted(self.docs[BLOCK * low:BLOCK * high], [start, end])
        return self.docs[a:b], self.impacts[a:b]

    def block_of(self, docs: np.ndarray) -> np.ndarray:
        """The block that each document would be in; one past the last if there is none."""
        return np.searchsorted(self.last, docs)

    def impacts_of(self, docs: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The term's impact in each document, given its block; 0 where it does not occur."""
        out = np.zeros(len(docs), np.int64)
        for block in np.unique(blocks[blocks < len(self.last)]):
            self.unpack(np.array([block]))
            own = np.flatnonzero(blocks == block)
            held = self.docs[BLOCK * block:BLOCK * (block + 1)]
            at = np.searchsorted(held, docs[own])
            out[own] = np.where(held[at] == docs[own], self.impacts[BLOCK * block + at], 0)
        return out


def best_documents(lists: list[tuple[int, _Postings]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest-scoring of ``size`` documents, ties to the first, and their scores; all above 0 if fewer.

    ``lists`` holds a weight and the postings of every term of the query.
    """
    lists = sorted((x for x in lists if x[0]), key=lambda x: x[0] * x[1].most)
    # most that a list and all before it can give a document together
    most = np.cumsum([weight * postings.most for weight, postings in lists])
    top, scores, floor = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    start, step = 0, FIRST_STEP
    while start < size and len(most) and most[-1] > floor:
        end = min(size, start + step)
        essential = int(np.searchsorted(most, floor, side="right"))
        sums = np.zeros(end - start, np.int64)
        for weight, postings in lists[essential:]:
            docs, impacts = postings.between(start, end)
            sums[docs - start] += weight * impacts
        docs = np.flatnonzero(sums)
        total, docs = sums[docs], docs + start
        for i in reversed(range(essential)):
            weight, postings = lists[i]
            rest = most[i - 1] if i else 0
            near = total + most[i] > floor
            docs, total = docs[near], total[near]
            blocks = postings.block_of(docs)
            near = total + weight * np.r_[postings.peak, 0][blocks] + rest > floor
            docs, total, blocks = docs[near], total[near], blocks[near]
            total = total + weight * postings.impacts_of(docs, blocks)
        near = total > floor
        top, scores = np.r_[top, docs[near]], np.r_[scores, total[near]]
        order = np.lexsort((top, -scores))[:k]
        top, scores = top[order], scores[order]
        # documents come in the order of their ids, so later ones need a higher score
        floor = int(scores[-1]) if len(scores) == k else 0
        start, step = end, 2 * step
    return top, scores


def search(index: SearchIndex, queries: DataFrame, k: int = 20, id_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """(id_col, rank, doc_id, score): the ``k`` highest-scoring documents of each query, ties to the smaller id.

    A document's score sums, over the query's terms with repeats, the term's
    weight times its impact in the document; only scores above 0 count.  Queries
    without terms, such as null ones, have no rows.  Queries equal in id and
    text count once; different texts with one id are ranked apart.
    """
    asked = stored(queries.select(F.col(id_col).alias("item"), F.col(text_col).alias("text")).distinct()
                   .withColumn("query", F.monotonically_increasing_id()), "queries")
    terms = (asked.select("query", F.explode(terms_of(F.col("text"))).alias("term"))
             .groupBy("query", "term").agg(F.count(F.lit(1)).alias("times")))
    held = index.postings.groupBy("term").agg(F.sum("documents").alias("documents"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * index.documents + 2) / (2 * F.col("documents") + 1)))
    groups = asked.count() // QUERIES_AT_ONCE + 1
    group = F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int")
    wanted = terms.join(held, "term").groupBy("term", group.alias("queries")).agg(
        F.first(weight).alias("weight"), F.collect_list(F.struct("query", "times")).alias("by"))
    wanted = stored(wanted.select("term", "queries", "weight", F.col("by.query").alias("askers"),
                                  F.col("by.times").alias("times")), "query-terms")

    def searched(key, lists: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(lists) and len(shard):
            ids, by_query = shard["doc_ids"][0], defaultdict(list)
            for row in lists.itertuples():
                postings = _Postings(row.documents, row.last, row.peak, row.blocks)
                for query, times in zip(row.askers, row.times):
                    by_query[query].append((row.weight * int(times), postings))
            for query, own in by_query.items():
                top, scores = best_documents(own, len(ids), k)
                out.append(pd.DataFrame({"query": query, "doc_id": pd.array(ids[top], "Int64"), "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "doc_id": [], "score": []}, dtype="int64")

    shards = index.shards.withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    found = (index.postings.join(wanted, "term").groupBy("shard", "queries")
             .cogroup(shards.groupBy("shard", "queries"))
             .applyInPandas(searched, "query long, doc_id long, score long"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(asked, "query").select(F.col("item").alias(id_col), "rank", "doc_id", "score")
