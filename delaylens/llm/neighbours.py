"""Approximate nearest neighbours by largest inner product.

Every vector is projected onto a few random directions with normally
distributed entries.  In that space, squared distances over true ones
follow a chi-square distribution, whatever the data.  A kd-tree over the
projections yields candidates from near to far, and each is verified by its
true inner product.  A query stops when the next projected distance is so
large, compared with its k-th best true distance, that the chi-square test
rules out a nearer vector with the confidence asked for.

Inner products turn into distances through one more component, which gives
all indexed vectors the length of the longest.

The index is a table of blocks, each with the kd-tree of a few thousand
vectors; together the blocks hold every row.  Blocks of queries meet blocks
of vectors one pair at a time, so memory is bounded by two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.llm.vectors import matrix, unpacked, usable
from delaylens.operators.storing import stored

BLOCK_ROWS, QUERY_ROWS, LEAF_ROWS = 8_192, 512, 64
#: Blocks of queries that one task searches in one block of vectors, about.
PART_BLOCKS = 64


def chi_square_quantile(share: float, freedom: int) -> float:
    """The value below which ``share`` of a chi-square distribution lies (even ``freedom``)."""
    low, high = 0.0, 1_000.0
    for _ in range(60):
        x = (low + high) / 4
        below = 1 - math.exp(-x) * sum(x**i / math.factorial(i) for i in range(freedom // 2))
        low, high = (2 * x, high) if below < share else (low, 2 * x)
    return high


def kd_order(points: np.ndarray, leaf: int = LEAF_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Row order that puts each kd-tree leaf in a run, and where the runs begin (and the last ends)."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= leaf:
            done.append(rows)
            continue
        axis = np.ptp(points[rows], axis=0).argmax()
        half = len(rows) // 2
        rows = rows[np.argpartition(points[rows, axis], half)]
        open_ += [rows[half:], rows[:half]]
    return np.concatenate(done), np.concatenate([[0], np.cumsum([len(r) for r in done])])


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 leaves: np.ndarray, directions: np.ndarray, longest: float, k: int,
                 limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score) of the k best vectors of one block for each query."""
    rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    points = np.column_stack([vectors, rest]) @ directions
    low = np.minimum.reduceat(points, leaves[:-1])
    high = np.maximum.reduceat(points, leaves[:-1])
    own = queries @ directions[:-1]
    away = np.zeros((len(queries), len(low)))
    for axis in range(own.shape[1]):
        at = own[:, axis, None]
        away += np.maximum(np.maximum(low[:, axis] - at, at - high[:, axis]), 0) ** 2
    order = np.argsort(away, axis=1)
    score = np.full((len(queries), len(vectors)), -np.inf)
    length = np.einsum("ij,ij->i", queries, queries)
    active, wave = np.arange(len(queries)), max(1, len(low) // 8)
    for start in range(0, len(low), wave):
        chosen = order[active, start:start + wave]
        for leaf in np.unique(chosen):
            rows = active[(chosen == leaf).any(axis=1)]
            a, b = leaves[leaf], leaves[leaf + 1]
            found = queries[rows] @ vectors[a:b].T
            score[rows, a:b] = np.where(ids[a:b] == query_ids[rows, None], -np.inf, found)
        if start + wave < len(low):
            kth = (np.partition(score[active], -k, axis=1)[:, -k] if k <= len(vectors)
                   else np.full(len(active), -np.inf))
            reach = length[active] + longest**2 - 2 * kth
            ahead = away[active, order[active, start + wave]]
            active = active[~(ahead > limit * reach)]
            if not len(active):
                break
    least = np.partition(score, -k, axis=1)[:, -k] if k <= len(vectors) else np.full(len(queries), -np.inf)
    # keep near ties here: the final scores are summed alike for every vector
    row, column = np.nonzero((score >= least[:, None] - 1e-9 * longest) & (score > -np.inf))
    exact = (queries[row] * vectors[column]).sum(axis=1)
    best = np.lexsort([ids[column], -exact, row])
    row, column, exact = row[best], column[best], exact[best]
    first = np.searchsorted(row, row)
    kept = np.arange(len(row)) - first < k
    return row[kept], ids[column[kept]], exact[kept]


def _neighbours(good: DataFrame, asked: DataFrame, width: int, k: int, confidence: float, projections: int,
                id_col: str, seed: int) -> DataFrame:
    """The neighbours among vectors of ``width`` components."""
    size = good.agg(F.count(F.lit(1)), F.sqrt(F.max(F.expr(
        "aggregate(vector, 0d, (s, x) -> s + x * x)")))).first()
    rows, longest = size[0], size[1] or 1.0
    longest *= 1 + 1e-12
    blocks = -(-rows // BLOCK_ROWS) or 1
    query_blocks = asked.count() // QUERY_ROWS + 1
    parts = query_blocks // PART_BLOCKS + 1
    directions = np.random.default_rng(seed).normal(size=(width + 1, projections))
    limit = chi_square_quantile(confidence, projections)

    def index(group: pd.DataFrame) -> pd.DataFrame:
        points = matrix(group.vector)
        rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", points, points), 0))
        order, leaves = kd_order(np.column_stack([points, rest]) @ directions)
        return pd.DataFrame({"block": group.block[:1], "ids": [group.id.to_numpy()[order].tobytes()],
                             "vectors": [points[order].tobytes()], "leaves": [leaves.tobytes()]})

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": group["_queries"][:1] % parts, "queries": [matrix(group.vector).tobytes()],
                             "query_ids": [group.id.to_numpy().tobytes()]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                query_ids = np.frombuffer(pair.query_ids, np.int64)
                row, found, score = search_block(
                    unpacked(pair.queries, width), query_ids, unpacked(pair.vectors, width),
                    np.frombuffer(pair.ids, np.int64), np.frombuffer(pair.leaves, np.int64),
                    directions, longest, k, limit)
                yield pd.DataFrame({"query_id": query_ids[row], id_col: found, "score": score})

    table = stored(good.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)))
                   .groupBy("block").applyInPandas(index, "block long, ids binary, vectors binary, leaves binary"),
                   "vector-index")
    packed = (asked.withColumn("_queries", F.pmod(F.xxhash64("id"), F.lit(query_blocks))).groupBy("_queries")
              .applyInPandas(pack, "part long, queries binary, query_ids binary"))
    met = (packed.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
           .join(table.withColumn("part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)"))), ["block", "part"]))
    found = met.mapInPandas(search, f"query_id long, `{id_col}` long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, confidence: float = 0.98,
                       projections: int = 8, id_col: str = "vec_id",
                       vector_col: str = "embedding", seed: int = 7) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` best rows of ``vectors``, nearest first.

    The row with the query's own id is no candidate.  Equal scores rank by
    id.  Vectors that are null, zero or hold a null or non-finite component
    take no part, nor do rows without an id.  Neighbours have the length of
    the query's vector; lengths are searched one after another.  A repeated
    row is a candidate each time, but a query that is repeated is answered
    once; ids must be whole numbers.  An empty table gives no rows, and other
    columns are not read.
    """
    good, asked = [rows.where(usable(vector_col) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        for rows in (vectors, queries)]
    asked = asked.distinct()
    size = F.size("vector")
    widths = [r[0] for r in good.select(size).distinct().collect()] or [1]
    return reduce(DataFrame.unionByName, [
        _neighbours(good.where(size == width), asked.where(size == width), width, k, confidence, projections, id_col,
                    seed) for width in widths])
