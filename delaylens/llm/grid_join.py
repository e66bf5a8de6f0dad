"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine reaches the threshold are at most epsilon apart.
Vectors are sorted by the grid cells, epsilon wide, of their coordinates on
the leading principal directions, and the sequence is cut into blocks.  The
join starts with the whole sequence against itself and recursively splits
intervals; a pair of intervals whose bounding boxes are more than epsilon
apart is skipped.  Only blocks that remain are compared, and what leaves a
comparison is a count and one link per vector, never all pairs.

Equal vectors are joined as one, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.llm.graph import local_components
from delaylens.llm.vectors import matrix, unpacked, usable
from delaylens.operators.components import connected_components
from delaylens.operators.storing import stored

#: Vectors of a block, parts an interval is split into, leading directions that the
#: grid and the boxes use, and vectors that the directions are fitted on at most.
BLOCK_ROWS, SPLIT, GRID_AXES, BOX_AXES, SAMPLE_ROWS = 512, 8, 4, 8, 20_000


def _principal(vectors: DataFrame, rows: int, width: int) -> np.ndarray:
    """Leading principal directions of a bounded sample; they order vectors and decide no link."""
    sample = vectors.sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=1).limit(2 * SAMPLE_ROWS).toPandas()
    points = matrix(sample.vector) if len(sample) else np.eye(width)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return np.linalg.eigh(points.T @ points)[1][:, ::-1][:, :BOX_AXES]


def _blocks(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """One row per block of the sorted sequence, with its box."""

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            points = matrix(rows.vector)
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            grid = np.floor(points @ axes[:, :GRID_AXES] / epsilon).astype(int)
            yield rows.assign(cell=list(grid), vector=[p.tobytes() for p in points])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, made, held = TaskContext.get().partitionId(), 0, None
        for rows in chain(batches, [None]):  # None: the end
            held = rows if held is None else held if rows is None else pd.concat([held, rows])
            if held is None:
                return
            starts = np.flatnonzero((held.label != held.label.shift()).to_numpy())
            bounds = [b for a, z in zip(starts, [*starts[1:], len(held)])
                      for b in range(a, z, BLOCK_ROWS)] + [len(held)]
            whole = len(bounds) - 1 - (rows is not None)  # the last block may go on in the next batch
            for a, z in zip(bounds[:whole], bounds[1:]):
                block = held[a:z]
                points = np.frombuffer(b"".join(block.vector)).reshape(z - a, -1)
                at = points @ axes
                yield pd.DataFrame({"label": block.label[:1], "task": task, "made": made,
                                    "low": [at.min(axis=0)], "high": [at.max(axis=0)],
                                    "reps": [block.rep.to_numpy().tobytes()],
                                    "copies": [block.copies.to_numpy().tobytes()],
                                    "vectors": [points.tobytes()]})
                made += 1
            held = held[bounds[whole]:]

    kind = vectors.schema["label"].dataType.simpleString()
    ranges = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["label", "cell", "rep"]
    laid = vectors.mapInPandas(cells, f"label {kind}, vector binary, rep long, copies long, cell array<int>")
    return (laid.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
            .mapInPandas(cut, f"label {kind}, task long, made long, low array<double>, high array<double>,"
                              " reps binary, copies binary, vectors binary"))


def _near(epsilon: float) -> Column:
    """Whether the boxes of two intervals come within epsilon of each other."""
    gaps = [F.greatest(F.col(f"b.low{i}") - F.col(f"a.high{i}"), F.col(f"a.low{i}") - F.col(f"b.high{i}"),
                       F.lit(0.0)) for i in range(BOX_AXES)]
    return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) <= epsilon**2 * (1 + 1e-9)


def _block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """(label, a, b) with a <= b: the blocks left after recursively splitting the sequence."""
    boxes = [F.min(F.get("low", F.lit(i))).alias(f"low{i}") for i in range(BOX_AXES)]
    boxes += [F.max(F.get("high", F.lit(i))).alias(f"high{i}") for i in range(BOX_AXES)]
    last = blocks.agg(F.max("place")).first()[0] or 0
    levels = 0
    while last >= SPLIT**levels:
        levels += 1

    def intervals(level: int) -> DataFrame:
        inside = F.floor(F.col("place") / F.lit(SPLIT**level)).cast("long")
        return blocks.groupBy("label", inside.alias("part")).agg(*boxes)

    pairs = intervals(levels).select("label", F.col("part").alias("a"), F.col("part").alias("b"))
    for level in reversed(range(levels)):
        parts = stored(intervals(level).withColumn("whole", F.floor(F.col("part") / SPLIT).cast("long")),
                       "intervals")
        pairs = stored(
            pairs.alias("p")
            .join(parts.alias("a"), F.expr("p.label = a.label and p.a = a.whole"))
            .join(parts.alias("b"), F.expr("p.label = b.label and p.b = b.whole and a.part <= b.part"))
            .where(_near(epsilon)).select("p.label", F.col("a.part").alias("a"), F.col("b.part").alias("b")),
            "interval-pairs")
    return pairs


def _groups(good: DataFrame, width: int, threshold: float) -> DataFrame:
    """(label, vector, n_links, component) of the distinct rows of ``good``, whose vectors have ``width`` components."""
    distinct = stored(good.groupBy("label", "vector")
                      .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
                      # different vectors may share an id, so each gets a number of its own
                      .withColumn("rep", F.monotonically_increasing_id()), "vectors")
    epsilon = float(np.sqrt(2 - 2 * threshold))
    axes = _principal(distinct.select("vector"), distinct.count(), width)
    axes = np.pad(axes, ((0, 0), (0, BOX_AXES - axes.shape[1])))
    blocks = stored(_blocks(distinct.drop("first"), axes, epsilon), "vector-blocks")
    most = blocks.agg(F.max("made")).first()[0] or 0
    blocks = blocks.withColumn("place", F.col("task") * (most + 1) + F.col("made"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                ids = [np.frombuffer(x, np.int64) for x in (pair.reps_a, pair.reps_b)]
                copies = [np.frombuffer(x, np.int64) for x in (pair.copies_a, pair.copies_b)]
                linked = unpacked(pair.vectors_a, width) @ unpacked(pair.vectors_b, width).T >= threshold
                if pair.a == pair.b:
                    linked = np.triu(linked, 1)
                a, b = np.nonzero(linked)
                b_at = b if pair.a == pair.b else b + len(ids[0])
                ids, copies = (x[:1] if pair.a == pair.b else x for x in (ids, copies))
                ids, copies = np.concatenate(ids), np.concatenate(copies)
                links = (np.bincount(a, copies[b_at], len(ids)) + np.bincount(b_at, copies[a], len(ids)))
                root = local_components(len(ids), a, b_at)
                some = links > 0
                yield pd.DataFrame({"id": ids[some], "other": ids[root[some]],
                                    "links": links[some].astype(np.int64)})

    payload = ["reps", "copies", "vectors"]
    sides = {s: blocks.select("label", F.col("place").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in payload))
             for s in "ab"}
    found = stored(_block_pairs(blocks, epsilon).join(sides["a"], ["label", "a"]).join(sides["b"], ["label", "b"])
                   .drop("label").mapInPandas(compare, "id long, other long, links long"), "vector-links")
    joined = stored(
        connected_components(distinct.select(F.col("rep").alias("node")),
                             found.select(F.col("id").alias("src"), F.col("other").alias("dst")))
        .select(F.col("node").alias("rep"), F.col("component").alias("group")).join(distinct, "rep"), "grouped-vectors")
    smallest = joined.groupBy("group").agg(F.min("first").alias("component"))
    return stored(
        joined.join(found.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links")), "rep", "left")
        .join(smallest, "group")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                "component"), "vector-groups")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors are linked when their labels are equal and their cosine is
    at least ``threshold``.  ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks the row that bears it.  A row with a null
    label, or a vector that is null, zero or holds a null or non-finite
    component, is linked with nothing.
    Vectors are compared with those of their own length, one length after another.
    Repeated rows count as copies of one another, and different vectors with
    the same id each get their own result.  Ids must be whole numbers, and a
    row without one gets the result of its copies; other columns are not
    read, and an empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.when(usable(vector_col), F.col(vector_col).cast("array<double>")).alias("vector"))
    good = rows.where("id is not null and label is not null and vector is not null")
    size = F.size("vector")
    widths = [r[0] for r in good.select(size).distinct().collect()] or [1]
    result = reduce(DataFrame.unionByName, [_groups(good.where(size == width), width, threshold) for width in widths])
    component = F.coalesce("component", "id")
    return (rows.join(result, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))
