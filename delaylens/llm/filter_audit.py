"""How document filters interact, whatever order they are applied in.

The filters that have been applied so far form a subset of all filters; the
subsets are the states of a lattice, and an order of the filters is a path
from the empty set to the full one.  Counting the paths that reach a state
and those that leave it tells in how many orders a filter is applied exactly
there.  Documents are only counted once per state: what a step removes is the
difference between two states.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.operators.storing import stored

#: White space that parts words.
SPACE = r"[\x20\x09-\x0D]+"


def quality_failures(text: Column) -> dict[str, Column]:
    """Whether a text has few words, repeats itself, shouts or holds symbols, under the filters' letters A to D."""
    words = F.array_remove(F.split(text, SPACE), "")
    distinct = F.size(F.array_distinct(words))
    return {
        "A": F.size(words) < 200,
        "B": 100 * distinct.cast("bigint") < 50 * F.size(words).cast("bigint"),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") > 2 * F.length(text).cast("bigint"),
        "D": text.rlike("[#$%&*|]"),
    }


def _path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For every set of applied filters, as bits: the orders that reach it, and those that lead on to the end."""
    states = range(1 << filters)
    reach, leave = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    for state in states:
        for bit in (1 << f for f in range(filters)):
            if not state & bit:
                reach[state | bit] += reach[state]
    for state in reversed(states):
        for bit in (1 << f for f in range(filters)):
            if not state & bit:
                leave[state] += leave[state | bit]
    return reach, leave


def failure_counts(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column], copies: str | None,
                   id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Documents, good and toxic ones, per part and ``fails``, the set of failed filters as bits.

    The filter ``copies`` fails documents whose text a smaller id has too,
    anywhere in the table.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text")).select(
        "id", "part", F.sha2("text", 256).alias("digest"),
        reduce(Column.bitwiseOR, [F.when(failures[name], 1 << bit).otherwise(0)
                                  for bit, name in enumerate(failures)], F.lit(0)).alias("fails"))
    if copies is not None:
        judged = stored(judged, "judged-documents")
        first = judged.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
        again = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
        judged = judged.join(first, "digest", "left").withColumn(
            "fails", F.col("fails").bitwiseOR(F.when(again, 1 << len(failures)).otherwise(0)))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    return (judged.select("id", "part", "fails").join(known, "id", "left").groupBy("part", "fails")
            .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column], copies: str | None = None,
                  id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What each filter removes at each step of every order of the filters, per part of the documents.

    ``failures`` says for each filter, named by a letter, whether the column
    ``text`` fails it; ``copies`` names one more that fails texts which a
    smaller id has too.  ``labels`` has ``doc_id``, ``quality`` and ``toxic``.

    One row per part, ``filter_order`` and ``step``, also where nothing is
    removed.  ``removed`` documents fail the step's filter and passed all
    before; ``redundant`` ones fail it too but were gone already;
    ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are
    removed documents with these labels; ``shapley`` sums what the filter
    removes over all orders.

    The number of orders grows with the factorial of the number of filters,
    which should be small.  Null texts and parts count as empty ones.
    Repeated rows count each; rows equal in id are no copies of each other.  Of
    several labels for one id, any that says good or toxic counts.  Texts may
    be of any length.  An empty table gives no rows.
    """
    names = [*failures, *([copies] if copies else [])]
    reach, leave = _path_counts(len(names))
    counts = stored(failure_counts(docs, labels, failures, copies, id_col, text_col, part_col), "failure-counts")

    def total(of: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(of)).otherwise(0))

    # an edge of the lattice: one more filter is applied to what a state has kept
    edges = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(1 << f).alias("bit"),
                               F.lit(reach[state] * leave[state | 1 << f]).alias("orders"))
                      for state in range(1 << len(names)) for f in range(len(names)) if not state & 1 << f])
    fails, state, bit = F.col("fails"), F.col("edge.state"), F.col("edge.bit")
    failed, still_there = fails.bitwiseAND(bit) != 0, fails.bitwiseAND(state) == 0
    removals = (counts.withColumn("edge", F.explode(edges)).groupBy("part", "edge").agg(
        total("rows", still_there & ~failed).alias("kept"),
        total("rows", still_there & failed).alias("removed"),
        total("rows", ~still_there & failed).alias("redundant"),
        total("rows", fails == bit).alias("unique_fails"),
        total("good", still_there & failed).alias("good_lost"),
        total("toxic", still_there & failed).alias("toxic_lost")))
    removals = stored(removals.select("part", "edge.*", *removals.columns[2:]), "filter-removals")
    shapley = removals.groupBy("part", "bit").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))

    steps = []
    for order in permutations(range(len(names))):
        for step, f in enumerate(order):
            steps.append(("".join(names[g] for g in order), step + 1, sum(1 << g for g in order[:step]), 1 << f))
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, bit int")
    return (removals.join(steps, ["state", "bit"]).join(shapley, ["part", "bit"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", "shapley"))
