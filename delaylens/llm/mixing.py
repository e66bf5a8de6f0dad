"""Sampling rates that bring a corpus to target weights per domain.

Documents belong to domains softly: a classifier trained on a labelled table
gives each document a probability for every domain, in hundredths.  A
document's rate is how often it should appear.  The rates are the
least-squares fit of expected tokens per domain to the targets, found by
projected gradient steps from one appearance each: a step moves all rates
along the gradient and lifts those that fall below the lower bound.  Each
step takes the gradient where it ends, not where it starts, so it may be of
any length without overshooting; steps get longer until the fit stops
improving.  Finding a step needs only sums per domain over a table that
counts documents with equal probabilities together, and a document's rate
follows from its probabilities and the few steps.

Everything is built from DataFrame and SQL functions and Spark's models.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.operators.storing import stored

#: Labelled documents that the classifier is fitted on at most, about.
TRAINING_ROWS, FEATURES = 10_000, 4_096


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, tokens, belongs): words of every document and its probability per domain.

    ``labelled`` has ``text`` and ``domain``; other domains and nulls are not
    learned from.  If fewer than two domains have examples, every document
    belongs to those as they are shared among the examples, or to all alike.
    """
    place = F.array_position(F.lit(domains), F.col("domain")) - 1
    known = labelled.where(F.col("domain").isin(domains))
    share = min(1.0, TRAINING_ROWS / max(known.count(), 1))
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    examples = stored(hashing.transform(
        known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
        .select(_words("text").alias("words"), place.cast("double").alias("domain")))
        .select("features", "domain"), "domain-examples")
    found = {int(r["domain"]): r["count"] for r in examples.groupBy("domain").count().collect()}
    words = docs.select(id_col, _words(text_col).alias("words")).withColumn("tokens", F.size("words").cast("long"))
    if len(found) < 2:
        total = sum(found.values()) or len(domains)
        alike = [found.get(i, 0 if found else 1) / total for i in range(len(domains))]
        return words.select(id_col, "tokens", F.lit(alike).alias("belongs"))
    model = LogisticRegression(labelCol="domain", maxIter=12, regParam=0.01, family="multinomial").fit(examples)
    absent = len(domains) - model.numClasses  # the last domains, if they have no examples
    belongs = F.concat(vector_to_array("probability"), F.array_repeat(F.lit(0.0), absent))
    scored = model.transform(hashing.transform(words)).select(id_col, "tokens", belongs.alias("belongs"))
    return scored.withColumn("belongs", _in_hundredths(F.col("belongs")))


def _in_hundredths(belongs: Column) -> Column:
    """Rounded probabilities, the likeliest one taking what is left to 1."""
    likeliest = F.array_position(belongs, F.array_max(belongs)) - 1
    rounded = F.transform(belongs, lambda p, i: F.when(i == likeliest, 0).otherwise(F.round(p * 100).cast("int")))
    rest = 100 - F.aggregate(rounded, F.lit(0), lambda a, b: a + b)
    return F.transform(rounded, lambda p, i: F.when(i == likeliest, rest).otherwise(p) / 100)


def _rate(steps: list[list[float]], domains: int, least: float) -> Column:
    """The rate after ``steps``, each a slope per domain."""
    if not steps:
        return F.lit(float(max(1.0, least)))
    return F.aggregate(F.lit(steps), F.lit(float(max(1.0, least))), lambda rate, slope: F.greatest(
        F.lit(float(least)), rate - sum((F.get("belongs", F.lit(i)) * slope[i] for i in range(1, domains)),
                                        F.get("belongs", F.lit(0)) * slope[0])))


def mixing_rates(posteriors: DataFrame, targets: dict[str, float], least: float = 0.0,
                 tolerance: float = 1e-4) -> DataFrame:
    """``posteriors`` with ``rate``, for domains in the order of ``targets``.

    Weights in ``targets`` are positive and count relative to their sum.  With
    ``least`` 0 the corpus keeps its expected size; with ``least`` 1 no
    document is thinned out, and the corpus grows until every domain reaches
    its weight.  Where the targets cannot be met, the closest fit remains.
    The fit ends when it comes closer by less than ``tolerance``, a share of
    the corpus.
    """
    weights = np.array(list(targets.values()), float) / sum(targets.values())
    n = len(weights)
    part = [F.get("belongs", F.lit(i)) for i in range(n)]
    alike = stored(posteriors.groupBy("belongs").agg(F.sum("tokens").alias("tokens")), "equal-posteriors")

    def sums(steps: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens per domain after ``steps``, and those that each pair of domains shares in movable rates."""
        # a generated column, so that each rate is computed once and not in every sum
        rated = alike.select("tokens", "belongs", F.explode(F.array(_rate(steps, n, least))).alias("rate"))
        movable = F.when((F.col("rate") > least) | F.lit(not steps), F.col("tokens"))
        found = rated.agg(*[F.sum(F.col("tokens") * p * F.col("rate")) for p in part],
                          *[F.sum(movable * p * other) for p in part for other in part]).first()
        found = np.array([x or 0.0 for x in found])
        return found[:n], found[n:].reshape(n, n)

    reached, shared = sums([])
    totals = reached / max(1.0, least)
    size = totals.sum() if least < 1 else (totals / weights).max() * least
    steps, length, closer = [], 1e3, True
    while size and closer and np.linalg.norm(reached / size - weights) > tolerance:
        before = np.linalg.norm(reached / size - weights)
        # the slope sought is the length times the error that it leads to; Newton's method finds it
        slope = np.zeros(n)
        gap, share = slope / length - (reached / size - weights), 1.0
        while np.abs(gap).max() > tolerance / 10 and share > 1e-4:
            tried = slope - share * np.linalg.solve(np.eye(n) / length + shared / size, gap)
            tokens, movable = sums([*steps, tried.tolist()])
            off = tried / length - (tokens / size - weights)
            if off @ off < gap @ gap:
                slope, gap, reached, shared, share = tried, off, tokens, movable, 1.0
            else:
                share /= 2
        steps.append(slope.tolist())
        closer = before - np.linalg.norm(reached / size - weights) > tolerance
        length *= 10
    return posteriors.withColumn("rate", _rate(steps, n, least))


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tokens, belongs, rate) of every row of ``docs``.

    Null and empty texts have no tokens; repeated rows are rated alike.
    Other columns are not read, and an empty table gives no rows.
    """
    return mixing_rates(stored(domain_posteriors(docs, labelled, list(targets), id_col, text_col),
                               "domain-posteriors"), targets, least)


def appearances(rate: Column, *by: str) -> Column:
    """A whole number of copies whose mean is ``rate``, drawn by a hash of the columns ``by``."""
    return F.floor(rate + F.pmod(F.xxhash64(*by), F.lit(1_000_000)) / 1_000_000).cast("int")
