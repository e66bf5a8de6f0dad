"""Secrets in texts, found through a trigram index.

Every rule is a regular expression.  What three letters a match must contain
follows from the expression itself: ``api_?key`` needs ``api``, ``pik``, ``ike``
and ``key``, or else ``api``, ``pi_``, ``i_k``, ``_ke`` and ``key``.  The index lists,
for each such trigram, the texts that hold it.  Only texts whose postings meet a
rule's needs are searched with the rule.  A rule without any needed trigram is
matched against every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as regex
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.operators.storing import stored

#: An expression with more ways to match than this is not taken apart further.
MOST_WAYS = 64
#: Elements that are summed by one ``aggregate``, which copies its list for each of them.
SUMMED_TOGETHER = 256


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    The pattern must mean the same to Java and Python.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNED = SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                                r"([A-Za-z0-9+/_.=-]+)", group=2, least=12)
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]{14,}")
HEX_RUN = SecretRule("hex", r"[0-9a-f]{16,}")
#: Credentials whose issuers give them a fixed form.
ISSUED = [
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{16,}"),
]
RULES = [ASSIGNED, ACCESS_KEY, HEX_RUN, *ISSUED]


def _joined(left: list[tuple], right: list[tuple]) -> list[tuple]:
    """Each way of ``left`` followed by each of ``right``; a way is a tuple of literal runs."""
    return [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(left, right)]


def _ways(parsed) -> list[tuple]:
    """Literal runs that stand in a match, for each way to match; between runs anything may stand."""
    ways = [("",)]
    for kind, value in parsed:
        if kind is regex.LITERAL:
            more = [(chr(value),)]
        elif kind is regex.SUBPATTERN:
            more = _ways(value[3])
        elif kind is regex.BRANCH:
            more = [way for branch in value[1] for way in _ways(branch)]
        elif kind is regex.AT:
            continue
        elif kind is regex.MAX_REPEAT and value[:2] == (0, 1):
            more = [("",), *_ways(value[2])]
        elif kind is regex.MAX_REPEAT and value[0] > 0:
            # one repetition follows what stands before, then any number of others
            more = [(*way, "") for way in _ways(value[2])]
        else:
            more = [("", "")]
        if len(ways) * len(more) > MOST_WAYS:
            more = [("", "")]
        ways = _joined(ways, more)
    return ways


def needed_trigrams(pattern: str) -> list[set[str]]:
    """The trigrams, in lower case, that a match must hold: all of one of these sets.

    Empty if some match needs none, so that nothing can be ruled out.
    """
    sets = [{run[i:i + 3].lower() for run in way for i in range(len(run) - 2)} for way in _ways(_parser.parse(pattern))]
    return [] if not all(sets) else [s for i, s in enumerate(sets) if s not in sets[:i]]


def trigram_postings(texts: DataFrame, text_col: str, trigrams: list[str]) -> DataFrame:
    """(trigram, text_key): the texts that hold each of ``trigrams`` in any case.

    Equal texts share a key.  Different ones could share it too, which only
    makes them candidates together.
    """
    # bound by a lambda, so that a text is lowered once and not for every trigram
    held = F.transform(F.array(F.lower(text_col)), lambda low: F.filter(
        F.array(*map(F.lit, trigrams)), lambda trigram: F.contains(low, trigram)))
    return texts.select(F.explode(held[0]).alias("trigram"), F.xxhash64(text_col).alias("text_key"))


def candidates(postings: DataFrame, needs: dict[str, list[set[str]]]) -> DataFrame:
    """(text_key, kinds): the rules whose needed trigrams meet in a text."""
    held = postings.groupBy("text_key").agg(F.collect_set("trigram").alias("held"))
    def met(sets):
        return reduce(Column.__or__, [F.size(F.array_except(F.array(*map(F.lit, sorted(s))), "held")) == 0 for s in sets])

    kinds = F.array_compact(F.array(*[F.when(met(sets), F.lit(kind)) for kind, sets in needs.items()]))
    return held.select("text_key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _running_sums(numbers: Column) -> Column:
    """The sums of the first one, two, ... elements of a list that is not empty."""
    def sums(values):
        return F.aggregate(values, F.array().cast("array<bigint>"),
                           lambda done, x: F.concat(done, F.array(last(done) + x)))

    def last(done):
        return F.coalesce(F.get(done, F.size(done) - 1), F.lit(0).cast("bigint"))

    def chained(parts):
        return F.flatten(F.zip_with(parts, sums(F.transform(parts, last)), lambda part, through: F.transform(
            part, lambda x: x + through - last(part))))

    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(SUMMED_TOGETHER))
    parts = F.transform(starts, lambda start: sums(F.slice(numbers, start, SUMMED_TOGETHER)))
    return F.transform(F.array(parts), chained)[0]


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Places of a rule's matches as (start, order, end, kind), counted in characters, end exclusive; null without any."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    sizes = F.zip_with(matches, values, lambda m, v: F.struct(
        F.length(m).cast("bigint").alias("all"), F.length(v).alias("value")))
    # matches alternate with the texts between them, which gives every match its place
    steps = F.zip_with(F.split(text, rule.pattern, -1), sizes, lambda gap, size: F.length(gap) + F.coalesce(size["all"], F.lit(0)))
    placed = F.zip_with(sizes, _running_sums(steps), lambda size, end: F.when(size["value"] >= rule.least, F.struct(
        (end - size["all"]).alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))))
    return F.when(text.rlike(rule.pattern), F.array_compact(placed))


def find_secrets(docs: DataFrame, rules: list[SecretRule] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each document's id with ``secrets``, a list of (start, end, kind) by start, then by the order of ``rules``.

    Matches of one rule are the leftmost that do not overlap; those of
    different rules may.  Texts are searched whole, whatever their length.
    Every row gives one row, also if it is repeated or has no id; a null text
    counts as empty and holds nothing; an empty table gives no rows.  Other
    columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    needs = {rule.kind: needed for rule in rules if (needed := needed_trigrams(rule.pattern))}
    if needs:
        trigrams = sorted(set().union(*[s for sets in needs.values() for s in sets]))
        index = stored(trigram_postings(texts, "text", trigrams).distinct(), "trigram-postings")
        texts = (texts.withColumn("text_key", F.xxhash64("text"))
                 .join(candidates(index, needs), "text_key", "left"))
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(F.col("text"), rule, order)
        found.append(F.when(F.array_contains("kinds", rule.kind), spans) if rule.kind in needs else spans)
    spans = F.array_sort(F.flatten(F.array_compact(F.array(*found))))
    return texts.select(F.col("id").alias(id_col), F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("secrets"))
