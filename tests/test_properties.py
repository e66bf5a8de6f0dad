"""Laws of the combining operators, checked on generated bags of values."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from delaylens.operators.combine import align_and_tag, lookup_join
from delaylens.operators.profile import overlap_counts, side_frequencies

VALUES = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "A", "a ", "d"])), max_size=12)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _bag(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@SETTINGS
@given(a=VALUES, b=VALUES)
def test_overlap_counts_equal_set_operation_definitions(spark, a, b):
    got = overlap_counts(side_frequencies(_bag(spark, a), _bag(spark, b), ["v"]), "a", "b").collect()
    ca, cb = Counter(a), Counter(b)
    values = set(ca) | set(cb)
    uncommon = len({v for v in values if ca[v] != cb[v]})
    common = len({v for v in values if ca[v] > 0 and cb[v] > 0})
    if not values:
        assert got == []
        return
    row = got[0]
    assert (row["uncommon"], row["common"]) == (uncommon, common)
    minus = _bag(spark, a).exceptAll(_bag(spark, b)).distinct().count()
    minus += _bag(spark, b).exceptAll(_bag(spark, a)).distinct().count()
    assert row["uncommon"] == minus
    assert row["common"] == _bag(spark, a).intersect(_bag(spark, b)).count()


@SETTINGS
@given(a=VALUES, b=VALUES)
def test_tagged_union_keeps_every_row(spark, a, b):
    left = _bag(spark, a).withColumn("x", F.lit(1))
    right = _bag(spark, b).withColumn("y", F.lit(2))
    out = align_and_tag([(left, "left"), (right, "right")], order_from=right)
    assert out.columns == ["v", "service_type"]
    assert out.count() == len(a) + len(b)


@SETTINGS
@given(facts=VALUES, codes=VALUES)
def test_lookup_join_size_is_the_sum_of_key_matches(spark, facts, codes):
    fact = spark.createDataFrame([(v, i) for i, v in enumerate(facts)], "code string, i int")
    dim = spark.createDataFrame([(v, f"d{i}") for i, v in enumerate(codes)], "Delay_Code string, d string")
    per_code = Counter(c for c in codes if c is not None)
    expected = sum(per_code[f] for f in facts if f is not None)
    assert lookup_join(fact, dim, "code", "Delay_Code").count() == expected
