"""Profiling operators: counts, distinct values and two-sided value frequencies.

Bag comparisons of two tables (except-all in both directions, intersect,
common and un-common value counts) all follow from one tagged union
grouped by value, with a per-side count.  That is one shuffle of partially
aggregated (value, side) counts instead of one set operation per question.
NULL is a value equal to itself, as in grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One-row frame holding the row count."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def preview(df: DataFrame, n: int = 5, ordered: bool = True) -> DataFrame:
    """A few rows for inspection; ordered by every column when asked, for stable output."""
    return (df.orderBy(*df.columns) if ordered else df).limit(n)


def melt_columns(df: DataFrame, columns: list[str], name: str = "column_name",
                 value: str = "value") -> DataFrame:
    """One (column name, value) row per input row and listed column, in one scan."""
    pairs = [F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns]
    return df.select(F.inline(F.array(*pairs)))


def side_frequencies(a: DataFrame, b: DataFrame, columns: list[str]) -> DataFrame:
    """Per column name and value, its occurrences in ``a`` (n_a) and in ``b`` (n_b)."""
    tagged = (melt_columns(a, columns).withColumn("side", F.lit("a"))
              .unionByName(melt_columns(b, columns).withColumn("side", F.lit("b"))))
    return (tagged.groupBy("column_name", "value")
            .agg(F.count_if(F.col("side") == "a").alias("n_a"),
                 F.count_if(F.col("side") == "b").alias("n_b")))


def bag_difference(freq: DataFrame, a_name: str, b_name: str) -> DataFrame:
    """Values with surplus on one side: the bag differences a-b and b-a."""
    a_minus_b = F.col("n_a") > F.col("n_b")
    side = F.when(a_minus_b, F.lit(f"{a_name}_minus_{b_name}")).otherwise(F.lit(f"{b_name}_minus_{a_name}"))
    surplus = F.abs(F.col("n_a") - F.col("n_b"))
    return (freq.where(F.col("n_a") != F.col("n_b"))
            .select("column_name", side.alias("side"), "value", surplus.alias("surplus")))


def intersection(freq: DataFrame) -> DataFrame:
    """Distinct values present on both sides."""
    return freq.where((F.col("n_a") > 0) & (F.col("n_b") > 0)).select("column_name", "value")


def overlap_counts(freq: DataFrame, a_name: str, b_name: str) -> DataFrame:
    """Per column: distinct values per side, common, one-sided and un-common counts."""
    a, b = F.col("n_a"), F.col("n_b")
    return freq.groupBy("column_name").agg(
        F.count_if(a > 0).alias(f"{a_name}_distinct"),
        F.count_if(b > 0).alias(f"{b_name}_distinct"),
        F.count_if((a > 0) & (b > 0)).alias("common"),
        F.count_if((a > 0) & (b == 0)).alias(f"{a_name}_only"),
        F.count_if((b > 0) & (a == 0)).alias(f"{b_name}_only"),
        F.count_if(a != b).alias("uncommon"))


def except_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag difference a - b (NULLs match)."""
    return a.exceptAll(b)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set intersection (NULLs match)."""
    return a.intersect(b)
