"""Checks of the subway delay-code decoding.

The published subway table is an inner join of incidents to the code
lookup, so unknown codes lose rows and repeated codes multiply them.
These reports account for both.  The lookup is aggregated to one row per
code before it meets the incidents, so no check multiplies rows itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.functions import strip_white


def duplicate_lookup_codes(lookup: DataFrame) -> DataFrame:
    """Codes listed more than once, with their entry and description counts."""
    desc = F.col("Code_Description")
    return (lookup.groupBy("Delay_Code")
            .agg(F.count(F.lit(1)).alias("entries"),
                 (F.count_distinct(desc) + F.max(desc.isNull().cast("int"))).cast("bigint")
                 .alias("descriptions"))
            .where(F.col("entries") > 1))


def _entries_per_code(lookup: DataFrame) -> DataFrame:
    return lookup.groupBy("Delay_Code").agg(F.count(F.lit(1)).alias("entries"))


def join_fanout_audit(subway_raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw, unmatched, matched, output and extra rows of the code decoding."""
    per_code = _entries_per_code(lookup)
    joined = subway_raw.select("code").join(per_code, F.col("code") == F.col("Delay_Code"), "left")
    counts = joined.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("entries").isNull()).alias("unmatched_rows"),
        F.coalesce(F.sum("entries"), F.lit(0)).cast("bigint").alias("output_rows"))
    matched = F.col("raw_rows") - F.col("unmatched_rows")
    return counts.select("raw_rows", "unmatched_rows", matched.alias("matched_rows"),
                         "output_rows", (F.col("output_rows") - matched).alias("extra_rows"))


def unmatched_delay_codes(subway_raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Codes the lookup cannot decode, their lost rows, and whether a tidied code would match."""
    exact = _entries_per_code(lookup).select("Delay_Code")
    lost = (subway_raw.select("code")
            .join(exact, F.col("code") == F.col("Delay_Code"), "left_anti")
            .groupBy("code").agg(F.count(F.lit(1)).alias("rows")))
    tidy = (lookup.select(F.upper(strip_white(F.col("Delay_Code"))).alias("tidy"))
            .where(F.col("tidy").isNotNull()).distinct())
    key = F.upper(strip_white(F.col("code")))
    near = lost.join(tidy, key == F.col("tidy"), "left")
    return near.select(
        F.col("code").alias("Code"), "rows",
        F.when(F.col("code").isNull(), F.lit(None).cast("boolean"))
         .otherwise(F.col("tidy").isNotNull()).alias("near_match"))
