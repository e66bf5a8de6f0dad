"""Cause and location vocabularies of the bus and streetcar tables compared.

Before the two road feeds are combined it is worth knowing how far their
spellings of causes and places agree.  All five views come from one
per-value frequency table (see ``side_frequencies``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.operators.profile import (bag_difference, intersection, melt_columns,
                                         overlap_counts, side_frequencies)

COMPARED = ["Incident", "Location"]


def _freq(bus: DataFrame, streetcar: DataFrame) -> DataFrame:
    return side_frequencies(bus, streetcar, COMPARED)


def distinct_values(bus: DataFrame, streetcar: DataFrame) -> DataFrame:
    """Distinct causes and locations per road service (NULL is a value)."""
    parts = [melt_columns(df, COMPARED).withColumn("service_type", F.lit(tag))
             for df, tag in ((bus, "bus"), (streetcar, "streetcar"))]
    return parts[0].unionByName(parts[1]).select("service_type", "column_name", "value").distinct()


def vocabulary_difference(bus: DataFrame, streetcar: DataFrame) -> DataFrame:
    """Values occurring more often in one feed, with their surplus."""
    return bag_difference(_freq(bus, streetcar), "bus", "streetcar")


def vocabulary_intersection(bus: DataFrame, streetcar: DataFrame) -> DataFrame:
    """Values the two feeds share."""
    return intersection(_freq(bus, streetcar))


def vocabulary_overlap_report(bus: DataFrame, streetcar: DataFrame) -> DataFrame:
    """One row per column comparing the two vocabularies."""
    return overlap_counts(_freq(bus, streetcar), "bus", "streetcar").select(
        "column_name", "bus_distinct", "streetcar_distinct", "common", "bus_only",
        "streetcar_only", "uncommon")


def uncommon_value_count(bus: DataFrame, streetcar: DataFrame) -> DataFrame:
    """Values whose frequency differs between the feeds, per column."""
    return vocabulary_overlap_report(bus, streetcar).select(
        "column_name", F.col("uncommon").alias("uncommon_count"))


def common_value_count(bus: DataFrame, streetcar: DataFrame) -> DataFrame:
    """Distinct values present in both feeds, per column."""
    return vocabulary_overlap_report(bus, streetcar).select(
        "column_name", F.col("common").alias("common_count"))
