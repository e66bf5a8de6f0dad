"""The download list: which workbook link serves each service and sheet year.

Links are matched on their last path segment only, so digits elsewhere in
the URL (a year inside a resource id, say) never decide the year.  Both
operators are one aggregation over the list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sheet link's last path segment ends in '-data-<digits>.xlsx'.
SHEET_LINK_PATTERN = r"[^/]*-data-(\d+)\.xlsx\z"
SHEET_YEAR_PATTERN = r"-data-(\d+)\.xlsx\z"
# The resource id sits between 'resource/' and the next '/download/'.
RESOURCE_ID_PATTERN = r"resource/(.*?)/download/"

DEFAULT_YEARS = (2022, 2023)


def sheet_links(links: DataFrame) -> DataFrame:
    """Sheet links with their year and resource id; other links are dropped."""
    url = F.col("url")
    return (links.where(url.rlike(SHEET_LINK_PATTERN))
            .select("service", "url", "position",
                    F.regexp_extract(url, SHEET_YEAR_PATTERN, 1).try_cast("int").alias("year"),
                    F.regexp_extract(url, RESOURCE_ID_PATTERN, 1).alias("resource_id")))


def source_manifest(links: DataFrame) -> DataFrame:
    """One row per service and sheet year; the last listed link wins."""
    best = F.max_by(F.struct("resource_id", "url"), F.col("position"))
    return (sheet_links(links).groupBy("service", "year").agg(best.alias("w"))
            .select("service", "year", "w.resource_id", "w.url"))


def source_select(links: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Per service and wanted year, the first listed link; unlisted years give no row."""
    wanted = [int(y) for y in years]
    return (sheet_links(links).where(F.col("year").isin(wanted))
            .groupBy("service", "year").agg(F.min_by("url", F.col("position")).alias("url")))
