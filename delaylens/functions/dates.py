"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sheet year inside a workbook name such as 'metro-bus-delay-data-2022.xlsx'.
FILE_YEAR_PATTERN = r"-data-(\d+)\.xlsx"


def month_start(c: Column) -> Column:
    """First day of the date's month, as a date (NULL stays NULL)."""
    return F.trunc(c, "month")


def file_year(source_file: Column) -> Column:
    """The integer between '-data-' and '.xlsx' in a workbook name."""
    return F.regexp_extract(source_file, FILE_YEAR_PATTERN, 1).try_cast("int")
