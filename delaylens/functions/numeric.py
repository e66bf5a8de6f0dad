"""Number recognition and integer narrowing for sheet cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text that counts as a number in a sheet cell: optional sign, digits with an
# optional decimal point (or a leading point), optional exponent, surrounding
# white space allowed.  'NaN', 'inf', '1f', '0x1A', '35A' and '' are not numbers.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def is_numeric(c: Column) -> Column:
    """True when the cell's text is a number; NULL cells are not numbers."""
    return F.coalesce(c.cast(StringType()).rlike(NUMBER_PATTERN), F.lit(False))


def narrow_to_int(c: Column, from_text: bool = False) -> Column:
    """Narrow a whole-number or numeric-text column to ``int``.

    Fractions truncate toward zero; values outside the ``int`` range, NaN and
    unparsable text become NULL instead of failing the job.
    """
    if from_text:
        c = c.cast(StringType()).try_cast("double")
    return c.try_cast("int")
