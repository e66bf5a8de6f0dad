"""Clock-time text of the sheets, read as minute or hour of day.

The feeds type times two ways: 24-hour 'H:MM' / 'HH:MM' (subway) and
12-hour 'h:MM:SS AM' (bus and streetcar).  Surrounding spaces are ignored;
any other text gives NULL.  Each form is recognised by one regular
expression and its numbers are read with ``split``, which keeps the
generated code small wherever the expression is inlined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_24H = r"\A\d{1,2}:[0-5]\d\z"
CLOCK_12H = r"\A\d{1,2}:[0-5]\d:[0-5]\d [AaPp][Mm]\z"


def hour_of_day(c: Column) -> Column:
    """Hour 0-23 of a clock text, NULL when unparsable; '12:35:00 AM' is 0."""
    t = F.trim(c)
    h = F.get(F.split(t, ":", 2), 0).try_cast("int")
    pm = F.upper(F.substring(t, -2, 2)) == "PM"
    return (F.when(t.rlike(CLOCK_24H) & (h <= 23), h)
            .when(t.rlike(CLOCK_12H) & h.between(1, 12), h % 12 + F.when(pm, 12).otherwise(0)))


def minute_of_day(c: Column) -> Column:
    """Minute 0-1439 of a clock text, NULL when unparsable."""
    minutes = F.substring(F.get(F.split(F.trim(c), ":", 3), 1), 1, 2).try_cast("int")
    return hour_of_day(c) * 60 + minutes
