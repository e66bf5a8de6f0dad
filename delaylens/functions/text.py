"""Text cleanups applied to place names and free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix added to road locations so that a map geocoder stays in the city.
GEOCODE_SUFFIX = ", Toronto"

# ASCII white space plus the no-break space, as a regex character class.
BLANK_CLASS = "[ \\t\\n\\x0B\\f\\r\\u00A0]"


def title_case(c: Column) -> Column:
    """Lower-case the text and capitalise the first letter after each space.

    Only the space character separates words, so 'KING/BATHURST' becomes
    'King/bathurst'; surrounding white space is kept.
    """
    return F.initcap(c)


def append_suffix(c: Column, suffix: str = GEOCODE_SUFFIX) -> Column:
    """Append ``suffix``; NULL stays NULL."""
    return F.concat(c, F.lit(suffix))


def is_blank(c: Column) -> Column:
    """True for text that is empty or only white space (NULL is not blank)."""
    return c.rlike(f"^{BLANK_CLASS}*$")


def spelling_normal_form(c: Column) -> Column:
    """Upper-case, no-break spaces made spaces, white-space runs collapsed, trimmed."""
    upper = F.upper(c)
    spaced = F.regexp_replace(upper, "\\u00A0", " ")
    collapsed = F.regexp_replace(spaced, "\\s+", " ")
    # most texts need none of this, and looking for what would be changed costs less than three replacements
    changed = F.startswith(upper, F.lit(" ")) | F.endswith(upper, F.lit(" "))
    for part in ("  ", "\u00A0", "\t", "\n", "\x0B", "\f", "\r"):
        changed |= F.contains(upper, F.lit(part))
    return F.when(changed, F.regexp_replace(collapsed, "^ | $", "")).otherwise(upper)


def strip_white(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, "^\\s+|\\s+$", "")
