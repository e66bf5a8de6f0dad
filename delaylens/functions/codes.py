"""Fixed code tables of the transit feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subway line codes and the names the published table spells out.
LINE_NAMES = {
    "YU": "Yonge-University (YU)",
    "BD": "Bloor-Danforth (BD)",
    "SRT": "Scarborough (SRT)",
    "SHP": "Sheppard (SHP)",
}

# Direction spellings folded to five codes (after trimming and upper-casing).
DIRECTION_CODES = {
    "N": ["N", "NB", "N/B"],
    "S": ["S", "SB", "S/B"],
    "E": ["E", "EB", "E/B"],
    "W": ["W", "WB", "W/B"],
    "B": ["B", "BW", "BOTH WAYS"],
}

# Marker text of the code sheet's embedded header row.
CODE_SHEET_HEADER = "SUB RMENU CODE"


def value_map(c: Column, mapping: dict[str, str]) -> Column:
    """Replace exact matches by the mapped value; others and NULL pass through."""
    items = list(mapping.items())
    first = F.when(c == items[0][0], F.lit(items[0][1]))
    chain = reduce(lambda acc, kv: acc.when(c == kv[0], F.lit(kv[1])), items[1:], first)
    return chain.otherwise(c)


def line_name(c: Column) -> Column:
    """Spell out a subway line code ('YU' -> 'Yonge-University (YU)')."""
    return value_map(c, LINE_NAMES)


def unified_direction(c: Column) -> Column:
    """Fold a direction spelling to N, S, E, W or B; anything else is NULL.

    Surrounding white space and case do not matter.
    """
    key = F.upper(F.regexp_replace(c, "^\\s+|\\s+$", ""))
    out = None
    for code, spellings in DIRECTION_CODES.items():
        cond = key.isin(spellings)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out
