"""Column expressions: built-in Spark functions composed for the feeds."""

from delaylens.functions.clock import hour_of_day, minute_of_day
from delaylens.functions.codes import line_name, unified_direction, value_map
from delaylens.functions.dates import file_year, month_start
from delaylens.functions.numeric import NUMBER_PATTERN, is_numeric, narrow_to_int
from delaylens.functions.text import (append_suffix, is_blank, spelling_normal_form,
                                      strip_white, title_case)

__all__ = [
    "NUMBER_PATTERN", "append_suffix", "file_year", "hour_of_day", "is_blank",
    "is_numeric", "line_name", "minute_of_day", "month_start", "narrow_to_int",
    "spelling_normal_form", "strip_white", "title_case", "unified_direction", "value_map",
]
