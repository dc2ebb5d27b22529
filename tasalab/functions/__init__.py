"""Column-level functions shared by the operators (all JVM-side expressions)."""

from tasalab.functions.dates import in_calendar, month_abbrev, month_index, month_number, month_start, period_id
from tasalab.functions.numbers import human_size, mask_out_of_range, nan_to_null, round_clip, safe_corr
from tasalab.functions.text import (coerce_count, extension, first_segment, last_segment, nonblank, parse_decimal,
                                    parse_decimal_exact, round_text_half_even, safe_filename, strip_space, title_case)

__all__ = [
    "coerce_count", "extension", "first_segment", "human_size", "in_calendar", "last_segment", "mask_out_of_range",
    "month_abbrev", "month_index", "month_number", "month_start", "nan_to_null", "nonblank", "parse_decimal",
    "parse_decimal_exact", "period_id", "round_clip", "round_text_half_even", "safe_corr", "safe_filename",
    "strip_space", "title_case",
]
