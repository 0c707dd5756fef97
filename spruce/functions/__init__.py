"""Column expressions. Everything here builds a ``Column`` that runs inside the
JVM, so projections that use it stay in whole-stage code generation."""

from spruce.functions.dates import (
    parse_date,
    week_number,
    month_of,
    day_of,
    time_parts,
    utc_date,
    split_key,
)
from spruce.functions.text import sentinel_to_null, number_text_to_int, exact_in
from spruce.functions.flags import flag_in, flag_both

__all__ = [
    "parse_date",
    "week_number",
    "month_of",
    "day_of",
    "time_parts",
    "utc_date",
    "split_key",
    "sentinel_to_null",
    "number_text_to_int",
    "exact_in",
    "flag_in",
    "flag_both",
]
