"""Column expressions used across the package; all are built-in Spark SQL functions."""

from ordercraft.functions.money import exact_mean_2dp, money, pct, round2
from ordercraft.functions.parse import (
    parse_day_first_date,
    parse_decimal_text,
    parse_whole_number,
)
from ordercraft.functions.text import snake_case, strip_unicode, title_case

__all__ = [
    "exact_mean_2dp", "money", "pct", "round2",
    "parse_day_first_date", "parse_decimal_text", "parse_whole_number",
    "snake_case", "strip_unicode", "title_case",
]
