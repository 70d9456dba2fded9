"""Column-level functions: text cleaning, parsing, dates, keys, regions, money, statistics."""

from pricelens.functions.text import (
    extract_code,
    month_number,
    parse_iso_date,
    parse_number,
    title_words,
    trim_blanks,
    trim_whitespace,
)
from pricelens.functions.dates import calendar_labels, date_parts, month_start
from pricelens.functions.keys import surrogate_key
from pricelens.functions.regions import classify_groups, standardize_exact, standardize_patterns, standardize_numerals
from pricelens.functions.money import convert_currency, price_to_index_ratio, pct_change
from pricelens.functions.stats import t_test_p_value

__all__ = [
    "extract_code", "month_number", "parse_iso_date", "parse_number", "title_words",
    "trim_blanks", "trim_whitespace", "calendar_labels", "date_parts", "month_start",
    "surrogate_key", "classify_groups", "standardize_exact", "standardize_patterns",
    "standardize_numerals", "convert_currency", "price_to_index_ratio", "pct_change",
    "t_test_p_value",
]
