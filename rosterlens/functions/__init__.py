"""Column expressions shared by the operators."""

from rosterlens.functions.dates import (
    month_start,
    parse_dotted_date,
    parse_iso_date,
    quarter_year,
    year_of,
)
from rosterlens.functions.shares import (
    pct_of_rounded_ratio,
    pct_rounded,
    pct_scaled_first,
    ratio_pct,
    round_half_even,
    scaled_pct,
)
from rosterlens.functions.sizing import broadcast_if_small, row_count_at_most
from rosterlens.functions.text import first_name, regex_contains, split_roles, strip_space

__all__ = [
    "broadcast_if_small", "first_name", "month_start", "parse_dotted_date", "parse_iso_date",
    "pct_of_rounded_ratio", "pct_rounded", "pct_scaled_first", "quarter_year", "ratio_pct",
    "regex_contains", "round_half_even", "row_count_at_most", "scaled_pct", "split_roles",
    "strip_space", "year_of",
]
