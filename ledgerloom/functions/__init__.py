"""Column expressions shared across the analyses."""

from ledgerloom.functions.text import clean_text, normalize_name
from ledgerloom.functions.dates import (
    as_of_date,
    day_name,
    iso_week,
    month_start,
    parse_order_time,
    week_end,
    weekday_number,
    whole_months_between,
)
from ledgerloom.functions.math import pct_label, pearson, ratio, share

__all__ = [
    "as_of_date",
    "clean_text",
    "day_name",
    "iso_week",
    "month_start",
    "normalize_name",
    "parse_order_time",
    "pct_label",
    "pearson",
    "ratio",
    "share",
    "week_end",
    "weekday_number",
    "whole_months_between",
]
