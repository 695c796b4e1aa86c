"""Reusable DataFrame operators."""

from ledgerloom.operators.rows import latest_per_key, exclude_values
from ledgerloom.operators.joins import interval_left_join
from ledgerloom.operators.calendar import fill_periods, date_spine
from ledgerloom.operators.frames import (
    calendar_features,
    distinct_values,
    fill_measures,
    fill_nulls_by_type,
    metrics_to_rows,
    predicate_counts,
    preview,
    slice_rows,
)
from ledgerloom.operators.spans import elementary_spans, join_equal_neighbours
from ledgerloom.operators.stats import (
    exact_quantiles,
    equal_width_histogram,
    minmax_scale,
    standardize,
    trailing_mean,
)

__all__ = [
    "calendar_features",
    "distinct_values",
    "fill_measures",
    "fill_nulls_by_type",
    "metrics_to_rows",
    "predicate_counts",
    "preview",
    "slice_rows",
    "date_spine",
    "elementary_spans",
    "equal_width_histogram",
    "exact_quantiles",
    "exclude_values",
    "fill_periods",
    "interval_left_join",
    "join_equal_neighbours",
    "latest_per_key",
    "minmax_scale",
    "standardize",
    "trailing_mean",
]
