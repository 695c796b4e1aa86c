"""Calendars: fill empty periods inside each key's span, date ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_periods(
    df: DataFrame,
    keys: list[str],
    period: str,
    step: str,
    fill: dict[str, object] | None = None,
) -> DataFrame:
    """Add the missing periods between each key's first and last period.

    ``df`` holds one row per key and period (e.g. week-ending dates with
    ``step='7 days'``). The span of every key is expanded with ``sequence`` on
    the executors and left-joined to the data, so the calendar grows with the
    number of keys, not with the rows. ``fill`` gives values for the added
    rows' measures; measures left out stay NULL.
    """
    spans = df.groupBy(*keys).agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    cal = spans.select(
        *keys, F.explode(F.sequence("_lo", "_hi", F.expr(f"interval {step}"))).alias(period)
    )
    out = cal.join(df, [*keys, period], "left")
    types = dict(out.dtypes)
    for name, value in (fill or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(types[name])))
    return out


def date_spine(lo: Column, hi: Column, step: str = "1 day") -> Column:
    """Array of dates from ``lo`` to ``hi`` inclusive (empty when ``lo > hi``)."""
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr(f"interval {step}"))).otherwise(F.array())
