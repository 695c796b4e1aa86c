"""Small frame-level operators: typed NULL filling, slicing, predicate counts,
metric unpivoting, previews and distinct values."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import day_name, weekday_number

_NUMBER = (T.IntegralType, T.FractionalType, T.DecimalType)


def fill_nulls_by_type(df: DataFrame) -> DataFrame:
    """Missing text becomes ``''`` and missing numbers 0 (in the column's own type); dates and times stay."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(""))
        elif isinstance(f.dataType, _NUMBER):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def fill_measures(df: DataFrame, exclude: Iterable[str]) -> DataFrame:
    """Zero-fill every numeric column except ``exclude`` (keys keep their NULLs)."""
    skip = set(exclude)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name not in skip and isinstance(f.dataType, _NUMBER):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def slice_rows(
    df: DataFrame,
    equals: Mapping[str, object] | None = None,
    among: Mapping[str, Iterable] | None = None,
    since: Mapping[str, str | _dt.date] | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Rows matching every equality, list membership and inclusive start date; optional projection.

    Written as plain filters so they reach the Parquet scan.
    """
    cond: Column = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, vs in (among or {}).items():
        cond = cond & F.col(c).isin(list(vs))
    for c, d in (since or {}).items():
        cond = cond & (F.col(c) >= F.lit(str(d)).cast("date"))
    out = df.where(cond)
    return out.select(*columns) if columns else out


def predicate_counts(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Row count and the number of rows matching each named predicate, in one pass."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(p).alias(name) for name, p in predicates.items()]
    )
    names = ["rows", *predicates]
    return row.select(*[F.col(n).cast("long") for n in names]).unpivot([], names, "check", "n")


def metrics_to_rows(df: DataFrame, keys: list[str], metrics: list[str], as_double: bool = True) -> DataFrame:
    """One row per key and metric (``metric``, ``value``), for reports that list measures."""
    src = df.select(*keys, *[(F.col(m).cast("double") if as_double else F.col(m)).alias(m) for m in metrics])
    return src.unpivot(keys, metrics, "metric", "value")


def preview(df: DataFrame, order_by: list[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in an explicit order (a DataFrame has none of its own)."""
    return df.orderBy(*order_by).limit(n)


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values or tuples of ``cols``."""
    return df.select(*cols).distinct()


def calendar_features(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``date``, ``day_name``, ``weekday`` (Monday = 1), ``day_of_month`` and ``month_number``."""
    d = F.to_date(F.col(date_col))
    return df.withColumns(
        {
            "date": d,
            "day_name": day_name(d),
            "weekday": weekday_number(d),
            "day_of_month": F.dayofmonth(d),
            "month_number": F.month(d),
        }
    )
