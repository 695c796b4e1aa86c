"""Helpers for building small typed inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.tables import SCHEMAS


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def M(s: str) -> decimal.Decimal:
    return decimal.Decimal(s)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """A DataFrame with the declared schema of input table ``name``."""
    return spark.createDataFrame(rows, SCHEMAS[name])


def normalise(value):
    """Comparable form of a value: NaN as None, decimals as floats."""
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _sort_key(row: tuple) -> tuple:
    # Floats are rounded only to put rows in a stable order; values are compared unrounded.
    return tuple(
        (v is None, str(type(v)), float(f"{v:.6g}") if isinstance(v, float) else v) for v in row
    )


def sorted_rows(rows) -> list[tuple]:
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def same_rows(a, b, rel: float = 1e-9) -> bool:
    """Same multiset of rows; floats equal up to a relative ``rel`` (summation order may differ)."""
    a, b = sorted_rows(a), sorted_rows(b)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > rel * max(1.0, abs(u), abs(v)):
                    return False
            elif u != v:
                return False
    return True
