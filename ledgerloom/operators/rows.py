"""Row selection: latest version per key, value exclusion."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], order_by: list[Column]) -> DataFrame:
    """Keep one row per ``key``: the first by ``order_by`` (e.g. latest ``received_at``).

    Planned as a shuffle on the key plus a per-group limit of one, which Spark
    pre-applies before the shuffle (``WindowGroupLimit``).
    """
    w = Window.partitionBy(*key).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def exclude_values(df: DataFrame, col: str | Column, values: Iterable) -> DataFrame:
    """Drop rows whose value is in ``values``; rows with a NULL value are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return df.where(~F.coalesce(c.isin(list(values)), F.lit(False)))
