"""Overlapping day intervals as spans that don't overlap."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def elementary_spans(intervals: DataFrame, keys: list[str], starts: str, ends: str) -> DataFrame:
    """Cut the days of each key wherever an interval starts or has just ended.

    Returns ``keys, valid_from, valid_to``, both days included: within a span, every interval
    covers either all days or none. Gaps between intervals are spans too.
    """
    cuts = F.explode(F.array(F.col(starts), F.date_add(ends, 1)))
    w = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        intervals.select(*keys, cuts.alias("valid_from"))
        .distinct()
        .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(w), 1))
        .where(F.col("valid_to").isNotNull())
    )


def join_equal_neighbours(spans: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Make one span of neighbouring spans of a key with equal ``values`` (NULL equals NULL) and no gap between them."""
    w = Window.partitionBy(*keys).orderBy("valid_from")
    same = [F.col(v).eqNullSafe(F.lag(v).over(w)) for v in values]
    follows = F.coalesce(F.date_add(F.lag("valid_to").over(w), 1) == F.col("valid_from"), F.lit(False))
    new = (~reduce(lambda a, b: a & b, same, follows)).cast("int")
    runs = spans.withColumn("_new", new).withColumn("_run", F.sum("_new").over(w))
    joined = runs.groupBy(*keys, "_run").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), *[F.first(v).alias(v) for v in values]
    )
    return joined.select(*keys, "valid_from", "valid_to", *values)
