"""Inclusive interval joins."""

from __future__ import annotations

from pyspark.sql import DataFrame


def interval_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[tuple[str, str]],
    point: str,
    starts: str,
    ends: str,
) -> DataFrame:
    """Left join ``right`` rows whose key columns equal ``left``'s and whose
    inclusive interval ``[starts, ends]`` contains ``left[point]``.

    Planned as an equi-join on the keys with a range residual. A row with a
    NULL key or point matches nothing and is kept once with NULLs. The join
    strategy is left to Spark: adaptive execution broadcasts by measured size
    and splits the partitions of hot or NULL keys on the left side.
    """
    cond = (left[point] >= right[starts]) & (left[point] <= right[ends])
    for lk, rk in keys:
        cond = cond & (left[lk] == right[rk])
    return left.join(right, cond, "left")
