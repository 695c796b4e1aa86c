"""CSV in and out: header files written by one report and read back by another."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_scan(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, date_cols: Iterable[str] = ()
) -> DataFrame:
    """Read CSV files with a header row.

    With a ``schema`` values are read as declared; without one the types are
    inferred (a second pass over the files). ``date_cols`` are parsed as ISO
    dates, a value that does not parse becoming NULL.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    for c in date_cols:
        df = df.withColumn(c, F.try_to_date(F.col(c).cast("string")))
    return df


def csv_sink(df: DataFrame, path: str) -> str:
    """Replace the CSV folder at ``path`` with ``df`` (one header row per part file); returns the path."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path
