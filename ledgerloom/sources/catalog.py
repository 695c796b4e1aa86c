"""Typed catalog tables: reload inputs idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import SCHEMAS, table_path


def typed(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``name``; a value that the type cannot hold unaltered fails the job."""
    cols = []
    for field in SCHEMAS[name].fields:
        raw = F.col(field.name)
        cast = raw.try_cast(field.dataType)
        checked = F.when(
            raw.isNotNull() & (cast.isNull() | (cast.cast(df.schema[field.name].dataType) != raw)),
            F.raise_error(F.concat(F.lit(f"{name}.{field.name}: value does not fit {field.dataType.simpleString()}: "), raw.cast("string"))),
        ).otherwise(cast)
        cols.append(checked.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def replace_table(df: DataFrame, name: str, path: str) -> int:
    """Replace catalog table ``name``, stored at ``path``, with ``df`` (never append); returns the rows written.

    The path is given so that a session whose catalog has forgotten the table can load it again.
    """
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name).count()


def replace_tables(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    """Load each input table with its declared types into a catalog table of the same name."""
    store = Store(spark, data_dir)
    written = []
    for name in names:
        raw = spark.read.parquet(table_path(data_dir, name))
        written.append((name, replace_table(typed(raw, name), name, store.path(f"tables/{name}"))))
    return spark.createDataFrame(written, "table_name string, rows_written bigint")
