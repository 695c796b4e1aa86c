"""Declared schemas of the input tables and a typed reader.

Inputs are read with an explicit ``StructType`` rather than an inferred one,
so a file whose values do not fit fails at read time instead of silently
changing the type of every downstream column.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONEY = T.DecimalType(10, 2)
_RATE = T.DecimalType(5, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "merchants": _schema(
        ("customer_id", T.LongType()),
        ("country_code", T.StringType()),
        ("organization_name", T.StringType()),
        ("sales_manager_id", T.LongType()),
        ("first_payment_date", T.DateType()),
        ("channel", T.IntegerType()),
    ),
    "payment_methods": _schema(
        ("payment_method_id", T.IntegerType()),
        ("fixed_rate", _RATE),
        ("variable_rate", _RATE),
    ),
    "default_pricing": _schema(
        ("payment_method_id", T.IntegerType()),
        ("starts_at", T.DateType()),
        ("ends_at", T.DateType()),
        ("fixed_rate", _RATE),
        ("variable_rate", _RATE),
    ),
    "custom_pricing": _schema(
        ("customer_id", T.LongType()),
        ("custom_pricing_id", T.LongType()),
        ("payment_method_id", T.IntegerType()),
        ("starts_at", T.DateType()),
        ("ends_at", T.DateType()),
        ("fixed_rate", _RATE),
        ("variable_rate", _RATE),
    ),
    "transactions": _schema(
        ("payment_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("payment_date", T.DateType()),
        ("payment_method_id", T.IntegerType()),
        ("total_volume", _MONEY),
        ("received_at", T.TimestampNTZType()),
    ),
    "payments": _schema(
        ("customer_id", T.LongType()),
        ("payment_month", T.DateType()),
        ("payment_method_id", T.IntegerType()),
        ("total_transactions", T.LongType()),
        ("total_volume", T.DecimalType(18, 2)),
    ),
    "retail": _schema(
        ("time", T.TimestampNTZType()),
        ("category_level_0", T.StringType()),
        ("category_level_1", T.StringType()),
        ("category_level_2", T.StringType()),
        ("price_before_discount_includ_vat_eur", T.DecimalType(12, 2)),
        ("discount_value_eur", T.DecimalType(12, 2)),
        ("item_cogs_net_vat_eur", T.DecimalType(12, 2)),
        ("num_of_sold_sku_items", T.LongType()),
        ("waste_num_of_items", T.LongType()),
        ("unique_skus_listed", T.LongType()),
        ("unique_skus_sold", T.LongType()),
    ),
    "deliveries": _schema(
        ("created_date", T.StringType()),
        ("country", T.StringType()),
        ("restaurant_id", T.LongType()),
        ("restaurant_name", T.StringType()),
        ("order_state", T.StringType()),
        ("cancel_reason", T.StringType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` under ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class TableSet:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def merchants(self) -> DataFrame:
        return self.table("merchants")

    @cached_property
    def payment_methods(self) -> DataFrame:
        return self.table("payment_methods")

    @cached_property
    def default_pricing(self) -> DataFrame:
        return self.table("default_pricing")

    @cached_property
    def custom_pricing(self) -> DataFrame:
        return self.table("custom_pricing")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @cached_property
    def retail(self) -> DataFrame:
        return self.table("retail")

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.table("deliveries")


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching input table ``name``, whether stored as one file or a folder of files.

    File stream sources need a folder or a glob, not a single file path.
    """
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"
