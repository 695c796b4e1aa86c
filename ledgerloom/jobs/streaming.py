"""Streaming jobs over the feeds, each resumable from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources import Store, TableSet
from ledgerloom.sources.tables import table_glob
from ledgerloom.streaming import feeds


def streaming_payment_fees(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Current fee per payment from the payment feed read as a stream; each ``as_of`` has its own stream."""
    t = TableSet(spark, data_dir)
    name = "streaming_payment_fees" + (f"_{as_of}" if as_of else "")
    return feeds.stream_payment_fees(
        spark, table_glob(data_dir, "transactions"), t.custom_pricing, t.default_pricing, Store(spark, data_dir), as_of, name
    )


def streaming_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per method from on-time rows of the streamed feed; late rows set aside."""
    return feeds.stream_daily_volume(spark, table_glob(data_dir, "transactions"), Store(spark, data_dir))


def streaming_delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order counts per country and state from the streamed order log."""
    return feeds.stream_delivery_outcomes(spark, table_glob(data_dir, "deliveries"), Store(spark, data_dir))


def incremental_payments_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments panel kept current batch by batch from the monthly payments feed."""
    t = TableSet(spark, data_dir)
    return feeds.stream_payments_panel(
        spark, table_glob(data_dir, "payments"), t.merchants, t.payment_methods, Store(spark, data_dir)
    )
