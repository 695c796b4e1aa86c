"""Profiling, validation and approximate-statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import quality as plan
from ledgerloom.plans.pricing import valid_payments
from ledgerloom.sources import TableSet
from ledgerloom.sources.tables import table_path


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the raw payment feed."""
    return plan.column_profile(TableSet(spark, data_dir).transactions)


def date_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which text columns of the order log hold date-times, and with invalid values?"""
    return plan.date_validity(TableSet(spark, data_dir).deliveries)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of monthly transactions and volume."""
    return plan.describe_numeric(TableSet(spark, data_dir).payments, ["total_transactions", "total_volume"])


def volume_box_summary(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Box-plot numbers of monthly payment volume."""
    return plan.volume_box_summary(TableSet(spark, data_dir).payments, "total_volume", k)


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return plan.day_sets(t.retail, t.deliveries)


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day of the shop and order data and whether every day has rows."""
    return plan.date_coverage(_days(spark, data_dir))


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without rows inside each data set's range."""
    return plan.missing_dates(_days(spark, data_dir))


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised headers of the shop and order tables, as their files have them."""
    found = {name: spark.read.parquet(table_path(data_dir, name)) for name in ("retail", "deliveries")}
    return plan.normalize_column_names(spark, {"retail": (found["retail"], False), "deliveries": (found["deliveries"], True)})


def activation_date_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of merchant activation dates."""
    return plan.activation_date_histogram(TableSet(spark, data_dir).merchants, bins)


def approx_monthly_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct paying merchants per month and method."""
    return plan.approx_monthly_distinct_payers(TableSet(spark, data_dir).transactions)


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate volume quantiles per method over valid payments."""
    return plan.approx_volume_quantiles(valid_payments(TableSet(spark, data_dir).transactions))
