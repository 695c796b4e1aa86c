"""Pricing and payment-feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import pricing as plan
from ledgerloom.plans import feed, invoicing
from ledgerloom.sources import Store, TableSet, upsert_latest
from ledgerloom.sources.catalog import replace_tables
from ledgerloom.sources.store import add_rows


def payment_fees(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Fee of every payment (one row per matching contract and list period); writes the fee table."""
    t = TableSet(spark, data_dir)
    fees = plan.payment_fees(t.transactions, t.custom_pricing, t.default_pricing, as_of)
    return Store(spark, data_dir).write(fees, "payment_fees")


def effective_rates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The contract and list period that price each payment."""
    t = TableSet(spark, data_dir)
    return plan.effective_rates(t.transactions, t.custom_pricing, t.default_pricing, as_of)


def payment_fees_latest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One fee per payment, merged into the fee table keyed by ``payment_id``.

    A re-sent payment replaces its earlier fee row (the later ``received_at`` wins), and so
    does a newer run with other rates or another ``as_of``; rerunning on the same input
    leaves the table unchanged.
    """
    t = TableSet(spark, data_dir)
    fees = plan.payment_fees_latest(t.transactions, t.custom_pricing, t.default_pricing, as_of, keep_received_at=True)
    table = upsert_latest(
        Store(spark, data_dir),
        "payment_fees_latest",
        fees,
        key=["payment_id"],
        order_by=[F.col("received_at").desc()],
    )
    return table.select(*plan.FEE_COLUMNS)


def _fees_latest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = TableSet(spark, data_dir)
    return plan.payment_fees_latest(t.transactions, t.custom_pricing, t.default_pricing, as_of)


def monthly_fee_revenue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Fee revenue per month and payment method."""
    return plan.monthly_fee_revenue(_fees_latest(spark, data_dir, as_of))


def merchant_fee_statement(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly fee statement per merchant."""
    t = TableSet(spark, data_dir)
    return plan.merchant_fee_statement(_fees_latest(spark, data_dir, as_of), t.merchants)


def merchant_fee_variance(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """What contracts cost: monthly fees per merchant beside the same payments at list prices."""
    t = TableSet(spark, data_dir)
    return plan.merchant_fee_variance(t.transactions, t.custom_pricing, t.default_pricing, as_of)


def custom_rate_coverage(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly share of payments priced by contracts, list prices or nothing."""
    return plan.custom_rate_coverage(_fees_latest(spark, data_dir, as_of))


def merchant_price_calendar(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rates in force per merchant and method as periods that never overlap; writes the calendar table."""
    t = TableSet(spark, data_dir)
    return Store(spark, data_dir).write(plan.merchant_price_calendar(t.custom_pricing, t.default_pricing, as_of), "merchant_price_calendar")


def merchant_invoices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly invoices per merchant, from a table of postings that only grows.

    Each run posts the payments and corrections that arrived since the last one. A run with
    a reporting date of its own keeps its own postings.
    """
    t, store = TableSet(spark, data_dir), Store(spark, data_dir)
    name = "invoice_postings" if as_of is None else f"invoice_postings_{as_of}"
    posted = store.read(name, invoicing.POSTINGS) if store.exists(name) else spark.createDataFrame([], invoicing.POSTINGS)
    add_rows(store, name, invoicing.new_postings(t.transactions, t.custom_pricing, t.default_pricing, posted, as_of))
    return invoicing.merchant_invoices(store.read(name, invoicing.POSTINGS))


def price_change_effect(spark: SparkSession, data_dir: str, as_of=None, days: int = 90) -> DataFrame:
    """Whether merchants pay more or less often after a contract starts, against those without contracts."""
    t = TableSet(spark, data_dir)
    return plan.price_change_effect(t.transactions, t.custom_pricing, t.default_pricing, as_of, days)


def pricing_changes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """History of rate changes per contract."""
    t = TableSet(spark, data_dir)
    return plan.pricing_changes(t.custom_pricing, t.default_pricing, as_of)


def previous_contract(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each contract with its predecessor on the same merchant and method."""
    t = TableSet(spark, data_dir)
    return plan.previous_contract(t.custom_pricing, as_of).drop("fixed_rate", "variable_rate")


def previous_default_rate(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The list period in force before each contract."""
    t = TableSet(spark, data_dir)
    return plan.previous_default_rate(t.custom_pricing, t.default_pricing, as_of)


def overlapping_contracts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Pairs of overlapping contracts or list periods."""
    t = TableSet(spark, data_dir)
    return plan.overlapping_contracts(t.custom_pricing, t.default_pricing, as_of)


def merchant_activity_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last payment day per merchant and the delay from activation."""
    t = TableSet(spark, data_dir)
    return plan.merchant_activity_window(t.transactions, t.merchants)


def load_pricing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load merchants, transactions and both rate tables into typed catalog tables."""
    names = ["merchants", "transactions", "custom_pricing", "default_pricing"]
    return replace_tables(spark, data_dir, names)


def transactions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payment feed; writes the clean table and the quarantine with reasons."""
    t = TableSet(spark, data_dir)
    store = Store(spark, data_dir)
    checked = feed.classify_valid_payments(t.transactions, t.merchants)
    checked = store.write(checked, "transactions_checked")
    store.write(checked.where(F.col("reason").isNotNull()), "transactions_quarantine")
    clean = store.write(checked.where(F.col("reason").isNull()).drop("reason"), "transactions_clean")
    return clean


def transactions_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each known defect in the raw payment feed."""
    t = TableSet(spark, data_dir)
    return feed.quality_report(t.transactions, t.merchants, t.payment_methods)
