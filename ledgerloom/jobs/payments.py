"""Jobs over the monthly payments feed and the merchant-by-month panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import payments as plan
from ledgerloom.plans import retention
from ledgerloom.plans import segmentation as seg
from ledgerloom.sources import Store, TableSet
from ledgerloom.sources.csv import csv_scan

CONTRIBUTION_SCHEMA = "customer_id bigint, months bigint, total_commission double, commission_per_month double, contribution double"


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return plan.payments_panel(t.merchants, t.payments, t.payment_methods)


def payments_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant-by-month panel and store it for the payment analyses."""
    return Store(spark, data_dir).write(_panel(spark, data_dir).select(*plan.PANEL_COLUMNS), "payments_panel")


def customer_month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activated merchant with every month from activation to the last payment month."""
    t = TableSet(spark, data_dir)
    return plan.customer_month_spine(t.merchants, t.payments).select("customer_id", "payment_month", "months_active")


def monthly_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission of each raw monthly payments row at the rate card."""
    t = TableSet(spark, data_dir)
    return plan.monthly_commission(t.payments, t.payment_methods)


def payments_before_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payments rows dated before the merchant's activation month."""
    t = TableSet(spark, data_dir)
    return plan.payments_before_activation(t.payments, t.merchants)


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payments rows of unknown merchants."""
    t = TableSet(spark, data_dir)
    return plan.orphan_payments(t.payments, t.merchants)


def key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of merchants, payments and panel on customers and months."""
    t = TableSet(spark, data_dir)
    return plan.key_reconciliation(t.merchants, t.payments, _panel(spark, data_dir))


def never_paid_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants without any monthly payments row."""
    t = TableSet(spark, data_dir)
    return plan.never_paid_customers(t.merchants, t.payments)


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly merchants, transactions, volume and commission."""
    return plan.monthly_kpis(_panel(spark, data_dir))


def monthly_kpis_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs as one row per month and metric."""
    return plan.monthly_kpis_long(plan.monthly_kpis(_panel(spark, data_dir)))


def customer_contribution_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-merchant commission contribution, written as a CSV folder with a header and read back."""
    store = Store(spark, data_dir)
    contribution = plan.customer_contribution(_panel(spark, data_dir))
    path = store.write_csv(contribution.select("customer_id", "months", "total_commission", "commission_per_month", "contribution"), "customer_contribution")
    return csv_scan(spark, path, CONTRIBUTION_SCHEMA)


def commission_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed versus variable commission overall and per method."""
    return plan.commission_mix(_panel(spark, data_dir))


def monthly_commission_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed and variable commission shares per month."""
    return plan.monthly_commission_mix(_panel(spark, data_dir))


def commission_mix_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation of the monthly fixed commission share."""
    return plan.commission_mix_stability(plan.monthly_commission_mix(_panel(spark, data_dir)))


def method_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission and transactions per payment method, ranked."""
    return plan.method_shares(_panel(spark, data_dir))


def method_ticket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average payment size per method."""
    return plan.method_ticket_size(_panel(spark, data_dir))


def monthly_ticket_size(spark: SparkSession, data_dir: str, method: int = 11) -> DataFrame:
    """Monthly average payment size of one method."""
    return plan.monthly_ticket_size(_panel(spark, data_dir), method)


def method_user_mix(spark: SparkSession, data_dir: str, method: int = 11) -> DataFrame:
    """Method split of the merchants who ever used one method."""
    return plan.method_user_mix(_panel(spark, data_dir), method)


def channel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission, transactions and merchants per acquisition channel."""
    return plan.channel_shares(_panel(spark, data_dir))


def monthly_channel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel shares within each month."""
    return plan.monthly_channel_shares(_panel(spark, data_dir))


def top_commission_rows(spark: SparkSession, data_dir: str, method: int = 11, k: int = 20) -> DataFrame:
    """Largest panel rows of one method by commission."""
    return plan.top_commission_rows(_panel(spark, data_dir), method, k)


def channel_unit_economics(spark: SparkSession, data_dir: str, monthly_spend: float = 10000.0) -> DataFrame:
    """Acquisition spend per unit of commission, transaction and merchant."""
    return plan.channel_unit_economics(_panel(spark, data_dir), monthly_spend)


def cohort_acquisition_cost(spark: SparkSession, data_dir: str, monthly_spend: float = 10000.0) -> DataFrame:
    """New merchants per activation month and channel and the spend per merchant."""
    return plan.cohort_acquisition_cost(TableSet(spark, data_dir).merchants, monthly_spend)


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of each cohort and channel per month."""
    return plan.cohort_activity(_panel(spark, data_dir))


def cohort_payback(spark: SparkSession, data_dir: str, monthly_spend: float = 10000.0) -> DataFrame:
    """Running commission per cohort as a multiple of monthly spend."""
    return plan.cohort_payback(plan.cohort_activity(_panel(spark, data_dir)), monthly_spend)


def mature_cohorts(spark: SparkSession, data_dir: str, min_age: int = 1, monthly_spend: float = 10000.0) -> DataFrame:
    """Payback rows of cohorts at least ``min_age`` months old."""
    payback = plan.cohort_payback(plan.cohort_activity(_panel(spark, data_dir)), monthly_spend)
    return plan.mature_cohorts(payback, min_age)


def cohort_return_target(
    spark: SparkSession, data_dir: str, target: float = 3, min_age: int = 1, monthly_spend: float = 10000.0
) -> DataFrame:
    """When each cohort had returned ``target`` times its monthly acquisition spend."""
    return retention.cohort_return_target(mature_cohorts(spark, data_dir, min_age, monthly_spend), target)


def cohort_payback_forecast(spark: SparkSession, data_dir: str, monthly_spend: float = 10000.0, target: float = 3) -> DataFrame:
    """Payback curves of young cohorts, continued by what is typical of their channel."""
    return retention.cohort_payback_forecast(cohort_activity(spark, data_dir), monthly_spend, target)


def monthly_commission_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of monthly commission per channel by new, kept, returned and lost merchants."""
    return retention.monthly_commission_drivers(_panel(spark, data_dir))


def merchant_idle_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each merchant to make no payments next month.

    Writes the error on the last known month, which the measured model has not seen, to ``merchant_idle_risk_error``.
    """
    risk, error = retention.merchant_idle_risk(_panel(spark, data_dir))
    Store(spark, data_dir).write(error, "merchant_idle_risk_error")
    return risk


def _gaps(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = TableSet(spark, data_dir)
    never = plan.never_paid_customers(t.merchants, t.payments)
    gaps = plan.activity_gaps(_panel(spark, data_dir), never)
    return t.merchants, never, gaps


def activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant-months that follow an idle month."""
    return _gaps(spark, data_dir)[2]


def segment_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel make-up of the never-paid and gap segments."""
    return plan.segment_by_channel(*_gaps(spark, data_dir))


def segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of merchants that never paid or had a gap."""
    return plan.segment_rates(*_gaps(spark, data_dir))


def customer_median_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median monthly payment size per merchant."""
    return plan.customer_median_ticket(_panel(spark, data_dir))


def _outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> tuple[DataFrame, DataFrame]:
    panel = _panel(spark, data_dir)
    return panel, plan.ticket_outliers(plan.customer_median_ticket(panel), k)


def ticket_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Merchants whose median ticket lies outside the interquartile fences."""
    return _outliers(spark, data_dir, k)[1]


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and commission of upper-outlier merchants versus the rest."""
    return plan.outlier_impact(*_outliers(spark, data_dir))


def outlier_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method mix of upper-outlier merchants."""
    return plan.outlier_method_mix(*_outliers(spark, data_dir))


def cumulative_outlier_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-outlier merchants by activation month with a running total."""
    _, outliers = _outliers(spark, data_dir)
    return plan.cumulative_outlier_signups(TableSet(spark, data_dir).merchants, outliers)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-merchant monthly averages of transactions, volume and commission."""
    return plan.customer_features(_panel(spark, data_dir))


def standardized_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the three merchant features."""
    return seg.standardized_features(plan.customer_features(_panel(spark, data_dir)))


def customer_segments_k10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten k-means segments on the three standardised features."""
    feats = seg.standardized_features(plan.customer_features(_panel(spark, data_dir)))
    return seg.kmeans_segments(feats, seg.FEATURES, k=10, seed=42)


def _segments_k100(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["volume_per_month", "transactions_per_month"]
    feats = seg.standardized_features(plan.customer_features(_panel(spark, data_dir)), cols)
    return seg.kmeans_segments(feats, cols, k=100, seed=42)


def customer_segments_k100(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hundred k-means segments on standardised volume and transactions per month."""
    return _segments_k100(spark, data_dir)


def cluster_sizes(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Merchants per segment of the fine segmentation, largest first."""
    return seg.cluster_sizes(_segments_k100(spark, data_dir), k)


def largest_cluster_members(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Merchants in the ``k`` largest fine segments."""
    return seg.largest_cluster_members(_segments_k100(spark, data_dir), k)


def commission_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Histogram of commission per merchant-month."""
    return plan.commission_histogram(plan.customer_contribution(_panel(spark, data_dir)), bins)
