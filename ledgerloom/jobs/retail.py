"""Jobs over the shop's daily category records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import retail as plan
from ledgerloom.sources import Store, TableSet


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.prepare_retail(TableSet(spark, data_dir).retail)


def retail_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the shop export and store it, with a product-only table beside it."""
    store = Store(spark, data_dir)
    prepared = store.write(_prepared(spark, data_dir), "retail_prepared")
    store.write(plan.products(prepared), "retail_products")
    return prepared


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day before and after discounts."""
    return plan.daily_revenue(_prepared(spark, data_dir))


def revenue_spikes(spark: SparkSession, data_dir: str, n: int = 28, k: float = 1.5) -> DataFrame:
    """Days on which revenue jumped or dropped out of line, for the shop and its categories."""
    return plan.revenue_spikes(_prepared(spark, data_dir), n, k)


def weekly_revenue(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Revenue per week, empty weeks as 0."""
    return plan.weekly_revenue(_prepared(spark, data_dir), since)


def weekly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue per top-level category with weekly totals and shares."""
    return plan.weekly_category_revenue(_prepared(spark, data_dir))


def weekly_revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why weekly revenue changed: items sold, prices and discounts per category."""
    return plan.weekly_revenue_drivers(_prepared(spark, data_dir))


def discount_sales_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold per day with and without a discount, per category."""
    return plan.discount_sales_uplift(_prepared(spark, data_dir))


def weekly_waste_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly waste cost over cost of goods sold per level-1 product category."""
    return plan.weekly_waste_rate(_prepared(spark, data_dir))


def weekly_category_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly waste per level-1 product category with weekly totals and shares."""
    return plan.weekly_category_waste(_prepared(spark, data_dir))


def rank_categories(spark: SparkSession, data_dir: str, show_by: str = "percentage") -> DataFrame:
    """Top-level categories ordered by mean weekly revenue share."""
    return plan.rank_categories(plan.weekly_category_revenue(_prepared(spark, data_dir)), show_by)


def waste_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waste items and cost per level-1 product category."""
    return plan.waste_by_category(_prepared(spark, data_dir))


def top_waste_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest waste cost."""
    return plan.top_waste_categories(_prepared(spark, data_dir), k)


def waste_by_weekday(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Wasted items per weekday in the top waste categories."""
    return plan.waste_by_weekday(_prepared(spark, data_dir), k)


def waste_expanding_mean(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Waste per day of month in the top waste categories and its running mean."""
    return plan.waste_expanding_mean(_prepared(spark, data_dir), k)


def assortment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median SKUs listed and sold per level-2 category."""
    return plan.assortment_medians(_prepared(spark, data_dir))


def sell_through(spark: SparkSession, data_dir: str, min_listed: float = 50) -> DataFrame:
    """Sell-through of level-2 categories listing at least ``min_listed`` SKUs."""
    return plan.sell_through(plan.assortment_medians(_prepared(spark, data_dir)), min_listed)


def weekly_assortment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly medians of daily listed and sold SKU totals."""
    return plan.weekly_assortment_medians(_prepared(spark, data_dir))


def listed_sold_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of weekly median listed and sold SKUs."""
    return plan.listed_sold_correlation(plan.weekly_assortment_medians(_prepared(spark, data_dir)))


def rank_by_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-1 categories by median daily listed SKUs."""
    return plan.rank_by_assortment(_prepared(spark, data_dir))


def scaled_weekly_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly assortment medians scaled within each level-1 category."""
    return plan.scaled_weekly_assortment(_prepared(spark, data_dir))


def category_sales_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily items sold with one column per level-1 category."""
    return plan.category_sales_matrix(_prepared(spark, data_dir))


def category_correlations(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Level-1 category pairs whose daily sales correlate above ``threshold``."""
    return plan.category_correlations(_prepared(spark, data_dir), threshold)


def correlated_category_rolling_mean(spark: SparkSession, data_dir: str, threshold: float = 0.5, n: int = 7) -> DataFrame:
    """Seven-row trailing mean of daily sales of correlated categories."""
    return plan.correlated_category_rolling_mean(_prepared(spark, data_dir), threshold, n)


def category_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit and waste per level-1 product category."""
    return plan.category_economics(_prepared(spark, data_dir))


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category tree: sorted children of each category."""
    return plan.category_hierarchy(_prepared(spark, data_dir))


def listed_sku_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Kernel density of daily listed-SKU totals."""
    return plan.listed_sku_density(_prepared(spark, data_dir), points)
