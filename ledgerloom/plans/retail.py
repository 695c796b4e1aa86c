"""Retail: revenue, waste, assortment and category correlation for a grocery shop.

Input rows are daily category records exported from a workbook. Preparation
cleans the category text, zero-fills missing numbers and adds calendar fields
and unit economics. ``Save me`` is a technical level-1 group: product
analyses leave it out, revenue reports keep it.

Profit subtracts the net-of-VAT unit cost from the VAT-inclusive price, as
the shop's own reports do.

Weeks run Monday to Sunday and are labelled by their Sunday. Series that
skip a week are filled with an explicit calendar per key; windows run over
one category's days or weeks, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import clean_text, day_name, iso_week, pearson, pct_label, share, week_end, weekday_number
from ledgerloom.operators import fill_nulls_by_type, fill_periods, minmax_scale, trailing_mean
from ledgerloom.operators.stats import gaussian_kde

TECHNICAL_CATEGORY = "Save me"
MONEY = "decimal(38,2)"
# Column name used in the sales matrix for a category left blank in the export.
BLANK_LABEL = "(blank)"


def prepare_retail(retail: DataFrame) -> DataFrame:
    """Clean every text column, zero-fill numbers, add calendar fields and unit economics."""
    text = [f.name for f in retail.schema.fields if isinstance(f.dataType, T.StringType)]
    df = fill_nulls_by_type(retail.withColumns({c: clean_text(c) for c in text}))
    price = F.col("price_before_discount_includ_vat_eur")
    discount = F.col("discount_value_eur")
    cogs = F.col("item_cogs_net_vat_eur")
    sold = F.col("num_of_sold_sku_items")
    waste = F.col("waste_num_of_items")
    revenue_before = (price * sold).cast(MONEY)
    revenue_after = ((price - discount) * sold).cast(MONEY)
    profit_before = (revenue_after - cogs * sold).cast(MONEY)
    waste_cogs = (waste * cogs).cast(MONEY)
    return df.select(
        *df.columns,
        F.to_date("time").alias("date"),
        day_name("time").alias("day_name"),
        weekday_number("time").alias("weekday"),
        F.dayofmonth("time").alias("day_of_month"),
        revenue_before.alias("revenue_before_discount"),
        revenue_after.alias("revenue_after_discount"),
        profit_before.alias("profit_before_waste"),
        waste_cogs.alias("waste_cogs"),
        (profit_before - waste_cogs).cast(MONEY).alias("profit_after_waste"),
    )


def products(prepared: DataFrame) -> DataFrame:
    """Prepared rows without the technical ``Save me`` group."""
    return prepared.where(F.col("category_level_1") != TECHNICAL_CATEGORY)


def daily_revenue(prepared: DataFrame) -> DataFrame:
    """Revenue before and after discounts per day."""
    return prepared.groupBy("date").agg(
        F.sum("revenue_before_discount").alias("revenue_before_discount"),
        F.sum("revenue_after_discount").alias("revenue_after_discount"),
    )


def revenue_spikes(prepared: DataFrame, n: int = 28, k: float = 1.5) -> DataFrame:
    """Days on which revenue left the range of the ``n`` days with sales before them.

    Judged are the whole shop (no category), each top-level category, and each level-1
    category within it. The range reaches ``k`` interquartile ranges beyond the quartiles.
    Days with a shorter history aren't judged.
    """
    top, level_1 = "category_level_0", "category_level_1"
    daily = prepared.groupBy("date", top, level_1).agg(F.sum("revenue_after_discount").alias("revenue"))
    series = daily.groupingSets([("date",), ("date", top), ("date", top, level_1)], "date", top, level_1).agg(
        F.sum("revenue").cast(MONEY).alias("revenue")
    )
    before = Window.partitionBy(top, level_1).orderBy("date").rowsBetween(-n, -1)
    quartiles = F.percentile(F.col("revenue").cast("double"), F.array(F.lit(0.25), F.lit(0.75))).over(before)
    reach = F.lit(float(k)) * (F.col("quartiles")[1] - F.col("quartiles")[0])
    return (
        series.withColumns({"quartiles": quartiles, "days": F.count("*").over(before)})
        .where(F.col("days") == n)
        .select(top, level_1, "date", "revenue", (F.col("quartiles")[0] - reach).alias("low"), (F.col("quartiles")[1] + reach).alias("high"))
        .where("revenue < low OR revenue > high")
    )


def weekly_sum(df: DataFrame, metrics: list[str], keys: list[str] = (), since=None) -> DataFrame:
    """Monday-to-Sunday sums labelled by the Sunday, empty weeks inside each key's span as 0."""
    keys = list(keys)
    if since is not None:
        df = df.where(F.col("date") >= F.lit(str(since)).cast("date"))
    weekly = df.groupBy(*keys, week_end("date").alias("week_end")).agg(*[F.sum(m).alias(m) for m in metrics])
    return fill_periods(weekly, keys, "week_end", "7 days", {m: 0 for m in metrics})


def weekly_revenue(prepared: DataFrame, since=None) -> DataFrame:
    """Weekly revenue before and after discounts, optionally from ``since``."""
    return weekly_sum(prepared, ["revenue_before_discount", "revenue_after_discount"], since=since)


def weekly_category_shares(df: DataFrame, category: str, metrics: list[str]) -> DataFrame:
    """Per category and week: each metric, its all-category weekly total and the
    category's share of it, plus the ISO week number of the week's Sunday."""
    weekly = weekly_sum(df.withColumnRenamed(category, "category"), metrics, ["category"])
    totals = (
        df.groupBy(week_end("date").alias("week_end"))
        .agg(*[F.sum(m).alias(f"{m}_total") for m in metrics])
    )
    out = weekly.join(totals, "week_end", "left")
    return out.select(
        "category",
        "week_end",
        *metrics,
        # A week without any row has sums of 0.
        *[F.coalesce(f"{m}_total", F.lit(0)).cast(totals.schema[f"{m}_total"].dataType).alias(f"{m}_total") for m in metrics],
        *[share(m, f"{m}_total").alias(f"{m}_pct") for m in metrics],
        iso_week("week_end").alias("iso_week"),
    )


REVENUE_METRICS = ["revenue_before_discount", "revenue_after_discount"]
WASTE_METRICS = ["waste_num_of_items", "waste_cogs"]


def weekly_category_revenue(prepared: DataFrame) -> DataFrame:
    """Weekly revenue per top-level category with weekly totals and shares."""
    return weekly_category_shares(prepared, "category_level_0", REVENUE_METRICS)


def weekly_category_waste(prepared: DataFrame) -> DataFrame:
    """Weekly waste items and cost per level-1 product category with shares."""
    return weekly_category_shares(products(prepared), "category_level_1", WASTE_METRICS)


def weekly_waste_rate(prepared: DataFrame) -> DataFrame:
    """Waste cost per level-1 product category and week as a percentage of the cost of goods sold."""
    costs = products(prepared).select(
        F.col("category_level_1").alias("category"),
        "date",
        F.col("waste_cogs").alias("waste_cost"),
        (F.col("item_cogs_net_vat_eur") * F.col("num_of_sold_sku_items")).cast(MONEY).alias("cogs_sold"),
    )
    weekly = weekly_sum(costs, ["waste_cost", "cogs_sold"], ["category"])
    return weekly.withColumn("waste_rate", share("waste_cost", "cogs_sold"))


CATEGORY = ["category_level_0", "category_level_1", "category_level_2"]


def weekly_revenue_drivers(prepared: DataFrame) -> DataFrame:
    """Each category's weekly change in revenue, split into items sold, prices and discounts.

    ``volume_effect`` is what the change in items would have brought at last week's revenue per
    item, ``price_effect`` what changed list prices brought on this week's items, and
    ``discount_effect`` the rest. A category that sold nothing in the week before has a
    volume effect only. The effects add up to ``change``, and the changes of all
    categories to the change of the shop's weekly revenue.

    Every week's sums count for that week and, as those of the week before, for the next
    one. One aggregation so meets both, also for categories that appear or vanish.
    """
    measures = {"num_of_sold_sku_items": "items", "revenue_before_discount": "before", "revenue_after_discount": "after"}
    weekly = prepared.groupBy(*CATEGORY, week_end("date").alias("week_end")).agg(*[F.sum(c).alias(m) for c, m in measures.items()])

    def counted(in_week: Column, own: bool) -> Column:
        now = [F.when(F.lit(own), F.col(m)).alias(m) for m in measures.values()]
        before = [F.when(F.lit(not own), F.col(m)).alias(f"last_{m}") for m in measures.values()]
        return F.struct(in_week.alias("week_end"), *now, *before)

    both = [*measures.values(), *[f"last_{m}" for m in measures.values()]]
    first, last = (prepared.select(week_end(f("date"))).scalar() for f in (F.min, F.max))
    sums = (
        weekly.select(*CATEGORY, F.inline(F.array(counted(F.col("week_end"), True), counted(F.date_add("week_end", 7), False))))
        .where((F.col("week_end") > first) & (F.col("week_end") <= last))
        .groupBy(*CATEGORY, "week_end")
        .agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in both])
    )
    items, before, revenue, last_items, last_before, last_revenue = (F.col(m).cast("double") for m in both)
    change = F.col("after") - F.col("last_after")
    sold = F.col("last_items") != 0
    volume = F.when(sold, F.try_divide((items - last_items) * last_revenue, last_items)).otherwise(change.cast("double"))
    price = F.when(sold, before - F.try_divide(items * last_before, last_items)).otherwise(0.0)
    return (
        sums.withColumns({"volume": volume, "price": price, "change": change})
        .withColumn("discount", F.when(sold, F.col("change").cast("double") - F.col("volume") - F.col("price")).otherwise(0.0))
        .select(
            *CATEGORY,
            "week_end",
            F.col("after").cast(MONEY).alias("revenue"),
            F.col("change").cast(MONEY),
            *[F.round(effect, 6).alias(f"{effect}_effect") for effect in ("volume", "price", "discount")],
        )
    )


def discount_sales_uplift(prepared: DataFrame) -> DataFrame:
    """Mean items sold per day with and without a discount, per category.

    A day counts as discounted if any of the category's records of that day has a discount.
    ``uplift`` is the percentage by which discounted days sell more; NULL without days of
    both kinds or without sales at full price.
    """
    daily = prepared.groupBy(*CATEGORY, "date").agg(
        F.sum("num_of_sold_sku_items").alias("sold"), F.bool_or(F.col("discount_value_eur") > 0).alias("discounted")
    )
    days = daily.groupBy(*CATEGORY).agg(
        F.count_if("discounted").alias("discounted_days"),
        F.count_if(~F.col("discounted")).alias("full_price_days"),
        F.avg(F.when(F.col("discounted"), F.col("sold"))).alias("sold_discounted"),
        F.avg(F.when(~F.col("discounted"), F.col("sold"))).alias("sold_full_price"),
    )
    return days.withColumn("uplift", 100 * (F.try_divide("sold_discounted", "sold_full_price") - 1))


def _rank(order: list[Column]) -> Column:
    # Applied to per-category summaries: one row per category.
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def rank_categories(weekly: DataFrame, show_by: str = "percentage", metrics: list[str] = REVENUE_METRICS) -> DataFrame:
    """Order categories by mean weekly share (``percentage``) or mean weekly value (``absolute``)."""
    if show_by not in ("percentage", "absolute"):
        raise ValueError("show_by must be 'percentage' or 'absolute'")
    cols = [f"{m}_pct" for m in metrics] if show_by == "percentage" else metrics
    per_week = sum((F.col(c).cast("double") for c in cols), F.lit(0.0)) / F.lit(float(len(cols)))
    scores = weekly.groupBy("category").agg(F.avg(per_week).alias("score"))
    return scores.withColumn("rank", _rank([F.col("score").desc_nulls_last(), F.col("category")]))


def waste_by_category(prepared: DataFrame) -> DataFrame:
    """Wasted items and waste cost per level-1 product category, costliest first."""
    per = (
        products(prepared)
        .groupBy("category_level_1")
        .agg(F.sum("waste_num_of_items").alias("wasted_items"), F.sum("waste_cogs").alias("waste_cost"))
    )
    return per.withColumn("rank", _rank([F.col("waste_cost").desc(), F.col("category_level_1")]))


def top_waste_categories(prepared: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` level-1 categories with the highest waste cost."""
    return waste_by_category(prepared).where(F.col("rank") <= k)


def _in_top_waste(prepared: DataFrame, k: int) -> DataFrame:
    top = top_waste_categories(prepared, k).select("category_level_1")
    return products(prepared).join(top, "category_level_1", "left_semi")


def waste_by_weekday(prepared: DataFrame, k: int = 10) -> DataFrame:
    """Wasted items per weekday within the top ``k`` waste categories."""
    return _in_top_waste(prepared, k).groupBy("weekday", "day_name").agg(
        F.sum("waste_num_of_items").alias("wasted_items")
    )


def waste_expanding_mean(prepared: DataFrame, k: int = 10) -> DataFrame:
    """Waste per day of month in the top ``k`` categories and its running mean."""
    per = _in_top_waste(prepared, k).groupBy("day_of_month").agg(F.sum("waste_num_of_items").alias("wasted_items"))
    # At most 31 rows reach this window.
    w = Window.orderBy("day_of_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("expanding_mean", F.avg("wasted_items").over(w))


def assortment_medians(prepared: DataFrame) -> DataFrame:
    """Median SKUs listed and sold per level-2 category over its raw product rows."""
    return products(prepared).groupBy("category_level_2").agg(
        F.median(F.col("unique_skus_listed").cast("double")).alias("median_listed"),
        F.median(F.col("unique_skus_sold").cast("double")).alias("median_sold"),
    )


def sell_through(medians: DataFrame, min_listed: float = 50) -> DataFrame:
    """Median sold over median listed, in percent, for categories listing enough SKUs."""
    st = medians.where(F.col("median_listed") >= min_listed).withColumn(
        "sell_through", share("median_sold", "median_listed")
    )
    return st.select(
        "category_level_2",
        "median_listed",
        "median_sold",
        "sell_through",
        pct_label("sell_through").alias("label"),
        _rank([F.col("sell_through").desc_nulls_last(), F.col("category_level_2")]).alias("rank"),
    )


def _daily_sku_totals(prepared: DataFrame, keys: list[str]) -> DataFrame:
    return products(prepared).groupBy(*keys, "date").agg(
        F.sum("unique_skus_listed").alias("listed"), F.sum("unique_skus_sold").alias("sold")
    )


def _weekly_medians(daily: DataFrame, keys: list[str]) -> DataFrame:
    weekly = daily.groupBy(*keys, week_end("date").alias("week_end")).agg(
        F.median(F.col("listed").cast("double")).alias("median_listed"),
        F.median(F.col("sold").cast("double")).alias("median_sold"),
    )
    return fill_periods(weekly, keys, "week_end", "7 days")


def weekly_assortment_medians(prepared: DataFrame) -> DataFrame:
    """Weekly median of daily listed and sold SKU totals over all products."""
    return _weekly_medians(_daily_sku_totals(prepared, []), []).select("week_end", "median_listed", "median_sold")


def listed_sold_correlation(weekly_medians: DataFrame) -> DataFrame:
    """Pearson correlation of weekly median listed and sold SKUs."""
    both = weekly_medians.where(F.col("median_listed").isNotNull() & F.col("median_sold").isNotNull())
    return both.agg(F.count(F.lit(1)).alias("weeks"), pearson("median_listed", "median_sold").alias("r"))


def rank_by_assortment(prepared: DataFrame) -> DataFrame:
    """Level-1 categories by the median of their daily listed-SKU totals."""
    daily = _daily_sku_totals(prepared, ["category_level_1"])
    per = daily.groupBy("category_level_1").agg(F.median(F.col("listed").cast("double")).alias("score"))
    return per.withColumn("rank", _rank([F.col("score").desc_nulls_last(), F.col("category_level_1")]))


def scaled_weekly_assortment(prepared: DataFrame) -> DataFrame:
    """Per level-1 category, weekly median listed and sold SKUs scaled to 0..1 within the category."""
    weekly = _weekly_medians(_daily_sku_totals(prepared, ["category_level_1"]), ["category_level_1"])
    return minmax_scale(
        weekly, ["category_level_1"], {"median_listed": "scaled_listed", "median_sold": "scaled_sold"}
    ).select("category_level_1", "week_end", "median_listed", "median_sold", "scaled_listed", "scaled_sold")


def daily_category_sales(prepared: DataFrame) -> DataFrame:
    """Items sold per date, level-0 and level-1 product category."""
    return products(prepared).groupBy("date", "category_level_0", "category_level_1").agg(
        F.sum("num_of_sold_sku_items").alias("sold")
    )


def category_sales_matrix(prepared: DataFrame) -> DataFrame:
    """Daily items sold keyed by date and level-0, one column per level-1 category (NULL when absent)."""
    daily = daily_category_sales(prepared).withColumn(
        "category_level_1",
        F.when(F.col("category_level_1") == "", F.lit(BLANK_LABEL)).otherwise(F.col("category_level_1")),
    )
    # The pivot's columns are the distinct level-1 categories, found by one small job.
    return daily.groupBy("date", "category_level_0").pivot("category_level_1").agg(F.first("sold"))


def category_correlations(prepared: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of level-1 categories within a level-0 whose daily sales correlate above ``threshold``.

    Each pair is correlated over the dates where both have a row. The daily
    series are joined to themselves on (date, level 0) with ``x < y``, so
    every pair is built once per shared day and reduced by one aggregate.
    Undefined correlations (fewer than two days, a constant series) drop out.
    """
    d = daily_category_sales(prepared)
    x = d.select("date", "category_level_0", F.col("category_level_1").alias("category_x"), F.col("sold").alias("sx"))
    y = d.select("date", "category_level_0", F.col("category_level_1").alias("category_y"), F.col("sold").alias("sy"))
    pairs = x.join(y, ["date", "category_level_0"]).where(F.col("category_x") < F.col("category_y"))
    r = pairs.groupBy("category_level_0", "category_x", "category_y").agg(
        F.count(F.lit(1)).alias("days"), pearson("sx", "sy").alias("r")
    )
    return r.where(F.col("r").isNotNull() & (F.col("r") > threshold))


def correlated_category_rolling_mean(prepared: DataFrame, threshold: float = 0.5, n: int = 7) -> DataFrame:
    """Trailing ``n``-row mean of daily sales for every category in a correlated pair."""
    pairs = category_correlations(prepared, threshold)
    members = (
        pairs.select("category_level_0", F.col("category_x").alias("category_level_1"))
        .unionByName(pairs.select("category_level_0", F.col("category_y").alias("category_level_1")))
        .distinct()
    )
    daily = daily_category_sales(prepared).join(members, ["category_level_0", "category_level_1"], "left_semi")
    return trailing_mean(daily, ["category_level_0", "category_level_1"], "date", "sold", "rolling_mean", n).select(
        "category_level_0", "category_level_1", "date", "sold", "rolling_mean"
    )


def category_economics(prepared: DataFrame) -> DataFrame:
    """Revenue, profit and waste per level-1 product category over the whole period."""
    per = products(prepared).groupBy("category_level_0", "category_level_1").agg(
        F.sum("num_of_sold_sku_items").alias("sold"),
        F.sum("waste_num_of_items").alias("wasted"),
        F.sum("revenue_after_discount").alias("revenue_after_discount"),
        F.sum("profit_before_waste").alias("profit_before_waste"),
        F.sum("waste_cogs").alias("waste_cogs"),
        F.sum("profit_after_waste").alias("profit_after_waste"),
    )
    cost_of_sold = F.col("revenue_after_discount") - F.col("profit_before_waste")
    return per.withColumn("waste_rate", share("waste_cogs", cost_of_sold))


def category_hierarchy(prepared: DataFrame) -> DataFrame:
    """Sorted distinct children of each level-0 and level-1 category."""
    level0 = prepared.select(
        F.lit(0).alias("parent_level"), F.col("category_level_0").alias("parent"), F.col("category_level_1").alias("child")
    )
    level1 = prepared.select(
        F.lit(1).alias("parent_level"), F.col("category_level_1").alias("parent"), F.col("category_level_2").alias("child")
    )
    edges = level0.unionByName(level1).distinct()
    w = Window.partitionBy("parent_level", "parent").orderBy("child")
    return edges.withColumn("position", F.row_number().over(w).cast("int"))


def listed_sku_density(prepared: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of daily listed-SKU totals of products on a grid."""
    daily = products(prepared).groupBy("date").agg(F.sum("unique_skus_listed").alias("x"))
    return gaussian_kde(daily, "x", points)
