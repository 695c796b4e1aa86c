"""Payments: the merchant-by-month panel and the analyses built on it.

The panel pairs every activated merchant with every month from its
activation month (or the first month of payment data, whichever is later)
to the last month of payment data, and joins the monthly payments rows of
that merchant and month: one row per method used, or one idle row with a
NULL method and zero measures. Commission is priced at the flat rate card
(``payment_methods``): fixed = transactions x fixed rate, variable = volume
x variable rate. An unpriced or NULL method earns 0.

Customer counts include idle rows, so they count activated rather than
paying merchants. Shares are percentages (0-100); a ratio with a zero or
missing denominator is NULL.

Global totals are attached with scalar subqueries (one small aggregate,
inlined as a value), never with a cross join. Windows run over one
merchant's months or one cohort's months, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import month_start, ratio, share, whole_months_between
from ledgerloom.operators import equal_width_histogram, exact_quantiles, metrics_to_rows
from ledgerloom.sources.store import cut_lineage


# ---------------------------------------------------------------- panel


def monthly_payments(payments: DataFrame) -> DataFrame:
    """Payments rows with identical repeats once and ``payment_month`` on the first of its month."""
    return payments.distinct().withColumn("payment_month", month_start("payment_month"))


def _month_bounds(pm: DataFrame) -> tuple[Column, Column]:
    return pm.select(F.min("payment_month")).scalar(), pm.select(F.max("payment_month")).scalar()


def customer_month_spine(
    merchants: DataFrame, payments: DataFrame, bounds: tuple[Column, Column] | None = None
) -> DataFrame:
    """Every activated merchant x every month from its activation month to the last payment month.

    The months start at the later of the activation month and the first
    payment month; merchants activated after the last month get no rows. The
    month list of each merchant is generated on the executors. ``bounds``
    overrides the first and last month (used when only part of the payments
    is passed, as in incremental updates).
    """
    lo, hi = bounds if bounds is not None else _month_bounds(monthly_payments(payments))
    act = merchants.where(F.col("first_payment_date").isNotNull()).select(
        "customer_id", "channel", month_start("first_payment_date").alias("first_payment_month")
    )
    return act.where(F.col("first_payment_month") <= hi).select(
        "customer_id",
        "channel",
        "first_payment_month",
        F.explode(
            F.sequence(F.greatest("first_payment_month", lo), hi, F.expr("interval 1 month"))
        ).alias("payment_month"),
    ).withColumn("months_active", whole_months_between("payment_month", "first_payment_month"))


def _priced(df: DataFrame, methods: DataFrame) -> DataFrame:
    card = methods.select("payment_method_id", "fixed_rate", "variable_rate")
    return df.join(card, "payment_method_id", "left")


PANEL_COLUMNS = [
    "customer_id",
    "payment_month",
    "channel",
    "first_payment_month",
    "payment_method_id",
    "total_transactions",
    "total_volume",
    "fixed_commission",
    "variable_commission",
    "total_commission",
]


def payments_panel(
    merchants: DataFrame, payments: DataFrame, methods: DataFrame, bounds: tuple[Column, Column] | None = None
) -> DataFrame:
    """The dense merchant-by-month panel with commission at the rate card."""
    spine = customer_month_spine(merchants, payments, bounds).drop("months_active")
    pm = monthly_payments(payments)
    joined = _priced(spine.join(pm, ["customer_id", "payment_month"], "left"), methods)
    fixed = F.col("total_transactions") * F.col("fixed_rate")
    variable = F.col("total_volume") * F.col("variable_rate")
    return joined.select(
        "customer_id",
        "payment_month",
        "channel",
        "first_payment_month",
        "payment_method_id",
        F.coalesce("total_transactions", F.lit(0).cast("bigint")).alias("total_transactions"),
        F.coalesce("total_volume", F.lit(0).cast("decimal(18,2)")).alias("total_volume"),
        F.coalesce(fixed.cast("double"), F.lit(0.0)).alias("fixed_commission"),
        F.coalesce(variable.cast("double"), F.lit(0.0)).alias("variable_commission"),
        F.coalesce((fixed + variable).cast("double"), F.lit(0.0)).alias("total_commission"),
    )


def monthly_commission(payments: DataFrame, methods: DataFrame) -> DataFrame:
    """Commission of each raw monthly payments row; NULL for unpriced or NULL methods."""
    j = _priced(payments, methods)
    fixed = F.col("total_transactions") * F.col("fixed_rate")
    variable = F.col("total_volume") * F.col("variable_rate")
    return j.select(
        "customer_id",
        "payment_month",
        "payment_method_id",
        "total_transactions",
        "total_volume",
        fixed.cast("double").alias("fixed_commission"),
        variable.cast("double").alias("variable_commission"),
        (fixed + variable).cast("double").alias("total_commission"),
    )


# ------------------------------------------------------------ validation


def payments_before_activation(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Payments rows dated in a month before the merchant's activation month."""
    act = merchants.where(F.col("first_payment_date").isNotNull()).select("customer_id", "first_payment_date")
    return payments.join(act, "customer_id").where(
        F.col("payment_month") < month_start("first_payment_date")
    ).select("customer_id", "payment_month", "payment_method_id", "total_transactions", "total_volume", "first_payment_date")


def orphan_payments(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Payments rows whose merchant does not exist."""
    return payments.join(merchants.select("customer_id"), "customer_id", "left_anti")


def reconcile(left: DataFrame, right: DataFrame, key: str, check: str) -> DataFrame:
    """Compare two key sets: sizes, values on one side only, and whether they agree."""
    lk = left.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct().withColumn("_l", F.lit(1))
    rk = right.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct().withColumn("_r", F.lit(1))
    j = lk.join(rk, "k", "full")
    return j.agg(
        F.count("_l").alias("left_count"),
        F.count("_r").alias("right_count"),
        F.count_if(F.col("_r").isNull()).alias("only_left"),
        F.count_if(F.col("_l").isNull()).alias("only_right"),
    ).select(
        F.lit(check).alias("check"),
        "left_count",
        "right_count",
        "only_left",
        "only_right",
        ((F.col("only_left") == 0) & (F.col("only_right") == 0)).alias("equal"),
    )


def key_reconciliation(merchants: DataFrame, payments: DataFrame, panel: DataFrame) -> DataFrame:
    """Do merchants, payments and the panel agree on customers and months?"""
    paying = payments.select("customer_id")
    known_paying = paying.join(merchants.select("customer_id"), "customer_id", "left_semi")
    return (
        reconcile(merchants, panel, "customer_id", "customers")
        .unionByName(reconcile(paying, known_paying, "customer_id", "paying_customers"))
        .unionByName(
            reconcile(
                payments.select(month_start("payment_month").alias("m")), panel.select(F.col("payment_month").alias("m")), "m", "months"
            )
        )
    )


def never_paid_customers(merchants: DataFrame, payments: DataFrame) -> DataFrame:
    """Merchants with no monthly payments row at all (zero-volume rows count as payments)."""
    return merchants.join(payments.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id", "channel", "first_payment_date"
    )


# --------------------------------------------------------- monthly totals


def monthly_kpis(panel: DataFrame) -> DataFrame:
    """Per month: merchants (idle included), transactions, volume and commission."""
    return panel.groupBy("payment_month").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("fixed_commission").alias("fixed_commission"),
        F.sum("variable_commission").alias("variable_commission"),
        F.sum("total_commission").alias("total_commission"),
    )


KPI_METRICS = [
    "customers",
    "total_transactions",
    "total_volume",
    "fixed_commission",
    "variable_commission",
    "total_commission",
]


def monthly_kpis_long(kpis: DataFrame) -> DataFrame:
    """The monthly KPI table as one row per month and metric."""
    return metrics_to_rows(kpis, ["payment_month"], KPI_METRICS)


def customer_contribution(panel: DataFrame) -> DataFrame:
    """Per merchant: months, commission, commission per month, and its share of the
    average commission per merchant-month, in percent."""
    per = panel.groupBy("customer_id").agg(
        F.count_distinct("payment_month").alias("months"),
        F.sum("total_commission").alias("total_commission"),
    )
    all_commission = panel.select(F.sum("total_commission")).scalar()
    customer_months = panel.select("customer_id", "payment_month").distinct().select(F.count(F.lit(1))).scalar()
    avg = ratio(all_commission, customer_months)
    return per.withColumn("commission_per_month", ratio("total_commission", "months")).withColumn(
        "contribution", share("commission_per_month", avg)
    )


def commission_mix(panel: DataFrame) -> DataFrame:
    """Fixed versus variable commission, overall and per method, with their shares."""
    total = F.col("fixed") + F.col("variable")
    shares = [share("fixed", total).alias("fixed_share"), share("variable", total).alias("variable_share")]
    sums = [F.sum("fixed_commission").alias("fixed"), F.sum("variable_commission").alias("variable")]
    overall = panel.agg(*sums).select(
        F.lit("all").alias("scope"), F.lit(None).cast("int").alias("payment_method_id"), "fixed", "variable", *shares
    )
    per_method = (
        panel.where(F.col("payment_method_id").isNotNull())
        .groupBy("payment_method_id")
        .agg(*sums)
        .select(F.lit("method").alias("scope"), "payment_method_id", "fixed", "variable", *shares)
    )
    return overall.unionByName(per_method)


def monthly_commission_mix(panel: DataFrame) -> DataFrame:
    """Fixed and variable shares of commission in each month."""
    total = F.col("fixed") + F.col("variable")
    return (
        panel.groupBy("payment_month")
        .agg(F.sum("fixed_commission").alias("fixed"), F.sum("variable_commission").alias("variable"))
        .select(
            "payment_month",
            "fixed",
            "variable",
            share("fixed", total).alias("fixed_share"),
            share("variable", total).alias("variable_share"),
        )
    )


def commission_mix_stability(monthly_mix: DataFrame) -> DataFrame:
    """Months, mean and sample deviation of the monthly fixed share."""
    return monthly_mix.where(F.col("fixed_share").isNotNull()).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("fixed_share").alias("mean_fixed_share"),
        F.stddev_samp("fixed_share").alias("sd_fixed_share"),
    )


# ---------------------------------------------------------------- methods


def _rank(order: list[Column]) -> Column:
    # Ranks a per-method or per-category summary: one row per group, so the
    # single-partition window sees only that small table.
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def method_shares(panel: DataFrame) -> DataFrame:
    """Commission and transactions per method with shares of the total, ranked by commission."""
    per = (
        panel.where(F.col("payment_method_id").isNotNull())
        .groupBy("payment_method_id")
        .agg(F.sum("total_commission").alias("commission"), F.sum("total_transactions").alias("transactions"))
    )
    tc = per.select(F.sum("commission")).scalar()
    tt = per.select(F.sum("transactions")).scalar()
    return per.select(
        "payment_method_id",
        "commission",
        "transactions",
        share("commission", tc).alias("commission_share"),
        share("transactions", tt).alias("transaction_share"),
        _rank([F.col("commission").desc(), F.col("payment_method_id")]).alias("rank"),
    )


def method_ticket_size(panel: DataFrame) -> DataFrame:
    """Average payment size per method: total volume / total transactions."""
    return (
        panel.where(F.col("payment_method_id").isNotNull())
        .groupBy("payment_method_id")
        .agg(F.sum("total_transactions").alias("transactions"), F.sum("total_volume").alias("volume"))
        .withColumn("ticket_size", ratio("volume", "transactions"))
    )


def monthly_ticket_size(panel: DataFrame, method: int = 11) -> DataFrame:
    """Monthly average payment size of one method."""
    return (
        panel.where(F.col("payment_method_id") == method)
        .groupBy("payment_month")
        .agg(F.sum("total_transactions").alias("transactions"), F.sum("total_volume").alias("volume"))
        .withColumn("ticket_size", ratio("volume", "transactions"))
    )


def method_user_mix(panel: DataFrame, method: int = 11) -> DataFrame:
    """Among merchants who ever used ``method``: commission and transactions per method they use."""
    users = panel.where(F.col("payment_method_id") == method).select("customer_id").distinct()
    rows = panel.join(users, "customer_id", "left_semi").where(F.col("payment_method_id").isNotNull())
    per = rows.groupBy("payment_method_id").agg(
        F.sum("total_commission").alias("commission"), F.sum("total_transactions").alias("transactions")
    )
    tt = per.select(F.sum("transactions")).scalar()
    return per.withColumn("transaction_share", share("transactions", tt))


def top_commission_rows(panel: DataFrame, method: int = 11, k: int = 20) -> DataFrame:
    """The ``k`` largest panel rows of one method by commission, as shares of all commission."""
    total = panel.select(F.sum("total_commission")).scalar()
    order = [F.col("total_commission").desc(), F.col("customer_id"), F.col("payment_month")]
    top = panel.where(F.col("payment_method_id") == method).orderBy(*order).limit(k)
    return top.select(
        _rank(order).alias("rank"),
        "customer_id",
        "payment_month",
        "total_transactions",
        "total_volume",
        "total_commission",
        share("total_commission", total).alias("share"),
    )


# --------------------------------------------------------------- channels


def channel_shares(panel: DataFrame) -> DataFrame:
    """Commission, transactions and merchants per channel with shares of the whole panel."""
    per = panel.groupBy("channel").agg(
        F.sum("total_commission").alias("commission"),
        F.sum("total_transactions").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
    )
    tc = panel.select(F.sum("total_commission")).scalar()
    tt = panel.select(F.sum("total_transactions")).scalar()
    tu = panel.select(F.count_distinct("customer_id")).scalar()
    return per.select(
        "channel",
        "commission",
        "transactions",
        "customers",
        share("commission", tc).alias("commission_share"),
        share("transactions", tt).alias("transaction_share"),
        share("customers", tu).alias("customer_share"),
    )


def monthly_channel_shares(panel: DataFrame) -> DataFrame:
    """Each channel's share of the month's commission, transactions and merchants."""
    per = panel.groupBy("payment_month", "channel").agg(
        F.sum("total_commission").alias("commission"),
        F.sum("total_transactions").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
    )
    month = panel.groupBy("payment_month").agg(
        F.sum("total_commission").alias("_tc"),
        F.sum("total_transactions").alias("_tt"),
        F.count_distinct("customer_id").alias("_tu"),
    )
    return per.join(month, "payment_month").select(
        "payment_month",
        "channel",
        "commission",
        "transactions",
        "customers",
        share("commission", "_tc").alias("commission_share"),
        share("transactions", "_tt").alias("transaction_share"),
        share("customers", "_tu").alias("customer_share"),
    )


def channel_unit_economics(panel: DataFrame, monthly_spend: float = 10000.0) -> DataFrame:
    """Acquisition spend per unit of commission, transaction and merchant, per channel."""
    months = panel.select(F.count_distinct("payment_month")).scalar()
    spend = F.lit(float(monthly_spend)) * months
    per = (
        panel.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(
            F.sum("total_commission").alias("commission"),
            F.sum("total_transactions").alias("transactions"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    return per.select(
        "channel",
        spend.cast("double").alias("spend"),
        "commission",
        "transactions",
        "customers",
        ratio(spend, "commission").alias("cost_per_commission"),
        ratio(spend, "transactions").alias("cost_per_transaction"),
        ratio(spend, "customers").alias("cost_per_customer"),
    )


# ---------------------------------------------------------------- cohorts


def cohort_acquisition_cost(merchants: DataFrame, monthly_spend: float = 10000.0) -> DataFrame:
    """New merchants per activation month and channel, and the spend per new merchant."""
    return (
        merchants.where(F.col("first_payment_date").isNotNull() & F.col("channel").isNotNull())
        .groupBy(month_start("first_payment_date").alias("cohort_month"), "channel")
        .agg(F.count_distinct("customer_id").alias("customers"))
        .withColumn("cost_per_customer", ratio(F.lit(float(monthly_spend)), "customers"))
    )


def cohort_activity(panel: DataFrame) -> DataFrame:
    """Activity of each activation cohort and channel in every month."""
    return (
        panel.where(F.col("channel").isNotNull())
        .groupBy(F.col("first_payment_month").alias("cohort_month"), "channel", "payment_month")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("total_volume").alias("total_volume"),
            F.sum("total_commission").alias("total_commission"),
        )
        .withColumn("age_months", whole_months_between("payment_month", "cohort_month"))
        .select(
            "cohort_month",
            "channel",
            "payment_month",
            "age_months",
            "customers",
            "total_transactions",
            "total_volume",
            "total_commission",
        )
    )


def cohort_payback(activity: DataFrame, monthly_spend: float = 10000.0) -> DataFrame:
    """Running commission per cohort and channel, as a multiple of one month's spend."""
    w = (
        Window.partitionBy("cohort_month", "channel")
        .orderBy("payment_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return activity.select(
        "cohort_month",
        "channel",
        "payment_month",
        "age_months",
        "total_commission",
        F.sum("total_commission").over(w).alias("cumulative_commission"),
    ).withColumn("cost_return_rate", F.col("cumulative_commission") / F.lit(float(monthly_spend)))


def mature_cohorts(payback: DataFrame, min_age: int = 1) -> DataFrame:
    """All payback rows of the cohorts whose greatest age reaches ``min_age``."""
    oldest = payback.groupBy("cohort_month", "channel").agg(F.max("age_months").alias("_max_age"))
    keep = oldest.where(F.col("_max_age") >= min_age).select("cohort_month", "channel")
    return payback.join(keep, ["cohort_month", "channel"], "left_semi").select(
        "cohort_month", "channel", "payment_month", "age_months", "cumulative_commission", "cost_return_rate"
    )


# --------------------------------------------------------------- segments


def activity_gaps(panel: DataFrame, never_paid: DataFrame) -> DataFrame:
    """Merchant-months following a month with zero volume.

    The previous month's volume is taken before any filter; the first and
    last panel months and never-paying merchants are then left out.
    """
    per = panel.groupBy("customer_id", "payment_month").agg(F.sum("total_volume").alias("total_volume"))
    w = Window.partitionBy("customer_id").orderBy("payment_month")
    lo = panel.select(F.min("payment_month")).scalar()
    hi = panel.select(F.max("payment_month")).scalar()
    return (
        per.withColumn("previous_volume", F.lag("total_volume").over(w))
        .where((F.col("previous_volume") == 0) & (F.col("payment_month") > lo) & (F.col("payment_month") < hi))
        .join(never_paid.select("customer_id"), "customer_id", "left_anti")
        .select("customer_id", "payment_month", "total_volume", "previous_volume")
    )


def _segments(never_paid: DataFrame, gaps: DataFrame) -> DataFrame:
    return (
        never_paid.select(F.lit("never_paid").alias("segment"), "customer_id")
        .unionByName(gaps.select(F.lit("gaps").alias("segment"), "customer_id"))
        .distinct()
    )


def segment_by_channel(merchants: DataFrame, never_paid: DataFrame, gaps: DataFrame) -> DataFrame:
    """Channel make-up of the never-paid and the gap segments, rounded to 2 decimals."""
    members = _segments(never_paid, gaps).join(
        merchants.select("customer_id", "channel").where(F.col("channel").isNotNull()), "customer_id"
    )
    per = members.groupBy("segment", "channel").agg(F.count_distinct("customer_id").alias("customers"))
    seg_total = members.groupBy("segment").agg(F.count_distinct("customer_id").alias("_seg"))
    chan_total = merchants.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("_chan")
    )
    return (
        per.join(seg_total, "segment")
        .join(chan_total, "channel")
        .select(
            "segment",
            "channel",
            "customers",
            F.bround(share("customers", "_seg"), 2).alias("segment_share"),
            F.bround(share("customers", "_chan"), 2).alias("channel_share"),
        )
    )


def segment_rates(merchants: DataFrame, never_paid: DataFrame, gaps: DataFrame) -> DataFrame:
    """Share of all merchants in the never-paid and the gap segments."""
    total = merchants.select(F.count(F.lit(1))).scalar()
    seg = _segments(never_paid, gaps).groupBy("segment").agg(F.count_distinct("customer_id").alias("customers"))
    names = merchants.sparkSession.createDataFrame([("never_paid",), ("gaps",)], "segment string")
    return names.join(seg, "segment", "left").select(
        "segment",
        F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
        F.bround(share(F.coalesce("customers", F.lit(0)), total), 2).alias("share"),
    )


# ------------------------------------------------------------ ticket size


def customer_median_ticket(panel: DataFrame) -> DataFrame:
    """Per merchant: median of row-level volume / transactions over rows with transactions."""
    ticket = F.when(F.col("total_transactions") > 0, ratio("total_volume", "total_transactions"))
    # One merchant has at most months x methods panel rows, so its median is small.
    return panel.groupBy("customer_id").agg(F.median(ticket).alias("median_ticket"))


def ticket_outliers(medians: DataFrame, k: float = 1.5) -> DataFrame:
    """Flag merchants whose median ticket lies strictly outside the interquartile fences.

    The quartiles are exact over all merchants (``exact_quantiles``). The medians
    are computed once and stored, since both the quartiles and the flags read them.
    """
    medians = cut_lineage(medians)
    q1, q3 = (F.lit(q).cast("double") for q in exact_quantiles(medians, ["median_ticket"], [0.25, 0.75])["median_ticket"])
    iqr = q3 - q1
    x = F.col("median_ticket")
    low = x < q1 - F.lit(k) * iqr
    high = x > q3 + F.lit(k) * iqr
    return medians.select(
        "customer_id",
        "median_ticket",
        F.coalesce(low | high, F.lit(False)).alias("is_outlier"),
        F.coalesce(high, F.lit(False)).alias("is_upper_outlier"),
    )


def outlier_impact(panel: DataFrame, outliers: DataFrame) -> DataFrame:
    """Merchants, volume and commission by upper-outlier flag, with shares of the total."""
    sums = panel.groupBy("customer_id").agg(
        F.sum("total_volume").cast("double").alias("volume"), F.sum("total_commission").alias("commission")
    )
    j = outliers.select("customer_id", "is_upper_outlier").join(sums, "customer_id", "left")
    per = j.groupBy("is_upper_outlier").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("volume").alias("volume"),
        F.sum("commission").alias("commission"),
    )
    tu = per.select(F.sum("customers")).scalar()
    tv = per.select(F.sum("volume")).scalar()
    tc = per.select(F.sum("commission")).scalar()
    return per.select(
        "is_upper_outlier",
        "customers",
        "volume",
        "commission",
        share("customers", tu).alias("customer_share"),
        share("volume", tv).alias("volume_share"),
        share("commission", tc).alias("commission_share"),
    )


def outlier_method_mix(panel: DataFrame, outliers: DataFrame) -> DataFrame:
    """For upper-outlier merchants: shares of customers, commission, transactions
    and volume per method, rounded to 2 decimals (customer shares may sum past 100)."""
    upper = outliers.where("is_upper_outlier").select("customer_id")
    rows = panel.join(upper, "customer_id", "left_semi").where(F.col("payment_method_id").isNotNull())
    per = rows.groupBy("payment_method_id").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_commission").alias("commission"),
        F.sum("total_transactions").alias("transactions"),
        F.sum("total_volume").cast("double").alias("volume"),
    )
    n_upper = upper.select(F.count(F.lit(1))).scalar()
    tc = per.select(F.sum("commission")).scalar()
    tt = per.select(F.sum("transactions")).scalar()
    tv = per.select(F.sum("volume")).scalar()
    return per.select(
        "payment_method_id",
        "customers",
        "commission",
        "transactions",
        "volume",
        F.bround(share("customers", n_upper), 2).alias("customer_share"),
        F.bround(share("commission", tc), 2).alias("commission_share"),
        F.bround(share("transactions", tt), 2).alias("transaction_share"),
        F.bround(share("volume", tv), 2).alias("volume_share"),
    )


def cumulative_outlier_signups(merchants: DataFrame, outliers: DataFrame) -> DataFrame:
    """Upper-outlier merchants per activation month, with a running total."""
    upper = outliers.where("is_upper_outlier").select("customer_id")
    per = (
        merchants.join(upper, "customer_id", "left_semi")
        .where(F.col("first_payment_date").isNotNull())
        .groupBy(month_start("first_payment_date").alias("first_payment_month"))
        .agg(F.count_distinct("customer_id").alias("customers"))
    )
    # One row per activation month reaches this window.
    w = Window.orderBy("first_payment_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("cumulative_customers", F.sum("customers").over(w))


# ----------------------------------------------------------- segmentation


def customer_features(panel: DataFrame) -> DataFrame:
    """Per merchant: transactions, volume and commission per panel month."""
    per = panel.groupBy("customer_id").agg(
        F.count_distinct("payment_month").alias("months"),
        F.sum("total_transactions").alias("tt"),
        F.sum("total_volume").alias("tv"),
        F.sum("total_commission").alias("tc"),
    )
    return per.select(
        "customer_id",
        ratio("tt", "months").alias("transactions_per_month"),
        ratio("tv", "months").alias("volume_per_month"),
        ratio("tc", "months").alias("commission_per_month"),
    )


def commission_histogram(contribution: DataFrame, bins: int = 100) -> DataFrame:
    """Equal-width histogram of commission per merchant-month, empty bins included."""
    return equal_width_histogram(contribution, "commission_per_month", bins)
