"""The raw payment feed: validity, quarantine and defect counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.pricing import valid_payments


def _known(merchants: DataFrame) -> DataFrame:
    return merchants.select("customer_id", F.lit(True).alias("_known"), "first_payment_date")


def classify_valid_payments(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Valid payments with a quarantine ``reason`` (NULL for clean rows).

    Reasons, first that applies: ``null_customer``, ``unknown_customer``,
    ``null_method``. Refunds, tiny volumes, unpriced methods and payments
    before activation are not defects here.
    """
    v = valid_payments(transactions)
    j = v.join(_known(merchants).drop("first_payment_date"), "customer_id", "left")
    reason = (
        F.when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("_known").isNull(), "unknown_customer")
        .when(F.col("payment_method_id").isNull(), "null_method")
    )
    return j.select(
        "payment_id", "customer_id", "payment_date", "payment_method_id", "total_volume", "received_at",
        reason.alias("reason"),
    )


QUALITY_CHECKS = [
    "rows",
    "exact_repeats",
    "resent_payments",
    "negative_volume",
    "volume_below_1",
    "null_customer",
    "unknown_customer",
    "null_method",
    "unpriced_method",
    "before_activation",
    "late_arrival",
]


def quality_report(transactions: DataFrame, merchants: DataFrame, methods: DataFrame) -> DataFrame:
    """One row per defect check with the number of raw rows matching it.

    Row-level checks are one pass of conditional counts over the feed joined
    to the merchant list and the rate card; the repeat checks are separate
    distinct counts, attached as scalar subqueries.
    """
    priced = methods.select("payment_method_id", F.lit(True).alias("_priced"))
    j = transactions.join(_known(merchants), "customer_id", "left").join(priced, "payment_method_id", "left")
    counts = j.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("total_volume") < 0).alias("negative_volume"),
        F.count_if(F.col("total_volume") < 1).alias("volume_below_1"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("customer_id").isNotNull() & F.col("_known").isNull()).alias("unknown_customer"),
        F.count_if(F.col("payment_method_id").isNull()).alias("null_method"),
        F.count_if(F.col("payment_method_id").isNotNull() & F.col("_priced").isNull()).alias("unpriced_method"),
        F.count_if(F.col("payment_date") < F.col("first_payment_date")).alias("before_activation"),
        F.count_if(
            F.col("received_at") >= F.date_add("payment_date", 1).cast("timestamp_ntz")
        ).alias("late_arrival"),
    )
    distinct_rows = transactions.distinct()
    distinct_n = distinct_rows.select(F.count(F.lit(1))).scalar()
    resent = (
        distinct_rows.groupBy("payment_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.count(F.lit(1)))
    ).scalar()
    wide = counts.select(
        *[F.col(c).cast("long") for c in counts.columns],
        (F.col("rows") - distinct_n).cast("long").alias("exact_repeats"),
        resent.cast("long").alias("resent_payments"),
    )
    return wide.unpivot([], QUALITY_CHECKS, "check", "n")
