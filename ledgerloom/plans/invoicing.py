"""Monthly merchant invoices from signed postings that are never changed.

The feed may send a payment again with corrected values. Each such version of a payment is
posted in the month it was received: the first one as a fee, a later one as a correction
that takes back the previous version's fee and charges its own. An issued month thus stays
as it is, and all postings of a payment add up to the fee of its latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import month_start
from ledgerloom.plans.pricing import TX_COLUMNS, AsOf, version_fees

POSTINGS = "payment_id bigint, received_at timestamp_ntz, invoice_month date, customer_id bigint, kind string, amount decimal(17,5)"
FEE, REVERSAL, CORRECTION = "fee", "reversal", "correction"


def new_postings(
    transactions: DataFrame, custom: DataFrame, default: DataFrame, posted: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """Postings of the versions that ``posted`` doesn't have yet.

    What was charged before is taken back as it was posted, whatever the rates are today. A
    version that turns up only after a later one of its payment was posted is out of date,
    and isn't posted.
    """
    charged = F.struct("received_at", "customer_id", F.col("amount"))
    last = posted.where(F.col("kind") != REVERSAL).groupBy("payment_id").agg(F.max_by(charged, "received_at").alias("last"))
    versions = transactions.select(*TX_COLUMNS).dropDuplicates(["payment_id", "received_at"])
    unposted = versions.join(last, "payment_id", "left").where("last IS NULL OR received_at > last.received_at")
    w = Window.partitionBy("payment_id").orderBy("received_at")
    before = F.coalesce(
        F.lag(F.struct("customer_id", F.col("total_fee").alias("amount"))).over(w),
        F.when(F.col("last").isNotNull(), F.struct("last.customer_id", "last.amount")),
    )
    fees = version_fees(unposted, custom, default, as_of).withColumn("before", before)
    again = F.col("before").isNotNull()
    own = F.struct("customer_id", F.when(again, CORRECTION).otherwise(FEE).alias("kind"), F.col("total_fee").alias("amount"))
    back = F.struct("before.customer_id", F.lit(REVERSAL).alias("kind"), (-F.col("before.amount")).alias("amount"))
    return fees.select(
        "payment_id",
        "received_at",
        month_start("received_at").alias("invoice_month"),
        F.inline(F.when(again, F.array(back, own)).otherwise(F.array(own))),
    )


def merchant_invoices(postings: DataFrame) -> DataFrame:
    """Fees of new payments and corrections of earlier ones, per merchant and month of posting."""

    def total(of_fees: bool):
        amount = F.when((F.col("kind") == FEE) == of_fees, F.col("amount"))
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(27,5)")

    return (
        postings.groupBy("customer_id", "invoice_month")
        .agg(F.count_if(F.col("kind") == FEE).alias("payments"), total(True).alias("fees"), total(False).alias("corrections"))
        .withColumn("total", (F.col("fees") + F.col("corrections")).cast("decimal(28,5)"))
    )
