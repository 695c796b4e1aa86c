"""Merchants over time: why commission changes, when cohorts return their cost, and who may stop paying.

All reports read the merchant-by-month panel, which has at least one row for each
merchant and month from activation on. Windows run over one merchant's months or
one cohort's months, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.store import cut_lineage

COHORT = ["cohort_month", "channel"]


def merchant_months(panel: DataFrame) -> DataFrame:
    """One row per merchant and month: its commission, and whether it had any payments."""
    paid = (F.col("total_transactions") != 0) | (F.col("total_volume") != 0)
    return panel.groupBy("customer_id", "channel", "payment_month").agg(
        F.max(paid).alias("active"), F.sum("total_commission").alias("commission")
    )


def monthly_commission_drivers(panel: DataFrame) -> DataFrame:
    """Each month's change of a channel's commission by what its merchants did.

    A merchant is ``new`` in its first active month, ``kept`` if also active in the month
    before, ``returned`` if active again after a pause, and ``lost`` in the first month of a
    pause. The panel's first month has no change to explain.
    """
    merchant = Window.partitionBy("customer_id").orderBy("payment_month")
    months = merchant_months(panel).select(
        "channel",
        "payment_month",
        "active",
        "commission",
        F.coalesce(F.lag("active").over(merchant), F.lit(False)).alias("was_active"),
        F.coalesce(F.lag("commission").over(merchant), F.lit(0.0)).alias("previous_commission"),
        F.coalesce(F.max("active").over(merchant.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)).alias("ever_active"),
    )
    movement = (
        F.when(F.col("active") & F.col("was_active"), "kept")
        .when(F.col("active") & F.col("ever_active"), "returned")
        .when(F.col("active"), "new")
        .when(F.col("was_active"), "lost")
    )
    first = panel.select(F.min("payment_month")).scalar()
    return (
        months.withColumn("movement", movement)
        .where((F.col("payment_month") > first) & F.col("movement").isNotNull())
        .groupBy("payment_month", "channel", "movement")
        .agg(
            F.count("*").alias("customers"),
            F.sum("commission").alias("commission"),
            F.sum("previous_commission").alias("previous_commission"),
        )
        .withColumn("change", F.round(F.col("commission") - F.col("previous_commission"), 6))
    )


def cohort_return_target(payback: DataFrame, target: float = 3) -> DataFrame:
    """First age at which each cohort had returned ``target`` times its monthly spend, and where it stands now."""
    reached = F.col("cost_return_rate") >= F.lit(float(target))
    return (
        payback.groupBy(*COHORT)
        .agg(
            F.min(F.when(reached, F.col("age_months"))).alias("months_to_target"),
            F.max("age_months").alias("last_age"),
            F.max_by("cost_return_rate", "age_months").alias("cost_return_rate"),
        )
        .select(
            F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
            "channel",
            "months_to_target",
            F.col("last_age").alias("age_months"),
            "cost_return_rate",
        )
    )


def cohort_payback_forecast(activity: DataFrame, monthly_spend: float = 10000.0, target: float = 3) -> DataFrame:
    """Payback of each cohort continued by its channel's typical commission per merchant and age.

    Typical is the median over the channel's cohorts that have reached the age. A forecast
    ends before the first age that no cohort of the channel has reached, so the oldest
    cohorts have none.
    """
    per_merchant = F.col("total_commission") / F.col("customers")
    typical = activity.groupBy("channel", F.col("age_months").alias("age")).agg(F.median(per_merchant).alias("typical"))
    # Ages without a gap between them keep the same distance to their row number.
    run = F.col("age") - F.row_number().over(Window.partitionBy("channel").orderBy("age"))
    typical = typical.withColumn("run", run)
    latest = activity.groupBy(*COHORT).agg(
        F.max("age_months").alias("last_age"),
        F.max_by("customers", "age_months").alias("customers"),
        F.sum("total_commission").alias("known_commission"),
    )
    placed = latest.join(typical.select("channel", F.col("age").alias("last_age"), "run"), ["channel", "last_age"])
    ahead = placed.join(typical, ["channel", "run"]).where("age > last_age")
    so_far = Window.partitionBy(*COHORT).orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ahead.withColumn("predicted_commission", F.col("customers") * F.col("typical"))
        .withColumn("cumulative_commission", F.col("known_commission") + F.sum("predicted_commission").over(so_far))
        .withColumn("cost_return_rate", F.col("cumulative_commission") / F.lit(float(monthly_spend)))
        .select(
            *COHORT,
            F.add_months("cohort_month", F.col("age")).alias("payment_month"),
            F.col("age").alias("age_months"),
            "predicted_commission",
            "cumulative_commission",
            "cost_return_rate",
            (F.col("cost_return_rate") >= F.lit(float(target))).alias("on_target"),
        )
    )


# -------------------------------------------------------------- idle risk

#: What is known of a merchant at the end of a month.
RISK_FEATURES = ["idle_share", "idle_now", "idle_lately", "idle_log_odds", "idle_run", "newness"]
RECENT_MONTHS = 3


def idle_history(panel: DataFrame) -> DataFrame:
    """State of each merchant at the end of each month, and whether it was idle in the next (null for the last).

    Features use only the months up to that one.
    """
    merchant = Window.partitionBy("customer_id").orderBy("payment_month")
    so_far = merchant.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    idle = F.when(F.col("active"), 0.0).otherwise(1.0)
    return (
        merchant_months(panel)
        .withColumn("idle_now", idle)
        .select(
            "customer_id",
            "payment_month",
            "idle_now",
            F.count("*").over(so_far).alias("months"),
            F.sum("idle_now").over(so_far).cast("long").alias("idle_months"),
            F.max(F.when(F.col("active"), F.col("payment_month"))).over(so_far).alias("last_active_month"),
            F.avg("idle_now").over(merchant.rowsBetween(1 - RECENT_MONTHS, 0)).alias("idle_lately"),
            F.lead("idle_now").over(merchant).alias("idle_next"),
        )
        .withColumns(
            {
                "idle_share": F.col("idle_months") / F.col("months"),
                "idle_log_odds": F.log((F.col("idle_months") + 0.5) / (F.col("months") - F.col("idle_months") + 0.5)),
                "idle_run": F.log1p(F.coalesce(F.months_between("payment_month", "last_active_month"), F.col("months"))),
                "newness": 1 / F.col("months"),
            }
        )
    )


def with_idle_risk(known: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``idle_risk`` to ``states``, by a logistic regression on the ``known`` months that have a next one.

    Where there is nothing to learn from, it is the merchant's own share of idle months,
    drawn towards one half.
    """
    examples = known.where("idle_next IS NOT NULL")
    if examples.isEmpty():
        return states.withColumn("idle_risk", (F.col("idle_months") + 1) / (F.col("months") + 2))
    features = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="idle_next", regParam=1e-4, probabilityCol="chances").fit(features.transform(examples))
    scored = model.transform(features.transform(states))
    return scored.withColumn("idle_risk", vector_to_array("chances")[1]).select(*states.columns, "idle_risk")


def merchant_idle_risk(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chance of each merchant to make no payments in the month after the panel, and the error of such forecasts.

    The error is measured on the panel's last month by a model that has not seen it:
    ``payment_month, merchants, squared_error, share_squared_error``, the latter of each
    merchant's own share of idle months taken as the forecast.
    """
    history = cut_lineage(idle_history(panel))
    last = history.select(F.max("payment_month")).scalar()
    risk = with_idle_risk(history, history.where(F.col("payment_month") == last)).select(
        "customer_id", "months", "idle_months", "last_active_month", "idle_risk"
    )
    before_last = F.col("payment_month") == F.add_months(last, -1)
    # The month before the last has its outcome in the last one, which is what the model must not know.
    earlier = history.where(F.col("payment_month") < F.add_months(last, -1))
    tested = with_idle_risk(earlier, history.where(before_last))
    error = tested.agg(
        F.max(F.add_months("payment_month", 1)).alias("payment_month"),
        F.count("*").alias("merchants"),
        F.avg((F.col("idle_risk") - F.col("idle_next")) ** 2).alias("squared_error"),
        F.avg((F.col("idle_share") - F.col("idle_next")) ** 2).alias("share_squared_error"),
    )
    return risk, error
