"""Commission drivers, cohort payback, idle risk, price changes, revenue spikes and cancellation alerts on small cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import delivery, payments, pricing, retail, retention
from ledgerloom.sources import TableSet
from tests.helpers import D, M

PANEL = "customer_id long, channel int, payment_month date, total_transactions long, total_volume decimal(18,2), total_commission double"


def panel(spark, activity):
    """A panel from January 2024 on; each merchant has one number of payments a month, each worth one of commission."""
    rows = [
        (merchant, channel, D(f"2024-{month:02}-01"), n, M(n), float(n))
        for (merchant, channel), counts in activity.items()
        for month, n in enumerate(counts, 1)
        if n is not None
    ]
    return spark.createDataFrame(rows, PANEL)


def test_commission_drivers(spark):
    got = retention.monthly_commission_drivers(
        panel(spark, {(1, 7): [5, 0, 0, 3], (2, 7): [None, 0, 4, 6], (3, None): [0, 2, 2, 0]})
    ).collect()
    assert {(r.payment_month.month, r.channel, r.movement): (r.customers, r.change) for r in got} == {
        (2, 7, "lost"): (1, -5),
        (3, 7, "new"): (1, 4),
        (4, 7, "returned"): (1, 3),
        (4, 7, "kept"): (1, 2),
        (2, None, "new"): (1, 2),
        (3, None, "kept"): (1, 0),
        (4, None, "lost"): (1, -2),
    }


def test_drivers_add_up_to_the_change_of_each_channel(spark, data_root):
    t = TableSet(spark, str(data_root / "sf0.01"))
    months = payments.payments_panel(t.merchants, t.payments, t.payment_methods)
    changes = retention.monthly_commission_drivers(months).groupBy("payment_month", "channel").agg(F.sum("change").alias("change")).collect()
    total = {(r.payment_month, r.channel): r.commission for r in payments.monthly_channel_shares(months).collect()}
    assert changes
    for month, channel, change in changes:
        before = (month - dt.timedelta(1)).replace(day=1)
        assert change == pytest.approx(total[month, channel] - total.get((before, channel), 0), abs=1e-3)


def cohorts(spark, rows):
    schema = "cohort_month date, channel int, age_months int, customers long, total_commission double"
    return spark.createDataFrame([(D(month), *rest) for month, *rest in rows], schema)


def test_payback_ends_at_an_age_that_nobody_reached(spark):
    activity = cohorts(
        spark,
        [("2024-01-01", 1, age, 2, 2.0 * (age + 1)) for age in (0, 1, 2, 4)]
        + [("2024-02-01", 1, 0, 1, 3.0), ("2024-03-01", 2, 0, 1, 9.0)],
    )
    got = retention.cohort_payback_forecast(activity, monthly_spend=2, target=3).orderBy("age_months").collect()
    assert [tuple(r) for r in got] == [
        (D("2024-02-01"), 1, D("2024-03-01"), 1, 2.0, 5.0, 2.5, False),
        (D("2024-02-01"), 1, D("2024-04-01"), 2, 3.0, 8.0, 4.0, True),
    ]


def test_a_later_fall_does_not_undo_the_target(spark):
    rows = [(D("2024-01-01"), 1, age, rate) for age, rate in enumerate((1.0, 3.0, 2.5))] + [(D("2024-02-01"), 1, 0, 2.9)]
    payback = spark.createDataFrame(rows, "cohort_month date, channel int, age_months int, cost_return_rate double")
    got = retention.cohort_return_target(payback).orderBy("cohort").collect()
    assert [tuple(r) for r in got] == [("2024-01", 1, 1, 2, 2.5), ("2024-02", 1, None, 0, 2.9)]


@pytest.mark.parametrize("months_left_out", [0, 1, 3])
def test_idle_risk_beats_each_merchants_own_share(spark, data_root, months_left_out):
    t = TableSet(spark, str(data_root / "sf0.1"))
    months = payments.payments_panel(t.merchants, t.payments, t.payment_methods)
    known = months.where(F.col("payment_month") <= F.add_months(months.select(F.max("payment_month")).scalar(), -months_left_out))
    risk, error = retention.merchant_idle_risk(known)
    found = error.first()
    assert found.merchants >= 1000
    assert found.squared_error < found.share_squared_error
    assert risk.where("idle_risk IS NULL OR idle_risk NOT BETWEEN 0 AND 1").isEmpty()
    assert risk.count() == known.select("customer_id").distinct().count()


def test_idle_risk_does_not_know_the_month_it_is_tested_on(spark):
    activity = {(k, 1): [k % 2, k % 3, 1, k % 4, 0] for k in range(12)}
    ended = {merchant: counts[:-1] for merchant, counts in activity.items()}
    forecast = {r.customer_id: r.idle_risk for r in retention.merchant_idle_risk(panel(spark, ended))[0].collect()}
    error = retention.merchant_idle_risk(panel(spark, activity))[1].first()
    assert error.payment_month == D("2024-05-01")
    assert error.squared_error == pytest.approx(sum((1 - p) ** 2 for p in forecast.values()) / 12)


@pytest.mark.parametrize("counts", [[0], [3], [0, 0], [2, 2]])
def test_idle_risk_of_a_short_or_even_history(spark, counts):
    risk, error = retention.merchant_idle_risk(panel(spark, {(1, 1): counts, (2, None): counts}))
    assert all(0 <= r.idle_risk <= 1 for r in risk.collect())
    assert error.count() == 1


def test_idle_risk_without_merchants(spark):
    assert retention.merchant_idle_risk(spark.createDataFrame([], PANEL))[0].isEmpty()


def test_effect_of_a_dearer_contract(spark):
    start, day = D("2024-03-01"), dt.timedelta(1)
    # Merchant 1 gets a contract; 2 never has one and doubles its payments; 3 begins too late to be compared.
    paid = [(1, -30), (1, -5), (1, -4), (1, 2), (2, -40), (2, -3), (2, 1), (2, 4), (3, -2), (3, 3), (2, 60)]
    feed = spark.createDataFrame(
        [(k, merchant, start + n * day, 1, M("100.00"), dt.datetime(2024, 6, 1)) for k, (merchant, n) in enumerate(paid)],
        "payment_id long, customer_id long, payment_date date, payment_method_id int, total_volume decimal(10,2), received_at timestamp",
    )
    rates = "payment_method_id int, starts_at date, ends_at date, fixed_rate decimal(5,3), variable_rate decimal(5,3)"
    contract = [(9, 1, 1, start, None, M("0.100"), M("0.030"))] * 2
    custom = spark.createDataFrame(contract, f"custom_pricing_id long, customer_id long, {rates}")
    default = spark.createDataFrame([(1, D("2023-01-01"), None, M("0.100"), M("0.020"))], rates)
    got = pricing.price_change_effect(feed, custom, default, "2024-12-31", days=10).collect()
    assert [tuple(r) for r in got] == [(1, "higher", 1, 2, 1, 4.0, -75.0)]


def test_spikes_are_judged_by_earlier_days_only(spark):
    def found(revenues):
        rows = [("Food", "", D("2024-01-01") + dt.timedelta(2 * k), M(x)) for k, x in enumerate(revenues)]
        days = spark.createDataFrame(rows, "category_level_0 string, category_level_1 string, date date, revenue_after_discount decimal(38,2)")
        return {tuple(r) for r in retail.revenue_spikes(days, n=4).collect()}

    early = found([10, 10, 10, 10, 10, 11])
    assert {r[:2] for r in early} == {(None, None), ("Food", None), ("Food", "")}
    assert {r[2:] for r in early} == {(D("2024-01-11"), M("11.00"), 10.0, 10.0)}
    assert early < found([10, 10, 10, 10, 10, 11, 90])


def test_an_alert_lasts_while_each_day_is_conspicuous(spark):
    schema = "date date, country string, restaurant_id long, orders long, failed long, asked_to_cancel long"
    quiet = [(D("2024-01-01") + dt.timedelta(k), "Kenya", 1, 10, 1, 0) for k in range(10)]
    loud = [(D("2024-01-04"), "Kenya", 2, 10, 4, 3), (D("2024-01-05"), "Kenya", 2, 10, 1, 1), (D("2024-01-09"), "Kenya", 2, 10, 2, 1)]
    blank = [(D("2023-12-01"), "", 2, 10, 2, 2)]
    alerts = delivery.cancellation_alerts(spark.createDataFrame(quiet + loud + blank, schema), n=2).orderBy("alert_from").collect()
    assert [tuple(r) for r in alerts] == [
        ("Kenya", 2, D("2024-01-04"), D("2024-01-06"), 100.0, 4),
        ("Kenya", 2, D("2024-01-09"), D("2024-01-10"), 50.0, 1),
    ]
