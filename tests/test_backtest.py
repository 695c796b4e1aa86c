"""Forecasts on held-back days, availability of restaurants, and the retail reports on drivers and discounts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.jobs import delivery as jobs
from ledgerloom.plans import backtest, retail
from tests.helpers import D, M, same_rows, table

DAILY = "date date, country string, restaurant_id long, orders long"
START = D("2024-01-01")


def daily_orders(spark, rows):
    return spark.createDataFrame([(START + dt.timedelta(day), *rest) for day, *rest in rows], DAILY)


def made_up_orders(days=80):
    """Restaurants of two countries; the second restaurant of each sells on every third day only."""
    rng = np.random.default_rng(5)
    return [
        (day, country, number, int(20 + 10 * number + day // 4 + rng.integers(0, 5)))
        for day in range(days)
        for country in ("Estonia", "Kenya")
        for number in (1, 2)
        if number == 1 or day % 3 == 0
    ]


def test_rows_after_the_cutoff_change_no_prediction(spark):
    rows = made_up_orders()
    changed = [(day, c, n, orders * 7 if day >= 70 else orders) for day, c, n, orders in rows]
    read = lambda r: {tuple(x[:3]): x.predicted for x in backtest.held_back_predictions(daily_orders(spark, r), 10).collect()}
    one, other = read(rows), read(changed)
    assert one == pytest.approx(other) and len(one) == 2 * 4 * 10


def test_errors_match_models_fitted_by_hand(spark):
    rows = made_up_orders()
    got = {(r.country, r.method): r for r in backtest.forecast_backtest(daily_orders(spark, rows), 10).collect()}
    for country in ("Estonia", "Kenya"):
        total = np.array([sum(o for d, c, _, o in rows if d == day and c == country) for day in range(80)], float)
        curve = np.polyval(np.polyfit(np.arange(70), total[:70], 2), np.arange(70, 80))
        trend = [np.polyval(np.polyfit(np.arange(day % 7, 70, 7), total[day % 7 : 70 : 7], 1), day) for day in range(70, 80)]
        for method, predicted in (("quadratic", curve), ("weekday_trend", np.array(trend))):
            off, row = predicted - total[70:], got[country, method]
            assert (row.days, row.rmse, row.bias) == (10, pytest.approx(np.sqrt((off**2).mean()), abs=2e-6), pytest.approx(off.mean(), abs=2e-6))
        # The pooled model counts on every restaurant every day; availability mends that.
        assert got[country, "pooled"].bias > 10 > abs(got[country, "pooled_available"].bias)


def test_days_that_cannot_be_predicted_are_left_out(spark):
    rows = [(day, "Estonia", 1, 5) for day in range(0, 5)] + [(day, "Estonia", 1, 5) for day in range(9, 14)] + [(13, "Kenya", 2, 3)]
    got = {(r.country, r.method): r.days for r in backtest.forecast_backtest(daily_orders(spark, rows), 7).collect()}
    # Days 7 to 13: the model knows Monday to Friday only; orders came on days 9 to 13.
    assert got == {("Estonia", "weekday_trend"): 3, ("Estonia", "quadratic"): 5, ("Estonia", "pooled"): 5, ("Estonia", "pooled_available"): 5}
    assert backtest.forecast_backtest(daily_orders(spark, rows), 50).count() == 0
    assert backtest.forecast_backtest(daily_orders(spark, []), 7).count() == 0


def test_expected_orders_count_idle_days(spark, data_root, store_dir):
    history = [(day, "Estonia", 1, 9) for day in range(10)] + [(6, "Estonia", None, 4), (8, "Estonia", None, 4), (9, "Kenya", 1, 2)]
    series = daily_orders(spark, history).selectExpr("*", "CAST(NULL AS DOUBLE) AS predicted", "false AS is_forecast")
    future = daily_orders(spark, [(10, "Estonia", 1, 0), (10, "Estonia", None, 0), (10, "Kenya", 1, 0)]).selectExpr("*", "-4D AS predicted", "true AS is_forecast")
    got = {(r.country, r.restaurant_id): (r.availability, r.expected_orders) for r in backtest.restaurant_expected_orders(series.union(future)).collect()}
    assert got == {("Estonia", 1): (1.0, -4.0), ("Estonia", None): (0.5, -2.0), ("Kenya", 1): (1.0, -4.0)}
    whole = jobs.restaurant_expected_orders(spark, str(data_root / "sf0.001"))
    grid = jobs.forecast_grid(spark, str(data_root / "sf0.001"))
    assert whole.count() == grid.count() and whole.where("availability <= 0 OR availability > 1").count() == 0


def shop(spark, rows):
    """Retail records of (day, category, price, discount, items)."""
    records = [
        (dt.datetime(2024, 1, 1) + dt.timedelta(day), "Food", "Fruit", name, M(price), discount and M(discount), M("1.00"), items, 0, 5, 5)
        for day, name, price, discount, items in rows
    ]
    return retail.prepare_retail(table(spark, "retail", records))


def test_drivers_add_up_to_the_change_of_weekly_revenue(spark):
    prepared = shop(spark, [
        (0, "apples", "2.00", "0.00", 10), (7, " APPLES", "3.00", "1.00", 20),  # more items, dearer, then discounted
        (1, "pears", "5.00", "0.00", 4),  # vanish
        (22, "plums", "1.00", "0.50", 6),  # appear, two weeks after the last record
        (8, "nuts", "4.00", None, None), (22, "nuts", "4.00", None, 2),
    ])
    got = retail.weekly_revenue_drivers(prepared)
    apples = got.where("category_level_2 = 'Apples'").orderBy("week_end").collect()
    assert [tuple(float(x) for x in r[4:]) for r in apples] == [(40, 20, 20, 20, -20), (0, -40, -40, 0, 0)]
    for row in got.collect():
        assert row.volume_effect + row.price_effect + row.discount_effect == pytest.approx(float(row.change), abs=3e-6)
    weeks = {r.week_end: r.revenue_after_discount for r in retail.weekly_revenue(prepared).collect()}
    changes = {r.week_end: r.c for r in got.groupBy("week_end").agg(F.sum("change").alias("c")).collect()}
    assert changes == {w: weeks[w] - weeks[w - dt.timedelta(7)] for w in weeks if w - dt.timedelta(7) in weeks}


def test_uplift_classes_whole_days(spark):
    prepared = shop(spark, [
        (0, "apples", "2.00", "0.00", 10), (0, "apples", "2.00", "0.50", 20),  # one discounted record makes the day discounted
        (1, "apples", "2.00", "0.00", 10), (2, "apples", "2.00", None, 14), (0, "pears", "1.00", "0.10", 3), (0, "nuts", "1.00", "0.00", 0), (1, "nuts", "1.00", "0.10", 9),
    ])
    got = [tuple(r)[2:] for r in retail.discount_sales_uplift(prepared).orderBy("category_level_2").collect()]
    assert same_rows(got, [("Apples", 1, 2, 30.0, 12.0, 150.0), ("Nuts", 1, 1, 9.0, 0.0, None), ("Pears", 1, 0, 3.0, None, None)])
