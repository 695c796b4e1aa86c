"""Hand-built inputs for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import clean_text, normalize_name
from ledgerloom.operators import exact_quantiles, stats
from ledgerloom.operators.stats import equal_width_histogram, trailing_mean
from ledgerloom.plans import delivery, forecasting, payments, pricing, quality, retail
from tests.helpers import D, M, table

AS_OF = "2025-06-30"


# ------------------------------------------------------------------ pricing


def _rates(spark):
    custom = table(
        spark,
        "custom_pricing",
        [
            (1, 10, 11, D("2024-01-01"), D("2024-03-31"), M("0.050"), M("0.010")),
            # Starts on the previous contract's last day: a shared boundary day.
            (1, 11, 11, D("2024-03-31"), None, None, M("0.012")),
            # Loaded twice: counts once.
            (1, 11, 11, D("2024-03-31"), None, None, M("0.012")),
        ],
    )
    default = table(
        spark, "default_pricing", [(11, D("2023-01-01"), None, M("0.200"), M("0.020"))]
    )
    return custom, default


def test_fees_follow_contract_then_list_price_then_zero(spark):
    custom, default = _rates(spark)
    tx = table(
        spark,
        "transactions",
        [
            (1, 1, D("2024-02-01"), 11, M("100.00"), None),
            (2, 1, D("2024-03-31"), 11, M("10.00"), None),  # boundary day: two contracts
            (3, 1, D("2024-05-01"), 11, M("10.00"), None),  # open contract, NULL fixed rate
            (4, 1, D("2024-05-01"), 99, M("10.00"), None),  # unpriced method
            (5, None, D("2024-05-01"), 11, M("10.00"), None),  # NULL customer: list price only
        ],
    ).withColumn("received_at", F.col("payment_date").cast("timestamp_ntz"))
    rows = pricing.payment_fees(tx, custom, default, AS_OF).orderBy("payment_id", "fixed_rate").collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.payment_id, []).append(r)
    assert [float(r.total_fee) for r in by_id[1]] == [0.05 + 1.0]
    assert len(by_id[2]) == 2
    assert (by_id[3][0].fixed_rate, by_id[3][0].variable_rate) == (M("0.200"), M("0.012"))
    assert by_id[4][0].total_fee == 0
    assert (by_id[5][0].fixed_rate, by_id[5][0].variable_rate) == (M("0.200"), M("0.020"))


def test_latest_fee_keeps_the_last_received_row_and_latest_contract(spark):
    custom, default = _rates(spark)
    tx = table(
        spark,
        "transactions",
        [
            (2, 1, D("2024-03-31"), 11, M("10.00"), None),
            (2, 1, D("2024-03-31"), 11, M("20.00"), None),  # re-sent later with a corrected volume
        ],
    ).withColumn("received_at", F.when(F.col("total_volume") > 15, F.lit("2024-04-02")).otherwise(F.lit("2024-04-01")).cast("timestamp_ntz"))
    rows = pricing.payment_fees_latest(tx, custom, default, AS_OF).collect()
    assert len(rows) == 1
    assert rows[0].total_volume == M("20.00") and rows[0].custom_pricing_id == 11


def test_history_uses_previous_contract_unless_gap_exceeds_a_day(spark):
    default = table(spark, "default_pricing", [(3, D("2017-01-01"), None, M("0.300"), M("0.003"))])
    custom = table(
        spark,
        "custom_pricing",
        [
            (7, 1, 3, D("2018-01-01"), D("2018-01-31"), M("0.100"), M("0.001")),
            (7, 2, 3, D("2018-01-31"), D("2018-02-28"), M("0.110"), M("0.001")),  # gap 0
            (7, 3, 3, D("2018-03-01"), D("2018-03-31"), M("0.120"), M("0.001")),  # gap 1
            (7, 4, 3, D("2018-04-02"), D("2018-04-30"), M("0.130"), M("0.001")),  # gap 2
        ],
    )
    rows = {r.pricing_updated_at: r for r in pricing.pricing_changes(custom, default, AS_OF).collect()}
    assert rows[D("2018-01-01")].old_fixed_rate == M("0.300")
    assert rows[D("2018-01-31")].old_fixed_rate == M("0.100")
    assert rows[D("2018-03-01")].old_fixed_rate == M("0.110")
    assert rows[D("2018-04-02")].old_fixed_rate == M("0.300")


def test_overlaps_count_shared_boundary_day(spark):
    custom, default = _rates(spark)
    rows = pricing.overlapping_contracts(custom, default, AS_OF).collect()
    assert [(r.source, r.first_id, r.second_id, r.overlap_days) for r in rows] == [("custom", 10, 11, 1)]


# ----------------------------------------------------------------- payments


def _panel_inputs(spark):
    merchants = table(
        spark,
        "merchants",
        [
            (1, "NL", "A", None, D("2024-01-15"), 1),
            (2, "NL", "B", None, D("2024-01-01"), None),  # NULL channel is kept
            (3, "NL", "C", None, D("2025-01-01"), 2),  # activated after the last month
        ],
    )
    pay = table(
        spark,
        "payments",
        [
            (1, D("2024-01-01"), 11, 10, M("100.00")),
            (1, D("2024-01-01"), 2, 5, M("50.00")),  # two methods in one month
            (1, D("2024-03-10"), 99, 1, M("7.00")),  # mid-month date, unknown method
            (2, D("2024-02-01"), 11, 1, M("1.00")),
            (2, D("2024-02-01"), 11, 1, M("1.00")),  # identical repeat
        ],
    )
    methods = table(spark, "payment_methods", [(11, M("0.250"), M("0.018")), (2, M("0.000"), M("0.014"))])
    return merchants, pay, methods


def test_panel_rows_idle_months_and_commission(spark):
    merchants, pay, methods = _panel_inputs(spark)
    panel = payments.payments_panel(merchants, pay, methods).collect()
    c1 = sorted((r.payment_month, r.payment_method_id or 0, r.total_volume, r.total_commission) for r in panel if r.customer_id == 1)
    assert c1 == [
        (D("2024-01-01"), 2, M("50.00"), pytest.approx(0.7)),
        (D("2024-01-01"), 11, M("100.00"), pytest.approx(2.5 + 1.8)),
        (D("2024-02-01"), 0, M("0.00"), 0.0),  # idle month: one zero row, NULL method
        (D("2024-03-01"), 99, M("7.00"), 0.0),  # unknown method: volume kept, commission 0
    ]
    c2 = [r for r in panel if r.customer_id == 2]
    assert len(c2) == 3 and all(r.channel is None for r in c2)
    assert sum(r.total_transactions for r in c2) == 1
    assert not [r for r in panel if r.customer_id == 3]


def test_gap_flags_only_month_after_idle_months(spark):
    months = ["2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01", "2024-05-01"]
    vols = ["5.00", "0.00", "0.00", "0.00", "1.00"]
    panel = spark.createDataFrame(
        [(9, D(m), M(v)) for m, v in zip(months, vols)], "customer_id bigint, payment_month date, total_volume decimal(18,2)"
    )
    never = spark.createDataFrame([], "customer_id bigint")
    gaps = payments.activity_gaps(panel, never).collect()
    assert sorted(r.payment_month for r in gaps) == [D("2024-03-01"), D("2024-04-01")]


def test_ticket_outliers_fences(spark):
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate([1, 2, 3, 10, None])], "customer_id bigint, median_ticket double")
    rows = {r.customer_id: r for r in payments.ticket_outliers(df).collect()}
    assert rows[3].is_upper_outlier and rows[3].is_outlier
    assert not rows[2].is_outlier
    assert not rows[4].is_outlier and not rows[4].is_upper_outlier


# ------------------------------------------------------------- statistics


def test_exact_quantiles_interpolate_like_linear_rule(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_quantiles(df, ["v"], [0.25, 0.5, 0.75]) == {"v": [1.75, 2.5, 4.75]}


@pytest.mark.parametrize("error, few", [(1e-4, 100_000), (0.05, 300), (0.1, 100)])
def test_exact_quantiles_match_numpy(spark, monkeypatch, error, few):
    monkeypatch.setattr(stats, "RANK_ERROR", error)
    monkeypatch.setattr(stats, "FEW_VALUES", few)
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=3000), np.zeros(500), rng.integers(0, 5, 500)]).round(3)
    others = rng.integers(-3, 3, 4000) * 10
    df = spark.createDataFrame([(float(v), int(w)) for v, w in zip(values, others)], "v double, w int").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, ["v", "w"], probs)
    assert got["v"] == pytest.approx(list(np.quantile(values, probs)), abs=1e-12)
    assert got["w"] == pytest.approx(list(np.quantile(others, probs)), abs=1e-12)


def test_histogram_keeps_empty_bins_and_closes_last(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "v double")
    rows = equal_width_histogram(df, "v", 5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 0, 0, 0, 1]
    same = equal_width_histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 4).orderBy("bin").collect()
    assert [r["count"] for r in same] == [2, 0, 0, 0]


def test_trailing_mean_counts_rows(spark):
    df = spark.createDataFrame([("a", i, i) for i in range(1, 9)], "k string, d int, x long")
    rows = trailing_mean(df, ["k"], "d", "x", "m", 7).orderBy("d").collect()
    assert [r.m for r in rows] == [None] * 6 + [4.0, 5.0]


def test_column_profile_counts_nulls_duplicates_and_mode(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "x bigint")
    r = quality.column_profile(df).first()
    assert (r.nulls, r.distinct_values, r.duplicates, r.mode, r.is_numeric) == (1, 2, 3, "1", True)


# ------------------------------------------------------------ text and weeks


def test_clean_text_and_header_names(spark):
    row = spark.createDataFrame([(" TEA & coffee\t",), (None,)], "s string").select(clean_text("s").alias("c")).collect()
    assert [r.c for r in row] == ["Tea  coffee", ""]
    assert normalize_name("# of Units") == "num_of_units"
    assert normalize_name("Cost [x]") == "cost_"


def test_weekly_sums_fill_empty_weeks_and_medians_stay_null(spark):
    df = spark.createDataFrame([(D("2023-07-02"), 1), (D("2023-07-12"), 2)], "date date, x long")
    sums = retail.weekly_sum(df, ["x"]).orderBy("week_end").collect()
    assert [(r.week_end, r.x) for r in sums] == [(D("2023-07-02"), 1), (D("2023-07-09"), 0), (D("2023-07-16"), 2)]
    daily = df.withColumnsRenamed({"x": "listed"}).withColumn("sold", F.col("listed"))
    med = retail._weekly_medians(daily, []).orderBy("week_end").collect()
    assert [r.median_listed for r in med] == [1.0, None, 2.0]


def test_constant_series_pair_is_dropped(spark):
    rows = [("2024-01-0%d" % d, "Top", cat, sold) for d in range(1, 6) for cat, sold in (("A", 3), ("B", d))]
    df = spark.createDataFrame(rows, "d string, category_level_0 string, category_level_1 string, num_of_sold_sku_items long")
    prepared = df.withColumn("date", F.to_date("d"))
    assert retail.category_correlations(prepared, threshold=-2).count() == 0


# ---------------------------------------------------------------- delivery


def test_order_times_parse_before_cleaning_and_bad_rows_are_set_aside(spark):
    raw = table(
        spark,
        "deliveries",
        [
            ("2024-01-01 10:00:00", "Estonia", 1, "A", "Delivered", None),
            ("02.01.2024 10:35", " kenya ", 1, "A", "FAILED!", "Item out of stock"),
            ("n/a", "Estonia", 1, "A", "Delivered", None),
            ("", "Estonia", 1, "A", "Delivered", None),
            (None, "Estonia", 1, "A", "Delivered", None),
        ],
    )
    prepared = delivery.prepare_deliveries(raw).orderBy("date").collect()
    assert [(r.date, r.country, r.order_state, r.delivered) for r in prepared] == [
        (D("2024-01-01"), "Estonia", "Delivered", True),
        (D("2024-01-02"), "Kenya", "Failed", False),
    ]
    assert delivery.unreadable_orders(raw).count() == 3


# ---------------------------------------------------------------- forecasts


def test_weekday_trend_recovers_slope_per_weekday(spark):
    rows = [(D("2024-01-01") + __import__("datetime").timedelta(days=i), c, 10 + 2 * i) for i in range(28) for c in ("X", "Y")]
    daily = spark.createDataFrame(rows, "date date, country string, orders long").withColumn("weekday", F.weekday("date") + 1)
    out = forecasting.weekday_trend_forecast(daily, 7).where("is_forecast").orderBy("country", "date").collect()
    assert out[0].predicted == pytest.approx(10 + 2 * 28)
    assert out[6].predicted == pytest.approx(10 + 2 * 34)


def test_quadratic_fit_recovers_planted_curve(spark):
    import datetime as dt

    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=x), "X", x * x + 1) for x in range(10)]
    daily = spark.createDataFrame(rows, "date date, country string, orders long")
    out = {r.position: r.predicted for r in forecasting.quadratic_forecast(daily, 3).collect()}
    assert out[10] == pytest.approx(101.0)
    assert out[3] == pytest.approx(10.0)


def test_split_depends_only_on_key(spark):
    df = spark.range(20000).select(F.col("id").alias("k"))
    a = forecasting.train_test_split(df, ["k"]).where("is_train").select("k")
    b = forecasting.train_test_split(df.repartition(13).orderBy(F.rand(1)), ["k"]).where("is_train").select("k")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    frac = 1 - a.count() / 20000
    assert abs(frac - 0.2) < 0.01


def test_exact_quantiles_of_nothing_are_null(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "v double"), ["v"], [0.5, 0.9]) == {"v": [None, None]}


def test_fee_variance_compares_contracts_with_list_prices(spark):
    rate = decimal.Decimal
    tx = spark.createDataFrame(
        [(1, 7, dt.date(2024, 1, 5), 1, rate("100.00"), None), (2, 7, dt.date(2024, 1, 6), 2, rate("10.00"), None),
         (3, 8, dt.date(2024, 1, 5), 1, rate("50.00"), None)],
        "payment_id bigint, customer_id bigint, payment_date date, payment_method_id int, total_volume decimal(10,2), received_at timestamp_ntz",
    )
    rates = "payment_method_id int, starts_at date, ends_at date, fixed_rate decimal(5,3), variable_rate decimal(5,3)"
    start = dt.date(2024, 1, 1)
    custom = spark.createDataFrame(
        [(1, 7, 1, start, None, rate("0.100"), rate("0.010")), (2, 7, 2, start, None, rate("0.200"), None)],
        "custom_pricing_id bigint, customer_id bigint, " + rates,
    )
    listed = spark.createDataFrame([(1, start, None, rate("0.250"), rate("0.020"))], rates)
    row = pricing.merchant_fee_variance(tx, custom, listed, AS_OF).collect()
    assert [tuple(r) for r in row] == [
        (7, start, 2, 1, rate("110.00"), rate("1.30000"), rate("2.25000"), rate("-0.95000"))
    ]


def test_daily_cancellations_count_name_variants_together(spark):
    day, asked = dt.date(2024, 1, 1), "Restaurant asked support to fail the order"
    orders = spark.createDataFrame(
        [(day, "A", 1, "Cafe", True, ""), (day, "A", 1, "Cafe b", False, asked), (day, "A", 1, "Cafe", False, "Other"), (day, None, 2, "Bar", True, "")],
        "date date, country string, restaurant_id bigint, restaurant_name string, delivered boolean, cancel_reason string",
    )
    got = {r.restaurant_id: tuple(r)[3:] for r in delivery.restaurant_daily_cancellations(orders).collect()}
    assert got == {1: (3, 2, 1, 50.0), 2: (1, 0, 0, None)}
    assert [tuple(r) for r in delivery.daily_orders(orders).collect()] == [(day, 2)]


def test_waste_rate_fills_empty_weeks(spark):
    money = decimal.Decimal
    rows = [("Fruit", dt.date(2024, 1, 1), money("2.00"), money("4.00"), 2), ("Fruit", dt.date(2024, 1, 15), money("1.00"), money("1.00"), 0), ("Save me", dt.date(2024, 1, 1), money("9.00"), money("1.00"), 1)]
    prepared = spark.createDataFrame(rows, "category_level_1 string, date date, waste_cogs decimal(38,2), item_cogs_net_vat_eur decimal(10,2), num_of_sold_sku_items int")
    got = retail.weekly_waste_rate(prepared).orderBy("week_end").collect()
    assert [(r.category, r.waste_cost, r.cogs_sold, r.waste_rate) for r in got] == [
        ("Fruit", 2, 8, 25.0), ("Fruit", 0, 0, None), ("Fruit", 1, 0, None)
    ]
