"""Price calendar against the fees of single payments, and invoices as the feed grows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.jobs import pricing as jobs
from ledgerloom.plans import invoicing, pricing
from ledgerloom.sources import TableSet
from tests.helpers import D, M, same_rows, table

AS_OF = "2025-06-30"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_overlapping_contracts_give_periods_without_overlap(spark):
    custom = table(
        spark,
        "custom_pricing",
        [
            (1, 10, 11, D("2024-01-01"), D("2024-12-31"), M("0.100"), M("0.010")),
            (1, 11, 11, D("2024-03-01"), D("2024-03-31"), None, M("0.020")),  # inside the first: that one goes on after it
            (1, 12, 11, D("2024-03-01"), D("2024-03-10"), M("0.300"), M("0.030")),  # same start: the higher id wins
            (1, 12, 11, D("2024-03-01"), D("2024-03-10"), M("0.300"), M("0.030")),  # loaded twice
            (1, 13, 11, D("2024-06-30"), D("2024-06-01"), M("0.900"), M("0.090")),  # ends before it starts: covers no day
            (2, 20, 12, D("2025-01-01"), None, M("0.500"), None),  # open, and no list price
        ],
    )
    default = table(
        spark,
        "default_pricing",
        [
            (11, D("2024-03-05"), D("2025-01-31"), M("0.200"), M("0.050")),
            (11, D("2025-02-01"), D("2025-02-28"), M("0.200"), M("0.050")),  # same rates: one period with the one before
            (11, D("2025-03-02"), D("2025-03-02"), M("0.200"), M("0.050")),  # after a day without any price
        ],
    )
    got = pricing.merchant_price_calendar(custom, default, AS_OF).orderBy("customer_id", "valid_from").collect()
    assert [tuple(r) for r in got] == [
        (1, 11, D("2024-01-01"), D("2024-02-29"), 10, M("0.100"), M("0.010")),
        (1, 11, D("2024-03-01"), D("2024-03-10"), 12, M("0.300"), M("0.030")),
        (1, 11, D("2024-03-11"), D("2024-03-31"), 11, M("0.200"), M("0.020")),
        (1, 11, D("2024-04-01"), D("2024-12-31"), 10, M("0.100"), M("0.010")),
        (1, 11, D("2025-01-01"), D("2025-02-28"), None, M("0.200"), M("0.050")),
        (1, 11, D("2025-03-02"), D("2025-03-02"), None, M("0.200"), M("0.050")),
        (2, 12, D("2025-01-01"), D("2025-06-30"), 20, M("0.500"), M("0.000")),
    ]
    assert pricing.merchant_price_calendar(custom.limit(0), default, AS_OF).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_calendar_prices_every_day_like_a_payment(spark, data_root, folder):
    t = TableSet(spark, str(data_root / folder))
    pairs = t.custom_pricing.select("customer_id", "payment_method_id").distinct()
    days = F.explode(F.sequence(F.lit("2020-06-01").cast("date"), F.lit("2025-08-01").cast("date"))).alias("payment_date")
    # One made-up payment for every merchant, method and day.
    payments = pairs.select("*", days).select(
        F.xxhash64("customer_id", "payment_method_id", "payment_date").alias("payment_id"), "*",
        F.lit(1).cast("decimal(10,2)").alias("total_volume"), F.lit(at("2025-08-01")).cast("timestamp_ntz").alias("received_at"),
    )
    fees = pricing.payment_fees_latest(payments, t.custom_pricing, t.default_pricing, AS_OF)
    calendar = pricing.merchant_price_calendar(t.custom_pricing, t.default_pricing, AS_OF)
    priced = calendar.select("*", F.explode(F.sequence("valid_from", "valid_to")).alias("payment_date"))
    keys = ["customer_id", "payment_method_id", "payment_date"]
    assert priced.groupBy(*keys).count().where("count > 1").count() == 0
    rates = ["custom_pricing_id", "fixed_rate", "variable_rate"]
    covered = fees.where("custom_pricing_id IS NOT NULL OR default_starts_at IS NOT NULL").select(*keys, *rates)
    known = priced.where("payment_date BETWEEN '2020-06-01' AND '2025-08-01'").select(*keys, *rates)
    assert covered.exceptAll(known).count() == known.exceptAll(covered).count() == 0 < covered.count()


def _feed(spark, data_dir, rows):
    table(spark, "transactions", rows).write.mode("overwrite").parquet(f"{data_dir}/transactions.parquet")


def test_later_rows_leave_issued_months_unchanged(spark, store_dir, tmp_path):
    contract = (1, 10, 11, D("2024-01-01"), None, M("0.500"), M("0.100"))
    table(spark, "custom_pricing", [contract]).write.parquet(f"{tmp_path}/custom_pricing.parquet")
    table(spark, "default_pricing", [(11, D("2023-01-01"), None, M("1.000"), M("0.200"))]).write.parquet(f"{tmp_path}/default_pricing.parquet")
    first = [
        (1, 1, D("2024-01-05"), 11, M("100.00"), at("2024-01-06")),
        (1, 1, D("2024-01-05"), 11, M("100.00"), at("2024-01-06")),  # sent twice: one version
        (2, 1, D("2024-01-07"), 11, M("10.00"), at("2024-01-08")),
        (3, None, D("2024-01-07"), 11, M("10.00"), at("2024-01-08")),
    ]
    _feed(spark, tmp_path, first)
    run = lambda: {(r[0], str(r[1])): tuple(round(float(x), 5) for x in r[2:]) for r in jobs.merchant_invoices(spark, str(tmp_path)).collect()}
    january = {(1, "2024-01-01"): (2, 12.0, 0, 12.0), (None, "2024-01-01"): (1, 3.0, 0, 3.0)}
    assert run() == january == run()

    # A new volume in February, then another merchant in March, where the list price applies.
    later = [(1, 1, D("2024-01-05"), 11, M("50.00"), at("2024-02-02")), (1, 2, D("2024-01-05"), 11, M("50.00"), at("2024-03-02"))]
    _feed(spark, tmp_path, first + later)
    # Rates changed after January was issued: what was charged is taken back as it was.
    table(spark, "custom_pricing", [(*contract[:5], M("0.700"), contract[6])]).write.mode("overwrite").parquet(f"{tmp_path}/custom_pricing.parquet")
    after = january | {(1, "2024-02-01"): (0, 0, -4.8, -4.8), (1, "2024-03-01"): (0, 0, -5.7, -5.7), (2, "2024-03-01"): (0, 0, 11.0, 11.0)}
    assert run() == after == run()

    # Received before a version that is posted already: out of date.
    _feed(spark, tmp_path, first + later + [(1, 1, D("2024-01-05"), 11, M("70.00"), at("2024-02-20"))])
    assert run() == after


def test_invoices_add_up_to_the_latest_fees_however_the_feed_is_cut(spark, data_root):
    t = TableSet(spark, str(data_root / "sf0.001"))
    rates = t.custom_pricing, t.default_pricing
    posted = spark.createDataFrame([], invoicing.POSTINGS)
    for until in ("2022-02-10", "2023-07-01", "2100-01-01"):
        received = t.transactions.where(F.col("received_at") < F.lit(until))
        posted = posted.union(invoicing.new_postings(received, *rates, posted, AS_OF)).checkpoint()
    in_one = invoicing.new_postings(t.transactions, *rates, spark.createDataFrame([], invoicing.POSTINGS), AS_OF)
    invoices = invoicing.merchant_invoices(posted)
    assert same_rows(invoices.collect(), invoicing.merchant_invoices(in_one).collect())
    fees = pricing.payment_fees_latest(t.transactions, *rates, AS_OF)
    assert invoices.agg(F.sum("total")).first()[0] == fees.agg(F.sum("total_fee")).first()[0]
    assert invoices.where("corrections != 0").count() > 0
