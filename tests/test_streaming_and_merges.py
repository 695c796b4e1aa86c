"""Streaming jobs and keyed merges: results equal the batch definition, and
replays or restarts change nothing."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.jobs import pricing as pricing_jobs
from ledgerloom.jobs import streaming
from ledgerloom.plans import payments, pricing, segmentation
from ledgerloom.sources import Store, TableSet, upsert_latest
from ledgerloom.sources.tables import SCHEMAS, read_table
from ledgerloom.streaming import feeds
from tests.helpers import same_rows


def test_streaming_fees_equal_batch_fees_and_survive_restart(spark, data_root, store_dir):
    data = str(data_root / "odd")
    t = TableSet(spark, data)
    want = pricing.payment_fees_latest(t.transactions, t.custom_pricing, t.default_pricing).collect()
    first = streaming.streaming_payment_fees(spark, data).collect()
    again = streaming.streaming_payment_fees(spark, data).collect()  # restart from the checkpoint
    assert same_rows(first, want)
    assert same_rows(again, want)


def test_fee_upsert_is_idempotent_and_order_independent(spark, data_root, store_dir):
    data = str(data_root / "sf0.01")
    t = TableSet(spark, data)
    fees = pricing.payment_fees_latest(t.transactions, t.custom_pricing, t.default_pricing, keep_received_at=True)
    store = Store(spark, data)
    key, order = ["payment_id"], [F.col("received_at").desc(), F.col("total_fee").desc()]
    late, early = fees.where(F.col("payment_id") % 2 == 0), fees.where(F.col("payment_id") % 2 == 1)
    upsert_latest(store, "fees", late, key, order)
    upsert_latest(store, "fees", early, key, order)
    once = upsert_latest(store, "fees", fees, key, order).collect()
    assert same_rows(once, fees.collect())


def test_daily_volume_counts_on_time_rows_and_sets_late_rows_aside(spark, data_root, store_dir):
    data = str(data_root / "odd")
    tx = read_table(spark, data, "transactions")
    on_time = tx.where(feeds.is_on_time())
    latest = on_time.withColumn("_rn", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("payment_id").orderBy(F.col("received_at").desc())
    )).where("_rn = 1")
    want = latest.groupBy("payment_date", "payment_method_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("total_volume").cast("decimal(20,2)").alias("volume")
    ).collect()
    got = streaming.streaming_daily_volume(spark, data).collect()
    assert same_rows(got, want)
    late = feeds.late_rows(spark, Store(spark, data))
    assert late.count() == tx.where(~feeds.is_on_time()).count()


def test_newest_run_sets_the_fees_whatever_the_reporting_date(spark, data_root, store_dir):
    data = str(data_root / "odd")
    t = TableSet(spark, data)
    for as_of in (None, "2024-01-31", None):
        want = pricing.payment_fees_latest(t.transactions, t.custom_pricing, t.default_pricing, as_of).collect()
        assert same_rows(pricing_jobs.payment_fees_latest(spark, data, as_of).collect(), want)
        assert same_rows(streaming.streaming_payment_fees(spark, data, as_of).collect(), want)


def test_merge_stopped_halfway_loses_nothing(spark, store_dir):
    store, schema = Store(spark, "made-up"), "id int, at int, v int"
    order = [F.col("at").desc()]
    upsert_latest(store, "t", spark.createDataFrame([(1, 1, 10), (2, 1, 20)], schema), ["id"], order)
    # What a stopped write leaves: a batch folder with nothing committed in it.
    Path(store.path("t"), "merge_batch=5", "_temporary").mkdir(parents=True)
    got = upsert_latest(store, "t", spark.createDataFrame([(2, 1, 15), (3, 1, 30)], schema), ["id"], order)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 10), (2, 1, 15), (3, 1, 30)]


def test_daily_volume_follows_moved_payments_and_publishes_closed_days(spark, store_dir):
    def at(month, day):
        return dt.datetime(2024, month, day, 12)

    def paid(number, month, day, volume, received):
        return {"payment_id": number, "payment_date": dt.date(2024, month, day), "payment_method_id": 1, "total_volume": Decimal(volume), "received_at": received}

    batches = [
        [paid(1, 1, 30, 10, at(1, 30)), paid(2, 1, 31, 20, at(1, 31))],
        [paid(3, 2, 5, 5, at(2, 5)), paid(4, 1, 30, 99, at(2, 5))],  # the last row is late
        [paid(1, 2, 1, 10, at(2, 2))],  # moved to the next month, read out of order
    ]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feed"
    store, seen = Store(spark, folder), []
    for rows in batches:
        full = [tuple(r.get(f.name) for f in SCHEMAS["transactions"]) for r in rows]
        spark.createDataFrame(full, SCHEMAS["transactions"]).coalesce(1).write.mode("append").parquet(folder)
        got = feeds.stream_daily_volume(spark, folder, store).collect()
        seen.append(sorted((r.payment_date.isoformat(), r.payments, int(r.volume)) for r in got))
    assert seen[0] == [("2024-01-30", 1, 10), ("2024-01-31", 1, 20)]
    assert seen[1] == [*seen[0], ("2024-02-05", 1, 5)]
    assert seen[2] == [("2024-01-31", 1, 20), ("2024-02-01", 1, 10), ("2024-02-05", 1, 5)]
    assert [r.payment_id for r in feeds.late_rows(spark, store).collect()] == [4]


def test_delivery_outcomes_restart_does_not_double_count(spark, data_root, store_dir):
    data = str(data_root / "sf0.01")
    first = streaming.streaming_delivery_outcomes(spark, data).collect()
    again = streaming.streaming_delivery_outcomes(spark, data).collect()
    assert sum(r.orders for r in first) == read_table(spark, data, "deliveries").count()
    assert same_rows(first, again)


def test_incremental_panel_equals_batch_panel(spark, data_root, store_dir):
    data = str(data_root / "odd")
    t = TableSet(spark, data)
    feed_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/payments"
    # Three batches, the latest months first, so later batches move the first month.
    pay = t.payments.withColumn("_b", F.when(F.year("payment_month") >= 2024, 0).when(F.year("payment_month") >= 2022, 1).otherwise(2))
    for b in range(3):
        pay.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(feed_dir)
    store = Store(spark, data)
    got = feeds.stream_payments_panel(spark, feed_dir, t.merchants, t.payment_methods, store, files_per_batch=1).collect()
    want = payments.payments_panel(t.merchants, t.payments, t.payment_methods).collect()
    assert same_rows(got, want)
    replay = feeds.stream_payments_panel(spark, feed_dir, t.merchants, t.payment_methods, store).collect()
    assert same_rows(replay, want)


def test_kmeans_assigns_every_point_to_its_nearest_centroid(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[0, 0], [5, 5], [0, 8]])
    pts = np.vstack([c + rng.normal(scale=0.3, size=(60, 2)) for c in centres])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "customer_id bigint, a double, b double")
    seg = segmentation.kmeans_segments(df, ["a", "b"], k=3, seed=42).toPandas().merge(
        df.toPandas(), on="customer_id"
    )
    cents = seg.groupby("cluster")[["a", "b"]].mean()
    assert len(cents) == 3
    d = ((seg[["a", "b"]].values[:, None, :] - cents.values[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(seg)), [list(cents.index).index(c) for c in seg["cluster"]]]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    # The planted groups are recovered exactly.
    assert seg.groupby(seg.index // 60)["cluster"].nunique().max() == 1
