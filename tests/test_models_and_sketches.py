"""Reports without exact result SQL, checked against brute force or planted answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from ledgerloom.jobs import payments as payment_jobs
from ledgerloom.jobs import quality as quality_jobs
from ledgerloom.plans import forecasting, segmentation
from ledgerloom.plans.pricing import valid_payments
from ledgerloom.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_payers_within_five_percent(spark, data_root, folder):
    data = str(data_root / folder)
    got = quality_jobs.approx_monthly_distinct_payers(spark, data)
    tx = read_table(spark, data, "transactions")
    exact = tx.groupBy(F.trunc("payment_date", "month").alias("month"), "payment_method_id").agg(
        F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("exact_rows")
    )
    joined = got.alias("g").join(
        exact.alias("e"),
        (F.col("g.month") == F.col("e.month")) & F.col("g.payment_method_id").eqNullSafe(F.col("e.payment_method_id")),
        "full",
    ).collect()
    assert joined
    for r in joined:
        assert r["rows"] == r["exact_rows"]
        assert abs(r["payers"] - r["exact"]) <= 0.05 * r["exact"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_volume_quantiles_rank_error_within_one_percent(spark, data_root, folder):
    data = str(data_root / folder)
    got = {r.payment_method_id: r for r in quality_jobs.approx_volume_quantiles(spark, data).collect()}
    valid = valid_payments(read_table(spark, data, "transactions")).select(
        "payment_method_id", F.col("total_volume").cast("double").alias("v")
    ).toPandas()
    for method, group in valid.groupby(valid["payment_method_id"].astype("Int64"), dropna=False):
        key = None if pd.isna(method) else int(method)
        r = got[key]
        values = np.sort(group["v"].to_numpy())
        n = len(values)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            lo = np.searchsorted(values, q, side="left")
            hi = np.searchsorted(values, q, side="right")
            target = p * n
            # Some rank occupied by the returned value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_pooled_forecast_recovers_a_planted_linear_relation(spark):
    start = dt.date(2024, 1, 1)
    rows = []
    effects = {("A", 1): 5.0, ("A", 2): 9.0, ("B", 3): 2.0, ("B", 4): 7.0}
    for d in range(60):
        day = start + dt.timedelta(days=d)
        for (country, rest), eff in effects.items():
            y = eff + 0.5 * day.day + 3.0 * day.month + 1.5 * day.isoweekday()
            rows.append((day, country, rest, int(round(y * 2))))
    daily = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3]) for r in rows], "date date, country string, restaurant_id bigint, orders bigint"
    )
    # Doubled and rounded above to keep orders integral; the relation stays exactly linear.
    series, holdout = forecasting.restaurant_order_forecast(daily)
    err = holdout.first()
    assert err.test_rows > 0 and err.rmse < 1e-6
    fut = series.where("is_forecast").orderBy("country", "restaurant_id", "date").first()
    day = fut.date
    want = 2 * (effects[(fut.country, fut.restaurant_id)] + 0.5 * day.day + 3.0 * day.month + 1.5 * day.isoweekday())
    assert fut.predicted == pytest.approx(want, abs=1e-6)
    assert series.where("is_forecast").count() == 4 * 31


def test_pooled_forecast_handles_ten_thousand_restaurants(spark):
    # Odd restaurants also have days without a country, which take two orders less.
    days = F.explode(F.sequence(F.lit(dt.date(2024, 1, 28)), F.lit(dt.date(2024, 2, 8)))).alias("date")
    daily = spark.range(10_000).select(F.col("id").alias("restaurant_id"), days).withColumn(
        "country", F.when((F.col("restaurant_id") % 2 == 0) | (F.dayofmonth("date") % 3 > 0), F.lit("A"))
    )
    orders = F.col("restaurant_id") % 97 + 3 * F.dayofmonth("date") + 40 * F.month("date") + F.weekday("date") - F.when(F.col("country").isNull(), 2).otherwise(0)
    series, holdout = forecasting.restaurant_order_forecast(daily.withColumn("orders", orders.cast("long")), horizon=2)
    assert holdout.first().rmse < 1e-6
    future = series.where("is_forecast").agg(F.count("*").alias("rows"), F.max(F.abs(F.col("predicted") - orders)).alias("off")).first()
    assert future.rows == 2 * 15_000 and future.off < 1e-6


def test_restaurant_without_training_rows_counts_as_average_of_its_country(spark):
    day = dt.date(2024, 1, 1)
    rows = [(day, "A", 1, 4), (day, "A", 2, 8), (day, "B", 3, 30)]
    schema = "date date, country string, restaurant_id bigint, orders bigint"
    model = forecasting.fit_pooled_model(forecasting.with_calendar(spark.createDataFrame(rows, schema)))
    asked = spark.createDataFrame([(day, "A", 9, 0), (day, "C", 9, 0), (day, "B", 3, 0)], schema)
    got = {r.country: r.predicted for r in forecasting.score(model, forecasting.with_calendar(asked)).collect()}
    assert got == pytest.approx({"A": 6.0, "B": 30.0, "C": 14.0})


def test_cluster_sizes_and_members_agree(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([c + rng.normal(scale=0.2, size=(n, 2)) for c, n in (((0, 0), 50), ((6, 6), 30), ((0, 9), 20))])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "customer_id bigint, a double, b double")
    seg = segmentation.kmeans_segments(df, ["a", "b"], k=3).cache()
    sizes = segmentation.cluster_sizes(seg).orderBy("rank").collect()
    assert [r.customers for r in sizes] == [50, 30, 20]
    top2 = segmentation.largest_cluster_members(seg, 2)
    assert top2.count() == 80
    assert {r["rank"] for r in top2.select("rank").distinct().collect()} == {1, 2}


def test_k100_uses_at_most_the_distinct_points(spark, data_root):
    seg = payment_jobs.customer_segments_k100(spark, str(data_root / "sf0.001"))
    feats = payment_jobs.standardized_customer_features(spark, str(data_root / "sf0.001"))
    distinct = feats.select("volume_per_month", "transactions_per_month").distinct().count()
    clusters = seg.select("cluster").distinct().count()
    assert clusters <= min(100, distinct)
    assert seg.count() == feats.count()


def _cost(seg, feats, cols):
    """Within-cluster sum of squares."""
    table = seg.join(feats, "customer_id").toPandas()
    return ((table[cols] - table.groupby("cluster")[cols].transform("mean")) ** 2).to_numpy().sum()


@pytest.mark.parametrize("summary_points", [4096, 300])
def test_kmeans_is_as_good_as_the_best_of_many_runs_at_any_partitioning(spark, data_root, monkeypatch, summary_points):
    monkeypatch.setattr(segmentation, "SUMMARY_POINTS", summary_points)
    cols = segmentation.FEATURES
    feats = payment_jobs.standardized_customer_features(spark, str(data_root / "sf0.1")).checkpoint()
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(feats).persist()
    best = min(KMeans(k=10, seed=seed, maxIter=100).fit(data).summary.trainingCost for seed in range(8))
    for partitions in (1, 4, 8):
        found = segmentation.kmeans_segments(feats.repartition(partitions), cols, k=10)
        assert _cost(found, feats, cols) <= 1.1 * best


def test_fine_segments_settle_in_few_passes_over_the_rows(spark, monkeypatch):
    monkeypatch.setattr(segmentation, "MOVING_POINTS", 6000, raising=False)
    rng = np.random.default_rng(3)
    # Made-up merchants: most are small, a few very large.
    table = rng.lognormal(sigma=1.2, size=(20_000, 2))
    df = spark.createDataFrame(pd.DataFrame(table, columns=["a", "b"]).rename_axis("customer_id").reset_index())
    spark.sparkContext.setJobGroup("segments", "k-means")
    found = segmentation.kmeans_segments(df, ["a", "b"], k=60, tries=2)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("segments"))
    spark.sparkContext.setJobGroup("others", "")
    own = found.toPandas().sort_values("customer_id")["cluster"].to_numpy()
    centres = np.stack([table[own == c].mean(axis=0) for c in range(60)])
    apart = ((table[:, None] - centres) ** 2).sum(axis=2)
    assert (apart[np.arange(len(own)), own] <= apart.min(axis=1) + 1e-7).all()
    assert jobs <= 50


def test_segments_do_not_compute_the_features_again(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        computed.add(1)
        return float(value % 7)

    feats = spark.range(50).select(F.col("id").alias("customer_id"), counted("id").alias("a"))
    found = segmentation.kmeans_segments(feats, ["a"], k=3, tries=1)
    before = computed.value
    assert segmentation.cluster_sizes(found).agg(F.sum("customers")).first()[0] == 50
    assert computed.value == before
