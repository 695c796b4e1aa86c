"""Frame-level operators and CSV round trips."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ledgerloom.operators import (
    calendar_features,
    distinct_values,
    fill_measures,
    fill_nulls_by_type,
    metrics_to_rows,
    predicate_counts,
    preview,
    slice_rows,
)
from ledgerloom.sources.csv import csv_scan, csv_sink
from tests.helpers import D


def test_fill_nulls_by_type_leaves_dates(spark):
    df = spark.createDataFrame([(None, None, None, None)], "s string, n bigint, x decimal(5,2), d date")
    r = fill_nulls_by_type(df).first()
    assert (r.s, r.n, float(r.x), r.d) == ("", 0, 0.0, None)
    assert [f.dataType for f in fill_nulls_by_type(df).schema] == [f.dataType for f in df.schema]


def test_fill_measures_keeps_key_nulls(spark):
    df = spark.createDataFrame([(None, None)], "method int, volume bigint")
    r = fill_measures(df, ["method"]).first()
    assert (r.method, r.volume) == (None, 0)


def test_slice_and_predicate_counts(spark):
    df = spark.createDataFrame(
        [("Delivered", D("2024-01-02"), -5), ("Failed", D("2024-01-01"), 3), ("Delivered", D("2023-12-31"), 0)],
        "state string, day date, v long",
    )
    s = slice_rows(df, equals={"state": "Delivered"}, since={"day": "2024-01-01"}, columns=["v"]).collect()
    assert [r.v for r in s] == [-5]
    counts = {r.check: r.n for r in predicate_counts(df, {"negative": F.col("v") < 0, "delivered": F.col("state") == "Delivered"}).collect()}
    assert counts == {"rows": 3, "negative": 1, "delivered": 2}


def test_metrics_to_rows_preview_distinct_calendar(spark):
    df = spark.createDataFrame([(D("2024-01-01"), 1, 2.5), (D("2024-01-08"), 3, 4.5)], "d date, a long, b double")
    long = metrics_to_rows(df, ["d"], ["a", "b"]).collect()
    assert sorted((r.d, r.metric, r.value) for r in long)[0] == (D("2024-01-01"), "a", 1.0)
    assert [r.a for r in preview(df, [F.col("a").desc()], 1).collect()] == [3]
    assert distinct_values(df.unionByName(df), ["a"]).count() == 2
    cal = calendar_features(df, "d").first()
    assert (cal.day_name, cal.weekday, cal.day_of_month, cal.month_number) == ("Monday", 1, 1, 1)


def test_csv_round_trip_with_schema_and_dates(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    df = spark.createDataFrame([(1, "2024-02-03", 1.5), (2, "not a date", None)], "id long, day string, x double")
    csv_sink(df, path)
    back = csv_scan(spark, path, "id long, day string, x double", date_cols=["day"]).orderBy("id").collect()
    assert [(r.id, r.day, r.x) for r in back] == [(1, D("2024-02-03"), 1.5), (2, None, None)]
    inferred = csv_scan(spark, path).orderBy("id").collect()
    assert inferred[0].id == 1
