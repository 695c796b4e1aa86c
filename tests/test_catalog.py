"""Typed managed tables: values must fit the declared types, and reloads replace."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from ledgerloom.jobs import pricing, quality
from ledgerloom.plans import retail
from ledgerloom.sources.catalog import typed
from ledgerloom.sources.tables import read_table


def test_value_outside_declared_type_fails(spark):
    # A volume too large for DECIMAL(10,2), made up for this test.
    df = spark.createDataFrame(
        [(1, 2, None, 3, decimal.Decimal("123456789012.50"), None)],
        "payment_id bigint, customer_id bigint, payment_date date, payment_method_id int, total_volume decimal(14,2), received_at timestamp_ntz",
    )
    with pytest.raises(Exception, match="does not fit"):
        typed(df, "transactions").collect()


def test_reload_replaces_instead_of_appending(spark, data_root, store_dir):
    data = str(data_root / "odd")
    first = {r.table_name: r.rows_written for r in pricing.load_pricing_tables(spark, data).collect()}
    again = {r.table_name: r.rows_written for r in pricing.load_pricing_tables(spark, data).collect()}
    assert first == again
    assert first["transactions"] == read_table(spark, data, "transactions").count()
    assert spark.table("transactions").count() == first["transactions"]
    # As in a new session without a lasting catalog: the files are there, the table is not known.
    spark.sql("DROP TABLE transactions")
    third = {r.table_name: r.rows_written for r in pricing.load_pricing_tables(spark, data).collect()}
    assert first == third


def test_value_that_would_be_rounded_fails(spark):
    # A volume with three decimals, made up for this test.
    df = spark.createDataFrame(
        [(1, 2, None, 3, decimal.Decimal("1.239"), None)],
        "payment_id bigint, customer_id bigint, payment_date date, payment_method_id int, total_volume decimal(14,3), received_at timestamp_ntz",
    )
    with pytest.raises(Exception, match="does not fit"):
        typed(df, "transactions").collect()


def test_headers_come_from_the_files(spark, tmp_path):
    spark.range(1).selectExpr("id AS `Cost [eur]`", "id AS `# sold`").write.parquet(str(tmp_path / "retail.parquet"))
    spark.range(1).selectExpr("id AS `A b`").write.parquet(str(tmp_path / "deliveries.parquet"))
    rows = quality.normalize_column_names(spark, str(tmp_path)).collect()
    assert [r.clean_name for r in rows] == ["cost_", "num_sold", "a_b"]
    other = tmp_path / "colliding"
    spark.range(1).selectExpr("id AS `A b`", "id AS `a_b!`").write.parquet(str(other / "retail.parquet"))
    spark.range(1).write.parquet(str(other / "deliveries.parquet"))
    with pytest.raises(ValueError, match="both normalise"):
        quality.normalize_column_names(spark, str(other))


def test_week_without_rows_has_totals_of_zero(spark):
    rows = [("a", dt.date(2024, 1, 1), 5), ("a", dt.date(2024, 1, 15), 7)]
    daily = spark.createDataFrame(rows, "kind string, date date, items bigint")
    weeks = retail.weekly_category_shares(daily, "kind", ["items"]).orderBy("week_end").collect()
    assert [(r["items"], r.items_total) for r in weeks] == [(5, 5), (0, 0), (7, 7)]
