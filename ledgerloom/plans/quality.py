"""Profiling and data-quality checks, computed as distributed aggregates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import normalize_name, parse_order_time
from ledgerloom.operators import exact_quantiles
from ledgerloom.operators.stats import equal_width_histogram

_NUMERIC = (T.IntegralType, T.DecimalType)


def _display(field: T.StructField, value: Column) -> Column:
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    return value.cast("string")


def _value_counts(df: DataFrame, field: T.StructField) -> DataFrame:
    """Rows, NULLs, distinct values and mode of one column, counted in its own type."""
    value, count = F.col("value"), F.col("count")
    order = F.when(value.isNotNull(), F.struct(-count, value))
    return df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("count")).agg(
        F.lit(field.name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.lit(isinstance(field.dataType, _NUMERIC)).alias("is_numeric"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(value.isNull(), count)), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min_by(_display(field, value), order).alias("mode"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, NULLs, distinct values, duplicates, mode and a numeric summary.

    The mode is the most frequent non-NULL value, the smallest (in the column's own order) on
    ties. Each column is read and counted by itself, so only its distinct values are
    shuffled. Numeric summaries come from one pass over all numeric columns.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, _NUMERIC)]
    measures = {"mean": F.avg, "min_value": F.min, "max_value": F.max, "stddev": F.stddev_samp}
    summaries = [
        F.struct(F.lit(c).alias("column_name"), *[f(F.col(c).cast("double")).alias(m) for m, f in measures.items()]) for c in numeric
    ]
    nothing = F.struct(F.lit("").alias("column_name"), *[F.lit(None).cast("double").alias(m) for m in measures])
    stats = df.agg(F.array(*(summaries or [nothing])).alias("rows")).select(F.inline("rows"))
    counted = reduce(DataFrame.union, [_value_counts(df, f) for f in fields])
    duplicates = F.col("rows") - F.col("distinct_values")
    return counted.join(stats, "column_name", "left").select(
        "column_name",
        "data_type",
        "nulls",
        "distinct_values",
        F.try_divide(F.col("distinct_values").cast("double"), F.col("rows").cast("double")).alias("distinct_ratio"),
        duplicates.alias("duplicates"),
        (duplicates > 0).alias("has_duplicates"),
        "mode",
        "is_numeric",
        *measures,
    )


def date_validity(df: DataFrame) -> DataFrame:
    """For each text column: does it hold date-times, and does any non-NULL value fail to parse?"""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for c in text:
        aggs += [F.count(c).alias(f"{c}__n"), F.count(parse_order_time(c)).alias(f"{c}__p")]
    row = df.agg(*aggs)
    parts = [
        row.select(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("non_null"), F.col(f"{c}__p").alias("parsed"))
        for c in text
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "column_name",
        "non_null",
        "parsed",
        (F.col("parsed") > 0).alias("is_date"),
        ((F.col("parsed") > 0) & (F.col("parsed") < F.col("non_null"))).alias("has_invalid"),
    )


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75])

    def summary(c: str):
        x = F.col(c).cast("double")
        known = [F.lit(q).cast("double") for q in quartiles[c]]
        return F.struct(
            F.lit(c), F.count(x), F.avg(x), F.stddev_samp(x), F.min(x), *known, F.max(x)
        ).cast("struct<column_name:string,count:bigint,mean:double,std:double,min:double,q25:double,q50:double,q75:double,max:double>")

    return df.agg(F.array(*[summary(c) for c in cols]).alias("rows")).select(F.inline("rows"))


def volume_box_summary(df: DataFrame, col: str = "total_volume", k: float = 1.5) -> DataFrame:
    """Box-plot numbers: exact quartiles, IQR, whiskers at the furthest values inside
    k x IQR from the quartiles, and the count of values beyond the whiskers."""
    v = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    q1, med, q3 = (F.lit(q).cast("double") for q in exact_quantiles(v, ["v"], [0.25, 0.5, 0.75])["v"])
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr
    whiskers = v.agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
    )
    lw, uw = whiskers.select("lower_whisker").scalar(), whiskers.select("upper_whisker").scalar()
    return v.agg(F.count_if((F.col("v") < lw) | (F.col("v") > uw)).alias("outliers")).select(
        q1.alias("q1"), med.alias("median"), q3.alias("q3"), iqr.alias("iqr"),
        lw.alias("lower_whisker"), uw.alias("upper_whisker"), "outliers",
    )


def day_sets(retail: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(source, day) rows: shop record days and readable order days."""
    shop = retail.select(F.lit("retail").alias("source"), F.to_date("time").alias("day"))
    orders = deliveries.select(
        F.lit("deliveries").alias("source"), F.to_date(parse_order_time("created_date")).alias("day")
    )
    return shop.unionByName(orders).where(F.col("day").isNotNull())


def date_coverage(days: DataFrame) -> DataFrame:
    """First and last day per source and whether every day between has rows."""
    return days.groupBy("source").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count_distinct("day").alias("days_with_data")
    ).withColumn("complete", F.col("days_with_data") == F.datediff("last_day", "first_day") + 1)


def missing_dates(days: DataFrame) -> DataFrame:
    """Days inside each source's range without rows (the calendar is generated per source)."""
    cal = date_coverage(days).select(
        "source", F.explode(F.sequence("first_day", "last_day")).alias("missing_day")
    )
    present = days.select("source", F.col("day").alias("missing_day")).distinct()
    return cal.join(present, ["source", "missing_day"], "left_anti")


def normalize_column_names(spark: SparkSession, tables: dict[str, tuple[DataFrame, bool]]) -> DataFrame:
    """Normalised header per table and position; fails when two headers of a table collide.

    ``tables`` maps a table name to its DataFrame and whether dots are kept.
    Only the schemas are read.
    """
    rows = []
    for name, (df, keep_dots) in tables.items():
        seen: dict[str, str] = {}
        for i, col in enumerate(df.columns, start=1):
            clean = normalize_name(col, keep_dots)
            if clean in seen:
                raise ValueError(f"{name}: columns {seen[clean]!r} and {col!r} both normalise to {clean!r}")
            seen[clean] = col
            rows.append((name, i, col, clean))
    return spark.createDataFrame(rows, "table_name string, position int, source_name string, clean_name string")


def activation_date_histogram(merchants: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins of activation dates between the first and last, empty bins included.

    Bin edges are midnight of the first date plus whole multiples of the
    width, truncated to the microsecond; assignment uses exact integer
    arithmetic on day numbers.
    """
    spark = merchants.sparkSession
    d = merchants.select(F.col("first_payment_date").alias("d")).where(F.col("d").isNotNull())
    lo = d.select(F.min("d")).scalar()
    hi = d.select(F.max("d")).scalar()
    span = F.datediff(hi, lo).cast("long")
    binned = d.select(F.datediff("d", lo).cast("long").alias("offset"), span.alias("span")).select(
        F.expr(f"CASE WHEN span = 0 THEN 1 ELSE least((offset * {bins}) div span + 1, {bins}) END").cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"), lo.alias("lo_day"), span.alias("span"))

    def edge(i: str):
        us = F.expr(f"(cast({i} AS bigint) * span * 86400000000) div {bins}")
        secs = (us.cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
        return F.col("lo_day").cast("timestamp_ntz") + F.make_dt_interval(secs=secs)

    return grid.join(counts, "bin", "left").select(
        "bin",
        edge("bin - 1").alias("lo"),
        edge("bin").alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def approx_monthly_distinct_payers(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct paying merchants per month and method (HyperLogLog++), with exact row counts."""
    return transactions.groupBy(F.trunc("payment_date", "month").alias("month"), "payment_method_id").agg(
        F.approx_count_distinct("customer_id", rsd).alias("payers"), F.count(F.lit(1)).alias("rows")
    )


def approx_volume_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles, median and 99th percentile of volume per method.

    ``percentile_approx`` keeps a mergeable sketch per group, so a method
    holding a large part of the feed is reduced map-side.
    """
    probs = [0.25, 0.5, 0.75, 0.99]
    q = F.percentile_approx(F.col("total_volume").cast("double"), probs, accuracy)
    return valid.groupBy("payment_method_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "payment_method_id", "n", *[F.col("q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(probs)]
    )


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram of a numeric column (see ``equal_width_histogram``)."""
    return equal_width_histogram(df, col, bins)
