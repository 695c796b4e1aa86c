"""Streaming jobs: current fee per payment, daily volume with late rows, order outcomes,
and the incrementally maintained payments panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import clean_text, month_start
from ledgerloom.plans import payments as panel_plan
from ledgerloom.plans import pricing
from ledgerloom.sources import Store, cut_lineage
from ledgerloom.sources.store import MERGE, add_rows, latest_rows
from ledgerloom.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Read input table files under ``source`` (a folder or a glob) as a stream with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(stream: DataFrame, store: Store, name: str, handler, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", store.stream_checkpoint(name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------------ payment fees


def stream_payment_fees(
    spark: SparkSession, source: str, custom: DataFrame, default: DataFrame, store: Store, as_of=None,
    name: str = "streaming_payment_fees",
) -> DataFrame:
    """Keep one current fee per payment while the payment feed streams in.

    Each micro-batch prices its rows against the static rate tables and adds them to the
    fee table as a batch of its own. On reading, the row with the latest ``received_at``
    of each ``payment_id`` counts, so corrections replace earlier fees in any arrival
    order and identical repeats change nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        fees = pricing.payment_fees_latest(batch, custom, default, as_of, keep_received_at=True)
        add_rows(store, name, fees, batch_id)

    _run(table_stream(spark, source, "transactions"), store, name, merge)
    return latest_rows(store.read(name), ["payment_id"], [F.col("received_at").desc()]).select(*pricing.FEE_COLUMNS)


# ------------------------------------------------------------- daily volume

ON_TIME_DAYS = 4


def is_on_time(days: int = ON_TIME_DAYS):
    """A row is on time when it arrives before midnight ending the third day after the payment day."""
    return F.col("received_at") < F.date_add("payment_date", days).cast("timestamp_ntz")


def stream_daily_volume(
    spark: SparkSession, source: str, store: Store, name: str = "streaming_daily_volume", files_per_batch: int | None = None
) -> DataFrame:
    """Daily payment totals per method from on-time rows; late rows go to their own table.

    A day closes once a row has been read that is too late for it, or the feed ends. Each batch
    publishes the days that it closes, and once more those closed days that its rows
    changed, including the days from which it moved a payment. All tables grow by whole
    batches, so a stop at any point loses nothing and a repeated batch changes nothing.
    """
    current, late = name + "_current", name + "_late"
    closes = F.date_add("payment_date", ON_TIME_DAYS).cast("timestamp_ntz")

    def publish(days: DataFrame) -> None:
        rows = latest_rows(store.read(current), ["payment_id"], [F.col("received_at").desc(), F.col("total_volume").desc()])
        totals = (
            days.join(rows.withColumn("counted", F.lit(1)), "payment_date", "left")
            .groupBy("payment_date", "payment_method_id")
            .agg(F.count("counted").alias("payments"), F.sum("total_volume").cast("decimal(20,2)").alias("volume"))
        )
        add_rows(store, name, totals)

    def newest(before: int | None = None) -> Column:
        """Latest ``received_at`` read so far, or before a batch."""
        read = store.read(current).select("received_at", MERGE).union(store.read(late).select("received_at", MERGE))
        return (read if before is None else read.where(F.col(MERGE) < before)).select(F.max("received_at")).scalar()

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch.withColumn("_on_time", is_on_time()))
        on_time = batch.where("_on_time").drop("_on_time")
        add_rows(store, late, batch.where(~F.col("_on_time")).drop("_on_time"), batch_id)
        add_rows(store, current, on_time, batch_id)
        rows = store.read(current)
        changed = rows.join(on_time.select("payment_id").distinct(), "payment_id", "left_semi").select("payment_date")
        closing = rows.select("payment_date").where(F.coalesce(closes > newest(before=batch_id), F.lit(True)))
        publish(changed.union(closing).distinct().where(closes <= newest()))

    _run(table_stream(spark, source, "transactions", files_per_batch), store, name, merge)
    if not store.exists(current):
        return spark.createDataFrame([], "payment_date date, payment_method_id int, payments bigint, volume decimal(20,2)")
    publish(store.read(current).select("payment_date").distinct().where(closes > newest()))
    return published_days(store, name)


def published_days(store: Store, name: str = "streaming_daily_volume") -> DataFrame:
    """Totals of each day as published last; days that lost all their payments are left out."""
    last = F.max(MERGE).over(Window.partitionBy("payment_date"))
    found = store.read(name).withColumn("last", last).where((F.col(MERGE) == F.col("last")) & (F.col("payments") > 0))
    return found.select("payment_date", "payment_method_id", "payments", "volume")


def late_rows(spark: SparkSession, store: Store, name: str = "streaming_daily_volume") -> DataFrame:
    """The late rows set aside by ``stream_daily_volume``."""
    return store.read(name + "_late").drop(MERGE)


# ----------------------------------------------------------- order outcomes


def stream_delivery_outcomes(
    spark: SparkSession, source: str, store: Store, name: str = "streaming_delivery_outcomes"
) -> DataFrame:
    """Running order counts per cleaned country and state.

    A streaming aggregation in complete mode: the counts live in the
    checkpointed state store, and each batch rewrites the small result table
    (one row per country and state), so replays and restarts never double count.
    """
    counts = (
        table_stream(spark, source, "deliveries")
        .select(
            clean_text("country", keep_dots=True).alias("country_clean"),
            clean_text("order_state", keep_dots=True).alias("state"),
        )
        .groupBy("country_clean", "state")
        .agg(F.count(F.lit(1)).alias("orders"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(batch.coalesce(1), name)

    _run(counts, store, name, publish, output_mode="complete")
    return store.read(name)


# ----------------------------------------------------- incremental panel


def stream_payments_panel(
    spark: SparkSession,
    source: str,
    merchants: DataFrame,
    methods: DataFrame,
    store: Store,
    name: str = "incremental_payments_panel",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the stored payments panel current as batches of monthly payments rows arrive.

    A batch writes the panel rows of the merchant-months that it touches, and of every
    merchant in months that the panel did not reach before. On reading, the batch that wrote
    a merchant-month last counts. Tables grow by whole batches, so a stop at any point
    loses nothing and a repeated batch changes nothing.
    """
    seen_name = name + "_payments"
    key = ["customer_id", "payment_month"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_rows(store, seen_name, batch.distinct(), batch_id)
        seen = store.read(seen_name).where(F.col(MERGE) <= batch_id)
        months = seen.select(month_start("payment_month").alias("month"), MERGE)
        lo, hi = months.select(F.min("month")).scalar(), months.select(F.max("month")).scalar()
        earlier = months.where(F.col(MERGE) < batch_id)
        was_lo, was_hi = earlier.select(F.min("month")).scalar(), earlier.select(F.max("month")).scalar()
        touched = (
            seen.where(F.col(MERGE) == batch_id)
            .select("customer_id", month_start("payment_month").alias("payment_month"), F.lit(True).alias("touched"))
            .distinct()
        )
        rows = seen.withColumn("month", month_start("payment_month")).join(
            touched.withColumnRenamed("payment_month", "month"), ["customer_id", "month"], "left_semi"
        )
        panel = panel_plan.payments_panel(merchants, rows.select(*batch.columns), methods, (lo, hi))
        known = F.col("payment_month").between(was_lo, was_hi)
        changed = panel.join(touched, key, "left").where(F.col("touched") | F.coalesce(~known, F.lit(True)))
        add_rows(store, name, changed.drop("touched"), batch_id)

    _run(table_stream(spark, source, "payments", files_per_batch), store, name, merge)
    last = F.max(MERGE).over(Window.partitionBy(*key))
    return store.read(name).withColumn("last", last).where(F.col(MERGE) == F.col("last")).select(*panel_plan.PANEL_COLUMNS)
