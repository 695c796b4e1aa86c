"""Food delivery: order log preparation, daily order counts and cancellations.

The order log has no order id: every row, repeats included, is one order.
The order time is read from the raw text before any cleaning (cleaning would
strip the separators), as ``yyyy-MM-dd HH:mm:ss`` or ``dd.MM.yyyy HH:mm``;
rows whose time cannot be read are set aside. Text columns are cleaned
keeping dots. ``Delivered`` is the only successful state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import clean_text, day_name, parse_order_time, pct_label, share, weekday_number
from ledgerloom.operators import minmax_scale

DELIVERED = "Delivered"
# Countries of the order log, as cleaned, in report column order.
COUNTRIES = ["Estonia", "Kenya", "Portugal", "Uganda"]
# The cancellation reason that means the restaurant itself asked to fail the order.
RESTAURANT_REQUEST = "Restaurant asked support to fail the order"
# Any Monday: weekday n is this date plus n - 1 days.
_A_MONDAY = "2024-01-01"

PREPARED_COLUMNS = [
    "date",
    "day_name",
    "weekday",
    "day_of_month",
    "month_number",
    "country",
    "restaurant_id",
    "restaurant_name",
    "order_state",
    "cancel_reason",
    "delivered",
]


def with_order_time(deliveries: DataFrame) -> DataFrame:
    """Raw rows with ``order_time`` parsed from ``created_date`` (NULL when unreadable)."""
    return deliveries.withColumn("order_time", parse_order_time("created_date"))


def prepare_deliveries(deliveries: DataFrame) -> DataFrame:
    """Rows with a readable order time: calendar fields, cleaned text and a delivered flag."""
    timed = with_order_time(deliveries).where(F.col("order_time").isNotNull())
    state = clean_text("order_state", keep_dots=True)
    return timed.select(
        F.to_date("order_time").alias("date"),
        day_name("order_time").alias("day_name"),
        weekday_number("order_time").alias("weekday"),
        F.dayofmonth("order_time").alias("day_of_month"),
        F.month("order_time").alias("month_number"),
        clean_text("country", keep_dots=True).alias("country"),
        "restaurant_id",
        clean_text("restaurant_name", keep_dots=True).alias("restaurant_name"),
        state.alias("order_state"),
        clean_text("cancel_reason", keep_dots=True).alias("cancel_reason"),
        (state == DELIVERED).alias("delivered"),
    )


def unreadable_orders(deliveries: DataFrame) -> DataFrame:
    """Raw rows whose order time matches neither layout."""
    return with_order_time(deliveries).where(F.col("order_time").isNull()).drop("order_time")


def daily_restaurant_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders per date, country and restaurant (days without orders have no row)."""
    return orders.where("delivered").groupBy("date", "country", "restaurant_id").agg(
        F.count(F.lit(1)).alias("orders")
    )


def daily_country_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders per date and country, with the weekday."""
    return (
        orders.where("delivered")
        .groupBy("date", "country")
        .agg(F.count(F.lit(1)).alias("orders"))
        .select("date", "country", weekday_number("date").alias("weekday"), "orders")
    )


def daily_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders per date over all countries."""
    return orders.where("delivered").groupBy("date").agg(F.count(F.lit(1)).alias("orders"))


def orders_by_country_pivot(orders: DataFrame, countries: list[str] = COUNTRIES) -> DataFrame:
    """Daily delivered orders with one column per listed country (NULL when none)."""
    pivot = orders.where("delivered").groupBy("date").pivot("country", list(countries)).agg(F.count(F.lit(1)))
    return pivot.select("date", *[F.col(f"`{c}`").cast("bigint").alias(c) for c in countries])


def weekday_seasonality(daily_country: DataFrame) -> DataFrame:
    """Median daily delivered orders per country and weekday (days without orders are absent)."""
    return daily_country.groupBy("country", "weekday").agg(
        F.median(F.col("orders").cast("double")).alias("median_orders")
    ).select("country", "weekday", day_name(F.date_add(F.lit(_A_MONDAY).cast("date"), F.col("weekday") - 1)).alias("day_name"), "median_orders")


def cancel_reason_shares(orders: DataFrame) -> DataFrame:
    """Undelivered orders per country and reason, as a share of the country's undelivered orders."""
    per = orders.where(~F.col("delivered")).groupBy("country", "cancel_reason").agg(
        F.count(F.lit(1)).alias("cancellations")
    )
    # A country has one row per reason here, so the window is small.
    total = F.sum("cancellations").over(Window.partitionBy("country"))
    return per.withColumn("share", share("cancellations", total)).withColumn("label", pct_label("share"))


def cancellation_flags(orders: DataFrame, reason: str = RESTAURANT_REQUEST) -> DataFrame:
    """Add 0/1 flags: ``is_cancelled`` (not delivered) and ``is_asked_to_cancel``
    (reason equals ``reason`` after cleaning). The two flags are independent."""
    wanted = clean_text(F.lit(reason), keep_dots=True)
    return orders.withColumns(
        {
            "is_cancelled": F.when(~F.col("delivered"), 1).otherwise(0),
            "is_asked_to_cancel": F.when(F.col("cancel_reason") == wanted, 1).otherwise(0),
        }
    )


def restaurant_cancellations(orders: DataFrame, reason: str = RESTAURANT_REQUEST) -> DataFrame:
    """Per restaurant: orders, failures, failures it asked for, and comparison with its country."""
    per = (
        cancellation_flags(orders, reason)
        .groupBy("country", "restaurant_id", "restaurant_name")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("is_cancelled").cast("long").alias("cancelled"),
            F.sum("is_asked_to_cancel").cast("long").alias("asked_to_cancel"),
        )
        .withColumn("share", share("asked_to_cancel", "cancelled"))
    )
    country = per.groupBy("country").agg(F.sum("orders").alias("_country_orders"), F.avg("share").alias("mean_share"))
    return per.join(country, "country").select(
        "country",
        "restaurant_id",
        "restaurant_name",
        "orders",
        "cancelled",
        "asked_to_cancel",
        "share",
        share("orders", "_country_orders").alias("orders_share"),
        "mean_share",
    )


def restaurant_daily_cancellations(orders: DataFrame, reason: str = RESTAURANT_REQUEST) -> DataFrame:
    """Per restaurant and day: orders, failures and requests to fail, as a share of the failures."""
    per = cancellation_flags(orders, reason).groupBy("date", "country", "restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_cancelled").cast("long").alias("failed"),
        F.sum("is_asked_to_cancel").cast("long").alias("asked_to_cancel"),
    )
    return per.withColumn("share", share("asked_to_cancel", "failed"))


def cancellation_hotspots(per_restaurant: DataFrame, min_orders_share: float = 3) -> DataFrame:
    """Restaurants asking to fail orders above their country's mean while taking a notable share."""
    return per_restaurant.where(
        (F.col("share") > F.col("mean_share")) & (F.col("orders_share") > F.lit(float(min_orders_share)))
    )


def cancellation_alerts(daily: DataFrame, n: int = 7, min_orders_share: float = 3) -> DataFrame:
    """Runs of days on which a restaurant asks to fail more of its failed orders than is usual in its country.

    ``daily`` comes from ``restaurant_daily_cancellations``. Each day is judged by the ``n``
    days that end with it, so later orders never move the start of an alert. Restaurants with
    at most ``min_orders_share`` percent of their country's orders raise none.
    """
    daily = daily.where("country != ''")
    first, last = (daily.select(bound("date")).scalar() for bound in (F.min, F.max))
    restaurant = ["country", "restaurant_id"]
    recent = (
        daily.withColumn("day", F.explode(F.sequence("date", F.date_add("date", n - 1))))
        .where(F.col("day").between(F.date_add(first, n - 1), last))
        .groupBy(*restaurant, "day")
        .agg(
            *(F.sum(c).alias(c) for c in ("orders", "failed", "asked_to_cancel")),
            F.sum(F.when(F.col("day") == F.col("date"), F.col("asked_to_cancel")).otherwise(0)).alias("asked_today"),
        )
        .withColumn("share", share("asked_to_cancel", "failed"))
    )
    country = recent.groupBy("country", "day").agg(F.sum("orders").alias("country_orders"), F.avg("share").alias("mean_share"))
    # Equal shares may differ from their mean by a rounding error.
    above = F.col("share") - F.col("mean_share") > 1e-9
    notable = share("orders", "country_orders") > F.lit(float(min_orders_share))
    # Consecutive days keep the same distance to their row number.
    number = F.row_number().over(Window.partitionBy(*restaurant).orderBy("day"))
    return (
        recent.join(country, ["country", "day"])
        .where(above & notable)
        .withColumn("run", F.date_sub("day", number))
        .groupBy(*restaurant, "run")
        .agg(
            F.min("day").alias("alert_from"),
            F.max("day").alias("alert_to"),
            F.max("share").alias("peak_share"),
            # All n days of the first day, then one day at a time.
            (F.min_by(F.col("asked_to_cancel") - F.col("asked_today"), "day") + F.sum("asked_today")).alias("asked_to_cancel"),
        )
        .drop("run")
    )


def scaled_daily_orders(daily_country: DataFrame) -> DataFrame:
    """Daily delivered orders min-max scaled within each country."""
    return minmax_scale(daily_country, ["country"], {"orders": "scaled"}).select("date", "country", "orders", "scaled")
