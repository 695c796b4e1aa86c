"""How well the order forecasts do on days that were held back, and how often restaurants sell at all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import weekday_number
from ledgerloom.plans.forecasting import (
    HORIZON,
    fit_pooled_model,
    forecast_grid,
    quadratic_forecast,
    score,
    weekday_trend_forecast,
    with_calendar,
)
from ledgerloom.sources.store import cut_lineage

RESTAURANT = ["country", "restaurant_id"]


def restaurant_availability(daily: DataFrame) -> DataFrame:
    """Share of days with orders per restaurant, from its first such day to the last day of ``daily``.

    ``daily`` has one row per restaurant and day with orders. Returns ``open_country,
    open_restaurant, availability``.
    """
    last = daily.select(F.max("date")).scalar()
    return daily.groupBy(F.col("country").alias("open_country"), F.col("restaurant_id").alias("open_restaurant")).agg(
        (F.count_distinct("date") / (F.datediff(last, F.min("date")) + 1)).alias("availability")
    )


def with_availability(df: DataFrame, availability: DataFrame) -> DataFrame:
    """Add the ``availability`` of each row's restaurant."""
    same = F.col("country").eqNullSafe(F.col("open_country")) & F.col("restaurant_id").eqNullSafe(F.col("open_restaurant"))
    return df.join(availability, same).drop("open_country", "open_restaurant")


def restaurant_expected_orders(series: DataFrame) -> DataFrame:
    """Forecast rows of ``restaurant_order_forecast`` with the orders to expect once idle days count.

    The pooled model learns from days with orders only, so it predicts the orders of a day on
    which the restaurant sells; ``expected_orders`` is that times the chance of such a day.
    """
    future = with_availability(series.where("is_forecast"), restaurant_availability(series.where("NOT is_forecast")))
    return future.select(
        *RESTAURANT, "date", "predicted", "availability", (F.col("predicted") * F.col("availability")).alias("expected_orders")
    )


def _countries(restaurants: DataFrame) -> DataFrame:
    daily = restaurants.groupBy("date", "country").agg(F.sum("orders").alias("orders"))
    return daily.withColumn("weekday", weekday_number("date"))


def held_back_predictions(restaurants: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``country, date, method, predicted, orders`` for the last ``horizon`` days, from models of the days before.

    ``restaurants`` has the orders per restaurant and day. Days that a method can't predict,
    for lack of earlier rows of their country or weekday, are left out.
    """
    restaurants = cut_lineage(restaurants)
    cutoff = F.date_sub(restaurants.select(F.max("date")).scalar(), horizon)
    known = restaurants.where(F.col("date") <= cutoff)
    countries = _countries(restaurants)
    later = countries.where(F.col("date") > cutoff)
    # The models continue from the last known day, which can lie before the cutoff.
    ahead = known.agg(F.datediff(restaurants.select(F.max("date")).scalar(), F.max("date"))).first()[0]
    if ahead is None:
        return later.where("false").select("country", "date", F.lit("").alias("method"), F.lit(0.0).alias("predicted"), "orders")

    trend = weekday_trend_forecast(_countries(known), ahead).where("is_forecast")
    place = (F.row_number().over(Window.partitionBy("country").orderBy("date")) - 1).cast("int")
    positions = countries.withColumn("position", place).where(F.col("date") > cutoff)
    curve = quadratic_forecast(_countries(known), horizon).where("is_forecast").select("country", "position", "predicted")
    grid = forecast_grid(known, RESTAURANT, ahead)
    pooled = with_availability(score(fit_pooled_model(with_calendar(known)), grid), restaurant_availability(known))
    pooled = pooled.groupBy("country", "date").agg(
        F.sum("predicted").alias("pooled"), F.sum(F.col("predicted") * F.col("availability")).alias("pooled_available")
    )
    found = [
        trend.select("country", "date", F.lit("weekday_trend").alias("method"), "predicted"),
        positions.join(curve, ["country", "position"]).select("country", "date", F.lit("quadratic").alias("method"), "predicted"),
        pooled.unpivot(["country", "date"], ["pooled", "pooled_available"], "method", "predicted"),
    ]
    predicted = reduce(DataFrame.unionByName, found).where("predicted IS NOT NULL")
    return predicted.join(later.select("country", "date", "orders"), ["country", "date"])


def forecast_backtest(restaurants: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Days compared, root mean squared error and mean error of each forecast method per country."""
    off = F.col("predicted") - F.col("orders")
    return held_back_predictions(restaurants, horizon).groupBy("country", "method").agg(
        F.count(F.lit(1)).alias("days"),
        F.round(F.sqrt(F.avg(off * off)), 6).alias("rmse"),
        F.round(F.avg(off), 6).alias("bias"),
    )
