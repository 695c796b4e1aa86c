"""Order forecasts: a pooled linear model per restaurant-day, straight-line
trends per country and weekday, and a quadratic curve per country.

Models are fitted from grouped sums of products. Only the pooled model's sums
for countries and calendar numbers reach the driver, a few rows at any size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import weekday_number
from ledgerloom.sources.store import cut_lineage

HORIZON = 31
CALENDAR = ["day_of_month", "month_number", "weekday"]


def with_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """Add weekday (Monday = 1), day of month and month number."""
    return df.withColumns(
        {
            "weekday": weekday_number(date),
            "day_of_month": F.dayofmonth(date),
            "month_number": F.month(date),
        }
    )


def forecast_grid(daily: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    """Every distinct entity x every day of the horizon after the last date, with calendar fields.

    The future days of each entity are generated on the executors from the
    last date (a scalar subquery), not by a join.
    """
    last = daily.select(F.max("date")).scalar()
    days = F.sequence(F.date_add(last, 1), F.date_add(last, horizon))
    grid = daily.select(*keys).distinct().select(*keys, F.explode(days).alias("date"))
    return with_calendar(grid).select(*keys, "date", "weekday", "day_of_month", "month_number")


def train_test_split(df: DataFrame, keys: list[str], test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_train``: a repeatable split decided by a hash of the row's key and the seed.

    The same row lands on the same side however the data is partitioned or
    ordered; the test fraction approaches ``test_size`` as rows grow.
    """
    u = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.withColumn("is_train", u >= F.lit(float(test_size)))


def _cells() -> Column:
    """A row's features and its label as named numbers; the country is one feature of value 1."""
    country = F.struct(_country_feature().alias("name"), F.lit(1.0).alias("x"))
    numbers = (F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in [*CALENDAR, "orders"])
    return F.array(country, *numbers)


def _country_feature() -> Column:
    return F.concat(F.lit("country:"), F.coalesce("country", F.lit("")))


def _products(rows: DataFrame, over: Column) -> dict[tuple[str, str], float]:
    """Sum of ``x * y / over`` for every two cells of a row, by their names."""
    pairs = rows.select("cells", over.alias("over"), F.inline("cells").alias("a", "x")).select(
        "a", "x", "over", F.inline("cells").alias("b", "y")
    )
    summed = pairs.groupBy("a", "b").agg(F.sum(F.col("x") * F.col("y") / F.col("over")).alias("p"))
    # One row for every two features: countries and three calendar numbers.
    return {(r.a, r.b): r.p for r in summed.collect()}


@dataclass(frozen=True)
class PooledModel:
    """Weights of countries and calendar numbers, and a level for each restaurant and country."""

    weights: dict[str, float]
    restaurants: DataFrame  # known_restaurant, level
    countries: DataFrame  # known_country, country_level


def fit_pooled_model(train: DataFrame) -> PooledModel:
    """Least squares of ``orders`` on indicators for country and restaurant and calendar numbers.

    Restaurants can be very many, so their indicators are not part of the equation that
    is solved. Taking each restaurant's means from the other features and the label
    gives the same weights, from sums by restaurant. Its level then is what the weights leave of its mean
    orders. Features that the restaurants' levels explain in full get weight 0.
    """
    rows = train.select("country", "restaurant_id", _cells().alias("cells"))
    sums = (
        rows.select("restaurant_id", F.inline("cells"))
        .groupBy("restaurant_id", "name")
        .agg(F.sum("x").alias("x"), F.count(F.lit(1)).alias("rows"))
        .groupBy("restaurant_id")
        .agg(F.max("rows").alias("n"), F.collect_list(F.struct("name", "x")).alias("cells"))
    )
    sums = cut_lineage(sums)
    total, between = _products(rows, F.lit(1.0)), _products(sums, F.col("n"))
    weights = dict.fromkeys(CALENDAR, 0.0)
    names = sorted({a for a, _ in total} - {"orders"})
    if names:
        def within(a: str, b: str) -> float:
            return total.get((a, b), 0.0) - between.get((a, b), 0.0)

        scale = np.sqrt([total[a, a] for a in names])
        matrix = np.array([[within(a, b) for b in names] for a in names]) / np.outer(scale, scale)
        answer = np.array([within(a, "orders") for a in names]) / scale
        solved = np.linalg.pinv(matrix, rcond=1e-10, hermitian=True) @ answer / scale
        weights |= dict(zip(names, solved.tolist()))
    left = F.aggregate(
        "cells", F.lit(0.0), lambda sum_, c: sum_ + c["x"] * F.when(c["name"] == "orders", 1.0).otherwise(-_weight(weights, c["name"]))
    )
    levels = sums.select(F.col("restaurant_id").alias("known_restaurant"), (left / F.col("n")).alias("level"))
    met = rows.select("country", "restaurant_id").distinct()
    countries = (
        met.join(levels, F.col("restaurant_id").eqNullSafe(F.col("known_restaurant")))
        .groupBy(F.col("country").alias("known_country"))
        .agg(F.avg("level").alias("country_level"))
    )
    return PooledModel(weights, levels, countries)


def _weight(weights: dict[str, float], name: Column) -> Column:
    known = F.create_map(*(F.lit(x) for item in weights.items() for x in item))
    return F.coalesce(F.try_element_at(known, name), F.lit(0.0))


def score(model: PooledModel, df: DataFrame) -> DataFrame:
    """Add ``predicted`` from the pooled model (not clipped).

    A restaurant without training rows counts as an average one of its country, or of all
    where the country has none either; an unseen country has weight 0.
    """
    level = F.coalesce("level", "country_level", model.restaurants.select(F.avg("level")).scalar())
    predicted = level + _weight(model.weights, _country_feature())
    for c in CALENDAR:
        predicted = predicted + F.col(c) * F.lit(model.weights[c])
    return (
        df.join(model.restaurants, F.col("restaurant_id").eqNullSafe(F.col("known_restaurant")), "left")
        .join(model.countries, F.col("country").eqNullSafe(F.col("known_country")), "left")
        .select(*(df[c] for c in df.columns), predicted.alias("predicted"))
    )


def rmse(scored: DataFrame, actual: str = "orders", predicted: str = "predicted") -> DataFrame:
    """Rows and root mean squared error."""
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col(actual).cast("double") - F.col(predicted), 2))).alias("rmse"),
    )


def restaurant_order_forecast(daily: DataFrame, horizon: int = HORIZON, test_size: float = 0.2, seed: int = 42):
    """Fit the pooled model on the training split and forecast every restaurant ``horizon`` days ahead.

    Returns ``(series, holdout)``: history (``is_forecast`` false,
    ``predicted`` NULL) followed by the forecast grid (``orders`` 0), and the
    hold-out error of the model.
    """
    keys = ["date", "country", "restaurant_id"]
    # The fit, the hold-out score and the grid all read the restaurant-day table.
    split = cut_lineage(train_test_split(with_calendar(daily), keys, test_size, seed))
    model = fit_pooled_model(split.where("is_train"))
    holdout = rmse(score(model, split.where(~F.col("is_train"))))
    grid = score(model, forecast_grid(split, ["country", "restaurant_id"], horizon))
    history = split.select(
        "date", "country", "restaurant_id", "orders", F.lit(None).cast("double").alias("predicted"), F.lit(False).alias("is_forecast")
    )
    future = grid.select(
        "date", "country", "restaurant_id", F.lit(0).cast("bigint").alias("orders"), "predicted", F.lit(True).alias("is_forecast")
    )
    return history.unionByName(future), holdout


def weekday_trend_forecast(daily_country: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """A least-squares line of orders on day offset per country and weekday, over history and the horizon.

    The offset counts days from the earliest date. A group with one row gets
    slope 0 and its orders as intercept.
    """
    first = daily_country.select(F.min("date")).scalar()
    x = F.datediff("date", first).cast("double")
    y = F.col("orders").cast("double")
    hist = daily_country.withColumn("x", x)
    coef = hist.groupBy("country", "weekday").agg(
        F.regr_slope(y, F.col("x")).alias("slope"),
        F.regr_intercept(y, F.col("x")).alias("intercept"),
        F.avg(y).alias("mean"),
    ).select(
        "country",
        "weekday",
        F.coalesce("slope", F.lit(0.0)).alias("slope"),
        F.when(F.col("slope").isNull(), F.col("mean")).otherwise(F.col("intercept")).alias("intercept"),
    )
    future = forecast_grid(daily_country, ["country"], horizon).select(
        "country", "date", "weekday", F.lit(0).cast("bigint").alias("orders"), F.lit(True).alias("is_forecast")
    ).withColumn("x", x)
    rows = hist.select("country", "date", "weekday", "orders", F.lit(False).alias("is_forecast"), "x").unionByName(future)
    return rows.join(coef, ["country", "weekday"], "left").select(
        "country", "date", "weekday", "orders", (F.col("intercept") + F.col("slope") * F.col("x")).alias("predicted"), "is_forecast"
    )


def _det3(a: list[list[Column]]) -> Column:
    return (
        a[0][0] * (a[1][1] * a[2][2] - a[1][2] * a[2][1])
        - a[0][1] * (a[1][0] * a[2][2] - a[1][2] * a[2][0])
        + a[0][2] * (a[1][0] * a[2][1] - a[1][1] * a[2][0])
    )


def quadratic_forecast(daily_country: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """A degree-2 least-squares curve per country on the row position of its daily series.

    Positions 0..n-1 follow the date order; the fit uses centred positions and
    solves the 3x3 normal equations from grouped power sums (degree 1 when
    n = 2, a constant when n = 1). Rows cover positions 0..n-1+horizon;
    future rows have NULL date and orders.
    """
    w = Window.partitionBy("country").orderBy("date")
    hist = daily_country.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    sums = hist.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("position").cast("double")).alias("pm"),
    )
    centred = hist.join(sums, "country").withColumn("t", F.col("position") - F.col("pm")).withColumn(
        "y", F.col("orders").cast("double")
    )
    t, y = F.col("t"), F.col("y")
    m = centred.groupBy("country", "n", "pm").agg(
        F.sum(t * t).alias("s2"),
        F.sum(t * t * t).alias("s3"),
        F.sum(t * t * t * t).alias("s4"),
        F.sum(y).alias("sy"),
        F.sum(t * y).alias("sty"),
        F.sum(t * t * y).alias("st2y"),
    )
    n, s2, s3, s4 = F.col("n").cast("double"), F.col("s2"), F.col("s3"), F.col("s4")
    sy, sty, st2y = F.col("sy"), F.col("sty"), F.col("st2y")
    zero = F.lit(0.0)
    mat = [[n, zero, s2], [zero, s2, s3], [s2, s3, s4]]
    det = _det3(mat)
    a = _det3([[sy, zero, s2], [sty, s2, s3], [st2y, s3, s4]]) / det
    b = _det3([[n, sy, s2], [zero, sty, s3], [s2, st2y, s4]]) / det
    c = _det3([[n, zero, sy], [zero, s2, sty], [s2, s3, st2y]]) / det
    coef = m.select(
        "country",
        "n",
        "pm",
        F.when(F.col("n") >= 3, a).when(F.col("n") == 2, sy / n).otherwise(sy).alias("a"),
        F.when(F.col("n") >= 3, b).when(F.col("n") == 2, F.try_divide(sty, s2)).otherwise(zero).alias("b"),
        F.when(F.col("n") >= 3, c).otherwise(zero).alias("c"),
    )
    future = coef.select(
        "country", F.explode(F.sequence(F.col("n").cast("int"), (F.col("n") + horizon - 1).cast("int"))).alias("position")
    ).select(
        "country", "position", F.lit(None).cast("date").alias("date"), F.lit(None).cast("bigint").alias("orders")
    )
    rows = hist.select("country", "position", "date", "orders").unionByName(future)
    tt = F.col("position") - F.col("pm")
    return rows.join(coef, "country").select(
        "country",
        "position",
        "date",
        "orders",
        (F.col("a") + F.col("b") * tt + F.col("c") * tt * tt).alias("predicted"),
        (F.col("position") >= F.col("n")).alias("is_forecast"),
    )


def forecast_band(daily_country: DataFrame, quadratic: DataFrame) -> DataFrame:
    """Quadratic forecast plus and minus the sample deviation of each country's observed orders."""
    sd = daily_country.groupBy("country").agg(F.coalesce(F.stddev_samp(F.col("orders").cast("double")), F.lit(0.0)).alias("sd"))
    return quadratic.join(sd, "country", "left").select(
        "country",
        "position",
        "predicted",
        (F.col("predicted") - F.col("sd")).alias("lower"),
        (F.col("predicted") + F.col("sd")).alias("upper"),
        "is_forecast",
    )


def forecast_totals(band: DataFrame) -> DataFrame:
    """Horizon totals of the prediction and its band per country."""
    return band.where("is_forecast").groupBy("country").agg(
        F.sum("predicted").alias("predicted"), F.sum("lower").alias("lower"), F.sum("upper").alias("upper")
    )


def append_trend_forecast(daily_country: DataFrame, trend: DataFrame) -> DataFrame:
    """History of daily country orders followed by the future rows of the weekday trend."""
    history = daily_country.select(
        "country", "date", F.col("orders").alias("actual"), F.lit(0.0).alias("predicted"), F.lit(False).alias("is_forecast")
    )
    future = trend.where("is_forecast").select(
        "country", "date", F.lit(0).cast("bigint").alias("actual"), "predicted", F.lit(True).alias("is_forecast")
    )
    return history.unionByName(future)


def monthly_outlook(series: DataFrame) -> DataFrame:
    """Orders per month and country: actual orders for history, predictions for the future."""
    measure = F.when(F.col("is_forecast"), F.col("predicted")).otherwise(F.col("orders").cast("double"))
    return series.groupBy(F.trunc("date", "month").alias("month"), "country").agg(
        F.sum(measure).alias("orders"), F.bool_or("is_forecast").alias("is_forecast")
    )


def daily_actual_vs_forecast(series: DataFrame) -> DataFrame:
    """Daily actual and predicted orders per country, side by side."""
    return series.groupBy("date", "country").agg(
        F.sum("orders").alias("actual"), F.sum("predicted").alias("predicted")
    )
