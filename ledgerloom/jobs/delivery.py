"""Jobs over the food-delivery order log, including the order forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import backtest
from ledgerloom.plans import delivery as plan
from ledgerloom.plans import forecasting as fc
from ledgerloom.sources import Store, TableSet


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.prepare_deliveries(TableSet(spark, data_dir).deliveries)


def delivery_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the order log and store it; rows with an unreadable order time go to a quarantine."""
    store = Store(spark, data_dir)
    raw = TableSet(spark, data_dir).deliveries
    store.write(plan.unreadable_orders(raw), "deliveries_quarantine")
    return store.write(plan.prepare_deliveries(raw).select(*plan.PREPARED_COLUMNS), "deliveries_prepared")


def daily_restaurant_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per restaurant and day."""
    return plan.daily_restaurant_orders(_orders(spark, data_dir))


def daily_country_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per country and day."""
    return plan.daily_country_orders(_orders(spark, data_dir))


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per day over all countries."""
    return plan.daily_orders(_orders(spark, data_dir))


def orders_by_country_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivered orders, one column per country."""
    return plan.orders_by_country_pivot(_orders(spark, data_dir))


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median daily delivered orders per weekday and country."""
    return plan.weekday_seasonality(plan.daily_country_orders(_orders(spark, data_dir)))


def cancel_reason_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undelivered orders per country and reason with shares."""
    return plan.cancel_reason_shares(_orders(spark, data_dir))


def restaurant_cancellations(spark: SparkSession, data_dir: str, reason: str = plan.RESTAURANT_REQUEST) -> DataFrame:
    """Per-restaurant failures and the failures it asked for."""
    return plan.restaurant_cancellations(_orders(spark, data_dir), reason)


def restaurant_daily_cancellations(spark: SparkSession, data_dir: str, reason: str = plan.RESTAURANT_REQUEST) -> DataFrame:
    """Failed orders per restaurant and day, the input of cancellation alerts."""
    return plan.restaurant_daily_cancellations(_orders(spark, data_dir), reason)


def cancellation_hotspots(
    spark: SparkSession, data_dir: str, reason: str = plan.RESTAURANT_REQUEST, min_orders_share: float = 3
) -> DataFrame:
    """Restaurants failing orders on request above their country's mean."""
    return plan.cancellation_hotspots(plan.restaurant_cancellations(_orders(spark, data_dir), reason), min_orders_share)


def cancellation_alerts(
    spark: SparkSession, data_dir: str, n: int = 7, min_orders_share: float = 3, reason: str = plan.RESTAURANT_REQUEST
) -> DataFrame:
    """When restaurants began to fail unusually many orders on their own request, and for how long."""
    return plan.cancellation_alerts(restaurant_daily_cancellations(spark, data_dir, reason), n, min_orders_share)


def scaled_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily country orders scaled within each country."""
    return plan.scaled_daily_orders(plan.daily_country_orders(_orders(spark, data_dir)))


def _daily_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.daily_restaurant_orders(_orders(spark, data_dir))


def _daily_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.daily_country_orders(_orders(spark, data_dir))


def forecast_grid(spark: SparkSession, data_dir: str, horizon: int = fc.HORIZON) -> DataFrame:
    """Every restaurant with delivered orders x each day of the horizon."""
    return fc.forecast_grid(_daily_restaurants(spark, data_dir), ["country", "restaurant_id"], horizon)


def train_test_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable 80/20 split of the restaurant-day table."""
    daily = _daily_restaurants(spark, data_dir)
    return fc.train_test_split(daily, ["date", "country", "restaurant_id"], test_size, seed)


def _pooled(spark: SparkSession, data_dir: str):
    return fc.restaurant_order_forecast(_daily_restaurants(spark, data_dir))


def restaurant_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled restaurant-day model: writes the hold-out error and history plus a 31-day forecast."""
    store = Store(spark, data_dir)
    series, holdout = _pooled(spark, data_dir)
    store.write(holdout, "restaurant_forecast_rmse")
    return store.write(series, "restaurant_order_forecast")


def restaurant_expected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled forecast of every restaurant, times the share of days on which it has orders; writes the table."""
    series = restaurant_order_forecast(spark, data_dir)
    return Store(spark, data_dir).write(backtest.restaurant_expected_orders(series), "restaurant_expected_orders")


def forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = fc.HORIZON) -> DataFrame:
    """Error of every forecast method on the last known days, when fitted on the days before."""
    return backtest.forecast_backtest(_daily_restaurants(spark, data_dir), horizon)


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the pooled restaurant-day model."""
    return _pooled(spark, data_dir)[1]


def monthly_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders per country: actual history, then the pooled forecast."""
    return fc.monthly_outlook(_pooled(spark, data_dir)[0])


def daily_actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily actual and predicted orders per country."""
    return fc.daily_actual_vs_forecast(_pooled(spark, data_dir)[0])


def weekday_trend_forecast(spark: SparkSession, data_dir: str, horizon: int = fc.HORIZON) -> DataFrame:
    """Straight-line trend per country and weekday, extended over the horizon."""
    return fc.weekday_trend_forecast(_daily_countries(spark, data_dir), horizon)


def append_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily country orders followed by the weekday-trend forecast."""
    daily = _daily_countries(spark, data_dir)
    return fc.append_trend_forecast(daily, fc.weekday_trend_forecast(daily))


def quadratic_forecast(spark: SparkSession, data_dir: str, horizon: int = fc.HORIZON) -> DataFrame:
    """Quadratic curve per country on row position, extended over the horizon."""
    return fc.quadratic_forecast(_daily_countries(spark, data_dir), horizon)


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadratic forecast with a band of one observed standard deviation."""
    daily = _daily_countries(spark, data_dir)
    return fc.forecast_band(daily, fc.quadratic_forecast(daily))


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon totals of the quadratic forecast and its band."""
    daily = _daily_countries(spark, data_dir)
    return fc.forecast_totals(fc.forecast_band(daily, fc.quadratic_forecast(daily)))
