"""Forecast each zone's daily pickups.

A forecast is the zone's weekday baseline multiplied by a recent citywide trend factor. Both are
shrunk towards a neutral prior, more strongly when they are estimated from fewer trips.
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.times import day_start
from tripflow.functions.trips import pickup_date
from tripflow.operators.zones import distinct_zone_keys
from tripflow.schemas import PICKUP_KEY, PICKUP_TIME
from tripflow.sources.tables import load_tables
from tripflow.sources.workspace import checkpoint

_WEEKDAYS = range(7)
_RECENT_DAYS = 28
# Prior strength: the trip count at which the observed data and the prior have equal weight.
_PRIOR_TRIPS = 300


def daily_pickups(
    trips: DataFrame, zones: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count ``pickups`` per known ``location_id`` and ``pickup_date`` in the inclusive range, omitting zero counts."""
    pickup_time = F.col(PICKUP_TIME)
    return (
        trips.filter(
            (pickup_time >= day_start(start_date))
            & (pickup_time < day_start(end_date + timedelta(days=1)))
        )
        .groupBy(F.col(PICKUP_KEY).alias("location_id"), pickup_date())
        .agg(F.count("*").alias("pickups"))
        .join(distinct_zone_keys(zones, "location_id"), "location_id")
    )


def forecast_pickups(
    history: DataFrame, zones: DataFrame, start_date: date, end_date: date, horizon: int
) -> DataFrame:
    """Return daily ``predicted_pickups`` per zone for the ``horizon`` days after ``end_date``.

    ``history`` is the output of ``daily_pickups`` from ``start_date`` to ``end_date``, and is read twice.
    """
    if horizon < 1 or end_date - start_date < timedelta(days=6):
        raise ValueError(
            "a forecast needs at least a week of history and one day to predict"
        )
    dates = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    weekday_counts = Counter(day.weekday() for day in dates)
    city_shares, trend_factor = _estimate_seasonality_and_trend(history, dates)

    weekday_totals = [
        F.sum(F.when(F.weekday("pickup_date") == day, F.col("pickups")))
        for day in _WEEKDAYS
    ]
    zone_totals = history.groupBy("location_id").agg(
        F.sum("pickups").alias("total"), F.array(*weekday_totals).alias("by_weekday")
    )
    forecast_dates = F.sequence(
        F.lit(end_date + timedelta(days=1)), F.lit(end_date + timedelta(days=horizon))
    )
    grid = distinct_zone_keys(zones, "location_id").withColumn(
        "forecast_date", F.explode(forecast_dates)
    )

    weekday = F.weekday("forecast_date")
    total = F.zeroifnull("total")
    weekday_pickups = F.zeroifnull(F.get("by_weekday", weekday))
    share = (weekday_pickups + F.get(F.lit(city_shares), weekday) * _PRIOR_TRIPS) / (
        total + _PRIOR_TRIPS
    )
    predicted = (
        total
        * share
        / F.get(F.lit([weekday_counts[day] for day in _WEEKDAYS]), weekday)
        * trend_factor
    )
    return grid.join(zone_totals, "location_id", "left").select(
        *grid.columns, predicted.alias("predicted_pickups")
    )


def _estimate_seasonality_and_trend(
    history: DataFrame, dates: list[date]
) -> tuple[list[float], float]:
    """Return each weekday's share of citywide pickups, and the ratio of actual to expected recent pickups."""
    daily_totals = Counter(
        dict(history.groupBy("pickup_date").sum("pickups").collect())
    )
    total = sum(daily_totals.values())
    dates_by_weekday = [
        [day for day in dates if day.weekday() == weekday] for weekday in _WEEKDAYS
    ]
    shares = [
        (sum(daily_totals[day] for day in days) + _PRIOR_TRIPS * len(days) / len(dates))
        / (total + _PRIOR_TRIPS)
        for days in dates_by_weekday
    ]
    recent_dates = dates[-_RECENT_DAYS:]
    expected = sum(
        total * shares[day.weekday()] / len(dates_by_weekday[day.weekday()])
        for day in recent_dates
    )
    return shares, (sum(daily_totals[day] for day in recent_dates) + _PRIOR_TRIPS) / (
        expected + _PRIOR_TRIPS
    )


def backtest_forecast(
    trips: DataFrame, zones: DataFrame, start_date: date, end_date: date, horizon: int
) -> DataFrame:
    """Forecast from the trips between ``start_date`` and ``end_date``, and join the actual pickups for comparison."""
    counts = checkpoint(
        daily_pickups(trips, zones, start_date, end_date + timedelta(days=horizon))
    )
    forecast = forecast_pickups(
        counts.filter(F.col("pickup_date") <= end_date),
        zones,
        start_date,
        end_date,
        horizon,
    )
    actual = counts.filter(F.col("pickup_date") > end_date).withColumnRenamed(
        "pickup_date", "forecast_date"
    )
    return forecast.join(actual, ["location_id", "forecast_date"], "left").select(
        "location_id",
        "forecast_date",
        F.zeroifnull("pickups").alias("actual_pickups"),
        "predicted_pickups",
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 11, 30),
    horizon: int = 14,
) -> DataFrame:
    """Return each zone's predicted and actual daily pickups for the ``horizon`` days after ``end_date``."""
    return backtest_forecast(
        *load_tables(spark, data_dir, "trips", "zones"), start_date, end_date, horizon
    )
