"""Column expressions on the trip tables, shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.codes import CARD_PAYMENT, PLACEHOLDER_BOROUGHS
from tripflow.functions.common import (
    ColumnOrName,
    as_column,
    all_not_null,
    strictly_between,
)
from tripflow.functions.geo import haversine_km, in_range, is_valid_position
from tripflow.functions.money import sum_money
from tripflow.functions.times import calendar_date, duration_min
from tripflow.schemas import (
    DROPOFF_POINT,
    DROPOFF_TIME,
    COORDINATE_COLUMNS,
    PICKUP_POINT,
    PICKUP_TIME,
    ROUTE_KEYS,
)

# Plausibility thresholds for city trips; outliers indicate a GPS or clock error.
MAX_TRIP_KM = 50
MIN_LONG_TRIP_MINUTES = 10
MAX_TRIP_MINUTES = 1000
MAX_KM_PER_MINUTE = 120
MAX_METERED_MILES = 100

# Inclusive range of trip durations used for model training.
MODEL_DURATION_RANGE_MINUTES = (1, 180)


def vendor_id() -> Column:
    """Return the ``vendor_id`` report column."""
    return F.col("vendorid").alias("vendor_id")


def pickup_time() -> Column:
    """Return the ``pickup_time`` report column."""
    return F.col(PICKUP_TIME).alias("pickup_time")


def pickup_date() -> Column:
    """Return the ``pickup_date`` report column."""
    return calendar_date(PICKUP_TIME).alias("pickup_date")


def pickup_hour() -> Column:
    """Return the pickup hour as the ``hour_of_day`` report column."""
    return F.hour(PICKUP_TIME).alias("hour_of_day")


def route_keys() -> tuple[Column, Column]:
    """Return the ``pickup_location_id`` and ``dropoff_location_id`` report columns."""
    pickup_key, dropoff_key = ROUTE_KEYS
    return F.col(pickup_key).alias("pickup_location_id"), F.col(dropoff_key).alias(
        "dropoff_location_id"
    )


def trip_km() -> Column:
    """Return the great-circle distance from pickup to dropoff in km."""
    return haversine_km(*COORDINATE_COLUMNS)


def trip_minutes() -> Column:
    """Return the signed wall-clock minutes from pickup to dropoff."""
    return duration_min(PICKUP_TIME, DROPOFF_TIME)


def speed(km: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Return the speed in km per minute, or null if the duration is not positive."""
    duration = as_column(minutes)
    return F.when(duration > 0, F.try_divide(km, duration))


def coordinates_in_range() -> Column:
    """Return true if all four coordinates are within valid longitude and latitude ranges."""
    return in_range(*PICKUP_POINT) & in_range(*DROPOFF_POINT)


def has_valid_endpoints() -> Column:
    """Return true if the pickup and dropoff coordinates are all nonzero and in range."""
    return is_valid_position(*PICKUP_POINT) & is_valid_position(*DROPOFF_POINT)


def within_bounds(
    max_km: float = MAX_TRIP_KM, max_minutes: float = MAX_TRIP_MINUTES
) -> Column:
    """Return true if the ``distance_km`` and ``duration_min`` columns are positive and below their limits."""
    return strictly_between("distance_km", 0, max_km) & strictly_between(
        "duration_min", 0, max_minutes
    )


def has_metered_distance() -> Column:
    """Return true if the metered distance is positive and at most ``MAX_METERED_MILES``."""
    return (F.col("trip_distance") > 0) & (F.col("trip_distance") <= MAX_METERED_MILES)


def is_known_borough(borough: ColumnOrName) -> Column:
    """Return false for a placeholder borough and null for a null one, so a filter drops both."""
    return ~as_column(borough).isin(*PLACEHOLDER_BOROUGHS)


def has_recorded_tip() -> Column:
    """Return true for a card payment with a positive fare, a non-negative tip and a pickup time.

    Only these trips have a reliable tip amount, including a tip of zero.
    """
    has_valid_amounts = (F.col("fare_amount") > 0) & (F.col("tip_amount") >= 0)
    return (
        (F.col("payment_type") == CARD_PAYMENT)
        & has_valid_amounts
        & all_not_null(PICKUP_TIME)
    )


def total_trips() -> Column:
    """Count rows as ``total_trips``."""
    return F.count("*").alias("total_trips")


def total_revenue() -> Column:
    """Return the exact sum of ``total_amount`` as ``total_revenue``, or null if there are no non-null amounts."""
    return sum_money("total_amount").alias("total_revenue")


def mean_pickup_point() -> tuple[Column, Column]:
    """Average the pickup coordinates as ``avg_longitude`` and ``avg_latitude``."""
    longitude, latitude = PICKUP_POINT
    return F.avg(longitude).alias("avg_longitude"), F.avg(latitude).alias(
        "avg_latitude"
    )


def sum_aggregates(*column_names: str) -> list[Column]:
    """Return sums that roll up partial aggregates, preserving their column names."""
    return [F.sum(name).alias(name) for name in column_names]
