"""Travel times per route and speed by hour of the week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.common import all_not_null, strictly_between
from tripflow.functions.geo import KM_PER_MILE
from tripflow.functions.times import duration_seconds
from tripflow.functions.trips import (
    MAX_TRIP_MINUTES,
    has_metered_distance,
    pickup_hour,
    route_keys,
    total_trips,
    trip_km,
    trip_minutes,
    has_valid_endpoints,
    within_bounds,
)
from tripflow.operators.columns import compute_once
from tripflow.operators.quantiles import percentiles
from tripflow.schemas import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEYS
from tripflow.sources.tables import load_table


def with_plausible_duration(trips: DataFrame) -> DataFrame:
    """Add a ``seconds`` column and keep trips with a positive duration below ``MAX_TRIP_MINUTES``.

    Longer durations suggest a clock error.
    """
    with_duration = compute_once(
        trips, seconds=duration_seconds(PICKUP_TIME, DROPOFF_TIME)
    )
    return with_duration.filter(strictly_between("seconds", 0, MAX_TRIP_MINUTES * 60))


def travel_time_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile travel time, in minutes, per directed pair of zone IDs."""
    valid_trips = with_plausible_duration(trips.filter(all_not_null(*ROUTE_KEYS)))
    return percentiles(
        valid_trips, ROUTE_KEYS, "seconds", {"median": 0.5, "p90": 0.9}
    ).select(
        *route_keys(),
        F.col("row_count").alias("total_trips"),
        (F.col("median") / 60).alias("median_min"),
        (F.col("p90") / 60).alias("p90_min"),
    )


def speed_by_hour_of_week(trips_gps: DataFrame) -> DataFrame:
    """Compute straight-line speed in km/h and detour ratio per weekday (Monday is 1) and hour.

    The detour ratio is metered distance divided by straight-line distance. Both metrics are ratios
    of sums over valid trips, so very short trips do not dominate them.
    """
    metered_trips = trips_gps.filter(has_valid_endpoints() & has_metered_distance())
    valid_trips = compute_once(
        metered_trips, distance_km=trip_km(), duration_min=trip_minutes()
    ).filter(within_bounds())
    return valid_trips.groupBy(
        (F.weekday(PICKUP_TIME) + 1).alias("day_of_week"), pickup_hour()
    ).agg(
        total_trips(),
        (F.sum("distance_km") * 60 / F.sum("duration_min")).alias("speed_kmh"),
        (F.sum("trip_distance") * KM_PER_MILE / F.sum("distance_km")).alias(
            "detour_ratio"
        ),
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and 90th percentile travel time for each zone-to-zone route."""
    return travel_time_percentiles(load_table(spark, data_dir, "trips"))


def speed_and_detour_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return congestion metrics per weekday and hour: straight-line speed and detour ratio."""
    return speed_by_hour_of_week(load_table(spark, data_dir, "trips_gps"))
