"""Hourly and daily demand per zone and borough."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.common import all_not_null
from tripflow.functions.times import is_night
from tripflow.functions.trips import (
    is_known_borough,
    pickup_date,
    sum_aggregates,
    total_trips,
)
from tripflow.operators.zones import attach_zone, distinct_zone_keys
from tripflow.schemas import DROPOFF_KEY, DROPOFF_TIME, PICKUP_KEY, PICKUP_TIME
from tripflow.sources.tables import load_tables


def net_flow_by_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and net inflow for every zone and hour of day, including those without trips.

    A trip's pickup and dropoff are counted independently, each at its own zone and time.
    """
    join_keys = ["location_id", "hour_of_day"]

    def count_by_zone_hour(key: str, time_col: str, output_col: str) -> DataFrame:
        grouped = trips.groupBy(
            F.col(key).alias("location_id"), F.hour(time_col).alias("hour_of_day")
        )
        return grouped.agg(F.count("*").alias(output_col))

    return (
        distinct_zone_keys(zones, "location_id")
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(count_by_zone_hour(PICKUP_KEY, PICKUP_TIME, "pickups"), join_keys, "left")
        .join(
            count_by_zone_hour(DROPOFF_KEY, DROPOFF_TIME, "dropoffs"), join_keys, "left"
        )
        .fillna(0, ["pickups", "dropoffs"])
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
    )


def night_shares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's share of night pickups and its ratio to the borough's share, for known boroughs."""
    by_zone = (
        trips.filter(all_not_null(PICKUP_TIME))
        .groupBy(PICKUP_KEY)
        .agg(total_trips(), F.count_if(is_night(PICKUP_TIME)).alias("night_trips"))
    )
    borough_window = Window.partitionBy("pickup_borough")
    zone_share = F.col("night_trips") / F.col("total_trips")
    borough_share = F.sum("night_trips").over(borough_window) / F.sum(
        "total_trips"
    ).over(borough_window)
    return (
        attach_zone(by_zone, zones)
        .filter(is_known_borough("pickup_borough"))
        .select(
            F.col(PICKUP_KEY).alias("location_id"),
            F.col("pickup_borough").alias("borough"),
            "total_trips",
            "night_trips",
            zone_share.alias("night_share"),
            F.try_divide(zone_share, borough_share).alias("night_index"),
        )
    )


def daily_trend(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per known borough and date, with a rolling seven-day total and the week-over-week change.

    Windows use calendar days: a day without trips counts as 0, but has no output row.
    """
    by_zone = (
        trips.filter(all_not_null(PICKUP_TIME))
        .groupBy(PICKUP_KEY, pickup_date())
        .agg(total_trips())
    )
    daily = (
        attach_zone(by_zone, zones)
        .filter(is_known_borough("pickup_borough"))
        .groupBy(F.col("pickup_borough").alias("borough"), "pickup_date")
        .agg(*sum_aggregates("total_trips"))
    )
    borough_window = Window.partitionBy("borough").orderBy("day")
    trips_week_ago = F.zeroifnull(
        F.sum("total_trips").over(borough_window.rangeBetween(-7, -7))
    )
    return daily.withColumn("day", F.unix_date("pickup_date")).select(
        *daily.columns,
        F.sum("total_trips").over(borough_window.rangeBetween(-6, 0)).alias("trips_7d"),
        (F.col("total_trips") - trips_week_ago).alias("week_change"),
    )


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the net inflow of cabs (dropoffs minus pickups) per zone and hour of day."""
    return net_flow_by_hour(*load_tables(spark, data_dir, "trips", "zones"))


def zone_night_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's share of night pickups relative to its borough's."""
    return night_shares(*load_tables(spark, data_dir, "trips", "zones"))


def daily_borough_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily pickups per borough, with a rolling seven-day total and the week-over-week change."""
    return daily_trend(*load_tables(spark, data_dir, "trips", "zones"))
