"""Longest metered trips per vendor and day."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.common import is_positive, all_not_null
from tripflow.functions.trips import pickup_date, pickup_time, vendor_id
from tripflow.operators.ranking import top_per_group_with_ties
from tripflow.schemas import PICKUP_TIME
from tripflow.sources.tables import load_table


def longest_per_day(trips: DataFrame, k: int = 3) -> DataFrame:
    """Return trips ranked in the top ``k`` by metered distance per vendor and date. Ties share a rank."""
    metered_trips = trips.filter(
        all_not_null(PICKUP_TIME) & is_positive("trip_distance")
    ).select(vendor_id(), pickup_date(), pickup_time(), "trip_distance", "total_amount")
    longest_trips = top_per_group_with_ties(
        metered_trips, ["pickup_date", "vendor_id"], "trip_distance", k
    )
    return longest_trips.select(
        "vendor_id",
        "pickup_date",
        "place",
        "pickup_time",
        "trip_distance",
        "total_amount",
    )


def daily_longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's three longest metered trips per day, including ties."""
    return longest_per_day(load_table(spark, data_dir, "trips"))
