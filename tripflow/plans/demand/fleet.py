"""Fleet sizing metrics: concurrent trips, wait times between trips, and shareable rides."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.common import all_not_null
from tripflow.functions.times import seconds_interval
from tripflow.functions.trips import MAX_TRIP_MINUTES, pickup_date, has_valid_endpoints
from tripflow.operators.proximity import RIDE_COLUMNS, Reach, find_unmatched_rides
from tripflow.operators.timeline import daily_peak_overlap, asof_join_next_event
from tripflow.schemas import DROPOFF_KEY, DROPOFF_TIME, PICKUP_KEY, PICKUP_TIME
from tripflow.sources.tables import load_table
from tripflow.sources.workspace import stage


def daily_peaks(trips: DataFrame, max_minutes: int = MAX_TRIP_MINUTES) -> DataFrame:
    """Return the peak number of concurrent trips per date and the earliest time it is reached.

    Trips of ``max_minutes`` or more are excluded as clock errors. Trips that began the previous day
    are included. A trip that ends exactly when another starts does not overlap it.
    """
    valid_trips = trips.filter(
        F.col(DROPOFF_TIME) < F.col(PICKUP_TIME) + seconds_interval(max_minutes * 60)
    )
    peaks = daily_peak_overlap(valid_trips, PICKUP_TIME, DROPOFF_TIME)
    return peaks.withColumnsRenamed(
        {"date": "service_date", "peak": "peak_trips", "time": "peak_time"}
    )


def waits_after_dropoff(trips: DataFrame, max_wait_minutes: int = 60) -> DataFrame:
    """Per zone key, count dropoffs and those followed by a pickup within ``max_wait_minutes``, with their mean wait.

    One pickup may match many dropoffs, so this is the wait of a cab that is first in line.
    """

    def build_endpoint(key: str, time_col: str, is_event: bool) -> Column:
        return F.struct(
            F.col(key).alias("location_id"),
            F.col(time_col).alias("time"),
            F.lit(is_event).alias("is_event"),
        )

    endpoints = F.array(
        build_endpoint(DROPOFF_KEY, DROPOFF_TIME, False),
        build_endpoint(PICKUP_KEY, PICKUP_TIME, True),
    )
    timeline = trips.select(F.inline(endpoints)).filter(
        all_not_null("location_id", "time")
    )
    within_max_wait = F.col("next_time") <= F.col("time") + seconds_interval(
        max_wait_minutes * 60
    )
    # Casting an interval truncates it to whole seconds, so scale it first to preserve microseconds.
    wait_minutes = ((F.col("next_time") - F.col("time")) * 1_000_000).cast(
        "long"
    ) / 60e6
    waits = asof_join_next_event(timeline, "location_id").withColumn(
        "wait", F.when(within_max_wait, wait_minutes)
    )
    served_count = F.sum(F.when(all_not_null("wait"), F.col("arrivals")).otherwise(0))
    return waits.groupBy("location_id").agg(
        F.sum("arrivals").alias("dropoffs"),
        served_count.alias("served_dropoffs"),
        F.try_divide(F.sum(F.col("wait") * F.col("arrivals")), served_count).alias(
            "avg_wait_min"
        ),
    )


def count_shareable(trips_gps: DataFrame, reach: Reach = Reach()) -> DataFrame:
    """Per date, count the distinct rides with valid endpoints, and those with another ride within reach."""
    rides = stage(
        trips_gps.filter(all_not_null(PICKUP_TIME) & has_valid_endpoints())
        .select(*RIDE_COLUMNS)
        .distinct(),
        "rides",
    )
    unmatched = find_unmatched_rides(rides, reach).withColumn("lone", F.lit(True))
    total_count = F.count_if(F.isnull("lone"))
    unmatched_count = F.count("lone")
    by_date = rides.unionByName(unmatched, allowMissingColumns=True).groupBy(
        pickup_date()
    )
    return by_date.agg(
        total_count.alias("rides"),
        (total_count - unmatched_count).alias("shareable_rides"),
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's peak number of concurrent trips and when it occurs."""
    return daily_peaks(load_table(spark, data_dir, "trips"))


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean wait between a dropoff and the next pickup in each zone."""
    return waits_after_dropoff(load_table(spark, data_dir, "trips"))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides per day with another ride within 5 minutes, 200 m at pickup and 500 m at dropoff."""
    return count_shareable(load_table(spark, data_dir, "trips_gps"))
