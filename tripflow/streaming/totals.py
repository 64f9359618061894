"""Streaming aggregations over trips. State is one row per group, regardless of trip volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.common import all_not_null
from tripflow.functions.geo import is_valid_position
from tripflow.functions.money import sum_money
from tripflow.functions.times import is_night
from tripflow.functions.trips import (
    mean_pickup_point,
    total_revenue,
    total_trips,
    vendor_id,
    within_bounds,
)
from tripflow.operators.zones import attach_zone
from tripflow.plans.reports.longest_trips import measure_trips, pick_longest
from tripflow.schemas import (
    PICKUP_KEY,
    PICKUP_POINT,
    PICKUP_TIME,
    TRIPS_SCHEMA,
    TRIPS_GPS_SCHEMA,
)
from tripflow.sources.tables import read_zones, table_path
from tripflow.sources.versioned import VersionedTable
from tripflow.sources.workspace import create_scratch_folder
from tripflow.streaming.feeds import (
    start_upsert_query,
    start_overwrite_query,
    read_parquet_stream,
)


def borough_revenue_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the output table of ``start_borough_revenue``."""
    schema = """borough string, vendor_id long, total_trips long, night_trips long,
        fare decimal(22,2), tips decimal(22,2), total_revenue decimal(22,2)"""
    return VersionedTable(spark, output_dir, schema)


def start_borough_revenue(
    trips: DataFrame, zones: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain trip counts, night trip counts and revenue per pickup borough and vendor."""
    agg_df = (
        attach_zone(trips, zones)
        .groupBy(F.col("pickup_borough").alias("borough"), vendor_id())
        .agg(
            total_trips(),
            F.count_if(is_night(PICKUP_TIME)).alias("night_trips"),
            sum_money("fare_amount").alias("fare"),
            sum_money("tip_amount").alias("tips"),
            total_revenue(),
        )
    )
    return start_overwrite_query(
        agg_df, borough_revenue_table(trips.sparkSession, output_dir), output_dir, every
    )


def longest_trip_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the output table of ``start_longest_trip``."""
    schema = "vendor_id long, distance_km double, duration_min double, pickup_time timestamp_ntz"
    return VersionedTable(spark, output_dir, schema)


def start_longest_trip(
    trips_gps: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Track each vendor's longest plausible trip. The result does not depend on arrival order."""
    longest_trips = pick_longest(
        measure_trips(trips_gps).filter(within_bounds()), with_pickup_time=True
    )
    return start_overwrite_query(
        longest_trips,
        longest_trip_table(trips_gps.sparkSession, output_dir),
        output_dir,
        every,
    )


def hourly_demand_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the output table of ``start_zone_hourly_demand``."""
    schema = "location_id long, hour_start timestamp_ntz, pickups long, total_revenue decimal(22,2)"
    return VersionedTable(spark, output_dir, schema, by_month="hour_start")


def start_zone_hourly_demand(
    trips: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain pickup counts and revenue per zone in hourly tumbling windows. Late trips update their window."""
    agg_df = (
        trips.filter(all_not_null(PICKUP_TIME, PICKUP_KEY))
        .withColumn("hour_start", F.window(PICKUP_TIME, "1 hour")["start"])
        .groupBy(F.col(PICKUP_KEY).alias("location_id"), "hour_start")
        .agg(F.count("*").alias("pickups"), total_revenue())
    )
    table = hourly_demand_table(trips.sparkSession, output_dir)
    return start_upsert_query(
        agg_df, table, ["location_id", "hour_start"], output_dir, every
    )


def sliding_centroid_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the output table of ``start_sliding_centroid``."""
    schema = "window_start timestamp_ntz, pickups long, avg_longitude double, avg_latitude double"
    return VersionedTable(spark, output_dir, schema, by_month="window_start")


def start_sliding_centroid(
    trips_gps: DataFrame,
    output_dir: str,
    every: str | None = None,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> StreamingQuery:
    """Maintain the count and centroid of valid pickup points per sliding window."""
    agg_df = (
        trips_gps.filter(is_valid_position(*PICKUP_POINT))
        .withColumn(
            "window_start",
            F.window(PICKUP_TIME, window_duration, slide_duration)["start"],
        )
        .groupBy("window_start")
        .agg(F.count("*").alias("pickups"), *mean_pickup_point())
    )
    table = sliding_centroid_table(trips_gps.sparkSession, output_dir)
    return start_upsert_query(agg_df, table, ["window_start"], output_dir, every)


def run_stream_borough_revenue(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Stream Parquet trips from a directory and maintain totals per pickup borough and vendor."""
    trips = read_parquet_stream(spark, trips_path, TRIPS_SCHEMA)
    start_borough_revenue(
        trips, read_zones(spark, zones_path), output_dir, every
    ).awaitTermination()
    return borough_revenue_table(spark, output_dir).read()


def run_stream_longest_trip(
    spark: SparkSession, trips_gps_path: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Stream Parquet GPS trips from a directory and track each vendor's longest plausible trip."""
    start_longest_trip(
        read_parquet_stream(spark, trips_gps_path, TRIPS_GPS_SCHEMA), output_dir, every
    ).awaitTermination()
    return longest_trip_table(spark, output_dir).read()


def run_stream_zone_hourly_demand(
    spark: SparkSession, trips_path: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Stream Parquet trips from a directory and maintain hourly pickup counts and revenue per zone."""
    start_zone_hourly_demand(
        read_parquet_stream(spark, trips_path, TRIPS_SCHEMA), output_dir, every
    ).awaitTermination()
    return hourly_demand_table(spark, output_dir).read()


def run_stream_sliding_centroid(
    spark: SparkSession, trips_gps_path: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Stream Parquet GPS trips from a directory and maintain the pickup centroid per one-hour sliding window."""
    start_sliding_centroid(
        read_parquet_stream(spark, trips_gps_path, TRIPS_GPS_SCHEMA), output_dir, every
    ).awaitTermination()
    return sliding_centroid_table(spark, output_dir).read()


def stream_borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available trips and return total trips, night trips and revenue per pickup borough and vendor."""
    source_paths = table_path(data_dir, "trips"), table_path(data_dir, "zones")
    return run_stream_borough_revenue(
        spark, *source_paths, create_scratch_folder(spark, "stream")
    )


def stream_longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available GPS trips and return each vendor's longest plausible trip."""
    return run_stream_longest_trip(
        spark, table_path(data_dir, "trips_gps"), create_scratch_folder(spark, "stream")
    )


def stream_zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available trips and return hourly pickup counts and revenue per zone."""
    return run_stream_zone_hourly_demand(
        spark, table_path(data_dir, "trips"), create_scratch_folder(spark, "stream")
    )


def stream_sliding_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available GPS trips and return the pickup centroid per one-hour window, sliding every 15 minutes."""
    return run_stream_sliding_centroid(
        spark, table_path(data_dir, "trips_gps"), create_scratch_folder(spark, "stream")
    )
