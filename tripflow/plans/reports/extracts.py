"""Trip-level extracts: one row per trip, enriched with zone names or derived metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import has_position
from tripflow.functions.trips import (
    coordinates_in_range,
    pickup_time,
    speed,
    trip_km,
    trip_minutes,
    vendor_id,
)
from tripflow.operators.joins import JoinStrategy, lookup_join
from tripflow.operators.zones import ZONE_KEYS, attach_route
from tripflow.schemas import DROPOFF_TIME, COORDINATE_COLUMNS, PICKUP_KEY
from tripflow.sources.tables import load_table, load_tables


def join_first_zones(
    trips: DataFrame, zones: DataFrame, n: int = 50, strategy: JoinStrategy = "auto"
) -> DataFrame:
    """Join trips on pickup zone to the ``n`` zones with the smallest keys, keeping all columns from both tables."""
    valid_zones = zones.filter(F.isnotnull("locationid"))
    first_zones = (
        valid_zones.orderBy("locationid")
        .limit(n)
        .withColumn(PICKUP_KEY, F.col("locationid"))
    )
    joined = lookup_join(trips, first_zones, [PICKUP_KEY], strategy=strategy)
    return joined.select(*trips.columns, *zones.columns)


def describe_routes(
    trips: DataFrame, zones: DataFrame, strategy: JoinStrategy = "auto"
) -> DataFrame:
    """Return trips between known zones, with the pickup and dropoff borough, zone name and service zone."""
    zone_columns = []
    for prefix, key in ZONE_KEYS.items():
        zone_columns += [
            F.col(key).alias(f"{prefix}_location_id"),
            f"{prefix}_borough",
            f"{prefix}_zone",
            f"{prefix}_service_zone",
        ]
    return attach_route(trips, zones, strategy=strategy).select(
        vendor_id(),
        pickup_time(),
        F.col(DROPOFF_TIME).alias("dropoff_time"),
        "total_amount",
        *zone_columns,
    )


def derive_metrics(trips_gps: DataFrame) -> DataFrame:
    """Compute each trip's position flags, great-circle distance, duration and speed. Undefined metrics are null."""
    has_coordinates = F.coalesce(has_position(*COORDINATE_COLUMNS), F.lit(False))
    metrics = trips_gps.select(
        vendor_id(),
        pickup_time(),
        F.col(DROPOFF_TIME).alias("dropoff_time"),
        has_coordinates.alias("has_position"),
        F.coalesce(coordinates_in_range(), F.lit(False)).alias("in_range"),
        F.when(has_coordinates, trip_km()).alias("distance_km"),
        trip_minutes().alias("duration_min"),
    )
    return metrics.withColumn("speed_km_per_min", speed("distance_km", "duration_min"))


def limited_lookup_join(
    spark: SparkSession, data_dir: str, n: int = 50, strategy: JoinStrategy = "auto"
) -> DataFrame:
    """Return all columns of the trips that start in the first ``n`` zones of the lookup (50 by default)."""
    return join_first_zones(
        *load_tables(spark, data_dir, "trips", "zones"), n, strategy
    )


def trips_with_route(
    spark: SparkSession, data_dir: str, strategy: JoinStrategy = "auto"
) -> DataFrame:
    """Enrich trips with the pickup and dropoff borough, zone name and service zone."""
    return describe_routes(
        *load_tables(spark, data_dir, "trips", "zones"), strategy=strategy
    )


def trips_with_route_by_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``trips_with_route`` with salted sort-merge joins instead of broadcast joins."""
    return trips_with_route(spark, data_dir, strategy="merge")


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each GPS trip's great-circle distance, duration, speed and position flags."""
    return derive_metrics(load_table(spark, data_dir, "trips_gps"))
