"""Count the GPS trips rejected by each plausibility check."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.common import strictly_between
from tripflow.functions.trips import (
    MAX_KM_PER_MINUTE,
    MAX_TRIP_KM,
    MAX_TRIP_MINUTES,
    MIN_LONG_TRIP_MINUTES,
    total_trips,
)
from tripflow.plans.reports.extracts import derive_metrics
from tripflow.sources.tables import load_table


def count_verdicts(trips_gps: DataFrame) -> DataFrame:
    """Compute each vendor's trip count and share by first failed check, or ``plausible`` if all checks pass."""
    km = F.col("distance_km")
    minutes = F.col("duration_min")
    verdict = (
        F.when(~F.col("has_position"), "no_position")
        .when(~F.col("in_range"), "out_of_range")
        .when(minutes.isNull(), "no_time")
        .when(~strictly_between(minutes, 0, MAX_TRIP_MINUTES), "bad_duration")
        .when(F.col("speed_km_per_min") > MAX_KM_PER_MINUTE, "too_fast")
        .when(km > MAX_TRIP_KM, "too_far")
        .when(km == 0, "no_movement")
        .when(minutes < MIN_LONG_TRIP_MINUTES, "too_brief")
        .otherwise("plausible")
    )
    counts = (
        derive_metrics(trips_gps)
        .groupBy("vendor_id", verdict.alias("verdict"))
        .agg(total_trips())
    )
    vendor_total = F.sum("total_trips").over(Window.partitionBy("vendor_id"))
    return counts.withColumn("share", F.col("total_trips") / vendor_total)


def gps_plausibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the GPS trips rejected by each plausibility check, per vendor."""
    return count_verdicts(load_table(spark, data_dir, "trips_gps"))
