"""Pickup centroids (mean pickup coordinates) per hour of day or custom time bucket."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.fields import read_number
from tripflow.functions.geo import has_position
from tripflow.functions.trips import mean_pickup_point, pickup_hour, total_trips
from tripflow.functions.user_rules import TimeRule, apply_time_rule
from tripflow.operators.columns import compute_once
from tripflow.schemas import PICKUP_POINT, PICKUP_TIME, TRIPS_GPS_LAYOUT
from tripflow.sources.delimited import with_string_fields
from tripflow.sources.lines import read_lines
from tripflow.sources.sinks import write_csv_report, write_tuple_report, get_run_folder
from tripflow.sources.tables import load_table, read_gps_trips, table_path
from tripflow.sources.workspace import create_scratch_folder

_USED_COLUMNS = (PICKUP_TIME, *PICKUP_POINT)
_HOUR_AFTER_FIRST_SPACE = r"^[^ ]*+ ([01]\d|2[0-3]):"


def mean_pickup_by_hour(trips_gps: DataFrame) -> DataFrame:
    """Compute the centroid of recorded pickup points per hour of day. Null timestamps are grouped under a null hour."""
    return (
        trips_gps.where(has_position(*PICKUP_POINT))
        .groupBy(pickup_hour())
        .agg(*mean_pickup_point())
    )


def mean_pickup_by_rule(trips_gps: DataFrame, rule: TimeRule) -> DataFrame:
    """Compute the count and centroid of recorded pickup points per ``time_bucket`` assigned by ``rule``."""
    bucket = apply_time_rule(rule, PICKUP_TIME).alias("time_bucket")
    valid_pickups = trips_gps.where(has_position(*PICKUP_POINT)).select(
        bucket, *PICKUP_POINT
    )
    return valid_pickups.groupBy("time_bucket").agg(total_trips(), *mean_pickup_point())


def mean_pickup_by_hour_text(lines: DataFrame) -> DataFrame:
    """Compute the pickup centroid per hour from raw GPS trip lines.

    The hour is the two digits after the first space in the pickup time, kept as a string, so lines
    with a malformed date are still included. Lines without a valid hour or a pickup point are skipped.
    """
    fields = with_string_fields(lines, TRIPS_GPS_LAYOUT, _USED_COLUMNS)
    hour = F.regexp_extract(PICKUP_TIME, _HOUR_AFTER_FIRST_SPACE, 1).alias(
        "hour_of_day"
    )
    pickup = F.struct(hour, *[read_number(name).alias(name) for name in PICKUP_POINT])
    pickups = compute_once(fields, pickup=pickup).select("pickup.*")
    valid_pickups = pickups.where(
        (F.col("hour_of_day") != "") & has_position(*PICKUP_POINT)
    )
    return valid_pickups.groupBy("hour_of_day").agg(*mean_pickup_point())


def run_hourly_centroid(
    spark: SparkSession, trips_gps_path: str, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Write the pickup centroid per hour as CSV, sorted by hour. Fails if the run folder exists."""
    report = mean_pickup_by_hour(read_gps_trips(spark, trips_gps_path, _USED_COLUMNS))
    return write_csv_report(
        report,
        get_run_folder(spark, output_dir, "hourly_centroid", run_id),
        ["hour_of_day"],
    )


def run_hourly_centroid_from_text(
    spark: SparkSession, trips_gps_path: str, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Write ``(hour, (longitude, latitude))`` lines computed from raw text. Fails if the run folder exists."""
    report = mean_pickup_by_hour_text(
        read_lines(spark, trips_gps_path, TRIPS_GPS_LAYOUT)
    )
    return write_tuple_report(
        report, get_run_folder(spark, output_dir, "hourly_centroid_from_text", run_id)
    )


def hourly_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pickup centroid for each hour of the day."""
    return run_hourly_centroid(
        spark, table_path(data_dir, "trips_gps"), create_scratch_folder(spark, "report")
    )


def hourly_centroid_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pickup centroid for each hour of the day from raw CSV lines."""
    csv_path = table_path(data_dir, "trips_gps_csv")
    return run_hourly_centroid_from_text(
        spark, csv_path, create_scratch_folder(spark, "report")
    )


def centroid_by_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pickup centroid for each hour of the week, bucketed by a user-defined Python function."""

    def hour_of_week(timestamps: pd.Series) -> pd.Series:
        return timestamps.dt.weekday * 24 + timestamps.dt.hour

    return mean_pickup_by_rule(load_table(spark, data_dir, "trips_gps"), hour_of_week)
