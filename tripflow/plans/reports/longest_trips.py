"""Each vendor's longest trip by great-circle distance.

Without bounds, the longest trip is usually caused by a bad GPS fix, so the reports differ in how
they filter outliers and handle ties.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.fields import read_number, parse_strict_timestamp
from tripflow.functions.geo import has_position
from tripflow.functions.trips import (
    MAX_TRIP_KM,
    MAX_TRIP_MINUTES,
    MIN_LONG_TRIP_MINUTES,
    pickup_time,
    trip_km,
    trip_minutes,
    has_valid_endpoints,
    vendor_id,
    within_bounds,
)
from tripflow.operators.columns import compute_once
from tripflow.operators.ranking import top_per_group_with_ties
from tripflow.schemas import (
    DROPOFF_TIME,
    COORDINATE_COLUMNS,
    PICKUP_TIME,
    TRIPS_GPS_LAYOUT,
)
from tripflow.sources.delimited import with_string_fields
from tripflow.sources.lines import read_lines
from tripflow.sources.sinks import write_csv_report, write_tuple_report, get_run_folder
from tripflow.sources.tables import load_table, read_gps_trips, table_path
from tripflow.sources.workspace import create_scratch_folder

_USED_COLUMNS = ("vendorid", PICKUP_TIME, DROPOFF_TIME, *COORDINATE_COLUMNS)


def measure_trips(trips_gps: DataFrame) -> DataFrame:
    """Return vendor, ``distance_km``, ``duration_min`` and pickup time for trips with both endpoints recorded."""
    trips_with_coordinates = trips_gps.filter(has_position(*COORDINATE_COLUMNS))
    metrics = compute_once(
        trips_with_coordinates, distance_km=trip_km(), duration_min=trip_minutes()
    )
    return metrics.select(vendor_id(), "distance_km", "duration_min", pickup_time())


def pick_longest(metrics: DataFrame, with_pickup_time: bool = False) -> DataFrame:
    """Return each vendor's longest trip, breaking ties by shortest duration and then earliest pickup.

    Uses an aggregate instead of a window to avoid sending all of a vendor's trips to one task and to support streaming.
    """
    tiebreakers = (
        ["duration_min", "pickup_time"] if with_pickup_time else ["duration_min"]
    )
    longest = F.min(
        F.struct(
            (-F.col("distance_km")).alias("negated_km"),
            F.isnull("duration_min"),
            *tiebreakers,
        )
    )
    return metrics.groupBy("vendor_id").agg(
        (-longest["negated_km"]).alias("distance_km"),
        *[longest[name].alias(name) for name in tiebreakers],
    )


def _longest_per_vendor(metrics: DataFrame) -> DataFrame:
    """Run ``pick_longest`` after hash-aggregating to one row per vendor and duration, which reduces its sort input."""
    return pick_longest(
        metrics.groupBy("vendor_id", "duration_min").agg(
            F.max("distance_km").alias("distance_km")
        )
    )


def longest_of_all(trips_gps: DataFrame) -> DataFrame:
    """Return one longest trip per vendor without filtering outliers. Null vendors form their own group."""
    return _longest_per_vendor(measure_trips(trips_gps))


def longest_within_bounds(
    trips_gps: DataFrame,
    max_km: float = MAX_TRIP_KM,
    max_minutes: float = MAX_TRIP_MINUTES,
) -> DataFrame:
    """Return one longest trip per vendor among those ``within_bounds``. Null vendors form their own group."""
    return _longest_per_vendor(
        measure_trips(trips_gps).filter(within_bounds(max_km, max_minutes))
    )


def longest_with_ties(
    trips_gps: DataFrame,
    max_km: float = MAX_TRIP_KM,
    min_minutes: float = MIN_LONG_TRIP_MINUTES,
) -> DataFrame:
    """Return each non-null vendor's longest trips under ``max_km`` and over ``min_minutes``, including ties."""
    metrics = measure_trips(trips_gps.filter(F.isnotnull("vendorid"))).drop(
        "pickup_time"
    )
    candidates = metrics.filter(
        (F.col("distance_km") < max_km) & (F.col("duration_min") > min_minutes)
    )
    return top_per_group_with_ties(candidates, ["vendor_id"], "distance_km").drop(
        "place"
    )


def longest_or_zero(
    trips_gps: DataFrame,
    max_km: float = MAX_TRIP_KM,
    min_minutes: float = MIN_LONG_TRIP_MINUTES,
) -> DataFrame:
    """Return one longest trip per vendor among those of at most ``max_km`` and at least ``min_minutes``.

    Other trips with valid endpoints get zero distance and duration, so a vendor with only such trips still appears.
    The two bounds also cap the speed, by default at 5 km per minute.
    """
    is_plausible = (F.col("distance_km") <= max_km) & (
        F.col("duration_min") >= min_minutes
    )
    metric_exprs = {
        name: F.when(is_plausible, F.col(name)).otherwise(0.0)
        for name in ("distance_km", "duration_min")
    }
    return _longest_per_vendor(
        measure_trips(trips_gps.filter(has_valid_endpoints())).withColumns(metric_exprs)
    )


def find_longest_in_raw_lines(lines: DataFrame) -> DataFrame:
    """Apply ``longest_or_zero`` to raw GPS trip lines, keeping the vendor ID as a string.

    Lines are skipped unless both timestamps contain a space. Metrics are zero if either fails strict parsing.
    """
    timestamp_columns = (PICKUP_TIME, DROPOFF_TIME)
    fields = with_string_fields(lines, TRIPS_GPS_LAYOUT, _USED_COLUMNS)
    with_timestamps = fields.filter(
        F.col(PICKUP_TIME).contains(" ") & F.col(DROPOFF_TIME).contains(" ")
    )
    trip = F.struct(
        "vendorid",
        *[parse_strict_timestamp(name).alias(name) for name in timestamp_columns],
        *[read_number(name).alias(name) for name in COORDINATE_COLUMNS],
    )
    return longest_or_zero(compute_once(with_timestamps, trip=trip).select("trip.*"))


def format_for_display(report: DataFrame) -> DataFrame:
    """Format distance to two decimals and duration to one as strings, using half-even rounding."""
    return report.withColumns(
        {
            "distance_km": F.format_string("%.2f", F.bround("distance_km", 2)),
            "duration_min": F.when(
                F.isnotnull("duration_min"),
                F.format_string("%.1f", F.bround("duration_min", 1)),
            ),
        }
    )


def run_longest_trip_with_ties(
    spark: SparkSession, trips_gps_path: str, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Write each vendor's longest trips as CSV, including ties. Fails if the run folder exists."""
    report = longest_with_ties(read_gps_trips(spark, trips_gps_path, _USED_COLUMNS))
    run_folder = get_run_folder(spark, output_dir, "longest_trip_with_ties", run_id)
    return write_csv_report(report, run_folder, ["vendor_id", "duration_min"])


def run_longest_trip_bounded(
    spark: SparkSession, trips_gps_path: str, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Write one longest trip per vendor as CSV, sorted by vendor. Fails if the run folder exists."""
    report = longest_within_bounds(read_gps_trips(spark, trips_gps_path, _USED_COLUMNS))
    return write_csv_report(
        report,
        get_run_folder(spark, output_dir, "longest_trip_bounded", run_id),
        ["vendor_id"],
    )


def run_longest_trip_from_text(
    spark: SparkSession,
    trips_gps_path: str,
    output_dir: str,
    run_id: str | None = None,
    display: bool = False,
) -> DataFrame:
    """Write ``(vendor, (km, minutes))`` lines computed from raw text. Fails if the run folder exists.

    The file keeps full precision; ``display`` applies ``format_for_display`` to the returned DataFrame only.
    """
    report = find_longest_in_raw_lines(
        read_lines(spark, trips_gps_path, TRIPS_GPS_LAYOUT)
    )
    saved_report = write_tuple_report(
        report, get_run_folder(spark, output_dir, "longest_trip_from_text", run_id)
    )
    return format_for_display(saved_report) if display else saved_report


def longest_trip_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's longest trips under 50 km and over 10 minutes, including ties."""
    return run_longest_trip_with_ties(
        spark, table_path(data_dir, "trips_gps"), create_scratch_folder(spark, "report")
    )


def longest_trip_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's longest trip between 0 and 50 km and between 0 and 1000 minutes."""
    return run_longest_trip_bounded(
        spark, table_path(data_dir, "trips_gps"), create_scratch_folder(spark, "report")
    )


def longest_trip_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's longest trip, with no distance or duration bounds."""
    return longest_of_all(load_table(spark, data_dir, "trips_gps"))


def longest_trip_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's longest plausible trip with valid endpoints, or zeros if none is plausible."""
    return longest_or_zero(load_table(spark, data_dir, "trips_gps"))


def longest_trip_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's longest plausible trip from raw CSV lines, or zeros if none is plausible."""
    csv_path = table_path(data_dir, "trips_gps_csv")
    return run_longest_trip_from_text(
        spark, csv_path, create_scratch_folder(spark, "report")
    )
