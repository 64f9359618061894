"""Time-based trip counts: night pickups per vendor and trip volume per month of the year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.common import is_positive, all_not_null
from tripflow.functions.times import NIGHT_END_HOUR, NIGHT_START_HOUR, in_hour_range
from tripflow.functions.trips import total_trips, vendor_id
from tripflow.schemas import PICKUP_TIME
from tripflow.sources.sinks import write_csv_report, get_run_folder
from tripflow.sources.tables import read_trips, table_path
from tripflow.sources.workspace import create_scratch_folder


def count_night_trips(
    trips: DataFrame, start_hour: int = NIGHT_START_HOUR, end_hour: int = NIGHT_END_HOUR
) -> DataFrame:
    """Count pickups from ``start_hour`` up to ``end_hour`` per vendor. Null vendors form their own group."""
    night_pickups = trips.filter(in_hour_range(PICKUP_TIME, start_hour, end_hour))
    return night_pickups.groupBy(vendor_id()).agg(F.count("*").alias("night_trips"))


def filter_metered_trips(trips: DataFrame) -> DataFrame:
    """Filter to trips with a pickup time and a positive metered distance, and add ``month_of_year``."""
    metered = trips.filter(all_not_null(PICKUP_TIME) & is_positive("trip_distance"))
    return metered.withColumn("month_of_year", F.month(PICKUP_TIME))


def summarize_months(trips: DataFrame) -> DataFrame:
    """Compute the count and mean distance in miles of metered trips per month of the year, across all years."""
    by_month = filter_metered_trips(trips).groupBy("month_of_year")
    return by_month.agg(total_trips(), F.avg("trip_distance").alias("avg_distance"))


def run_night_trips(
    spark: SparkSession,
    trips_path: str,
    output_dir: str,
    run_id: str | None = None,
    start_hour: int = NIGHT_START_HOUR,
    end_hour: int = NIGHT_END_HOUR,
) -> DataFrame:
    """Write night pickup counts per vendor as CSV. Overwrites the run folder."""
    report = count_night_trips(
        read_trips(spark, trips_path, ["vendorid", PICKUP_TIME]), start_hour, end_hour
    )
    run_folder = get_run_folder(spark, output_dir, "night_trips", run_id)
    return write_csv_report(report, run_folder, ["vendor_id"], overwrite=True)


def run_monthly_trip_stats(
    spark: SparkSession, trips_path: str, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Write trip count and mean distance per month as CSV, sorted by month. Overwrites the run folder."""
    report = summarize_months(
        read_trips(spark, trips_path, [PICKUP_TIME, "trip_distance"])
    )
    run_folder = get_run_folder(spark, output_dir, "monthly_trip_stats", run_id)
    return write_csv_report(report, run_folder, ["month_of_year"], overwrite=True)


def night_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor's pickups between 23:00 and 07:00."""
    return run_night_trips(
        spark, table_path(data_dir, "trips"), create_scratch_folder(spark, "report")
    )


def night_trips_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor's pickups between 23:00 and 07:00 from the raw CSV files."""
    return run_night_trips(
        spark, table_path(data_dir, "trips_csv"), create_scratch_folder(spark, "report")
    )


def monthly_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean metered distance per month of the year from the raw CSV files."""
    return run_monthly_trip_stats(
        spark, table_path(data_dir, "trips_csv"), create_scratch_folder(spark, "report")
    )
