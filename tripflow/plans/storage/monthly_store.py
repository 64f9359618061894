"""Trips partitioned by pickup month, so that each month can be read or overwritten independently."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripflow.functions.times import day_start, month_label
from tripflow.functions.trips import total_revenue
from tripflow.schemas import PICKUP_TIME, TRIPS_EXTENDED_SCHEMA
from tripflow.sources.filesystem import join_path
from tripflow.sources.sinks import (
    read_table,
    overwrite_partitions,
    repartition_for_write,
    write_table,
)
from tripflow.sources.tables import load_table, read_trips
from tripflow.sources.workspace import create_scratch_folder

MONTH = "pickup_month"
UNKNOWN_MONTH = "unknown"


def with_month(trips: DataFrame) -> DataFrame:
    """Add ``pickup_month`` as ``yyyy-MM``, or ``unknown`` if the pickup time is null."""
    return trips.withColumn(
        MONTH, F.coalesce(month_label(PICKUP_TIME), F.lit(UNKNOWN_MONTH))
    )


def store_by_month(trips: DataFrame, store_dir: str) -> None:
    """Write all trips unchanged to a new directory, partitioned by pickup month."""
    write_table(_repartition_by_month(trips), store_dir, [MONTH])


def replace_month(trips: DataFrame, store_dir: str, month: str) -> None:
    """Overwrite one month partition with the matching rows of ``trips``. No-op if there are none.

    Rows from other months are deliberately excluded so that a bad timestamp cannot overwrite another partition.
    """
    overwrite_partitions(
        _repartition_by_month(trips.filter(_pickup_month_filter(month))),
        store_dir,
        [MONTH],
    )


def _repartition_by_month(trips: DataFrame) -> DataFrame:
    return repartition_for_write(with_month(trips), [MONTH])


def _pickup_month_filter(month: str) -> Column:
    """Build a filter for ``month`` on a timestamp range rather than the month label, to allow predicate pushdown."""
    pickup_time = F.col(PICKUP_TIME)
    if month == UNKNOWN_MONTH:
        return pickup_time.isNull()
    month_start = day_start(date.fromisoformat(f"{month}-01"))
    return (pickup_time >= month_start) & (
        pickup_time < month_start + F.expr("INTERVAL 1 MONTH")
    )


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the stored trips. Filtering on ``pickup_month`` enables partition pruning."""
    return read_table(
        spark,
        store_dir,
        StructType([*TRIPS_EXTENDED_SCHEMA, StructField(MONTH, StringType())]),
    )


def summarize_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the row count, first and last pickup time, and revenue of each month partition."""
    by_month = read_store(spark, store_dir).groupBy(MONTH)
    return by_month.agg(
        F.count("*").alias("stored_rows"),
        F.min(PICKUP_TIME).alias("first_pickup"),
        F.max(PICKUP_TIME).alias("last_pickup"),
        total_revenue(),
    )


def run_monthly_trip_store(
    spark: SparkSession, trips_path: str, target_dir: str, month: str | None = None
) -> DataFrame:
    """Write trips to a new month-partitioned table, or overwrite one ``yyyy-MM`` partition, and return a summary."""
    trips = read_trips(spark, trips_path)
    if month is None:
        store_by_month(trips, target_dir)
    else:
        replace_month(trips, target_dir, month)
    return summarize_store(spark, target_dir)


def monthly_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips partitioned by pickup month, reload the busiest month in place, and return a summary."""
    trips = load_table(spark, data_dir, "trips")
    store_dir = join_path(create_scratch_folder(spark, "store"), "by_month")
    store_by_month(trips, store_dir)
    busiest_month = (
        read_store(spark, store_dir)
        .groupBy(MONTH)
        .count()
        .orderBy(F.desc("count"), MONTH)
        .first()
    )
    if busiest_month:
        replace_month(trips, store_dir, busiest_month[MONTH])
    return summarize_store(spark, store_dir)
