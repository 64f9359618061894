"""Sessionize a trip stream into busy periods of continuous demand per pickup zone.

Spark's session windows need a watermark to emit results incrementally, and would shuffle all of a
busy zone's pickups to one task. Instead, sessions are split at midnight and stored in a table
partitioned by month. Each micro-batch is reduced to partial sessions and merged with the existing
sessions for the same zone and day, so only the affected partitions are read and rewritten.
Partition size is bounded by the number of zones and days, regardless of trip volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.common import all_not_null
from tripflow.operators.timeline import (
    merge_sessions_within_days,
    build_partial_sessions,
    merge_sessions_across_days,
)
from tripflow.schemas import PICKUP_KEY, PICKUP_TIME, TRIPS_SCHEMA
from tripflow.sources.tables import table_path
from tripflow.sources.versioned import VersionedTable
from tripflow.sources.workspace import create_scratch_folder
from tripflow.streaming.feeds import read_parquet_stream, start

_ZONE_KEY = "location_id"


def daily_busy_periods_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the output table of ``start_zone_busy_periods``, which holds busy periods split at midnight."""
    schema = f"{_ZONE_KEY} long, first timestamp_ntz, last timestamp_ntz, events long"
    return VersionedTable(spark, output_dir, schema, by_month="first")


def read_busy_periods(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current output of ``start_zone_busy_periods``, merging periods that span midnight."""
    table = daily_busy_periods_table(spark, output_dir)
    busy_periods = merge_sessions_across_days(
        table.read(), _ZONE_KEY, table.notes().get("gap_seconds", 0)
    )
    return busy_periods.toDF(_ZONE_KEY, "first_pickup", "last_pickup", "pickups")


def start_zone_busy_periods(
    trips: DataFrame, output_dir: str, every: str | None = None, gap_minutes: int = 15
) -> StreamingQuery:
    """Maintain per-zone sessions of pickups at most ``gap_minutes`` apart. A late trip may merge two sessions."""
    table = daily_busy_periods_table(trips.sparkSession, output_dir)
    gap_seconds = gap_minutes * 60

    def merge_sessions(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return merge_sessions_within_days(
            updates_df.union(existing_df), _ZONE_KEY, gap_seconds
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes().get("last_batch", -1):
            metadata = {"last_batch": batch_id, "gap_seconds": gap_seconds}
            table.merge(
                build_partial_sessions(batch_df, _ZONE_KEY, PICKUP_TIME, gap_seconds),
                merge_sessions,
                metadata,
            )

    pickups = trips.filter(all_not_null(PICKUP_TIME, PICKUP_KEY))
    return start(
        pickups.select(F.col(PICKUP_KEY).alias(_ZONE_KEY), PICKUP_TIME),
        write_batch,
        output_dir,
        every,
    )


def run_stream_zone_busy_spells(
    spark: SparkSession, trips_path: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Stream Parquet trips from a directory and maintain each zone's busy periods."""
    start_zone_busy_periods(
        read_parquet_stream(spark, trips_path, TRIPS_SCHEMA), output_dir, every
    ).awaitTermination()
    return read_busy_periods(spark, output_dir)


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available trips and return each zone's busy periods, using a 15-minute session gap."""
    return run_stream_zone_busy_spells(
        spark, table_path(data_dir, "trips"), create_scratch_folder(spark, "stream")
    )
