"""Deduplicate a stream of trip records, no matter how late a duplicate arrives.

``dropDuplicates`` would keep every trip ever seen in the state store, although the output table
already has them. Duplicates share a pickup day, so the table is partitioned by day and each micro-batch
reads only the partitions for its own days. Full records are compared only when their hashes match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripflow.functions.times import calendar_date
from tripflow.operators.joins import broadcast_if_small
from tripflow.schemas import PICKUP_TIME, TRIPS_SCHEMA
from tripflow.sources.filesystem import join_path, exists
from tripflow.sources.sinks import (
    read_table,
    overwrite_partitions,
    repartition_for_write,
)
from tripflow.sources.tables import table_path
from tripflow.sources.workspace import create_scratch_folder
from tripflow.streaming.feeds import read_parquet_stream, start

_HASH_COLUMN = "record_hash"
_DAY_COLUMN = "pickup_day"
_BATCH_ID_COLUMN = "batch_id"


def read_distinct_trips(
    spark: SparkSession, output_dir: str, schema: StructType = TRIPS_SCHEMA
) -> DataFrame:
    """Read the deduplicated trips written by ``start_dedupe_trips``."""
    return read_table(
        spark, join_path(output_dir, "records"), _storage_schema(schema)
    ).select(*schema.fieldNames())


def start_dedupe_trips(
    trips: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends the first occurrence of each record to a table. Nulls compare equal, as do NaNs."""
    records_path = join_path(output_dir, "records")

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        records = _with_dedupe_keys(batch_df.distinct())
        if batch_id > 0:
            records = records.subtract(
                _find_duplicate_candidates(records_path, batch_df, batch_id)
            )
        records = repartition_for_write(records, [_DAY_COLUMN]).withColumn(
            _BATCH_ID_COLUMN, F.lit(batch_id)
        )
        overwrite_partitions(records, records_path, [_DAY_COLUMN, _BATCH_ID_COLUMN])

    return start(trips, append_new_records, output_dir, every)


def _with_dedupe_keys(trips: DataFrame) -> DataFrame:
    day = F.coalesce(calendar_date(PICKUP_TIME).cast("string"), F.lit("unknown"))
    return trips.withColumns(
        {_HASH_COLUMN: F.xxhash64(*trips.columns), _DAY_COLUMN: day}
    )


def _storage_schema(schema: StructType) -> StructType:
    return (
        StructType([*schema])
        .add(_HASH_COLUMN, "long")
        .add(_DAY_COLUMN, "string")
        .add(_BATCH_ID_COLUMN, "long")
    )


def _find_duplicate_candidates(
    records_path: str, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return records from earlier batches that match a row in this batch on pickup day and hash."""
    spark = batch_df.sparkSession
    keyed_df = _with_dedupe_keys(batch_df)
    rows_per_day = dict(keyed_df.groupBy(_DAY_COLUMN).count().collect())
    partition_paths = [
        path
        for day in rows_per_day
        if exists(spark, path := join_path(records_path, f"{_DAY_COLUMN}={day}"))
    ]
    if not partition_paths:
        return keyed_df.limit(0)
    existing_df = (
        spark.read.schema(_storage_schema(batch_df.schema))
        .option("basePath", records_path)
        .parquet(*partition_paths)
    )
    hashes = broadcast_if_small(
        keyed_df.select(_HASH_COLUMN).distinct(), sum(rows_per_day.values())
    )
    return (
        existing_df.filter(F.col(_BATCH_ID_COLUMN) < batch_id)
        .join(hashes, _HASH_COLUMN, "left_semi")
        .select(*keyed_df.columns)
    )


def run_stream_dedupe_trips(
    spark: SparkSession, trips_path: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Deduplicate Parquet trips as they arrive in a folder, and return the result once the query terminates."""
    start_dedupe_trips(
        read_parquet_stream(spark, trips_path, TRIPS_SCHEMA), output_dir, every
    ).awaitTermination()
    return read_distinct_trips(spark, output_dir)


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips table from a data folder and return its distinct records."""
    return run_stream_dedupe_trips(
        spark, table_path(data_dir, "trips"), create_scratch_folder(spark, "stream")
    )
