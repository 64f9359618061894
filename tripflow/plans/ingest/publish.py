"""Publish raw trip files as one clean table, recording an outcome for every input line.

Lines are ordered by file name and line number, and each gets the first outcome that applies:

- ``skipped``: a blank line or a header.
- ``malformed``: the wrong field count, or an unparseable field.
- ``repeat``: a duplicate of an earlier line's values.
- ``invalid``: a missing timestamp or total, a dropoff before the pickup, or a zone not in the lookup table.
- ``cancelled``: a charge and its matching refund.
- ``open_refund``: a refund with no matching charge.
- ``published``: all remaining lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.common import all_not_null
from tripflow.functions.money import sum_money
from tripflow.operators.joins import size_aware_join
from tripflow.operators.zones import distinct_zone_keys
from tripflow.schemas import (
    DROPOFF_TIME,
    PICKUP_TIME,
    ROUTE_KEYS,
    TRIPS_SCHEMA,
    TRIPS_LAYOUT,
)
from tripflow.sources.delimited import validate_lines, is_blank_or_header
from tripflow.sources.lines import read_numbered_lines
from tripflow.sources.sinks import write_table
from tripflow.sources.tables import read_zones, table_path
from tripflow.sources.workspace import create_scratch_folder, stage

_LINE_KEYS = ["file_name", "line_no"]
_TRIP_MATCH_KEYS = ["vendorid", PICKUP_TIME, DROPOFF_TIME, *ROUTE_KEYS, "amount"]


def classify_lines(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every numbered line with its parsed values and ``outcome``.

    Duplicates and refunds are found by aggregation, and only the few affected groups are joined
    back. This avoids shuffling the raw text and prevents skew from heavily duplicated records.
    """
    validated = validate_lines(
        lines.withColumn("text", F.col("line_text")), TRIPS_LAYOUT
    )
    malformed = F.when(F.isnotnull("reason"), "malformed").alias("outcome")
    classified = stage(
        validated.select(
            *_LINE_KEYS,
            F.col("text").alias("line_text"),
            *TRIPS_LAYOUT.columns,
            malformed,
        ),
        "lines",
    )
    classified = _mark_cancelled(_mark_invalid(_mark_duplicates(classified), zones))
    classified = _fill_outcome(
        classified,
        F.when(F.col("total_amount") < 0, "open_refund").otherwise("published"),
    )
    skipped = lines.filter(is_blank_or_header(TRIPS_LAYOUT)).withColumn(
        "outcome", F.lit("skipped")
    )
    return classified.unionByName(skipped, allowMissingColumns=True)


def _fill_outcome(lines: DataFrame, outcome: Column) -> DataFrame:
    return lines.withColumn("outcome", F.coalesce("outcome", outcome))


def _mark_duplicates(lines: DataFrame) -> DataFrame:
    grouped = lines.filter(F.isnull("outcome")).groupBy(*TRIPS_SCHEMA.names)
    duplicates = grouped.agg(
        F.min(F.struct(*_LINE_KEYS)).alias("first"), F.count("*").alias("copies")
    ).filter("copies > 1")
    first_seen = duplicates.select(
        *TRIPS_SCHEMA.names,
        *[F.col("first")[name].alias(f"first_{name}") for name in _LINE_KEYS],
    )
    is_duplicate = (F.col("file_name") != F.col("first_file_name")) | (
        F.col("line_no") != F.col("first_line_no")
    )
    joined = size_aware_join(
        lines, first_seen, TRIPS_SCHEMA.names, "left", null_safe=True
    )
    return _fill_outcome(joined, F.when(is_duplicate, "repeat")).select(*lines.columns)


def _mark_invalid(lines: DataFrame, zones: DataFrame) -> DataFrame:
    joined = lines
    for key in ROUTE_KEYS:
        joined = size_aware_join(
            joined,
            distinct_zone_keys(zones, key).withColumn(f"listed_{key}", F.lit(True)),
            [key],
            "left",
        )
    is_valid = all_not_null(
        "total_amount", *[f"listed_{key}" for key in ROUTE_KEYS]
    ) & (F.col(PICKUP_TIME) <= F.col(DROPOFF_TIME))
    return _fill_outcome(joined, F.when(~is_valid.eqNullSafe(True), "invalid")).select(
        *lines.columns
    )


def _mark_cancelled(lines: DataFrame) -> DataFrame:
    """Match the n-th refund to the n-th charge per vendor, times, zones and amount, and mark both cancelled."""
    total = F.col("total_amount")
    candidates = lines.filter(F.isnull("outcome")).withColumns(
        {"amount": F.abs(total), "is_refund": total < 0}
    )
    refund_counts = (
        candidates.filter("is_refund")
        .groupBy(*_TRIP_MATCH_KEYS)
        .agg(F.count("*").alias("refunds"))
    )
    pair_count = F.least(
        "refunds", F.count_if(total > 0).over(Window.partitionBy(*_TRIP_MATCH_KEYS))
    )
    row_num = F.row_number().over(
        Window.partitionBy(*_TRIP_MATCH_KEYS, "is_refund").orderBy(*_LINE_KEYS)
    )
    matched = size_aware_join(
        candidates, refund_counts, _TRIP_MATCH_KEYS, null_safe=True
    )
    matched = matched.select(*_LINE_KEYS, (row_num <= pair_count).alias("undone"))
    joined = size_aware_join(lines, matched, _LINE_KEYS, "left")
    return _fill_outcome(joined, F.when(F.col("undone"), "cancelled")).select(
        *lines.columns
    )


def run_publish_clean_trips(
    spark: SparkSession, trips_path: str, zones_path: str, target_dir: str
) -> DataFrame:
    """Overwrite the ``trips`` and ``set_aside`` tables and return totals by file and outcome."""
    classified = classify_lines(
        read_numbered_lines(spark, trips_path, TRIPS_LAYOUT),
        read_zones(spark, zones_path),
    )
    outcome = F.col("outcome")
    amount = F.when(outcome != "malformed", F.col("total_amount")).alias("total_amount")
    published = classified.filter(outcome == "published").select(
        *_LINE_KEYS, *TRIPS_LAYOUT.columns
    )
    excluded = classified.filter(outcome != "published").select(
        *_LINE_KEYS, "line_text", "outcome", amount
    )
    trips = write_table(published, table_path(target_dir, "trips"), overwrite=True)
    set_aside = write_table(
        excluded, table_path(target_dir, "set_aside"), overwrite=True
    )
    return (
        trips.withColumn("outcome", F.lit("published"))
        .unionByName(set_aside, allowMissingColumns=True)
        .groupBy("file_name", "outcome")
        .agg(
            F.count("*").alias("total_lines"),
            sum_money("total_amount").alias("total_amount"),
        )
    )


def publish_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trips, excluding invalid, duplicate and refunded records, and summarize line outcomes per file."""
    source_paths = table_path(data_dir, "trips_csv"), table_path(data_dir, "zones")
    return run_publish_clean_trips(
        spark, *source_paths, create_scratch_folder(spark, "published")
    )
