"""Validate trips against the data dictionary and the zone lookup."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import codes
from tripflow.functions.common import is_positive, all_not_null
from tripflow.functions.money import sum_totals
from tripflow.functions.trips import sum_aggregates, total_revenue, total_trips
from tripflow.operators.joins import lookup_join
from tripflow.operators.zones import ZONE_KEYS, distinct_zone_keys
from tripflow.schemas import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEYS
from tripflow.sources.filesystem import join_path
from tripflow.sources.sinks import write_table
from tripflow.sources.tables import load_tables, read_trips, read_zones, table_path
from tripflow.sources.workspace import create_scratch_folder


def _failure_conditions() -> dict[str, Column]:
    """Map each rule name to its failure condition. Null codes pass; null timestamps, distances and zones fail."""

    def is_invalid_code(column: str, allowed: tuple) -> Column:
        return all_not_null(column) & ~F.col(column).isin(*allowed)

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return {
        "vendor": is_invalid_code("vendorid", codes.VENDORS),
        "rate_code": is_invalid_code("ratecodeid", codes.RATE_CODES),
        "payment": is_invalid_code("payment_type", codes.PAYMENT_TYPES),
        "flag": is_invalid_code("store_and_fwd_flag", codes.STORE_AND_FORWARD_FLAGS),
        "times": is_false_or_null(F.col(PICKUP_TIME) <= F.col(DROPOFF_TIME)),
        "distance": is_false_or_null(is_positive("trip_distance")),
        "zone": ~all_not_null("pickup_listed", "dropoff_listed"),
    }


def check_rules(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add each trip's ``outcome`` (valid or quarantined) and the names of its ``failed_rules`` (null if valid)."""
    joined = trips
    for endpoint, key in ZONE_KEYS.items():
        joined = lookup_join(
            joined,
            distinct_zone_keys(zones, key).withColumn(
                f"{endpoint}_listed", F.lit(True)
            ),
            [key],
            "left",
        )
    failures = _failure_conditions()
    any_failed = F.greatest(*failures.values())
    # array_compact would also work, but disables whole-stage codegen for the entire projection.
    failed_rules = F.split(
        F.concat_ws(
            ",", *[F.when(condition, name) for name, condition in failures.items()]
        ),
        ",",
    )
    return joined.select(
        *trips.columns,
        F.when(any_failed, failed_rules).alias("failed_rules"),
        F.when(any_failed, "quarantined").otherwise("valid").alias("outcome"),
    )


def count_failures(checked_trips: DataFrame) -> DataFrame:
    """Count failed and checked rows per rule, plus an ``any`` row for trips that fail at least one rule."""
    counts = {
        name: F.count_if(F.array_contains("failed_rules", name))
        for name in _failure_conditions()
    }
    counts["any"] = F.count("failed_rules")
    totals = checked_trips.agg(
        F.count("*").alias("checked_rows"),
        *[expr.alias(name) for name, expr in counts.items()],
    )
    unpivoted = totals.unpivot("checked_rows", list(counts), "rule_name", "failed_rows")
    return unpivoted.select("rule_name", "failed_rows", "checked_rows")


def find_orphan_keys(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by endpoint and zone key, for keys that are null or missing from the lookup."""
    endpoint_structs = [
        F.struct(F.lit(endpoint).alias("trip_end"), F.col(key).alias("location_id"))
        for endpoint, key in ZONE_KEYS.items()
    ]
    return (
        trips.groupBy(*ROUTE_KEYS)
        .agg(total_trips(), total_revenue())
        .select(F.inline(F.array(*endpoint_structs)), "total_trips", "total_revenue")
        .join(zones, F.col("location_id") == F.col("locationid"), "left_anti")
        .groupBy("trip_end", "location_id")
        .agg(
            *sum_aggregates("total_trips"),
            sum_totals("total_revenue").alias("total_revenue"),
        )
    )


def run_validate_trips(
    spark: SparkSession, trips_path: str, zones_path: str, target_dir: str
) -> DataFrame:
    """Split trips into valid and quarantined partitions, and count failures per rule.

    The partitions are written in one pass, as ``outcome=valid`` and ``outcome=quarantined`` in a new folder.
    """
    checked_trips = check_rules(
        read_trips(spark, trips_path), read_zones(spark, zones_path)
    )
    return count_failures(write_table(checked_trips, target_dir, ["outcome"]))


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips into valid and quarantined partitions, and count failures per rule."""
    source_paths = table_path(data_dir, "trips"), table_path(data_dir, "zones")
    return run_validate_trips(
        spark,
        *source_paths,
        join_path(create_scratch_folder(spark, "validation"), "trips"),
    )


def orphan_zone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zone keys missing from the lookup, with the trips and revenue that zone reports drop as a result."""
    return find_orphan_keys(*load_tables(spark, data_dir, "trips", "zones"))
