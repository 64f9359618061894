"""Upsert incoming zone updates into the stored zone lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import ZONES_SCHEMA, ZONES_LAYOUT
from tripflow.sources.delimited import parse_lines
from tripflow.sources.lines import read_numbered_lines
from tripflow.sources.tables import read_zones, table_path
from tripflow.sources.versioned import VersionedTable
from tripflow.sources.workspace import checkpoint, create_scratch_folder

_VALUE_COLUMNS = ("borough", "zone_name", "service_zone")


def zone_lookup_table(spark: SparkSession, root: str) -> VersionedTable:
    """Open the versioned zone lookup table at ``root``."""
    return VersionedTable(spark, root, ZONES_SCHEMA)


def parse_zone_updates(lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines into zones, deduplicated by ``locationid``.

    Keeps the last record by file name and line number. Rows without a parseable ID are dropped.
    """
    valid_zones = parse_lines(lines, ZONES_LAYOUT).filter(F.isnotnull("locationid"))
    latest_values = F.max_by(
        F.struct(*_VALUE_COLUMNS), F.struct("file_name", "line_no")
    )
    return (
        valid_zones.groupBy("locationid")
        .agg(latest_values.alias("zone"))
        .select("locationid", "zone.*")
    )


def merge_zone_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing`` and return all zones with their ``outcome``.

    Incoming values take precedence, including nulls.
    """
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        existing.select("locationid", F.struct(*_VALUE_COLUMNS).alias("old"))
        .join(
            updates.select("locationid", F.struct(*_VALUE_COLUMNS).alias("new")),
            "locationid",
            "full",
        )
        .select(
            "locationid", F.coalesce(new, old).alias("zone"), outcome.alias("outcome")
        )
        .select("locationid", "zone.*", "outcome")
    )


def run_zone_lookup_upsert(
    spark: SparkSession,
    updates_path: str,
    target_dir: str,
    initial_zones_path: str | None = None,
) -> DataFrame:
    """Upsert CSV updates into the stored lookup and return each zone with its merge outcome.

    If the lookup does not exist yet, it is seeded from ``initial_zones_path`` when given. The write
    is atomic: an interrupted run leaves either the old or the new version intact.
    """
    lookup = zone_lookup_table(spark, target_dir)
    if initial_zones_path and not lookup.exists():
        lookup.replace(read_zones(spark, initial_zones_path))
    updates = parse_zone_updates(read_numbered_lines(spark, updates_path, ZONES_LAYOUT))
    merged = checkpoint(merge_zone_updates(lookup.read(), updates))
    lookup.replace(merged)
    return merged


def zone_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw CSV zones into a copy of the zone lookup and return the result."""
    updates_path = table_path(data_dir, "zones_csv")
    zones_path = table_path(data_dir, "zones")
    return run_zone_lookup_upsert(
        spark, updates_path, create_scratch_folder(spark, "lookup"), zones_path
    )
