"""Daily totals per pickup zone, updated incrementally with late-arriving trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.codes import STORED_AND_FORWARDED
from tripflow.functions.common import all_not_null
from tripflow.functions.money import coalesce_zero, sum_money
from tripflow.functions.trips import pickup_date, sum_aggregates, total_trips
from tripflow.schemas import PICKUP_KEY, PICKUP_TIME
from tripflow.sources.tables import load_table, read_trips
from tripflow.sources.versioned import VersionedTable
from tripflow.sources.workspace import create_scratch_folder

_SCHEMA = "pickup_date date, location_id long, total_trips long, late_trips long, total_revenue decimal(22,2)"


def open_daily_totals(spark: SparkSession, root: str) -> VersionedTable:
    """Open the versioned daily totals table at ``root``."""
    return VersionedTable(spark, root, _SCHEMA, by_month="pickup_date")


def aggregate_by_day(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, store-and-forward trip count and revenue per pickup date and zone ID."""
    valid_trips = trips.filter(all_not_null(PICKUP_TIME, PICKUP_KEY))
    return valid_trips.groupBy(
        pickup_date(), F.col(PICKUP_KEY).alias("location_id")
    ).agg(
        total_trips(),
        F.count_if(F.col("store_and_fwd_flag") == STORED_AND_FORWARDED).alias(
            "late_trips"
        ),
        coalesce_zero(sum_money("total_amount")).alias("total_revenue"),
    )


def add_batch(totals: VersionedTable, trips: DataFrame, batch_id: str) -> bool:
    """Merge a batch of trips into the totals. Return True if merged, or False if it was already applied.

    The batch ID is committed atomically with the new totals, so retries and restarts are
    idempotent. Only the month partitions present in the batch are rewritten.
    """
    merged_batch_ids = totals.notes().get("batches", [])
    if batch_id in merged_batch_ids:
        return False
    totals.merge(
        aggregate_by_day(trips),
        _merge_totals,
        {"batches": [*merged_batch_ids, batch_id]},
    )
    return True


def _merge_totals(stored: DataFrame, added: DataFrame) -> DataFrame:
    by_day_and_zone = stored.unionByName(added).groupBy("pickup_date", "location_id")
    return by_day_and_zone.agg(
        *sum_aggregates("total_trips", "late_trips", "total_revenue")
    )


def run_merge_late_trips(
    spark: SparkSession, trips_path: str, target_dir: str, batch_id: str
) -> DataFrame:
    """Merge a batch of trips into the daily totals and return the stored table. Idempotent per ``batch_id``."""
    totals = open_daily_totals(spark, target_dir)
    add_batch(totals, read_trips(spark, trips_path), batch_id)
    return totals.read()


def merge_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily totals of the on-time trips, then merge the store-and-forward trips into them."""
    trips = load_table(spark, data_dir, "trips")
    is_late = F.col("store_and_fwd_flag").eqNullSafe(STORED_AND_FORWARDED)
    totals = open_daily_totals(spark, create_scratch_folder(spark, "totals"))
    add_batch(totals, trips.filter(~is_late), "on-time")
    add_batch(totals, trips.filter(is_late), "late")
    return totals.read()
