"""Trips partitioned and sorted by total amount to enable data skipping on amount filters."""

from bisect import bisect_right
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.common import sum_columns
from tripflow.schemas import MONEY
from tripflow.sources.filesystem import join_path
from tripflow.sources.sinks import write_table
from tripflow.sources.tables import read_trips, table_path
from tripflow.sources.workspace import create_scratch_folder

_CENT = Decimal("0.01")
_MAX_AMOUNT = (10**MONEY.precision - 1) * _CENT
_BAND = "amount_band"
# A trip's band index is the number of these boundaries that its total_amount exceeds.
_BAND_EDGES = (10, 20, 50, 100, 200)


def store_by_amount(
    trips: DataFrame, store_dir: str, rows_per_block: int = 100_000
) -> DataFrame:
    """Write all trips partitioned by ``total_amount`` band, with row groups that each cover a narrow range.

    Sorting within partitions allows nearly as much data skipping as a global sort, with a single
    scan, no shuffle and no skew from frequent amounts. Returns the stored table.
    """
    band = sum_columns(
        [F.when(F.col("total_amount") > edge, 1).otherwise(0) for edge in _BAND_EDGES]
    )
    sorted_trips = trips.withColumn(_BAND, band).sortWithinPartitions(
        _BAND, "total_amount"
    )
    return write_table(
        sorted_trips,
        store_dir,
        [_BAND],
        options={"parquet.block.row.count.limit": rows_per_block},
    )


def search_store(trips: DataFrame, threshold: Decimal | float) -> DataFrame:
    """Apply ``filter_above_amount`` to a table written by ``store_by_amount``, pruning lower-band partitions."""
    return filter_above_amount(
        trips.filter(F.col(_BAND) >= bisect_right(_BAND_EDGES, threshold)), threshold
    ).drop(_BAND)


def filter_above_amount(trips: DataFrame, threshold: Decimal | float) -> DataFrame:
    """Return trips whose ``total_amount`` is strictly above the threshold.

    The threshold is first rounded down to whole cents. Comparing against a double or a higher-scale
    decimal would make Spark cast the column, preventing Parquet predicate pushdown.
    """
    lower_bound = min(Decimal(str(threshold)), _MAX_AMOUNT)
    if lower_bound < -_MAX_AMOUNT:
        return trips.filter(F.isnotnull("total_amount"))
    return trips.filter(
        F.col("total_amount")
        > F.lit(lower_bound.quantize(_CENT, ROUND_FLOOR)).cast(MONEY)
    )


def run_high_amount_scan(
    spark: SparkSession, trips_path: str, target_dir: str, threshold: float = 100
) -> DataFrame:
    """Write trips partitioned by amount band to a new directory and return those above the threshold."""
    return search_store(
        store_by_amount(read_trips(spark, trips_path), target_dir), threshold
    )


def high_amount_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with ``total_amount`` above 100, read from a copy partitioned and sorted by amount."""
    store_dir = join_path(create_scratch_folder(spark, "store"), "by_amount")
    return run_high_amount_scan(spark, table_path(data_dir, "trips"), store_dir)
