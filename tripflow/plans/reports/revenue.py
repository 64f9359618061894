"""Revenue per pickup borough, by charge type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.money import sum_money, sum_totals
from tripflow.operators.zones import attach_zone
from tripflow.schemas import PICKUP_KEY
from tripflow.sources.sinks import write_csv_report, get_run_folder
from tripflow.sources.tables import read_trips, read_zones, table_path
from tripflow.sources.workspace import create_scratch_folder

# Maps each report column to the source column it sums.
_CHARGES = {
    "fare": "fare_amount",
    "tips": "tip_amount",
    "tolls": "tolls_amount",
    "extras": "extra",
    "mta_tax": "mta_tax",
    "congestion": "congestion_surcharge",
    "airport_fee": "airport_fee",
    "total_revenue": "total_amount",
}


def revenue_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact charge totals per pickup borough, including placeholder and null boroughs.

    Totals are net of refunds. ``total_revenue`` is the amount charged and may differ from the sum
    of the other columns.
    """
    zone_totals = trips.groupBy(PICKUP_KEY).agg(
        *[sum_money(charge).alias(name) for name, charge in _CHARGES.items()]
    )
    by_borough = attach_zone(zone_totals, zones).groupBy(
        F.col("pickup_borough").alias("borough")
    )
    return by_borough.agg(*[sum_totals(name).alias(name) for name in _CHARGES])


def run_borough_revenue(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output_dir: str,
    run_id: str | None = None,
) -> DataFrame:
    """Write revenue per pickup borough to CSV, highest total first. Overwrites the run directory."""
    report = revenue_by_borough(
        read_trips(spark, trips_path), read_zones(spark, zones_path)
    )
    run_dir = get_run_folder(spark, output_dir, "borough_revenue", run_id)
    return write_csv_report(
        report, run_dir, [F.desc("total_revenue"), "borough"], overwrite=True
    )


def borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per pickup borough, by charge type."""
    source_paths = table_path(data_dir, "trips"), table_path(data_dir, "zones")
    return run_borough_revenue(
        spark, *source_paths, create_scratch_folder(spark, "report")
    )
