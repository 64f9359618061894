"""Traffic within boroughs and between zones. Excludes trips with a null or unmatched pickup or dropoff zone ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.common import ColumnOrName
from tripflow.functions.trips import is_known_borough, sum_aggregates
from tripflow.operators.joins import JoinStrategy
from tripflow.operators.ranking import top_rows
from tripflow.operators.zones import count_routes
from tripflow.schemas import ROUTE_KEYS
from tripflow.sources.sinks import write_csv_report, get_run_folder
from tripflow.sources.tables import load_tables, read_trips, read_zones, table_path
from tripflow.sources.workspace import create_scratch_folder


def count_within_boroughs(
    trips: DataFrame, zones: DataFrame, strategy: JoinStrategy = "auto"
) -> DataFrame:
    """Count the trips that both start and end in each borough, excluding placeholder boroughs."""
    is_intra_borough = (
        F.col("pickup_borough") == F.col("dropoff_borough")
    ) & is_known_borough("pickup_borough")
    routes = count_routes(trips, zones, strategy).filter(is_intra_borough)
    return routes.groupBy(F.col("pickup_borough").alias("borough")).agg(
        *sum_aggregates("total_trips")
    )


def count_zone_pairs(
    trips: DataFrame, zones: DataFrame, strategy: JoinStrategy = "auto"
) -> DataFrame:
    """Count trips per directed pair of different zone names. Only the pickup borough must be known.

    Zones are grouped by name, so IDs that share a name are combined and trips between them are excluded.
    """
    is_valid_pair = (F.col("pickup_zone") != F.col("dropoff_zone")) & is_known_borough(
        "pickup_borough"
    )
    routes = count_routes(trips, zones, strategy).filter(is_valid_pair)
    return routes.groupBy("pickup_zone", "dropoff_zone").agg(
        *sum_aggregates("total_trips")
    )


def busiest_zone_pairs(trips: DataFrame, zones: DataFrame, k: int = 4) -> DataFrame:
    """Return the top ``k`` pairs from ``count_zone_pairs`` by trip count, breaking ties by zone name."""
    pairs = count_zone_pairs(trips, zones)
    return top_rows(pairs, _zone_pair_ordering(), k).select("place", *pairs.columns)


def _zone_pair_ordering() -> list[ColumnOrName]:
    return [F.desc("total_trips"), "pickup_zone", "dropoff_zone"]


def run_intra_borough_trips(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output_dir: str,
    run_id: str | None = None,
) -> DataFrame:
    """Write intra-borough trip counts to CSV, busiest first. Overwrites the run directory."""
    report = count_within_boroughs(
        read_trips(spark, trips_path, ROUTE_KEYS), read_zones(spark, zones_path)
    )
    run_dir = get_run_folder(spark, output_dir, "intra_borough_trips", run_id)
    return write_csv_report(
        report, run_dir, [F.desc("total_trips"), "borough"], overwrite=True
    )


def run_zone_pair_flows(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output_dir: str,
    run_id: str | None = None,
) -> DataFrame:
    """Write trip counts per zone pair to CSV, busiest first. Overwrites the run directory."""
    report = count_zone_pairs(
        read_trips(spark, trips_path, ROUTE_KEYS), read_zones(spark, zones_path)
    )
    run_dir = get_run_folder(spark, output_dir, "zone_pair_flows", run_id)
    return write_csv_report(report, run_dir, _zone_pair_ordering(), overwrite=True)


def intra_borough_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that start and end in the same borough."""
    source_paths = table_path(data_dir, "trips"), table_path(data_dir, "zones")
    return run_intra_borough_trips(
        spark, *source_paths, create_scratch_folder(spark, "report")
    )


def intra_borough_trips_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that start and end in the same borough, directly from the raw CSV files."""
    source_paths = table_path(data_dir, "trips_csv"), table_path(data_dir, "zones_csv")
    return run_intra_borough_trips(
        spark, *source_paths, create_scratch_folder(spark, "report")
    )


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per directed pair of different zone names."""
    source_paths = table_path(data_dir, "trips"), table_path(data_dir, "zones")
    return run_zone_pair_flows(
        spark, *source_paths, create_scratch_folder(spark, "report")
    )


def zone_pair_flows_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per directed pair of different zone names, directly from the raw CSV files."""
    source_paths = table_path(data_dir, "trips_csv"), table_path(data_dir, "zones_csv")
    return run_zone_pair_flows(
        spark, *source_paths, create_scratch_folder(spark, "report")
    )


def top_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four busiest directed pairs of different zone names."""
    return busiest_zone_pairs(*load_tables(spark, data_dir, "trips", "zones"))
