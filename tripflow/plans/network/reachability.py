"""Shortest travel times from the busiest grid cell to every reachable cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import cell_id, unpack_cell_id
from tripflow.functions.trips import has_valid_endpoints
from tripflow.operators.graphs import shortest_path_costs
from tripflow.operators.quantiles import lower_median
from tripflow.plans.routes.travel_times import with_plausible_duration
from tripflow.schemas import DROPOFF_POINT, PICKUP_POINT
from tripflow.sources.tables import load_table
from tripflow.sources.workspace import stage


def build_cell_edges(trips_gps: DataFrame, cells_per_degree: int) -> DataFrame:
    """Build one edge per ordered pair of distinct cells, with its ``row_count`` and median seconds as ``length``."""
    cell_trips = with_plausible_duration(
        trips_gps.filter(has_valid_endpoints())
    ).select(
        cell_id(*PICKUP_POINT, cells_per_degree).alias("source"),
        cell_id(*DROPOFF_POINT, cells_per_degree).alias("target"),
        "seconds",
    )
    medians = lower_median(
        cell_trips.filter(F.col("source") != F.col("target")),
        ["source", "target"],
        "seconds",
    )
    return medians.withColumnRenamed("median", "length")


def seconds_from_hub(trips_gps: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Compute the shortest-path travel time from the cell with the most departures to each reachable cell."""
    edges = stage(build_cell_edges(trips_gps, cells_per_degree), "edges")
    departures = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("row_count").alias("trips")
    )
    hub = (
        departures.orderBy(F.desc("trips"), "node")
        .limit(1)
        .withColumn("cost", F.lit(0))
    )
    return shortest_path_costs(edges, hub).select(
        *unpack_cell_id("node"), F.col("cost").alias("travel_seconds")
    )


def travel_time_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times from the busiest grid cell using observed trip durations."""
    return seconds_from_hub(load_table(spark, data_dir, "trips_gps"))
