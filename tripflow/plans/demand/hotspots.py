"""Pickup hotspots: the busiest grid cells per hour, and connected regions of dense cells."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.common import all_not_null
from tripflow.functions.geo import (
    cell_id,
    cell_id_offset,
    unpack_cell_id,
    is_valid_position,
)
from tripflow.functions.trips import mean_pickup_point, pickup_hour
from tripflow.operators.graphs import connected_components
from tripflow.operators.ranking import top_per_group
from tripflow.schemas import PICKUP_POINT, PICKUP_TIME
from tripflow.sources.tables import load_table
from tripflow.sources.workspace import checkpoint

# Four of a cell's eight neighbours; edges are undirected, so the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def busiest_cells_by_hour(
    trips_gps: DataFrame, k: int = 10, cells_per_degree: int = 200
) -> DataFrame:
    """Return the top ``k`` cells by pickup count for each hour of day, with their mean pickup points."""
    cells = (
        trips_gps.filter(all_not_null(PICKUP_TIME) & is_valid_position(*PICKUP_POINT))
        .groupBy(pickup_hour(), cell_id(*PICKUP_POINT, cells_per_degree).alias("cell"))
        .agg(F.count("*").alias("pickups"), *mean_pickup_point())
    )
    return top_per_group(cells, ["hour_of_day"], [F.desc("pickups"), "cell"], k).select(
        "hour_of_day",
        "place",
        *unpack_cell_id("cell"),
        "pickups",
        "avg_longitude",
        "avg_latitude",
    )


def find_dense_regions(
    trips_gps: DataFrame,
    cells_per_degree: int = 1000,
    one_in: int = 20_000,
    min_pickups: int = 2,
) -> DataFrame:
    """Label each dense cell with its region, a connected component of adjacent dense cells.

    A cell is dense if it has at least ``min_pickups`` and at least ``1 / one_in`` of all pickups, so there
    are at most ``one_in`` dense cells at any data volume. A region is identified by its smallest cell ID.
    """
    cells = checkpoint(
        trips_gps.filter(is_valid_position(*PICKUP_POINT))
        .groupBy(cell_id(*PICKUP_POINT, cells_per_degree).alias("node"))
        .agg(F.count("*").alias("pickups"))
    )
    total_pickups = cells.agg(F.sum("pickups")).first()[0] or 0
    dense_cells = cells.filter(
        (F.col("pickups") >= min_pickups) & (F.col("pickups") * one_in >= total_pickups)
    )

    neighbour_ids = F.array(
        *[F.col("node") + cell_id_offset(*offset) for offset in _NEIGHBOUR_OFFSETS]
    )
    edges = dense_cells.select(
        F.col("node").alias("source"), F.explode(neighbour_ids).alias("target")
    ).join(dense_cells.select(F.col("node").alias("target")), "target")
    region_window = Window.partitionBy("component")
    return dense_cells.join(connected_components(dense_cells, edges), "node").select(
        *unpack_cell_id("node"),
        "pickups",
        *unpack_cell_id("component", "region"),
        F.count("*").over(region_window).alias("region_cells"),
        F.sum("pickups").over(region_window).alias("region_pickups"),
    )


def hourly_pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten busiest grid cells for each hour of the day, with their mean pickup points."""
    return busiest_cells_by_hour(load_table(spark, data_dir, "trips_gps"))


def pickup_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find demand hotspots of any shape by clustering adjacent dense grid cells into regions."""
    return find_dense_regions(load_table(spark, data_dir, "trips_gps"))
