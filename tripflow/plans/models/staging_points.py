"""Cluster pickup locations to find staging points for cabs."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import is_valid_position
from tripflow.operators.kmeans import Centre, fit_centres
from tripflow.operators.quantiles import table_medians
from tripflow.operators.summaries import from_arrays
from tripflow.schemas import PICKUP_POINT
from tripflow.sources.tables import load_table

# A cluster centre has converged once it is within about 50 m of the mean of its pickups.
_TOLERANCE_DEGREES = 0.0005


def cluster_pickups(
    trips_gps: DataFrame, k: int = 8, radius_degrees: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return ``k`` k-means centres, numbered from west to east, with each cluster's pickup count.

    Only pickups within ``radius_degrees`` of the median longitude and latitude are used, since
    distant GPS outliers would otherwise form their own clusters.
    """
    centres = sorted(
        _find_centres(
            trips_gps.filter(is_valid_position(*PICKUP_POINT)), k, radius_degrees, seed
        )
    )
    return from_arrays(
        trips_gps.sparkSession,
        cluster_id=np.arange(1, len(centres) + 1, dtype="int32"),
        centre_longitude=np.array([centre.x for centre in centres], dtype="float64"),
        centre_latitude=np.array([centre.y for centre in centres], dtype="float64"),
        pickups=np.array([centre.points for centre in centres], dtype="int64"),
    )


def _find_centres(pickups: DataFrame, k: int, radius: float, seed: int) -> list[Centre]:
    lon_col, lat_col = PICKUP_POINT
    medians = table_medians(pickups, {lon_col: (-180.0, 180.0), lat_col: (-90.0, 90.0)})
    if not medians:
        return []
    lon_offset = F.col(lon_col) - medians[lon_col]
    lat_offset = F.col(lat_col) - medians[lat_col]
    # Length of a degree of longitude relative to a degree of latitude.
    lon_scale = math.cos(math.radians(medians[lat_col]))
    nearby = pickups.filter(
        (F.abs(lon_offset) <= radius) & (F.abs(lat_offset) <= radius)
    )
    points = nearby.select((lon_offset * lon_scale).alias("x"), lat_offset.alias("y"))
    return [
        Centre(
            centre.x / lon_scale + medians[lon_col],
            centre.y + medians[lat_col],
            centre.points,
        )
        for centre in fit_centres(points, k, 2 * radius, _TOLERANCE_DEGREES, seed)
    ]


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight pickup cluster centres to use as staging points for cabs."""
    return cluster_pickups(load_table(spark, data_dir, "trips_gps"))
