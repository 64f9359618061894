"""Convert aggregates whose size does not depend on the number of trips between Spark and NumPy.

An iterative solver on a few thousand aggregated rows takes milliseconds in memory, but one job per
iteration on a cluster. The aggregation that produces those rows always runs on Spark.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def to_arrays(summary: DataFrame, *columns: str) -> list[np.ndarray]:
    """Collect non-null numeric columns to the driver as NumPy arrays. ``summary`` must be bounded in size."""
    return [column.to_numpy() for column in summary.select(*columns).toArrow().columns]


def from_arrays(spark: SparkSession, **columns: np.ndarray) -> DataFrame:
    """Create a DataFrame from arrays of equal length."""
    return spark.createDataFrame(pa.table(columns))
