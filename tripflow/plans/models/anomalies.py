"""Compute anomaly scores for GPS trips against a baseline fitted to the same data.

Unlike fixed thresholds, this detects multivariate outliers: values that are normal individually but
not in combination, such as an airport fare for a three-block trip.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.common import is_finite
from tripflow.functions.geo import has_position
from tripflow.functions.trips import pickup_time, trip_km, trip_minutes, vendor_id
from tripflow.operators.outliers import compute_outlier_bounds, fit_inlier_profile
from tripflow.schemas import COORDINATE_COLUMNS
from tripflow.sources.tables import load_table
from tripflow.sources.workspace import stage

# Measures to score, each mapped to the scale below which differences are negligible.
_MEASURE_SCALES = {
    "trip_distance": 0.5,
    "distance_km": 0.5,
    "duration_min": 2.0,
    "fare_amount": 1.0,
    "total_amount": 1.0,
}
_SCALED_PREFIX = "scaled_"


def score_anomalies(trips_gps: DataFrame) -> DataFrame:
    """Return each trip's measures with ``anomaly_score``, ``is_anomaly`` and ``oddest_measure``.

    A typical trip scores about 1, and scores above the upper outlier bound are anomalies. Each trip
    is scored on its available measures. All three output columns are null if it has none, or if no
    trip is complete enough to fit the baseline.
    """
    measures = trips_gps.select(
        vendor_id(),
        pickup_time(),
        "trip_distance",
        F.when(has_position(*COORDINATE_COLUMNS), trip_km()).alias("distance_km"),
        trip_minutes().alias("duration_min"),
        "fare_amount",
        "total_amount",
    )
    scaled_cols = {
        _SCALED_PREFIX + name: _signed_log_scale(name, scale)
        for name, scale in _MEASURE_SCALES.items()
    }
    trips = measures.withColumns(scaled_cols)
    features = stage(
        trips.select(*[F.col(name).cast("float") for name in scaled_cols]), "measures"
    )

    profile = fit_inlier_profile(features, list(scaled_cols))
    if profile is None:
        scored = trips.withColumns(
            {"score": F.lit(None).cast("double"), "oddest": F.lit(None).cast("string")}
        )
        threshold = 0.0
    else:
        scored = profile.score(trips)
        _, threshold = compute_outlier_bounds(profile.score(features), ["score"])[
            "score"
        ]
    return scored.select(
        *measures.columns,
        F.col("score").alias("anomaly_score"),
        (F.col("score") > threshold).alias("is_anomaly"),
        F.replace("oddest", F.lit(_SCALED_PREFIX)).alias("oddest_measure"),
    )


def _signed_log_scale(measure: str, scale: float) -> Column:
    """Apply a signed log transform, which unlike a plain log is defined for zero and negative values."""
    value = F.col(measure).cast("double")
    return F.when(
        is_finite(value),
        F.signum(value) * (F.log(F.abs(value) + scale) - F.log(F.lit(scale))),
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score from each GPS trip's distance, duration and charges."""
    return score_anomalies(load_table(spark, data_dir, "trips_gps"))
