"""Predict a trip's duration from its endpoints and pickup time.

Traffic has a multiplicative effect on duration, so the model is linear in log duration. This also
makes it estimate the typical duration rather than a mean skewed by the slowest trips.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.common import sum_columns
from tripflow.functions.times import day_start
from tripflow.functions.trips import (
    MODEL_DURATION_RANGE_MINUTES,
    pickup_time,
    trip_km,
    trip_minutes,
    has_valid_endpoints,
    vendor_id,
    within_bounds,
)
from tripflow.operators.columns import compute_once
from tripflow.schemas import COORDINATE_COLUMNS, PICKUP_TIME
from tripflow.sources.tables import load_table
from tripflow.sources.workspace import checkpoint

# Linear spline knots: distances at which speed may change, as longer trips use faster roads.
_KNOTS_KM = (0.25, 0.5, 1, 2, 4, 8, 16)
# Number of heading bins over 180 degrees; a street grid makes some headings slower.
_HEADING_SECTORS = 12
_DISTANCE_BANDS_PER_LOG = 4
# Ridge penalty, expressed as a number of pseudo-observations that shrink each weight towards zero.
_PRIOR_TRIPS = 1.0


@dataclass(frozen=True)
class DurationModel:
    """Fitted model coefficients, stored as plain numbers so they are JSON-serializable."""

    intercept: float
    weights: tuple[float, ...]

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_min``. Trips must have valid endpoints, a pickup time and a positive ``distance_km``."""
        log_minutes = (
            sum_columns(
                term * weight for term, weight in zip(_regression_terms(), self.weights)
            )
            + self.intercept
        )
        min_minutes, max_minutes = (
            F.lit(float(minutes)) for minutes in MODEL_DURATION_RANGE_MINUTES
        )
        minutes = F.least(F.greatest(F.exp(log_minutes), min_minutes), max_minutes)
        return _with_features(trips).select(
            *trips.columns, minutes.alias("predicted_min")
        )


def prepare_model_trips(trips_gps: DataFrame) -> DataFrame:
    """Add ``distance_km`` and ``duration_min``, and filter out implausible trips."""
    trips = compute_once(
        trips_gps.filter(has_valid_endpoints()),
        distance_km=trip_km(),
        duration_min=trip_minutes(),
    )
    return trips.filter(
        within_bounds() & F.col("duration_min").between(*MODEL_DURATION_RANGE_MINUTES)
    )


def fit_duration_model(trips: DataFrame) -> DurationModel | None:
    """Fit the model to the output of ``prepare_model_trips``, or return None if it is empty.

    Trips are aggregated to one weighted mean per hour, weekday, heading sector and distance band,
    which bounds the number of rows in the regression.
    """
    distance_band = F.floor(F.col("log_km") * _DISTANCE_BANDS_PER_LOG)
    groups = checkpoint(
        _with_features(trips)
        .groupBy("hour", "weekday", "sector", distance_band)
        .agg(
            F.count("*").alias("trips"),
            F.avg("log_km").alias("log_km"),
            F.avg(F.log("duration_min")).alias("label"),
        )
    )
    trip_count = groups.agg(F.sum("trips")).first()[0]
    if not trip_count:
        return None
    regression = LinearRegression(
        weightCol="trips", solver="normal", standardization=False
    )
    training_data = groups.withColumn(
        "features", array_to_vector(F.array(*_regression_terms()))
    )
    model = regression.setRegParam(_PRIOR_TRIPS / trip_count).fit(training_data)
    return DurationModel(model.intercept, tuple(model.coefficients.toArray().tolist()))


def _with_features(trips: DataFrame) -> DataFrame:
    lon1, lat1, lon2, lat2 = (F.col(name) for name in COORDINATE_COLUMNS)
    heading = F.atan2(lat2 - lat1, (lon2 - lon1) * F.cos(F.radians(lat1)))
    return compute_once(
        trips,
        log_km=F.log("distance_km"),
        hour=F.hour(PICKUP_TIME),
        weekday=F.weekday(PICKUP_TIME),
        sector=F.pmod(
            F.floor(heading * (_HEADING_SECTORS / math.pi)), _HEADING_SECTORS
        ),
    )


def _regression_terms() -> list[Column]:
    hinge_terms = [f"greatest(log_km - ln({km}), 0)" for km in _KNOTS_KM]
    cardinalities = {"hour": 24, "weekday": 7, "sector": _HEADING_SECTORS}
    indicators = [
        f"double({name} = {value})"
        for name, size in cardinalities.items()
        for value in range(size)
    ]
    return [F.expr(term) for term in ["log_km", *hinge_terms, *indicators]]


def predict_later_durations(trips_gps: DataFrame, split_date: date) -> DataFrame:
    """Train on trips before ``split_date`` and predict the rest. Predictions are null without training data."""
    is_train = F.col(PICKUP_TIME) < day_start(split_date)
    model = fit_duration_model(prepare_model_trips(trips_gps.filter(is_train)))
    holdout = prepare_model_trips(trips_gps.filter(~is_train))
    scored = (
        model.predict(holdout)
        if model
        else holdout.withColumn("predicted_min", F.lit(None).cast("double"))
    )
    return scored.select(
        vendor_id(), pickup_time(), "distance_km", "duration_min", "predicted_min"
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, split_date: date = date(2015, 10, 1)
) -> DataFrame:
    """Train a duration model on GPS trips before ``split_date`` and predict durations from that date onwards."""
    return predict_later_durations(load_table(spark, data_dir, "trips_gps"), split_date)
