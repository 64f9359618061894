"""Estimate each vendor's effective tariff from the fares it charged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.codes import STANDARD_RATE
from tripflow.functions.trips import (
    MODEL_DURATION_RANGE_MINUTES,
    has_metered_distance,
    total_trips,
    trip_minutes,
    vendor_id,
)
from tripflow.operators.columns import compute_once
from tripflow.sources.tables import load_table

MAX_FARE = 500
# Distance and duration are treated as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit each vendor's base fare, per-mile rate and per-minute rate by least squares, and report the RMSE.

    Uses the plausible standard-rate trips of vendors with at least ``min_trips`` of them. The fit is
    solved in closed form from means and covariances aggregated in a single pass. If distance and duration
    are collinear or either is constant, there is no unique solution and the coefficients and RMSE are null.
    """
    fare = F.col("fare_amount")
    is_eligible = (
        (F.col("ratecodeid") == STANDARD_RATE)
        & (fare > 0)
        & (fare <= MAX_FARE)
        & has_metered_distance()
    )
    training_data = compute_once(
        trips.filter(is_eligible),
        miles=F.col("trip_distance"),
        minutes=trip_minutes(),
        fare=fare.cast("double"),
    ).filter(F.col("minutes").between(*MODEL_DURATION_RANGE_MINUTES))

    var_miles = F.var_pop("miles")
    var_minutes = F.var_pop("minutes")
    cov_features = F.covar_pop("miles", "minutes")
    cov_fare_miles = F.covar_pop("fare", "miles")
    cov_fare_minutes = F.covar_pop("fare", "minutes")
    determinant = var_miles * var_minutes - cov_features * cov_features
    has_variance = (F.min("miles") < F.max("miles")) & (
        F.min("minutes") < F.max("minutes")
    )
    divisor = F.when(
        has_variance
        & (determinant > var_miles * var_minutes * _COLLINEARITY_TOLERANCE),
        determinant,
    )

    per_mile = (
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_features
    ) / divisor
    per_minute = (
        cov_fare_minutes * var_miles - cov_fare_miles * cov_features
    ) / divisor
    base_fare = (
        F.avg("fare") - per_mile * F.avg("miles") - per_minute * F.avg("minutes")
    )
    residual_variance = (
        F.var_pop("fare") - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    tariffs = training_data.groupBy(vendor_id()).agg(
        total_trips(),
        base_fare.alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.sqrt(F.when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
            "rmse"
        ),
    )
    return tariffs.filter(F.col("total_trips") >= min_trips)


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's effective base fare, price per mile and price per minute."""
    return fit_tariffs(load_table(spark, data_dir, "trips"))
