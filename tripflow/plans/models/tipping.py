"""Predict which card-paid trips receive a generous tip (at least 20% of the fare)."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.money import to_cents
from tripflow.functions.times import day_start
from tripflow.functions.trips import has_recorded_tip, pickup_time, vendor_id
from tripflow.operators.joins import lookup_join
from tripflow.schemas import PICKUP_KEY, PICKUP_TIME
from tripflow.sources.tables import load_tables
from tripflow.sources.workspace import checkpoint

# All features are categorical and known before the tip is paid. Borough is a fallback for zones with sparse data.
_FEATURES = [
    "vendorid",
    PICKUP_KEY,
    "pickup_borough",
    "passenger_count",
    "hour",
    "fare_band",
]
_FARE_BANDS_PER_LOG = 3
_HASHED_FEATURES = 1 << 14
_RIDGE_PENALTY = 0.01


def label_trips(trips: DataFrame) -> DataFrame:
    """Filter to trips with a recorded tip and add the boolean ``generous`` label."""
    is_generous = to_cents("tip_amount") * 5 >= to_cents("fare_amount")
    return trips.filter(has_recorded_tip()).withColumn("generous", is_generous)


def fit_tip_model(trips: DataFrame, zones: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the output of ``label_trips``, or return None if it is empty.

    Trips with identical features and label are aggregated into one weighted row, which gives the same fit
    with less data per optimizer iteration. Feature hashing handles nulls and unseen categories.
    """
    label = F.col("generous").cast("double").alias("label")
    weighted = checkpoint(
        _with_features(trips, zones)
        .groupBy(*_FEATURES, label)
        .agg(F.count("*").alias("trips"))
    )
    if weighted.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="trips",
        regParam=_RIDGE_PENALTY,
        tol=1e-4,
        rawPredictionCol="",
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted)


def score_tips(model: PipelineModel, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``probability`` of a generous tip to every trip."""
    scored = model.transform(_with_features(trips, zones))
    return scored.select(
        *trips.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def _with_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    fare_band = F.floor(F.log("fare_amount") * _FARE_BANDS_PER_LOG)
    boroughs = zones.groupBy(F.col("locationid").alias(PICKUP_KEY)).agg(
        F.min("borough").alias("pickup_borough")
    )
    enriched = lookup_join(trips, boroughs, [PICKUP_KEY], "left")
    return enriched.withColumns({"hour": F.hour(PICKUP_TIME), "fare_band": fare_band})


def predict_later_tips(
    trips: DataFrame, zones: DataFrame, split_date: date
) -> DataFrame:
    """Train on trips before ``split_date`` and score those on or after it. Scores are null without training data."""
    is_train = F.col(PICKUP_TIME) < day_start(split_date)
    model = fit_tip_model(label_trips(trips.filter(is_train)), zones)
    holdout = label_trips(trips.filter(~is_train))
    if model is None:
        scored = holdout.withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = score_tips(model, holdout, zones)
    pickup_location_id = F.col(PICKUP_KEY).alias("pickup_location_id")
    return scored.select(
        vendor_id(),
        pickup_time(),
        pickup_location_id,
        "fare_amount",
        "generous",
        "probability",
    )


def generous_tip_model(
    spark: SparkSession, data_dir: str, split_date: date = date(2024, 10, 1)
) -> DataFrame:
    """Train a generous-tip classifier on card-paid trips before ``split_date`` and score those on or after it."""
    return predict_later_tips(
        *load_tables(spark, data_dir, "trips", "zones"), split_date
    )
