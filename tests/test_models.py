"""Tests for models: holdout accuracy, target leakage and handling of degenerate input."""

import math
import random
import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    ZONE_ROWS,
    row_multiset,
    make_df,
    make_gps_trip,
    query_duckdb,
    rows,
    trip,
)
from tripflow.operators.outliers import InlierProfile
from tripflow.plans.models.anomalies import score_anomalies, trip_anomaly_scores
from tripflow.plans.models.duration import (
    prepare_model_trips,
    predict_later_durations,
    trip_duration_model,
)
from tripflow.plans.models.forecast import backtest_forecast, zone_demand_forecast
from tripflow.plans.models.staging_points import cluster_pickups, pickup_clusters
from tripflow.plans.models.tariff import fit_tariffs
from tripflow.plans.models.tipping import generous_tip_model, predict_later_tips
from tripflow.schemas import TRIPS_SCHEMA, TRIPS_GPS_SCHEMA, ZONES_SCHEMA
from tripflow.sources.tables import load_table

CUTOFF_DATE = date(2024, 4, 1)
CUTOFF_TIME = datetime(2024, 4, 1)


@pytest.fixture
def zones(spark):
    """Return a raw zone lookup with one duplicate key and one null key."""
    return make_df(
        spark,
        ZONES_SCHEMA,
        [*ZONE_ROWS, ZONE_ROWS[0], (None, "North", "Keyless", None)],
    )


def test_fit_tariffs_recovers_exact_coefficients_and_returns_null_when_collinear(spark):
    def make_metered_trip(vendor, miles, minutes):
        fare = Decimal(f"{3 + 2.5 * miles + 0.4 * minutes:.2f}")
        return trip(
            minutes=minutes, vendorid=vendor, trip_distance=miles, fare_amount=fare
        )

    trips = [make_metered_trip(None, 1 + i % 7, 5 + i) for i in range(30)]
    trips += [make_metered_trip(1, 0.1 * i, 3 * i) for i in range(1, 31)]
    trips += [make_metered_trip(2, 0.1, 5 + i) for i in range(30)]
    trips += [make_metered_trip(6, 1 + i % 7, 5 + i) for i in range(29)]
    trips += [
        trip(vendorid=6, ratecodeid=2),
        trip(vendorid=6, minutes=181),
        trip(vendorid=6, trip_distance=math.nan),
    ]
    fits = {
        vendor: fit
        for vendor, *fit in rows(fit_tariffs(make_df(spark, TRIPS_SCHEMA, trips)))
    }
    null_fit = [30, None, None, None, None]
    assert fits == {
        None: pytest.approx([30, 3, 2.5, 0.4, 0], abs=1e-6),
        1: null_fit,
        2: null_fit,
    }


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_centroids_match_cluster_means_and_outperform_latitude_bands(
    spark, data_root, size
):
    query = """SELECT pickup_longitude, pickup_latitude FROM trips_gps WHERE pickup_longitude <> 0
        AND pickup_latitude <> 0 AND abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90"""
    points = query_duckdb(data_root / size, query).to_pandas().to_numpy()
    median_point = [statistics.median_low(axis) for axis in points.T]
    scale = [math.cos(math.radians(median_point[1])), 1]
    points = points[(abs(points - median_point) <= 0.5).all(axis=1)] * scale

    clusters = sorted(rows(pickup_clusters(spark, str(data_root / size))))
    assert [row[0] for row in sorted(clusters, key=lambda row: row[1:3])] == list(
        range(1, 9)
    )
    centroids = np.array([row[1:3] for row in clusters]) * scale
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    assert np.bincount(labels).tolist() == [row[3] for row in clusters]
    assert all(
        np.linalg.norm(points[labels == index].mean(axis=0) - centroids[index]) <= 0.002
        for index in range(8)
    )
    bands = np.array_split(points[points[:, 1].argsort()], 8)
    assert (
        squared_distances.min(axis=1).sum()
        <= sum(np.square(band - band.mean(axis=0)).sum() for band in bands) / 2
    )


def test_each_distinct_point_is_a_centroid_when_fewer_than_k(spark):
    points = [(-41.3, 36.2)] * 5 + [(-41.3, 36.2 + 1e-9), (-41.1, 36.3), (-41.1, 36.3)]
    ignored = [(0.0, 36.2), (10.0, 10.0), (math.nan, 36.2)]
    actual = rows(
        cluster_pickups(
            make_df(
                spark,
                TRIPS_GPS_SCHEMA,
                [make_gps_trip(at=point) for point in points + ignored],
            )
        )
    )
    expected = [(1, -41.3, 36.2, 5), (2, -41.3, 36.2 + 1e-9, 1), (3, -41.1, 36.3, 2)]
    assert actual == [pytest.approx(row, abs=1e-12) for row in expected]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_duration_model_outperforms_linear_baseline_on_holdout(spark, data_root, size):
    data_dir = str(data_root / size)
    trips_pdf = (
        prepare_model_trips(load_table(spark, data_dir, "trips_gps"))
        .toArrow()
        .to_pandas()
    )
    train_pdf = trips_pdf[trips_pdf["tpep_pickup_datetime"] < "2015-10-01"]
    test_pdf = trip_duration_model(spark, data_dir).toArrow().to_pandas()
    assert len(train_pdf) + len(test_pdf) == len(trips_pdf)
    baseline = np.polyval(
        np.polyfit(train_pdf["distance_km"], train_pdf["duration_min"], 1),
        test_pdf["distance_km"],
    )
    mae_ratio = (test_pdf["predicted_min"] - test_pdf["duration_min"]).abs().mean() / (
        baseline - test_pdf["duration_min"]
    ).abs().mean()
    assert (test_pdf["predicted_min"] > 0).all() and mae_ratio <= 0.8


def test_duration_model_has_no_target_leakage_and_requires_training_rows(spark):
    test_trips = [
        make_gps_trip(CUTOFF_TIME, 5),
        make_gps_trip(CUTOFF_TIME, 170, fare_amount=None),
        make_gps_trip(CUTOFF_TIME, 181),
        make_gps_trip(CUTOFF_TIME, km=0),
    ]
    untrained_df = predict_later_durations(
        make_df(spark, TRIPS_GPS_SCHEMA, test_trips), CUTOFF_DATE
    )
    assert row_multiset(
        untrained_df.select("duration_min", "predicted_min")
    ) == row_multiset([(5, None), (170, None)])
    trained_df = predict_later_durations(
        make_df(spark, TRIPS_GPS_SCHEMA, [make_gps_trip(minutes=20), *test_trips]),
        CUTOFF_DATE,
    )
    assert [row[-1] for row in rows(trained_df)] == pytest.approx([20, 20])


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_tip_model_meets_auc_threshold_and_is_calibrated_on_holdout(
    spark, data_root, size
):
    test_pdf = generous_tip_model(spark, str(data_root / size)).toArrow().to_pandas()
    query = """SELECT count(*) AS trips, count(*) FILTER (5 * tip_amount >= fare_amount) AS generous FROM trips
        WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0 AND tpep_pickup_datetime >= '2024-10-01'"""
    positive_count = test_pdf["generous"].sum()
    assert query_duckdb(data_root / size, query).to_pylist() == [
        {"trips": len(test_pdf), "generous": positive_count}
    ]
    rank_sum = test_pdf["probability"].rank()[test_pdf["generous"]].sum()
    auc = (rank_sum - positive_count * (positive_count + 1) / 2) / (
        positive_count * (len(test_pdf) - positive_count)
    )
    assert test_pdf["probability"].between(0, 1).all() and auc >= 0.62
    assert test_pdf["probability"].mean() == pytest.approx(
        test_pdf["generous"].mean(), abs=0.05
    )


@pytest.mark.parametrize("earlier_tips", [[], [0], [5], [0, 5, 5]], ids=str)
def test_tip_model_has_no_target_leakage_and_handles_missing_values(
    spark, zones, earlier_tips
):
    train_trips = [trip(tip_amount=Decimal(tip)) for tip in earlier_tips]
    test_trips = [
        trip(CUTOFF_TIME),
        trip(CUTOFF_TIME, tip_amount=Decimal("1.99"), total_amount=None),
        trip(CUTOFF_TIME, payment_type=2),
    ]
    test_trips += [
        trip(
            CUTOFF_TIME + timedelta(hours=1),
            route=(None, 99),
            vendorid=None,
            passenger_count=None,
        )
    ]
    scored_df = predict_later_tips(
        make_df(spark, TRIPS_SCHEMA, train_trips + test_trips), zones, CUTOFF_DATE
    ).orderBy("pickup_time", "generous")
    labels, probabilities = zip(*rows(scored_df.select("generous", "probability")))
    assert labels == (False, True, True) and probabilities[0] == probabilities[1]
    assert all(
        0 <= value <= 1 if train_trips else value is None for value in probabilities
    )


@pytest.mark.parametrize(
    ("size", "limit"), [("sf0.001", 1.1), ("sf0.01", 1.1), ("sf0.1", 0.85)]
)
def test_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, data_root, size, limit
):
    query = """SELECT locationid AS location_id, count(pulocationid) / 335 AS flat FROM zones LEFT JOIN trips
        ON pulocationid = locationid AND tpep_pickup_datetime >= '2024-01-01' AND tpep_pickup_datetime < '2024-12-01'
        GROUP BY ALL"""
    baseline_pdf = query_duckdb(data_root / size, query).to_pandas()
    forecast_pdf = (
        zone_demand_forecast(spark, str(data_root / size))
        .toArrow()
        .to_pandas()
        .merge(baseline_pdf)
    )
    assert (
        len(forecast_pdf) == 14 * len(baseline_pdf)
        and (forecast_pdf["predicted_pickups"] >= 0).all()
    )
    actual = forecast_pdf["actual_pickups"]
    model_error, baseline_error = (
        np.linalg.norm(forecast_pdf[name] - actual)
        for name in ("predicted_pickups", "flat")
    )
    assert model_error <= limit * baseline_error


def test_forecast_covers_every_zone_and_uses_only_training_window(spark, zones):
    history = [trip(NOON + timedelta(days=day)) for day in range(20)] + [
        trip(route=(99, 1)),
        trip(None),
    ]
    out_of_window = [trip(CUTOFF_TIME)] * 9 + [
        trip(CUTOFF_TIME + timedelta(days=2)),
        trip(datetime(2024, 2, 29, 23)),
    ]
    history_forecast, full_forecast = (
        sorted(
            rows(
                backtest_forecast(
                    make_df(spark, TRIPS_SCHEMA, trips),
                    zones,
                    date(2024, 3, 1),
                    date(2024, 3, 31),
                    2,
                )
            )
        )
        for trips in (history, history + out_of_window)
    )
    assert [row[3] for row in history_forecast] == [row[3] for row in full_forecast]
    assert [row[:3] for row in full_forecast[:2]] == [
        (1, CUTOFF_DATE, 9),
        (1, date(2024, 4, 2), 0),
    ]
    assert [row[3] for row in full_forecast] == [
        pytest.approx(20 / 31, rel=0.1)
    ] * 2 + [0] * 14


def test_scores_are_mahalanobis_distances_over_non_null_features(spark):
    mean = np.array([1.0, 2.0, 3.0])
    covariance = np.array([[1, 0.8, 0.5], [0.8, 2, 0.3], [0.5, 0.3, 1]])
    values = [(1.0, 2.0, 9.0), (4.0, None, 3.5), (None, 0.0, None), (None, None, None)]
    scored_df = InlierProfile(["a", "b", "c"], mean, covariance).score(
        make_df(spark, "a double, b double, c double", values)
    )
    expected = []
    for row in np.array(values[:3], dtype=float):
        observed = ~np.isnan(row)
        delta = (row - mean)[observed]
        expected.append(
            math.sqrt(
                delta
                @ np.linalg.solve(covariance[np.ix_(observed, observed)], delta)
                / observed.sum()
            )
        )
    assert rows(scored_df.select("score", "oddest")) == [
        *zip(map(pytest.approx, expected), "cab"),
        (None, None),
    ]


def test_trips_with_inconsistent_features_are_flagged_as_anomalies(spark):
    rng = random.Random(10)

    def make_random_trip(km, **overrides):
        fare = Decimal(f"{3 + 2 * km * rng.uniform(0.9, 1.1):.2f}")
        defaults = {
            "minutes": 3 + 2.5 * km * rng.uniform(0.7, 1.3),
            "trip_distance": 0.8 * km * rng.uniform(0.9, 1.1),
        }
        total = (fare * Decimal(rng.uniform(1, 1.3))).quantize(fare)
        return make_gps_trip(
            km=km, **defaults | {"fare_amount": fare, "total_amount": total} | overrides
        )

    trips = [make_random_trip(rng.uniform(1, 20)) for _ in range(600)] + [
        make_random_trip(5, vendorid=2, pickup_latitude=0.0)
    ]
    anomalies = {
        "duration_min": make_random_trip(18, minutes=4),
        "fare_amount": make_random_trip(1.5, fare_amount=Decimal(40)),
        "trip_distance": make_random_trip(2, trip_distance=15.0),
        "total_amount": make_random_trip(5, total_amount=Decimal(-14)),
        "distance_km": make_random_trip(5, dropoff_longitude=100.0),
    }
    scored_df = score_anomalies(
        make_df(
            spark,
            TRIPS_GPS_SCHEMA,
            trips + [row | {"vendorid": 9} for row in anomalies.values()] * 6,
        )
    )
    anomalies_df = scored_df.where("vendor_id = 9").select(
        "oddest_measure", "is_anomaly"
    )
    assert row_multiset(anomalies_df) == row_multiset(
        [(name, True) for name in anomalies] * 6
    )
    assert rows(
        scored_df.where("vendor_id = 2").select("distance_km", "is_anomaly")
    ) == [(None, False)]
    assert scored_df.where((F.col("vendor_id") == 1) & F.col("is_anomaly")).count() <= 6


def test_anomaly_model_detects_rule_based_outliers(spark, data_root):
    scored_df = trip_anomaly_scores(spark, str(data_root / "sf0.01"))
    rules = [
        "distance_km > 50",
        "duration_min <= 0",
        "duration_min >= 1000",
        "total_amount < 0",
        "trip_distance <= 0",
    ]
    rate_exprs = [
        F.avg(F.when(F.expr(rule), F.col("is_anomaly").cast("int")))
        for rule in ["true", *rules]
    ]
    anomaly_rate, *recall_per_rule = scored_df.agg(*rate_exprs).first()
    assert anomaly_rate < 0.08 and min(recall_per_rule) > 0.95
