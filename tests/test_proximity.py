"""Test the proximity search against a brute-force pairwise comparison."""

import math
import random
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    KM_PER_DEGREE,
    NOON,
    row_multiset,
    make_df,
    make_gps_trip,
    great_circle_km,
    collect_shuffle_metrics,
)
from tripflow.operators import proximity
from tripflow.operators.proximity import RIDE_COLUMNS, Reach, find_unmatched_rides
from tripflow.plans.demand.fleet import count_shareable
from tripflow.schemas import TRIPS_GPS_SCHEMA
from tripflow.sources.workspace import stage

RIDES_SCHEMA = ", ".join(
    f"{name} {'double' if index else 'timestamp_ntz'}"
    for index, name in enumerate(RIDE_COLUMNS)
)

# Centre longitude and latitude, then the maximum offset of generated rides on each axis, in degrees.
REGIONS = {
    "city": (-41.3, 36.2, 0.008, 0.006),
    "date line": (180.0, 0.0, 0.006, 0.006),
    "pole": (0.0, 89.996, 180.0, 0.004),
}


def brute_force_nearby_rides(rides, thresholds):
    def is_nearby(ride, other):
        return (
            abs(ride[0] - other[0]) <= timedelta(seconds=thresholds.seconds)
            and great_circle_km(*ride[1:3], *other[1:3]) <= thresholds.pickup_km
            and great_circle_km(*ride[3:], *other[3:]) <= thresholds.dropoff_km
        )

    distinct_rides = set(rides)
    return [
        ride
        for ride in distinct_rides
        if any(ride != other and is_nearby(ride, other) for other in distinct_rides)
    ]


@pytest.mark.parametrize("slot_rides", [1000, 1], ids=["quiet", "busy"])
@pytest.mark.parametrize("place", REGIONS)
def test_proximity_search_matches_brute_force(spark, place, slot_rides):
    rng, (longitude, latitude, lon_offset, lat_offset) = (
        random.Random(8),
        REGIONS[place],
    )

    def sample_point():
        return (
            longitude + rng.uniform(-lon_offset, lon_offset) + 180
        ) % 360 - 180, latitude + rng.uniform(-lat_offset, lat_offset)

    rides = [
        (
            NOON + timedelta(seconds=rng.uniform(0, 5000)),
            *sample_point(),
            *sample_point(),
        )
        for _ in range(400)
    ]
    rides += [
        (rides[0][0] + timedelta(microseconds=step), *rides[0][1:])
        for step in range(200)
    ] + rides[:50]
    expected_matches = brute_force_nearby_rides(rides, Reach())
    assert 300 < len(expected_matches) < 550
    unmatched_df = find_unmatched_rides(
        make_df(spark, RIDES_SCHEMA, set(rides)), Reach(), slot_rides
    )
    assert row_multiset(unmatched_df) == row_multiset(
        set(rides) - set(expected_matches)
    )


def test_thresholds_are_inclusive_and_duplicates_do_not_match(spark):
    cases = [
        (300, 0.1999, 0.4999, True),
        (300.000001, 0, 0, False),
        (0, 0.2001, 0, False),
        (0, 0, 0.5001, False),
        (0, 0, 0, False),
    ]
    rides, expected_matches = [], []
    for day, (seconds, pickup_km, dropoff_km, is_match) in enumerate(cases):
        start = NOON + timedelta(days=day, hours=11, minutes=58)
        shifted_coords = (
            -41.3,
            36.2 + pickup_km / KM_PER_DEGREE,
            -41.2,
            36.3 + dropoff_km / KM_PER_DEGREE,
        )
        pair = [
            (start, -41.3, 36.2, -41.2, 36.3),
            (start + timedelta(seconds=seconds), *shifted_coords),
        ]
        rides += pair
        expected_matches += pair * is_match
    assert row_multiset(
        find_unmatched_rides(make_df(spark, RIDES_SCHEMA, set(rides)), Reach())
    ) == row_multiset(set(rides) - set(expected_matches))


def test_rides_match_across_sparse_and_dense_time_bucket_boundaries(spark):
    rides = []
    for day, dense_hours in enumerate([(), (-1,), (1,), (-1, 1)]):
        boundary = datetime(2024, 3, 1 + day)
        offset_pairs = [
            (-300, 0),
            (-0.5, 299.5),
            (-300.5, 0),
            (-0.5, 300),
            (-20, -10),
            (10, 20),
            (-500, -250),
            (250, 500),
        ]
        for index, pair in enumerate(offset_pairs):
            rides += [
                (boundary + timedelta(seconds=seconds), 10.0 + index, 36.2, 10.0, 36.3)
                for seconds in pair
            ]
        for hour in dense_hours:
            rides += [
                (boundary + timedelta(hours=hour), 30.0 + index, 36.2, 10.0, 36.3)
                for index in range(30)
            ]
    expected = set(rides) - set(brute_force_nearby_rides(rides, Reach()))
    assert len(expected) == 4 * 4 + 4 * 30
    assert row_multiset(
        find_unmatched_rides(
            make_df(spark, RIDES_SCHEMA, rides), Reach(), slot_rides=20
        )
    ) == row_multiset(expected)


def test_rides_in_sparse_buckets_are_shuffled_once_before_replication(
    spark, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(
        proximity, "stage", lambda df, label: staged_dfs.append(df) or stage(df, label)
    )
    rides = [
        (NOON + timedelta(minutes=step), -41.3, 36.2 + step / 100, -41.2, 36.3)
        for step in range(1000)
    ]
    unmatched_df = find_unmatched_rides(
        stage(make_df(spark, RIDES_SCHEMA, rides), "rides"), Reach()
    )
    assert sum(
        count
        for df in [*staged_dfs, unmatched_df]
        for _, count in collect_shuffle_metrics(df)
    ) < 1.2 * len(rides)


def test_count_shareable_deduplicates_and_drops_rows_missing_time_or_coordinates(spark):
    invalid_trips = [
        make_gps_trip(None),
        make_gps_trip(at=(0.0, 0.0)),
        make_gps_trip(at=(math.nan, 36.2)),
        make_gps_trip(dropoff_latitude=None),
    ]
    start = datetime(2024, 3, 1, 23, 59)
    valid_trips = [
        make_gps_trip(start + timedelta(minutes=minutes), vendorid=None)
        for minutes in (0, 2, 60)
    ]
    result_df = count_shareable(
        make_df(spark, TRIPS_GPS_SCHEMA, (invalid_trips + valid_trips) * 2)
    )
    assert row_multiset(result_df) == row_multiset(
        [(date(2024, 3, 1), 1, 1), (date(2024, 3, 2), 2, 1)]
    )
    assert count_shareable(make_df(spark, TRIPS_GPS_SCHEMA, invalid_trips)).count() == 0


def test_reach_rejects_non_positive_threshold():
    with pytest.raises(ValueError, match="reach"):
        Reach(pickup_km=0)
