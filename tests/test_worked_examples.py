"""Check queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    NOON,
    ZONE_ROWS,
    make_gps_trip,
    rows,
    trip,
    write_data_folder,
    write_parquet,
)
from tripflow.catalog import discover_entry_points, discover_queries
from tripflow.schemas import TRIPS_SCHEMA, TRIPS_GPS_SCHEMA, ZONES_SCHEMA

MICROSECOND = timedelta(microseconds=1)


def at(hour: int, minute: int = 0) -> datetime:
    return NOON.replace(hour=hour, minute=minute)


def assert_rows(df, expected):
    actual = sorted(
        rows(df), key=lambda row: [(value is None, str(value)) for value in row]
    )
    assert actual == [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in expected
    ]


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_data_folder(tmp_path, zones=ZONE_ROWS, **tables)
    )


@pytest.fixture
def stream(spark, tmp_path):
    """Provide a helper that runs a stream once per batch of rows and returns the final result."""

    def run_batches(name, schema, batches, *extra_sources):
        for batch_id, batch in enumerate(batches):
            write_parquet(tmp_path / "feed" / str(batch_id), schema, batch)
            result_df = discover_entry_points()[name](
                spark, str(tmp_path / "feed"), *extra_sources, str(tmp_path / "out")
            )
        return result_df

    return run_batches


def test_zone_night_share(query):
    pickups = [
        (1, at(23)),
        (1, at(7) - MICROSECOND),
        (1, at(7)),
        (2, NOON),
        (3, NOON),
        (5, at(23)),
        (1, None),
    ]
    shares_df = query(
        "zone_night_share",
        trips=[
            trip(pickup_time, route=(zone_id, 1)) for zone_id, pickup_time in pickups
        ],
    )
    assert_rows(
        shares_df,
        [
            (1, "North", 3, 2, 2 / 3, 4 / 3),
            (2, "North", 1, 0, 0, 0),
            (3, "South", 1, 0, 0, None),
        ],
    )


def test_borough_flow_matrix(query):
    trips = [
        trip(route=route)
        for route in [(1, 2), (1, 3), (2, 4), (2, 4), (1, 5), (7, 1), (1, 99)]
    ]
    matrix_df = query(
        "borough_flow_matrix", trips=[*trips, trip(route=(3, 1), total_amount=None)]
    )
    expected = [
        ("North", "North", 1, Decimal("13.50"), 0.25),
        ("North", "South", 3, Decimal("40.50"), 0.75),
    ]
    assert_rows(matrix_df, [*expected, ("South", "North", 1, None, 1)])


def test_speed_and_detour_by_hour(query):
    valid_trips = [
        make_gps_trip(km=3, minutes=10, trip_distance=2),
        make_gps_trip(km=7, minutes=20, trip_distance=100),
    ]
    invalid_trips = [
        make_gps_trip(km=0),
        make_gps_trip(minutes=1000),
        make_gps_trip(trip_distance=100.1),
        make_gps_trip(trip_distance=math.nan),
    ]
    assert_rows(
        query("speed_and_detour_by_hour", trips_gps=valid_trips + invalid_trips),
        [(2, 12, 2, 20.0, 10.2 * 1.609344)],
    )


def test_hourly_pickup_hotspots(query):
    hotspot_trips = [
        make_gps_trip(at=(-0.001, 1.001)),
        make_gps_trip(at=(-0.003, 1.003)),
        make_gps_trip(at=(0.0, 1.0)),
        make_gps_trip(None),
    ]
    isolated_trips = [
        make_gps_trip(at=(degrees + 0.001, 1.001)) for degrees in range(12, 0, -1)
    ]
    cells = rows(
        query(
            "hourly_pickup_hotspots", trips_gps=isolated_trips + hotspot_trips
        ).orderBy("place")
    )
    assert cells[0] == (12, 1, -1, 200, 2, pytest.approx(-0.002), pytest.approx(1.002))
    assert [cell[1:5] for cell in cells[1:]] == [
        (degrees + 1, degrees * 200, 200, 1) for degrees in range(1, 10)
    ]


def test_approx_heavy_cell_routes(query):
    trips = [
        make_gps_trip(at=(-0.005 - count, 1.005), km=0)
        for count in range(1, 23)
        for _ in range(count)
    ]
    routes_df = query(
        "approx_heavy_cell_routes",
        trips_gps=trips + [make_gps_trip(at=(181.0, 1.0))] * 30,
    )
    assert sorted(rows(routes_df)) == [
        (23 - count, *(-100 * count - 1, 100) * 2, count) for count in range(22, 2, -1)
    ]


def test_daily_longest_trips(query):
    trips = [trip(trip_distance=miles) for miles in (9, 8, 7, 7, 6, math.inf, math.nan)]
    trips += [trip(vendorid=None, trip_distance=miles) for miles in (5, 5, 5, 4)] + [
        trip(vendorid=2, trip_distance=0)
    ]
    longest_df = query("daily_longest_trips", trips=trips).select(
        "vendor_id", "pickup_date", "place", "trip_distance"
    )
    day = date(2024, 3, 5)
    assert_rows(
        longest_df,
        [
            (1, day, 1, 9),
            (1, day, 2, 8),
            *[(1, day, 3, 7)] * 2,
            *[(None, day, 1, 5)] * 3,
        ],
    )


def test_trip_metrics(query):
    trips = [
        make_gps_trip(
            NOON - MICROSECOND,
            vendorid=1,
            tpep_dropoff_datetime=NOON + timedelta(seconds=29),
        ),
        make_gps_trip(vendorid=2, km=0, minutes=-2),
        make_gps_trip(vendorid=3, dropoff_longitude=0.0),
        make_gps_trip(vendorid=4, minutes=None, at=(190.0, 10.0)),
        make_gps_trip(vendorid=5, pickup_latitude=math.nan),
    ]
    expected = [
        (1, True, True, 3.0, 0.5, 6.0),
        (2, True, True, 0, -2, None),
        (3, False, True, None, 15, None),
        (4, True, False, 3.0, None, None),
        (5, False, False, None, 15, None),
    ]
    assert_rows(
        query("trip_metrics", trips_gps=trips).drop("pickup_time", "dropoff_time"),
        expected,
    )


def test_stream_dedupe_trips_is_null_safe_and_nan_safe(stream):
    edge_cases = [
        trip(None, vendorid=None),
        trip(vendorid=2, trip_distance=math.nan),
        trip(vendorid=6, trip_distance=0.0),
    ]
    last_batch = [
        *edge_cases[:2],
        trip(vendorid=6, trip_distance=-0.0),
        trip(store_and_fwd_flag="n"),
        trip(),
    ]
    deduped_df = stream(
        "stream_dedupe_trips",
        TRIPS_SCHEMA,
        [edge_cases + edge_cases, [trip()], last_batch],
    )
    assert_rows(
        deduped_df.select("vendorid", "store_and_fwd_flag"),
        [(1, "N"), (1, "n"), (2, "N"), (6, "N"), (None, "N")],
    )


def test_stream_zone_hourly_demand(stream):
    first_batch = [trip(at(13)), trip(NOON), trip(None), trip(route=(None, 1))]
    late_batch = [
        trip(at(13) - MICROSECOND),
        trip(datetime(1969, 1, 1, 0, 30), route=(99, 1), total_amount=None),
    ]
    expected = [
        (1, NOON, 2, 27),
        (1, at(13), 1, Decimal("13.50")),
        (99, datetime(1969, 1, 1), 1, None),
    ]
    assert_rows(
        stream("stream_zone_hourly_demand", TRIPS_SCHEMA, [first_batch, late_batch]),
        expected,
    )


def test_stream_borough_revenue(stream, tmp_path):
    first_batch = [
        trip(at(23)),
        trip(route=(99, 1)),
        trip(route=(7, 1), vendorid=None, tip_amount=None),
    ]
    zones_path = write_parquet(tmp_path / "zones", ZONES_SCHEMA, ZONE_ROWS)
    totals_df = stream(
        "stream_borough_revenue",
        TRIPS_SCHEMA,
        [first_batch, [trip(None, route=(2, 1))]],
        zones_path,
    )
    assert_rows(
        totals_df,
        [("North", 1, 2, 1, 20, 4, 27), (None, None, 1, 0, 10, None, Decimal("13.50"))],
    )


def test_stream_longest_trip_breaks_ties_by_duration_then_pickup_time(stream):
    batches = [
        [
            make_gps_trip(at(1), 20, km=9),
            make_gps_trip(at(5), 10, km=9),
            make_gps_trip(km=51),
        ],
        [
            make_gps_trip(at(4), 10, km=9),
            make_gps_trip(at(0), 1, km=8),
            make_gps_trip(vendorid=None),
        ],
        [make_gps_trip(at(6), 10, km=9), make_gps_trip(minutes=0, km=20)],
    ]
    assert_rows(
        stream("stream_longest_trip", TRIPS_GPS_SCHEMA, batches),
        [(1, 9.0, 10, at(4)), (None, 3.0, 15, NOON)],
    )


def test_stream_sliding_centroid_windows_include_start_and_exclude_end(stream):
    batches = [
        [make_gps_trip(NOON, at=(10, 20)), make_gps_trip(at=(0, 20))],
        [make_gps_trip(NOON - MICROSECOND, at=(30, 40))],
    ]
    shared_windows = [(at(11, minute), 2, 20, 30) for minute in (15, 30, 45)]
    assert_rows(
        stream("stream_sliding_centroid", TRIPS_GPS_SCHEMA, batches),
        [(at(11), 1, 30, 40), *shared_windows, (NOON, 1, 10, 20)],
    )
