"""Tests for geospatial, wall-clock time and money functions, and user-defined rules."""

import math
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import KM_PER_DEGREE, make_df, great_circle_km, rows
from tripflow.functions.geo import (
    cell_id,
    cell_id_offset,
    unpack_cell_id,
    has_position,
    haversine_km,
    is_valid_position,
)
from tripflow.functions.money import sum_money, to_cents
from tripflow.functions.sql import register_functions
from tripflow.functions.times import duration_min, in_hour_range, is_night, month_label
from tripflow.functions.user_rules import apply_time_rule, vectorize_time_rule

COORDINATES_SCHEMA = "lon1 double, lat1 double, lon2 double, lat2 double"
COORDINATE_COLUMNS = ("lon1", "lat1", "lon2", "lat2")


def column(df, expression):
    return [value for (value,) in rows(df.select(expression))]


def test_haversine_matches_great_circle_distance_and_is_symmetric(spark):
    rng = random.Random(1)
    point_pairs = [
        tuple(rng.uniform(-limit, limit) for limit in (180, 90, 180, 90))
        for _ in range(300)
    ]
    df = make_df(spark, COORDINATES_SCHEMA, point_pairs)
    distances = column(df, haversine_km(*COORDINATE_COLUMNS))
    assert distances == pytest.approx(
        [great_circle_km(*pair) for pair in point_pairs], rel=1e-9
    )
    assert distances == column(df, haversine_km("lon2", "lat2", "lon1", "lat1"))


def test_haversine_edge_cases(spark):
    cases = {
        (10.0, 20.0, 10.0, 21.0): pytest.approx(KM_PER_DEGREE),
        (-41.3, 36.2, -41.3, 36.2): 0.0,
        (10.0, 12.0, -170.0, -12.0): pytest.approx(180 * KM_PER_DEGREE),
        (179.5, 0.0, -179.5, 0.0): pytest.approx(KM_PER_DEGREE),
        (10.0, 100.0, -170.0, 80.0): pytest.approx(0, abs=1e-3),
        (1e308, 0.0, -1e308, 90.0): pytest.approx(90 * KM_PER_DEGREE),
        (None, 1.0, 1.0, 1.0): None,
        (1.0, math.nan, 1.0, 1.0): None,
        (1.0, 1.0, math.inf, 1.0): None,
    }
    df = make_df(spark, COORDINATES_SCHEMA, cases)
    register_functions(spark)
    assert column(df, haversine_km(*COORDINATE_COLUMNS)) == list(cases.values())
    assert column(df, F.expr("haversine(lon1, lat1, lon2, lat2)")) == column(
        df, haversine_km(*COORDINATE_COLUMNS)
    )


def test_position_predicates_filter_missing_and_invalid_coordinates(spark):
    latitudes = [1.0, 90.0, 404.7, 0.0, -0.0, math.nan, -math.inf, None]
    points_df = make_df(
        spark, "lon double, lat double", [(-180.0, lat) for lat in latitudes]
    )
    assert column(points_df.filter(has_position("lon", "lat")), "lat") == [
        1.0,
        90.0,
        404.7,
    ]
    assert column(points_df.filter(is_valid_position("lon", "lat")), "lat") == [
        1.0,
        90.0,
    ]


def test_cell_ids_sort_offset_and_unpack_as_xy_pairs(spark):
    cells = [
        (x, y)
        for x in (-180_000, -1, 0, 1, 179_999)
        for y in (-90_000, -1, 0, 1, 89_999)
    ]
    points_df = make_df(
        spark,
        "lon double, lat double",
        [((x + 0.5) / 1000, (y + 0.5) / 1000) for x, y in cells],
    )
    ids_df = points_df.select(cell_id("lon", "lat", 1000).alias("cell")).orderBy("cell")
    assert rows(ids_df.select(*unpack_cell_id("cell"))) == cells
    assert rows(
        ids_df.select(*unpack_cell_id(F.col("cell") + cell_id_offset(1, -1)))
    ) == [(x + 1, y - 1) for x, y in cells]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_durations_use_wall_clock_time_truncated_to_seconds(spark, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    cases = {
        (datetime(2015, 3, 8, 1, 50), datetime(2015, 3, 8, 2, 10)): 20,
        (datetime(2015, 11, 1, 2, 30), datetime(2015, 11, 1, 0, 30)): -120,
        (
            datetime(2024, 1, 1, 0, 0, 0, 900_000),
            datetime(2024, 1, 1, 0, 0, 1, 100_000),
        ): 1
        / 60,
        (
            datetime(1969, 12, 31, 23, 59, 59, 900_000),
            datetime(1970, 1, 1, 0, 0, 0, 100_000),
        ): 1
        / 60,
        (datetime(2024, 1, 1), None): None,
    }
    df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", cases)
    register_functions(spark)
    assert column(df, duration_min("a", "b")) == list(cases.values())
    assert column(df, F.expr("minutes_between(a, b)")) == list(cases.values())


def test_hour_ranges_and_month_labels(spark):
    boundary_times = [(22, 59, 59), (23, 0, 0), (6, 59, 59), (7, 0, 0)]
    df = make_df(
        spark,
        "time timestamp_ntz",
        [*[(datetime(2024, 3, 31, *time),) for time in boundary_times], (None,)],
    )
    assert column(df, is_night("time")) == [False, True, True, False, None]
    assert column(df, in_hour_range("time", 7, 23)) == [True, False, False, True, None]
    assert column(df, month_label("time")) == ["2024-03"] * 4 + [None]
    with pytest.raises(ValueError, match="hours"):
        in_hour_range("time", 25, 3)


@pytest.mark.parametrize("ansi", [True, False])
def test_money_sums_are_exact(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    rng = random.Random(2)
    cents = [
        rng.randrange(1 - 10**digits, 10**digits)
        for digits in range(1, 13)
        for _ in range(200)
    ]
    amounts_df = make_df(
        spark,
        "amount decimal(12,2)",
        [(Decimal(value) / 100,) for value in cents] + [(None,)],
    )
    assert column(amounts_df, to_cents("amount")) == [*cents, None]
    assert column(amounts_df, sum_money("amount")) == [Decimal(sum(cents)) / 100]
    assert column(amounts_df.filter("amount IS NULL"), sum_money("amount")) == [None]


def test_money_sums_do_not_overflow_when_cents_exceed_int64(spark):
    max_amount = Decimal("9999999999.99")
    row_count = 10_000_000
    assert column(spark.range(row_count), sum_money(F.lit(max_amount))) == [
        max_amount * row_count
    ]


def test_time_rules_receive_non_null_wall_clock_timestamps(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        None,
        datetime(9999, 1, 1, 5),
        datetime(2024, 3, 10, 2, 30),
    ]
    df = make_df(
        spark, "time timestamp_ntz", [(timestamp,) for timestamp in timestamps]
    )

    def get_hour_or_none(timestamp):
        return timestamp.hour if timestamp.year < 3000 else None

    for input_df in (df, df.coalesce(1)):
        assert column(
            input_df, apply_time_rule(lambda series: series.dt.year, "time")
        ) == [2024, None, 9999, 2024]
        assert column(
            input_df, apply_time_rule(vectorize_time_rule(get_hour_or_none), "time")
        ) == [2, None, None, 2]
