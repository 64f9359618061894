"""Test edge cases of the standard reports and the files written by their entry points."""

import csv
import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    GPS_HEADER,
    TRIPS_HEADER,
    ZONE_ROWS,
    ZONES_HEADER,
    row_multiset,
    csv_line,
    list_data_files,
    make_df,
    make_gps_trip,
    make_line_rows,
    reverse_fields,
    rows,
    trip,
    write_data_folder,
    write_lines,
)
from tripflow.catalog import discover_queries
from tripflow.operators.joins import JOIN_STRATEGIES
from tripflow.plans.reports import (
    calendar_counts,
    centroids,
    extracts,
    longest_trips,
    revenue,
    zone_traffic,
)
from tripflow.plans.reports.join_study import run_join_strategy_study
from tripflow.plans.reports.spark_sql import (
    run_sql,
    run_sql_reports_on_csv,
    sql_limited_lookup_join,
)
from tripflow.schemas import LINES_SCHEMA, TRIPS_SCHEMA, TRIPS_GPS_SCHEMA, ZONES_SCHEMA


@pytest.fixture
def zones(spark):
    return make_df(spark, ZONES_SCHEMA, ZONE_ROWS)


def make_route_trips_df(spark, *routes):
    return make_df(spark, TRIPS_SCHEMA, [trip(route=route) for route in routes])


def round_to_metres(report_df):
    return row_multiset(
        (vendor, round(km, 3), minutes) for vendor, km, minutes in rows(report_df)
    )


def test_centroids_require_only_pickup_coordinates(spark):
    included_trips = [
        make_gps_trip(at=(1.0, 2.0), dropoff_latitude=0.0),
        make_gps_trip(at=(3.0, 404.0)),
        make_gps_trip(None, at=(5.0, 6.0)),
    ]
    excluded_trips = [
        make_gps_trip(pickup_longitude=value)
        for value in (0.0, None, math.nan, math.inf)
    ]
    result_df = centroids.mean_pickup_by_hour(
        make_df(spark, TRIPS_GPS_SCHEMA, included_trips + excluded_trips)
    )
    assert row_multiset(result_df) == row_multiset([(12, 2.0, 203.0), (None, 5.0, 6.0)])


def test_custom_hour_grouping_matches_hourly_centroids(spark):
    starts = [
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 11, 2),
        datetime(2024, 3, 10, 23),
        None,
    ]
    trips_df = make_df(
        spark,
        TRIPS_GPS_SCHEMA,
        [
            make_gps_trip(start, at=(1.0 + index, 2.0))
            for index, start in enumerate(starts)
        ],
    )
    result_df = centroids.mean_pickup_by_rule(
        trips_df, lambda timestamps: timestamps.dt.hour
    ).drop("total_trips")
    assert row_multiset(result_df) == row_multiset(
        centroids.mean_pickup_by_hour(trips_df)
    )


def test_text_centroids_parse_hour_after_first_space(spark):
    # Synthetic malformed lines.
    lines = [
        "1,junk 07:,,,,1,2",
        "1,2015-01-01 07:00:00,,,, 3 ,4",
        "1,2015-01-01T08:00:00,,,,1,2",
        "1,a 24:00,,,,1,2",
    ]
    lines += [
        "1, 2015-01-01 09:00:00,,,,1,2",
        "1,a 10:00,,,,0.0,2",
        "1,a 11:00,,,,1",
        GPS_HEADER,
    ]
    assert rows(
        centroids.mean_pickup_by_hour_text(
            make_df(spark, LINES_SCHEMA, make_line_rows({"a": lines}))
        )
    ) == [("07", 2.0, 3.0)]


def test_longest_trip_variants_apply_their_own_bounds(spark):
    distances_and_durations = [
        (55, 60),
        (49, 5),
        (48, 10),
        (47, 1000),
        (47, 45),
        (47, 45),
        (49.5, 0),
        (49.6, -3),
        (49.7, None),
    ]
    trips = [
        make_gps_trip(km=km, minutes=minutes) for km, minutes in distances_and_durations
    ]
    trips += [
        make_gps_trip(km=0, minutes=20, vendorid=2),
        make_gps_trip(km=9, minutes=5, vendorid=9),
        make_gps_trip(vendorid=None),
    ]
    trips += [
        make_gps_trip(vendorid=3, dropoff_longitude=0.0),
        make_gps_trip(vendorid=4, at=(200.0, 10.0)),
    ]
    trips_df = make_df(spark, TRIPS_GPS_SCHEMA, trips)
    expected_unbounded = [(1, 55, 60), (2, 0, 20), (9, 9, 5), (None, 3, 15), (4, 3, 15)]
    assert round_to_metres(longest_trips.longest_of_all(trips_df)) == row_multiset(
        expected_unbounded
    )
    expected_bounded = [(1, 49, 5), (9, 9, 5), (None, 3, 15), (4, 3, 15)]
    assert round_to_metres(
        longest_trips.longest_within_bounds(trips_df)
    ) == row_multiset(expected_bounded)
    expected_with_ties = [
        (1, 47, 1000),
        (1, 47, 45),
        (1, 47, 45),
        (2, 0, 20),
        (4, 3, 15),
    ]
    assert round_to_metres(longest_trips.longest_with_ties(trips_df)) == row_multiset(
        expected_with_ties
    )
    expected_validated = [(1, 48, 10), (2, 0, 20), (9, 0, 0), (None, 3, 15)]
    assert round_to_metres(longest_trips.longest_or_zero(trips_df)) == row_multiset(
        expected_validated
    )
    lines_df = make_df(
        spark, LINES_SCHEMA, make_line_rows({"a": [GPS_HEADER, *map(csv_line, trips)]})
    )
    assert round_to_metres(
        longest_trips.find_longest_in_raw_lines(lines_df)
    ) == row_multiset(
        (str(vendor or ""), *metrics) for vendor, *metrics in expected_validated
    )


def test_format_for_display_rounds_distance_and_duration(spark):
    report_df = make_df(
        spark,
        "vendor_id long, distance_km double, duration_min double",
        [(1, 48.926, 10.25), (2, 3, None)],
    )
    assert rows(longest_trips.format_for_display(report_df)) == [
        (1, "48.93", "10.2"),
        (2, "3.00", None),
    ]


def test_intra_borough_counts_include_only_valid_boroughs(spark, zones):
    trips_df = make_route_trips_df(
        spark,
        (1, 2),
        (1, 1),
        (8, 8),
        (1, 3),
        (5, 5),
        (6, 6),
        (7, 7),
        (1, 99),
        (None, 1),
    )
    assert row_multiset(
        zone_traffic.count_within_boroughs(trips_df, zones)
    ) == row_multiset([("North", 2), ("Airfield", 1)])
    zones_with_duplicate_df = make_df(spark, ZONES_SCHEMA, ZONE_ROWS + ZONE_ROWS[:1])
    assert row_multiset(
        zone_traffic.count_within_boroughs(trips_df, zones_with_duplicate_df)
    ) == row_multiset([("North", 6), ("Airfield", 1)])


def test_zone_pairs_group_by_name_and_validate_only_pickup_borough(spark, zones):
    trips_df = make_route_trips_df(
        spark, (1, 3), (4, 3), (3, 1), (1, 5), (5, 1), (7, 1), (1, 4), (1, 8), (1, 99)
    )
    pairs = [("Harbour", "Mill", 2), ("Harbour", "Unmapped", 1), ("Mill", "Harbour", 1)]
    assert row_multiset(zone_traffic.count_zone_pairs(trips_df, zones)) == row_multiset(
        pairs
    )
    assert rows(zone_traffic.busiest_zone_pairs(trips_df, zones, k=2)) == [
        (1, *pairs[0]),
        (2, *pairs[1]),
    ]


def test_monthly_summary_aggregates_across_years(spark):
    included_trips = [
        trip(datetime(2023, 1, 1), trip_distance=1.0),
        trip(datetime(2024, 1, 31), trip_distance=4.0),
    ]
    excluded_trips = [
        trip(None),
        *[trip(trip_distance=value) for value in (0.0, -1.0, math.nan, None)],
    ]
    assert rows(
        calendar_counts.summarize_months(
            make_df(spark, TRIPS_SCHEMA, included_trips + excluded_trips)
        )
    ) == [(1, 2, 2.5)]


def test_revenue_sums_ignore_nulls_and_subtract_refunds(spark, zones):
    trips = [
        trip(route=(7, 1), airport_fee=None),
        trip(route=(7, 99), airport_fee=None, total_amount=Decimal("-3.25")),
    ]
    result_df = revenue.revenue_by_borough(make_df(spark, TRIPS_SCHEMA, trips), zones)
    assert rows(
        result_df.select("borough", "fare", "airport_fee", "total_revenue")
    ) == [(None, 20, None, Decimal("10.25"))]


@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
def test_extracts_do_not_depend_on_the_join_strategy(spark, zones, strategy):
    trips_df = make_route_trips_df(spark, (1, 7), (1, 7), (2, 99), (3, 3), (None, 1))
    joined_df = extracts.join_first_zones(trips_df, zones, n=2, strategy=strategy)
    assert joined_df.columns == TRIPS_SCHEMA.fieldNames() + ZONES_SCHEMA.fieldNames()
    assert row_multiset(joined_df.select(*ZONES_SCHEMA.fieldNames())) == row_multiset(
        [ZONE_ROWS[0], ZONE_ROWS[0], ZONE_ROWS[1]]
    )
    routes_df = extracts.describe_routes(trips_df, zones, strategy).select(
        "pickup_zone", "dropoff_borough"
    )
    assert row_multiset(routes_df) == row_multiset(
        [("Harbour", None), ("Harbour", None), ("Mill", "South")]
    )


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivered")
    night_pickup = datetime(2024, 1, 9, 2)
    trips = [trip(route=(1, 1), total_amount=5), trip(night_pickup, route=(1, 2))]
    trips += [trip(night_pickup, route=(3, 2), vendorid=2)] * 2
    gps_trips = [make_gps_trip(vendorid=2), make_gps_trip(night_pickup)]
    zone_lines = [
        '1,"North","Harbour","Core"',
        '2,"South","The ""Steps"", East","Core"',
        '3,"South","Mill","Outer"',
    ]
    return {
        "trips": write_lines(
            input_dir / "trips.csv", [TRIPS_HEADER, *map(csv_line, trips)]
        ),
        "trips_gps": write_lines(
            input_dir / "gps.csv", [GPS_HEADER, *map(csv_line, gps_trips)]
        ),
        "zones": write_lines(input_dir / "zones.csv", [ZONES_HEADER, *zone_lines]),
    }


@pytest.mark.parametrize(
    ("run", "inputs", "first_column", "overwrites"),
    [
        (
            centroids.run_hourly_centroid,
            ["trips_gps"],
            ["hour_of_day", "2", "12"],
            False,
        ),
        (
            centroids.run_hourly_centroid_from_text,
            ["trips_gps"],
            ["('02'", "('12'"],
            False,
        ),
        (
            longest_trips.run_longest_trip_with_ties,
            ["trips_gps"],
            ["vendor_id", "1", "2"],
            False,
        ),
        (
            longest_trips.run_longest_trip_bounded,
            ["trips_gps"],
            ["vendor_id", "1", "2"],
            False,
        ),
        (
            longest_trips.run_longest_trip_from_text,
            ["trips_gps"],
            ["('1'", "('2'"],
            False,
        ),
        (
            zone_traffic.run_intra_borough_trips,
            ["trips", "zones"],
            ["borough", "South", "North"],
            True,
        ),
        (
            zone_traffic.run_zone_pair_flows,
            ["trips", "zones"],
            ["pickup_zone", "Mill", "Harbour"],
            True,
        ),
        (calendar_counts.run_night_trips, ["trips"], ["vendor_id", "1", "2"], True),
        (
            calendar_counts.run_monthly_trip_stats,
            ["trips"],
            ["month_of_year", "1", "3"],
            True,
        ),
        (
            revenue.run_borough_revenue,
            ["trips", "zones"],
            ["borough", "South", "North"],
            True,
        ),
    ],
)
def test_entry_point_writes_one_sorted_file_per_run(
    spark, tmp_path, sources, run, inputs, first_column, overwrites
):
    args = [*[sources[name] for name in inputs], str(tmp_path), "7"]
    run(spark, *args)
    if overwrites:
        run(spark, *args)
    else:
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            run(spark, *args)
    (file,) = list_data_files(tmp_path)
    assert file.parent.name == run.__name__.removeprefix("run_") + "_7"
    assert [row[0] for row in csv.reader(file.read_text().splitlines())] == first_column


def test_sql_runs_directly_on_csv_files(spark, sources):
    paths = {f"{name}_path": path for name, path in sources.items()}
    assert rows(run_sql(spark, "intra_borough_trips", **paths)) == [
        ("South", 2),
        ("North", 1),
    ]
    assert row_multiset(
        run_sql(spark, "night_trips", sources["trips"])
    ) == row_multiset([(1, 1), (2, 2)])
    assert round_to_metres(
        run_sql(spark, "longest_trip_bounded", **paths)
    ) == row_multiset([(1, 3, 15), (2, 3, 15)])
    assert rows(
        run_sql(spark, "SELECT count(*) FROM zones", zones_path=sources["zones"])
    ) == [(3,)]


def test_custom_sql_views_resolve_columns_from_each_file_header(
    spark, tmp_path, sources
):
    files = {
        "reversed.csv": [
            reverse_fields(line) for line in (TRIPS_HEADER, csv_line(trip(vendorid=6)))
        ],
        "few.csv": ["x,VENDORID,vendorid", "0,7,8,9"],
    }
    trips_path = (
        write_data_folder(tmp_path / "data", trips_csv=make_line_rows(files))
        + "/trips_csv.parquet"
    )
    statements = {
        "fares": "SELECT vendorid, fare_amount FROM trips WHERE vendorid > 0 ORDER BY 1 DESC"
    }
    run_sql_reports_on_csv(
        spark,
        trips_path,
        sources["trips_gps"],
        sources["zones"],
        str(tmp_path),
        "7",
        statements,
    )
    (file,) = list_data_files(tmp_path / "fares_7")
    assert file.read_text() == "vendorid,fare_amount\n7,\n6,10.00\n"


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("night_trips_from_csv", (None, 1)),
        ("monthly_trip_stats", (1, 1, 2.5)),
        ("hourly_centroid_from_text", ("23", -41.3, 36.2)),
        ("intra_borough_trips_from_csv", ("North", 1)),
        ("zone_pair_flows_from_csv", ("Harbour", "Mill", 1)),
        ("convert_and_run_reports", ("night", None, None, 1)),
        ("sql_reports_on_csv", ("night", None, 1, None, None)),
        ("csv_to_parquet", ("trips", "vendorid", 0, 0)),
    ],
)
def test_parseable_line_with_header_prefix_is_included_in_reports_but_not_loads(
    spark, tmp_path, name, expected
):
    overrides = {"start": datetime(2024, 1, 1, 23, 30), "vendorid": "VendorID"}
    lines_by_table = {
        "trips_csv": [TRIPS_HEADER, csv_line(trip(**overrides))],
        "trips_gps_csv": [GPS_HEADER, csv_line(make_gps_trip(**overrides))],
        "zones_csv": [ZONES_HEADER, "1,North,Harbour", "2,North,Mill"],
    }
    tables = {
        table: make_line_rows({"a.csv": lines})
        for table, lines in lines_by_table.items()
    }
    assert expected in rows(
        discover_queries()[name](spark, write_data_folder(tmp_path, **tables))
    )


@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
@pytest.mark.parametrize(
    "query", [extracts.limited_lookup_join, sql_limited_lookup_join]
)
def test_null_keys_do_not_count_towards_lookup_limit(spark, tmp_path, query, strategy):
    trips = [trip(route=(key, 1)) for key in (1, 2, 2, 3, None)]
    data_dir = write_data_folder(
        tmp_path, trips=trips, zones=[(None, "North", "Keyless", None), *ZONE_ROWS]
    )
    joined_df = query(spark, data_dir, n=2, strategy=strategy)
    assert joined_df.columns == TRIPS_SCHEMA.names + ZONES_SCHEMA.names
    assert row_multiset(joined_df.select(*ZONES_SCHEMA.names)) == row_multiset(
        [ZONE_ROWS[0], ZONE_ROWS[1], ZONE_ROWS[1]]
    )


@pytest.mark.parametrize(
    ("threshold", "alternative", "ran"),
    [
        ("10m", "shuffle_hash", ["broadcast", "shuffle_hash"]),
        ("-1", "merge", ["merge", "shuffle_hash"]),
    ],
)
def test_join_study_records_executed_strategies(
    spark, set_conf, tmp_path, threshold, alternative, ran
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    trips = [
        trip(route=route)
        for route in [(1, 2), (1, 2), (3, 1), (3, 3), (5, 5), (None, 1)]
    ]
    data_dir = write_data_folder(tmp_path / "data", trips=trips, zones=ZONE_ROWS)
    input_paths = f"{data_dir}/trips.parquet", f"{data_dir}/zones.parquet"
    runs_df = run_join_strategy_study(
        spark, *input_paths, str(tmp_path), "7", n=1, alternative=alternative
    )
    counts = {"limited_lookup": (2, 2), "intra_borough": (2, 3), "zone_pairs": (2, 3)}
    assert rows(runs_df.filter("seconds > 0").drop("seconds")) == [
        (
            job,
            setting,
            strategy,
            None if job == "limited_lookup" else strategy,
            *counts[job],
        )
        for job in counts
        for setting, strategy in zip(["default", "alternative"], ran)
    ]
    plan = (
        tmp_path / "join_strategy_study_7" / "plans" / "zone_pairs_alternative.txt"
    ).read_text()
    assert plan.split("== Initial Plan ==")[0].count("ShuffledHashJoin") == 2
