"""Test the physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest

from tests.support import get_physical_plan
from tripflow.operators import ranking
from tripflow.plans.demand import fleet, hotspots
from tripflow.plans.quality import billing, plausibility
from tripflow.plans.reports import (
    calendar_counts,
    centroids,
    extracts,
    longest_trips,
    revenue,
    zone_traffic,
)
from tripflow.plans.revenue import breakdowns
from tripflow.plans.routes import daily_records, travel_times
from tripflow.schemas import TRIPS_GPS_LAYOUT, TRIPS_LAYOUT
from tripflow.sources.delimited import validate_lines, parse_lines
from tripflow.sources.tables import load_tables, read_trips
from tripflow.sources.workspace import checkpoint

COORDINATE_COLUMNS = (
    "pickup_longitude pickup_latitude dropoff_longitude dropoff_latitude"
)
TIMESTAMP_COLUMNS = "tpep_pickup_datetime tpep_dropoff_datetime"


@pytest.fixture
def plan_of(spark, data_root):
    return lambda job, tables: get_physical_plan(
        job(*load_tables(spark, str(data_root / "sf0.001"), *tables.split()))
    )


def operators(plan):
    """Return the plan's operator names in post-order (children before parents)."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "tables", "columns"),
    [
        (
            centroids.mean_pickup_by_hour,
            "trips_gps",
            "tpep_pickup_datetime pickup_longitude pickup_latitude",
        ),
        (
            longest_trips.longest_within_bounds,
            "trips_gps",
            f"vendorid {TIMESTAMP_COLUMNS} {COORDINATE_COLUMNS}",
        ),
        (
            plausibility.count_verdicts,
            "trips_gps",
            f"vendorid {TIMESTAMP_COLUMNS} {COORDINATE_COLUMNS}",
        ),
        (
            hotspots.busiest_cells_by_hour,
            "trips_gps",
            "tpep_pickup_datetime pickup_longitude pickup_latitude",
        ),
        (calendar_counts.count_night_trips, "trips", "vendorid tpep_pickup_datetime"),
        (fleet.daily_peaks, "trips", TIMESTAMP_COLUMNS),
        (
            travel_times.travel_time_percentiles,
            "trips",
            f"{TIMESTAMP_COLUMNS} pulocationid dolocationid",
        ),
        (
            zone_traffic.count_within_boroughs,
            "trips zones",
            "pulocationid dolocationid",
        ),
        (zone_traffic.busiest_zone_pairs, "trips zones", "pulocationid dolocationid"),
        (
            breakdowns.roll_up_revenue,
            "trips zones",
            "pulocationid fare_amount tip_amount total_amount",
        ),
    ],
)
def test_trips_are_scanned_once_pruned_and_aggregated_before_any_shuffle(
    plan_of, job, tables, columns
):
    plan = plan_of(job, tables)
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    (trips_schema,) = [
        schema for schema in read_schemas if not schema.startswith("locationid")
    ]
    assert re.findall(r"(\w+):", trips_schema) == columns.split()
    nodes = operators(plan)
    assert nodes[nodes.index("Exchange") - 1].endswith("Aggregate")
    assert not re.search("Python|CartesianProduct|NestedLoop", " ".join(nodes))


def test_coordinate_filters_are_pushed_down_and_distance_is_computed_once(plan_of):
    plan = plan_of(longest_trips.longest_within_bounds, "trips_gps")
    assert "Not(EqualTo(dropoff_latitude,0.0))" in plan
    assert plan.count("ASIN(") == 1


@pytest.mark.parametrize(
    "job",
    [
        longest_trips.longest_of_all,
        longest_trips.longest_within_bounds,
        longest_trips.longest_or_zero,
    ],
)
def test_longest_trip_does_not_sort_before_shuffle(plan_of, job):
    nodes = operators(plan_of(job, "trips_gps"))
    assert "Sort" not in nodes[: nodes.index("Exchange")]


def test_revenue_is_aggregated_before_zone_join(plan_of):
    nodes = operators(plan_of(revenue.revenue_by_borough, "trips zones"))
    assert nodes.index("HashAggregate") < nodes.index("BroadcastHashJoin")


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (extracts.describe_routes, "trips zones"),
        (extracts.join_first_zones, "trips zones"),
        (extracts.derive_metrics, "trips_gps"),
        (billing.find_fare_outliers, "trips"),
    ],
)
def test_trip_level_queries_do_not_shuffle_trips(plan_of, job, tables):
    assert "Exchange" not in operators(plan_of(job, tables))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (longest_trips.longest_with_ties, "trips_gps"),
        (daily_records.longest_per_day, "trips"),
    ],
)
def test_ranking_with_ties_scans_once_and_applies_group_limit_before_shuffle(
    plan_of, monkeypatch, job, table
):
    checkpointed_plans = []
    monkeypatch.setattr(
        ranking,
        "checkpoint",
        lambda df: checkpointed_plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    assert "Scan parquet" not in plan_of(job, table)
    (nodes,) = map(operators, checkpointed_plans)
    assert (
        nodes.count("Scan") == 1
        and nodes[nodes.index("Exchange") - 1] == "WindowGroupLimit"
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(fleet.count_shareable, "trips_gps"), (fleet.waits_after_dropoff, "trips")],
)
def test_fleet_reports_scan_source_once(spark, data_root, job, table):
    (source_df,) = load_tables(spark, str(data_root / "sf0.001"), table)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    job(source_df.mapInArrow(count_rows, source_df.schema)).collect()
    assert rows_scanned.value == source_df.count()


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert (
        operators(plan_of(hotspots.busiest_cells_by_hour, "trips_gps")).count(
            "WindowGroupLimit"
        )
        == 2
    )
    assert "TakeOrderedAndProject" in operators(
        plan_of(zone_traffic.busiest_zone_pairs, "trips zones")
    )


def test_csv_report_splits_each_line_once_and_casts_only_required_columns(
    spark, data_root
):
    trips_df = read_trips(spark, str(data_root / "sf0.001" / "trips_csv.parquet"))
    plan = get_physical_plan(calendar_counts.count_night_trips(trips_df))
    assert plan.count("split(") == 1 and "decimal(12,2)" not in plan


@pytest.mark.parametrize(
    "layout", [TRIPS_LAYOUT, TRIPS_GPS_LAYOUT], ids=lambda layout: layout.name
)
def test_line_parsing_codegen_stays_below_jit_method_size_limit(
    spark, set_conf, data_root, layout
):
    """The JVM does not JIT-compile methods over 8000 bytes, which makes parsing three times slower."""
    set_conf("spark.sql.adaptive.enabled", False)
    (lines_df,) = load_tables(spark, str(data_root / "sf0.001"), f"{layout.name}_csv")
    for df in (parse_lines(lines_df, layout), validate_lines(lines_df, layout)):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < 8000
