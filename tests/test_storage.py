"""Test idempotent upserts and storage layouts that enable data skipping."""

import math
import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import (
    ZONE_ROWS,
    ZONES_HEADER,
    row_multiset,
    list_data_files,
    make_df,
    get_physical_plan,
    rows,
    trip,
    write_lines,
    write_parquet,
)
from tripflow.plans.quality.validation import run_validate_trips
from tripflow.plans.storage import monthly_store
from tripflow.plans.storage.amount_store import search_store, store_by_amount
from tripflow.plans.storage.daily_totals import run_merge_late_trips
from tripflow.plans.storage.monthly_store import read_store, run_monthly_trip_store
from tripflow.plans.storage.zone_lookup import run_zone_lookup_upsert, zone_lookup_table
from tripflow.schemas import TRIPS_SCHEMA, ZONES_SCHEMA


def test_zone_upsert_updates_inserts_and_retains_rows(spark, tmp_path):
    initial_path = write_parquet(
        tmp_path / "zones.parquet",
        ZONES_SCHEMA,
        [ZONE_ROWS[0], ZONE_ROWS[2], ZONE_ROWS[6]],
    )
    write_lines(
        tmp_path / "edition" / "a.csv",
        [ZONES_HEADER, '7,"","Marsh"', "x,y", '9,"Old"', '1,"Early"'],
    )
    write_lines(tmp_path / "edition" / "b.csv", ['1,"Later"', '1.0,"North",,"Core"'])
    args = (spark, str(tmp_path / "edition"), str(tmp_path / "lookup"), initial_path)
    merged_zones = [
        (1, "North", None, "Core"),
        ZONE_ROWS[2],
        ZONE_ROWS[6],
        (9, "Old", None, None),
    ]
    first_run_outcomes = ["updated", "retained", "unchanged", "inserted"]
    second_run_outcomes = ["unchanged", "retained", "unchanged", "unchanged"]
    for outcomes in (first_run_outcomes, second_run_outcomes):
        expected = [(*zone, outcome) for zone, outcome in zip(merged_zones, outcomes)]
        assert row_multiset(run_zone_lookup_upsert(*args)) == row_multiset(expected)
        assert row_multiset(
            zone_lookup_table(spark, str(tmp_path / "lookup")).read()
        ) == row_multiset(merged_zones)


def test_late_batch_merge_is_idempotent(spark, tmp_path):
    on_time_path = write_parquet(
        tmp_path / "on-time",
        TRIPS_SCHEMA,
        [trip(), trip(store_and_fwd_flag=None), trip(None)],
    )
    late_trips = [
        trip(store_and_fwd_flag="Y"),
        trip(datetime(2011, 1, 1), store_and_fwd_flag="Y", total_amount=None),
    ]
    late_path = write_parquet(tmp_path / "late", TRIPS_SCHEMA, late_trips)
    for source_path, batch_id in [
        (on_time_path, "a"),
        (late_path, "b"),
        (late_path, "b"),
        (on_time_path, "a"),
    ]:
        totals_df = run_merge_late_trips(
            spark, source_path, str(tmp_path / "totals"), batch_id
        )
    assert row_multiset(totals_df) == row_multiset(
        [(date(2024, 3, 5), 1, 3, 1, Decimal("40.50")), (date(2011, 1, 1), 1, 1, 1, 0)]
    )


def test_month_overwrite_preserves_other_partitions(spark, tmp_path):
    store_dir = tmp_path / "store"
    april = datetime(2024, 4, 1)
    initial_trips = [trip(), trip(april), trip(april), trip(None)]
    run_monthly_trip_store(
        spark,
        write_parquet(tmp_path / "first", TRIPS_SCHEMA, initial_trips),
        str(store_dir),
    )
    other_partition_files = {
        file
        for file in list_data_files(store_dir)
        if file.parent.name != "pickup_month=2024-03"
    }
    updated_trips = [trip(vendorid=2), trip(vendorid=2), trip(april, vendorid=2)]
    months_df = run_monthly_trip_store(
        spark,
        write_parquet(tmp_path / "again", TRIPS_SCHEMA, updated_trips),
        str(store_dir),
        "2024-03",
    )
    assert row_multiset(
        months_df.select("pickup_month", "stored_rows")
    ) == row_multiset([("2024-03", 2), ("2024-04", 2), ("unknown", 1)])
    assert len(other_partition_files) == 2 and other_partition_files < set(
        list_data_files(store_dir)
    )
    stored_df = read_store(spark, str(store_dir))
    assert row_multiset(stored_df.select(*TRIPS_SCHEMA.fieldNames())) == row_multiset(
        make_df(spark, TRIPS_SCHEMA, updated_trips[:2] + initial_trips[1:])
    )
    assert "PartitionFilters: [isnotnull(pickup_month" in get_physical_plan(
        stored_df.filter("pickup_month = '2024-04'")
    )


def test_month_spanning_input_partitions_is_written_to_one_file(spark, tmp_path):
    trips_df = make_df(
        spark,
        TRIPS_SCHEMA,
        [trip(datetime(2024, month, 1)) for month in range(1, 7)] * 4,
    )
    monthly_store.store_by_month(trips_df, str(tmp_path / "store"))
    assert len(list_data_files(tmp_path)) == 6
    assert row_multiset(
        read_store(spark, str(tmp_path / "store")).select(*trips_df.columns)
    ) == row_multiset(trips_df)


AMOUNTS = (
    [Decimal(cents) / 100 for cents in range(-500, 20_000, 53)]
    + [Decimal(100), None]
    + [Decimal(70)] * 600
)


@pytest.fixture(scope="module")
def amount_store(spark, tmp_path_factory):
    trips_df = make_df(
        spark, TRIPS_SCHEMA, [trip(total_amount=amount) for amount in AMOUNTS]
    ).repartition(2)
    store_dir = tmp_path_factory.mktemp("store") / "by_amount"
    return store_dir, store_by_amount(trips_df, str(store_dir), rows_per_block=38)


def test_parquet_statistics_allow_skipping_most_row_groups(amount_store):
    store_dir, stored_df = amount_store
    file_metadata = [pq.read_metadata(file) for file in list_data_files(store_dir)]
    row_groups = [
        metadata.row_group(index)
        for metadata in file_metadata
        for index in range(metadata.num_row_groups)
    ]
    column_index = TRIPS_SCHEMA.fieldNames().index("total_amount")
    groups_to_scan = [
        group for group in row_groups if group.column(column_index).statistics.max > 180
    ]
    match_count = sum(amount is not None and amount > 180 for amount in AMOUNTS)
    assert (
        len(row_groups) >= 32
        and sum(group.num_rows for group in groups_to_scan) < match_count + 2 * 38
    )
    assert max(group.num_rows for group in row_groups) < 40
    assert "GreaterThan(total_amount,99.99)" in get_physical_plan(
        search_store(stored_df, 99.999)
    )
    assert re.search(
        r"PartitionFilters: .*amount_band#\d+ >= 4",
        get_physical_plan(search_store(stored_df, 100)),
    )


@pytest.mark.parametrize("threshold", [100, 99.999, 70, -0.235, 1e30, -1e30, math.inf])
def test_search_store_matches_full_scan(amount_store, threshold):
    result_df = search_store(amount_store[1], threshold).select("total_amount")
    assert row_multiset(result_df) == row_multiset(
        (amount,) for amount in AMOUNTS if amount is not None and amount > threshold
    )


def test_validation_stores_each_row_once_with_its_failed_rules(spark, tmp_path):
    null_codes = dict.fromkeys(
        ["vendorid", "ratecodeid", "payment_type", "store_and_fwd_flag"]
    )
    valid_trips = [trip(), trip(), trip(minutes=0, **null_codes)]
    trips_by_failed_rules = {
        ("vendor", "flag"): trip(vendorid=3, store_and_fwd_flag="y"),
        ("rate_code", "payment", "zone"): trip(
            ratecodeid=0, payment_type=9, route=(1, 99)
        ),
        ("times", "distance"): trip(minutes=None, trip_distance=math.nan),
        ("times", "zone"): trip(minutes=-1, route=(None, 1)),
    }
    trips_path = write_parquet(
        tmp_path / "trips",
        TRIPS_SCHEMA,
        [*valid_trips, *trips_by_failed_rules.values()],
    )
    zones_path = write_parquet(tmp_path / "zones", ZONES_SCHEMA, ZONE_ROWS * 2)
    failure_counts = {
        "vendor": 1,
        "rate_code": 1,
        "payment": 1,
        "flag": 1,
        "times": 2,
        "distance": 1,
        "zone": 2,
        "any": 4,
    }
    output_dir = tmp_path / "checked"
    assert row_multiset(
        run_validate_trips(spark, trips_path, zones_path, str(output_dir))
    ) == row_multiset((*item, 7) for item in failure_counts.items())
    valid_df = spark.read.parquet(str(output_dir / "outcome=valid")).select(
        *TRIPS_SCHEMA.fieldNames()
    )
    assert row_multiset(valid_df) == row_multiset(
        make_df(spark, TRIPS_SCHEMA, valid_trips)
    )
    quarantined_df = spark.read.parquet(str(output_dir / "outcome=quarantined")).select(
        "failed_rules"
    )
    assert row_multiset(
        tuple(names) for (names,) in rows(quarantined_df)
    ) == row_multiset(trips_by_failed_rules.keys())
