"""Test the quality, revenue, demand and route jobs against hand-calculated results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    NOON,
    ZONE_ROWS,
    row_multiset,
    make_df,
    make_gps_trip,
    rows,
    trip,
)
from tripflow.plans.demand import fleet, hotspots, zone_profiles
from tripflow.plans.network.reachability import seconds_from_hub
from tripflow.plans.quality import billing, plausibility, validation
from tripflow.plans.revenue import breakdowns, eras
from tripflow.plans.routes import destinations, travel_times
from tripflow.schemas import (
    TRIPS_SCHEMA,
    TRIPS_EXTENDED_SCHEMA,
    TRIPS_GPS_SCHEMA,
    ZONES_SCHEMA,
)


@pytest.fixture
def zones(spark):
    return make_df(spark, ZONES_SCHEMA, ZONE_ROWS)


def at(minutes=0, days=0, microseconds=0):
    return NOON + timedelta(days=days, minutes=minutes, microseconds=microseconds)


def test_assigns_first_matching_verdict_to_each_trip(spark):
    cases = {
        "no_position": make_gps_trip(None, dropoff_latitude=math.nan),
        "out_of_range": make_gps_trip(None, at=(181.0, 10.0)),
        "no_time": make_gps_trip(minutes=None, km=500),
        "bad_duration": make_gps_trip(minutes=1000, km=500),
        "too_fast": make_gps_trip(minutes=4, km=500),
        "too_far": make_gps_trip(minutes=5, km=500),
        "no_movement": make_gps_trip(minutes=5, km=0),
        "too_brief": make_gps_trip(minutes=9.99),
        "plausible": make_gps_trip(minutes=10),
    }
    trips = [row | {"vendorid": vendor} for vendor, row in enumerate(cases.values())]
    result_df = plausibility.count_verdicts(make_df(spark, TRIPS_GPS_SCHEMA, trips))
    assert row_multiset(result_df) == row_multiset(
        (vendor, verdict, 1, 1.0) for vendor, verdict in enumerate(cases)
    )


def test_orphan_pickup_and_dropoff_keys_are_counted_separately(spark, zones):
    trips_df = make_df(
        spark,
        TRIPS_SCHEMA,
        [
            trip(route=(99, None)),
            trip(route=(99, 7)),
            trip(route=(5, 98), total_amount=None),
        ],
    )
    expected = [
        ("pickup", 99, 2, 27),
        ("dropoff", None, 1, Decimal("13.50")),
        ("dropoff", 98, 1, None),
    ]
    assert row_multiset(validation.find_orphan_keys(trips_df, zones)) == row_multiset(
        expected
    )


def test_reconciliation_flags_one_cent_mismatch_and_treats_null_components_as_zero(
    spark,
):
    trips = [
        trip(total_amount=Decimal("13.51")),
        trip(total_amount=Decimal("13.00")),
        trip(extra=None),
    ]
    trips += [
        trip(total_amount=None),
        trip(total_amount=Decimal("14.25"), cbd_congestion_fee=Decimal("0.75")),
    ]
    result_df = billing.reconcile_totals(make_df(spark, TRIPS_EXTENDED_SCHEMA, trips))
    assert rows(result_df) == [
        (1, "2024-03", 4, 1, 1, Decimal("-0.49"), Decimal("0.51"))
    ]


def test_refund_cancels_at_most_one_charge(spark):
    def make_refund(**overrides):
        return trip(total_amount=Decimal("-13.50"), **overrides)

    refunded_twice = [
        trip(None),
        make_refund(start=None),
        make_refund(start=None, payment_type=4),
    ]
    charged_twice = [trip(), trip(passenger_count=2), make_refund()]
    unmatched = [
        make_refund(route=(1, 3)),
        trip(at(1), total_amount=Decimal(5)),
        trip(total_amount=Decimal(0)),
    ]
    trips_df = make_df(
        spark, TRIPS_SCHEMA, (refunded_twice + charged_twice + unmatched) * 2
    )
    assert rows(billing.cancel_refunds(trips_df)) == [(1, 2, 2, 2, Decimal("18.50"))]


def test_fare_outliers_strictly_exceed_twice_the_lower_median(spark):
    trips = [
        trip(fare_amount=Decimal(fare))
        for fare in ("9", "10.05", "10.05", "12", "20.10", "20.11", "0")
    ]
    result_df = billing.find_fare_outliers(
        make_df(
            spark, TRIPS_SCHEMA, [*trips, trip(fare_amount=Decimal(70), ratecodeid=2)]
        )
    )
    assert [row[-3:] for row in rows(result_df)] == [
        (Decimal("20.11"), Decimal("10.05"), 6)
    ]


def test_rollup_grain_distinguishes_null_borough_from_city_total(spark, zones):
    trips_df = make_df(
        spark,
        TRIPS_SCHEMA,
        [trip(route=(1, 1)), trip(route=(2, 1)), trip(route=(7, 1), total_amount=None)],
    )
    result_df = breakdowns.roll_up_revenue(trips_df, zones).filter("grain != 'zone'")
    assert row_multiset(
        result_df.select("grain", "borough", "total_trips", "total_revenue")
    ) == row_multiset(
        [("borough", "North", 2, 27), ("borough", None, 1, 0), ("city", None, 3, 27)]
    )


def test_tip_rate_is_ratio_of_sums_over_card_trips(spark, zones):
    trips = [
        trip(),
        trip(fare_amount=Decimal(30), tip_amount=Decimal(0)),
        trip(payment_type=2),
        trip(tip_amount=None),
    ]
    assert rows(breakdowns.tip_rates(make_df(spark, TRIPS_SCHEMA, trips), zones)) == [
        ("North", 12, 2, 1, 0.05)
    ]


def test_monthly_metrics_are_null_for_era_without_trips(spark):
    gps_trips_df = make_df(
        spark,
        TRIPS_GPS_SCHEMA,
        [make_gps_trip(datetime(2015, 1, 1), fare_amount=None, payment_type=None)],
    )
    assert sorted(
        rows(eras.compare_months(gps_trips_df, make_df(spark, TRIPS_SCHEMA, [trip()])))
    ) == [
        (1, 1, 0, 0.0, 2.5, None, None, None, 0.0, None),
        (3, 0, 1, None, None, 2.5, None, 10.0, None, 1.0),
    ]


def test_net_flow_counts_pickups_and_dropoffs_independently(spark, zones):
    flows_df = zone_profiles.net_flow_by_hour(
        make_df(spark, TRIPS_SCHEMA, [trip(at(50)), trip(route=(99, 1))]), zones
    )
    assert flows_df.count() == 24 * len(ZONE_ROWS)
    assert row_multiset(flows_df.filter("pickups + dropoffs > 0")) == row_multiset(
        [(1, 12, 1, 1, 0), (2, 13, 0, 1, 1)]
    )


def test_weekly_window_uses_calendar_days_not_row_offsets(spark, zones):
    trips_df = make_df(
        spark, TRIPS_SCHEMA, [trip(at(days=days)) for days in (0, 0, 0, 6, 7, 20)]
    )
    result_df = (
        zone_profiles.daily_trend(trips_df, zones)
        .orderBy("pickup_date")
        .drop("borough", "pickup_date")
    )
    assert rows(result_df) == [(3, 3, 3), (1, 4, 1), (1, 2, -2), (1, 1, 1)]


def test_daily_peak_can_occur_at_midnight_and_adjacent_trips_do_not_overlap(spark):
    trips = [
        trip(at(0)),
        trip(at(15)),
        trip(at(0), minutes=1000),
        trip(at(715)),
        trip(at(705, days=3)),
    ]
    assert sorted(rows(fleet.daily_peaks(make_df(spark, TRIPS_SCHEMA, trips)))) == [
        (date(2024, 3, 5), 1, NOON),
        (date(2024, 3, 6), 1, datetime(2024, 3, 6)),
        (date(2024, 3, 8), 1, at(705, days=3)),
    ]


def test_wait_ends_at_strictly_later_pickup_within_one_hour(spark):
    dropoff_times = [at(0), at(0), at(microseconds=-1), at(30), at(60)]
    trips = [trip(None, tpep_dropoff_datetime=time) for time in dropoff_times] + [
        trip(at(60), route=(2, None))
    ]
    assert rows(fleet.waits_after_dropoff(make_df(spark, TRIPS_SCHEMA, trips))) == [
        (2, 5, 3, 50.0)
    ]


def test_diagonally_adjacent_dense_cells_form_one_region(spark):
    cells = [(10, 10), (11, 9), (12, 10), (14, 10)] * 2 + [(13, 10)]
    trips_df = make_df(
        spark,
        TRIPS_GPS_SCHEMA,
        [make_gps_trip(at=((x + 0.5) / 1000, (y + 0.5) / 1000)) for x, y in cells],
    )
    connected_cells = [(x, y, 2, 10, 10, 3, 6) for x, y in cells[:3]]
    assert row_multiset(hotspots.find_dense_regions(trips_df)) == row_multiset(
        [*connected_cells, (14, 10, 2, 14, 10, 1, 2)]
    )
    assert rows(hotspots.find_dense_regions(trips_df, one_in=4)) == []


def test_destination_share_is_relative_to_all_outbound_trips(spark, zones):
    trips_df = make_df(
        spark,
        TRIPS_SCHEMA,
        [trip(route=(1, dropoff_id)) for dropoff_id in (1, 1, 1, 99, 8, 8, 4, 3)],
    )
    expected = [(1, 1, 8, None, 2, 0.5), (1, 2, 3, "Mill", 1, 0.25)]
    assert row_multiset(
        destinations.top_destinations(trips_df, zones, k=2)
    ) == row_multiset(expected)


def test_travel_time_percentiles_use_linear_interpolation(spark):
    trips_df = make_df(
        spark,
        TRIPS_SCHEMA,
        [trip(minutes=minutes) for minutes in (10, 10, 20, 40, 0, 1000, None)],
    )
    assert rows(travel_times.travel_time_percentiles(trips_df)) == [
        (1, 2, 4, 15.0, pytest.approx(34.0))
    ]


def test_shortest_path_prefers_faster_multi_hop_route(spark):
    def make_cell_trip(origin, destination, minutes):
        pickup_lon, dropoff_lon = ((cell + 0.5) / 500 for cell in (origin, destination))
        return make_gps_trip(
            minutes=minutes, km=0, at=(pickup_lon, 0.001), dropoff_longitude=dropoff_lon
        )

    trips = [
        make_cell_trip(1, 2, 2),
        make_cell_trip(1, 2, 9),
        make_cell_trip(1, 3, 30),
        make_cell_trip(2, 3, 5),
        make_cell_trip(4, 1, 1),
        *[make_cell_trip(4, 4, 1)] * 5,
    ]
    assert row_multiset(
        seconds_from_hub(make_df(spark, TRIPS_GPS_SCHEMA, trips))
    ) == row_multiset([(1, 0, 0), (2, 0, 120), (3, 0, 420)])
