"""Test refund matching against a brute-force reference and check its shuffle volume."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    row_multiset,
    make_df,
    rows,
    collect_shuffle_metrics,
    trip,
)
from tripflow.operators.joins import may_be_busy
from tripflow.plans.quality import billing
from tripflow.schemas import (
    DROPOFF_TIME,
    PICKUP_TIME,
    ROUTE_KEYS,
    TRIPS_SCHEMA,
    TRIPS_EXTENDED_SCHEMA,
)


def make_regular_trips(count):
    return [trip(NOON + timedelta(minutes=step)) for step in range(1, count + 1)]


def brute_force_refunds(trips):
    counts_by_key = defaultdict(Counter)
    for record in map(dict, {tuple(record.items()) for record in trips}):
        if total := record["total_amount"]:
            trip_key = tuple(
                record[name] for name in (PICKUP_TIME, DROPOFF_TIME, *ROUTE_KEYS)
            )
            counts_by_key[record["vendorid"], abs(total), trip_key][total > 0] += 1
    stats_by_vendor = defaultdict(list)
    for (vendor, amount, _), counts in counts_by_key.items():
        pairs = min(counts[True], counts[False])
        stats_by_vendor[vendor].append(
            (
                pairs,
                counts[False] - pairs,
                counts[True] - pairs,
                (counts[True] - pairs) * amount,
            )
        )
    return row_multiset(
        (vendor, *map(sum, zip(*stats))) for vendor, stats in stats_by_vendor.items()
    )


@pytest.fixture(params=[False, True], ids=["quiet", "busy"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(billing, "may_be_busy", lambda *_: F.lit(request.param))


def test_cancel_refunds_matches_brute_force_with_regular_and_hot_keys(spark):
    rng = random.Random(5)
    starts = [None] * 40 + [NOON + timedelta(minutes=step) for step in range(100)]
    totals = [None, *map(Decimal, ("0", "5", "5", "-5", "13.5", "-13.5"))]
    trips = [
        trip(
            rng.choice(starts),
            route=(1, rng.choice([2, None])),
            vendorid=rng.choice([1, None]),
            passenger_count=rng.choice([1, 2, None]),
            total_amount=rng.choice(totals),
        )
        for _ in range(5000)
    ]
    assert row_multiset(
        billing.cancel_refunds(make_df(spark, TRIPS_SCHEMA, trips))
    ) == brute_force_refunds(trips)


def test_cancel_refunds_deduplicates_on_all_columns(spark, either_way):
    trips = [
        trip(trip_distance=miles) for miles in (math.nan, -math.nan, 0.0, -0.0, None)
    ]
    trips += [trip(store_and_fwd_flag=flag) for flag in ("", None)]
    trips += [trip(cbd_congestion_fee=fee) for fee in (Decimal(0), None)]
    trips += [
        dict.fromkeys(TRIPS_SCHEMA.names) | {"total_amount": Decimal(total)}
        for total in (4, -4, -3)
    ]
    result_df = billing.cancel_refunds(make_df(spark, TRIPS_EXTENDED_SCHEMA, trips * 2))
    assert row_multiset(result_df) == row_multiset(
        [(1, 0, 0, 7, Decimal("94.50")), (None, 1, 1, 0, Decimal(0))]
    )
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + [
        "decimal(22,2)"
    ]


@pytest.mark.parametrize("totals", [(), (None, Decimal(0))])
def test_result_is_empty_without_charges_or_refunds(spark, totals):
    assert (
        rows(
            billing.cancel_refunds(
                make_df(
                    spark, TRIPS_SCHEMA, [trip(total_amount=total) for total in totals]
                )
            )
        )
        == []
    )


def test_trips_are_shuffled_once(spark):
    result_df = billing.cancel_refunds(
        make_df(spark, TRIPS_SCHEMA, make_regular_trips(2000))
    )
    assert sum(count for _, count in collect_shuffle_metrics(result_df)) < 2100


@pytest.mark.parametrize("start", [NOON, None])
def test_hot_key_rows_are_deduplicated_before_shuffle(spark, start):
    trips_df = make_df(
        spark, TRIPS_SCHEMA, make_regular_trips(2000) + [trip(start)] * 500
    )
    assert 500 <= trips_df.filter(may_be_busy(trips_df, PICKUP_TIME)).count() < 650
    assert (
        sum(
            count
            for _, count in collect_shuffle_metrics(billing.cancel_refunds(trips_df))
        )
        < 2200
    )
