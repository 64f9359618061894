"""Check that estimates stay within their error bounds on sample and edge-case tables."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.odd_tables import odd_tables
from tests.support import query_duckdb, rows, write_data_folder
from tripflow.plans.estimates.sampling import sampled_borough_revenue
from tripflow.plans.estimates.sketches import (
    approx_amount_quantiles,
    approx_distinct_routes,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "odd":
        return write_data_folder(
            tmp_path_factory.mktemp("odd"), files_per_table=3, **odd_tables()
        )
    return str(data_root / request.param)


def query_expected_rows(data_dir, statement):
    return [
        tuple(row.values()) for row in query_duckdb(data_dir, statement).to_pylist()
    ]


def test_route_counts_are_within_five_percent(spark, data_dir):
    expected = query_expected_rows(
        data_dir,
        """SELECT vendorid, period, count(*), count(DISTINCT (pulocationid, dolocationid))
        FROM (SELECT *, unnest([strftime(tpep_pickup_datetime, '%Y-%m'), 'all']) AS period FROM trips)
        WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        GROUP BY ALL""",
    )
    actual = {row[:3]: row[3] for row in rows(approx_distinct_routes(spark, data_dir))}
    assert actual == pytest.approx(
        {row[:3]: row[3] for row in expected}, rel=0.05, abs=2
    )


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    amounts = dict(
        query_expected_rows(
            data_dir,
            """SELECT borough, list(total_amount ORDER BY total_amount)
            FROM trips JOIN zones ON locationid = pulocationid WHERE total_amount > 0 GROUP BY ALL""",
        )
    )
    actual = rows(approx_amount_quantiles(spark, data_dir))
    assert {borough: count for borough, count, *_ in actual} == {
        borough: len(values) for borough, values in amounts.items()
    }
    for borough, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(amounts[borough], amount) + 1,
                bisect_right(amounts[borough], amount) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_sampled_estimates_are_within_six_standard_errors(spark, data_dir):
    expected = query_expected_rows(
        data_dir,
        """SELECT borough, count(pulocationid), coalesce(sum(total_amount), 0), coalesce(sum(pow(total_amount, 2)), 0)
        FROM zones LEFT JOIN trips ON locationid = pulocationid GROUP BY ALL""",
    )
    actual = {
        borough: metrics
        for borough, *metrics in rows(sampled_borough_revenue(spark, data_dir))
    }
    assert len(actual) == len(expected)
    for borough, count, revenue, sum_of_squares in expected:
        sample_size, estimated_trips, estimated_revenue = actual[borough]
        assert estimated_trips == 10 * sample_size
        assert abs(estimated_trips - count) <= 18 * math.sqrt(count)
        assert abs(estimated_revenue - revenue) <= 18 * math.sqrt(sum_of_squares)
