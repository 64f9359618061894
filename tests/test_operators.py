"""Test join, ranking, quantile and time-series operators against pure Python reference implementations."""

import math
import random
import re
import statistics
from collections import defaultdict
from datetime import datetime, time, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import NOON, row_multiset, make_df, get_physical_plan, rows
from tripflow.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    JOIN_STRATEGIES,
    size_aware_join,
    lookup_join,
    measure_bytes,
    skewed_join,
)
from tripflow.operators.quantiles import lower_median, percentiles, table_medians
from tripflow.operators.ranking import top_per_group_with_ties, top_per_group, top_rows
from tripflow.operators.timeline import (
    daily_peak_overlap,
    merge_sessions_within_days,
    asof_join_next_event,
    build_partial_sessions,
    merge_sessions_across_days,
)

FACTS = [(key, index % 3) for index, key in enumerate([1] * 40 + [2, 2, 3, 9, None])]
LOOKUP = [(1, "one"), (2, "two"), (2, "twice"), (4, "unused"), (None, "no key")]


def nested_loop_join(how, null_safe=False):
    joined = []
    for key, value in FACTS:
        names = [
            name
            for lookup_key, name in LOOKUP
            if lookup_key == key and (null_safe or key is not None)
        ]
        joined += [
            (key, value, name) for name in names or ([None] if how == "left" else [])
        ]
    return row_multiset(joined)


@pytest.fixture
def sides(spark):
    return make_df(spark, "key long, value int", FACTS), make_df(
        spark, "key int, name string", LOOKUP
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
def test_lookup_join_returns_same_rows_for_all_strategies(sides, strategy, how):
    joined_df = lookup_join(*sides, ["key"], how, strategy)
    operator = {"merge": "SortMergeJoin", "shuffle_hash": "ShuffledHashJoin"}.get(
        strategy, "BroadcastHashJoin"
    )
    assert operator in get_physical_plan(joined_df)
    assert row_multiset(joined_df) == nested_loop_join(how)


def test_lookup_join_rejects_unknown_strategy(sides):
    with pytest.raises(ValueError, match="strategy"):
        lookup_join(*sides, ["key"], strategy="fastest")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("room", [0, -1])
def test_size_aware_join_broadcasts_only_within_limit(sides, set_conf, room, null_safe):
    set_conf(BROADCAST_LIMIT_SETTING, measure_bytes(sides[1]) + room)
    joined_df = size_aware_join(*sides, ["key"], "left", null_safe)
    broadcasts = re.findall(
        r"\) BroadcastExchange\nInput.*", get_physical_plan(joined_df)
    )
    assert any("name#" in columns for columns in broadcasts) == (room == 0)
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (room < 0)
    assert row_multiset(joined_df) == nested_loop_join("left", null_safe)


@pytest.mark.parametrize(
    "join", [skewed_join, lambda *args: lookup_join(*args, strategy="merge")]
)
def test_duplicate_hot_key_rows_are_distributed_across_partitions(
    spark, set_conf, join
):
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 16)
    skewed_df = spark.range(3200, numPartitions=32).select(
        (F.col("id") * 0).alias("key")
    )
    joined_df = join(skewed_df, spark.range(5).toDF("key"), ["key"])
    partition_sizes = [
        count for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) <= 800


@pytest.fixture(scope="module")
def grouped():
    rng = random.Random(3)
    pairs = [
        (rng.choice([1, 1, 2, None]), rng.choice([None, *range(12)])) for _ in range(90)
    ]
    pairs += [(3, 7), (4, 1), (4, 9), (5, None), *[(6, 5)] * 30, (6, 4)]
    values_by_key = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            values_by_key[key].append(value)
    return pairs, values_by_key


@pytest.mark.parametrize("k", [1, 3, 10])
def test_top_per_group_with_ties_keeps_all_tied_rows(spark, grouped, k):
    pairs, values_by_key = grouped
    ranked = [
        (key, value, 1 + sum(other > value for other in values))
        for key, values in values_by_key.items()
        for value in values
    ]
    result_df = top_per_group_with_ties(
        make_df(spark, "key int, value int", pairs), ["key"], "value", k
    )
    assert row_multiset(result_df) == row_multiset(row for row in ranked if row[2] <= k)


def test_top_k_assigns_row_numbers(spark, grouped):
    pairs, values_by_key = grouped
    df = make_df(spark, "key int, value int", pairs).dropna(subset="value")
    expected = [
        (key, value, rank)
        for key, values in values_by_key.items()
        for rank, value in enumerate(sorted(values)[:2], 1)
    ]
    assert row_multiset(top_per_group(df, ["key"], ["value"], 2)) == row_multiset(
        expected
    )
    assert rows(top_rows(df.select("value").distinct(), [F.desc("value")], 2)) == [
        (11, 1),
        (10, 2),
    ]


def test_grouped_quantiles_are_exact(spark, grouped):
    pairs, values_by_key = grouped
    df = make_df(spark, "key int, value int", pairs)
    quantiles = {"least": 0.0, "p50": 0.5, "p90": 0.9, "most": 1.0}
    assert {
        key: stats for key, *stats in rows(percentiles(df, ["key"], "value", quantiles))
    } == {
        key: pytest.approx(
            [len(values), *np.quantile(values, list(quantiles.values()))]
        )
        for key, values in values_by_key.items()
    }
    expected = [
        (key, len(values), statistics.median_low(values))
        for key, values in values_by_key.items()
    ]
    assert row_multiset(lower_median(df, ["key"], "value")) == row_multiset(expected)


@pytest.mark.parametrize("size", [1, 2, 1000, 1001])
def test_table_medians_distinguish_adjacent_doubles(spark, size):
    rng = random.Random(size)
    close_values = [36.2 + rng.randrange(500) * math.ulp(36.2) for _ in range(size)]
    wide_values = [
        rng.choice([-180.0, 180.0, rng.gauss(-41.3, 1e-4)]) for _ in range(size)
    ]
    df = make_df(
        spark,
        "close double, wide double, absent double",
        [(a, b, None) for a, b in zip(close_values, wide_values)],
    )
    medians = table_medians(df, dict.fromkeys(df.columns, (-180.0, 180.0)))
    assert medians == {
        "close": statistics.median_low(close_values),
        "wide": statistics.median_low(wide_values),
    }


def random_timestamps(rng, count, steps):
    return [
        NOON
        + timedelta(
            minutes=15 * rng.randrange(steps),
            microseconds=rng.choice([0, 0, 1, 30_000_000]),
        )
        for _ in range(count)
    ]


def test_daily_peak_overlap_counts_concurrent_intervals(spark):
    rng = random.Random(4)
    starts = random_timestamps(rng, 200, 900)
    intervals = [
        (start, start + timedelta(hours=rng.choice([-1, 0, 1, 6, 60])))
        for start in starts
    ]
    intervals += [(datetime(2025, 1, 1, 23), datetime(2025, 1, 2)), (NOON, None)]
    non_null_intervals = [(start, end) for start, end in intervals if end]
    midnights = {
        datetime.combine(start + timedelta(days=days), time())
        for start, _ in non_null_intervals
        for days in range(4)
    }
    peaks = {}
    for ts in sorted(midnights | {start for start, _ in non_null_intervals}):
        concurrency = sum(start <= ts < end for start, end in non_null_intervals)
        if concurrency > peaks.get(ts.date(), (0,))[0]:
            peaks[ts.date()] = (concurrency, ts)
    result_df = daily_peak_overlap(
        make_df(spark, "a timestamp_ntz, b timestamp_ntz", intervals), "a", "b"
    )
    assert row_multiset(result_df.select("date", "peak", "time")) == row_multiset(
        (day, *peak) for day, peak in peaks.items()
    )


@pytest.mark.parametrize("steps", [4, 150, 20_000])
def test_asof_join_matches_earliest_strictly_later_event_across_buckets_and_days(
    spark, steps
):
    rng = random.Random(5)
    arrivals = [
        (rng.choice([1, 1, 2, 3]), ts) for ts in random_timestamps(rng, 300, steps)
    ]
    events = [(rng.choice([1, 1, 2]), ts) for ts in random_timestamps(rng, 70, steps)]
    expected = []
    for (key, ts), count in row_multiset(arrivals).items():
        later_timestamps = [
            event_ts
            for event_key, event_ts in events
            if event_key == key and event_ts > ts
        ]
        expected.append((key, ts, min(later_timestamps, default=None), count))
    records = [
        (*record, side is events) for side in (arrivals, events) for record in side
    ]
    matched_df = asof_join_next_event(
        make_df(spark, "key long, time timestamp_ntz, is_event boolean", records), "key"
    )
    matched_df = matched_df.select("key", "time", "next_time", "arrivals")
    assert row_multiset(matched_df) == row_multiset(expected)


def test_sessions_split_only_above_max_gap_regardless_of_batching(spark):
    rng = random.Random(6)
    events = [(rng.choice([1, 1, 2]), ts) for ts in random_timestamps(rng, 300, 200)]
    events += [(3, NOON + timedelta(minutes=15 * step)) for step in range(300)]
    sessions = []
    for key, ts in sorted(events):
        if (
            sessions
            and sessions[-1][0] == key
            and ts - sessions[-1][2] <= timedelta(minutes=15)
        ):
            sessions[-1] = (key, sessions[-1][1], ts, sessions[-1][3] + 1)
        else:
            sessions.append((key, ts, ts, 1))
    first_batch_df, second_batch_df = (
        build_partial_sessions(
            make_df(spark, "key long, time timestamp_ntz", batch), "key", "time", 900
        )
        for batch in (events[:200], events[200:])
    )
    daily_sessions_df = merge_sessions_within_days(
        merge_sessions_within_days(first_batch_df, "key", 900).union(second_batch_df),
        "key",
        900,
    )
    assert row_multiset(
        merge_sessions_across_days(daily_sessions_df, "key", 900)
    ) == row_multiset(sessions)
