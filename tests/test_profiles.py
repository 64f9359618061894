"""Test column profiling against a pure Python reference implementation."""

import math
import statistics
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import odd_tables
from tests.support import row_multiset, make_df, rows, write_data_folder
from tripflow.plans.quality.profiles import profile_columns, profile_table_columns


def reference_profile(raw_values: list) -> tuple[tuple, list]:
    """Return the statistics that must match exactly and those compared with a floating-point tolerance."""
    values = [
        value
        for value in raw_values
        if value is not None and (not isinstance(value, float) or math.isfinite(value))
    ]
    timestamps = [value for value in values if isinstance(value, datetime)]
    numbers = [
        float(value) for value in values if not isinstance(value, str | datetime)
    ]
    counts = Counter(values)
    count_stats = (
        len(raw_values),
        len(raw_values) - len(values),
        len(counts),
        max(counts.values(), default=0),
    )
    numeric_stats = [
        agg(numbers) if numbers else None
        for agg in (min, max, statistics.fmean, statistics.pstdev)
    ]
    return (
        *count_stats,
        min(timestamps, default=None),
        max(timestamps, default=None),
    ), numeric_stats


@pytest.mark.parametrize("tables", [odd_tables, dict])
def test_profiles_match_reference_for_all_typed_table_columns(spark, tmp_path, tables):
    profiles = rows(
        profile_table_columns(spark, write_data_folder(tmp_path, **tables()))
    )
    assert len({profile[:2] for profile in profiles}) == len(profiles) == 42
    for table, column, *stats in profiles:
        exact_stats, numeric_stats = reference_profile(
            pq.read_table(tmp_path / f"{table}.parquet")[column].to_pylist()
        )
        assert (*stats[:4], *stats[8:]) == exact_stats, column
        assert stats[4:8] == pytest.approx(numeric_stats), column


def test_profile_treats_signed_zeros_as_equal_and_empty_string_as_non_null(spark):
    records = [(0.0, ""), (-0.0, "a"), (math.nan, "A"), (-math.inf, "a"), (None, None)]
    assert row_multiset(
        profile_columns(make_df(spark, "number double, text string", records))
    ) == {
        ("number", 5, 3, 1, 2, 0.0, 0.0, 0.0, 0.0, None, None): 1,
        ("text", 5, 1, 3, 2, *[None] * 6): 1,
    }
