"""Exact quantiles computed from value counts, so that a group's raw rows are never collected or sorted."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BINS = 1 << 16


def percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return ``row_count`` and one linearly interpolated percentile for each named fraction, per group.

    Intended for low-cardinality values, such as seconds or cents: a group costs one row per
    distinct value, regardless of its row count. Null values are ignored.
    """
    agg_exprs = []
    for name, fraction in fractions.items():
        position = (F.col("row_count") - 1) * fraction
        lower = _value_at_rank(value_col, F.floor(position) + 1)
        upper = _value_at_rank(value_col, F.ceil(position) + 1)
        agg_exprs.append(
            (lower + (upper - lower) * (position - F.floor(position))).alias(name)
        )
    return (
        _cumulative_counts(df, group_cols, value_col)
        .groupBy(*group_cols, "row_count")
        .agg(*agg_exprs)
    )


def lower_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return ``row_count`` and ``median``, the value at rank ceil(n / 2), per group. Scales like ``percentiles``."""
    median = _value_at_rank(value_col, F.ceil(F.col("row_count") / 2)).alias("median")
    return (
        _cumulative_counts(df, group_cols, value_col)
        .groupBy(*group_cols, "row_count")
        .agg(median)
    )


def _cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = df.where(F.isnotnull(value_col)).groupBy(*group_cols, value_col).count()
    return counts.withColumns(
        {
            "last_place": F.sum("count").over(running_window),
            "row_count": F.sum("count").over(group_window),
        }
    )


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.min(F.when(F.col("last_place") >= rank, F.col(value_col)))


def table_medians(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> dict[str, float]:
    """Return the exact lower median of the in-range values of each double column in ``ranges``.

    Each pass builds an equal-width histogram and keeps the bin that contains the median, narrowing
    the range by a factor of 65,536; a coordinate converges in two to four passes. All columns share
    the passes. A column with no in-range values is omitted from the result.
    """
    medians: dict[str, float] = {}
    target_ranks: dict[str, int] = {}
    while ranges:
        bins = _count_bins(df, ranges).toArrow().to_pandas().sort_values("low")
        ranges = {}
        for name, column_bins in bins.groupby("name"):
            cumulative_counts = column_bins["rows"].cumsum().to_numpy()
            rank = target_ranks.get(name, math.ceil(cumulative_counts[-1] / 2))
            bin_index = cumulative_counts.searchsorted(rank)
            median_bin = column_bins.iloc[bin_index]
            if median_bin["low"] == median_bin["high"]:
                medians[name] = float(median_bin["low"])
            else:
                ranges[name] = (float(median_bin["low"]), float(median_bin["high"]))
                target_ranks[name] = int(
                    rank - cumulative_counts[bin_index] + median_bin["rows"]
                )
    return medians


def _count_bins(df: DataFrame, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Build a histogram with at most one row per bin and column, regardless of input size."""
    binned = []
    for name, (low, high) in ranges.items():
        value = F.col(name)
        bin_index = F.when(
            value.between(low, high), F.floor((value - low) / (high - low) * _BINS)
        )
        binned.append(
            F.struct(
                F.lit(name).alias("name"), bin_index.alias("bin"), value.alias("value")
            )
        )
    return (
        df.select(F.inline(F.array(*binned)))
        .where(F.isnotnull("bin"))
        .groupBy("name", "bin")
        .agg(
            F.count("*").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
