"""Range-partition sort keys into merge groups. Sampling affects only the partitioning, never the result."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import segment_ids
from tripflow.llm.scratch import Scratch
from tripflow.llm.suffixes.anchors import (
    KeyLayout,
    hash_rows,
    has_hot_prefix,
    scan_suffixes,
)
from tripflow.llm.suffixes.runs import as_byte_strings
from tripflow.llm.tasks import Batches, map_batches

_SLICE_BYTES = 1 << 10
_SPLITTER_SAMPLE_BYTES = 2 << 20
_SAMPLES_PER_GROUP = 64
_MAX_RANGES = 4096
_MAX_HOT_PREFIXES = 1 << 18


@dataclass(frozen=True)
class Exchange:
    """A range partitioner for sort keys. Past the cap on ranges, each is hash-partitioned into several groups."""

    layout: KeyLayout
    crowded: np.ndarray
    splitters: np.ndarray
    groups_per_range: int

    def groups_of(self, sorted_keys: np.ndarray) -> np.ndarray:
        """Return each key's merge group, co-locating all keys that could share a window."""
        split_points = as_byte_strings(sorted_keys).searchsorted(self.splitters)
        range_ids = segment_ids(
            np.diff(split_points, prepend=0, append=len(sorted_keys))
        )
        hashes = hash_rows(_build_routing_keys(self.layout, sorted_keys, self.crowded))
        return range_ids * self.groups_per_range + (
            hashes % np.uint64(self.groups_per_range)
        ).astype(np.int64)

    def widths(self, fan_out: int) -> list[int]:
        """Return the groups per partition at each merge level, so no run splits into more than ``fan_out`` partitions."""
        num_groups = (len(self.splitters) + 1) * self.groups_per_range
        num_levels = max(1, math.ceil(math.log(num_groups, fan_out)))
        return [
            math.ceil(num_groups ** (1 / num_levels)) ** level
            for level in reversed(range(num_levels))
        ]


def plan_exchange(
    scratch: Scratch, texts: DataFrame, layout: KeyLayout, run_size: int
) -> Exchange:
    """Plan groups of about ``run_size`` suffixes, collecting only 2 MiB of text and at most 2 MiB of prefix hashes."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    estimated_suffixes = 2 * total_bytes // (layout.leads + 1)
    num_groups = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        estimated_suffixes // run_size + 1,
    )
    fraction = min(
        1.0, max(_SPLITTER_SAMPLE_BYTES / total_bytes, _SAMPLES_PER_GROUP / run_size)
    )
    sample_df = scratch.stage(_sample_slices(texts, fraction, layout.window))
    hot_prefixes = _find_hot_prefixes(
        sample_df,
        layout,
        more_than=max(1, fraction * estimated_suffixes / num_groups / 4),
    )

    num_ranges = min(num_groups, _MAX_RANGES)
    slices = (
        sample_df.sample(
            min(1.0, _SPLITTER_SAMPLE_BYTES / (fraction * total_bytes)), seed=0
        )
        .toArrow()
        .to_batches()
    )
    return Exchange(
        layout,
        hot_prefixes,
        _choose_splitters(slices, layout, hot_prefixes, num_ranges),
        -(-num_groups // num_ranges),
    )


def _sample_slices(texts: DataFrame, fraction: float, window: int) -> DataFrame:
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(_SLICE_BYTES))
    sampled_start = F.explode(F.filter(starts, lambda _: F.rand(0) < fraction))
    slices = texts.filter(F.length("text") >= window).withColumn("start", sampled_start)
    return slices.select(
        "rank", "twin", F.substr("text", "start", F.lit(_SLICE_BYTES)).alias("text")
    )


def _find_hot_prefixes(
    sample_df: DataFrame, layout: KeyLayout, more_than: float
) -> np.ndarray:
    counts = (
        map_batches(sample_df, partial(_hash_prefixes, layout), "stem long")
        .groupBy("stem")
        .count()
    )
    hot_prefixes = (
        counts.filter(F.col("count") > more_than)
        .orderBy(F.desc("count"), "stem")
        .limit(_MAX_HOT_PREFIXES)
    )
    return np.sort(hot_prefixes.toArrow()["stem"].to_numpy().view(np.uint64))


def _hash_prefixes(layout: KeyLayout, batches: Batches) -> Batches:
    for suffixes in scan_suffixes(layout, np.zeros(0, np.uint64), batches):
        yield pa.record_batch(
            {"stem": hash_rows(suffixes.keys[:, : layout.stem]).view(np.int64)}
        )


def _choose_splitters(
    slices: Iterable[pa.RecordBatch],
    layout: KeyLayout,
    hot_prefixes: np.ndarray,
    num_ranges: int,
) -> np.ndarray:
    sampled_keys = [
        suffixes.keys for suffixes in scan_suffixes(layout, hot_prefixes, slices)
    ]
    keys = np.unique(
        as_byte_strings(
            np.vstack([np.zeros((1, layout.width), np.uint8), *sampled_keys])
        )
    )
    quantiles = (
        keys[np.arange(1, num_ranges) * len(keys) // num_ranges]
        .view(np.uint8)
        .reshape(-1, layout.width)
    )
    return as_byte_strings(_build_routing_keys(layout, quantiles, hot_prefixes))


def _build_routing_keys(
    layout: KeyLayout, keys: np.ndarray, hot_prefixes: np.ndarray
) -> np.ndarray:
    """Zero the bytes after the prefix to co-locate keys that share it. Keys with a hot prefix are left intact."""
    routing_keys = (
        keys * has_hot_prefix(layout, keys, hot_prefixes).view(np.uint8)[:, None]
    )
    routing_keys[:, : layout.stem] = keys[:, : layout.stem]
    return routing_keys
