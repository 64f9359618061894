"""Exact substring deduplication: remove spans that also occur in a document with a smaller id.

Tasks sort their suffixes into bounded runs, partition the runs at sampled splitters and shuffle them,
front-coded, to merge groups whose number grows with the corpus. Equal windows then fall in a contiguous
range of the merged order. Large inputs need several merge levels: an intermediate reducer merges its
input for a range of groups into one run and repartitions it. Every level deduplicates equal keys and
forwards only the earliest, so no group is overloaded however many documents contain a span.
Matches are always decided by comparing bytes; hashes only affect how the work is distributed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import run_start_mask, to_list_array
from tripflow.llm.documents import text_hash, select_texts
from tripflow.llm.scratch import Scratch
from tripflow.llm.suffixes import findings
from tripflow.llm.suffixes.anchors import KeyLayout, Suffixes, scan_suffixes
from tripflow.llm.suffixes.exchange import Exchange, plan_exchange
from tripflow.llm.suffixes.loser_trees import merge_runs
from tripflow.llm.suffixes.runs import as_byte_strings, decode_runs, encode_runs
from tripflow.llm.tasks import Batches, map_batches, map_groups

_FINDINGS_SCHEMA = ", ".join(f"{name} long" for name in findings.FIELDS)
# A shuffle block holds a front-coded run or, if its group is negative, the findings its sender already resolved.
_SHUFFLE_BLOCKS_SCHEMA = (
    f"group long, heads binary, tails binary, settled array<struct<{_FINDINGS_SCHEMA}>>"
)
_REMOVALS_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, run_size: int = 300_000, fan_out: int = 512
) -> DataFrame:
    """Remove every span of ``window`` consecutive UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets, end
    exclusive) and the ``kept`` bytes, which may not be valid UTF-8. Windows are matched against the original
    input, never cross documents, and may overlap. A task holds about ``run_size`` suffixes at a time and
    splits them into at most ``fan_out`` partitions.

    Nothing is removed from texts that are null, empty or shorter than a window; very long texts are scanned
    in overlapping slices. Repeats within a document are kept. Rows with the same id are not deduplicated
    against each other, and null ids sort last. Empty input produces empty output, and other columns
    are ignored.
    """
    if run_size < 1 or fan_out < 2:
        raise ValueError(
            "a run needs a suffix or more, and is cut into two parts or more"
        )
    scratch = Scratch(docs.sparkSession, "suffixes")
    texts = _with_document_keys(scratch, docs)
    exchange = plan_exchange(scratch, texts, KeyLayout(window), run_size)
    first_width, *widths = exchange.widths(fan_out)
    blocks_df = map_batches(
        texts.drop("doc_id"),
        partial(_emit_sorted_runs, exchange, first_width, run_size),
        _SHUFFLE_BLOCKS_SCHEMA,
    )
    for width in widths:
        blocks_df = map_groups(
            blocks_df,
            "group",
            partial(_merge_and_repartition, exchange, width),
            _SHUFFLE_BLOCKS_SCHEMA,
        )
    findings_df = (
        scratch.stage(
            map_groups(
                blocks_df,
                "group",
                partial(_find_duplicates, exchange.layout),
                _FINDINGS_SCHEMA,
            )
        )
        .groupBy("rank", "twin")
        .agg(F.collect_set(F.struct("start", "count", "source")).alias("found"))
    )
    return map_batches(
        texts.join(findings_df, ["rank", "twin"], "left"),
        partial(findings.cut_texts, window),
        _REMOVALS_SCHEMA,
    )


def _with_document_keys(scratch: Scratch, docs: DataFrame) -> DataFrame:
    """Add the sort key ``rank`` and the tiebreaker ``twin``, which is 0 for unique ranks so that it compresses well."""
    texts = select_texts(docs).withColumn(
        "rank", F.coalesce("doc_id", F.lit(2**63 - 1))
    )
    duplicate_ranks = texts.groupBy("rank").count().filter(F.col("count") > 1)
    tiebreaker = F.when(F.isnotnull("count"), text_hash()).otherwise(0)
    joined_df = scratch.join(
        texts, duplicate_ranks, ["rank"], "left", counted_in="count"
    )
    return joined_df.select(
        "doc_id", "rank", tiebreaker.alias("twin"), F.col("text").cast("binary")
    )


def _emit_sorted_runs(
    exchange: Exchange, width: int, run_size: int, batches: Batches
) -> Batches:
    suffix_batches = scan_suffixes(exchange.layout, exchange.crowded, batches)
    run_number = 0
    while run := _next_sorted_run(suffix_batches, run_size):
        run, resolved = _deduplicate_keys(run)
        run_number += 1
        yield _build_shuffle_blocks(
            exchange,
            width,
            hash((TaskContext.get().partitionId(), run_number)) % 2**62,
            run,
            resolved,
        )


def _next_sorted_run(
    suffix_batches: Iterator[Suffixes], run_size: int
) -> Suffixes | None:
    """Read about ``run_size`` suffixes and sort them by key, then by document. Return None if none remain."""
    parts, size = [], 0
    while size < run_size and (part := next(suffix_batches, None)) is not None:
        parts.append(part)
        size += len(part)
    if not size:
        return None
    run = Suffixes.concat(parts)
    parts.clear()
    run = run[np.lexsort((run.twin, run.rank))]
    return run[as_byte_strings(run.keys).argsort(kind="stable")]


def _deduplicate_keys(run: Suffixes) -> tuple[Suffixes, pa.RecordBatch]:
    """Return each key's first suffix in its earliest document, and findings for the dropped duplicates."""
    is_new_key = run_start_mask(as_byte_strings(run.keys))
    in_earlier_doc = findings.has_earlier_occurrence(is_new_key.cumsum(), run.rank)
    is_first = ~in_earlier_doc & (is_new_key | run_start_mask(run.twin))
    sources = np.where(
        in_earlier_doc,
        findings.EARLIER_DOCUMENT,
        run.first_window[is_first][is_first.cumsum() - 1],
    )
    is_duplicate = sources != run.first_window
    return run[is_first], findings.build_full_match_findings(
        run[is_duplicate], sources[is_duplicate]
    )


def _build_shuffle_blocks(
    exchange: Exchange,
    width: int,
    sender_id: int,
    run: Suffixes,
    resolved: pa.RecordBatch,
) -> pa.RecordBatch:
    """Partition a sorted run into ranges of ``width`` groups, salted by ``sender_id`` across ``width`` reducers each."""
    groups = exchange.groups_of(run.keys) // width * width + sender_id % width
    group_order = groups.argsort(kind="stable")
    bounds = np.append(np.flatnonzero(run_start_mask(groups[group_order])), len(run))
    headers, payloads = zip(*encode_runs(exchange.layout, run[group_order], bounds))
    columns = {
        "group": np.append(groups[group_order[bounds[:-1]]], ~sender_id),
        "heads": [*headers, None],
        "tails": [*payloads, None],
        "settled": to_list_array(
            resolved.to_struct_array(),
            np.append(np.zeros_like(bounds), resolved.num_rows),
        ),
    }
    return pa.record_batch(columns)


def _merge_shuffle_blocks(
    layout: KeyLayout, parcels: pa.Table
) -> tuple[Suffixes, np.ndarray, np.ndarray, pa.RecordBatch]:
    """Return all suffixes, the merged order and LCPs of keys not in an earlier document, and findings for the rest."""
    suffixes, lcps, bounds = decode_runs(
        layout, parcels["heads"].to_pylist(), parcels["tails"].to_pylist()
    )
    order, lcps = merge_runs(suffixes.keys, lcps, bounds)
    in_earlier_doc = findings.has_earlier_occurrence(
        (lcps < layout.width).cumsum(), suffixes.rank[order]
    )
    retained = np.flatnonzero(~in_earlier_doc)
    lcps = np.minimum.reduceat(
        lcps[: retained[-1] + 1], np.append(0, retained[:-1] + 1)
    )
    return (
        suffixes,
        order[retained],
        lcps,
        findings.build_full_match_findings(suffixes[order[in_earlier_doc]]),
    )


def _merge_and_repartition(
    exchange: Exchange, width: int, parcels: pa.Table
) -> pa.Table:
    if (group := parcels["group"][0].as_py()) < 0:
        return parcels
    suffixes, order, _, resolved = _merge_shuffle_blocks(exchange.layout, parcels)
    return pa.table(
        _build_shuffle_blocks(exchange, width, group, suffixes[order], resolved)
    )


def _find_duplicates(layout: KeyLayout, parcels: pa.Table) -> pa.Table:
    if parcels["group"][0].as_py() < 0:
        return pa.Table.from_struct_array(parcels["settled"].combine_chunks().flatten())
    suffixes, order, lcps, resolved = _merge_shuffle_blocks(layout, parcels)
    return pa.Table.from_batches(
        [resolved, findings.build_partial_match_findings(layout, suffixes, order, lcps)]
    )
