"""Detect duplicate windows in sorted suffixes and convert the findings into spans to remove.

A finding covers ``count`` consecutive windows at ``start`` in one document. They either occur in an earlier
document, or are a back-reference to the windows at ``source`` in the same document and are removed if those are.
"""

import numpy as np
import pyarrow as pa

from tripflow.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from tripflow.llm.suffixes.anchors import KeyLayout, Suffixes
from tripflow.llm.suffixes.runs import as_byte_strings
from tripflow.llm.tasks import Batches

FIELDS = ("rank", "twin", "start", "count", "source")
EARLIER_DOCUMENT = -1

_CUT_BYTES = 1 << 20


def has_earlier_occurrence(labels: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose label also occurs with a smaller rank. Labels must be consecutive from 1."""
    min_ranks = np.full(len(labels) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, labels, ranks)
    return ranks > min_ranks[labels]


def build_full_match_findings(
    suffixes: Suffixes, sources: np.ndarray | int = EARLIER_DOCUMENT
) -> pa.RecordBatch:
    """Build findings that cover every window anchored by these suffixes."""
    counts = suffixes.greatest_lead - suffixes.least_lead + 1
    return _merge_adjacent_findings(
        suffixes.rank, suffixes.twin, suffixes.first_window, counts, sources
    )


def build_partial_match_findings(
    layout: KeyLayout, suffixes: Suffixes, order: np.ndarray, lcps: np.ndarray
) -> pa.RecordBatch:
    """Build findings for duplicate windows of partially matching keys, given their sorted ``order`` and LCP array.

    Two windows with the same lead are equal if their suffixes match up to the end of the window, which
    puts them in a contiguous range of that order, and the bytes before their anchors also match.
    """
    max_lcps = np.maximum(lcps, np.append(lcps[1:], 0))
    is_candidate = max_lcps >= layout.stem
    suffixes = suffixes[order[is_candidate]]
    lcps = lcps[is_candidate]
    max_lcps = max_lcps[is_candidate]

    is_duplicate = np.zeros((len(suffixes), layout.leads + 2), np.int8)
    min_lead = suffixes.least_lead.copy()
    max_lead = suffixes.greatest_lead.copy()
    for lead in range(layout.leads):
        required_lcp = layout.window - lead
        rows = np.flatnonzero(
            (min_lead <= lead) & (lead <= max_lead) & (max_lcps >= required_lcp)
        )
        range_ids = (
            (lcps < required_lcp)
            .cumsum()[rows]
            .astype(">u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        windows = as_byte_strings(
            np.hstack([range_ids, suffixes.keys[rows, layout.width - 2 - lead : -2]])
        )
        window_order = windows.argsort(kind="stable")
        rows = rows[window_order]
        is_duplicate[rows, lead + 1] = has_earlier_occurrence(
            run_start_mask(windows[window_order]).cumsum(), suffixes.rank[rows]
        )
    edges = np.diff(is_duplicate, axis=1)
    (rows, start_leads), (_, end_leads) = np.nonzero(edges > 0), np.nonzero(edges < 0)
    starts = suffixes.position[rows] - end_leads + 1
    return _merge_adjacent_findings(
        suffixes.rank[rows],
        suffixes.twin[rows],
        starts,
        end_leads - start_leads,
        EARLIER_DOCUMENT,
    )


def _merge_adjacent_findings(*columns: np.ndarray | int) -> pa.RecordBatch:
    """Build findings from ``FIELDS`` columns, merging adjacent ones so a fully duplicated document takes one row."""
    table = np.array(np.broadcast_arrays(*columns), np.int64)
    rank, tiebreaker, start, count, source = table[:, np.lexsort(table[2::-1])]
    shift = np.where(source == EARLIER_DOCUMENT, np.iinfo(np.int64).min, source - start)
    gaps = start - lengths_to_offsets(count)[:-1]
    run_starts = np.flatnonzero(
        run_start_mask(rank)
        | run_start_mask(tiebreaker)
        | run_start_mask(shift)
        | run_start_mask(gaps)
    )
    counts = np.diff(lengths_to_offsets(count)[np.append(run_starts, len(count))])
    return pa.record_batch(
        [
            rank[run_starts],
            tiebreaker[run_starts],
            start[run_starts],
            counts,
            source[run_starts],
        ],
        FIELDS,
    )


def cut_texts(window: int, batches: Batches) -> Batches:
    """Apply findings to rows of ``doc_id``, ``text`` and ``found``, yielding the removed spans and remaining bytes."""
    for block in iter_text_blocks(batches, _CUT_BYTES):
        data, offsets = unpack_binary_array(block["text"])
        removal_mask = _build_removal_mask(window, block["found"], offsets)
        bounds = np.union1d(np.flatnonzero(run_start_mask(removal_mask)), offsets)
        starts = bounds[:-1][removal_mask[bounds[:-1]]]
        ends = bounds[1:][removal_mask[bounds[:-1]]]
        span_offsets = starts.searchsorted(offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        columns = {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(spans, span_offsets),
            "kept": to_binary_array(
                data[~removal_mask],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
        yield pa.record_batch(columns)


def _build_removal_mask(
    window: int, doc_findings: pa.ListArray, offsets: np.ndarray
) -> np.ndarray:
    starts, counts, sources = (
        column.to_numpy() for column in doc_findings.flatten().flatten()
    )
    doc_starts = np.repeat(
        offsets[:-1], doc_findings.value_lengths().fill_null(0).to_numpy()
    )
    is_backref = sources != EARLIER_DOCUMENT
    mask = np.zeros(offsets[-1], bool)
    mask[concat_ranges((doc_starts + starts)[~is_backref], counts[~is_backref])] = True
    is_source_removed = mask[
        concat_ranges((doc_starts + sources)[is_backref], counts[is_backref])
    ]
    mask[
        concat_ranges((doc_starts + starts)[is_backref], counts[is_backref])[
            is_source_removed
        ]
    ] = True
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        mask[step:] |= mask[:-step]
        covered += step
    return mask
