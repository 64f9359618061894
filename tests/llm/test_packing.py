import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    reference_token_ids,
    read_sample_rows,
)
from tripflow.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_bins,
    pack_chunks,
)
from tripflow.llm.queries import packed_pieces


def reference_chunks(documents, capacity):
    for doc_id, text in documents:
        token_ids = np.array([*reference_token_ids(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_contiguous_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, data_root, sample_dir):
    rows = packed_pieces(spark, sample_dir).collect()
    expected = Counter(
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in reference_chunks(
            read_sample_rows(data_root), 2048
        )
    )
    assert Counter(row[:5] for row in rows) == expected
    assert count_contiguous_sequences(rows, 2048) <= 1.01 * math.ceil(
        sum(row.length for row in rows) / 2048
    )


def test_edge_case_documents_round_trip_across_multiple_pools(spark):
    chunks = chunk_documents(
        make_documents_df(spark, make_edge_case_documents()), end_id=0, capacity=300
    )
    packed = pack_chunks(
        chunks.withColumns(dict.fromkeys(["no", "row", "offset"], F.lit("clash"))),
        300,
        pool_size=100,
    )
    rows = packed.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        reference_chunks(make_edge_case_documents(), 300)
    )
    sequences = {
        row.sequence_id: row.token_bytes for row in assemble_sequences(packed).collect()
    }
    assert count_contiguous_sequences(rows, 300) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.token_bytes)
        for row in rows
    )


def test_empty_corpus_returns_no_chunks(spark):
    assert (
        pack_chunks(chunk_documents(make_documents_df(spark, []), end_id=0)).count()
        == 0
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_bin_starts_with_longest_chunk_and_minimizes_slack(lengths):
    remaining = set(range(len(lengths)))
    for first, *rest in pack_bins(lengths, 30):
        assert lengths[first] == max(lengths[index] for index in remaining)
        remaining.remove(first)
        subsets = (
            subset
            for size in range(len(remaining) + 1)
            for subset in combinations(remaining, size)
        )
        sums = [sum(lengths[index] for index in (first, *subset)) for subset in subsets]
        assert sum(lengths[index] for index in (first, *rest)) == max(
            total for total in sums if total <= 30
        )
        assert len(set(rest) & remaining) == len(rest)
        remaining -= set(rest)
    assert not remaining


@pytest.mark.parametrize("length", [0, 31, None])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError):
        list(pack_bins([5, length], 30))
