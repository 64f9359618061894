"""A positional inverted index for exact phrase and proximity search over a corpus.

The index is a Parquet table split into segments of a few megabytes of text. Each segment has one row
per term with its delta-encoded positions, so posting lists do not grow with the corpus, even for
frequent terms. A search reads only the posting lists of its own terms. It takes the positions of a
phrase's rarest term, shifts them by the term's offset, and intersects them with the remaining terms
in order of increasing frequency.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    slices_by_weight,
    concat_ranges,
    iter_text_blocks,
)
from tripflow.llm.documents import text_hash, select_texts
from tripflow.llm.scratch import Scratch, create_writer
from tripflow.llm.tasks import Batches, map_batches, map_groups

# The composite key that identifies a document in the index.
SLOT_KEY = ("segment", "slot")

_DOCUMENT_TYPE = "struct<doc_id: long, text_hash: long, n_words: long>"
_INDEX_SCHEMA = (
    f"segment long, term binary, gaps binary, documents array<{_DOCUMENT_TYPE}>"
)
_MATCHES_SCHEMA = "segment long, slot long, phrase_id string, start long, end long"
# Sentinel term whose postings are the document start positions. Its row also lists the segment's documents.
_DOCUMENT_STARTS_TERM = b""
_SEGMENT_BYTES = 9 << 20
_WINDOW_BATCH_SIZE = 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 19
# Lookup table that maps each byte to its lowercase form, or to 0 if it is a word separator.
_WORD_BYTES = np.uint8(
    [
        byte if byte > 127 or chr(byte).isalnum() else 0
        for byte in bytes(range(256)).lower()
    ]
)


class PhraseIndex:
    """A positional inverted index stored in a Parquet directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._rows = spark.read.schema(_INDEX_SCHEMA).parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Index the full texts without a shuffle. ``path`` must not exist yet. A null text has no words."""
        create_writer(
            map_batches(select_texts(docs, text_hash()), _index_segments, _INDEX_SCHEMA)
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``segment``, ``slot``, ``doc_id``, ``text_hash`` and ``n_words`` for every indexed row."""
        rows = self._rows.filter(F.col("term") == F.lit(_DOCUMENT_STARTS_TERM))
        return rows.select(
            "segment", F.posexplode("documents").alias("slot", "document")
        ).select(*SLOT_KEY, "document.*")

    def search(
        self,
        phrases: DataFrame,
        window: int = 13,
        slop: int = 0,
        block_bytes: int = 16 << 20,
    ) -> DataFrame:
        """Find occurrences of any ``window`` consecutive words of each phrase (``phrase_id``, ``text``).

        Returns ``segment``, ``slot``, ``phrase_id`` as a string, and ``start`` and ``end`` as word offsets
        in the document, end exclusive. Phrases shorter than ``window`` must match in full, and phrases
        without words never match. ``slop`` is the total number of intervening words allowed, and each
        start is returned with its earliest end. There is no limit on the number of phrases: they are
        broadcast in blocks of about ``block_bytes``, and each block requires one scan of the index.
        """
        scratch = Scratch(self._spark, "matches")
        phrases = phrases.select(
            F.col("phrase_id").cast("string"), F.col("text").cast("string")
        )
        phrases = scratch.stage(phrases.filter(F.isnotnull("text")).distinct())
        row_bytes = F.octet_length(F.concat_ws(" ", "phrase_id", "text"))
        num_blocks = (phrases.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes + 1
        path = scratch.new_path()
        for block_id in range(num_blocks):
            block = phrases.filter(
                F.pmod(F.xxhash64("phrase_id", "text"), F.lit(num_blocks)) == block_id
            ).toArrow()
            windows = _Windows.of(block, window)
            terms = self._spark.createDataFrame(pa.table({"term": windows.terms}))
            postings = self._rows.join(F.broadcast(terms), "term", "left_semi").drop(
                "documents"
            )
            windows_bc = self._spark.sparkContext.broadcast(windows)
            scratch.write(
                map_groups(
                    postings,
                    "segment",
                    partial(_search_segment, windows_bc, slop),
                    _MATCHES_SCHEMA,
                ),
                path,
            )
            windows_bc.destroy()
        return self._spark.read.schema(_MATCHES_SCHEMA).parquet(path)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts and return a flat array of words with each text's offset into it."""
    data, offsets = unpack_binary_array(texts)
    data = _WORD_BYTES[data]
    in_word = np.append(data != 0, False)
    is_word_start = in_word & run_start_mask(in_word)
    is_word_start[offsets] = in_word[offsets]
    word_bytes = data[in_word[:-1]]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words.dictionary_encode(), np.flatnonzero(is_word_start).searchsorted(
        offsets
    )


def _index_segments(batches: Batches) -> Batches:
    for block_id, block in enumerate(iter_text_blocks(batches, _SEGMENT_BYTES)):
        words, doc_starts = _words(block["text"])
        sort_order = pc.sort_indices(words.dictionary).to_numpy()
        term_ids = sort_order.argsort()[words.indices.to_numpy()]
        posting_keys = np.sort(term_ids << 32 | np.arange(len(words)))
        positions = np.concatenate([doc_starts[:-1], posting_keys]).astype(np.uint32)
        offsets = lengths_to_offsets(np.append(block.num_rows, np.bincount(term_ids)))
        gaps = np.diff(positions, prepend=np.uint32(0))
        gaps[offsets[:-1]] = positions[offsets[:-1]]

        documents = block.select(["doc_id", "text_hash"]).append_column(
            "n_words", pa.array(np.diff(doc_starts))
        )
        doc_list_offsets = pa.array(
            np.minimum(np.arange(len(offsets)), 1) * block.num_rows, pa.int32()
        )
        columns = {
            "segment": np.full(
                len(offsets) - 1, TaskContext.get().partitionId() << 24 | block_id
            ),
            "term": pa.concat_arrays(
                [pa.array([_DOCUMENT_STARTS_TERM]), words.dictionary.take(sort_order)]
            ),
            "gaps": to_binary_array(gaps, offsets),
            "documents": pa.ListArray.from_arrays(
                doc_list_offsets, documents.to_struct_array()
            ),
        }
        yield pa.record_batch(columns)


@dataclass(frozen=True)
class _Windows:
    """The distinct sliding windows of each phrase, stored as ranges of ``words``, which holds indices into ``terms``.

    Windows overlap, so they are materialized only in batches of bounded size.
    """

    terms: pa.Array
    words: np.ndarray
    width: int
    starts: np.ndarray
    ends: np.ndarray
    phrase_ids: pa.DictionaryArray

    @classmethod
    def of(cls, phrases: pa.Table, width: int) -> "_Windows":
        words, offsets = _words(phrases["text"].combine_chunks())
        lengths = np.diff(offsets)
        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        phrase_idx = segment_ids(counts).astype(np.int32)
        starts = concat_ranges(offsets[:-1], counts).astype(np.int32)
        ends = np.minimum(starts + width, offsets[phrase_idx + 1]).astype(np.int32)
        terms = pa.concat_arrays([words.dictionary, pa.array([_DOCUMENT_STARTS_TERM])])
        ids = pa.DictionaryArray.from_arrays(
            phrase_idx, phrases["phrase_id"].combine_chunks()
        )
        all_windows = cls(terms, words.indices.to_numpy(), width, starts, ends, ids)

        row_offsets = lengths_to_offsets(counts)
        is_first = np.zeros(len(starts), bool)
        for batch in slices_by_weight(counts, _WINDOW_BATCH_SIZE):
            rows = np.arange(row_offsets[batch.start], row_offsets[batch.stop])
            is_first[
                rows[
                    _distinct_row_indices(
                        np.column_stack([phrase_idx[rows], all_windows.spelled(rows)])
                    )
                ]
            ] = True
        return replace(
            all_windows,
            starts=starts[is_first],
            ends=ends[is_first],
            phrase_ids=ids.filter(is_first),
        )

    def spelled(self, rows: np.ndarray) -> np.ndarray:
        """Materialize the selected windows as rows of term ids, right-padded with -1."""
        positions = self.starts[rows, None] + np.arange(self.width)
        return np.where(
            positions < self.ends[rows, None],
            self.words.take(positions, mode="clip"),
            -1,
        )

    def made_of(self, has_term: np.ndarray) -> np.ndarray:
        """Return the indices of the windows whose terms are all set in the ``has_term`` mask."""
        cumulative_missing = lengths_to_offsets(~has_term[self.words])
        return np.flatnonzero(
            cumulative_missing[self.starts] == cumulative_missing[self.ends]
        )


def _distinct_row_indices(matrix: np.ndarray) -> np.ndarray:
    """Return the index of each distinct row's first occurrence. Hashing the rows is much faster than sorting them."""
    rows = to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    return np.unique(rows.dictionary_encode().indices.to_numpy(), return_index=True)[1]


class _Postings:
    """The posting lists of one segment, stored as a single sorted array of ``term_id << 32 | position``."""

    def __init__(self, lists: pa.Table, terms: pa.Array):
        term_ids = pc.index_in(lists["term"], terms).to_numpy().astype(np.int64)
        data, offsets = unpack_binary_array(
            lists["gaps"].take(term_ids.argsort()).combine_chunks()
        )
        term_ids = np.sort(term_ids)
        lengths = np.diff(offsets) // 4
        prefix_sums = lengths_to_offsets(data.view(np.uint32))
        keys = prefix_sums[1:] + np.repeat(
            (term_ids << 32) - prefix_sums[offsets[:-1] // 4], lengths
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self.counts = np.zeros(len(terms), np.int64)
        self.counts[term_ids] = lengths
        self._firsts = lengths_to_offsets(self.counts)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return all positions of the given terms, concatenated term by term."""
        return (
            self._keys[concat_ranges(self._firsts[term_ids], self.counts[term_ids])]
            & 0xFFFFFFFF
        )

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value past all positions if none."""
        bases = term_ids.astype(np.int64) << 32
        return (
            self._keys[self._keys.searchsorted(bases + np.maximum(min_positions, 0))]
            - bases
        )


def _search_segment(shared: Broadcast, slop: int, lists: pa.Table) -> pa.Table:
    windows: _Windows = shared.value
    postings = _Postings(lists, windows.terms)
    matches = [np.zeros((3, 0), np.int64), *_find_occurrences(postings, windows, slop)]
    rows, first_positions, last_positions = np.hstack(matches)
    doc_starts = postings.positions(np.array([len(windows.terms) - 1]))
    slots = doc_starts.searchsorted(first_positions, "right") - 1
    columns = {
        "segment": np.full(len(rows), lists["segment"][0].as_py()),
        "slot": slots,
        "phrase_id": windows.phrase_ids.take(rows).cast(pa.string()),
        "start": first_positions - doc_starts[slots],
        "end": last_positions + 1 - doc_starts[slots],
    }
    return pa.table(columns).filter(
        doc_starts.searchsorted(last_positions, "right") - 1 == slots
    )


def _find_occurrences(
    postings: _Postings, windows: _Windows, slop: int
) -> Iterator[np.ndarray]:
    """Yield the window index and the first and last position of each match, in batches of bounded size."""
    candidates = windows.made_of(postings.counts > 0)
    for start in range(0, len(candidates), _WINDOW_BATCH_SIZE):
        rows = candidates[start : start + _WINDOW_BATCH_SIZE]
        words = windows.spelled(rows)
        counts = np.where(words < 0, np.iinfo(np.int64).max, postings.counts[words])
        for batch in slices_by_weight(
            counts.min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            matched, starts, last_positions = _intersect_postings(
                postings, words[batch], counts[batch].argsort(axis=1), slop
            )
            yield np.stack([rows[batch][matched], starts, last_positions])


def _intersect_postings(
    postings: _Postings, words: np.ndarray, by_rarity: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    rarest_terms = words[np.arange(len(words)), by_rarity[:, 0]]
    rows = segment_ids(postings.counts[rarest_terms])
    starts = postings.positions(rarest_terms) - by_rarity[rows, 0]
    for offsets in by_rarity.T[1:]:
        term_ids = words[rows, offsets[rows]]
        expected = starts + offsets[rows]
        keep = term_ids < 0
        keep[~keep] = (
            postings.next_position(term_ids[~keep], expected[~keep] - slop)
            <= expected[~keep] + slop
        )
        rows, starts = rows[keep], starts[keep]

    # All terms are within slop of their expected positions. Verify their order from each candidate start.
    start_counts = np.full(len(rows), slop + 1)
    rows, starts = np.unique(
        np.stack(
            [rows.repeat(start_counts), concat_ranges(starts - slop, start_counts)]
        ),
        axis=1,
    )
    last_positions = starts - 1
    for offset, column in enumerate(words.T):
        is_word = column[rows] >= 0
        last_positions[is_word] = postings.next_position(
            column[rows[is_word]], last_positions[is_word] + 1
        )
        within_slop = last_positions <= starts + offset + (slop if offset else 0)
        rows = rows[within_slop]
        starts = starts[within_slop]
        last_positions = last_positions[within_slop]
    return rows, starts, last_positions
