import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    row_multiset,
    make_documents_df,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    rank,
    read_sample_rows,
)
from tripflow.llm.arrays import lengths_to_offsets
from tripflow.llm.queries import repeated_spans
from tripflow.llm.suffixes import loser_trees
from tripflow.llm.suffixes.anchors import KeyLayout, Suffixes, build_anchor_keys
from tripflow.llm.suffixes.dedup import remove_repeated_spans
from tripflow.llm.suffixes.exchange import Exchange
from tripflow.llm.suffixes.runs import (
    as_byte_strings,
    decode_runs,
    encode_runs,
    common_prefix_lengths,
)


def brute_force_dedup(documents, window):
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in sorted(documents, key=lambda row: rank(row[0]))
    ]
    first_doc_by_window = {}
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                first_doc_by_window.setdefault(text[start : start + window], doc_id)
                != doc_id
            ):
                removal_mask[start : start + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, documents, window, **options):
    rows = remove_repeated_spans(
        make_documents_df(spark, documents), window, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in rows
    )
    assert actual == Counter(brute_force_dedup(documents, window))


def test_sample_corpus_matches_brute_force(spark, data_root, sample_dir):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(
            read_sample_rows(data_root), 50
        )
    )
    assert row_multiset(repeated_spans(spark, sample_dir)) == expected


def test_edge_case_documents(spark, no_broadcasts):
    assert_matches_brute_force(
        spark,
        [*make_edge_case_documents(), (1, "x" * 49), (20, "x" * 50)],
        50,
        run_size=5000,
    )


def test_empty_corpus_and_documents_shorter_than_window(spark):
    assert_matches_brute_force(spark, [], 50)
    assert_matches_brute_force(spark, [(1, "short"), (2, "short")], 50)


@pytest.mark.parametrize(
    "window, alphabet", [(1, "abcdefghijklmnopq\0"), (9, "a\0é"), (17, "ab")]
)
def test_random_texts_with_frequent_repeats(spark, window, alphabet):
    rng = random.Random(window)
    documents = [
        (rng.randrange(400), "".join(rng.choices(alphabet, k=rng.randrange(400))))
        for _ in range(300)
    ]
    assert_matches_brute_force(spark, documents, window, run_size=500)


def test_frequent_passage_truncated_to_varying_lengths(spark):
    passage = generate_text(0, 30)
    rng = random.Random(0)
    documents = []
    for doc_id in rng.sample(range(3000), 3000):
        excerpt = passage[rng.randrange(60) :][: rng.randrange(40, 200)] * rng.randint(
            1, 2
        )
        documents.append(
            (
                doc_id,
                generate_text(doc_id + 1, 25)
                + excerpt * (doc_id % 3 == 0)
                + generate_text(-doc_id, 3, 10**6),
            )
        )
    assert_matches_brute_force(spark, documents, 50, run_size=300)


def test_three_level_merge_handles_many_exact_and_near_duplicates(spark):
    texts = [
        replace_random_words(generate_text(i % 7, 40), i % 3, i) for i in range(400)
    ]
    documents = [
        *zip(random.Random(0).sample(range(400), 400), texts),
        *[(500, generate_text(9, 30) * 3)] * 40,
    ]
    assert_matches_brute_force(spark, documents, 50, run_size=300, fan_out=4)


@pytest.mark.parametrize(
    "groups, widths",
    [(1, [1]), (512, [1]), (900, [30, 1]), (20_000_000, [272**2, 272, 1])],
)
def test_level_count_grows_logarithmically_with_corpus_size(groups, widths):
    assert (
        Exchange(KeyLayout(50), np.zeros(0), np.zeros(0), groups).widths(512) == widths
    )


def make_sorted_runs(count, width):
    rng = np.random.default_rng(count)
    runs = [
        rng.integers(0, 2, (rng.integers(1, 200), width), np.uint8) * 255
        for _ in range(count)
    ]
    runs = [run[as_byte_strings(run).argsort()] for run in runs]
    return (
        np.vstack(runs),
        np.concatenate([common_prefix_lengths(run) for run in runs]),
        lengths_to_offsets(list(map(len, runs))),
    )


@pytest.mark.parametrize("count, width", [(1, 5), (2, 3), (16, 11), (17, 20), (300, 9)])
def test_loser_tree_merge_sorts_keys_and_tracks_common_prefix_lengths(count, width):
    keys, prefix_lengths, offsets = make_sorted_runs(count, width)
    order, merged_prefix_lengths = loser_trees.merge_runs(keys, prefix_lengths, offsets)
    assert sorted(order) == list(range(len(keys)))
    assert keys[order].tolist() == sorted(keys.tolist())
    assert merged_prefix_lengths.tolist() == common_prefix_lengths(keys[order]).tolist()


def test_loser_tree_merge_skips_known_prefixes(monkeypatch):
    keys, _, offsets = make_sorted_runs(16, 20)
    keys = np.hstack([np.ones((len(keys), 100), np.uint8), keys])
    prefix_lengths = common_prefix_lengths(keys)
    prefix_lengths[offsets[:-1]] = 0
    original_compare = loser_trees._KeyComparator.compare
    bytes_read = []

    def compare_spy(self, left, right, known_lengths):
        common_lengths, is_greater = original_compare(self, left, right, known_lengths)
        bytes_read.append((common_lengths - known_lengths).sum())
        return common_lengths, is_greater

    monkeypatch.setattr(loser_trees._KeyComparator, "compare", compare_spy)
    loser_trees.merge_runs(keys, prefix_lengths, offsets)
    # A naive merge of 16 runs reads the 100-byte common prefix four times per key.
    assert sum(bytes_read) < 30 * len(keys)


def test_front_coded_runs_round_trip():
    layout = KeyLayout(50)
    text = np.frombuffer((generate_text(0, 300, 8) * 2).encode(), np.uint8)
    keys, positions = build_anchor_keys(
        layout, text, np.array([0, len(text)]), np.zeros(0, np.uint64)
    )
    run = Suffixes(keys, -positions, positions % 3, positions)[
        as_byte_strings(keys).argsort()
    ]
    offsets = np.array([0, 1, 40, len(run)])
    decoded, _, decoded_offsets = decode_runs(
        layout, *zip(*encode_runs(layout, run, offsets))
    )
    assert all(
        np.array_equal(vars(run)[name], vars(decoded)[name]) for name in vars(run)
    )
    assert decoded_offsets.tolist() == offsets.tolist()
