import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    row_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tripflow.llm.decontamination import find_contamination
from tripflow.llm.phrase_index import SLOT_KEY, PhraseIndex
from tripflow.llm.queries import benchmark_overlap


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def extract_ngrams(text, length):
    words = split_words(text)
    return {
        words[start : start + length]
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def brute_force_contamination(documents, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in extract_ngrams(text, 13):
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in documents:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), tuple(sorted(matched_ids)), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def assert_matches_brute_force(spark, documents, items):
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )
    rows = find_contamination(make_documents_df(spark, documents), benchmark).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in rows
    )
    assert actual == Counter(brute_force_contamination(documents, items))
    assert all(
        sum(end - start for start, end in row.hit_spans) == row.n_hit for row in rows
    )


def test_sample_corpus_matches_brute_force(spark, data_root, sample_dir):
    reference_rows = brute_force_contamination(
        read_sample_rows(data_root),
        read_sample_rows(data_root, "benchmark", ["item_id", "text"]),
    )
    expected = Counter(
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in reference_rows
    )
    assert (
        any(row[-1] for row in expected)
        and row_multiset(benchmark_overlap(spark, sample_dir)) == expected
    )


def test_edge_case_documents_and_benchmark_items(spark):
    item = generate_text(50, 13, 10**6)
    first_half = " ".join(item.split()[:6])
    second_half = " ".join(item.split()[6:])
    items = [
        (2, item),
        (10, item),
        (10, generate_text(1, 20)),
        (None, "One!"),
        (4, None),
        (5, "?"),
        (6, "ha " * 30),
        (2, item),
    ]
    documents = make_edge_case_documents() + [
        (20, f"{item.replace(' ', ' -- ')} {generate_text(51, 247)}"),
        (21, f"{item} {generate_text(51, 248)}"),
        (22, first_half),
        (23, second_half),
        (24, "HA," * 100),
    ]
    assert_matches_brute_force(spark, documents, items)


def test_empty_corpus_or_empty_benchmark(spark):
    assert_matches_brute_force(spark, [], [(1, "word")])
    assert_matches_brute_force(spark, [(1, "word"), (2, None)], [])


@pytest.mark.parametrize("slop", [0, 2])
def test_multi_block_phrase_and_proximity_search_matches_brute_force(
    spark, tmp_path, slop
):
    documents = [(seed, generate_text(seed, 60, 6)) for seed in range(40)]
    phrases = [
        (str(seed), generate_text(100 + seed, 1 + seed % 6, 7)) for seed in range(18)
    ]
    expected = set()
    for doc_id, text in documents:
        words = split_words(text)
        for phrase_id, ngram in [
            (name, ngram)
            for name, phrase in phrases
            for ngram in extract_ngrams(phrase, 4)
        ]:
            for start in (
                position for position, word in enumerate(words) if word == ngram[0]
            ):
                search_window = enumerate(
                    words[start : start + len(ngram) + slop], start + 1
                )
                ends = [
                    next((end for end, word in search_window if word == term), None)
                    for term in ngram
                ]
                if ends[-1]:
                    expected.add((doc_id, phrase_id, start, ends[-1]))
    index = PhraseIndex.build(
        make_documents_df(spark, documents), str(tmp_path / "index")
    )
    matches = index.search(
        spark.createDataFrame(phrases, "phrase_id string, text string"),
        4,
        slop,
        block_bytes=150,
    )
    assert (
        set(
            row_multiset(
                matches.join(index.documents(), list(SLOT_KEY)),
                "doc_id",
                "phrase_id",
                "start",
                "end",
            )
        )
        == expected
    )


def test_benchmark_with_more_ngrams_than_fit_in_one_batch(spark):
    items = [(seed, generate_text(seed, 500)) for seed in range(300)]
    documents = [(seed, " ".join(text.split()[seed:])) for seed, text in items[::7]] + [
        (-1, generate_text(-1000, 50_000))
    ]
    assert_matches_brute_force(spark, documents, items)


def test_repeated_ngram_matches_once_per_position_and_phrase(spark, tmp_path):
    index = PhraseIndex.build(
        make_documents_df(spark, [(1, "ha ha ha")]), str(tmp_path / "index")
    )
    phrases = spark.createDataFrame(
        [("a", "ha " * 9), ("b", "ha ha"), ("c", "?")], "phrase_id string, text string"
    )
    assert row_multiset(index.search(phrases, 2), "phrase_id", "start") == {
        ("a", 0): 1,
        ("a", 1): 1,
        ("b", 0): 1,
        ("b", 1): 1,
    }
    assert index.search(phrases.filter("phrase_id = 'c'"), 2).count() == 0
