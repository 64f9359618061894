import random
import re
from collections import Counter
from itertools import combinations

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
from tripflow.llm.components import connected_components
from tripflow.llm.jaccard.join import group_near_duplicates
from tripflow.llm.jaccard.meetings import CandidateGroup, Candidate
from tripflow.llm.jaccard.shingles import JaccardSimilarity
from tripflow.llm.queries import near_duplicate_groups
from tripflow.llm.scratch import Scratch

COLUMNS = ("doc_id", "n_shingles", "component_id", "group_size", "kept")


def extract_shingles(text, length):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def brute_force_groups(documents, shingle_length, threshold_percent):
    documents = sorted(documents, key=lambda row: rank(row[0]))
    shingle_sets = [extract_shingles(text, shingle_length) for _, text in documents]
    labels = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        sizes = len(left), len(right)
        if (
            labels[i] != labels[j]
            and left
            and 100 * min(sizes) >= threshold_percent * max(sizes)
        ):
            if 100 * (overlap := len(left & right)) >= threshold_percent * (
                sum(sizes) - overlap
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return Counter(
        (
            documents[index][0],
            len(shingle_sets[index]),
            documents[label][0],
            labels.count(label),
            index == label,
        )
        for index, label in enumerate(labels)
    )


def assert_matches_brute_force(
    spark, documents, shingle_length, threshold_percent, **options
):
    groups = group_near_duplicates(
        make_documents_df(spark, documents),
        JaccardSimilarity(shingle_length, threshold_percent),
        **options,
    )
    assert row_multiset(groups, *COLUMNS) == brute_force_groups(
        documents, shingle_length, threshold_percent
    )


def test_sample_corpus_matches_brute_force(spark, data_root, sample_dir):
    assert row_multiset(
        near_duplicate_groups(spark, sample_dir), *COLUMNS
    ) == brute_force_groups(read_sample_rows(data_root), 3, 90)


def test_edge_case_documents_and_pairs_at_similarity_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    boundary_docs = [
        (30, " ".join(words)),
        (31, " ".join(words[:84])),
        (32, " ".join(words[21:])),
        (33, "É"),
        (34, "é"),
    ]
    assert_matches_brute_force(spark, make_edge_case_documents() + boundary_docs, 5, 80)


def test_empty_corpus(spark):
    assert_matches_brute_force(spark, [], 5, 80)


def test_clusters_chains_and_near_misses_exceeding_block_size(spark, no_broadcasts):
    texts = [
        replace_random_words(generate_text(1, 200), 1, seed) for seed in range(120)
    ]
    texts += [
        replace_random_words(generate_text(2, 150), 1 + seed % 3, seed)
        for seed in range(120)
    ]
    texts += [
        " ".join(generate_text(3, 400).split()[step * 4 : step * 4 + 100])
        for step in range(60)
    ]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, seed % 9)}" for seed in range(100)
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 3, 90, block_shingles=3000
    )


@pytest.mark.parametrize("length, percent, vocabulary", [(1, 75, 90), (2, 50, 9)])
def test_randomly_overlapping_shingle_sets(spark, length, percent, vocabulary):
    documents = [
        (seed, generate_text(seed, 1 + seed % 150, vocabulary)) for seed in range(300)
    ]
    assert_matches_brute_force(spark, documents, length, percent, block_shingles=1000)


def test_verifies_only_pairs_that_overlap_under_every_ordering():
    group = CandidateGroup(JaccardSimilarity(1, 100))
    assert group.admit(Candidate(1, None, "same", 1, [[1], [2], [3]])) == []
    assert group.admit(Candidate(2, None, "same", 1, [[1], [2], [9]])) == []
    assert group.admit(Candidate(3, None, "same", 1, [[1, 7], [2], [3]])) == [(3, 1)]


def test_connected_components_of_long_randomly_ordered_path(spark):
    nodes = random.Random(0).sample(range(10, 74), 64)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (1, 2), (2, 1), (5, 5)], "node long, root long"
    )
    with Scratch(spark, "test") as scratch:
        assert dict(connected_components(scratch, edges).collect()) == dict.fromkeys(
            range(11, 74), 10
        ) | {2: 1}
