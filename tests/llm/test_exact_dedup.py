import re
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    row_multiset,
    make_documents_df,
    make_documents_table,
    make_edge_case_documents,
    rank,
)
from tests.support import collect_shuffle_metrics
from tripflow.llm import exact_dedup, statements
from tripflow.llm.exact_dedup import (
    find_duplicates,
    find_duplicates_in_files,
    start_dedup_stream,
    read_decisions,
)
from tripflow.llm.queries import exact_copies
from tripflow.llm.scratch import Scratch
from tripflow.operators.joins import BROADCAST_LIMIT_SETTING


def brute_force_dedup(documents):
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    sorted_groups = [sorted(ids, key=rank) for ids in groups.values()]
    return Counter(
        (doc_id, ids[0], len(ids), not index)
        for ids in sorted_groups
        for index, doc_id in enumerate(ids)
    )


def verdicts(decisions):
    return row_multiset(decisions, "doc_id", "keep_id", "group_size", "kept")


def length_digest(text):
    return F.length(text).cast("string")


@pytest.fixture
def shuffled(monkeypatch):
    """Record the columns and row count of each shuffle for every DataFrame written during a test."""
    metrics = []
    write_scratch = Scratch.write
    write_ledger = exact_dedup.write_table

    def record_shuffles(df):
        metrics.extend(collect_shuffle_metrics(df))
        return df

    monkeypatch.setattr(
        Scratch,
        "write",
        lambda scratch, df, path: write_scratch(scratch, record_shuffles(df), path),
    )
    monkeypatch.setattr(
        exact_dedup,
        "write_table",
        lambda df, dest, **kwargs: write_ledger(record_shuffles(df), dest, **kwargs),
    )
    return metrics


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert row_multiset(exact_copies(spark, sample_dir)) == Counter(
        connection.sql(statements.EXACT_COPIES).fetchall()
    )


def test_edge_case_documents_and_large_duplicate_group(spark, no_broadcasts):
    text_variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n\v\f b",
        " a b",
        "a b ",
        "a\u00a0b",
        "A b",
        "x" * 70_000,
    ]
    documents = (
        make_edge_case_documents()
        + list(enumerate(text_variants, 100))
        + [(2000 - i, "flood") for i in range(900)]
    )
    assert verdicts(
        find_duplicates(make_documents_df(spark, documents))
    ) == brute_force_dedup(documents)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    documents = list(enumerate(["aa", "bb", "aa", "cc", "bb", "d", "bb"]))
    decisions = find_duplicates(
        make_documents_df(spark, documents),
        digest=lambda text: F.length(text).cast("string"),
    )
    assert verdicts(decisions) == brute_force_dedup(documents)


def test_hash_collisions_do_not_merge_edge_cases_or_large_groups(spark):
    duplicates = [(100 + i, ("a b", "a\t b", "a c", "one")[i % 4]) for i in range(600)]
    documents = make_edge_case_documents() * 2 + duplicates
    assert verdicts(
        find_duplicates(make_documents_df(spark, documents), length_digest)
    ) == brute_force_dedup(documents)


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 3000], ids=["one pass", "several passes"]
)
def test_shuffles_only_candidate_texts_and_only_once(
    spark, set_conf, tmp_path, shuffled, broadcast_bytes
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    colliding_docs = [(i, f"{i % 7}") for i in range(200)]
    documents = colliding_docs + [(i, "x" * i) for i in range(200, 600)]
    input_dir = tmp_path / "in box+50%"
    input_dir.mkdir()
    for i in range(20):
        pq.write_table(
            make_documents_table(documents[i::20]), input_dir / f"é +%{i}.parquet"
        )
    assert verdicts(
        find_duplicates_in_files(spark, str(input_dir), length_digest)
    ) == brute_force_dedup(documents)
    assert (
        len(colliding_docs)
        <= sum(count for columns, count in shuffled if "text" in columns)
        < 1.1 * len(colliding_docs)
    )


def test_stream_shuffles_documents_by_digest_once(
    spark, no_broadcasts, tmp_path, shuffled
):
    documents = make_edge_case_documents() + [(i, f"text {i}") for i in range(100, 400)]
    source_path = str(tmp_path / "documents.parquet")
    state_dir = str(tmp_path / "state")
    pq.write_table(make_documents_table(documents), source_path)
    start_dedup_stream(spark, source_path, state_dir).awaitTermination()
    digest_shuffle_counts = [
        count
        for columns, count in shuffled
        if {"digest", "row"} <= set(columns) and "text" not in columns
    ]
    assert digest_shuffle_counts == [len(documents)]
    assert verdicts(read_decisions(spark, state_dir)) == brute_force_dedup(documents)


def test_read_decisions_does_not_shuffle_unique_documents(
    spark, no_broadcasts, tmp_path, shuffled
):
    unique_docs = [(i, f"text {i}") for i in range(100, 1100)]
    documents = make_edge_case_documents() * 2 + unique_docs
    source_path = str(tmp_path / "documents.parquet")
    state_dir = str(tmp_path / "state")
    pq.write_table(make_documents_table(documents), source_path)
    start_dedup_stream(spark, source_path, state_dir).awaitTermination()
    shuffled.clear()
    decisions = read_decisions(spark, state_dir)
    assert (
        sum(count for _, count in shuffled + collect_shuffle_metrics(decisions))
        < len(unique_docs) / 5
    )
    assert verdicts(decisions) == brute_force_dedup(documents)


def test_reads_and_resumes_ledger_without_unique_in_column(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")
    input_dir.mkdir()
    pq.write_table(
        make_documents_table(make_edge_case_documents()), input_dir / "0.parquet"
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            exact_dedup, "_LEDGER", exact_dedup._LEDGER.removesuffix(", unique_in long")
        )
        start_dedup_stream(spark, str(input_dir), state_dir).awaitTermination()
    assert verdicts(read_decisions(spark, state_dir)) == brute_force_dedup(
        make_edge_case_documents()
    )
    next_batch = [(1, "one"), (None, None), (None, "new"), (9, "newer")]
    pq.write_table(make_documents_table(next_batch), input_dir / "1.parquet")
    start_dedup_stream(spark, str(input_dir), state_dir).awaitTermination()
    assert verdicts(read_decisions(spark, state_dir)) == brute_force_dedup(
        make_edge_case_documents() + next_batch
    )


def test_digest_match_is_verified_against_text_from_earlier_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")
    input_dir.mkdir()
    batches = [[(7, "aa"), (8, "bb")], [(1, "bb"), (2, "aa"), (None, "cc")]]
    for batch_id, batch in enumerate(batches):
        pq.write_table(make_documents_table(batch), input_dir / f"{batch_id}.parquet")
        start_dedup_stream(
            spark, str(input_dir), state_dir, digest=length_digest
        ).awaitTermination()
    assert verdicts(read_decisions(spark, state_dir)) == brute_force_dedup(
        sum(batches, [])
    )


def test_empty_corpus(spark):
    assert find_duplicates(make_documents_df(spark, [])).count() == 0


def test_state_persists_across_batches_restarts_and_replay(spark, tmp_path):
    input_dir = tmp_path / "in box+50%"
    state_dir = tmp_path / "state"
    input_dir.mkdir()
    batches = [
        [(7, "old"), (8, "other")],
        [(9, "old")],
        [(2, "old"), (10, "new"), (11, "new")],
    ]

    def ingest_batches(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            pq.write_table(
                make_documents_table(batches[batch_id]),
                input_dir / f"é [{batch_id}].parquet",
            )
        query = start_dedup_stream(
            spark, str(input_dir), str(state_dir), files_per_batch=1
        )
        query.awaitTermination()
        assert any(
            "rocksdb" in name
            for name in query.lastProgress["stateOperators"][0]["customMetrics"]
        )

    ingest_batches(0, 1)
    assert verdicts(read_decisions(spark, str(state_dir))) == brute_force_dedup(
        batches[0] + batches[1]
    )
    ingest_batches(2)
    # Delete the commit marker to force a replay of the last batch.
    for commit_file in ("2", ".2.crc"):
        (state_dir / "_checkpoint" / "commits" / commit_file).unlink(missing_ok=True)
    ingest_batches()
    assert verdicts(read_decisions(spark, str(state_dir))) == brute_force_dedup(
        sum(batches, [])
    )
