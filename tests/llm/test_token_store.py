import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    row_multiset,
    make_documents_df,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    rank,
    read_sample_rows,
    tokenizer_path,
)
from tripflow.llm.queries import stored_tokens
from tripflow.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)


def test_stored_sample_corpus_matches_reference_tokenizer(spark, data_root, sample_dir):
    expected, start = Counter(), 0
    for doc_id, text in sorted(read_sample_rows(data_root)):
        token_ids = np.array([*reference_token_ids(text), 1], "<u4")
        expected[doc_id, start, len(token_ids), zlib.crc32(token_ids)] += 1
        start += len(token_ids)
    assert row_multiset(stored_tokens(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "vocabulary, encoding, stored_as",
    [
        ("word_bpe_49k.json", "dictionary", "PLAIN_DICTIONARY"),
        ("byte_bpe_50k.json", "delta", "DELTA_BINARY_PACKED"),
    ],
)
def test_edge_case_documents_round_trip_in_order(
    spark, tmp_path, vocabulary, encoding, stored_as
):
    documents = make_edge_case_documents()
    write_token_store(
        make_documents_df(spark, documents),
        str(tmp_path),
        7,
        tokenizer_path(vocabulary),
        encoding,
    )
    rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert Counter((row.doc_id, *row.token_ids) for row in rows) == Counter(
        (doc_id, *reference_token_ids(text, vocabulary), 7)
        for doc_id, text in documents
    )
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in documents), key=rank
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    column_chunk = (
        pq.read_metadata(min((tmp_path / "tokens").glob("*.parquet")))
        .row_group(0)
        .column(4)
    )
    assert (
        stored_as in column_chunk.encodings
        and column_chunk.has_offset_index
        and column_chunk.has_column_index
    )


def test_reads_token_range_across_row_groups_and_shards(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    documents_df = make_documents_df(
        spark, [(i * 7 % 2000, generate_text(i, 20)) for i in range(2000)]
    )
    write_token_store(documents_df, str(tmp_path), end_id=1, row_group_bytes=1 << 14)
    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    assert len(files) > 1 and all(
        pq.read_metadata(file).num_row_groups > 1 for file in files
    )
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(2000))

    rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    for start, end in [
        (rows[400].start, rows[1700].start),
        (rows[9].start - 1, rows[9].start + 1),
        (-5, 0),
    ]:
        expected = [
            row for row in rows if row.start < end and row.start + row.n_tokens > start
        ]
        assert (
            read_token_range(spark, str(tmp_path), start, end)
            .orderBy("start")
            .collect()
            == expected
        )


def test_empty_input_writes_empty_store_and_rejects_overwrite(spark, tmp_path):
    write_token_store(make_documents_df(spark, []), str(tmp_path), end_id=1)
    assert read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_token_store(make_documents_df(spark, []), str(tmp_path), end_id=1)
