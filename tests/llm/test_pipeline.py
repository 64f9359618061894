import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    row_multiset,
    make_documents_df,
    make_documents_table,
    replace_random_words,
    reference_token_ids,
    generate_text,
)

BENCHMARK_ITEM = generate_text(90, 30)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    clean_docs = [
        (1, generate_text(1, 300)),
        (2, generate_text(2, 20_000)),
        (2, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (3, "kalo"),
    ]
    dropped_by_stage = {
        "language_id": [(10, None), (11, ""), (2, "12 34")],
        "exact_dedup": [
            (20, generate_text(1, 300).replace(" ", "\n")),
            clean_docs[0],
            clean_docs[3],
        ],
        "near_dedup": [
            (30, replace_random_words(generate_text(1, 300), 4, 0)),
            (None, replace_random_words(generate_text(2, 20_000), 50, 0)),
        ],
        "decontamination": [(40, f"{generate_text(5, 100)} {BENCHMARK_ITEM}")],
    }
    documents = clean_docs + [row for rows in dropped_by_stage.values() for row in rows]
    docs = make_documents_df(spark, documents).withColumn(
        "lang", F.when(F.col("doc_id") != 3, "xx")
    )
    expected = row_multiset(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for document in dropped_by_stage[name]:
            expected[next(row for row in expected if row[:2] == document)] -= 1
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        output_df = spark.read.parquet(f"{data_dir}/{name}")
        assert output_df.dtypes == docs.dtypes and row_multiset(output_df) == +expected
        docs = output_df
    packed = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert packed.agg(F.sum("length")).first()[0] == sum(
        len(reference_token_ids(text)) + 1 for _, text in clean_docs
    )


def test_empty_corpus_passes_through_all_stages(spark, data_dir):
    empty_table = make_documents_table([]).append_column(
        "lang", pa.array([], pa.string())
    )
    pq.write_table(empty_table, f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    pq.write_table(
        make_documents_table([(1, "a"), (2, "b"), (3, "c")]),
        f"{data_dir}/documents.parquet",
    )
    target_dir, calls = tmp_path / "results", []

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            calls.append(doc_id)
            if calls == [1, 2]:
                raise ConnectionError("the cluster is gone")
            return docs.filter(F.col("doc_id") != doc_id)

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(1)), ("second", make_drop_stage(2))],
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, str(target_dir))
    # Simulate the partial output left by an interrupted write.
    partial_file = target_dir / "second" / "0" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_bytes(b"PAR1")

    assert row_multiset(
        corpus_pipeline.run_with_checkpoints(spark, data_dir, str(target_dir)).select(
            "doc_id"
        )
    ) == {(3,): 1}
    corpus_pipeline.main([data_dir, str(target_dir)])
    assert calls == [1, 2, 2] and partial_file.exists()
    assert [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()] == [
        ["first", "2"],
        ["second", "1"],
    ]
