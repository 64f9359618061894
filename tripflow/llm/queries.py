"""Queries that run each corpus operator on a full table in a data directory, replacing large outputs with hashes."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.arrays import unpack_list_array
from tripflow.llm.decontamination import find_contamination
from tripflow.llm.exact_dedup import find_duplicates_in_files
from tripflow.llm.jaccard.join import group_near_duplicates
from tripflow.llm.jaccard.shingles import JaccardSimilarity
from tripflow.llm.language_id import identify_languages, train_language_model
from tripflow.llm.packing import chunk_documents, pack_chunks
from tripflow.llm.personal_data import IDENTIFIER_KIND, PII_PATTERNS, find_personal_data
from tripflow.llm.scratch import Scratch
from tripflow.llm.suffixes.dedup import remove_repeated_spans
from tripflow.llm.tasks import Batches, map_batches
from tripflow.llm.token_store import read_token_store, write_token_store
from tripflow.llm.url_filter import classify_urls, create_rule_table
from tripflow.sources.tables import table_path
from tripflow.sources.workspace import create_scratch_folder

# (verdict, host, path) rules applied by ``url_verdicts``.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def load_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Load the ``documents``, ``pages``, ``benchmark`` or ``conversations`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching rule and allow/block verdict."""
    return classify_urls(
        load_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store and read back each document's offset, length and checksum."""
    store_dir = create_scratch_folder(spark, "tokens")
    write_token_store(load_corpus_table(spark, data_dir), store_dir, end_id=1)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return Scratch(spark, "checksums").stage(
        map_batches(read_token_store(spark, store_dir), _with_checksums, schema)
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes found in earlier documents; return removal stats and a hash of the remaining text."""
    return remove_repeated_spans(load_corpus_table(spark, data_dir), window=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% ``held_out`` split."""
    docs = load_corpus_table(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's checksum and position."""
    chunks = chunk_documents(load_corpus_table(spark, data_dir), end_id=0)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("token_bytes")).drop("token_bytes")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    duplicates = find_duplicates_in_files(spark, table_path(data_dir, "documents"))
    return duplicates.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose 3-word shingles have at least 90% Jaccard similarity."""
    return group_near_duplicates(
        load_corpus_table(spark, data_dir), JaccardSimilarity(words=3, percent=90)
    ).drop("text_hash")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matched items."""
    docs, benchmark = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, and all its spans formatted as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(load_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[count_spans(kind) for kind in PII_PATTERNS if kind != IDENTIFIER_KIND],
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != IDENTIFIER_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _with_checksums(batches: Batches) -> Batches:
    for batch in batches:
        token_ids, offsets = unpack_list_array(batch["token_ids"])
        checksums = [
            zlib.crc32(token_ids[start:end].astype("<u4"))
            for start, end in pairwise(offsets)
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
