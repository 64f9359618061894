"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four filter rows and preserve the
input columns. Null text is treated as empty, very long texts are not truncated, null IDs sort last,
and empty input produces empty output.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.decontamination import find_contamination
from tripflow.llm.documents import filter_by_decisions
from tripflow.llm.exact_dedup import find_duplicates
from tripflow.llm.jaccard.join import group_near_duplicates
from tripflow.llm.jaccard.shingles import JaccardSimilarity
from tripflow.llm.language_id import identify_languages, train_language_model
from tripflow.llm.packing import chunk_documents, pack_chunks
from tripflow.llm.queries import load_corpus_table
from tripflow.llm.scratch import create_writer
from tripflow.session import build_session
from tripflow.sources.filesystem import join_path, list_names
from tripflow.sources.sinks import is_finished
from tripflow.sources.workspace import create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows; drop texts with no letters or no matching language."""
    return filter_by_decisions(
        docs, identify_languages(docs, train_language_model(docs)), F.col("accepted")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping a single row with the smallest ID in each group."""
    return filter_by_decisions(docs, find_duplicates(docs), F.col("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each cluster linked by at least 80% Jaccard similarity on 5-word shingles.

    Texts with no words are always kept.
    """
    return filter_by_decisions(
        docs,
        group_near_duplicates(docs, JaccardSimilarity(words=5, percent=80)),
        F.col("kept"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark in ``sf_dir``."""
    report = find_contamination(docs, load_corpus_table(spark, sf_dir, "benchmark"))
    return filter_by_decisions(docs, report, ~F.col("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk with its token IDs and position."""
    return pack_chunks(
        chunk_documents(docs, end_id=0).withColumn("ids_crc32", F.crc32("token_bytes"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    return run_with_checkpoints(spark, sf_dir, create_scratch_folder(spark, "pipeline"))


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, target_dir: str
) -> DataFrame:
    """Run the pipeline, checkpointing each stage's output under ``<target_dir>/<stage>``.

    A rerun with the same target resumes after the last completed stage, so use a separate target for
    each corpus. Every stage attempt writes to a new directory; nothing is deleted or overwritten.
    """
    docs, pending_stages = None, []
    for name, stage in reversed(STAGES):
        if output_dir := find_stage_output(spark, target_dir, name):
            docs = spark.read.parquet(output_dir)
            break
        pending_stages.insert(0, (name, stage))
    if docs is None:
        docs = load_corpus_table(spark, data_dir)
    for name, stage in pending_stages:
        output_dir = join_path(target_dir, name, uuid.uuid4().hex)
        writer = create_writer(stage(spark, docs, data_dir))
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            output_dir
        )
        docs = spark.read.parquet(output_dir)
    return docs


def find_stage_output(
    spark: SparkSession, target_dir: str, stage_name: str
) -> str | None:
    """Return the stage's Parquet output directory, or None if no attempt has completed."""
    stage_dir = join_path(target_dir, stage_name)
    attempt_dirs = (
        join_path(stage_dir, attempt) for attempt in list_names(spark, stage_dir)
    )
    return next((path for path in attempt_dirs if is_finished(spark, path)), None)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "target_dir",
        help="folder for the results; stages finished there are not run again",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    run_with_checkpoints(spark, args.data_dir, args.target_dir)
    for name, _ in STAGES:
        if output_dir := find_stage_output(spark, args.target_dir, name):
            print(name, spark.read.parquet(output_dir).count(), output_dir, sep="\t")


if __name__ == "__main__":
    main()
