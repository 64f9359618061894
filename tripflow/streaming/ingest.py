"""Stream zone-coded trip files into a typed table with exactly-once semantics."""

import time
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.trips import total_revenue
from tripflow.plans.ingest.quarantine import (
    OUTCOME,
    read_accepted,
    read_quarantined,
    with_outcome,
)
from tripflow.schemas import LINES_SCHEMA, TRIPS_LAYOUT
from tripflow.sources.filesystem import (
    join_path,
    exists,
    first_data_file,
    is_parquet_file,
    write_file_atomically,
    read_text,
)
from tripflow.sources.headers import group_files_by_header, header_matches_layout
from tripflow.sources.lines import assign_line_numbers, with_sequence_number
from tripflow.sources.sinks import overwrite_partitions
from tripflow.sources.tables import table_path
from tripflow.sources.workspace import create_scratch_folder
from tripflow.streaming.feeds import read_parquet_stream, read_text_stream, start

SourceFormat = Literal["auto", "text", "line_table"]

_FORMAT_MARKER = "_source_format"
_POLL_SECONDS = 0.5


def start_csv_ingest(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Strictly validate streamed lines and append them to the accepted or quarantined table.

    ``lines`` is a stream of line tables or the result of ``read_text_stream``. A text file whose
    header has a different column order is quarantined in full. Both tables are partitioned by
    batch ID, so a replayed batch overwrites its own partitions.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if "line_no" in batch_df.columns:
            validated_df = with_outcome(batch_df, TRIPS_LAYOUT)
        else:
            validated_df = with_outcome(
                assign_line_numbers(with_sequence_number(batch_df)),
                TRIPS_LAYOUT,
                _has_wrong_header(batch_df),
            )
        validated_df = validated_df.withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(
            validated_df,
            join_path(output_dir, TRIPS_LAYOUT.name),
            [OUTCOME, "batch_id"],
        )

    return start(lines, write_batch, output_dir, every)


def _has_wrong_header(lines: DataFrame) -> Column:
    names_by_path = dict(lines.select("file_path", "file_name").distinct().collect())
    paths_by_header = group_files_by_header(lines.sparkSession, list(names_by_path))
    mismatched_paths = [
        path
        for header, paths in paths_by_header.items()
        if not header_matches_layout(header, TRIPS_LAYOUT)
        for path in paths
    ]
    return F.col("file_name").isin([names_by_path[path] for path in mismatched_paths])


def summarize_ingest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return accepted and rejected row counts and accepted revenue per file loaded by ``start_csv_ingest``."""
    accepted = read_accepted(spark, output_dir, TRIPS_LAYOUT)
    quarantined = read_quarantined(spark, output_dir, TRIPS_LAYOUT)
    return (
        accepted.groupBy("file_name")
        .agg(F.count("*").alias("stored_rows"), total_revenue())
        .join(
            quarantined.groupBy("file_name").agg(F.count("*").alias("rejected_rows")),
            "file_name",
            "full",
        )
        .fillna(0, ["stored_rows", "rejected_rows"])
        .select("file_name", "stored_rows", "rejected_rows", "total_revenue")
    )


def run_stream_csv_ingest(
    spark: SparkSession,
    trips_path: str,
    output_dir: str,
    every: str | None = None,
    source_format: SourceFormat = "auto",
) -> DataFrame:
    """Ingest CSV trip files or line tables as they arrive in a directory, and return a per-file summary.

    The source format is saved next to the checkpoint and applies to all later runs. ``auto`` detects
    it from the content of the first file, polling until one arrives if ``every`` is set.
    """
    while (
        not (
            resolved_format := _resolve_source_format(
                spark, trips_path, output_dir, source_format
            )
        )
        and every
    ):
        time.sleep(_POLL_SECONDS)
    if resolved_format:
        lines = (
            read_text_stream(spark, trips_path)
            if resolved_format == "text"
            else read_parquet_stream(spark, trips_path, LINES_SCHEMA)
        )
        start_csv_ingest(lines, output_dir, every).awaitTermination()
    return summarize_ingest(spark, output_dir)


def _resolve_source_format(
    spark: SparkSession, path: str, output_dir: str, source_format: SourceFormat
) -> str | None:
    if exists(spark, join_path(output_dir, _FORMAT_MARKER)):
        saved_format = read_text(spark, join_path(output_dir, _FORMAT_MARKER))
        if source_format not in ("auto", saved_format):
            raise ValueError(
                f"{output_dir} is fed in the format {saved_format}, not {source_format}"
            )
        return saved_format
    if source_format == "auto":
        if not (sample_file := first_data_file(spark, path)):
            return None
        source_format = "line_table" if is_parquet_file(spark, sample_file) else "text"
    write_file_atomically(spark, output_dir, _FORMAT_MARKER, source_format.encode())
    return source_format


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ``trips_csv`` table as a stream, and count accepted and rejected rows per file."""
    return run_stream_csv_ingest(
        spark, table_path(data_dir, "trips_csv"), create_scratch_folder(spark, "stream")
    )
