"""Detect records duplicated across files, which a load that tracks only file names would double-count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.schemas import TRIPS_LAYOUT, CsvLayout
from tripflow.sources.delimited import count_fields, filter_data_lines
from tripflow.sources.lines import read_lines
from tripflow.sources.tables import table_path


def find_resent_lines(lines: DataFrame, layout: CsvLayout = TRIPS_LAYOUT) -> DataFrame:
    """Count each file's exact duplicates of records from earlier files, grouped by the ``first_file`` they appear in.

    Files are assumed to arrive in name order. ``share`` is the fraction of the file's records, meaning its
    data lines with enough fields. Lines are shuffled as hashes, one per distinct line and file.
    """
    records = filter_data_lines(lines, layout).filter(
        count_fields() >= len(layout.required_columns)
    )
    digest = F.unhex(F.sha2("line_text", 256)).alias("digest")
    return (
        records.groupBy(digest, "file_name")
        .count()
        .withColumn("first_file", F.min("file_name").over(Window.partitionBy("digest")))
        .groupBy("file_name", "first_file")
        .agg(F.sum("count").alias("resent_lines"))
        .withColumn(
            "share",
            F.col("resent_lines")
            / F.sum("resent_lines").over(Window.partitionBy("file_name")),
        )
        .filter(F.col("first_file") != F.col("file_name"))
    )


def run_resent_file_lines(spark: SparkSession, source_path: str) -> DataFrame:
    """List the trip files under ``source_path`` that duplicate lines from an earlier file."""
    return find_resent_lines(read_lines(spark, source_path))


def resent_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zone-coded trip files that duplicate lines from an earlier file, with the share duplicated."""
    return run_resent_file_lines(spark, table_path(data_dir, "trips_csv"))
