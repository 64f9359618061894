"""Read input files as DataFrames with one row per line.

A line source is either raw text files or a line table: Parquet with the columns ``file_name``,
``line_no`` and ``line_text``. A text file's name is its path relative to the source root,
so ``in/*/trips.csv`` yields names such as ``01/trips.csv``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.joins import size_aware_join
from tripflow.schemas import LINES_SCHEMA, CsvLayout
from tripflow.sources.filesystem import (
    first_data_file,
    is_parquet_file,
    literal_path,
    root_depth,
)
from tripflow.sources.headers import (
    group_files_by_header,
    header_matches_layout,
    extract_headers,
)
from tripflow.sources.workspace import stage


def is_parquet_source(spark: SparkSession, path: str) -> bool:
    """Return whether a source is Parquet rather than text, based on its first non-empty file."""
    sample_file = first_data_file(spark, path)
    return sample_file is not None and is_parquet_file(spark, sample_file)


def _file_name_column(spark: SparkSession, path: str) -> Column:
    """Build the ``file_name`` column for a source scan. Spark URI-encodes paths, so + must not decode to a space."""
    root_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{root_depth(spark, path)}}}/"
    relative_path = F.regexp_replace("_metadata.file_path", root_pattern, "")
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _scan_text(
    spark: SparkSession, paths: Sequence[str], layout: CsvLayout | None
) -> DataFrame:
    text_df = spark.read.text(list(paths))
    if layout:
        for header, files in group_files_by_header(spark, text_df.inputFiles()).items():
            if not header_matches_layout(header, layout):
                raise ValueError(
                    f"the header of {files[0]} does not have the column order of {layout.name}"
                )
    return text_df


def read_lines(
    spark: SparkSession, path: str, layout: CsvLayout | None = None
) -> DataFrame:
    """Read the ``file_name`` and ``line_text`` of every line in a single pass.

    Jobs that parse fields by position should pass ``layout``, so text files with a different column order raise.
    """
    if is_parquet_source(spark, path):
        return _read_line_table(spark, path).drop("line_no")
    return _scan_text(spark, [path], layout).select(
        _file_name_column(spark, path), F.col("value").alias("line_text")
    )


def read_lines_from_files(
    spark: SparkSession,
    path: str,
    file_names: DataFrame,
    layout: CsvLayout | None = None,
) -> DataFrame:
    """Like ``read_lines``, but only for ``file_names`` (at least one). Other text files are not opened."""
    if is_parquet_source(spark, path):
        return size_aware_join(read_lines(spark, path), file_names, ["file_name"])
    files = (
        _list_files(spark, path)
        .join(file_names, "file_name", "left_semi")
        .select("uri")
        .collect()
    )
    text_df = _scan_text(spark, [literal_path(uri) for (uri,) in files], layout)
    return text_df.select(
        _file_name_column(spark, path), F.col("value").alias("line_text")
    )


def read_numbered_lines(
    spark: SparkSession, path: str, layout: CsvLayout | None = None
) -> DataFrame:
    """Like ``read_lines``, but with a 1-based ``line_no`` within each file."""
    if is_parquet_source(spark, path):
        return _read_line_table(spark, path)
    # Two scans might split the files differently, so materialize the sequence numbers before using them.
    return assign_line_numbers(
        stage(
            with_sequence_number(
                with_split_metadata(_scan_text(spark, [path], layout), path)
            ),
            "lines",
        )
    )


def write_text_files(
    lines: DataFrame, folder: str, lines_per_file: int = 1_000_000
) -> None:
    """Write numbered lines as text files in a new folder. Long files are split, repeating the header in each part."""
    parts = lines.withColumn("part", F.expr(f"line_no div {lines_per_file:d}"))
    first_part = F.min("part").over(Window.partitionBy("file_name"))
    later_parts = (
        parts.select("file_name", "part")
        .distinct()
        .withColumn("is_later", F.col("part") > first_part)
    )
    headers = later_parts.filter("is_later").join(extract_headers(lines), "file_name")
    with_headers = parts.unionByName(
        headers.withColumnRenamed("header", "line_text"), allowMissingColumns=True
    )
    output_df = with_headers.withColumn(
        "file", F.concat_ws("-", F.sha2("file_name", 256), "part")
    ).repartition("file")
    output_df.sortWithinPartitions("file", "line_no").select(
        "file", "line_text"
    ).write.partitionBy("file").text(folder)


def with_split_metadata(text_df: DataFrame, path: str) -> DataFrame:
    """Return the lines of a batch or streaming text scan with their source file and input split offset."""
    return text_df.select(
        _file_name_column(text_df.sparkSession, path),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def with_sequence_number(lines: DataFrame) -> DataFrame:
    """Add a ``serial`` that increments within each split. Expects ``with_split_metadata`` output in scan order."""
    return lines.withColumn("serial", F.monotonically_increasing_id())


def assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert ``with_sequence_number`` output to a line table. The input is read twice and must be deterministic.

    To avoid processing a whole file in one task, lines are counted per split, and a running total
    over the splits gives the last line number of each.
    """
    split_keys = ["file_path", "split_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*split_keys, (cumulative_lines - F.col("last_serial")).alias("shift"))
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return size_aware_join(lines, offsets, split_keys).select(
        "file_name", line_no, "line_text"
    )


def read_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct ``file_name`` values of a source. Text files are listed without being opened."""
    if is_parquet_source(spark, path):
        return _read_line_table(spark, path).select("file_name").distinct()
    return _list_files(spark, path).select("file_name")


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        _file_name_column(spark, path), F.col("_metadata.file_path").alias("uri")
    )


def _read_line_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*LINES_SCHEMA.fieldNames())
