"""Load trip files of any layout into one table, taking column names from headers and inferring types from values.

A file's header is its first line, with A-Z lower-cased; fields are split at every comma. Its records are
the other lines with the same field count. Columns are merged by name, regardless of their position in each file.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripflow.functions.common import ascii_lower
from tripflow.functions.fields import (
    is_number,
    parse_field,
    read_digits,
    read_number,
    read_time,
)
from tripflow.operators.columns import compute_once
from tripflow.operators.joins import size_aware_join
from tripflow.plans.quality.profiles import describe_columns
from tripflow.sources.delimited import split_at_commas
from tripflow.sources.headers import extract_headers
from tripflow.sources.lines import read_numbered_lines
from tripflow.sources.sinks import write_table
from tripflow.sources.tables import table_path
from tripflow.sources.workspace import checkpoint, create_scratch_folder

_REQUIRED_COLUMN = "vendorid"
_FILE_KEYS = ["source", "file_name"]
_READERS = {
    "timestamp_ntz": read_time,
    "bigint": read_digits,
    "double": read_number,
    "string": lambda field: parse_field(field, StringType()),
}


def validate_headers(headers: DataFrame) -> DataFrame:
    """Add each header's column ``names`` and its file's rejection ``reason``, which is null if the header is valid."""
    reason = (
        F.when(~F.array_contains("names", _REQUIRED_COLUMN), f"no_{_REQUIRED_COLUMN}")
        .when(F.array_contains("names", ""), "empty_name")
        .when(F.size(F.array_distinct("names")) < F.size("names"), "repeated_name")
    )
    return headers.withColumn("names", F.split(ascii_lower("header"), ",")).withColumn(
        "reason", reason
    )


def bind_by_header(
    lines: DataFrame, headers: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Extract ``column_names`` from the files in ``headers`` as string columns ``field_0``, ``field_1`` and so on."""
    positions = {
        f"place_{i}": F.array_position("names", name).cast("int") - 1
        for i, name in enumerate(column_names)
    }
    layouts = headers.withColumns({"width": F.size("names"), **positions}).select(
        *_FILE_KEYS, "header", "width", *positions
    )
    split_lines = compute_once(
        size_aware_join(lines, layouts, _FILE_KEYS), fields=split_at_commas()
    )
    records = split_lines.filter(
        (F.col("line_text") != F.col("header")) & (F.size("fields") == F.col("width"))
    )
    return records.selectExpr(
        *[f"get(fields, place_{i}) AS field_{i}" for i in range(len(column_names))]
    )


def infer_types(fields: DataFrame, min_share: float) -> list[str]:
    """Infer each column's type from at least ``min_share`` of its non-empty values, falling back to ``string``.

    A numeric column is ``bigint`` only if all of its numbers are plain digits that fit in 64 bits.
    """
    value_type = (
        F.when(read_digits("value").isNotNull(), "bigint")
        .when(is_number("value"), "double")
        .when(read_time("value").isNotNull(), "timestamp_ntz")
    )

    def type_share(*type_names: str) -> Column:
        return F.count_if(F.col("kind").isin(*type_names)) / F.count("*")

    numeric_type = F.when(type_share("double") == 0, "bigint").otherwise("double")
    inferred_type = F.when(type_share("timestamp_ntz") >= min_share, "timestamp_ntz")
    inferred_type = inferred_type.when(
        type_share("bigint", "double") >= min_share, numeric_type
    )
    values = fields.select(F.posexplode(F.array("*")).alias("place", "value")).filter(
        F.col("value") != ""
    )
    types = dict(
        values.select("place", value_type.alias("kind"))
        .groupBy("place")
        .agg(inferred_type)
        .collect()
    )
    return [types.get(position) or "string" for position in range(len(fields.columns))]


def run_load_csv_by_header(
    spark: SparkSession,
    source_paths: Sequence[str],
    target_dir: str,
    min_share: float = 0.9,
) -> DataFrame:
    """Write the ``records`` and ``refused_files`` tables from CSV files or line tables, and profile ``records``.

    Both tables are overwritten. A file is rejected if its header lacks ``vendorid`` or has an empty or
    duplicate column name. A field that is missing, empty or not of its column's type becomes null.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, not {min_share}")
    sources = {path: read_numbered_lines(spark, path) for path in source_paths}

    def union_sources(dfs: Sequence[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.union,
            [df.withColumn("source", F.lit(path)) for path, df in zip(sources, dfs)],
        )

    headers = checkpoint(
        validate_headers(
            union_sources([extract_headers(lines) for lines in sources.values()])
        )
    )
    rejected = headers.filter(F.isnotnull("reason")).select(
        *_FILE_KEYS, "header", "reason"
    )
    write_table(rejected, table_path(target_dir, "refused_files"), overwrite=True)

    accepted = headers.filter(F.isnull("reason"))
    column_positions = (
        accepted.select(F.posexplode("names").alias("place", "name"))
        .groupBy("name")
        .agg(F.min("place"))
    )
    header_names = [
        name
        for name, _ in sorted(column_positions.collect(), key=lambda row: row[::-1])
    ]
    # Parquet cannot store a table without columns.
    column_names = header_names or [_REQUIRED_COLUMN]
    fields = bind_by_header(
        union_sources(list(sources.values())), accepted, column_names
    )
    types = infer_types(fields, min_share)
    typed = fields.select(
        *[_READERS[type_name](field) for field, type_name in zip(fields.columns, types)]
    )
    stored = write_table(
        typed.toDF(*column_names), table_path(target_dir, "records"), overwrite=True
    )
    return (
        describe_columns(stored)
        .filter(F.lit(bool(header_names)))
        .withColumnsRenamed(
            {"column_type": "inferred_type", "missing_values": "null_count"}
        )
        .drop("mean_number", "stddev_number")
    )


def load_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trip files of both layouts into one table by header, and profile each stored column."""
    source_paths = [
        table_path(data_dir, name) for name in ("trips_csv", "trips_gps_csv")
    ]
    return run_load_csv_by_header(
        spark, source_paths, create_scratch_folder(spark, "load")
    )
