"""Profile the layout, line categories and column types of raw trip files before loading them.

The first line of a file is always treated as its header. Fields are split at every comma.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.fields import is_number, read_digits, read_time
from tripflow.operators.columns import compute_once
from tripflow.operators.joins import size_aware_join
from tripflow.schemas import TRIPS_SCHEMA, TRIPS_EXTENDED_SCHEMA, TRIPS_GPS_SCHEMA
from tripflow.sources.delimited import count_fields, split_at_commas
from tripflow.sources.headers import extract_headers
from tripflow.sources.lines import read_numbered_lines
from tripflow.sources.tables import table_path
from tripflow.sources.workspace import checkpoint

_KNOWN_HEADERS = {
    "trips": TRIPS_SCHEMA,
    "trips_extended": TRIPS_EXTENDED_SCHEMA,
    "trips_gps": TRIPS_GPS_SCHEMA,
}
_LINE_CATEGORIES = ("header", "blank", "short", "long", "regular")

# Bit flags for the types a value can be parsed as, in order of preference.
_TYPE_BITS = {"integer": 1, "double": 2, "timestamp": 4}


def audit_files(lines: DataFrame) -> DataFrame:
    """Detect each file's layout from its header and count its lines by category."""
    text = F.col("line_text")
    field_count_diff = count_fields() - F.col("header_fields")
    category = (
        F.when(text == F.col("header"), "header")
        .when(F.trim(text) == "", "blank")
        .when(field_count_diff == 0, "regular")
        .when(field_count_diff < 0, "short")
        .otherwise("long")
    )
    headers = _extract_headers(lines).withColumn("layout", _detect_layout("header"))
    classified = size_aware_join(lines, headers, ["file_name"]).withColumn(
        "shape", category
    )
    return classified.groupBy("file_name", "layout").agg(
        F.count("*").alias("total_lines"),
        *[
            F.count_if(F.col("shape") == name).alias(f"{name}_lines")
            for name in _LINE_CATEGORIES
        ],
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type and count the non-empty values for each column of each file.

    Lines whose field count differs from the header's are ignored. Empty columns default to string.
    """
    headers = checkpoint(_extract_headers(lines))
    is_record = (F.col("line_text") != F.col("header")) & (
        F.size("fields") == F.col("header_fields")
    )
    column_stats = (
        compute_once(
            size_aware_join(lines, headers, ["file_name"]), fields=split_at_commas()
        )
        .filter(is_record)
        .select("file_name", F.posexplode("fields").alias("position", "value"))
        .filter(F.col("value") != "")
        .select("file_name", "position", _compatible_type_mask("value").alias("types"))
        .groupBy("file_name", "position")
        .agg(F.bit_and("types").alias("types"), F.count("*").alias("filled_values"))
    )
    column_names = headers.select(
        "file_name",
        F.posexplode(split_at_commas("header")).alias("position", "column_name"),
    )
    compatible_types = [
        F.when(F.col("types").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    return column_names.join(column_stats, ["file_name", "position"], "left").select(
        "file_name",
        (F.col("position") + 1).alias("field_no"),
        "column_name",
        F.coalesce(*compatible_types, F.lit("string")).alias("inferred_type"),
        F.zeroifnull("filled_values").alias("filled_values"),
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    return extract_headers(lines).withColumn("header_fields", count_fields("header"))


def _detect_layout(header_col: str) -> Column:
    layout_matches = [
        F.when(
            F.col(header_col).rlike(rf"(?i)^{','.join(schema.fieldNames())}\z"), name
        )
        for name, schema in _KNOWN_HEADERS.items()
    ]
    return F.coalesce(*layout_matches, F.lit("unknown"))


def _compatible_type_mask(value_col: str) -> Column:
    return (
        F.when(
            read_digits(value_col).isNotNull(),
            _TYPE_BITS["integer"] | _TYPE_BITS["double"],
        )
        .when(is_number(value_col), _TYPE_BITS["double"])
        .when(read_time(value_col).isNotNull(), _TYPE_BITS["timestamp"])
        .otherwise(0)
    )


def run_csv_file_audit(spark: SparkSession, source_path: str) -> DataFrame:
    """Audit the header and field counts of each trip file under ``source_path``."""
    return audit_files(read_numbered_lines(spark, source_path))


def run_infer_csv_schema(spark: SparkSession, source_path: str) -> DataFrame:
    """Infer the schema of each file under ``source_path``, without sampling."""
    return infer_columns(read_numbered_lines(spark, source_path))


def _inspect_both_sources(
    spark: SparkSession,
    data_dir: str,
    inspect: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    results = [
        inspect(spark, table_path(data_dir, name)).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name in ("trips_csv", "trips_gps_csv")
    ]
    return reduce(DataFrame.unionByName, results)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw trip file's layout and its header, blank, short, long and regular line counts."""
    return _inspect_both_sources(spark, data_dir, run_csv_file_audit)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each raw trip file to reveal schema drift between files."""
    return _inspect_both_sources(spark, data_dir, run_infer_csv_schema)
