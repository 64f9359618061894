"""Write Parquet tables, and write reports as single files in per-run folders."""

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.common import ColumnOrName
from tripflow.sources.delimited import CSV_QUOTING
from tripflow.sources.filesystem import join_path, exists

EXPLAIN_SETTING = "spark.tripflow.explainWrites"

# Options for a lossless CSV round trip, preserving whitespace and microseconds.
_CSV_OPTIONS = {
    **CSV_QUOTING,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_ROW_NO = "report_row_no"
_TUPLE_LINE = r"(?s)^\('(.*)', \(([^,]*), ([^,]*)\)\)\z"


def get_run_folder(
    spark: SparkSession, output_dir: str, job_name: str, run_id: str | None = None
) -> str:
    """Return the path ``<output_dir>/<job_name>_<run_id>``. The run ID defaults to the application ID."""
    run_id = spark.sparkContext.applicationId if run_id is None else run_id
    if not re.fullmatch(r"[\w.+-]+", run_id):
        raise ValueError(
            f"a run id consists of letters, digits and . _ + -, unlike {run_id!r}"
        )
    if not re.fullmatch(r"\w+", job_name):
        raise ValueError(
            f"a report's name consists of letters, digits and _, unlike {job_name!r}"
        )
    return join_path(output_dir, f"{job_name}_{run_id}")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def _writer(table: DataFrame, overwrite: bool) -> DataFrameWriter:
    if table.sparkSession.conf.get(EXPLAIN_SETTING, "false") == "true":
        table.explain("formatted")
    writer = table.write.mode("overwrite" if overwrite else "errorifexists")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def write_table(
    table: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    overwrite: bool = False,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write a Parquet table and read it back. Fails if the folder exists, unless ``overwrite`` is set."""
    writer = _writer(table, overwrite).options(
        partitionOverwriteMode="static", **(options or {})
    )
    writer.parquet(folder, partitionBy=list(partition_by))
    return read_table(table.sparkSession, folder, table.schema)


def overwrite_partitions(
    table: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the Parquet partitions that have rows in ``table`` (dynamic partition overwrite)."""
    writer = _writer(table, overwrite=True).options(partitionOverwriteMode="dynamic")
    writer.parquet(folder, partitionBy=list(partition_by))


def repartition_for_write(table: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so that small partitions get one file each and large ones are written by multiple tasks."""
    return table.hint("rebalance", *partition_by) if partition_by else table


def read_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the given schema, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, folder):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(folder)
        .select(*[f"`{name.replace('`', '``')}`" for name in schema.names])
    )


def read_partition(
    spark: SparkSession, folder: str, column: str, value: str, schema: StructType
) -> DataFrame:
    """Read a single partition of a Parquet table, returning only the columns in ``schema``."""
    return read_table(spark, join_path(folder, f"{column}={value}"), schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def write_csv_report(
    report: DataFrame,
    folder: str,
    order_by: Sequence[ColumnOrName],
    overwrite: bool = False,
) -> DataFrame:
    """Write a report as a single sorted CSV file with a header, and read it back.

    The report is computed once, in parallel; only the final rows are shuffled to the single write task.
    An empty ``order_by`` preserves the row order. Fails if the folder exists, unless ``overwrite`` is set.
    """
    _writer(_to_single_sorted_partition(report, order_by), overwrite).options(
        **_CSV_OPTIONS
    ).csv(folder)
    return read_csv_report(report.sparkSession, folder, report.schema)


def read_csv_report(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a report written by ``write_csv_report``."""
    # Use a random null marker: with the default (an empty string), quoted empty strings would also be read as null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.csv(folder, schema=schema)


def write_tuple_report(report: DataFrame, folder: str) -> DataFrame:
    """Write rows of a single-line key and two numbers to one text file as ``('key', (a, b))`` lines.

    Lines are sorted by key. Fails if the folder exists. Returns the report as read back from the file.
    """
    key_col, first_col, second_col = report.columns
    escaped_key = F.regexp_replace(key_col, r"['\\]", r"\\$0")
    line = F.format_string("('%s', (%s, %s))", escaped_key, first_col, second_col)
    _writer(
        _to_single_sorted_partition(report, [key_col]).select(line), overwrite=False
    ).text(folder)

    fields = [F.regexp_extract("value", _TUPLE_LINE, group) for group in (1, 2, 3)]
    return report.sparkSession.read.text(folder, lineSep="\n").select(
        F.regexp_replace(fields[0], r"\\(['\\])", "$1").alias(key_col),
        fields[1].try_cast("double").alias(first_col),
        fields[2].try_cast("double").alias(second_col),
    )


def _to_single_sorted_partition(
    report: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    if not order_by:
        return _to_single_sorted_partition(
            report.withColumn(_ROW_NO, F.monotonically_increasing_id()), [_ROW_NO]
        ).drop(_ROW_NO)
    return report.repartition(1).sortWithinPartitions(*order_by)
