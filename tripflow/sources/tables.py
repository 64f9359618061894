"""Read trips and zones from a data folder, or from any Parquet or CSV source."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampType

from tripflow.functions.common import ColumnOrName
from tripflow.functions.fields import parse_field
from tripflow.schemas import (
    TABLE_SCHEMAS,
    TRIPS_GPS_LAYOUT,
    TRIPS_LAYOUT,
    ZONES_LAYOUT,
    CsvLayout,
)
from tripflow.session import derive_session
from tripflow.sources.delimited import CSV_QUOTING, filter_data_lines, parse_lines
from tripflow.sources.filesystem import join_path, literal_path
from tripflow.sources.headers import (
    get_validated_positions,
    column_name,
    group_files_by_header,
    get_column_positions,
)
from tripflow.sources.lines import is_parquet_source


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return join_path(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from a data folder using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named tables from a data folder, in the order given."""
    return [load_table(spark, data_dir, name) for name in names]


def read_trips(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read trips with zone IDs from any source supported by ``read_source``."""
    return read_source(spark, path, TRIPS_LAYOUT, columns)


def read_gps_trips(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read trips with GPS coordinates from any source supported by ``read_source``."""
    return read_source(spark, path, TRIPS_GPS_LAYOUT, columns)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup table from any source supported by ``read_source``."""
    return read_source(spark, path, ZONES_LAYOUT)


def read_source(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    columns: Sequence[str] | None = None,
    only_data_lines: bool = False,
) -> DataFrame:
    """Read the layout's typed columns from a Parquet table, CSV files or a line table of CSV text.

    The format is detected from the content, not the file name. The path may be a file, folder or glob. Each
    CSV file is mapped by its own header (see ``get_validated_positions``); a line table is read by position.
    Passing only the ``columns`` that a job needs speeds up CSV parsing. With
    ``only_data_lines``, a line that starts like a header is dropped even if it contains values.
    """

    def parse(lines: DataFrame, positions: dict[str, int]) -> DataFrame:
        lines = (
            filter_data_lines(lines, layout, positions) if only_data_lines else lines
        )
        return parse_lines(lines, layout, columns, positions)

    if not is_parquet_source(spark, path):
        scans = _scans_by_header(spark, path)
        parsed_dfs = [
            parse(lines, get_validated_positions(header, file, layout, columns))
            for header, file, lines in scans
        ]
        return reduce(DataFrame.unionByName, parsed_dfs)
    df = spark.read.parquet(path)
    if "line_text" in df.columns:
        return parse(df.select("line_text"), layout.positions)
    return conform_to_layout(df, layout).select(*(columns or ["*"]))


def read_by_header(
    spark: SparkSession, path: str, layout: CsvLayout, line_end: str | None = None
) -> DataFrame:
    """Read the layout's typed columns from CSV files with any headers. Columns missing from a header are null."""
    scans = _scans_by_header(spark, path, line_end)
    parsed_dfs = [
        parse_lines(lines, layout, positions=get_column_positions(header, layout))
        for header, _, lines in scans
    ]
    return reduce(DataFrame.unionByName, parsed_dfs)


def _scans_by_header(
    spark: SparkSession, path: str, line_end: str | None = None
) -> Iterator[tuple[str, str, DataFrame]]:
    """Yield ``(header, sample file, lines)`` for each group of text files with equivalent headers."""
    text_df = spark.read.text(path, lineSep=line_end)
    files_by_header = group_files_by_header(spark, text_df.inputFiles(), line_end) or {
        "": [path]
    }
    for header, files in files_by_header.items():
        if len(files_by_header) > 1:
            text_df = spark.read.text(
                [literal_path(file) for file in files], lineSep=line_end
            )
        yield header, files[0], text_df.select(F.col("value").alias("line_text"))


def read_csv_with_header(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read CSV files with no declared layout. Column names come from the header, which must match across files.

    Type inference costs an extra pass. Timestamps without an offset are inferred as ``TIMESTAMP_NTZ``.
    """
    inference_session = derive_session(
        spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}
    )
    schema = inference_session.read.csv(
        path, header=True, inferSchema=infer_types, **CSV_QUOTING
    ).schema
    return spark.read.csv(path, schema, header=True, enforceSchema=False, **CSV_QUOTING)


def conform_to_layout(df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Rename, reorder and cast columns to fit a layout, matching their names case-insensitively.

    Values that cannot be cast become null. Raises ``ValueError`` if a required column is missing.
    Timezone-aware timestamps are converted to ``TIMESTAMP_NTZ`` in UTC.
    """
    source_fields = {column_name(field.name): field for field in df.schema}
    missing = [name for name in layout.required_columns if name not in source_fields]
    if missing:
        raise ValueError(f"not a {layout.name} table: it lacks {', '.join(missing)}")
    return df.select(
        *[
            _cast_column(source_fields[field.name], field)
            for field in layout.schema
            if field.name in source_fields
        ]
    )


def _cast_column(source: StructField, target: StructField) -> ColumnOrName:
    if source.dataType == target.dataType:
        return (
            target.name
            if source.name == target.name
            else F.col(source.name).alias(target.name)
        )
    if source.dataType == StringType():
        return parse_field(source.name, target.dataType).alias(target.name)
    value = F.col(source.name)
    if source.dataType == TimestampType():
        value = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.unix_micros(value) * F.expr(
            "INTERVAL 1 MICROSECOND"
        )
    if isinstance(target.dataType, IntegralType):
        value = F.when(value % 1 == 0, value)
    return value.try_cast(target.dataType).alias(target.name)
