"""Strict loading: write well-formed lines to a typed table and quarantine the rest with a rejection reason.

The two tables are the ``outcome=accepted`` and ``outcome=quarantined`` partitions under
``<target>/<layout name>``, so writing both takes a single pass and a single commit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.schemas import (
    LINE_ERRORS_SCHEMA,
    LINES_SCHEMA,
    TRIPS_GPS_LAYOUT,
    TRIPS_LAYOUT,
    CsvLayout,
)
from tripflow.sources.delimited import validate_lines
from tripflow.sources.filesystem import join_path
from tripflow.sources.lines import read_numbered_lines
from tripflow.sources.sinks import read_partition, write_table
from tripflow.sources.tables import table_path
from tripflow.sources.workspace import create_scratch_folder

OUTCOME = "outcome"


def with_outcome(
    lines: DataFrame, layout: CsvLayout, header_mismatch: Column | bool = False
) -> DataFrame:
    """Validate lines and mark each as accepted or quarantined, dropping blank lines and headers."""
    outcome = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    return validate_lines(lines, layout, header_mismatch).withColumn(OUTCOME, outcome)


def load_strictly(lines: DataFrame, layout: CsvLayout, target_dir: str) -> None:
    """Validate numbered lines and overwrite the accepted and quarantined tables."""
    write_table(
        with_outcome(lines, layout),
        join_path(target_dir, layout.name),
        [OUTCOME],
        overwrite=True,
    )


def read_accepted(spark: SparkSession, target_dir: str, layout: CsvLayout) -> DataFrame:
    """Read the accepted, typed rows of a strict load, with their file name and line number."""
    schema = StructType(
        [LINES_SCHEMA["file_name"], LINES_SCHEMA["line_no"], *layout.schema]
    )
    return read_partition(
        spark, join_path(target_dir, layout.name), OUTCOME, "accepted", schema
    )


def read_quarantined(
    spark: SparkSession, target_dir: str, layout: CsvLayout
) -> DataFrame:
    """Read the rejected lines of a strict load, with their file name, line number, reason and text."""
    schema = StructType(
        [LINES_SCHEMA["file_name"], LINES_SCHEMA["line_no"], *LINE_ERRORS_SCHEMA]
    )
    return read_partition(
        spark, join_path(target_dir, layout.name), OUTCOME, "quarantined", schema
    )


def run_normalize_trips_csv(
    spark: SparkSession, trips_path: str, target_dir: str
) -> DataFrame:
    """Load zone-coded trip files into accepted and quarantined tables, and return the accepted rows."""
    load_strictly(
        read_numbered_lines(spark, trips_path, TRIPS_LAYOUT), TRIPS_LAYOUT, target_dir
    )
    return read_accepted(spark, target_dir, TRIPS_LAYOUT)


def run_load_gps_csv_with_rejects(
    spark: SparkSession, trips_gps_path: str, target_dir: str
) -> DataFrame:
    """Load GPS trip files into accepted and quarantined tables, and return the rejected lines."""
    load_strictly(
        read_numbered_lines(spark, trips_gps_path, TRIPS_GPS_LAYOUT),
        TRIPS_GPS_LAYOUT,
        target_dir,
    )
    return read_quarantined(spark, target_dir, TRIPS_GPS_LAYOUT)


def normalize_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed lines of the zone-coded trip files as a typed table."""
    return run_normalize_trips_csv(
        spark, table_path(data_dir, "trips_csv"), create_scratch_folder(spark, "load")
    )


def load_gps_csv_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the GPS trip files and return each rejected line with its reason."""
    lines_path = table_path(data_dir, "trips_gps_csv")
    return run_load_gps_csv_with_rejects(
        spark, lines_path, create_scratch_folder(spark, "load")
    )
