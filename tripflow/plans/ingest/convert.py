"""Convert raw CSV datasets to typed Parquet without cleaning, and run the downstream reports."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans.reports.calendar_counts import run_night_trips
from tripflow.plans.reports.zone_traffic import (
    run_intra_borough_trips,
    run_zone_pair_flows,
)
from tripflow.schemas import TRIPS_GPS_LAYOUT, TRIPS_LAYOUT, ZONES_LAYOUT, CsvLayout
from tripflow.sources.lines import read_numbered_lines
from tripflow.sources.sinks import (
    is_finished,
    read_csv_report,
    get_run_folder,
    repartition_for_write,
    write_table,
)
from tripflow.sources.tables import read_csv_with_header, read_source, table_path
from tripflow.sources.workspace import create_scratch_folder


def convert(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    layout: CsvLayout,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write each data line of a source as a typed row, overwriting any existing table.

    No cleaning is applied: unparseable fields are stored as null. Returns the written table.
    """
    source_df = repartition_for_write(
        read_source(spark, source_path, layout, only_data_lines=True), partition_by
    )
    return write_table(source_df, target_path, partition_by, overwrite=True)


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column, with ``column_name``, ``row_count`` and ``null_count``."""
    null_counts = [(F.count("*") - F.count(name)).alias(name) for name in df.columns]
    counts = df.agg(F.count("*").alias("row_count"), *null_counts)
    unpivoted = counts.unpivot("row_count", df.columns, "column_name", "null_count")
    return unpivoted.select("column_name", "row_count", "null_count")


def run_csv_to_parquet(
    spark: SparkSession,
    trips_path: str,
    trips_gps_path: str,
    zones_path: str,
    target_dir: str,
) -> DataFrame:
    """Write the ``trips``, ``trips_gps`` and ``zones`` tables under ``target_dir`` and return their null counts."""

    @inheritable_thread_target(spark)
    def convert_and_profile(layout: CsvLayout, path: str) -> DataFrame:
        converted = convert(spark, path, table_path(target_dir, layout.name), layout)
        return count_nulls(converted).select(F.lit(layout.name).alias("dataset"), "*")

    layouts = (TRIPS_LAYOUT, TRIPS_GPS_LAYOUT, ZONES_LAYOUT)
    paths = (trips_path, trips_gps_path, zones_path)
    with ThreadPoolExecutor(len(layouts)) as pool:
        return reduce(
            DataFrame.unionByName, pool.map(convert_and_profile, layouts, paths)
        )


def run_convert_and_run_reports(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output_dir: str,
    run_id: str | None = None,
) -> DataFrame:
    """Convert trips and zones, then write the night, intra-borough and zone-pair reports from those tables.

    To resume an interrupted run, call again with the same ``run_id``: completed outputs are reused and
    incomplete ones are overwritten. Returns the union of the three reports.
    """
    tables_dir = get_run_folder(spark, output_dir, "tables", run_id)
    trips_dir = table_path(tables_dir, "trips")
    zones_dir = table_path(tables_dir, "zones")
    for source, target, layout in [
        (trips_path, trips_dir, TRIPS_LAYOUT),
        (zones_path, zones_dir, ZONES_LAYOUT),
    ]:
        if not is_finished(spark, target):
            write_table(read_source(spark, source, layout), target, overwrite=True)

    def get_or_create_report(
        job_name: str, run_job: Callable, input_paths: Sequence[str], schema: str
    ) -> DataFrame:
        report_dir = get_run_folder(spark, output_dir, job_name, run_id)
        if not is_finished(spark, report_dir):
            run_job(spark, *input_paths, output_dir, run_id)
        return read_csv_report(spark, report_dir, schema)

    night = get_or_create_report(
        "night_trips",
        run_night_trips,
        [trips_dir],
        "vendor_id string, night_trips long",
    )
    intra_borough = get_or_create_report(
        "intra_borough_trips",
        run_intra_borough_trips,
        [trips_dir, zones_dir],
        "borough string, total_trips long",
    )
    zone_pairs = get_or_create_report(
        "zone_pair_flows",
        run_zone_pair_flows,
        [trips_dir, zones_dir],
        "pickup_zone string, dropoff_zone string, total_trips long",
    )
    return (
        zone_pairs.select(F.lit("zone_pairs"), "*")
        .union(
            intra_borough.select(
                F.lit("intra_borough"), "borough", F.lit(None), "total_trips"
            )
        )
        .union(night.select(F.lit("night"), "vendor_id", F.lit(None), "night_trips"))
        .toDF("report", "label", "second_label", "total_trips")
    )


def run_convert_with_inferred_types(
    spark: SparkSession, source_path: str, target_dir: str
) -> DataFrame:
    """Convert CSV files of any layout to a new Parquet table, using header names and inferred types."""
    return write_table(
        read_csv_with_header(spark, source_path, infer_types=True), target_dir
    )


def run_archive_lines(
    spark: SparkSession, source_path: str, target_dir: str
) -> DataFrame:
    """Write text files to a new table of numbered lines, so downstream jobs need not recompute line numbers."""
    return write_table(read_numbered_lines(spark, source_path), target_dir)


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the three raw datasets to Parquet and return row and null counts per column."""
    source_paths = [
        table_path(data_dir, name)
        for name in ("trips_csv", "trips_gps_csv", "zones_csv")
    ]
    return run_csv_to_parquet(
        spark, *source_paths, create_scratch_folder(spark, "tables")
    )


def convert_and_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw trips and zones to Parquet, then run the three downstream reports."""
    source_paths = table_path(data_dir, "trips_csv"), table_path(data_dir, "zones_csv")
    return run_convert_and_run_reports(
        spark, *source_paths, create_scratch_folder(spark, "reports")
    )
