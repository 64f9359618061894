"""Load files incrementally, each exactly once across runs and restarts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.trips import total_revenue
from tripflow.schemas import LINES_SCHEMA, TRIPS_GPS_LAYOUT, CsvLayout
from tripflow.sources.delimited import count_fields, filter_data_lines, parse_lines
from tripflow.sources.filesystem import join_path, list_names
from tripflow.sources.lines import read_file_names, read_lines_from_files
from tripflow.sources.sinks import is_finished, read_table, write_table
from tripflow.sources.tables import table_path
from tripflow.sources.workspace import checkpoint, create_scratch_folder

_RUN_PREFIX = "load_run="


class FileLoader:
    """Incremental loader with a typed table at ``<root>/records`` and a file ledger at ``<root>/loaded_files``.

    Each run adds one partition to both and never modifies those of committed runs. The ledger is
    written last and commits the run: records from an interrupted run are not visible to readers, and
    the next run overwrites them.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: CsvLayout = TRIPS_GPS_LAYOUT
    ):
        self._spark = spark
        self._layout = layout
        self._records = join_path(root, "records")
        self._ledger = join_path(root, "loaded_files")

    def load(self, path: str, candidate_files: DataFrame | None = None) -> int:
        """Load new files from ``path``, optionally limited to ``candidate_files``, and return the file count.

        Only data lines with a field count that the layout allows are loaded.
        """
        candidate_files = (
            read_file_names(self._spark, path)
            if candidate_files is None
            else candidate_files
        )
        new_files = checkpoint(
            candidate_files.select("file_name").subtract(
                self.loaded_files().select("file_name")
            )
        )
        file_count = new_files.count()
        if not file_count:
            return 0
        lines = filter_data_lines(
            read_lines_from_files(self._spark, path, new_files, self._layout),
            self._layout,
        )
        has_valid_field_count = count_fields().between(
            len(self._layout.required_columns), len(self._layout.columns)
        )
        records = parse_lines(lines.filter(has_valid_field_count), self._layout)

        run_partition = f"{_RUN_PREFIX}{self._finished_runs() + 1}"
        write_table(records, join_path(self._records, run_partition), overwrite=True)
        write_table(new_files, join_path(self._ledger, run_partition), overwrite=True)
        return file_count

    def loaded_files(self) -> DataFrame:
        """Return each loaded ``file_name`` with its ``load_run``. Runs that load files are numbered from 1."""
        return self._read(self._ledger, StructType([LINES_SCHEMA["file_name"]]))

    def records(self) -> DataFrame:
        """Return the records of all committed runs, with their ``file_name`` and ``load_run``."""
        return self._read(
            self._records, StructType([LINES_SCHEMA["file_name"], *self._layout.schema])
        )

    def summary(self) -> DataFrame:
        """Return the run number, row count and revenue of each loaded file."""
        file_totals = (
            self.records()
            .groupBy("file_name")
            .agg(F.count("*").alias("stored_rows"), total_revenue())
        )
        return (
            self.loaded_files()
            .join(file_totals, "file_name", "left")
            .fillna(0, "stored_rows")
        )

    def _finished_runs(self) -> int:
        """Return the number of committed runs. Runs are sequential, so only the latest can be incomplete."""
        latest = max(
            (
                int(name.removeprefix(_RUN_PREFIX))
                for name in list_names(self._spark, self._ledger)
            ),
            default=0,
        )
        if latest and not is_finished(
            self._spark, join_path(self._ledger, f"{_RUN_PREFIX}{latest}")
        ):
            return latest - 1
        return latest

    def _read(self, path: str, schema: StructType) -> DataFrame:
        df = read_table(self._spark, path, schema.add("load_run", "integer"))
        return df.filter(F.col("load_run") <= self._finished_runs())


def run_incremental_file_load(
    spark: SparkSession, trips_gps_path: str, target_dir: str
) -> DataFrame:
    """Append new GPS trip files to the target table and summarize all loaded files."""
    loader = FileLoader(spark, target_dir)
    loader.load(trips_gps_path)
    return loader.summary()


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first half of the GPS trip files, then run twice on all of them to demonstrate idempotency."""
    source_path = table_path(data_dir, "trips_gps_csv")
    file_names = checkpoint(read_file_names(spark, source_path))
    first_half = file_names.orderBy("file_name").limit(
        math.ceil(file_names.count() / 2)
    )
    loader = FileLoader(spark, create_scratch_folder(spark, "load"))
    for candidate_files in (first_half, file_names, file_names):
        loader.load(source_path, candidate_files)
    return loader.summary()
