"""Resolve and validate column positions from the header of each input file.

Both trip layouts have 19 fields, as does a file with two columns swapped, so reading by position
without checking the header could silently produce wrong data.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import TRIPS_GPS_LAYOUT, TRIPS_LAYOUT, ZONES_LAYOUT, CsvLayout
from tripflow.sources.filesystem import PARQUET_MAGIC, read_first_lines

_LAYOUTS = (TRIPS_LAYOUT, TRIPS_GPS_LAYOUT, ZONES_LAYOUT)
# Aliases for source headings that differ from the column name by more than case.
_COLUMN_FOR_HEADING = {"zone": "zone_name"}


def column_name(heading: str) -> str:
    """Normalize a heading to its column name by lowercasing ASCII letters and resolving aliases."""
    name = heading.encode().lower().decode()
    return _COLUMN_FOR_HEADING.get(name, name)


def get_column_positions(header: str, layout: CsvLayout) -> dict[str, int]:
    """Map each layout column found in the header to its position. Duplicate names use the first occurrence."""
    names = [column_name(heading.strip('"')) for heading in header.split(",")]
    return {name: names.index(name) for name in layout.columns if name in names}


def get_validated_positions(
    header: str, file: str, layout: CsvLayout, columns: Sequence[str] | None
) -> dict[str, int]:
    """Return the column positions, raising if the file has another layout or lacks a required one of ``columns``.

    If the first line contains no known column name, the file is treated as headerless and the layout order is used.
    """
    positions = get_column_positions(header, layout)
    missing = [name for name in layout.required_columns if name not in positions]
    for other_layout in _LAYOUTS:
        if missing and get_column_positions(header, other_layout).keys() >= set(
            other_layout.required_columns
        ):
            raise ValueError(
                f"{file} has the header of {other_layout.name}, not of {layout.name}"
            )
    if positions and (
        missing_requested := [
            name for name in missing if columns is None or name in columns
        ]
    ):
        raise ValueError(f"the header of {file} lacks {', '.join(missing_requested)}")
    return positions or layout.positions


def header_matches_layout(header: str, layout: CsvLayout) -> bool:
    """Return whether every layout column found in the header is in its expected position."""
    return get_column_positions(header, layout).items() <= layout.positions.items()


def group_files_by_header(
    spark: SparkSession, files: Sequence[str], line_end: str | None = None
) -> dict[str, list[str]]:
    """Group the URIs of non-empty text files by header. Headers with the same column positions share a group."""
    canonical_headers = {}
    files_by_header = defaultdict(list)
    for file, header in zip(files, read_first_lines(spark, files, line_end)):
        if header is not None:
            if header.startswith(PARQUET_MAGIC.decode()):
                raise ValueError(f"{file} is a Parquet file among text files")
            signature = tuple(
                item
                for layout in _LAYOUTS
                for item in get_column_positions(header, layout).items()
            )
            files_by_header[canonical_headers.setdefault(signature, header)].append(
                file
            )
    return files_by_header


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each ``file_name`` in the numbered lines with its first line as ``header``.

    The highest header line number is computed without reading ``line_text``, so later lines can be skipped.
    """
    header_line_numbers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    candidate_lines = lines.filter(
        F.col("line_no") <= header_line_numbers.agg(F.max("line_no")).first()[0]
    )
    return candidate_lines.groupBy("file_name").agg(
        F.min_by("line_text", "line_no").alias("header")
    )
