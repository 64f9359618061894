"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.schemas import TABLE_SCHEMAS, TRIPS_SCHEMA, TRIPS_GPS_SCHEMA

NOON = datetime(2024, 3, 5, 12)
KM_PER_DEGREE = 6371 * math.pi / 180

TRIPS_HEADER = ",".join(["VendorID", *TRIPS_SCHEMA.fieldNames()[1:]])
GPS_HEADER = ",".join(["VendorID", *TRIPS_GPS_SCHEMA.fieldNames()[1:]])
ZONES_HEADER = '"LocationID","Borough","Zone","service_zone"'

# Synthetic zone lookup with both placeholder zones, a null borough, a null name and a duplicate name.
ZONE_ROWS = [
    (1, "North", "Harbour", "Core"),
    (2, "North", 'The "Steps", East ', "Core"),
    (3, "South", "Mill", "Outer"),
    (4, "South", "Harbour", "Outer"),
    (5, "Unknown", "Unmapped", "N/A"),
    (6, "N/A", "Beyond", "N/A"),
    (7, None, "Marsh", None),
    (8, "Airfield", None, "Air"),
]

_TRIP_DEFAULTS = {
    "vendorid": 1,
    "passenger_count": 1,
    "trip_distance": 2.5,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "payment_type": 1,
    "fare_amount": Decimal("10.00"),
    "extra": Decimal("0.00"),
    "mta_tax": Decimal("0.50"),
    "tip_amount": Decimal("2.00"),
    "tolls_amount": Decimal("0.00"),
    "improvement_surcharge": Decimal("1.00"),
    "total_amount": Decimal("13.50"),
}


def _make_base_trip(start: datetime | None, minutes: float | None) -> dict:
    end = (
        None if start is None or minutes is None else start + timedelta(minutes=minutes)
    )
    return _TRIP_DEFAULTS | {
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": end,
    }


def trip(
    start: datetime | None = NOON,
    minutes: float | None = 15,
    route: tuple = (1, 2),
    **values,
) -> dict:
    """Build a trip record with zone IDs, overriding the defaults with ``values``."""
    fees = {"congestion_surcharge": Decimal("0.00"), "airport_fee": Decimal("0.00")}
    return (
        _make_base_trip(start, minutes)
        | fees
        | {"pulocationid": route[0], "dolocationid": route[1]}
        | values
    )


def make_gps_trip(
    start: datetime | None = NOON,
    minutes: float | None = 15,
    km: float = 3,
    at: tuple = (-41.3, 36.2),
    **values,
) -> dict:
    """Build a GPS trip record ending ``km`` due north of ``at``, overriding the defaults with ``values``."""
    coordinates = {
        "pickup_longitude": at[0],
        "pickup_latitude": at[1],
        "dropoff_longitude": at[0],
        "dropoff_latitude": at[1] + km / KM_PER_DEGREE,
    }
    return _make_base_trip(start, minutes) | coordinates | values


def csv_line(row: Mapping) -> str:
    """Serialize a record from ``trip`` or ``make_gps_trip`` as a source CSV line."""
    schema = TRIPS_SCHEMA if "pulocationid" in row else TRIPS_GPS_SCHEMA
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in schema.fieldNames()
    )


def reverse_fields(line: str) -> str:
    """Reverse the field order of an unquoted CSV line."""
    return ",".join(reversed(line.split(",")))


def make_line_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Return a (file name, 1-based line number, text) row for each line of each file."""
    return [
        (name, line_number, text)
        for name, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]


def make_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Iterable) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_lines(path: Path, lines: Iterable[str], line_ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def write_data_folder(
    folder: Path, files_per_table: int = 1, **tables: Sequence
) -> str:
    """Write every table to ``folder`` as Parquet. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        for part in range(files_per_table):
            rows = tables.get(name, [])[part::files_per_table]
            write_parquet(
                folder / f"{name}.parquet" / f"part-{part}.parquet", schema, rows
            )
    return str(folder)


def list_data_files(folder: Path | str) -> list[Path]:
    """List the Spark part files under a folder, excluding marker and checksum files."""
    return sorted(Path(folder).rglob("part-*"))


def query_duckdb(data_dir: Path | str, statement: str) -> pa.Table:
    """Register the tables in ``data_dir`` as DuckDB views and run a SQL statement against them."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(statement))


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def row_multiset(data: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(rows(data) if isinstance(data, DataFrame) else data)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and allowing floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    actual, expected = _sort_table(actual.cast(schema)), _sort_table(
        expected.cast(schema)
    )
    for field in schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                err_msg=field.name,
            )
        else:
            assert (
                actual_col.equals(expected_col)
                or actual_col.to_pylist() == expected_col.to_pylist()
            ), field.name


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float32_cols = [
        column.cast(pa.float32())
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + float32_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the ``explain`` output for the initial plan, before adaptive query execution (AQE) changes it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute a DataFrame and return the column names and number of records written for each shuffle."""
    df.collect()
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffles.append(
                (
                    list(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles


def great_circle_km(lon1: float, lat1: float, lon2: float, lat2: float) -> float:
    """Compute great-circle distance from the angle between unit vectors, independently of the haversine formula."""
    vector1, vector2 = (
        np.array(
            [
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            ]
        )
        for lon, lat in np.radians([(lon1, lat1), (lon2, lat2)])
    )
    return (
        2
        * 6371
        * math.atan2(
            np.linalg.norm(vector1 - vector2), np.linalg.norm(vector1 + vector2)
        )
    )
