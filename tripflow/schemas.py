"""Explicit schemas for the trip tables and layouts of their source CSV files."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
PICKUP_KEY = "pulocationid"
DROPOFF_KEY = "dolocationid"
ROUTE_KEYS = (PICKUP_KEY, DROPOFF_KEY)
PICKUP_POINT = ("pickup_longitude", "pickup_latitude")
DROPOFF_POINT = ("dropoff_longitude", "dropoff_latitude")
COORDINATE_COLUMNS = PICKUP_POINT + DROPOFF_POINT


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# One row per metered trip, with pickup and dropoff zone IDs.
TRIPS_SCHEMA = _schema(
    vendorid=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=IntegerType(),
    trip_distance=DoubleType(),
    ratecodeid=IntegerType(),
    store_and_fwd_flag=StringType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    payment_type=IntegerType(),
    fare_amount=MONEY,
    extra=MONEY,
    mta_tax=MONEY,
    tip_amount=MONEY,
    tolls_amount=MONEY,
    improvement_surcharge=MONEY,
    total_amount=MONEY,
    congestion_surcharge=MONEY,
    airport_fee=MONEY,
)

# Newer zone-coded trip files have one additional charge column.
TRIPS_EXTENDED_SCHEMA = StructType(
    [*TRIPS_SCHEMA, StructField("cbd_congestion_fee", MONEY)]
)

# One row per metered trip, with pickup and dropoff coordinates.
TRIPS_GPS_SCHEMA = _schema(
    vendorid=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=IntegerType(),
    trip_distance=DoubleType(),
    pickup_longitude=DoubleType(),
    pickup_latitude=DoubleType(),
    ratecodeid=IntegerType(),
    store_and_fwd_flag=StringType(),
    dropoff_longitude=DoubleType(),
    dropoff_latitude=DoubleType(),
    payment_type=IntegerType(),
    fare_amount=MONEY,
    extra=MONEY,
    mta_tax=MONEY,
    tip_amount=MONEY,
    tolls_amount=MONEY,
    improvement_surcharge=MONEY,
    total_amount=MONEY,
)

ZONES_SCHEMA = _schema(
    locationid=LongType(),
    borough=StringType(),
    zone_name=StringType(),
    service_zone=StringType(),
)

# One row per raw, unmodified line of a source file.
LINES_SCHEMA = _schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

# Error details for a rejected line.
LINE_ERRORS_SCHEMA = _schema(
    reason=StringType(),
    bad_column=StringType(),
    field_count=IntegerType(),
    line_text=StringType(),
)

# Schemas of the tables in a data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "trips_gps": TRIPS_GPS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "trips_csv": LINES_SCHEMA,
    "trips_gps_csv": LINES_SCHEMA,
    "zones_csv": LINES_SCHEMA,
}


@dataclass(frozen=True)
class CsvLayout:
    """Positional mapping from CSV fields to table columns.

    The last ``optional_fields`` columns may be omitted. CSV quoting is honored only when ``quoted``
    is true; otherwise lines are split on every comma.
    """

    name: str
    schema: StructType
    optional_fields: int = 0
    quoted: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def positions(self) -> dict[str, int]:
        return {name: position for position, name in enumerate(self.columns)}

    @property
    def required_columns(self) -> list[str]:
        return self.columns[: len(self.schema) - self.optional_fields]


TRIPS_LAYOUT = CsvLayout("trips", TRIPS_EXTENDED_SCHEMA, optional_fields=1)
TRIPS_GPS_LAYOUT = CsvLayout("trips_gps", TRIPS_GPS_SCHEMA)
ZONES_LAYOUT = CsvLayout("zones", ZONES_SCHEMA, quoted=True)
