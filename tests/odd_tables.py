"""Small test tables of edge-case rows. All data, including the corrupted lines, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import StructType

from tests.support import (
    GPS_HEADER,
    TRIPS_HEADER,
    ZONE_ROWS,
    ZONES_HEADER,
    csv_line,
    make_gps_trip,
    make_line_rows,
    trip,
)
from tripflow.schemas import TRIPS_SCHEMA, TRIPS_GPS_SCHEMA

# Timestamps near midnight, both DST transitions, a leap day, a year boundary and the Unix epoch.
_BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 11, 3, 0, 45),
    datetime(2024, 2, 29, 23, 20),
    datetime(2024, 12, 1, 6, 30),
    datetime(2015, 12, 31, 22, 50),
    datetime(2015, 3, 8, 1, 40),
    datetime(1969, 12, 31, 23, 30),
]

_EDGE_CASE_VALUES = {
    "bigint": [None, 0, -1, 999, 2**63 - 1, -(2**63)],
    "int": [None, 0, -1, 99, 2**31 - 1],
    "double": [
        None,
        0.0,
        -0.0,
        math.nan,
        math.inf,
        -math.inf,
        -3.5,
        404.7,
        90.0,
        -180.0,
        1e-300,
    ],
    "string": [None, "", " ", "y", "Y"],
    "decimal(12,2)": [
        None,
        *map(Decimal, ["0.00", "-0.01", "100.00", "9999999999.99", "-9999999999.99"]),
    ],
    "timestamp_ntz": [
        None,
        datetime(1, 1, 2, 3),
        datetime(1582, 10, 10),
        datetime(9999, 12, 30, 23, 59, 59, 999999),
    ],
}

_EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        "1.0",
        " 7 ",
        "1.5",
        "2e0",
        "36.",
        ".5",
        "+3",
        "-0",
        "0.0",
        "1.005",
        "-1.005",
        "3000000000",
    ],
    *[
        "99999999999",
        "9223372036854775808",
        "1e400",
        "NaN",
        "Infinity",
        "$7.50",
        "7d",
        "0x10",
        "\t7",
        "٣",
        '"1"',
    ],
    *[
        "2024-02-30 10:00:00",
        "2024-02-29T23:59:59.5",
        " 2024-03-10 02:30:00 ",
        "2024-01-01",
        "x 07:",
    ],
    *[
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:00Z",
        "2024-01-01 10:00:00.1234567",
        "0000-00-00 00:00:00",
    ],
]

_ZONE_FILES = {
    "lookup-a.csv": [
        ZONES_HEADER,
        '1,"North","Harbour","Core"',
        '2,"North","The ""Steps"", East ","Core"',
        '3,"South","Old Mill","Outer"',
        '3.0,"North","Mill","Outer","surplus"',
        "",
        "   ",
        'locationid,"Borough"',
        '5,"Unknown","Unmapped","N/A"',
        '7,,"Marsh",""',
        '8,"Airfield"',
        ' 9 ,"Ünter","#1 \\ back",Plain',
        'tbd,"South","Nowhere","Outer"',
        ',"South","Keyless","Outer"',
    ],
    "lookup-b.csv": [ZONES_HEADER, '"1","North"," Harbour","Core"'],
}


def odd_tables(seed: int = 7) -> dict[str, list]:
    """Generate edge-case rows for all six tables in a data folder, keyed by table name."""
    rng = random.Random(seed)
    trips = _inject_anomalies(
        [_random_zone_trip(rng) for _ in range(500)], TRIPS_SCHEMA, rng
    )
    gps_trips = _inject_anomalies(
        [_random_gps_trip(rng) for _ in range(500)], TRIPS_GPS_SCHEMA, rng
    )
    return {
        "trips": trips,
        "trips_gps": gps_trips,
        "zones": [*ZONE_ROWS, (0, "", "", ""), (-1, "north", "Line\nbreak", "Core")],
        "trips_csv": make_line_rows(_make_csv_files(trips, TRIPS_HEADER, rng)),
        "trips_gps_csv": make_line_rows(_make_csv_files(gps_trips, GPS_HEADER, rng)),
        "zones_csv": make_line_rows(_ZONE_FILES),
    }


def _random_trip_fields(rng: random.Random) -> dict:
    offset = timedelta(
        minutes=5 * rng.randrange(30), microseconds=rng.choice([0, 0, 0, 1, 900_000])
    )
    fare = Decimal(rng.randrange(300, 9000)) / 100
    tip = Decimal(rng.randrange(0, 15))
    return {
        "start": rng.choice(_BASE_TIMESTAMPS) + offset,
        "minutes": rng.choice(
            [-5, 0, 0.01, 5, 10, 15, 30, 60, 1000, 3000, rng.uniform(1, 90)]
        ),
        "vendorid": rng.choice([1, 2, 2, 2, 6]),
        "trip_distance": rng.randrange(1, 30) / 2,
        "payment_type": rng.choice([1, 1, 1, 2]),
        "store_and_fwd_flag": rng.choice("NNNY"),
        "fare_amount": fare,
        "tip_amount": tip,
        "total_amount": fare
        + tip
        + rng.choice([Decimal("1.50"), Decimal("1.50"), Decimal("1.51")]),
    }


def _random_zone_trip(rng: random.Random) -> dict:
    return trip(
        route=tuple(rng.choices([1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9], k=2)),
        **_random_trip_fields(rng),
    )


def _random_gps_trip(rng: random.Random) -> dict:
    longitude, latitude = rng.choice(
        [(-41.3, 36.2)] * 6 + [(-41.3, 36.227), (179.996, -0.002), (12.0, -89.99)]
    )
    pickup = (longitude + rng.uniform(0, 0.004), latitude + rng.uniform(0, 0.004))
    return make_gps_trip(
        at=pickup,
        km=rng.choice([0, 3, 3, 3, 20, 48]) * rng.uniform(0.9, 1.1),
        **_random_trip_fields(rng),
    )


def _inject_anomalies(
    rows: list[dict], schema: StructType, rng: random.Random
) -> list[dict]:
    """Inject edge-case values, refunds, duplicates, an all-null row and skew (one row makes up a third of the table)."""
    for row in rows[1:]:
        for field in schema:
            if rng.random() < 0.04:
                row[field.name] = rng.choice(
                    _EDGE_CASE_VALUES[field.dataType.simpleString()]
                )
    refunds = [
        row | {"total_amount": -row["total_amount"], "payment_type": rng.choice([3, 4])}
        for row in rng.choices(rows, k=60)
        if row["total_amount"]
    ]
    rows = [
        *rows,
        *refunds,
        *rng.choices(rows, k=40),
        dict.fromkeys(schema.fieldNames()),
    ]
    hot_key_row = rows[0] | {
        "tpep_dropoff_datetime": rows[0]["tpep_pickup_datetime"] + timedelta(minutes=20)
    }
    rows += [hot_key_row] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_csv_files(
    rows: list[dict], header: str, rng: random.Random
) -> dict[str, list[str]]:
    lines = []
    for row in rows:
        fields = [
            rng.choice(_EDGE_CASE_FIELDS) if rng.random() < 0.03 else field
            for field in csv_line(row).split(",")
        ]
        line = ",".join(fields)
        malformed = [
            line[: rng.randrange(len(line))],
            line + line,
            line + ",0.75",
            line + ",",
            "",
            "  ",
            header.upper(),
        ]
        lines.append(rng.choice(malformed) if rng.random() < 0.15 else line)
    return {
        "a.csv": [header, *lines[:500], "(500 rows exported)"],
        "B 50%, 'é'.csv": [header.lower() + ",cbd_congestion_fee", *lines[500:700]],
        "headless.csv": lines[700:],
        "tidy.csv": [header, csv_line(rows[0]), header],
        "header-only.csv": [header],
    }
