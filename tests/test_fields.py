"""Tests for CSV field and line parsing. All malformed input is synthetic."""

import csv
import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampNTZType

from tests.support import (
    GPS_HEADER,
    TRIPS_HEADER,
    ZONES_HEADER,
    row_multiset,
    csv_line,
    make_df,
    make_gps_trip,
    make_line_rows,
    rows,
    trip,
)
from tripflow.functions.fields import parse_field, read_digits, parse_strict_timestamp
from tripflow.schemas import (
    LINE_ERRORS_SCHEMA,
    LINES_SCHEMA,
    MONEY,
    TRIPS_GPS_LAYOUT,
    TRIPS_LAYOUT,
    ZONES_LAYOUT,
)
from tripflow.sources.delimited import validate_lines, parse_lines

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

PARSE_CASES = {
    DoubleType(): {
        **{
            "7": 7.0,
            "-1.50": -1.5,
            "36.": 36.0,
            ".5": 0.5,
            "2e3": 2000.0,
            " +4 ": 4.0,
            "1E-2": 0.01,
        },
        **dict.fromkeys(["", " ", ".", "NaN", "Infinity", "inf", "1e999", "9" * 400]),
        **dict.fromkeys(["$7.50", "7d", "0x1p3", "\t7", "7\n"]),
    },
    IntegerType(): {
        **{
            "1": 1,
            "1.0": 1,
            "36.": 36,
            "2e3": 2000,
            "1.5e1": 15,
            " -7.00 ": -7,
            ".0": 0,
            "2147483647": 2**31 - 1,
        },
        **dict.fromkeys(["", "two", "٣", "2147483648", "1e10"]),
        **dict.fromkeys(
            [
                "1.5",
                "1e-30",
                "1.0000000000000000001",
                "1.000000000000000000001",
                "1e-999999999",
            ]
        ),
    },
    LongType(): {
        **{
            "9223372036854775807.0": 2**63 - 1,
            "-9223372036854775808": -(2**63),
            "9.007199254740993e15": 2**53 + 1,
        },
        **{
            "100000000000000000000e-20": 1,
            "0.00000000000000000001e20": 1,
            "1" + "0" * 20_000 + "e-20000": 1,
        },
        **{"0e50": 0, "-0.0e-99999999999": 0, "12.50e+00000000000001": 125},
        **dict.fromkeys(
            [
                "9223372036854775808",
                "1e19",
                "1e2147483647",
                "1.00000000000000000000001e1",
            ]
        ),
    },
    MONEY: {
        **{
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "1.0049": Decimal("1.00"),
            "2e3": Decimal(2000),
        },
        **{
            "9999999999.994": Decimal("9999999999.99"),
            " 36. ": Decimal(36),
            "1e-50": Decimal(0),
        },
        **{
            "0e50": Decimal(0),
            "1e-10000": Decimal(0),
            "0." + "0" * 20_000 + "5e19998": Decimal("0.01"),
        },
        **dict.fromkeys(["1e2147483647", "1e99999999999"]),
        **dict.fromkeys(["", "9999999999.995", "12.50 USD", "NaN", "٣"]),
    },
    TimestampNTZType(): {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        " 2024-03-10T02:30:00.25 ": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "2024-01-01 00:00:00.000001": datetime(2024, 1, 1, 0, 0, 0, 1),
        **dict.fromkeys(
            [
                "2023-02-29 10:00:00",
                "2024-01-01",
                "2024-1-1 1:00:00",
                "2024-01-01 24:00:00",
                "now",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-01 10:00:60",
                "2024-01-01 10:00:00Z",
                "2024-01-01 10:00:00.",
                "0000-01-01 00:00:00",
            ]
        ),
    },
}


def read(spark, texts, column):
    return dict(
        rows(
            make_df(spark, "text string", [(text,) for text in texts]).select(
                "text", column.alias("value")
            )
        )
    )


def lines(spark, *texts):
    return make_df(spark, LINES_SCHEMA, make_line_rows({"file.csv": texts}))


@pytest.mark.parametrize("data_type", PARSE_CASES, ids=str)
@pytest.mark.parametrize("ansi", [True, False])
def test_parse_field_returns_typed_value_or_null(spark, set_conf, data_type, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    assert (
        read(spark, PARSE_CASES[data_type], parse_field("text", data_type))
        == PARSE_CASES[data_type]
    )


def test_strict_parsers_reject_alternative_formats(spark):
    assert read(spark, [" +7 ", "7.0", "7e0"], read_digits("text")) == {
        " +7 ": 7,
        "7.0": None,
        "7e0": None,
    }
    timestamps = [
        "2024-01-01 10:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00.0",
        " 2024-01-01 10:00:00",
    ]
    assert list(read(spark, timestamps, parse_strict_timestamp("text")).values()) == [
        datetime(2024, 1, 1, 10),
        None,
        None,
        None,
    ]


def reference_parse(text):
    if not re.fullmatch(NUMBER_PATTERN, text):
        return {"number": None, "integer": None, "money": None}
    exact = Decimal(text)
    rounded = (
        exact.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=99))
        if abs(exact) < 10**11
        else exact
    )
    return {
        "number": float(text) if math.isfinite(float(text)) else None,
        "integer": (
            int(exact) if -(2**63) <= exact < 2**63 and exact == int(exact) else None
        ),
        "money": rounded if abs(rounded) < 10**10 else None,
    }


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.from_regex(r" ?[+-]?[0-9]{0,20}(\.[059]{0,4})?(e-?[0-9])? ?", fullmatch=True)
        | st.from_regex(
            r"-?[015]{0,2}0{0,25}(\.0{0,25}[015]{0,2})?e[+-]?0{0,5}[12]?[0-9]{1,4}",
            fullmatch=True,
        )
        | st.text("01.+- dN", max_size=5),
        min_size=100,
        max_size=100,
    )
)
def test_numeric_parsing_matches_decimal_reference(spark, texts):
    types = {"number": DoubleType(), "integer": LongType(), "money": MONEY}
    actual = read(
        spark,
        texts,
        F.struct(
            *[parse_field("text", dtype).alias(name) for name, dtype in types.items()]
        ),
    )
    assert actual == {text: reference_parse(text) for text in texts}


def test_timestamp_parsing_accepts_only_valid_calendar_dates(spark):
    def parse_or_none(text):
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None

    days = [f"{month:02}-{day:02}" for month in range(14) for day in range(33)]
    texts = [f"{year}-{day} 23:59:59" for year in (1900, 2024) for day in days]
    assert read(spark, texts, parse_field("text", TimestampNTZType())) == {
        text: parse_or_none(text) for text in texts
    }


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(*[st.text('a é",\\#\t', max_size=6)] * 3), min_size=60, max_size=60
    )
)
def test_quoted_line_parsing_matches_csv_module(spark, zones):
    quoted = [['"' + text.replace('"', '""') + '"' for text in zone] for zone in zones]
    texts = [",".join([str(key), *fields]) for key, fields in enumerate(quoted)]
    expected = [
        (int(key), *[text or None for text in zone]) for key, *zone in csv.reader(texts)
    ]
    assert row_multiset(
        parse_lines(lines(spark, *texts), ZONES_LAYOUT).select(*ZONES_LAYOUT.columns)
    ) == row_multiset(expected)


def test_unbalanced_quotes_do_not_affect_next_line(spark):
    zones_df = parse_lines(
        lines(spark, ZONES_HEADER, '1,"North,"Harbour', '2,"South","Mill","Outer"'),
        ZONES_LAYOUT,
    )
    assert rows(zones_df.filter("line_no = 3")) == [
        ("file.csv", 3, 2, "South", "Mill", "Outer")
    ]


def test_quoted_line_allows_any_number_of_extra_fields(spark):
    zones_df = parse_lines(
        lines(spark, '1,"North","Harbour","Core"' + ",x" * 1_100_000), ZONES_LAYOUT
    )
    assert rows(zones_df) == [("file.csv", 1, 1, "North", "Harbour", "Core")]


def test_lenient_parsing_keeps_every_data_line(spark):
    texts = [
        TRIPS_HEADER,
        "",
        "   ",
        "vendorid",
        "2",
        " VendorID,x",
        csv_line(trip(vendorid="two")) + ",0.75,surplus",
    ]
    parsed_df = parse_lines(
        lines(spark, *texts, csv_line(trip(vendorid="VendorID"))), TRIPS_LAYOUT
    )
    assert rows(
        parsed_df.select("line_no", "vendorid", "pulocationid", "cbd_congestion_fee")
    ) == [
        (5, 2, None, None),
        (6, None, None, None),
        (7, None, 1, Decimal("0.75")),
        (8, None, 1, None),
    ]


def test_strict_parsing_reports_first_error_per_line(spark):
    valid_line = csv_line(
        make_gps_trip(
            pickup_longitude=0.0, passenger_count="1.0", extra="", tip_amount=" 2e0"
        )
    )
    multi_error_line = csv_line(make_gps_trip(trip_distance="NaN", total_amount="?"))
    texts = [
        GPS_HEADER,
        valid_line,
        "," * 18,
        multi_error_line,
        csv_line(make_gps_trip(extra=" ")),
        valid_line + ",",
        "(2 rows)",
        "",
    ]
    validated_df = validate_lines(lines(spark, *texts), TRIPS_GPS_LAYOUT)
    accepted_df = validated_df.filter("reason IS NULL")
    rejected_df = validated_df.filter("reason IS NOT NULL")
    assert rows(
        accepted_df.select("line_no", "passenger_count", "extra", "tip_amount")
    ) == [
        (2, 1, None, Decimal(2)),
        (3, None, None, None),
    ]
    assert rows(rejected_df.select("line_no", *LINE_ERRORS_SCHEMA.fieldNames())) == [
        (4, "bad_value", "trip_distance", 19, texts[3]),
        (5, "bad_value", "extra", 19, texts[4]),
        (6, "field_count", None, 20, texts[5]),
        (7, "field_count", None, 1, texts[6]),
    ]
