"""Tests for file ingestion: output tables, idempotent reruns and restart recovery."""

import gzip
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    GPS_HEADER,
    TRIPS_HEADER,
    ZONE_ROWS,
    ZONES_HEADER,
    row_multiset,
    csv_line,
    list_data_files,
    make_gps_trip,
    make_line_rows,
    rows,
    trip,
    write_lines,
    write_parquet,
)
from tripflow.operators.joins import BROADCAST_LIMIT_SETTING
from tripflow.plans.ingest import (
    by_header,
    convert,
    incremental,
    inspection,
    publish,
    quarantine,
    resends,
)
from tripflow.schemas import (
    TRIPS_EXTENDED_SCHEMA,
    TRIPS_GPS_SCHEMA,
    TRIPS_LAYOUT,
    ZONES_SCHEMA,
)
from tripflow.sources.sinks import write_table

# The malformed lines below are synthetic test data.
TRIP_LINES = [
    TRIPS_HEADER,
    csv_line(trip(datetime(2024, 1, 9, 2))),
    csv_line(trip(vendorid=2)) + ",0.75",
    csv_line(trip(fare_amount="n/a")),
    "",
    "(3 rows exported)",
]
GPS_LINES = [
    GPS_HEADER,
    csv_line(make_gps_trip()),
    csv_line(make_gps_trip()),
    csv_line(make_gps_trip(total_amount="?")),
    "1,cut",
]
ZONE_LINES = [ZONES_HEADER, '1,"North","Harbour","Core"', '2,"North","Mill, East",""']


@pytest.fixture
def delivered(tmp_path):
    files = {"trips.csv": TRIP_LINES, "gps.csv": GPS_LINES, "zones.csv": ZONE_LINES}
    return [write_lines(tmp_path / "in" / name, lines) for name, lines in files.items()]


def test_conversion_writes_typed_tables_and_is_idempotent(spark, tmp_path, delivered):
    first_summary = row_multiset(
        convert.run_csv_to_parquet(spark, *delivered, str(tmp_path))
    )
    assert first_summary == row_multiset(
        convert.run_csv_to_parquet(spark, *delivered, str(tmp_path))
    )
    assert len(first_summary) == 43
    expected_subset = {
        ("trips", "fare_amount", 4, 2),
        ("trips_gps", "vendorid", 4, 0),
        ("zones", "service_zone", 2, 1),
    }
    assert expected_subset < set(first_summary)
    for name, schema in {
        "trips": TRIPS_EXTENDED_SCHEMA,
        "trips_gps": TRIPS_GPS_SCHEMA,
        "zones": ZONES_SCHEMA,
    }.items():
        assert spark.read.parquet(str(tmp_path / f"{name}.parquet")).schema == schema


def test_conversion_supports_partitioned_output(spark, tmp_path, delivered):
    output_df = convert.convert(
        spark,
        delivered[0],
        str(tmp_path / "out"),
        TRIPS_LAYOUT,
        partition_by=["vendorid"],
    )
    assert output_df.schema == TRIPS_EXTENDED_SCHEMA
    assert row_multiset(output_df.select("vendorid")) == row_multiset(
        [(1,), (1,), (2,), (None,)]
    )
    assert len(list_data_files(tmp_path / "out" / "vendorid=1")) == 1


def test_conversion_infers_schema_for_arbitrary_layout(spark, tmp_path):
    source = write_lines(
        tmp_path / "cabs.csv", ["Cab No.,Owner,Miles", '7,"Quay, Ltd",1.5']
    )
    output_df = convert.run_convert_with_inferred_types(
        spark, source, str(tmp_path / "cabs")
    )
    assert output_df.dtypes == [
        ("Cab No.", "int"),
        ("Owner", "string"),
        ("Miles", "double"),
    ]
    assert rows(output_df) == [(7, "Quay, Ltd", 1.5)]


def test_archived_lines_match_source_files(spark, tmp_path, delivered):
    archive_dir = str(tmp_path / "archive")
    assert row_multiset(
        convert.run_archive_lines(spark, delivered[0], archive_dir)
    ) == row_multiset(make_line_rows({"trips.csv": TRIP_LINES}))
    assert row_multiset(
        inspection.run_csv_file_audit(spark, archive_dir)
    ) == row_multiset(inspection.run_csv_file_audit(spark, delivered[0]))


def test_pipeline_restart_reruns_only_incomplete_steps(spark, tmp_path, delivered):
    output_dir = tmp_path / "out"

    def run_pipeline():
        return row_multiset(
            convert.run_convert_and_run_reports(
                spark, delivered[0], delivered[2], str(output_dir), "7"
            )
        )

    expected = [
        ("night", "1", None, 1),
        ("intra_borough", "North", None, 3),
        ("zone_pairs", "Harbour", "Mill, East", 3),
    ]
    assert run_pipeline() == row_multiset(expected)
    committed_files = set(list_data_files(output_dir))
    for incomplete_dir in (
        output_dir / "tables_7" / "trips.parquet",
        output_dir / "night_trips_7",
    ):
        (incomplete_dir / "_SUCCESS").unlink()
        for file in list_data_files(incomplete_dir):
            file.write_text("half written")
            committed_files.remove(file)
    assert run_pipeline() == row_multiset(expected)
    assert len(committed_files) == 3 and committed_files < set(
        list_data_files(output_dir)
    )


def test_strict_load_accepts_or_quarantines_every_data_line(spark, tmp_path, delivered):
    for _ in range(2):
        accepted_df = quarantine.run_normalize_trips_csv(
            spark, delivered[0], str(tmp_path)
        )
    assert row_multiset(
        accepted_df.select("line_no", "cbd_congestion_fee")
    ) == row_multiset([(2, None), (3, Decimal("0.75"))])
    assert row_multiset(
        quarantine.read_quarantined(spark, str(tmp_path), TRIPS_LAYOUT)
    ) == row_multiset(
        [
            ("trips.csv", 4, "bad_value", "fare_amount", 19, TRIP_LINES[3]),
            ("trips.csv", 6, "field_count", None, 1, TRIP_LINES[5]),
        ]
    )
    rejected_df = quarantine.run_load_gps_csv_with_rejects(
        spark, delivered[1], str(tmp_path)
    )
    assert row_multiset(rejected_df.select("line_no", "bad_column")) == row_multiset(
        [(4, "total_amount"), (5, None)]
    )
    assert (
        spark.read.parquet(str(tmp_path / "trips_gps" / "outcome=accepted")).count()
        == 2
    )


def test_audit_and_schema_inference_use_per_file_headers(spark, tmp_path, delivered):
    assert row_multiset(
        inspection.run_csv_file_audit(spark, str(tmp_path / "in"))
    ) == row_multiset(
        [
            ("trips.csv", "trips", 6, 1, 1, 1, 1, 2),
            ("gps.csv", "trips_gps", 5, 1, 0, 1, 0, 3),
            ("zones.csv", "unknown", 3, 1, 0, 0, 1, 1),
        ]
    )
    lines = [
        "a,b,c,d,e,f",
        " 1,1,2024-01-01 00:00:00,1,,1",
        "-2,1.0,,2024-01-01 00:00:00,,9223372036854775808",
        "x,x",
    ]
    inferred_df = inspection.run_infer_csv_schema(
        spark, write_lines(tmp_path / "other.csv", lines + lines[:1])
    )
    assert sorted(rows(inferred_df.drop("file_name"))) == [
        (1, "a", "integer", 2),
        (2, "b", "double", 2),
        (3, "c", "timestamp", 1),
        (4, "d", "string", 2),
        (5, "e", "string", 0),
        (6, "f", "double", 2),
    ]


def test_resent_lines_are_attributed_to_first_source_file(spark, tmp_path):
    line1, line2, line3 = (csv_line(trip(vendorid=vendor)) for vendor in (1, 2, 6))
    for name, lines in {
        "a.csv": [line1, line1],
        "b.csv": [line1, line2],
        "c.csv": [line1, line1, line2, line3],
    }.items():
        write_lines(tmp_path / name, [TRIPS_HEADER, *lines, "", "(end of export)"])
    expected = [
        ("b.csv", "a.csv", 1, 0.5),
        ("c.csv", "a.csv", 2, 0.5),
        ("c.csv", "b.csv", 1, 0.25),
    ]
    assert row_multiset(
        resends.run_resent_file_lines(spark, str(tmp_path))
    ) == row_multiset(expected)


def test_incremental_load_ingests_each_file_once(spark, tmp_path):
    source, target = tmp_path / "in", tmp_path / "out"
    write_lines(source / "b.csv", GPS_LINES)
    incremental.run_incremental_file_load(spark, str(source), str(target))
    first_load_files = set(list_data_files(target))
    write_lines(source / "a again.csv", GPS_LINES)
    write_lines(source / "c.csv", [GPS_HEADER])
    expected = [
        ("b.csv", 1, 3, Decimal(27)),
        ("a again.csv", 2, 3, Decimal(27)),
        ("c.csv", 2, 0, None),
    ]
    for _ in range(2):
        assert row_multiset(
            incremental.run_incremental_file_load(spark, str(source), str(target))
        ) == row_multiset(expected)
    assert first_load_files < set(list_data_files(target))


def test_incremental_load_tracks_files_by_path_and_does_not_reread_them(
    spark, tmp_path
):
    source = str(tmp_path / "in" / "*" / "*")
    target = str(tmp_path / "out")
    for month in ("01", "02"):
        file = tmp_path / "in" / month / "trips.csv.gz"
        file.parent.mkdir(parents=True)
        file.write_bytes(gzip.compress("\n".join(GPS_LINES).encode()))
        summary_df = incremental.run_incremental_file_load(spark, source, target)
        file.write_bytes(b"damaged on purpose, so that reading it again would fail")
    assert row_multiset(summary_df.drop("total_revenue")) == row_multiset(
        [("01/trips.csv.gz", 1, 3), ("02/trips.csv.gz", 2, 3)]
    )


@pytest.mark.parametrize("stopped_in", ["records", "loaded_files"])
def test_interrupted_load_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, stopped_in
):
    source = write_lines(tmp_path / "a.csv", GPS_LINES)
    target = tmp_path / "out"

    def write_then_interrupt(df, folder, **options):
        write_table(df, folder, **options)
        if folder.endswith(f"{stopped_in}/load_run=1"):
            (target / stopped_in / "load_run=1" / "_SUCCESS").unlink()
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "write_table", write_then_interrupt)
        incremental.run_incremental_file_load(spark, source, str(target))
    assert incremental.FileLoader(spark, str(target)).records().count() == 0
    assert rows(incremental.run_incremental_file_load(spark, source, str(target))) == [
        ("a.csv", 1, 3, Decimal(27))
    ]


def test_load_by_header_unions_by_name_and_infers_dominant_types(spark, tmp_path):
    files = {
        "a.csv": [
            "VendorID,At,Miles",
            *["1,2024-03-10 02:30:00,2"] * 8,
            "VendorID,At,Miles",
            "1,cut",
        ],
        "b.csv": ["miles,Cab `No.`,VENDORID,at,void", "2.0,7,two,noon,", "x,x, -3 ,,"],
        "no vendor.csv": ["cab,miles", "1,2"],
        "twice.csv": ["vendorid,a,A", "1,2,3"],
        "unnamed.csv": ["vendorid,", "1,2"],
    }
    sources = [write_lines(tmp_path / name, lines) for name, lines in files.items()]
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert row_multiset(
        by_header.run_load_csv_by_header(spark, sources, str(tmp_path), min_share=0.85)
    ) == row_multiset(
        [
            ("vendorid", "bigint", 10, 1, -3, 1, None, None),
            ("at", "timestamp_ntz", 10, 2, None, None, dst_gap_time, dst_gap_time),
            ("miles", "double", 10, 1, 2, 2, None, None),
            ("cab `no.`", "string", 10, 8, None, None, None, None),
            ("void", "string", 10, 10, None, None, None, None),
        ]
    )
    rejected_files_df = spark.read.parquet(
        str(tmp_path / "refused_files.parquet")
    ).select("file_name", "reason")
    assert row_multiset(rejected_files_df) == row_multiset(
        zip(list(files)[2:], ["no_vendorid", "repeated_name", "empty_name"])
    )
    strict_summary_df = by_header.run_load_csv_by_header(
        spark, sources[:2], str(tmp_path)
    )
    assert {("vendorid", "bigint"), ("at", "string")} < set(
        rows(strict_summary_df.select("column_name", "inferred_type"))
    )


def test_publish_assigns_first_matching_outcome_to_each_line(spark, set_conf, tmp_path):
    set_conf(BROADCAST_LIMIT_SETTING, 0)
    charge = trip(vendorid=None)
    refund = charge | {"total_amount": Decimal("-13.50"), "payment_type": 3}
    files = {
        "a.csv": [
            (TRIPS_HEADER, "skipped"),
            (csv_line(charge) + ",junk", "malformed"),
            (csv_line(refund), "cancelled"),
            (csv_line(charge), "cancelled"),
            (csv_line(trip(route=(1, 99))), "invalid"),
            (csv_line(trip(minutes=-1)), "invalid"),
            ("  ", "skipped"),
        ],
        "b.csv": [
            (csv_line(charge | {"passenger_count": "1.0"}) + ",0.75", "repeat"),
            (csv_line(trip(route=(1, 99))), "repeat"),
            (csv_line(charge | {"payment_type": 2}), "published"),
            (csv_line(refund | {"vendorid": 2}), "open_refund"),
            (csv_line(trip(minutes=0, total_amount=0)), "published"),
        ],
    }
    for name, lines in files.items():
        write_lines(tmp_path / "in" / name, [text for text, _ in lines])
    zones_path = write_parquet(tmp_path / "zones", ZONES_SCHEMA, ZONE_ROWS)
    totals_df = publish.run_publish_clean_trips(
        spark, str(tmp_path / "in"), zones_path, str(tmp_path)
    )
    expected_subset = {
        ("a.csv", "cancelled", 2, 0),
        ("a.csv", "malformed", 1, None),
        ("b.csv", "repeat", 2, 27),
    }
    assert expected_subset < set(rows(totals_df))
    expected_rows = [
        (name, line_no, *line) for name, line_no, line in make_line_rows(files)
    ]
    trips_df, excluded_df = (
        spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        for name in ("trips", "set_aside")
    )
    assert row_multiset(trips_df.select("file_name", "line_no")) == row_multiset(
        row[:2] for row in expected_rows if row[3] == "published"
    )
    assert row_multiset(excluded_df.drop("total_amount")) == row_multiset(
        row for row in expected_rows if row[3] != "published"
    )
