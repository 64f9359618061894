"""Check incremental and restarted streams against the equivalent batch SQL over the full input."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from tests.odd_tables import odd_tables
from tests.support import (
    NOON,
    TRIPS_HEADER,
    assert_same_rows,
    row_multiset,
    csv_line,
    list_data_files,
    make_line_rows,
    query_duckdb,
    reverse_fields,
    rows,
    trip,
    write_data_folder,
    write_lines,
    write_parquet,
)
from tripflow.catalog import discover_entry_points
from tripflow.crosscheck import load_duckdb_statements
from tripflow.plans.ingest.quarantine import read_quarantined
from tripflow.schemas import LINES_SCHEMA, TABLE_SCHEMAS, TRIPS_SCHEMA, TRIPS_LAYOUT
from tripflow.streaming.dedupe import run_stream_dedupe_trips
from tripflow.streaming.feeds import read_parquet_stream
from tripflow.streaming.ingest import run_stream_csv_ingest
from tripflow.streaming.spells import (
    daily_busy_periods_table,
    read_busy_periods,
    run_stream_zone_busy_spells,
    start_zone_busy_periods,
)

# Source tables for each stream; the first is the streaming source.
STREAM_SOURCES = {
    "stream_csv_ingest": ["trips_csv"],
    "stream_dedupe_trips": ["trips"],
    "stream_zone_hourly_demand": ["trips"],
    "stream_borough_revenue": ["trips", "zones"],
    "stream_longest_trip": ["trips_gps"],
    "stream_sliding_centroid": ["trips_gps"],
    "stream_zone_busy_spells": ["trips"],
}


def delete_checkpoint_commit(output_dir, batch_id):
    """Simulate a crash after the batch's output was written but before its checkpoint commit."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    assert (commits_dir / str(batch_id)).exists()
    for file in commits_dir.iterdir():
        if file.name.strip(".").split(".")[0] == str(batch_id):
            file.unlink()


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_matches_batch_sql_after_restarts_and_replay(spark, tmp_path, name):
    tables = odd_tables()
    stream_table = STREAM_SOURCES[name][0]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    write_data_folder(data_dir, zones=tables["zones"])

    def run_stream():
        sources = [str(data_dir / f"{table}.parquet") for table in STREAM_SOURCES[name]]
        return discover_entry_points()[name](spark, *sources, str(output_dir))

    batches = [
        tables[stream_table][:500],
        tables[stream_table][500:-3],
        tables[stream_table][-3:],
        [],
    ]
    for batch_id, batch in enumerate(batches):
        write_parquet(
            data_dir / f"{stream_table}.parquet" / f"piece-{batch_id}.parquet",
            TABLE_SCHEMAS[stream_table],
            batch,
        )
        result_df = run_stream()
        if batch_id == 1:
            delete_checkpoint_commit(output_dir, batch_id)
    assert_same_rows(
        result_df.toArrow(), query_duckdb(data_dir, load_duckdb_statements()[name])
    )


def test_late_trip_merges_two_busy_periods_in_running_stream(spark, tmp_path):
    def write_source_file(file_name, *minute_offsets):
        trips = [trip(NOON + timedelta(minutes=offset)) for offset in minute_offsets]
        write_parquet(tmp_path / "feed" / f".{file_name}", TRIPS_SCHEMA, trips)
        (tmp_path / "feed" / f".{file_name}").rename(tmp_path / "feed" / file_name)

    write_source_file("first", 0)
    write_source_file("second", 30)
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "feed"), TRIPS_SCHEMA, files_per_batch=1
    )
    output_dir = str(tmp_path / "out")
    table = daily_busy_periods_table(spark, output_dir)
    half_past_noon = NOON + timedelta(minutes=30)
    query = start_zone_busy_periods(stream_df, output_dir, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert sorted(rows(read_busy_periods(spark, output_dir))) == [
            (1, NOON, NOON, 1),
            (1, half_past_noon, half_past_noon, 1),
        ]
        write_source_file("late", 15, 15)
        while table.notes()["last_batch"] < 2:
            query.processAllAvailable()
        assert rows(read_busy_periods(spark, output_dir)) == [
            (1, NOON, half_past_noon, 4)
        ]
    finally:
        query.stop()


def test_csv_ingest_preserves_line_numbers(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    # The truncated line is synthetic test data.
    for file_name, row_count in {"a.csv": 30, "b.csv": 1}.items():
        write_lines(
            source_dir / file_name,
            [TRIPS_HEADER, *[csv_line(trip())] * row_count, "1,cut"],
        )
        summary_df = run_stream_csv_ingest(spark, str(source_dir), str(output_dir))
    assert row_multiset(summary_df) == row_multiset(
        [("a.csv", 30, 1, 405), ("b.csv", 1, 1, 13.5)]
    )
    quarantined_df = read_quarantined(spark, str(output_dir), TRIPS_LAYOUT).select(
        "file_name", "line_no", "line_text"
    )
    assert row_multiset(quarantined_df) == row_multiset(
        [("a.csv", 32, "1,cut"), ("b.csv", 3, "1,cut")]
    )


def test_csv_ingest_quarantines_entire_file_with_reordered_header(spark, tmp_path):
    write_lines(
        tmp_path / "in" / "a.csv", [reverse_fields(TRIPS_HEADER), csv_line(trip())]
    )
    assert rows(
        run_stream_csv_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    ) == [("a.csv", 0, 2, None)]
    assert set(
        rows(
            read_quarantined(spark, str(tmp_path / "out"), TRIPS_LAYOUT).select(
                "reason"
            )
        )
    ) == {("header",)}


def test_stream_started_on_empty_directory_detects_format_from_first_file(
    spark, tmp_path
):
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    source_dir.mkdir()
    assert rows(run_stream_csv_ingest(spark, str(source_dir), str(output_dir))) == []
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run_stream_csv_ingest,
            spark,
            str(source_dir),
            str(output_dir),
            "100 milliseconds",
        )
        time.sleep(1)
        write_parquet(
            source_dir / ".lines",
            LINES_SCHEMA,
            make_line_rows({"a.csv": [csv_line(trip())] * 10}),
        )
        (source_dir / ".lines").rename(source_dir / "lines")
        while not (
            future.done() or (output_dir / "_checkpoint" / "commits" / "0").exists()
        ):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    assert rows(future.result()) == [("a.csv", 10, 0, 135)]
    with pytest.raises(ValueError, match="format line_table"):
        run_stream_csv_ingest(
            spark, str(source_dir), str(output_dir), source_format="text"
        )


@pytest.mark.parametrize(
    ("run", "own_folder", "results"),
    [
        (run_stream_dedupe_trips, "=2024-03-05", 25),
        (run_stream_zone_busy_spells, "=2024-03", 24),
    ],
)
def test_incremental_batch_does_not_read_or_rewrite_other_partitions(
    spark, tmp_path, run, own_folder, results
):
    source_dir = tmp_path / "feed"
    output_dir = tmp_path / "out"
    write_parquet(
        source_dir / "year",
        TRIPS_SCHEMA,
        [trip(NOON + timedelta(days=15 * step)) for step in range(24)],
    )
    run(spark, str(source_dir), str(output_dir))
    unaffected_files = {
        file: file.read_bytes()
        for file in list_data_files(output_dir)
        if own_folder not in str(file)
    }
    for file in unaffected_files:
        file.write_bytes(b"damaged on purpose, so that reading it would fail")
    write_parquet(
        source_dir / "late",
        TRIPS_SCHEMA,
        [trip(NOON), trip(NOON + timedelta(minutes=1))],
    )
    run(spark, str(source_dir), str(output_dir))
    assert {
        file for file in list_data_files(output_dir) if own_folder not in str(file)
    } == unaffected_files.keys()
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert run(spark, str(source_dir), str(output_dir)).count() == results
