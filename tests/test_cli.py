"""Tests for the CLI and the job catalog it is built from."""

from datetime import date

import pytest

from tests.support import (
    TRIPS_HEADER,
    ZONE_ROWS,
    csv_line,
    list_data_files,
    trip,
    write_data_folder,
    write_lines,
)
from tripflow.catalog import discover_entry_points, discover_queries
from tripflow.cli import build_parser, main
from tripflow.crosscheck import load_duckdb_statements


def test_every_job_has_help(capsys):
    parser = build_parser()
    for command, jobs in {
        "run": discover_entry_points(),
        "query": discover_queries(),
    }.items():
        for arguments in [[], *[[name] for name in jobs]]:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([command, *arguments, "--help"])
    assert "--trips-path" in capsys.readouterr().out


def test_every_sql_statement_has_matching_query():
    assert load_duckdb_statements().keys() < discover_queries().keys()


def test_options_are_parsed_using_parameter_types():
    parse = build_parser().parse_args
    options = parse(
        "query zone_demand_forecast --data-dir d --last 2024-06-30 --days 3 --conf a.b=c=d".split()
    )
    assert (options.first, options.last, options.days) == (
        date(2024, 1, 1),
        date(2024, 6, 30),
        3,
    )
    assert options.conf == [("a.b", "c=d")]
    assert parse(
        "run load_csv_by_header --source-paths a b --target-dir d".split()
    ).source_paths == ["a", "b"]
    path_args = "--trips-path a --trips-gps-path b --zones-path c --output-dir d"
    assert parse(
        f"run sql_reports_on_csv {path_args} --statements x=y".split()
    ).statements == {"x": "y"}
    for invalid_command in (
        "query trips_with_route --data-dir d --strategy fastest",
        "query night_trips --data-dir d --conf x",
        "run night_trips",
    ):
        with pytest.raises(SystemExit, match="2"):
            parse(invalid_command.split())


def test_run_uses_given_input_and_output_paths(spark, tmp_path, capsys):
    source_path = write_lines(
        tmp_path / "trips.csv", [TRIPS_HEADER, csv_line(trip(vendorid=6))]
    )
    path_args = ["--trips-path", source_path, "--output-dir", str(tmp_path)]
    main(
        [
            "run",
            "night_trips",
            *path_args,
            "--run-id",
            "7",
            "--start-hour",
            "12",
            "--end-hour",
            "13",
        ]
    )
    (report_path,) = list_data_files(tmp_path / "night_trips_7")
    assert report_path.read_text() == "vendor_id,night_trips\n6,1\n"
    assert "|6 " in capsys.readouterr().out


def test_query_save_writes_full_result(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", trips=[trip()] * 30, zones=ZONE_ROWS
    )
    main(
        [
            "query",
            "trips_with_route",
            "--data-dir",
            data_dir,
            "--strategy",
            "merge",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 30


def test_explain_shows_joins_for_saved_report(spark, tmp_path, capsys):
    data_dir = write_data_folder(tmp_path, trips=[trip()], zones=ZONE_ROWS)
    main(["query", "intra_borough_trips", "--data-dir", data_dir, "--explain"])
    assert "BroadcastHashJoin" in capsys.readouterr().out
