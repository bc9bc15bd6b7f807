"""End-to-end CLI tests, from files in a landing directory to warehouse tables."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokehouse.catalogue import QUERIES
from spokehouse.cli import EXIT_DELIVERIES_SKIPPED, main
from spokehouse.refresh import REFRESH_JOBS
from spokehouse.workspace import unique_id
from tests.support.deliveries import (
    NOT_A_ZIP,
    make_feed_archive,
    to_sorted_lines,
    make_trip_archive,
)
from tests.support.tables import add_rows, make_zip


class CliEnvironment:
    """A landing directory and target warehouse for running CLI commands."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.landing = folder / "landing"
        self.dataset = f"cli_{unique_id()}"
        self.target = ["--output", str(folder / "lake"), "--dataset", self.dataset]

    def land(self, archive: dict, fetch: int = 1) -> None:
        table, publisher_col = (
            ("trip_archives", "source_id")
            if "source_id" in archive
            else ("feed_archives", "feed_id")
        )
        folder = (
            self.landing
            / table
            / f"{publisher_col}={archive[publisher_col]}"
            / f"fetch={fetch}"
        )
        folder.mkdir(parents=True, exist_ok=True)
        (folder / archive["file_name"]).write_bytes(archive["file_bytes"])

    def run(self, command: str) -> int:
        return main([*command.split(), "--landing", str(self.landing), *self.target])

    def rows(self, table: str, *columns: str) -> list[str]:
        self.spark.catalog.refreshTable(f"{self.dataset}.{table}")
        return to_sorted_lines(self.spark.table(f"{self.dataset}.{table}"), *columns)


@pytest.fixture
def site(spark, tmp_path) -> CliEnvironment:
    return CliEnvironment(spark, tmp_path)


def test_weekly_loads_landing_dir_and_exits_nonzero_on_problems(site, capsys):
    site.land(make_trip_archive(1, 7, "202412", "ab"))
    site.land(make_feed_archive(1, 3, "2025-01-06", "s"))
    command = "weekly --run-date 2025-01-06 --max-months 1 --replace --fail-on-problems"
    assert site.run(command) == 0
    assert f"{site.dataset}.trips 202412 rows=2" in capsys.readouterr().out

    site.land(make_trip_archive(2, 7, "202412", "c"), fetch=2)
    site.land(make_trip_archive(3, 8, "202412", NOT_A_ZIP))
    assert site.run(command) == EXIT_DELIVERIES_SKIPPED
    assert site.rows("trips", "source_id", "ride_id") == ["7 c"]
    assert site.rows("stops", "feed_id", "gtfs_snapshot_date", "stop_id") == [
        "3 2025-01-06 s"
    ]


@pytest.mark.parametrize("mode", ["append", "backfill", "reload", "strict", "resume"])
def test_each_trip_mode_loads_planned_months(site, mode):
    for month in ("202310", "202311", "202312"):
        site.land(make_trip_archive(1, 7, month, "a"))
    assert site.run(f"trips {mode} --start-month 202311 --run-date 2023-12-24") == 0
    assert site.rows("trips", "yyyymm", "ride_id") == ["202311 a"]


def test_follow_mode_ingests_reissued_archive(site):
    for fetch, ride_ids in enumerate(["ab", "c"], 1):
        site.land(make_trip_archive(fetch, 7, "202412", ride_ids), fetch)
        site.run("trips follow")
        assert site.rows("trips_live", "source_id", "ride_id") == [
            f"7 {ride_id}" for ride_id in ride_ids
        ]


def test_feeds_loads_one_snapshot_and_reports_missing_timetables(site):
    site.land(make_feed_archive(1, 3, "2024-12-30", "a"))
    site.land(make_feed_archive(2, 3, "2025-01-06", "b"))
    site.run("feeds append --snapshot-date 2024-12-30 --with-timetable")
    assert site.rows("stops", "stop_id") == ["a"]
    assert site.rows("load_problems", "table_name", "problem") == [
        "runs missing",
        "stop_times missing",
    ]


def test_csv_loads_files_with_mixed_schemas_and_dialects(site):
    folder = site.landing / "source_id=7"
    folder.mkdir(parents=True)
    (folder / "202401-tripdata.csv").write_text(
        'ride_id,start_station_name\na,"two\nlines"\nragged\n'
    )
    (folder / "202402 late.CSV").write_text(
        "\ufeffStart Station;Trip ID\r\nQuay, North;b\r\n", encoding="utf-8"
    )
    (folder / "notes.csv").write_text("ride_id\nx\n")
    assert main(["csv", str(site.landing), *site.target]) == 0
    loaded_rows = site.rows("trips", "yyyymm", "ride_id", "start_station_name")
    assert loaded_rows == ["202401 a two\nlines", "202402 b Quay, North"]


def test_parquet_routes_staged_files_to_tables_by_name(site):
    files = {
        "bikes/yyyymm=202401/trips_202401.parquet": {"ride_id": ["a"]},
        "trips_202402.parquet": {"yyyymm": ["202402"], "ride_id": ["b"]},
        "transit/gtfs_snapshot_date=2025-01-06/feed_stops.parquet": {"stop_id": ["s"]},
        "transit/gtfs_snapshot_date=2025-01-06/feed_shapes.parquet": {"stop_id": ["x"]},
    }
    for name, columns in files.items():
        (site.landing / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), site.landing / name)
    assert main(["parquet", str(site.landing), *site.target]) == 0
    assert site.rows("trips", "yyyymm", "ride_id") == ["202401 a", "202402 b"]
    assert site.rows("stops", "gtfs_snapshot_date", "stop_id") == ["2025-01-06 s"]
    assert site.rows("routes", "route_id") == []
    assert site.rows("misc", "*") == ["x"]


def test_parquet_creates_table_and_rejects_schema_mismatch_unless_truncating(site):
    def load_parquet(columns: dict, *mode_args: str) -> int:
        folder = site.landing / unique_id()
        folder.mkdir(parents=True)
        pq.write_table(pa.table(columns), folder / "part.parquet")
        return main(
            ["parquet", str(folder), "--table", "fares", *mode_args, *site.target]
        )

    assert (load_parquet({"fare": [2]}), load_parquet({"zone": ["z"]})) == (
        0,
        EXIT_DELIVERIES_SKIPPED,
    )
    assert site.rows("fares", "*") == ["2"]
    assert load_parquet({"zone": ["z"]}, "--mode", "truncate") == 0
    assert site.rows("fares", "*") == ["z"]


def test_refresh_and_query_read_loaded_tables(site, tmp_path):
    csv_text = "ride_id\tstart_station_id\tstarted_at\na\tA\t24.12.2024 8:05"
    site.land(make_trip_archive(1, 7, "202412", make_zip(("a.csv", csv_text))))
    for _ in range(2):
        assert site.run("trips detect --start-month 202412 --run-date 2025-01-06") == 0
    (tmp_path / "late" / "source_id=7").mkdir(parents=True)
    (tmp_path / "late" / "source_id=7" / "202412.csv").write_text("ride_id\nb\n")
    assert main(["csv", str(tmp_path / "late"), *site.target]) == 0

    assert (
        main(
            [
                "refresh",
                "load_report",
                "station_daily_flows",
                "trip_register",
                "trips_current",
                *site.target,
            ]
        )
        == 0
    )
    assert site.rows("load_report", "row_count", "current_rows", "finding") == [
        "1 0 ok",
        "1 1 ok",
        "1 1 ok",
    ]
    assert site.rows("station_daily_flows", "station_id", "day", "departures") == [
        "A 2024-12-24 1"
    ]
    assert site.rows("trip_register", "ride_id", "deliveries") == ["a 2", "b 1"]
    for name, flags in {"history": [], "current": ["--current"]}.items():
        out_dir = str(tmp_path / name)
        assert (
            main(
                [
                    "query",
                    "trips_quality_report",
                    "--warehouse",
                    *site.target[1:],
                    *flags,
                    "--save",
                    out_dir,
                ]
            )
            == 0
        )
        assert to_sorted_lines(
            site.spark.read.parquet(out_dir), "source_id", "trips"
        ) == ["7 2"]


@pytest.mark.parametrize("output", [[], ["--output", " "]])
def test_load_requires_output_location(output, capsys):
    with pytest.raises(SystemExit):
        main(["weekly", "--landing", "landing", *output])
    assert "--output" in capsys.readouterr().err.splitlines()[-1]


def test_invalid_month_is_rejected_before_any_write(site, tmp_path, capsys):
    with pytest.raises(SystemExit):
        site.run("trips append --start-month 202213")
    assert "must be YYYYMM" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []


def test_incremental_refresh_merges_new_input_without_double_counting(site, tmp_path):
    def add_batch_and_refresh(batch_no: int, month: str) -> None:
        lineage = {
            "source_id": 1,
            "yyyymm": month,
            "file_id": batch_no,
            "load_id": batch_no,
        }
        load_time = datetime(2024, 3, batch_no)
        trip = {
            "ride_id": f"trip{batch_no}",
            "start_station_id": "A",
            "start_time": datetime(2024, 1, 1, 8),
        }
        add_rows(tmp_path, "trip_history", [lineage | trip | {"loaded_at": load_time}])
        add_rows(
            tmp_path,
            "load_log",
            [lineage | {"started_at": load_time, "status": "SUCCEEDED"}],
        )
        add_rows(
            tmp_path,
            "trip_files",
            [lineage | {"landed_at": load_time, "header_line": "ride_id"}],
        )
        add_rows(
            tmp_path,
            "trip_records",
            [lineage | {"record_no": 1, "record_text": f"late{batch_no}"}],
        )
        assert (
            main(["refresh", *REFRESH_JOBS, "--data", str(tmp_path), *site.target]) == 0
        )

    add_batch_and_refresh(1, "202401")
    add_batch_and_refresh(2, "202402")
    assert site.rows("trips_validated", "ride_id", "batch_id") == ["late1 0", "late2 1"]
    assert site.rows("trip_register", "ride_id", "deliveries") == ["trip1 1", "trip2 1"]
    assert site.rows("station_hours", "start_station_id", "departures") == ["A 2"]
    assert site.rows("ridership", "yyyymm", "trips") == ["202401 1", "202402 1"]
    assert (
        site.rows("trips_clean", "ride_id")
        == site.rows("trips_clustered", "ride_id")
        == ["trip1", "trip2"]
    )
    assert site.rows("trips_merged", "ride_id") == ["late1", "late2", "trip1", "trip2"]


def test_query_saves_result_as_parquet(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "load_routing",
                "--data",
                sample_dir,
                "--save",
                str(tmp_path / "routed"),
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "routed")).count()
        == QUERIES["load_routing"](spark, sample_dir).count()
    )


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert descriptions == {name: query.__doc__ for name, query in QUERIES.items()}
