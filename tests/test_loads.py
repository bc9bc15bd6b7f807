"""Tests for batch load outputs: directories, reports, and table state after reruns and interruptions."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from spokehouse.ingest.feeds import EXTRA_MEMBERS, load_extra_members, reload_snapshots
from spokehouse.ingest.quarantine import replay_quarantine
from spokehouse.ingest.resumable import ResumableIngest
from spokehouse.ingest.trip_archives import ingest_archives, ingest_archives_strict
from spokehouse.ingest.trip_files import (
    MERGED_TRIPS,
    TRIPS_WITHOUT_ID,
    stage_files,
    upsert_rides,
)
from spokehouse.ingest.trip_months import backfill_months, reload_months
from spokehouse.ingest.weekly import run_weekly
from spokehouse.marts.maintenance import (
    CLUSTERED_VIEW,
    refresh_current_trips,
    rewrite_clustered,
    write_deduplicated_trips,
)
from spokehouse.marts.ridership import (
    RIDERSHIP,
    refresh_ridership,
    get_incremental_history,
)
from spokehouse.plans.months import RunSettings
from spokehouse.schemas import CURRENT_TRIPS, LOAD_LOG, ROUTES, STOPS, TRIPS
from spokehouse.sinks.staging import LOAD_PROBLEMS
from spokehouse.sinks.warehouse import Table
from spokehouse.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.deliveries import (
    NOT_A_ZIP,
    list_data_files,
    make_feed_archive,
    to_sorted_lines,
    make_trip_archive,
)
from tests.support.tables import make_input_df, make_zip

RUN_DATE = date(2025, 1, 6)


def list_loaded_trips(warehouse) -> list[str]:
    return to_sorted_lines(
        warehouse.table(TRIPS).read(), "source_id", "yyyymm", "ride_id"
    )


def list_load_problems(warehouse) -> list[str]:
    return to_sorted_lines(
        warehouse.table(LOAD_PROBLEMS).read(),
        "table_name",
        "publisher_id",
        "partition_value",
        "problem",
    )


def make_unpacked_tables(spark, header: str, *texts: str):
    file = {
        "file_id": 1,
        "source_id": 1,
        "yyyymm": "202402",
        "landed_at": datetime(2024, 3, 1),
        "header_line": header,
    }
    records = [
        {"file_id": 1, "record_no": record_no, "record_text": text}
        for record_no, text in enumerate(texts, 1)
    ]
    return make_input_df(spark, "trip_files", [file]), make_input_df(
        spark, "trip_records", records
    )


def load(load_id: int, source_id: int, month: str, *member_types: str) -> list[dict]:
    lineage = {
        "load_id": load_id,
        "loaded_at": datetime(2024, 6, load_id),
        "source_id": source_id,
        "yyyymm": month,
    }
    return [{**lineage, "member_type": member_type} for member_type in member_types]


def test_weekly_run_stages_loads_and_reports_skipped_deliveries(
    spark, warehouse, caplog
):
    trips = [
        make_trip_archive(1, 1, "202410", "x"),
        make_trip_archive(2, 1, "202411", "ab", "legacy"),
        make_trip_archive(3, 2, "202411", NOT_A_ZIP),
        make_trip_archive(4, 2, "202412", make_zip(("readme.txt", "nothing yet"))),
    ]
    feeds = [
        make_feed_archive(1, 1, "2024-12-30", "x"),
        make_feed_archive(2, 1, "2025-01-06", "st", routes=None),
    ]
    input_dfs = make_input_df(spark, "trip_archives", trips), make_input_df(
        spark, "feed_archives", feeds
    )

    counts = to_sorted_lines(
        run_weekly(*input_dfs, warehouse, RunSettings(RUN_DATE)), "*"
    )
    assert counts == [
        "routes 2025-01-06 0",
        "stops 2025-01-06 2",
        "trips 202411 2",
        "trips 202412 0",
    ]
    assert list_data_files(warehouse, "staging/trips/*/accepted=true/yyyymm=202411")
    assert list_data_files(
        warehouse, "staging/stops/*/accepted=true/gtfs_snapshot_date=2025-01-06"
    )
    assert list_load_problems(warehouse) == [
        "routes 1 2025-01-06 missing",
        "trips 1 202412 missing",
        "trips 2 202411 broken",
        "trips 2 202412 no_csv",
    ]
    assert "skipped deliveries: 3 (broken, missing, no_csv)" in caplog.text
    assert to_sorted_lines(
        warehouse.table(LOAD_LOG).read(), "table_name", "archive_id", "status"
    ) == [
        "routes 2 FAILED",
        "stops 2 SUCCEEDED",
        "trips 2 SUCCEEDED",
        "trips 3 FAILED",
        "trips 4 FAILED",
    ]

    assert "trips 202411 4" in to_sorted_lines(
        run_weekly(*input_dfs, warehouse, RunSettings(RUN_DATE)), "*"
    )
    assert (
        to_sorted_lines(
            run_weekly(*input_dfs, warehouse, RunSettings(RUN_DATE), replace=True), "*"
        )
        == counts
    )


def test_weekly_run_loads_no_trips_before_start_month_is_complete(spark, warehouse):
    trips = make_input_df(
        spark, "trip_archives", [make_trip_archive(1, 1, "202412", "a")]
    )
    counts = run_weekly(
        trips,
        make_input_df(spark, "feed_archives", []),
        warehouse,
        RunSettings(RUN_DATE, "202501"),
    )
    assert to_sorted_lines(counts, "table_name", "row_count") == ["routes 0", "stops 0"]
    assert list_loaded_trips(warehouse) == []


def test_backfill_loads_each_month_once(spark, warehouse):
    archives = make_input_df(
        spark,
        "trip_archives",
        [
            make_trip_archive(1, 1, "202410", "a"),
            make_trip_archive(2, 1, "202412", "b"),
        ],
    )
    backfill_months(archives, warehouse, RunSettings(RUN_DATE, "202410", max_months=1))
    assert list_loaded_trips(warehouse) == ["1 202412 b"]
    for expected_statuses in (
        ["202410 loaded", "202411 no_archive"],
        ["202411 no_archive"],
    ):
        outcomes = backfill_months(
            archives, warehouse, RunSettings(RUN_DATE, "202410", max_months=None)
        )
        assert to_sorted_lines(outcomes, "yyyymm", "status") == expected_statuses
        assert list_loaded_trips(warehouse) == ["1 202410 a", "1 202412 b"]


def test_reload_overwrites_only_affected_partitions(spark, warehouse):
    originals = [
        make_trip_archive(1, 1, "202401", "ab"),
        make_trip_archive(2, 2, "202401", "c"),
        make_trip_archive(3, 1, "202402", "d"),
    ]
    result = ingest_archives(
        make_input_df(spark, "trip_archives", originals), warehouse
    )
    assert result.rows_by_partition == {"202401": 3, "202402": 1}
    february_files = list_data_files(warehouse, "trips/yyyymm=202402")

    reissues = [
        make_trip_archive(4, 1, "202401", "e"),
        make_trip_archive(5, 1, "202402", NOT_A_ZIP),
    ]
    for archives in (reissues, reissues, []):
        reload_months(make_input_df(spark, "trip_archives", archives), warehouse)
        assert list_loaded_trips(warehouse) == [
            "1 202401 e",
            "1 202402 d",
            "2 202401 c",
        ]
    assert (
        february_files
        and list_data_files(warehouse, "trips/yyyymm=202402") == february_files
    )


def test_strict_ingest_rejects_source_month_with_any_invalid_value(spark, warehouse):
    invalid_zip = make_zip(("a.csv", "ride_id,end_lat\na,1\nb,north"))
    malformed_row_zip = make_zip(("a.csv", "ride_id,end_lat\nc,1\nd,north,extra"))
    archives = [
        make_trip_archive(1, 1, "202401", invalid_zip),
        make_trip_archive(2, 2, "202401", malformed_row_zip),
    ]
    ingest_archives_strict(make_input_df(spark, "trip_archives", archives), warehouse)
    assert list_loaded_trips(warehouse) == ["2 202401 c"]
    assert list_load_problems(warehouse) == ["trips 1 202401 invalid_value"]


def test_restart_reloads_uncommitted_month_and_skips_completed_months(spark, warehouse):
    archives = make_input_df(
        spark,
        "trip_archives",
        [make_trip_archive(i, 1, f"20240{i}", "aa") for i in (1, 2, 3)],
    )
    interrupted = ResumableIngest(archives, warehouse)
    interrupted.finish(before="202402")
    interrupted.write(["202402"])
    january_files = list_data_files(warehouse, "trips/yyyymm=202401")

    restarted = ResumableIngest(archives, warehouse)
    assert restarted.pending == ["202402", "202403"]
    restarted.finish(months_per_step=1)
    summary = to_sorted_lines(
        restarted.summary(), "yyyymm", "row_count", "finished_in_run"
    )
    assert summary == ["202401 2 1", "202402 2 2", "202403 2 2"]
    assert (
        january_files
        and list_data_files(warehouse, "trips/yyyymm=202401") == january_files
    )

    all_files = list_data_files(warehouse, "*")
    ResumableIngest(archives, warehouse).finish()
    assert list_data_files(warehouse, "*") == all_files


def test_resume_preserves_other_sources_and_loads_late_and_corrected_archives(
    spark, warehouse
):
    def resume(*archives: dict) -> list[str]:
        ResumableIngest(
            make_input_df(spark, "trip_archives", list(archives)), warehouse
        ).finish()
        return list_loaded_trips(warehouse)

    ingest_archives(
        make_input_df(spark, "trip_archives", [make_trip_archive(1, 1, "202401", "a")]),
        warehouse,
    )
    initial_archives = [
        make_trip_archive(2, 2, "202401", "b"),
        make_trip_archive(3, 3, "202401", NOT_A_ZIP),
    ]
    assert (
        resume(*initial_archives)
        == resume(*initial_archives)
        == ["1 202401 a", "2 202401 b"]
    )
    assert list_load_problems(warehouse) == ["trips 3 202401 broken"]
    late_archives = [
        make_trip_archive(4, 3, "202401", "c"),
        make_trip_archive(5, 4, "202401", "d"),
    ]
    assert resume(*initial_archives, *late_archives) == [
        "1 202401 a",
        "2 202401 b",
        "3 202401 c",
        "4 202401 d",
    ]


def test_current_trips_refresh_rewrites_only_partitions_with_new_loads(
    spark, warehouse
):
    history = (
        load(1, 1, "202401", "old")
        + load(2, 2, "202401", "other")
        + load(3, 1, "202402", "stays")
    )
    assert (
        refresh_current_trips(make_input_df(spark, "trip_history", history), warehouse)
        == 3
    )
    february_files = list_data_files(warehouse, "trips_current/yyyymm=202402")
    for expected_count in (1, 0):
        updated_history = make_input_df(
            spark, "trip_history", history + load(4, 1, "202401", "new")
        )
        assert refresh_current_trips(updated_history, warehouse) == expected_count
        assert to_sorted_lines(
            warehouse.table(CURRENT_TRIPS).read(), "member_type"
        ) == ["new", "other", "stays"]
    assert (
        february_files
        and list_data_files(warehouse, "trips_current/yyyymm=202402") == february_files
    )


def test_snapshot_reload_does_not_create_duplicates(spark, warehouse):
    initial_archives = [
        make_feed_archive(1, 1, "2025-01-06", "ab", "r"),
        make_feed_archive(2, 2, "2025-01-06", "c", "s"),
    ]
    reload_snapshots(make_input_df(spark, "feed_archives", initial_archives), warehouse)
    refetched = make_feed_archive(3, 1, "2025-01-06", "d", routes=None)
    reload_snapshots(
        make_input_df(spark, "feed_archives", [*initial_archives, refetched]), warehouse
    )
    assert to_sorted_lines(warehouse.table(STOPS).read(), "feed_id", "stop_id") == [
        "1 d",
        "2 c",
    ]
    assert to_sorted_lines(warehouse.table(ROUTES).read(), "feed_id", "route_id") == [
        "1 r",
        "2 s",
    ]


def test_extra_members_table_is_overwritten_by_each_load(spark, warehouse):
    for names in (["agency.txt", "trips.txt"], ["shapes.txt"]):
        archive = make_feed_archive(
            1,
            1,
            "2025-01-06",
            make_zip(*((name, "id\n1") for name in [*names, "stops.txt"])),
        )
        assert load_extra_members(
            make_input_df(spark, "feed_archives", [archive]), warehouse
        ) == len(names)
        assert to_sorted_lines(warehouse.table(EXTRA_MEMBERS).read(), "member") == names


def test_quarantine_keeps_rejection_reasons_and_replay_recovers_records(
    spark, warehouse
):
    input_dfs = make_unpacked_tables(
        spark,
        "ride_id,ended_at",
        "a,",
        "b",
        "c,3/7/2024 8:05",
        "d,soon",
        "e,2010-01-01 00:00:00",
    )
    assert to_sorted_lines(
        stage_files(*input_dfs, warehouse).rejected, "record_text", "outcome", "defect"
    ) == [
        "b malformed too_few",
        "c,3/7/2024 8:05 invalid None",
        "d,soon invalid None",
        "e,2010-01-01 00:00:00 too_old None",
    ]
    replayed = replay_quarantine(*input_dfs, warehouse)
    assert to_sorted_lines(replayed.accepted, "ride_id", "end_time") == [
        "c 2024-03-07 08:05:00"
    ]
    assert to_sorted_lines(replayed.rejected, "record_text") == ["d,soon"]


def test_upsert_is_idempotent(spark, warehouse):
    target = make_input_df(
        spark,
        "trip_history",
        [{"source_id": 1, "yyyymm": "202401", "ride_id": ride_id} for ride_id in "aab"],
    )
    incoming = stage_files(
        *make_unpacked_tables(
            spark, "ride_id,usertype", "a,old", "a,new", "c,new", ",new"
        ),
        warehouse,
    ).accepted
    january_files_by_run = []
    for expected_counts in (
        {"updated": 1, "inserted": 1},
        {"updated": 2, "inserted": 0},
    ):
        assert upsert_rides(target, incoming, warehouse) == expected_counts
        target = warehouse.table(MERGED_TRIPS).read()
        assert to_sorted_lines(target, "ride_id", "yyyymm", "member_type") == [
            "a 202402 new",
            "b 202401 None",
            "c 202402 new",
        ]
        assert to_sorted_lines(
            warehouse.table(TRIPS_WITHOUT_ID).read(), "record_no"
        ) == ["4"]
        january_files_by_run.append(
            list_data_files(warehouse, "trips_merged/yyyymm=202401")
        )
    assert (
        january_files_by_run[0] and january_files_by_run[0] == january_files_by_run[1]
    )


def test_deduplication_reports_rows_removed_per_month(spark, warehouse):
    history = (
        load(1, 1, "202401", "a", "b")
        + load(2, 1, "202401", "a", "a")
        + load(3, 1, "202402", "a")
    )
    assert write_deduplicated_trips(
        make_input_df(spark, "trip_history", history), warehouse
    ) == {"202401": 3, "202402": 0}


def test_ridership_refresh_rewrites_only_partitions_with_new_loads(spark, warehouse):
    def refresh(rows):
        return refresh_ridership(make_input_df(spark, "trip_history", rows), warehouse)

    initial_history = (
        load(2, 1, "202401", "casual")
        + load(3, 2, "202401", "member")
        + load(4, 1, "202402", "casual")
    )
    assert refresh(initial_history) == ["202401", "202402"]
    with_reload_and_late_load = (
        initial_history + load(5, 1, "202401", "member") + load(1, 2, "202401", "staff")
    )
    assert refresh(with_reload_and_late_load) == ["202401"]
    assert refresh(with_reload_and_late_load) == []
    summary = warehouse.table(RIDERSHIP).read()
    assert to_sorted_lines(summary, "yyyymm", "rider_class", "trips") == [
        "202401 member 2",
        "202402 casual 1",
    ]


def test_clustered_rewrite_is_sorted_and_published_only_if_complete(
    spark, warehouse, odd_dir, monkeypatch
):
    history = read_table(spark, odd_dir, "trip_history")
    assert_same_rows(rewrite_clustered(history, warehouse), history)
    files = list_data_files(warehouse, "yyyymm=*")
    assert files
    for file in files:
        rows = pq.ParquetFile(file).read(["start_station_id", "start_time"]).to_pylist()
        keys = [
            [
                (value is not None, value)
                for value in (row["start_station_id"], row["start_time"])
            ]
            for row in rows
        ]
        assert keys == sorted(keys)

    original_append = Table.append
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, rows, **options: original_append(table, rows.limit(5), **options),
    )
    with pytest.raises(RuntimeError, match="not published"):
        rewrite_clustered(history, warehouse)
    assert (
        spark.table(f"{warehouse.dataset}.{CLUSTERED_VIEW}").count() == history.count()
    )


def test_incremental_history_starts_at_earliest_unprocessed_load(spark, warehouse):
    processed_rows = load(1, 1, "202401", "member") + load(3, 1, "202402", "member")
    history = make_input_df(
        spark, "trip_history", processed_rows + load(2, 2, "202401", "casual")
    )
    refresh_ridership(make_input_df(spark, "trip_history", processed_rows), warehouse)
    assert to_sorted_lines(get_incremental_history(history, warehouse), "load_id") == [
        "2"
    ]
    assert refresh_ridership(
        get_incremental_history(history, warehouse), warehouse
    ) == ["202401"]
    assert (
        refresh_ridership(get_incremental_history(history, warehouse), warehouse) == []
    )
