"""Test that streaming jobs produce the same tables regardless of arrival order, batch boundaries and crashes."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spokehouse.sinks.staging import LOAD_PROBLEMS
from spokehouse.sinks.warehouse import Table
from spokehouse.sources.tables import read_table, stream_table
from spokehouse.statements import has_statement, load_statement
from spokehouse.streaming import deltas
from spokehouse.streaming.archives import follow_feed_archives, follow_trip_archives
from spokehouse.streaming.rows import (
    TRIP_REGISTER,
    count_station_hours,
    register_deliveries,
    register_trips,
    validate_records,
)
from tests.support import plain_queries
from tests.support.compare import assert_same_rows
from tests.support.deliveries import (
    NOT_A_ZIP,
    list_data_files,
    make_feed_archive,
    to_sorted_lines,
    list_scratch_entries,
    make_trip_archive,
)
from tests.support.tables import add_rows, make_input_df, run_sql, table_rows

# Maps each query name to (input table, job, tables written by each micro-batch).
STREAMS = {
    "stream_archive_ingest": (
        "trip_archives",
        follow_trip_archives,
        ["trips_live", "trips_live_ledger"],
    ),
    "stream_feed_current_stops": (
        "feed_archives",
        follow_feed_archives,
        ["stops_live", "stops_live_ledger"],
    ),
    "stream_record_validation": ("trip_records", validate_records, ["trips_validated"]),
    "stream_trip_dedup": ("trip_history", register_trips, ["trip_register_deltas"]),
    "stream_station_hourly": (
        "trip_history",
        count_station_hours,
        ["departures", "station_hours_deltas"],
    ),
}


def crash_after_writing(monkeypatch: pytest.MonkeyPatch, table_name: str) -> None:
    original_insert = Table._insert

    def insert_then_crash(table, df, **options):
        rows_written = original_insert(table, df, **options)
        if table.spec.name == table_name:
            raise OSError("simulated crash")
        return rows_written

    monkeypatch.setattr(Table, "_insert", insert_then_crash)


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_batching_restarts_and_crashes(
    spark, warehouse, odd_dir, tmp_path, name
):
    input_table, job, output_tables = STREAMS[name]
    static_inputs = (
        [read_table(spark, odd_dir, "trip_files")] if job is validate_records else []
    )

    def run_stream():
        return job(
            stream_table(spark, str(tmp_path), input_table, bytes_per_batch=1),
            *static_inputs,
            warehouse,
        )

    rows = table_rows(odd_dir, input_table)
    random.Random(4).shuffle(rows)
    add_rows(tmp_path, input_table, rows[0::3])
    run_stream()
    add_rows(tmp_path, input_table, rows[1::3])
    add_rows(tmp_path, input_table, rows[2::3])
    for output_table in output_tables:
        with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            crash_after_writing(monkeypatch, output_table)
            run_stream()

    expected = (
        run_sql(odd_dir, load_statement(name))
        if has_statement(name)
        else getattr(plain_queries, name)(odd_dir)
    )
    assert_same_rows(run_stream(), expected)
    assert_same_rows(run_stream(), expected)
    assert len(list(Path(warehouse.location).glob("checkpoints/*/commits/[0-9]"))) == 3


def test_month_is_replaced_only_by_readable_higher_priority_archive(
    spark, warehouse, tmp_path
):
    def ingest(*archives) -> list[str]:
        add_rows(tmp_path, "trip_archives", list(archives))
        trips = follow_trip_archives(
            stream_table(spark, str(tmp_path), "trip_archives"), warehouse
        )
        return to_sorted_lines(trips, "source_id", "ride_id")

    assert ingest(
        make_trip_archive(1, 1, "202401", "a"), make_trip_archive(2, 2, "202401", "b")
    ) == ["1 a", "2 b"]
    lower_priority_archive = make_trip_archive(3, 1, "202401", "c", "legacy")
    invalid_month_archive = make_trip_archive(4, 1, "202413", "d")
    assert ingest(
        lower_priority_archive,
        invalid_month_archive,
        make_trip_archive(5, 1, "202401", NOT_A_ZIP),
        make_trip_archive(6, 2, "202401", ""),
    ) == ["1 a"]
    problems = to_sorted_lines(
        warehouse.table(LOAD_PROBLEMS).read(), "archive_id", "problem"
    )
    assert problems == ["3 superseded", "4 stray", "5 broken"]


def departures(*ride_ids: object) -> list[dict]:
    timestamps = {"start_time": datetime(2024, 1, 1), "loaded_at": datetime(2024, 2, 1)}
    return [
        timestamps | {"source_id": 1, "start_station_id": "A", "ride_id": str(ride_id)}
        for ride_id in ride_ids
    ]


@pytest.mark.parametrize(
    ("job", "column", "total"),
    [(register_trips, "deliveries", 2002), (count_station_hours, "departures", 2001)],
)
def test_small_batch_does_not_rewrite_files_or_leave_scratch_data(
    spark, warehouse, tmp_path, job, column, total
):
    add_rows(tmp_path, "trip_history", departures(*range(2000)))
    job(stream_table(spark, str(tmp_path), "trip_history"), warehouse)
    files_before = list_data_files(warehouse, "*")
    scratch_before = list_scratch_entries(spark)

    add_rows(tmp_path, "trip_history", departures(7, "late"))
    assert (
        job(stream_table(spark, str(tmp_path), "trip_history"), warehouse)
        .groupBy()
        .sum(column)
        .first()[0]
        == total
    )
    new_files = list_data_files(warehouse, "*") - files_before
    assert (
        files_before <= list_data_files(warehouse, "*")
        and sum(pq.read_metadata(file).num_rows for file in new_files) == 2
    )
    assert list_scratch_entries(spark) <= scratch_before


def test_deltas_are_compacted_periodically_when_every_batch_is_replayed(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(deltas, "MERGE_EVERY", 2)
    for batch_id in sorted([*range(5)] * 2):
        register_deliveries(
            warehouse,
            make_input_df(spark, "trip_history", departures("again", batch_id)),
            batch_id,
        )
        expected = [
            *(f"{ride_id} 1" for ride_id in range(batch_id + 1)),
            f"again {batch_id + 1}",
        ]
        assert (
            to_sorted_lines(TRIP_REGISTER.read(warehouse), "ride_id", "deliveries")
            == expected
        )
    assert set(
        to_sorted_lines(warehouse.find("trip_register_deltas").read(), "batch_id")
    ) == {"3", "4"}


def test_feed_falls_back_to_older_snapshot_only_when_latest_has_no_stops(
    spark, warehouse, tmp_path
):
    snapshots = [
        (1, "2024-12-30", "a"),
        (1, "2025-01-06", "b"),
        (2, "2024-12-30", "c"),
        (2, "2025-01-06", NOT_A_ZIP),
    ]
    add_rows(
        tmp_path,
        "feed_archives",
        [
            make_feed_archive(archive_id, *snapshot)
            for archive_id, snapshot in enumerate(snapshots)
        ],
    )
    stops = follow_feed_archives(
        stream_table(spark, str(tmp_path), "feed_archives"), warehouse
    )
    staged = spark.read.parquet(
        *map(str, list_data_files(warehouse, "accepted=true/*"))
    )
    assert (
        to_sorted_lines(stops, "stop_id")
        == to_sorted_lines(staged, "stop_id")
        == ["b", "c"]
    )
