"""Tests for month planning and for the physical plan properties that jobs rely on at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from spokehouse.catalogue import QUERIES
from spokehouse.ingest.trip_archives import read_archive_trips, get_bucketed_contents
from spokehouse.marts.flows import daily_flows
from spokehouse.marts.stations import locate_stations, name_stations
from spokehouse.operators.graphs import page_rank
from spokehouse.operators.history import read_current_trips
from spokehouse.plans.archives import (
    Workload,
    filter_archives_by_months,
    choose_trip_archives,
    with_content,
)
from spokehouse.plans.months import RunSettings, plan_months
from spokehouse.sources.tables import read_table

PLANS = {
    RunSettings(date(2025, 1, 6)): ["202411", "202412"],
    RunSettings(date(2024, 2, 29)): ["202312", "202401"],
    RunSettings(date(2023, 2, 1)): ["202301"],
    RunSettings(date(2023, 1, 31)): [],
    RunSettings(date(2020, 5, 5), max_months=None): [],
    RunSettings(date(2023, 3, 31), "202211", None): [
        "202211",
        "202212",
        "202301",
        "202302",
    ],
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("settings", "months"), PLANS.items())
def test_run_plans_latest_complete_months(spark, settings, months):
    runs = spark.createDataFrame(
        [(settings.run_date, settings.start_month, settings.max_months)],
        "run_date date, start_yyyymm string, max_months int",
    )
    assert settings.months == months
    assert sorted(plan_months(runs).select("position", "yyyymm").collect()) == list(
        enumerate(months, 1)
    )


@pytest.mark.parametrize(
    "wrong", [{"start_month": "202313"}, {"start_month": "2023-01"}, {"max_months": 0}]
)
def test_invalid_run_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match="month"):
        RunSettings(date(2025, 1, 6), **wrong)


@pytest.mark.parametrize("name", ["archive_resolution", "month_backlog"])
def test_archive_selection_does_not_read_file_bytes(spark, sample_dir, plan_of, name):
    assert "file_bytes" not in plan_of(QUERIES[name](spark, sample_dir))


def test_run_pushes_down_month_filter_and_uses_python_only_to_unzip(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        read_archive_trips(
            filter_archives_by_months(
                read_table(spark, sample_dir, "trip_archives"), ["202412"]
            )
        )
    )
    assert (
        "In(file_name, [202412-bikeshare-tripdata.zip,202412-legacy-tripdata.zip])"
        in plan
    )
    assert plan.count(") MapInArrow") == plan.count(") Exchange") == 1
    assert "EvalPython" not in plan


def test_read_current_trips_avoids_shuffle_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(read_current_trips(spark, sample_dir).select("ride_id"))
    assert ") Exchange" not in plan
    assert (
        "struct<ride_id:string,yyyymm:string,source_id:bigint,loaded_at:timestamp_ntz>"
        in plan
    )


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (daily_flows, ["station_name", "_lat"]),
        (locate_stations, ["station_name", "_time"]),
        (name_stations, ["_lat"]),
    ],
)
def test_jobs_prune_unused_trip_endpoint_columns(
    spark, sample_dir, plan_of, job, unread
):
    plan = plan_of(job(read_table(spark, sample_dir, "trip_history")))
    assert [column for column in unread if column in plan] == []
    assert plan.count(") Exchange") == 2


def test_bucket_count_scales_with_month_size(spark):
    listing = spark.range(20_000).selectExpr(
        "id AS archive_id", "IF(id < 5, '202401', '202402') AS yyyymm"
    )
    contents = Workload(listing, "yyyymm").contents(
        listing.selectExpr("archive_id", "X'00' AS file_bytes")
    )
    bucket_counts = dict(
        contents.select("yyyymm", "lane").distinct().groupBy("yyyymm").count().collect()
    )
    assert contents.count() == 20_000
    assert bucket_counts["202401"] == 1
    assert bucket_counts["202402"] > spark.sparkContext.defaultParallelism


def test_load_scans_only_months_of_selected_archives(spark, sample_dir, plan_of):
    archives = read_table(spark, sample_dir, "trip_archives")
    plan = plan_of(
        get_bucketed_contents(
            archives, choose_trip_archives(archives).filter("yyyymm = '202411'")
        )
    )
    assert (
        "In(file_name, [202411-bikeshare-tripdata.zip,202411-legacy-tripdata.zip])"
        in plan
    )


def test_archive_bytes_are_not_shuffled_when_selection_cannot_be_broadcast(
    cramped_spark, sample_dir, plan_of
):
    archives = read_table(cramped_spark, sample_dir, "trip_archives")
    for selected in (
        choose_trip_archives(archives),
        choose_trip_archives(archives).filter("archive_id % 5 = 0"),
    ):
        plan = plan_of(get_bucketed_contents(archives, selected))
        assert "file_bytes" in plan and ") Exchange" not in plan


def test_only_selected_archives_are_shuffled_when_joining_extra_columns(
    cramped_spark, sample_dir, plan_of
):
    archives = read_table(cramped_spark, sample_dir, "trip_archives")
    selected = archives.filter("archive_id % 5 = 0").selectExpr(
        "archive_id", "crc32(file_bytes) AS checksum"
    )
    contents = with_content(archives, selected)
    plan = plan_of(contents)
    assert plan.index(") BroadcastHashJoin") < plan.index(") Exchange")
    assert (
        contents.filter("checksum <=> crc32(file_bytes)").count()
        == contents.count()
        == selected.count()
        > 0
    )


def test_quality_report_has_no_joins(cramped_spark, sample_dir, plan_of):
    assert "Join" not in plan_of(
        QUERIES["trips_quality_report"](cramped_spark, sample_dir)
    )


def test_page_rank_iteration_does_not_shuffle_bucketed_edges(cramped_spark, plan_of):
    edges = cramped_spark.range(200).selectExpr(
        "id % 3 AS origin", "id AS node", "1L AS weight"
    )
    plan_nodes = plan_of(page_rank(edges, iterations=2)).split("\n\n")
    assert any("Bucketed: true" in node for node in plan_nodes)
    assert not any(") Exchange" in node and "weight#" in node for node in plan_nodes)


def test_alias_suggestions_do_not_shuffle_record_or_cell_text(
    spark, sample_dir, plan_of, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    plans.append(plan_of(QUERIES["header_alias_suggestions"](spark, sample_dir)))
    exchanges = [
        node for plan in plans for node in plan.split("\n\n") if ") Exchange" in node
    ]
    # Hash columns are bigints, which have an L suffix in the plan, so the pattern does not match them.
    assert exchanges and not any(
        re.search(r"\b(record_text|cells|value)#\d+\b", node) for node in exchanges
    )
