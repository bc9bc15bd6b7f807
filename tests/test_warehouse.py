"""Tests for warehouse table creation, write modes and preservation of unaffected data."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from spokehouse.ingest.parquet_files import load_folder
from spokehouse.operators.branches import run_in_parallel
from spokehouse.operators.checkpoints import checkpoint_rows, materialize_as_parquet
from spokehouse.schemas import TRIPS, TableSpec
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.workspace import scratch_scope
from tests.support.deliveries import (
    list_data_files,
    to_sorted_lines,
    list_scratch_entries,
)

NOTES = TableSpec(
    "notes", {"month": "string", "owner": "string", "note": "string"}, ("month",)
)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "month string, owner string, note string"
    )


@pytest.fixture
def table(warehouse, notes):
    table = warehouse.table(NOTES)
    assert (
        table.append(
            notes(
                ("01", "a", "old"),
                ("01", None, "old"),
                ("02", "a", "old"),
                ("03", "b", "old"),
            )
        )
        == 4
    )
    return table


def content(table) -> list[str]:
    return to_sorted_lines(table.read(), "*")


@pytest.mark.parametrize(
    ("location", "dataset"),
    [("", "transport"), (None, "transport"), ("/lake", "a; DROP b")],
)
def test_warehouse_rejects_missing_location_or_invalid_dataset_name(
    spark, location, dataset
):
    with pytest.raises(ValueError):
        Warehouse(spark, location, dataset)


def test_warehouse_rejects_dataset_location_mismatch(spark, warehouse, tmp_path):
    dataset_name = warehouse.dataset.partition(".")[2]
    assert (
        Warehouse(spark, f"file://{warehouse.location}/", dataset_name).dataset
        == warehouse.dataset
    )
    with pytest.raises(ValueError, match="lies in"):
        Warehouse(spark, str(tmp_path / "trial"), dataset_name)


def test_warehouse_rejects_table_spec_mismatch(warehouse, table, notes):
    warehouse.replace("notes", notes(("01", "a", "flat")))
    with pytest.raises(ValueError, match="other columns or partitions"):
        warehouse.table(NOTES)


def test_scratch_scope_removes_only_data_created_in_scope(spark):
    outer_df = materialize_as_parquet(spark.range(3))
    entries_before = list_scratch_entries(spark)
    with scratch_scope():
        scratch = Warehouse.scratch(spark)
        run_in_parallel(
            spark,
            lambda: scratch.publish("numbers", materialize_as_parquet(outer_df)),
            lambda: checkpoint_rows(outer_df),
        )
        assert len(list_scratch_entries(spark) - entries_before) == 3
    assert list_scratch_entries(
        spark
    ) <= entries_before and not spark.catalog.databaseExists(scratch.dataset)
    assert outer_df.count() == 3


def test_sync_rewrites_only_changed_partitions(warehouse, table, notes):
    files_before = list_data_files(warehouse, "notes/month=03")
    source_df = notes(
        ("01", "a", "old"), ("01", "old", None), ("03", "b", "old"), (None, "c", "new")
    )
    assert table.sync(source_df) == 3
    assert table.sync(source_df) == 0
    assert content(table) == to_sorted_lines(source_df, "*")
    assert files_before and list_data_files(warehouse, "notes/month=03") == files_before


def test_append_to_qualified_table_resolves_columns_by_name(table, notes):
    table.append(notes(("03", "c", "new")).select("note", "owner", "month"))
    assert table.name.startswith("spark_catalog.test_")
    assert content(table)[-2:] == ["03 b old", "03 c new"]


def test_replace_all_removes_other_partitions(table, notes):
    assert table.replace_all(notes(("02", "c", "new"))) == 1
    assert content(table) == ["02 c new"]


def test_replace_slices_rewrites_only_affected_partitions(warehouse, table, notes):
    files_before = list_data_files(warehouse, "notes/month=03")
    slices_df = notes(("01", None, ""), ("02", "a", "")).select("month", "owner")
    table.replace_slices(notes(("01", None, "new")), slices_df)
    assert content(table) == ["01 None new", "01 a old", "03 b old"]
    assert files_before and list_data_files(warehouse, "notes/month=03") == files_before


def test_replace_partitions_preserves_existing_rows_on_failure(table, notes):
    rows_before = content(table)
    failing_df = notes(("01", "a", "1"), ("02", "a", "x")).selectExpr(
        "month", "owner", "string(int(note)) AS note"
    )
    with pytest.raises(PySparkException):
        table.replace_partitions(failing_df)
    assert content(table) == rows_before


def test_new_catalog_recovers_partitions_from_previous_session(spark, tmp_path, notes):
    notes(("01", "a", "old")).write.partitionBy("month").parquet(
        str(tmp_path / "earlier" / "notes")
    )
    table = Warehouse(spark, str(tmp_path), "earlier").table(NOTES)
    table.append(notes(("01", "a", "new")))
    assert content(table) == ["01 a new", "01 a old"]


def test_load_folder_resolves_columns_by_name_across_file_schemas(
    spark, warehouse, tmp_path
):
    staging_dir = tmp_path / "staged"
    spark.sql("SELECT 'casual' AS member_type, 'a' AS ride_id").write.parquet(
        f"{staging_dir}/yyyymm=000112"
    )
    spark.sql("SELECT 4.5d AS end_lat, 'dropped' AS note").write.parquet(
        f"{staging_dir}/yyyymm=202401"
    )
    table = warehouse.table(TRIPS)
    result = load_folder(str(staging_dir), TRIPS, warehouse)
    assert (result.table, result.rows_by_partition, result.rows) == (
        table.name,
        {"000112": 1, "202401": 1},
        2,
    )
    assert table.read().dtypes == list(TRIPS.columns.items())
    assert to_sorted_lines(table.read(), "yyyymm", "ride_id", "end_lat") == [
        "000112 a None",
        "202401 None 4.5",
    ]
    assert table.read().filter("load_id IS NULL OR loaded_at IS NULL").isEmpty()
