"""Tests for loading staged Parquet files by file name or into an arbitrary table. The corrupt files are synthetic."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokehouse.ingest.parquet_files import ParquetLoader, load_by_file_name
from spokehouse.schemas import LOAD_LOG
from spokehouse.sinks.staging import LOAD_PROBLEMS
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.workspace import unique_id
from tests.support.deliveries import to_sorted_lines


def stage(path: Path, content: dict | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, bytes):
        path.write_bytes(content)
    else:
        pq.write_table(pa.table(content), path)
    return str(path)


def test_load_reports_every_file_and_skips_unreadable_files(warehouse, tmp_path):
    staging_dir = tmp_path / "staged [new]"
    valid_bytes = Path(
        stage(tmp_path / "intact", {"ride_id": [f"lost {i}" for i in range(500)]})
    ).read_bytes()
    files = {
        "feed_agency.parquet": {"agency_id": ["superseded"] * 3},
        "feed_shapes.parquet/part-0": {"shape_id": [1]},
        "feed_shapes.parquet/part-1": {"shape_id": [2]},
        "feed_zones.parquet": b"zone_id\n1",
        "yyyymm=202401/trips_a b.parquet": {"ride_id": ["a", "a"], "source_id": [7, 7]},
        "yyyymm=202401/trips_damaged.parquet": valid_bytes[:10]
        + bytes(200)
        + valid_bytes[210:],
        "yyyymm=202401/trips_empty.parquet": b"",
        "yyyymm=202402/trips_mistyped.parquet": {
            "ride_id": ["lost"],
            "start_lat": ["north"],
        },
        "yyyymm=202402/trips_stamped.parquet": {"ride_id": ["b"], "load_id": [5]},
    }
    for key, content in files.items():
        stage(staging_dir / key, content)
    loads = load_by_file_name(str(staging_dir), warehouse)
    assert [load.object_key for load in loads] == sorted(
        {key.partition("/part-")[0] for key in files}
    )
    assert [
        load.rows_loaded if load.status == "loaded" else None for load in loads
    ] == [3, 2, None, 2, *[None] * 3, 1]
    assert to_sorted_lines(warehouse.find("trips").read(), "yyyymm", "ride_id") == [
        "202401 a",
        "202401 a",
        "202402 b",
    ]
    assert to_sorted_lines(warehouse.find("misc").read(), "*") == ["1", "2"]
    assert warehouse.table(LOAD_PROBLEMS).read().count() == 4
    assert to_sorted_lines(
        warehouse.table(LOAD_LOG).read(), "source_id", "partition_value"
    ) == ["7 202401"]

    stage(tmp_path / "later" / "feed_fares.parquet", {"fare": [2.5], "zone": ["z"]})
    load_by_file_name(str(tmp_path / "later"), warehouse)
    assert to_sorted_lines(warehouse.find("misc").read(), "*") == ["2.5 z"]


@pytest.fixture
def loader(spark, tmp_path) -> ParquetLoader:
    return ParquetLoader(partial(Warehouse, spark, str(tmp_path / "lake")))


def test_schema_is_inferred_on_first_load_and_enforced_on_append(loader, tmp_path):
    table_name = f"any_{unique_id()}.places"

    def load(columns: dict, *mode: str):
        return loader.load([stage(tmp_path / unique_id(), columns)], table_name, *mode)

    assert load({"id": [1], "name": ["a"]}) == (f"main.{table_name}", 1, None)
    assert load({"NAME": ["b", "b"]}).rows_loaded == 2
    assert "id string" in load({"id": ["2"]}).refusal
    assert "note string" in load({"id": [3], "note": ["x"]}).refusal
    assert to_sorted_lines(loader.read(f"main.{table_name}"), "*") == [
        "1 a",
        "None b",
        "None b",
    ]
    assert load({"note": ["x"], "id": [0.5]}, "truncate").rows_loaded == 1
    assert loader.read(table_name).dtypes == [("note", "string"), ("id", "double")]
    assert to_sorted_lines(loader.read(table_name), "*") == ["x 0.5"]


def test_schema_is_enforced_for_table_missing_from_catalog(loader, tmp_path):
    dataset = f"any_{unique_id()}"
    stage(tmp_path / "lake" / dataset / "places" / "part-0.parquet", {"id": [1]})
    incompatible_file = stage(tmp_path / "other", {"note": ["x"]})
    assert loader.load([incompatible_file], f"{dataset}.places").refusal
    assert (
        loader.load([incompatible_file], f"{dataset}.places", "truncate").rows_loaded
        == 1
    )
    assert to_sorted_lines(loader.read(f"{dataset}.places"), "*") == ["x"]


@pytest.mark.parametrize(
    ("name", "mode"),
    [("places", "append"), ("a.b; DROP c", "append"), ("a.b", "merge")],
)
def test_invalid_table_names_and_write_modes_are_rejected(loader, name, mode):
    with pytest.raises(ValueError):
        loader.load([], name, mode)
