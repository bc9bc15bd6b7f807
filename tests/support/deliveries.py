"""Builders for small synthetic test archives whose rows differ only by ID."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sinks.warehouse import Warehouse
from spokehouse.workspace import get_checkpoint_dir
from tests.support.tables import make_zip

NOT_A_ZIP = b"<html>try again later</html>"


def make_trip_archive(
    archive_id: int,
    source_id: int,
    month: str,
    trips: str | bytes,
    stem: str = "bikeshare",
) -> dict:
    """Build an archive with one trip per character of ``trips``, or from raw bytes. Higher IDs land later."""
    content = (
        trips
        if isinstance(trips, bytes)
        else make_zip(("trips.csv", "\n".join(["Trip ID", *trips])))
    )
    return {
        "source_id": source_id,
        **_landed(archive_id, f"{month}-{stem}-tripdata.zip", content),
    }


def make_feed_archive(
    archive_id: int,
    feed_id: int,
    day: str,
    stops: str | bytes,
    routes: str | None = "r",
) -> dict:
    """Build a feed snapshot with one stop or route per character, or from raw bytes. ``routes=None`` omits routes."""
    content = stops
    if isinstance(stops, str):
        members = (
            {"stop": stops} if routes is None else {"stop": stops, "route": routes}
        )
        content = make_zip(
            *(
                (f"{entity}s.txt", "\n".join([f"{entity}_id", *ids]))
                for entity, ids in members.items()
            )
        )
    return {"feed_id": feed_id, **_landed(archive_id, f"FEED_{day}.zip", content)}


def _landed(archive_id: int, file_name: str, content: bytes) -> dict:
    landed_at = datetime(2025, 1, 1) + timedelta(minutes=archive_id)
    return {
        "archive_id": archive_id,
        "file_name": file_name,
        "landed_at": landed_at,
        "file_bytes": content,
    }


def to_sorted_lines(df: DataFrame, *columns: str) -> list[str]:
    """Collect the given columns as a sorted list of space-separated strings, one per row."""
    return sorted(" ".join(map(str, row)) for row in df.select(*columns).collect())


def list_data_files(warehouse: Warehouse, pattern: str) -> set[Path]:
    """Return the Parquet files in warehouse directories matching the glob pattern."""
    return set(Path(warehouse.location).glob(f"**/{pattern}/*.parquet"))


def list_scratch_entries(spark: SparkSession) -> set[Path]:
    """Return the entries in the session's shared checkpoint directory."""
    return set(Path(get_checkpoint_dir(spark).removeprefix("file:")).iterdir())
