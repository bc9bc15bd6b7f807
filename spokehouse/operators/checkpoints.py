"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from spokehouse.workspace import scratch_checkpoint, new_scratch_dir


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame with its row count, estimated in-memory size and any requested metrics."""

    rows: DataFrame
    count: int
    size_bytes: int
    metrics: dict[str, Any]


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame, computing it once and truncating its lineage."""
    return scratch_checkpoint(df)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back.

    Unlike a checkpoint, this supports column pruning and resets the planner's size estimate, which is otherwise
    squared by every self-join in an iterative algorithm.
    """
    path = new_scratch_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_stats(
    df: DataFrame, *, as_parquet: bool = False, **metrics: str
) -> Materialized:
    """Materialize the DataFrame, collecting its row count, size and the SQL aggregates in ``metrics`` in one pass."""
    row_size_sql = " + ".join(
        [
            "24",
            *(
                _estimated_size_sql(f"`{field.name}`", field.dataType)
                for field in df.schema
            ),
        ]
    )
    aggregates = {
        "row_count": "count(*)",
        "size_bytes": f"coalesce(sum({row_size_sql}), 0)",
        **metrics,
    }
    observation = Observation()
    observed = df.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    materialized = (
        materialize_as_parquet(observed) if as_parquet else checkpoint_rows(observed)
    )
    stats = observation.get
    return Materialized(
        materialized, stats.pop("row_count"), stats.pop("size_bytes"), stats
    )


def _estimated_size_sql(column_sql: str, data_type: DataType) -> str:
    """Return SQL for a conservative (high) estimate of a value's in-memory size in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({column_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimated_size_sql(f"{column_sql}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return f"32L + 3L * coalesce(octet_length(string({column_sql})), 0)"
    return "8L"
