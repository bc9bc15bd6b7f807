"""Resolve the target table and write mode for staged files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.schemas import ROUTES, STOPS, TRIPS
from spokehouse.sinks.warehouse import DEFAULT_DATASET
from spokehouse.sources.tables import read_table

# Maps the prefix of a staged file's base name to the table it is appended to.
TABLE_BY_PREFIX = {"trips_": TRIPS, "feed_stops": STOPS, "feed_routes": ROUTES}
FALLBACK_TABLE = "misc"
DEFAULT_CATALOG = "main"


def qualified_name(table_name: str) -> str:
    """Prefix ``DATASET.TABLE`` with the default catalog; return ``CATALOG.DATASET.TABLE`` unchanged."""
    if not re.fullmatch(r"\w+(\.\w+){1,2}", table_name, re.ASCII):
        raise ValueError(
            f"a table is named DATASET.TABLE or CATALOG.DATASET.TABLE, not {table_name!r}"
        )
    return (
        f"{DEFAULT_CATALOG}.{table_name}" if table_name.count(".") == 1 else table_name
    )


def route_loads(
    loads: DataFrame, scheme: str = "gs", catalog: str = DEFAULT_CATALOG
) -> DataFrame:
    """Resolve each ``uri`` to its bucket, key, partition value, qualified table and write mode.

    Unknown files go to the fallback table, which is truncated instead of appended to. A ``dataset`` without a
    catalog gets ``catalog``. Files outside the object store's ``scheme`` cannot be loaded and resolve to nulls.
    """
    uri_prefix = f"{scheme}://"
    when_clauses = " ".join(
        f"WHEN startswith(base_name, '{file_prefix}') THEN '{spec.name}'"
        for file_prefix, spec in TABLE_BY_PREFIX.items()
    )
    load_paths = loads.select(
        "load_id",
        F.lit(catalog).alias("catalog"),
        F.expr(f"coalesce(dataset, '{DEFAULT_DATASET}') AS dataset"),
        F.when(
            F.col("uri").startswith(uri_prefix),
            F.expr(f"substr(uri, {len(uri_prefix) + 1})"),
        ).alias("path"),
    )
    parsed = load_paths.selectExpr(
        "*",
        "substring_index(path, '/', 1) AS bucket",
        "substr(path, length(bucket) + 2) AS object_key",
        "substring_index(object_key, '/', -1) AS base_name",
        f"CASE {when_clauses} WHEN path IS NOT NULL THEN '{FALLBACK_TABLE}' END AS table_name",
    )
    partition_pattern = r"r'(?<![^/])(?:yyyymm|gtfs_snapshot_date)=([^/]*+)/'"
    return parsed.selectExpr(
        "load_id",
        "bucket",
        "object_key",
        "concat(IF(contains(dataset, '.'), '', concat(catalog, '.')), dataset, '.', table_name) AS table_id",
        f"""CASE WHEN table_name = '{FALLBACK_TABLE}' THEN 'truncate'
                 WHEN path IS NOT NULL THEN 'append' END AS write_mode""",
        f"try_element_at(regexp_extract_all(object_key, {partition_pattern}, 1), -1) AS partition_value",
    )


def load_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket, partition, target table and write mode of every logged load."""
    return route_loads(read_table(spark, data_dir, "load_log"))
