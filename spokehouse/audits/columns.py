"""Profile the source columns of extracted trip files, without sampling.

Records are parsed map-side and projected to the fields the profile needs. Duplicate deliveries are removed only
after that, so the raw record text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.casts import NUMBER_PATTERN, strict_cast_sql
from spokehouse.ingest.trip_files import RECORD_KEY, read_deliveries
from spokehouse.operators.checkpoints import (
    Materialized,
    checkpoint_rows,
    materialize_with_stats,
)
from spokehouse.operators.harmonize import (
    map_fields_to_columns,
    parse_headers,
    split_records,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.schemas import TRIP_FIELDS

# Bit flags for the types a value is compatible with. A column's bitmask is the bitwise AND over all its values.
_BOOLEAN, _BIGINT, _DOUBLE, _DATE, _TIMESTAMP = (1 << bit for bit in range(5))
# Type bitmask of a trimmed `value`, or null if it is empty. Cheap checks run first so most values skip the regexes.
_COMPATIBLE_TYPES_SQL = rf"""
    CASE WHEN value = '' THEN NULL
         WHEN value >= 'A' THEN IF(octet_length(value) <= 5 AND lower(value) IN ('true', 'false'), {_BOOLEAN}, 0)
         WHEN substr(value, 5, 1) = '-' AND substr(value, 8, 1) = '-' THEN
             CASE WHEN {strict_cast_sql("value", "timestamp_ntz")} IS NOT NULL THEN {_TIMESTAMP}
                  WHEN {strict_cast_sql("value", "date")} IS NOT NULL THEN {_DATE}
                  ELSE 0 END
         WHEN NOT contains(value, '.') AND value RLIKE r'\A[+-]?(?:0|[1-9]\d{{0,17}})\z' THEN {_BIGINT | _DOUBLE}
         WHEN value RLIKE r'\A(?![+-]?0\d){NUMBER_PATTERN}\z' THEN {_DOUBLE}
         ELSE 0 END"""


def get_mapped_headers(files: DataFrame) -> DataFrame:
    """Parse each file's header and map it to the trip fields, skipping files without a header."""
    headers = map_fields_to_columns(parse_headers(files), TRIP_FIELDS).filter(
        "names IS NOT NULL"
    )
    return headers.select(
        "file_id", "yyyymm", "separator", "width", "names", "positions"
    )


def well_formed(records: DataFrame, headers: Materialized) -> DataFrame:
    """Join records to their file headers, split them into ``cells`` and keep the well-formed ones."""
    records_with_headers = lookup_join(
        records.filter("record_text <> ''"), headers, ["file_id"]
    )
    return split_records(records_with_headers).filter("defect IS NULL")


def profile_unmapped_columns(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return occurrence and value statistics, by normalised name, for columns not mapped to any trip field."""
    with_unmapped = get_mapped_headers(files).selectExpr(
        "*", "array_except(sequence(1, width), positions) AS unmapped"
    )
    headers = materialize_with_stats(with_unmapped.filter("size(unmapped) > 0"))
    occurrences = (
        headers.rows.selectExpr(
            "*",
            "transform(unmapped, position -> names[position - 1]) AS unmapped_names",
        )
        .selectExpr("yyyymm", "explode(array_distinct(unmapped_names)) AS normal_name")
        .groupBy("normal_name")
        .agg(
            F.count("*").alias("files"),
            F.min("yyyymm").alias("first_yyyymm"),
            F.max("yyyymm").alias("last_yyyymm"),
        )
    )
    value_stats = (
        well_formed(records, headers)
        .selectExpr("*", "explode(unmapped) AS position")
        .selectExpr(
            *RECORD_KEY,
            "position",
            "names[position - 1] AS normal_name",
            "cells[position - 1] AS value",
        )
        .filter("value <> ''")
        .distinct()
        .groupBy("normal_name")
        .agg(
            F.count("*").alias("filled_values"),
            F.count_distinct("value").alias("distinct_values"),
            F.expr("max(length(value)) AS max_length"),
        )
    )
    return occurrences.join(value_stats, "normal_name", "left").fillna(
        0, ["filled_values", "distinct_values"]
    )


def infer_column_types(files: DataFrame, records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each file's columns. ``drifts`` flags drift between files.

    Numbers with a leading zero are treated as strings so that zero-padded ids are preserved.
    """
    headers = materialize_with_stats(get_mapped_headers(files))
    signature_sql = f"transform(transform(cells, cell -> trim(cell)), value -> tinyint({_COMPATIBLE_TYPES_SQL}))"
    profiles = (
        well_formed(records, headers)
        .selectExpr(*RECORD_KEY, f"{signature_sql} AS signature")
        .distinct()
        .groupBy("file_id", "signature")
        .count()
        .selectExpr("file_id", "count", "posexplode(signature) AS (offset, fits)")
        .filter("fits IS NOT NULL")
        .groupBy("file_id", "offset")
        .agg(F.sum("count").alias("value_count"), F.bit_and("fits").alias("fits"))
    )
    header_columns = headers.rows.selectExpr(
        "file_id", "posexplode(names) AS (offset, normal_name)"
    )
    column_types = checkpoint_rows(
        header_columns.join(profiles, ["file_id", "offset"], "left").selectExpr(
            "file_id",
            "offset + 1 AS position",
            "normal_name",
            "coalesce(value_count, 0) AS value_count",
            f"""CASE fits WHEN {_BOOLEAN} THEN 'boolean'
                          WHEN {_BIGINT | _DOUBLE} THEN 'bigint'
                          WHEN {_DOUBLE} THEN 'double'
                          WHEN {_DATE} THEN 'date'
                          WHEN {_TIMESTAMP} THEN 'timestamp'
                          WHEN 0 THEN 'string'
                          ELSE 'empty' END AS detected_type""",
        )
    )
    has_drift = F.expr(
        "size(collect_set(nullif(detected_type, 'empty'))) > 1 AS drifts"
    )
    drift_by_name = column_types.groupBy("normal_name").agg(has_drift)
    return lookup_join(column_types, drift_by_name, ["normal_name"]).select(
        *column_types.columns, "drifts"
    )


def unmapped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source columns dropped during harmonisation, to surface data loss and new header names."""
    return profile_unmapped_columns(*read_deliveries(spark, data_dir))


def column_type_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type of each column in each file and flag type drift between files."""
    return infer_column_types(*read_deliveries(spark, data_dir))
