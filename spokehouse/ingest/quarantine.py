"""Find the records rejected when ingesting unpacked files, report the reasons and recover them where possible.

Rejected records are rare, so these jobs parse within the input partitions and deduplicate afterwards. This
avoids shuffling the raw text of the full dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.casts import parse_spreadsheet_timestamp
from spokehouse.ingest.trip_files import (
    RECORD_KEY,
    file_layouts,
    read_deliveries,
    with_layouts,
)
from spokehouse.operators.checkpoints import materialize_with_stats
from spokehouse.operators.harmonize import (
    EARLIEST_END_TIME,
    classify_trips,
    is_invalid_sql,
    split_records,
    typed_fields,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.schemas import TRIP_FIELDS, TRIP_ROWS
from spokehouse.sinks.staging import StagedLoad, stage
from spokehouse.sinks.warehouse import Warehouse

# Null markers that database exports use for missing coordinates, as SQL literals.
NULL_MARKERS = r"r'\N', 'NULL'"

_TYPED_FIELDS = typed_fields(TRIP_FIELDS)


def find_malformed(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return records a lenient CSV reader would skip: ``no_header``, ``bad_quote``, ``too_few`` or ``too_many``."""
    malformed = split_records(with_layouts(files, records)).filter("defect IS NOT NULL")
    return malformed.selectExpr(
        *RECORD_KEY,
        "defect AS reason",
        "IF(width IS NULL, NULL, array_size(cells)) AS field_count",
        "width AS expected_count",
        "record_text",
    ).distinct()


def find_invalid_values(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the raw timestamp and coordinate values that fail to cast in well-formed records."""
    stack_args = ", ".join(
        f"'{field.name}', raw_{field.name}, {is_invalid_sql(field.name)}"
        for field in _TYPED_FIELDS
    )
    return (
        _invalid_records(files, records)
        .selectExpr(
            "*",
            f"stack({len(_TYPED_FIELDS)}, {stack_args}) AS (field, raw_value, is_invalid)",
        )
        .filter("is_invalid")
        .select(*RECORD_KEY, "field", "raw_value", "source_id", "yyyymm")
        .distinct()
    )


def replay_quarantine(
    files: DataFrame, records: DataFrame, warehouse: Warehouse
) -> StagedLoad:
    """Reparse the records with invalid values, accepting spreadsheet dates and null markers.

    In the result, ``accepted`` holds the recovered trips and ``rejected`` holds the records still quarantined.
    """
    quarantined = (
        _invalid_records(files, records)
        .select(
            *RECORD_KEY,
            *TRIP_ROWS.columns,
            *(f"raw_{field.name}" for field in _TYPED_FIELDS),
            "defect",
            "record_text",
        )
        .distinct()
    )
    lenient_exprs = {}
    for field in _TYPED_FIELDS:
        raw_column = f"raw_{field.name}"
        if field.type == "double":
            lenient_exprs[raw_column] = F.expr(
                f"IF(trim({raw_column}) IN ({NULL_MARKERS}), NULL, {raw_column})"
            )
        else:
            lenient_exprs[field.name] = F.coalesce(
                field.name, parse_spreadsheet_timestamp(raw_column)
            )
    reparsed = quarantined.withColumns(lenient_exprs).selectExpr(
        "*",
        f"""CASE WHEN {" OR ".join(is_invalid_sql(field.name) for field in _TYPED_FIELDS)} THEN 'invalid'
                 WHEN end_time < {EARLIEST_END_TIME} THEN 'too_old'
                 ELSE 'loaded' END AS outcome""",
    )
    return stage(reparsed, TRIP_ROWS, warehouse, RECORD_KEY, clustered=False)


def reconcile_record_counts(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count each file's delivered rows, distinct records, and malformed, invalid, too old and loaded records."""
    layouts = materialize_with_stats(file_layouts(files))
    outcomes = (
        classify_trips(lookup_join(records, layouts, ["file_id"], "left"))
        .groupBy(*RECORD_KEY, F.expr("IF(record_text <> '', outcome, NULL) AS outcome"))
        .agg(F.count("*").alias("deliveries"))
    )
    all_files = layouts.rows.selectExpr("file_id", "0L AS deliveries")
    return (
        outcomes.unionByName(all_files, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("outcome").alias("records"),
            F.expr("count_if(outcome IN ('no_header', 'malformed')) AS malformed"),
            *(
                F.expr(f"count_if(outcome = '{outcome}') AS {outcome}")
                for outcome in ("invalid", "too_old", "loaded")
            ),
        )
    )


def _invalid_records(files: DataFrame, records: DataFrame) -> DataFrame:
    return classify_trips(with_layouts(files, records)).filter("outcome = 'invalid'")


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the quarantine table of malformed records and their rejection reasons."""
    malformed = find_malformed(*read_deliveries(spark, data_dir))
    return Warehouse.scratch(spark).publish("malformed_records", malformed)


def cast_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the quarantine table of values that cannot be cast."""
    invalid = find_invalid_values(*read_deliveries(spark, data_dir))
    return Warehouse.scratch(spark).publish("invalid_values", invalid)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips recovered from quarantine by lenient parsing."""
    staged = replay_quarantine(
        *read_deliveries(spark, data_dir), Warehouse.scratch(spark)
    )
    return staged.accepted.select(*RECORD_KEY, *TRIP_ROWS.columns)


def record_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record counts by outcome for each delivered file."""
    return reconcile_record_counts(*read_deliveries(spark, data_dir))
