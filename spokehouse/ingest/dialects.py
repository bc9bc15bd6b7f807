"""Ingestion of trip archives with unknown CSV dialects: separator, header position and date format vary by export tool.

The separator and header are detected while a member is unzipped. Each timestamp column's day/month order is
then inferred from all of its values before any of them are loaded.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.casts import parse_lenient_timestamp, strict_cast
from spokehouse.ingest.trip_archives import (
    ARCHIVE_KEY,
    LINEAGE_COLUMNS,
    TripLoad,
    classify_blocks,
    get_bucketed_contents,
)
from spokehouse.operators.checkpoints import checkpoint_rows, materialize_with_stats
from spokehouse.operators.harmonize import (
    map_fields_to_columns,
    classify_trips,
    field_text_sql,
    parse_headers,
    split_records,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.plans.archives import choose_trip_archives
from spokehouse.schemas import LOAD_LOG, TRIP_FIELDS, TRIP_ROWS, TRIPS, Field
from spokehouse.sinks.staging import LoadResult, stage
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.archives import (
    explode_records,
    read_detected_dialect_blocks,
    repartition_blocks,
)
from spokehouse.sources.tables import read_table
from spokehouse.sources.unzip import SEPARATORS, TRIP_MEMBERS

_MEMBER_KEY = ["archive_id", "member_no"]
_TIMESTAMP_FIELD_INDEXES = {
    field.name: index
    for index, field in enumerate(TRIP_FIELDS)
    if field.type == "timestamp_ntz"
}


def ingest_any_dialect(archives: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Append each month's selected archive to the trip table, detecting the CSV dialect of each member.

    A member's header is the first line that splits into at least two known column names. Members without a header
    fall back to the archive's first header. Coordinates may use a decimal comma. Archives that are corrupt, or
    contain no CSV or no header at all, are reported.
    """
    selected = materialize_with_stats(
        choose_trip_archives(archives).select(*ARCHIVE_KEY)
    )
    known_names = frozenset(
        name for field in TRIP_FIELDS for name in field.header_names
    )
    raw_blocks = read_detected_dialect_blocks(
        get_bucketed_contents(archives, selected), TRIP_MEMBERS, known_names
    )
    blocks = checkpoint_rows(
        map_fields_to_columns(
            parse_headers(repartition_blocks(raw_blocks, "lane"), SEPARATORS),
            TRIP_FIELDS,
        )
    )
    with_date_order = lookup_join(
        blocks, _detect_month_first_columns(blocks), _MEMBER_KEY, "left"
    )
    classified = classify_blocks(
        with_date_order,
        partial(classify_trips, separators=SEPARATORS, cast=_lenient_cast),
    )
    staged = stage(classified, TRIP_ROWS, warehouse, LINEAGE_COLUMNS)
    problem_sql = """CASE WHEN NOT any(intact) THEN 'broken' WHEN count(member_no) = 0 THEN 'no_csv'
                      WHEN count(width) = 0 THEN 'no_header' END AS problem"""
    problems = checkpoint_rows(
        blocks.groupBy(*ARCHIVE_KEY).agg(F.expr(problem_sql)).dropna()
    )
    return TripLoad(
        warehouse, staged, selected.rows, staged.accepted, problems
    ).append()


def _detect_month_first_columns(blocks: DataFrame) -> DataFrame:
    """Return the members that have a month-first timestamp column, with a ``<field>_month_first`` flag per column.

    A column is month-first if more values parse that way than day-first, or on a tie if any value ends in AM or PM.
    """
    records = split_records(explode_records(blocks), SEPARATORS).filter(
        "defect IS NULL"
    )
    raw_timestamps = records.selectExpr(
        *_MEMBER_KEY,
        *(
            f"{field_text_sql(index)} AS {name}"
            for name, index in _TIMESTAMP_FIELD_INDEXES.items()
        ),
    )

    def is_month_first(name: str) -> Column:
        valid_count_diff = F.count(parse_lenient_timestamp(name, "true")) - F.count(
            parse_lenient_timestamp(name, "false")
        )
        return (valid_count_diff > 0) | (valid_count_diff == 0) & (
            F.count_if(F.col(name).rlike(r"[AP]M *\z")) > 0
        )

    date_orders = raw_timestamps.groupBy(*_MEMBER_KEY).agg(
        *(
            is_month_first(name).alias(f"{name}_month_first")
            for name in _TIMESTAMP_FIELD_INDEXES
        )
    )
    return date_orders.filter(
        " OR ".join(f"{name}_month_first" for name in _TIMESTAMP_FIELD_INDEXES)
    )


def _lenient_cast(field: Field) -> Column:
    if field.name in _TIMESTAMP_FIELD_INDEXES:
        return parse_lenient_timestamp(f"raw_{field.name}", f"{field.name}_month_first")
    return strict_cast(f"replace(raw_{field.name}, ',', '.')", field.type)


def trips_dialect_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archives with unknown CSV dialects and return the trip table with each row's archive id."""
    warehouse = Warehouse.scratch(spark)
    ingest_any_dialect(read_table(spark, data_dir, "dialect_archives"), warehouse)
    loads = warehouse.table(LOAD_LOG).read().select("load_id", "archive_id")
    return lookup_join(warehouse.table(TRIPS).read(), loads, ["load_id"]).select(
        *TRIP_ROWS.columns, "archive_id"
    )
