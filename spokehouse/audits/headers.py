"""Header audits: source column names and how they map to the trip schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions.headers import unmapped_fields
from spokehouse.functions.literals import sql_string_array
from spokehouse.ingest.trip_archives import get_selected_contents
from spokehouse.operators.harmonize import (
    map_fields_to_columns,
    parse_headers,
    with_computed,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.plans.archives import choose_trip_archives, parse_trip_archive_names
from spokehouse.schemas import SOURCE_MONTH_KEY, TRIP_FIELDS
from spokehouse.sources.archives import read_headers
from spokehouse.sources.tables import read_table
from spokehouse.sources.unzip import TRIP_MEMBERS


def list_columns(files: DataFrame) -> DataFrame:
    """List each header column with its normalised name, flagging names that duplicate an earlier column's."""
    columns = parse_headers(files).selectExpr(
        "*", "posexplode(names) AS (offset, normal_name)"
    )
    return columns.selectExpr(
        "file_id",
        "offset + 1 AS position",
        "raw_names[offset] AS raw_name",
        "normal_name",
        "array_position(names, normal_name) <= offset AS is_repeat",
    )


def explain_column_mapping(files: DataFrame) -> DataFrame:
    """Return the source column mapped to each trip field in each file, with its rank among the accepted names.

    ``shadowed`` counts the other columns that match the field but are not used.
    """
    stack_args = ", ".join(
        f"'{field.name}', {sql_string_array(field.header_names)}, positions[{index}]"
        for index, field in enumerate(TRIP_FIELDS)
    )
    mappings = map_fields_to_columns(parse_headers(files), TRIP_FIELDS).selectExpr(
        "file_id",
        "raw_names",
        "names",
        f"stack({len(TRIP_FIELDS)}, {stack_args}) AS (field, accepted, position)",
    )
    return mappings.selectExpr(
        "file_id",
        "field",
        "position",
        "raw_names[position - 1] AS raw_name",
        "int(array_position(accepted, names[position - 1])) AS name_rank",
        "IF(position IS NULL, 0, size(filter(names, name -> array_contains(accepted, name))) - 1) AS shadowed",
    )


def list_header_layouts(archives: DataFrame) -> DataFrame:
    """List each header layout found in the readable archives, with its month range and missing trip fields."""
    parsed_archives = (
        parse_trip_archive_names(archives)
        .filter("yyyymm IS NOT NULL")
        .select(*SOURCE_MONTH_KEY, "file_bytes")
    )
    layouts = (
        parse_headers(read_headers(parsed_archives, TRIP_MEMBERS))
        .filter("names IS NOT NULL")
        .groupBy(F.expr("array_join(names, ',') AS layout"))
        .agg(
            F.count("*").alias("members"),
            F.count_distinct("source_id").alias("sources"),
            F.min("yyyymm").alias("first_yyyymm"),
            F.max("yyyymm").alias("last_yyyymm"),
        )
    )
    return layouts.withColumn(
        "missing_fields", unmapped_fields("split(layout, ',')", TRIP_FIELDS)
    )


def find_header_changes(archives: DataFrame) -> DataFrame:
    """Find the months in which a source's selected archive has different columns from its previous readable one.

    ``lost_fields`` lists the trip fields that were mapped before the change but no longer have a source column.
    """
    headers = parse_headers(
        read_headers(
            get_selected_contents(archives, choose_trip_archives(archives)),
            TRIP_MEMBERS,
        )
    )
    window = Window.partitionBy("source_id").orderBy("yyyymm")
    monthly_columns = (
        headers.selectExpr(*SOURCE_MONTH_KEY, "explode(names) AS name")
        .groupBy(*SOURCE_MONTH_KEY)
        .agg(F.expr("sort_array(collect_set(name)) AS names"))
        .withColumn("unfilled", unmapped_fields("names", TRIP_FIELDS))
        .withColumn(
            "previous", F.lag(F.struct("yyyymm", "names", "unfilled")).over(window)
        )
    )
    return monthly_columns.filter("names <> previous.names").selectExpr(
        *SOURCE_MONTH_KEY,
        "previous.yyyymm AS previous_yyyymm",
        "array_except(names, previous.names) AS added_columns",
        "array_except(previous.names, names) AS removed_columns",
        "array_except(unfilled, previous.unfilled) AS lost_fields",
    )


def find_order_conflicts(files: DataFrame) -> DataFrame:
    """Find files that cannot be safely unioned by position with the first file of their source and month.

    ``kind`` is ``width`` (the union fails), ``reordered`` (it swaps columns) or ``renamed`` (it combines columns
    with different names).
    """
    layouts = parse_headers(files).filter("names IS NOT NULL")
    baselines = layouts.groupBy(*SOURCE_MONTH_KEY).agg(
        F.min(F.struct("landed_at", "file_id", "names")).alias("model")
    )
    conflicts = with_computed(
        lookup_join(layouts, baselines, SOURCE_MONTH_KEY).filter(
            "names <> model.names"
        ),
        agrees=F.expr(
            "zip_with(names, model.names, (own, expected) -> own <=> expected)"
        ),
    )
    return conflicts.selectExpr(
        "file_id",
        "model.file_id AS model_file_id",
        *SOURCE_MONTH_KEY,
        """CASE WHEN size(names) <> size(model.names) THEN 'width'
                WHEN sort_array(names) = sort_array(model.names) THEN 'reordered'
                ELSE 'renamed' END AS kind""",
        "int(array_position(agrees, false)) AS first_difference",
        "size(array_remove(agrees, true)) AS differing_positions",
    )


def header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each extracted trip file with their normalised names, flagging name collisions."""
    return list_columns(read_table(spark, data_dir, "trip_files"))


def header_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source column maps to each field of the trip schema, per file."""
    return explain_column_mapping(read_table(spark, data_dir, "trip_files"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header layouts published over time."""
    return list_header_layouts(read_table(spark, data_dir, "trip_archives"))


def source_header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's schema changes and the trip fields left unmapped as a result."""
    return find_header_changes(read_table(spark, data_dir, "trip_archives"))


def header_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files within a month for which a positional union would fail or misalign columns."""
    return find_order_conflicts(read_table(spark, data_dir, "trip_files"))
