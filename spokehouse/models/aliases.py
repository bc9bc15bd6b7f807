"""Suggest the trip field that an unrecognised column should map to.

Columns that are already mapped serve as the training data. Each unrecognised column is compared with every field
that is unmapped in its files, using three signals: the distribution of value patterns (shapes), the overlap with
the field's values, and name similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.audits.columns import get_mapped_headers, well_formed
from spokehouse.functions.headers import unmapped_fields
from spokehouse.functions.literals import sql_string_array
from spokehouse.ingest.trip_files import RECORD_KEY, read_deliveries
from spokehouse.operators.checkpoints import checkpoint_rows, materialize_with_stats
from spokehouse.operators.joins import lookup_join
from spokehouse.schemas import TRIP_COLUMNS, TRIP_FIELDS

MIN_SCORE = 0.3

# Fraction of the score deducted when a column's name resembles none of the field's known header names.
_NAME_WEIGHT = 0.4
_KNOWN_NAMES = sql_string_array(
    name for field in TRIP_FIELDS for name in field.header_names
)
_NAMES_BY_FIELD = (
    "map("
    + ", ".join(f"'{f.name}', {sql_string_array(f.header_names)}" for f in TRIP_FIELDS)
    + ")"
)
_NAME_SIMILARITY = f"""array_max(transform({_NAMES_BY_FIELD}[field], known ->
    1 - levenshtein(known, normal_name) / greatest(length(known), length(normal_name))))"""
# Hash of a value's shape: its punctuation, whether it contains letters and digits, and its bucketed length.
_SHAPE_HASH_SQL = r"""xxhash64(regexp_replace(value, r'[\pL\pN][\pL\pN_ ]*+', 'w'), value RLIKE r'\pL', value RLIKE r'\pN',
                      floor(2 * log2(length(value))))"""


def suggest_aliases(
    files: DataFrame, records: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return one row per unrecognised header name, with its ``suggested_field`` (or null) and best-match scores.

    Within a header layout, each field is assigned to at most one column: the two must be a mutual best match.
    """
    headers = materialize_with_stats(get_mapped_headers(files))
    similarities = _value_similarity(
        _value_counts(well_formed(_with_duplicate_weights(records), headers))
    )
    scored = (
        _find_candidate_matches(headers.rows)
        .join(similarities, ["normal_name", "field"], "left")
        .withColumn("name_similarity", F.expr(_NAME_SIMILARITY))
        .fillna(0, ["value_similarity", "name_similarity"])
        .withColumn(
            "score",
            F.col("value_similarity")
            * (1 - _NAME_WEIGHT * (1 - F.col("name_similarity"))),
        )
    )
    rank_order = [F.desc("score"), F.desc("name_similarity"), "field", "normal_name"]
    is_best_field, is_best_column = (
        F.row_number().over(
            Window.partitionBy("names", partition_col).orderBy(*rank_order)
        )
        == 1
        for partition_col in ("normal_name", "field")
    )
    is_suggested = is_best_field & is_best_column & (F.col("score") >= min_score)
    match_details = F.struct(
        "suggested_field", "score", "value_similarity", "name_similarity"
    )
    sort_key = F.struct(
        F.isnotnull("suggested_field"), "score", "name_similarity", "field"
    )
    return (
        scored.withColumns(
            {
                "is_best_field": is_best_field,
                "suggested_field": F.when(is_suggested, F.col("field")),
            }
        )
        .filter("is_best_field")
        .groupBy("normal_name")
        .agg(
            F.sum("files").alias("files"),
            F.max_by(match_details, sort_key).alias("best"),
        )
        .select("normal_name", "files", "best.*")
    )


def _find_candidate_matches(headers: DataFrame) -> DataFrame:
    """Pair each unrecognised ``normal_name`` with every unmapped ``field`` in its layout (null if there is none)."""
    layouts = headers.groupBy("names").agg(F.count("*").alias("files"))
    unknown_columns = layouts.selectExpr(
        "*", f"explode(array_except(names, {_KNOWN_NAMES})) AS normal_name"
    )
    return unknown_columns.withColumn(
        "field", F.explode_outer(unmapped_fields("names", TRIP_FIELDS))
    )


def _with_duplicate_weights(records: DataFrame) -> DataFrame:
    """Add a ``weight`` that sums to 1 across a record's duplicates, which are detected without shuffling any text."""
    duplicate_counts = (
        records.groupBy(*RECORD_KEY)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return lookup_join(records, duplicate_counts, RECORD_KEY, "left").withColumn(
        "weight", F.expr("1 / coalesce(copies, 1)")
    )


def _value_counts(records: DataFrame) -> DataFrame:
    """Count occurrences of each ``value`` per mapped ``field`` and per unmapped ``normal_name``.

    Values and their shapes are hashed map-side, so only hashes are shuffled.
    """
    cells = records.selectExpr(
        "names", "positions", "weight", "posexplode(cells) AS (offset, value)"
    ).selectExpr(
        f"get({sql_string_array(TRIP_COLUMNS)}, int(array_position(positions, offset + 1)) - 1) AS field",
        "IF(field IS NULL, names[offset], NULL) AS normal_name",
        "trim(value) AS value",
        "weight",
    )
    hashed = cells.filter("value <> ''").withColumns(
        {"value": F.xxhash64("value"), "shape": F.expr(_SHAPE_HASH_SQL)}
    )
    counts = hashed.groupBy("field", "normal_name", "value", "shape").agg(
        F.expr("bigint(round(sum(weight))) AS count")
    )
    return checkpoint_rows(counts)


def _value_similarity(counts: DataFrame) -> DataFrame:
    """Score the value similarity, from 0 to 1, between each unmapped ``normal_name`` and each mapped ``field``.

    The base score is the Bhattacharyya coefficient of their shape distributions. For a low-cardinality field, such
    as the member type, it is reduced by up to half if the column's values do not occur in the field.
    """
    shape_counts = checkpoint_rows(
        counts.groupBy("field", "normal_name", "shape").agg(
            F.sum("count").alias("count"),
            F.count_if(F.col("count") == 1).alias("one_offs"),
        )
    )
    totals = shape_counts.groupBy("field", "normal_name").agg(
        F.sum("count").alias("count"), F.sum("one_offs").alias("one_offs")
    )
    overlaps = (
        _join_matching_fields(shape_counts, on="shape")
        .selectExpr(
            "normal_name",
            "field",
            "sqrt(double(count) * field_count) AS shared_shapes",
            "0L AS seen",
        )
        .union(
            _join_matching_fields(counts, on="value").selectExpr(
                "normal_name", "field", "0d", "count"
            )
        )
        .groupBy("normal_name", "field")
        .agg(F.sum("shared_shapes").alias("shared_shapes"), F.sum("seen").alias("seen"))
    )
    return (
        overlaps.join(totals.select("normal_name", "count"), "normal_name")
        .join(
            totals.selectExpr(
                "field", "count AS field_count", "1 - one_offs / count AS recurring"
            ),
            "field",
        )
        .withColumn(
            "shape_similarity",
            F.expr("shared_shapes / sqrt(double(count) * field_count)"),
        )
        .withColumn(
            "value_similarity",
            F.expr(
                "shape_similarity * (1 - greatest(recurring - seen / count, 0) / 2)"
            ),
        )
        .select("normal_name", "field", "value_similarity")
    )


def _join_matching_fields(counts: DataFrame, on: str) -> DataFrame:
    """Join each unmapped column's counts to those of the fields (at most 13) with the same value or shape."""
    mapped_counts = counts.filter("field IS NOT NULL").selectExpr(
        on, "field", "count AS field_count"
    )
    unmapped_counts = counts.filter("field IS NULL").select(on, "normal_name", "count")
    # Shapes have low cardinality. For values, only those that occur in an unmapped column need to be exchanged.
    return (
        lookup_join(mapped_counts, unmapped_counts, [on])
        if on == "value"
        else mapped_counts.join(unmapped_counts, on)
    )


def header_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely trip field for each unmapped header name, such as ``Start date``."""
    return suggest_aliases(*read_deliveries(spark, data_dir))
