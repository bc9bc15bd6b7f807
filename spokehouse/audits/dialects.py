"""Detect the CSV dialect of archive members by scanning all their records, without format hints.

The first pass scores candidate separators on every record. The second splits records into cells and counts the value
shapes in each column. Both passes aggregate into small histograms before any shuffle, and all inference runs on those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions.literals import sql_string, sql_string_array
from spokehouse.operators.checkpoints import (
    materialize_with_stats,
    materialize_as_parquet,
)
from spokehouse.operators.harmonize import with_computed
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.archives import read_unknown_dialect_blocks, repartition_blocks
from spokehouse.sources.tables import read_table
from spokehouse.sources.unzip import SEPARATORS, members_ending_in

# Minimum fraction of quoted cells for a member's quoting mode to be reported as `all`.
_QUOTE_ALL_THRESHOLD = 0.8

# Captures a quoted cell's quote character and its text up to the first separator, quote or newline, so that the
# captured text cannot be mistaken for multiple cells.
_QUOTED_CELL = rf"""(?<![^{SEPARATORS}])(?=(["'])([^"'\n{SEPARATORS}]*+))(?:(?:"[^"]*+")++|(?:'[^']*+')++)(?![^{SEPARATORS}])"""
# A shape is a value with every digit masked as 9. The capture groups correspond to _DATE_PARTS.
_DATE_SHAPE_PATTERN = (
    r"\A(?:9999([-/.])99(?:\1)99|99?([-/.])99?(?:\2)9999|9{8})"
    r"(?:([ T])(99?):99(:99)?(\.9{1,9})?( [AP]M)?(Z|[-+]99:?99)?)?\z"
)
_DATE_PARTS = (
    "year_first_mark",
    "year_last_mark",
    "joiner",
    "hour",
    "seconds",
    "fraction",
    "half_day",
    "zone",
)
_COMPACT_DATE = r"\A(?:19|20)\d\d(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])"


def detect_dialects(archives: DataFrame) -> DataFrame:
    """Detect the dialect of each non-empty ``.csv``, ``.tsv`` or ``.txt`` member of the intact archives.

    Returns one row per member, including all archive columns except ``file_bytes``.

    - ``separator``: the candidate that gives the most records the same ``column_count``, with ties broken by the
      fraction of cells that have a recognisable type. Null for single-column members.
    - ``consistency``: the fraction of records with that column count.
    - ``quoting``: ``none``, ``minimal`` or ``all``.
    - ``title_lines``: the number of lines before the first record with that column count.
    - ``has_header``: whether that first record differs from the others, compared column by column.
    - ``date_formats``: the 1-based position and Spark datetime pattern of each date column.
    - ``date_format``: the pattern of the column with the most dates.
    """
    member_key = [
        *(column for column in archives.columns if column != "file_bytes"),
        "member_no",
        "member_name",
    ]
    records = materialize_as_parquet(_records(archives, member_key))
    layouts = materialize_with_stats(_detect_layouts(records, member_key))
    shapes = materialize_as_parquet(
        _count_cell_shapes(lookup_join(records, layouts, member_key), member_key)
    )
    dialects = layouts.rows.join(_detect_headers(shapes, member_key), member_key)
    return dialects.join(
        _infer_date_formats(shapes, member_key), member_key, "left"
    ).selectExpr(
        *member_key,
        "separator",
        """CASE WHEN single_quoted > double_quoted THEN "'" WHEN double_quoted > 0 THEN '"' END AS quote_char""",
        f"""CASE WHEN quote_char IS NULL THEN 'none'
                 WHEN single_quoted + double_quoted >= {_QUOTE_ALL_THRESHOLD} * agreeing * width THEN 'all'
                 ELSE 'minimal' END AS quoting""",
        "has_header",
        "first_no AS title_lines",
        "date_format",
        "date_formats",
        "width AS column_count",
        "record_count",
        "agreeing / record_count AS consistency",
    )


def _records(archives: DataFrame, member_key: list[str]) -> DataFrame:
    """Return each complete record, numbered from 0, as ``bare`` text with no separators inside quoted cells.

    In ``bare``, a quoted cell is prefixed with a newline and its quote character, a marker that cannot occur otherwise.
    """
    blocks = read_unknown_dialect_blocks(
        archives, members_ending_in(".csv", ".tsv", ".txt")
    ).filter("header_line IS NOT NULL")
    records = (
        repartition_blocks(blocks)
        .selectExpr(
            "*",
            "posexplode(IF(block_no = 0, array_prepend(records, binary(header_line)), records))",
        )
        .selectExpr("*", "make_valid_utf8(string(col)) AS text")
    )
    unquoted_sql = rf"regexp_replace(text, {sql_string(_QUOTED_CELL)}, '\n$1$2')"
    return records.selectExpr(
        *member_key,
        "first_record_no + pos - int(block_no = 0) AS record_no",
        f"""IF(contains(text, '"') OR contains(text, "'"), {unquoted_sql}, text) AS bare""",
    )


def _occurrences_sql(text: str) -> str:
    return f"(octet_length(bare) - octet_length(replace(bare, {sql_string(text)}))) div {len(text)}"


def _separator_candidate_sql(sep: str) -> str:
    """Build a SQL tuple of a candidate separator, its count in a record, and the resulting number of typed cells.

    Typed cells are quoted values, numbers and dates. They are counted only in records that also contain another
    candidate separator.
    """
    typed_cell_pattern = (
        rf"(?<![^{sep}])(?:\n|[-+]?\d[-\d .,:/T&&[^{sep}]]*+(?![^{sep}]))"
    )
    sep_count = f"marks[{SEPARATORS.index(sep)}]"
    typed_count = f"IF({sep_count} BETWEEN 1 AND all_marks - 1, regexp_count(bare, {sql_string(typed_cell_pattern)}), 0)"
    return f"({sql_string(sep)}, {sep_count}, {typed_count})"


def _detect_layouts(records: DataFrame, member_key: list[str]) -> DataFrame:
    """Return each member's ``separator``, most common ``width``, first record number at that width, and counts."""
    candidates = map(_separator_candidate_sql, SEPARATORS)
    quote_markers = {"double_quoted": '\n"', "single_quoted": "\n'"}
    widths = (
        records.withColumns(
            {
                name: F.expr(_occurrences_sql(marker))
                for name, marker in quote_markers.items()
            }
        )
        .selectExpr(
            "*", f"array({', '.join(map(_occurrences_sql, SEPARATORS))}) AS marks"
        )
        .withColumn("all_marks", sum(F.col("marks")[i] for i in range(len(SEPARATORS))))
        .selectExpr(
            "*",
            f"inline(array({', '.join(candidates)})) AS (separator, occurrences, typed)",
        )
        .groupBy(*member_key, "separator", F.expr("int(occurrences) + 1 AS width"))
        .agg(
            F.count("*").alias("agreeing"),
            F.avg("typed").alias("typed"),
            F.min("record_no").alias("first_no"),
            *(F.sum(name).alias(name) for name in quote_markers),
        )
    )
    candidate_window = Window.partitionBy(*member_key, "separator")
    totals = {
        "record_count": "agreeing",
        "unsplit": "IF(width = 1, agreeing, 0)",
        **{name: name for name in quote_markers},
    }
    widths = widths.withColumns(
        {
            name: F.sum(F.expr(sql)).over(candidate_window)
            for name, sql in totals.items()
        }
    )
    is_viable = "width > 1 AND agreeing >= unsplit AND (agreeing > 1 OR first_no = 0)"
    score = f"struct(agreeing, typed / width, width, -array_position({sql_string_array(SEPARATORS)}, separator))"
    best = F.expr(
        f"max_by(struct(separator, width, agreeing, first_no), {score}) FILTER (WHERE {is_viable}) AS best"
    )
    return (
        widths.groupBy(*member_key, "record_count", *quote_markers)
        .agg(best)
        .selectExpr(
            "* EXCEPT (best)",
            "best.separator",
            "coalesce(best.width, 1) AS width",
            "coalesce(best.agreeing, record_count) AS agreeing",
            "coalesce(best.first_no, 0) AS first_no",
        )
    )


def _count_cell_shapes(records: DataFrame, member_key: list[str]) -> DataFrame:
    """Count cells by ``position``, ``kind``, ``shape`` and ``is_first``, for records of the detected width.

    ``echoes`` counts the cells equal to the first record's cell at the same position. Exact duplicates of the first
    record are excluded.
    """
    split_cases = (
        f"WHEN {sql_string(sep)} THEN split(bare, {sql_string('\\' + sep)})"
        for sep in SEPARATORS
    )
    parsed = with_computed(
        records,
        cells=F.expr(f"CASE separator {' '.join(split_cases)} ELSE array(bare) END"),
    )
    first_records = parsed.filter("record_no = first_no").selectExpr(
        *member_key, "cells AS first_cells", "bare AS first_record"
    )
    cells = (
        lookup_join(parsed, first_records, member_key)
        .filter(
            "size(cells) = width AND (record_no = first_no OR bare <> first_record)"
        )
        .selectExpr(
            *member_key,
            "record_no = first_no AS is_first",
            "first_cells",
            "posexplode(cells) AS (position, cell)",
        )
        .withColumn(
            "value", F.expr(r"trim(IF(startswith(cell, '\n'), substr(cell, 3), cell))")
        )
        .filter("value <> ''")
    )
    shape_sql = r"""CASE WHEN value >= ':' THEN ''
                     WHEN value RLIKE r'\A[-+]?\d*+[.,]\d++\z' THEN '9.9'
                     WHEN value RLIKE r'\A[-+]?\d[-+\d .:/TZAPM]{0,40}+\z' THEN mask(value, NULL, NULL, '9')
                     ELSE '' END"""
    cell_shapes = with_computed(cells, shape=F.expr(shape_sql))
    shape_counts = cell_shapes.groupBy(
        *member_key, "position", "is_first", "shape"
    ).agg(
        F.count("*").alias("cells"),
        F.expr("count_if(cell = first_cells[position]) AS echoes"),
        F.expr(
            r"count_if(substr(shape, 3, 1) <> '9' AND value RLIKE r'\A(?:1[3-9]|[23]\d)\D') AS days_first"
        ),
        F.expr(
            r"count_if(left(shape, 3) <> '999' AND value RLIKE r'\A\d\d?\D(?:1[3-9]|[23]\d)\D') AS days_second"
        ),
        F.expr(
            f"count_if(startswith(shape, '99999999') AND value RLIKE r'{_COMPACT_DATE}') AS compact_dates"
        ),
        F.expr(
            r"max(IF(is_first AND value RLIKE r'\A(?:19|20)\d\d\z', try_cast(value AS int), NULL)) AS year"
        ),
    )
    return shape_counts.selectExpr(
        "*",
        rf"""CASE WHEN shape RLIKE r'{_DATE_SHAPE_PATTERN}' AND (shape NOT LIKE '99999%' OR 2 * compact_dates > cells)
                      THEN 'date'
                  WHEN shape RLIKE r'\A[-+]?9+\z' THEN 'integer'
                  WHEN shape RLIKE r'\A[-+]?9*[.,:][9:]+\z' THEN 'number' ELSE 'text' END AS kind""",
    )


def _detect_headers(shapes: DataFrame, member_key: list[str]) -> DataFrame:
    """Infer ``has_header`` from per-column votes that compare the first cell with the rest of the column.

    On a tie, an all-text first record is treated as a header.
    """
    column_stats = shapes.groupBy(*member_key, "position").agg(
        F.expr("max(IF(is_first, struct(kind, shape, year), NULL)) AS first"),
        F.expr(
            "sum(IF(is_first, 0, IF(kind = 'text', -cells, cells))) > 0 AS is_typed"
        ),
        F.expr("any(NOT is_first AND echoes > 0) AS recurs"),
        F.expr(
            "collect_set(IF(is_first OR kind <> 'integer', NULL, shape)) AS integer_shapes"
        ),
    )
    window = Window.partitionBy(*member_key).orderBy("position")
    year_diffs = (
        F.abs(F.col("first.year") - offset_fn("first.year").over(window))
        for offset_fn in (F.lag, F.lead)
    )
    vote_sql = """CASE WHEN first IS NULL THEN 0
                   WHEN first.kind = 'text' THEN IF(is_typed, 2, -int(recurs))
                   WHEN years_apart = 1 AND NOT recurs THEN 1
                   WHEN first.kind = 'integer' AND NOT array_contains(integer_shapes, first.shape)
                       THEN int(first.year IS NOT NULL AND is_typed)
                   ELSE -2 END"""
    votes = column_stats.withColumn("years_apart", F.least(*year_diffs)).withColumn(
        "vote", F.expr(vote_sql)
    )
    has_header = "sum(vote) > 0 OR sum(vote) = 0 AND count_if(first.kind <> 'text') = 0 AS has_header"
    return votes.groupBy(*member_key).agg(F.expr(has_header))


def _infer_date_formats(shapes: DataFrame, member_key: list[str]) -> DataFrame:
    """Infer the most common datetime pattern for each column that contains mostly dates.

    The day is the component with more values above 12. Ties default to day-first, or month-first if AM/PM is present.
    """
    date_margin = F.expr(
        "sum(CASE WHEN kind = 'date' THEN cells WHEN NOT is_first THEN -cells END)"
    )
    parts = {
        part: F.regexp_extract("shape", _DATE_SHAPE_PATTERN, group)
        for group, part in enumerate(_DATE_PARTS, 1)
    }
    dates = shapes.withColumn(
        "lead", date_margin.over(Window.partitionBy(*member_key, "position"))
    )
    dates = (
        dates.filter("lead > 0 AND kind = 'date'")
        .withColumns(parts)
        .withColumn("is_12h", F.col("half_day") != "")
    )
    formats = dates.groupBy(
        *member_key, "position", "year_first_mark", "year_last_mark", "joiner", "is_12h"
    ).agg(
        F.sum("cells").alias("cells"),
        F.expr(
            """CASE WHEN year_first_mark <> '' THEN concat_ws(year_first_mark, 'yyyy', 'MM', 'dd')
                    WHEN year_last_mark = '' THEN 'yyyyMMdd'
                    WHEN sum(days_first - days_second) >= int(is_12h) THEN concat_ws(year_last_mark, 'd', 'M', 'yyyy')
                    ELSE concat_ws(year_last_mark, 'M', 'd', 'yyyy') END AS day_pattern"""
        ),
        F.expr(
            f"""concat(IF(joiner = 'T', "'T'", ' '), repeat(IF(is_12h, 'h', 'H'), min(length(hour))), ':mm',
                       {_optional_sql("seconds", "':ss'")}, IF(max(fraction) = '', '', '[.SSSSSSSSS]'),
                       IF(is_12h, ' a', ''), {_optional_sql("zone", "IF(any(length(zone) = 5), 'XX', 'XXX')")})"""
        ).alias("time_pattern"),
    )
    patterns = formats.selectExpr(
        "*", "concat(day_pattern, IF(joiner = '', '', time_pattern)) AS pattern"
    )
    top_patterns = patterns.groupBy(*member_key, "position").agg(
        F.max(F.struct("cells", "pattern")).alias("usual")
    )
    return top_patterns.groupBy(*member_key).agg(
        F.expr("max_by(usual.pattern, struct(usual.cells, -position)) AS date_format"),
        F.expr(
            "sort_array(collect_list(struct(position + 1 AS position, usual.pattern))) AS date_formats"
        ),
    )


def _optional_sql(part: str, pattern: str) -> str:
    """Build SQL that yields ``pattern`` if all dates in a group have ``part``, or ``[pattern]`` if only some do."""
    return f"IF(min({part}) <> '', {pattern}, IF(max({part}) <> '', concat('[', {pattern}, ']'), ''))"


def csv_dialect_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the separator, quoting, header presence and date formats of the text members in all landed archives."""
    archive_dfs = (
        read_table(spark, data_dir, table).selectExpr(
            f"'{table}' AS landing", "archive_id", "file_bytes"
        )
        for table in ("trip_archives", "feed_archives", "dialect_archives")
    )
    return detect_dialects(reduce(DataFrame.union, archive_dfs))
