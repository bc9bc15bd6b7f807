"""Map raw CSV headers and records of any layout to the canonical schemas.

Each header is parsed and mapped once per file or block. A record then only needs its separator, the column
count and an array of column positions, so every header layout runs through the same query plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.casts import strict_cast, parse_timetable_seconds
from spokehouse.functions.delimited import (
    PUBLISHED_SEPARATORS,
    detect_separator,
    split_record,
)
from spokehouse.functions.headers import mapped_positions, normalise_names
from spokehouse.schemas import TRIP_FIELDS, Field

# No network opened before this date, so earlier end times indicate clock errors.
EARLIEST_END_TIME = "TIMESTAMP_NTZ '2011-01-01 00:00:00'"


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    Predicate pushdown moves a filter below a projection and duplicates the column's expression, which is costly
    for a regex over a whole record. Passing the columns through a generator blocks the pushdown. They are still
    computed in a projection, which uses codegen where a generator containing a lambda would be interpreted.
    """
    projected = {f"computed_{name}": column for name, column in columns.items()}
    pushdown_barrier = F.inline(F.array(F.struct(*projected))).alias(*columns)
    return df.withColumns(projected).select("*", pushdown_barrier).drop(*projected)


def parse_headers(
    files: DataFrame, separators: str = PUBLISHED_SEPARATORS
) -> DataFrame:
    """Replace ``header_line`` with ``separator``, ``raw_names``, normalised ``names`` and ``width``.

    The last three are null if the header is missing, empty, incorrectly quoted or not valid UTF-8.
    With non-default ``separators``, ``files`` must have a ``detected_separator`` column.
    """
    separator = (
        detect_separator("header_line")
        if separators == PUBLISHED_SEPARATORS
        else F.col("detected_separator")
    )
    strip_bom_sql = "nullif(IF(startswith(header_line, string(X'EFBBBF')), substr(header_line, 2), header_line), '')"
    files = files.withColumns(
        {"header_line": F.expr(strip_bom_sql), "separator": separator}
    )
    files = with_computed(
        files, raw_names=split_record("header_line", "separator", separators)
    )
    files = with_computed(
        files, names=normalise_names("raw_names"), width=F.array_size("raw_names")
    )
    return files.drop("header_line")


def map_fields_to_columns(headers: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Add ``positions``: the source column position of each field, or null if the field is unmapped."""
    return with_computed(headers, positions=mapped_positions("names", fields))


def split_records(
    records: DataFrame, separators: str = PUBLISHED_SEPARATORS
) -> DataFrame:
    """Split ``record_text`` into ``cells`` and add ``defect``, the reason a record is malformed (null if it is not)."""
    return with_computed(
        records, cells=split_record("record_text", "separator", separators)
    ).selectExpr(
        "*",
        """CASE WHEN width IS NULL THEN 'no_header'
                WHEN cells IS NULL THEN IF(is_valid_utf8(record_text), 'bad_quote', 'bad_encoding')
                WHEN size(cells) < width THEN 'too_few'
                WHEN size(cells) > width THEN 'too_many' END AS defect""",
    )


def field_text_sql(index: int) -> str:
    """Return SQL that extracts the raw text of the field at ``index`` from a split record (null if absent or empty)."""
    return f"nullif(get(cells, get(positions, {index}) - 1), '')"


def _typed_value(field: Field) -> Column:
    raw_col = f"raw_{field.name}"
    return (
        parse_timetable_seconds(f"trim({raw_col})")
        if field.is_timetable_time
        else strict_cast(raw_col, field.type)
    )


def cast_fields(
    records: DataFrame,
    fields: tuple[Field, ...],
    cast: Callable[[Field], Column] = _typed_value,
) -> DataFrame:
    """Add each field's raw text as ``raw_<field>``, its typed value from ``cast``, and a ``has_invalid_value`` flag."""
    raw_exprs = (
        f"{field_text_sql(index)} AS raw_{field.name}"
        for index, field in enumerate(fields)
    )
    typed_columns = {field.name: cast(field) for field in typed_fields(fields)}
    string_exprs = (
        f"raw_{field.name} AS {field.name}"
        for field in fields
        if field.name not in typed_columns
    )
    any_invalid_sql = " OR ".join(is_invalid_sql(name) for name in typed_columns)
    typed_records = with_computed(records.selectExpr("*", *raw_exprs), **typed_columns)
    return typed_records.selectExpr(
        "*", *string_exprs, f"{any_invalid_sql} AS has_invalid_value"
    )


def typed_fields(fields: tuple[Field, ...]) -> list[Field]:
    """Return the non-string fields, which are the ones whose cast can fail."""
    return [field for field in fields if field.type != "string"]


def is_invalid_sql(field_name: str) -> str:
    """Return a SQL predicate for a failed cast: the raw text is not blank but the typed value is null."""
    return f"({field_name} IS NULL AND coalesce(trim(raw_{field_name}), '') <> '')"


def classify_trips(
    records: DataFrame,
    separators: str = PUBLISHED_SEPARATORS,
    cast: Callable[[Field], Column] = _typed_value,
) -> DataFrame:
    """Add the trip fields and a validation ``outcome`` to records whose header is mapped to the trip schema.

    The outcome is the first that applies: ``no_header``, ``malformed``, ``invalid`` (a timestamp or coordinate
    cannot be cast), ``too_old``, otherwise ``loaded``.
    """
    return cast_fields(
        split_records(records, separators), TRIP_FIELDS, cast
    ).selectExpr(
        "*",
        f"""CASE WHEN width IS NULL THEN 'no_header'
                 WHEN defect IS NOT NULL THEN 'malformed'
                 WHEN has_invalid_value THEN 'invalid'
                 WHEN end_time < {EARLIEST_END_TIME} THEN 'too_old'
                 ELSE 'loaded' END AS outcome""",
    )
