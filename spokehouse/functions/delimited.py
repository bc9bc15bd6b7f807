"""Expressions for splitting a CSV record into fields.

Spark's CSV reader takes one schema and one separator per read and silently repairs malformed quoting. These
expressions take the separator from a column and return an array, so files of any layout share one query plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PUBLISHED_SEPARATORS = ",;"


def detect_separator(header: str) -> Column:
    """Return a semicolon if the header line has more semicolons than commas, otherwise a comma."""
    return F.expr(
        f"IF(octet_length(replace({header}, ';')) < octet_length(replace({header}, ',')), ';', ',')"
    )


def split_record(
    text: str, separator: str, candidates: str = PUBLISHED_SEPARATORS
) -> Column:
    """Split a record into unquoted fields, returning null for malformed quoting or invalid UTF-8.

    A separator that is not in ``candidates`` falls back to the first candidate.
    """
    when_clauses = (
        f"WHEN {separator} = '{candidate}' THEN {_split_record_sql(text, candidate)}"
        for candidate in candidates[1:]
    )
    return F.expr(
        f"CASE WHEN NOT is_valid_utf8({text}) THEN NULL {' '.join(when_clauses)} ELSE {_split_record_sql(text, candidates[0])} END"
    )


def _split_record_sql(text: str, separator: str) -> str:
    sep_pattern = separator.replace("|", r"\|")
    # Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
    quoted_pattern = rf'"[^"]*+(?:""[^"]*+)*+"(?={sep_pattern}|\z)'
    # A malformed quoted field matches as a lone quote character, a sentinel that no valid field can produce.
    raw_fields_sql = f"""regexp_extract_all(concat('{separator}', {text}), r'{sep_pattern}({quoted_pattern}|"|[^{sep_pattern}]*)', 1)"""
    unquote_sql = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    parse_fields_sql = f"""fields -> IF(array_contains(fields, '"'), NULL, transform(fields, field -> {unquote_sql}))"""
    return f"""IF(contains({text}, '"'), transform(array({raw_fields_sql}), {parse_fields_sql})[0], split({text}, r'{sep_pattern}'))"""
