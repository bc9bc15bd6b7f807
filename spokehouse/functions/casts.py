"""Strict casts for raw string values.

Spark's built-in casts accept far more than publishers are allowed to send (``2024``, ``1.5d``, ``NaN``), so each
value is validated against a regex first. Surrounding spaces are ignored; any other mismatch returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = (
    DATE_PATTERN + r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
NUMBER_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
INTEGER_PATTERN = r"[+-]?\d{1,9}"

_PATTERNS_BY_TYPE = {
    "timestamp_ntz": TIMESTAMP_PATTERN,
    "date": DATE_PATTERN,
    "double": NUMBER_PATTERN,
    "int": INTEGER_PATTERN,
}
_SPREADSHEET_TIMESTAMP_PATTERN = r"\d\d?/\d\d?/(?!0000)\d{4} \d\d?:[0-5]\d(?::[0-5]\d)?"
_LENIENT_TIMESTAMP_PATTERN = (
    r"\d\d?([-/.])\d\d?\1(?!0000)\d{4} "
    r"(?!(?:0?0|1[3-9]|[2-9]\d):.*M)\d\d?:[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?(?: [AP]M)?"
)


def strict_cast(text: str, sql_type: str) -> Column:
    """Cast a string to ``sql_type``, returning null if it is invalid."""
    return F.expr(strict_cast_sql(text, sql_type))


def strict_cast_sql(text: str, sql_type: str) -> str:
    return rf"IF({text} RLIKE r'\A *+{_PATTERNS_BY_TYPE[sql_type]} *\z', try_cast({text} AS {sql_type}), NULL)"


def parse_spreadsheet_timestamp(text: str) -> Column:
    """Parse a month-first ``M/D/YYYY H:MM`` timestamp with optional seconds, returning null if it is invalid."""
    month, day, year, hour, minute, second = (
        f"int(get(split(trim({text}), '[/ :]'), {index}))" for index in range(6)
    )
    return F.expr(
        rf"""IF({text} RLIKE r'\A *+{_SPREADSHEET_TIMESTAMP_PATTERN} *\z',
                try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, coalesce({second}, 0)), NULL)"""
    )


def parse_lenient_timestamp(text: str, is_month_first: str) -> Column:
    """Parse a timestamp in the strict format with an optional ``Z``, or as ``A/B/YYYY H:MM``; null if invalid.

    Date separators may also be dots or hyphens, and seconds, fractional seconds and AM/PM are optional. ``A`` is the
    day unless the SQL expression ``is_month_first`` is true.
    """
    first_part, second_part, year, hour, minute = (
        f"int(split(trim({text}), '[-/. :]')[{index}])" for index in range(5)
    )
    month, day = (
        f"IF({is_month_first}, {if_true}, {if_false})"
        for if_true, if_false in ((first_part, second_part), (second_part, first_part))
    )
    hour = f"IF(contains({text}, 'M'), {hour} % 12 + IF(contains({text}, 'P'), 12, 0), {hour})"
    seconds = rf"CAST(concat('0', regexp_extract({text}, r':\d\d:([\d.]+)')) AS decimal(8, 6))"
    return F.expr(
        rf"""CASE WHEN {text} RLIKE r'\A *+{TIMESTAMP_PATTERN}Z? *\z' THEN try_cast(replace({text}, 'Z') AS timestamp_ntz)
                  WHEN {text} RLIKE r'\A *+{_LENIENT_TIMESTAMP_PATTERN} *\z'
                  THEN try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, {seconds}) END"""
    )


def parse_timetable_seconds(text: str) -> Column:
    """Parse an ``H:MM:SS`` timetable time, which may exceed 24 hours, as seconds since midnight; null if invalid."""
    return F.expr(
        rf"""IF({text} RLIKE r'\A\d\d?:[0-5]\d:[0-5]\d\z',
                try_cast(substring_index({text}, ':', 1) AS int) * 3600
                + try_cast(substr({text}, -5, 2) AS int) * 60 + try_cast(substr({text}, -2) AS int), NULL)"""
    )
