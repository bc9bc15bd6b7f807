"""Pure-Python reference parser for archive members of unknown CSV dialect. Shares no logic with the library."""

from __future__ import annotations

import re
from datetime import datetime
from itertools import product

from spokehouse.schemas import TRIP_FIELDS, Field
from tests.support.plain_reader import (
    Member,
    TripArchive,
    normal_name,
    read_csv,
    parse_value,
)

_KNOWN_NAMES = {name for field in TRIP_FIELDS for name in field.header_names}
_INVALID = object()


def split_header(member: Member) -> tuple[tuple[list[str], str] | None, str]:
    """Return the member's column names and separator (None if it has no header), and the text of its records."""
    lines = (
        member.content.decode("utf-8", "surrogateescape").removeprefix("﻿").split("\n")
    )
    for (index, line), separator in product(enumerate(lines), ",;\t|"):
        names = [
            normal_name(name)
            for name in next(iter(read_csv(line.removesuffix("\r"), separator)), None)
            or []
        ]
        if sum(name in _KNOWN_NAMES for name in names) >= 2:
            return (names, separator), "\n".join(lines[index + 1 :])
    return None, "\n".join(lines)


def _parse_value_leniently(text: str | None, field: Field) -> object:
    if text is not None and field.type != "string":
        text = (
            text.replace(",", ".")
            if field.type == "double"
            else re.sub(r"(?<=\d)Z *\Z", "", text, count=1)
        )
    try:
        return parse_value(text, field)
    except ValueError:
        return _INVALID


def _parse_timestamp_leniently(text: str, date_order: str) -> object:
    match = re.fullmatch(
        r"\d\d?(\D)\d\d?.\d{4} \d\d?:\d\d(:\d\d)?(\.\d+)?( [AP]M)?", text, re.ASCII
    )
    if not match or match[1] not in "/.-":
        return _INVALID
    time_format = f"{'%I' if match[4] else '%H'}:%M{':%S' if match[2] else ''}{'.%f' if match[2] and match[3] else ''}"
    try:
        return datetime.strptime(
            text,
            f"{match[1].join([*date_order.split(), '%Y'])} {time_format}{' %p' if match[4] else ''}",
        )
    except ValueError:
        return _INVALID


def _parse_column(raw_values: list[str | None], field: Field) -> list[object]:
    values = [_parse_value_leniently(text, field) for text in raw_values]
    if field.type != "timestamp_ntz":
        return values
    day_first, month_first = (
        [
            (
                _parse_timestamp_leniently(text.strip(" "), date_order)
                if value is _INVALID
                else value
            )
            for text, value in zip(raw_values, values)
        ]
        for date_order in ("%d %m", "%m %d")
    )
    has_am_pm = any(
        (text or "").strip(" ").endswith(("AM", "PM")) for text in raw_values
    )
    return min(
        [day_first, month_first][:: -1 if has_am_pm else 1],
        key=lambda parsed: parsed.count(_INVALID),
    )


def parse_dialect_trips(archive: TripArchive) -> list[dict]:
    members = [split_header(member) for member in archive.trip_members]
    fallback_header, trips = next((header for header, _ in members if header), None), []
    for header, body in members if fallback_header else ():
        names, separator = header or fallback_header
        records = [
            [*cells, None]
            for cells in read_csv(body, separator)
            if cells and len(cells) == len(names)
        ]
        columns = {}
        for field in TRIP_FIELDS:
            column_index = next(
                (names.index(name) for name in field.header_names if name in names), -1
            )
            columns[field.name] = _parse_column(
                [cells[column_index] for cells in records], field
            )
        trips += (
            dict(zip(columns, values))
            for values in zip(*columns.values())
            if _INVALID not in values
        )
    valid_trips = (
        trip
        for trip in trips
        if trip["end_time"] is None or trip["end_time"].year >= 2011
    )
    return [
        trip | archive.month_columns | {"archive_id": archive.archive_id}
        for trip in valid_trips
    ]
