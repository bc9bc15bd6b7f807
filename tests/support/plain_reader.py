"""Pure-Python, character-by-character reference parser for the input formats. Shares no logic with the library."""

from __future__ import annotations

import io
import re
import unicodedata
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache, cached_property
from itertools import groupby

from spokehouse.schemas import TRIP_FIELDS, Field
from tests.support.tables import table_rows

Cells = list[str | None]


def read_csv(text: str, separator: str) -> list[Cells | None]:
    """Parse CSV text into records, with None for any record that has malformed quoting or invalid UTF-8 bytes."""
    records = []
    cells = []
    cell = ""
    state = "line_start"
    is_malformed = False
    text += "\n"
    for index, char in enumerate(text):
        is_malformed |= "\udc80" <= char <= "\udcff"
        if state == "quoted":
            state, cell = ("closed", cell) if char == '"' else (state, cell + char)
        elif char == '"' and state != "plain":
            state, cell = "quoted", cell + char * (state == "closed")
        elif char == separator:
            cells = [*cells, cell or None]
            cell = ""
            state = "cell_start"
        elif char == "\n":
            if state != "line_start":
                records.append(None if is_malformed else [*cells, cell or None])
            cells = []
            cell = ""
            state = "line_start"
            is_malformed = False
        elif text[index : index + 2] != "\r\n" or index + 2 == len(text):
            is_malformed |= state == "closed"
            state, cell = "plain", cell + char
    return [*records, None] if state == "quoted" else records


def normal_name(raw_name: str | None) -> str:
    runs = groupby(
        (raw_name or "").lower(),
        lambda char: char == "_" or unicodedata.category(char)[0] in "LN",
    )
    return "".join(
        "".join(run) if is_word_char else "_" for is_word_char, run in runs
    ).strip("_")


def parse_value(text: str | None, field: Field) -> object:
    """Parse text as the field's type, raising ValueError if it is invalid."""
    sql_type = "timetable_time" if field.is_timetable_time else field.type
    if text is None or sql_type == "string":
        return text
    text = text.strip(" ")
    if not text:
        return None
    digit_mask = re.sub("[0-9]", "9", text)
    if sql_type == "double" and set(digit_mask) <= set("9+-.eE"):
        return float(text)
    if (
        sql_type == "int"
        and set(digit_mask) <= set("9+-")
        and digit_mask.count("9") <= 9
    ):
        return int(text)
    if sql_type == "timestamp_ntz" and re.fullmatch(
        r"9999-99-99[ T]99:99:99(\.9{1,6})?", digit_mask
    ):
        return datetime.fromisoformat(text)
    if sql_type == "timetable_time" and digit_mask in ("9:99:99", "99:99:99"):
        hours, minutes, seconds = map(int, text.split(":"))
        if minutes < 60 and seconds < 60:
            return hours * 3600 + minutes * 60 + seconds
    raise ValueError(text)


@dataclass
class Member:
    number: int
    name: str
    content: bytes

    @property
    def is_junk(self) -> bool:
        *folders, base_name = self.name.split("/")
        return "__MACOSX" in folders or base_name.startswith("._")

    @cached_property
    def _lines(self) -> list[Cells | None]:
        text = self.content.decode("utf-8", "surrogateescape").removeprefix("\ufeff")
        header_line = next(
            (line for line in text.split("\n") if line not in ("", "\r")), ""
        )
        return read_csv(
            text, ";" if header_line.count(";") > header_line.count(",") else ","
        )

    @property
    def names(self) -> list[str] | None:
        return (
            [normal_name(name) for name in self._lines[0]]
            if self._lines and self._lines[0]
            else None
        )

    @property
    def record_count(self) -> int:
        return len(self._lines[1:])

    @property
    def well_formed(self) -> dict[int, Cells]:
        column_count = len(self.names or [])
        return {
            record_no: cells
            for record_no, cells in enumerate(self._lines[1:], 1)
            if cells and len(cells) == column_count
        }

    def typed_rows(self, fields: tuple[Field, ...]) -> list[dict | None]:
        """Return one typed row per well-formed record, with None for records that contain an invalid value."""
        names = self.names or []
        column_indices = [
            next(
                (names.index(name) for name in field.header_names if name in names), -1
            )
            for field in fields
        ]
        rows = []
        for cells in self.well_formed.values():
            raw_values = [[*cells, None][index] for index in column_indices]
            try:
                rows.append(
                    {
                        field.name: parse_value(text, field)
                        for field, text in zip(fields, raw_values)
                    }
                )
            except ValueError:
                rows.append(None)
        return rows


@dataclass
class Archive:
    archive_id: int
    file_name: str
    landed_at: datetime
    file_bytes: bytes

    @cached_property
    def _members(self) -> list[Member] | None:
        try:
            with zipfile.ZipFile(io.BytesIO(self.file_bytes)) as zip_file:
                return [
                    Member(member_no, entry.filename, zip_file.read(entry))
                    for member_no, entry in enumerate(zip_file.infolist(), 1)
                ]
        except (zipfile.BadZipFile, zlib.error, EOFError):
            return None

    @property
    def is_broken(self) -> bool:
        return self._members is None

    @property
    def members(self) -> list[Member]:
        return self._members or []


@dataclass
class TripArchive(Archive):
    source_id: int

    @property
    def yyyymm(self) -> str | None:
        has_valid_suffix = self.file_name[6:] in (
            "-bikeshare-tripdata.zip",
            "-legacy-tripdata.zip",
        )
        month = self.file_name[:6]
        return (
            month
            if has_valid_suffix and month.isdigit() and 1 <= int(month[4:]) <= 12
            else None
        )

    @property
    def month(self) -> tuple[int, str | None]:
        return self.source_id, self.yyyymm

    @property
    def month_columns(self) -> dict:
        return {"source_id": self.source_id, "yyyymm": self.yyyymm}

    @property
    def rank(self) -> tuple:
        return "legacy" not in self.file_name, self.landed_at, self.archive_id

    @property
    def trip_members(self) -> list[Member]:
        return [
            member
            for member in self.members
            if member.name.lower().endswith(".csv") and not member.is_junk
        ]

    @property
    def problem(self) -> str | None:
        return "broken" if self.is_broken else None if self.trip_members else "no_csv"

    @cached_property
    def typed_rows(self) -> list[dict | None]:
        return [
            row
            for member in self.trip_members
            for row in member.typed_rows(TRIP_FIELDS)
        ]

    @property
    def trips(self) -> list[dict]:
        valid_rows = filter(None, self.typed_rows)
        return [
            row | self.month_columns
            for row in valid_rows
            if row["end_time"] is None or row["end_time"].year >= 2011
        ]


@dataclass
class FeedArchive(Archive):
    feed_id: int

    @property
    def day(self) -> date | None:
        try:
            snapshot_date = date.fromisoformat(self.file_name[5:-4])
        except ValueError:
            return None
        return snapshot_date if self.file_name == f"FEED_{snapshot_date}.zip" else None

    @property
    def snapshot_columns(self) -> dict:
        return {"feed_id": self.feed_id, "gtfs_snapshot_date": self.day}

    @property
    def rank(self) -> tuple:
        return self.day, self.landed_at, self.archive_id

    @property
    def top_level(self) -> dict[str, Member]:
        return {
            member.name.lower(): member
            for member in self.members
            if "/" not in member.name
        }

    def rows(self, name: str, fields: tuple[Field, ...]) -> list[dict]:
        member = self.top_level.get(name)
        if member is None or fields[0].name not in (member.names or []):
            return []
        return [self.snapshot_columns | row for row in member.typed_rows(fields) if row]


@cache
def trip_archives(data_dir: str) -> list[TripArchive]:
    return [TripArchive(**row) for row in table_rows(data_dir, "trip_archives")]


@cache
def feed_archives(data_dir: str) -> list[FeedArchive]:
    """Return the feed archives named FEED_<YYYY-MM-DD>.zip with a valid date."""
    archives = (FeedArchive(**row) for row in table_rows(data_dir, "feed_archives"))
    return [archive for archive in archives if archive.day]


def group_by[Item](
    items: Iterable[Item], key: Callable[[Item], object]
) -> dict[object, list[Item]]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def select_preferred_per_key[Item](
    archives: Iterable[Item], key: Callable[[Item], object]
) -> list[Item]:
    return [
        max(candidates, key=lambda archive: archive.rank)
        for candidates in group_by(archives, key).values()
    ]


def chosen_trip_archives(data_dir: str) -> list[TripArchive]:
    return select_preferred_per_key(
        (archive for archive in trip_archives(data_dir) if archive.yyyymm),
        lambda archive: archive.month,
    )


def chosen_feed_archives(data_dir: str) -> list[FeedArchive]:
    return select_preferred_per_key(
        feed_archives(data_dir), lambda archive: (archive.feed_id, archive.day)
    )
