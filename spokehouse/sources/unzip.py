"""Executor-side Python helpers for decompressing ZIP archives and finding CSV record boundaries."""

from __future__ import annotations

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import IO, NamedTuple

BLOCK_BYTES = 1 << 20
# If a quoted field is still open after this many blocks, look ahead for its closing quote before buffering more.
_MAX_PENDING_BLOCKS = 4

# Candidate separators for a member with an unknown dialect, in tie-break order.
SEPARATORS = ",;\t|"

# Resource forks that macOS adds to archives; they are named like the files that they describe.
JUNK_MEMBER_PATTERN = r"(?:\A|/)(?:__MACOSX/|\._[^/]*$)"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# Exceptions raised by zipfile and its decompressors for corrupt, encrypted or unsupported content.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# Skips to the next multiline or unterminated quoted field and captures it. The capture is empty at end of input.
_MULTILINE_FIELD_PREFIX_PATTERNS = {
    separator: re.compile(
        rb"""(?: [^"]++                      # plain text
               | (?<=[^%b\n]) "++            # quotes that do not start a field
               | (?: "[^"\n]*+" )++ (?!")    # a quoted field within one line
             )*+
             ( (?: "[^"]*+"? )*+ )""" % separator,
        re.VERBOSE,
    )
    for separator in (*map(str.encode, SEPARATORS), SEPARATORS.encode())
}

# Takes an archive's member names and returns the indexes of the members to read.
MemberSelector = Callable[[list[str]], Iterable[int]]
# A member's content as (header, records) pairs, one per block.
Blocks = Iterator[tuple[bytes | None, list[bytes]]]


class OverflowChunk(list[bytes]):
    """A continuation of the previous record (malformed and too long to buffer), yielded instead of a record list."""


def all_members(names: list[str]) -> Iterable[int]:
    return range(len(names))


def no_members(names: list[str]) -> Iterable[int]:
    return ()


def members_ending_in(*suffixes: str) -> MemberSelector:
    """Select members in any folder by case-insensitive suffix, excluding macOS resource forks."""

    def select_members(names: list[str]) -> Iterable[int]:
        matching_indexes = (
            index for index, name in enumerate(names) if name.lower().endswith(suffixes)
        )
        return [
            index
            for index in matching_indexes
            if not re.search(JUNK_MEMBER_PATTERN, names[index])
        ]

    return select_members


def top_level_members(pattern: str) -> MemberSelector:
    """Select top-level members whose lowercased name matches ``pattern``, keeping the last of any duplicates."""

    def select_members(names: list[str]) -> Iterable[int]:
        last_index_by_name = {
            name.lower(): index for index, name in enumerate(names) if "/" not in name
        }
        return [
            index
            for name, index in last_index_by_name.items()
            if re.fullmatch(pattern, name, re.DOTALL)
        ]

    return select_members


TRIP_MEMBERS = members_ending_in(".csv")


def open_verified_zip(content: bytes) -> zipfile.ZipFile | None:
    """Return the archive if every member passes its checksum, otherwise None. Runs before any record is emitted."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in archive.infolist():
            with archive.open(entry) as stream:
                while stream.read(BLOCK_BYTES):
                    pass
    except _ZIP_ERRORS:
        return None
    return archive


def record_blocks(
    stream: IO[bytes], block_bytes: int = BLOCK_BYTES, separators: bytes | None = None
) -> Blocks:
    """Split a CSV stream into one or more blocks of complete records, dropping line endings and empty lines.

    The first record is the header. A quoted field may start after any of ``separators``, which defaults to the
    separator detected in the header.
    """
    return _iter_blocks(stream, block_bytes, None, separators)


class Header(NamedTuple):
    """A detected header line, its separator, and the byte offset in the member where the records begin."""

    line: bytes
    separator: str
    end: int


def find_header(stream: IO[bytes], known_columns: frozenset[str]) -> Header | None:
    """Find the first line that a candidate separator splits into at least two known normalised column names."""
    # Cheap pre-filter: few data lines contain two column names, so few have to be split.
    column_pattern = re.compile(
        "|".join(
            name.replace("_", r"[\W_]+") for name in sorted(known_columns, key=len)
        )
    )
    offset = 0
    for raw_line in io.BufferedReader(stream, BLOCK_BYTES):
        line = _lines(raw_line if offset else raw_line.removeprefix(_BYTE_ORDER_MARK))[
            0
        ]
        offset = offset + len(raw_line)
        text = line.decode(errors="replace")
        if len(column_pattern.findall(text.lower())) >= 2 and text.encode() == line:
            for separator in SEPARATORS:
                if (
                    sum(
                        name in known_columns
                        for name in _parse_normalised_names(text, separator)
                    )
                    >= 2
                ):
                    return Header(line, separator, offset)
    return None


def _parse_normalised_names(line: str, separator: str) -> list[str]:
    """Return the normalised column names in a line, or an empty list if its quoting is malformed."""
    sep = re.escape(separator)
    fields = re.findall(
        rf'{sep}((?:"[^"]*+")++(?={sep}|\Z)|"|[^{sep}]*)', separator + line
    )
    return (
        []
        if '"' in fields
        else [
            "_".join(re.findall(r"\w+", field.lower())).strip("_") for field in fields
        ]
    )


def record_blocks_after_header(stream: IO[bytes], header: Header) -> Blocks:
    """Like :func:`record_blocks`, but start at the end offset of a detected or fallback header."""
    stream.seek(header.end)
    return _iter_blocks(stream, BLOCK_BYTES, header.line, header.separator.encode())


def _iter_blocks(
    stream: IO[bytes], block_bytes: int, header: bytes | None, separators: bytes | None
) -> Blocks:
    pending = (
        b""
        if stream.tell()
        else stream.read(len(_BYTE_ORDER_MARK)).removeprefix(_BYTE_ORDER_MARK)
    )
    at_eof = is_overflowing = False
    while not at_eof:
        # Grow the read size with the pending buffer to avoid repeatedly rescanning a very long record.
        read_size = max(block_bytes, len(pending))
        data = stream.read(read_size)
        at_eof = len(data) < read_size
        seps = separators or _detect_separator(
            _first_record(pending + data) if header is None else header
        )
        raw_records = _records(pending + data, seps)
        pending = b"" if at_eof else raw_records.pop()
        if is_overflowing and raw_records:
            is_overflowing = False
            yield header, OverflowChunk([raw_records.pop(0)[1:]])
        # Any newline in the pending record is inside quotes, so prefixing the rest with a quote restores that state.
        split_at = pending.rfind(b"\n") + 1
        if split_at > _MAX_PENDING_BLOCKS * BLOCK_BYTES and (
            is_overflowing
            or not _has_valid_closing_quote(pending[split_at:], stream, seps)
        ):
            chunk = pending[:split_at]
            pending = b'"' + pending[split_at:]
            if is_overflowing:
                yield header, OverflowChunk([chunk[1:]])
            else:
                raw_records.append(chunk)
            is_overflowing = True
        records = list(filter(None, raw_records))
        if records or at_eof:
            if header is None and records:
                header = records.pop(0)
            yield header, records


def _has_valid_closing_quote(text: bytes, stream: IO[bytes], separators: bytes) -> bool:
    """Check whether the open quoted field closes properly in ``text`` or ``stream``. Restores the stream position."""
    start = stream.tell()
    try:
        while True:
            data = stream.read(BLOCK_BYTES)
            text += data
            text = text[re.match(rb'(?:[^"]++|"")*+', text).end() :]
            if len(text) > 2 or not data:
                return bool(re.match(rb'"(?:[%b]|\r?\n|\Z)' % separators, text))
    finally:
        stream.seek(start)


def _lines(text: bytes) -> list[bytes]:
    return (text.replace(b"\r\n", b"\n") if b"\r" in text else text).split(b"\n")


def _detect_separator(header: bytes) -> bytes:
    return b";" if header.count(b";") > header.count(b",") else b","


def _records(text: bytes, separators: bytes) -> list[bytes]:
    """Split the text on line endings outside quoted fields."""
    records = [b""]
    for match in _MULTILINE_FIELD_PREFIX_PATTERNS[separators].finditer(text):
        continuation, *new_records = _lines(text[match.start() : match.start(1)])
        records[-1] += continuation
        records += new_records
        records[-1] += match[1]
    return records


def _first_record(text: bytes) -> bytes:
    line = text.lstrip(b"\r\n").partition(b"\n")[0]
    is_complete = len(_records(line + b"\n", _detect_separator(line))) > 1
    return (
        line
        if is_complete
        else next(filter(None, _records(text, _detect_separator(line))))
    )
