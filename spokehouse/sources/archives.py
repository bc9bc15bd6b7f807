"""Read ZIP archives inside Spark tasks.

Spark has no ZIP reader, and CSV record boundaries can only be found by scanning a member from the start.
Those two steps run in Python and emit blocks of raw records. Spark then distributes the blocks across the
cluster and does all field splitting, column mapping and casting in the JVM.

Every reader takes a DataFrame with a ``file_bytes`` column, passes its other columns through and adds:

``intact``
    false if the file is not a complete ZIP archive whose members all pass their checksum
``member_no``, ``member_name``, ``size_bytes``
    the member's 1-based position in the ZIP directory, stored name and uncompressed size; null on the single
    placeholder row for a corrupt archive or one with no selected members
``header_line``, ``block_no``, ``first_record_no``, ``records``
    the member's header and one block of its records; every member has at least block 0
``detected_separator``
    the member's separator, if the reader detects it
``overflow``
    on a block without records: a continuation chunk of a malformed record that is too long for a single value
``bytes_before``
    the cumulative size of the records emitted from the same file before this block
"""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import IO, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.sources import unzip
from spokehouse.sources.unzip import (
    SEPARATORS,
    Blocks,
    MemberSelector,
    OverflowChunk,
    all_members,
    open_verified_zip,
    record_blocks,
)

# Pickle the two executor-side modules by value, so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(unzip)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task flushes its buffered blocks at this size, so memory use does not depend on member size.
_BATCH_BYTES = 8 << 20
# Maximum amount of text from one archive that a single task parses.
_STRIPE_BYTES = 16 << 20

_MEMBER_COLUMNS = pa.schema(
    {
        "intact": pa.bool_(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "size_bytes": pa.int64(),
        "header_line": pa.binary(),
        "block_no": pa.int32(),
        "first_record_no": pa.int64(),
        "records": pa.list_(pa.binary()),
        "detected_separator": pa.string(),
        "overflow": pa.struct(
            {"record_no": pa.int64(), "piece_no": pa.int32(), "text": pa.binary()}
        ),
        "bytes_before": pa.int64(),
    }
)


class _Row(NamedTuple):
    intact: bool
    member_no: int | None = None
    member_name: str | None = None
    size_bytes: int | None = None
    header_line: bytes | None = None
    block_no: int | None = None
    first_record_no: int | None = None
    records: Sequence[bytes] = ()
    detected_separator: str | None = None
    overflow: tuple[int, int, bytes] | None = None


def list_members(
    archives_df: DataFrame, selector: MemberSelector = all_members
) -> DataFrame:
    """Return one row per selected member, without its content."""
    return _unpack(
        archives_df,
        lambda content: _archive_rows(
            content, selector, lambda stream: iter([(None, [])])
        ),
    )


def read_headers(archives_df: DataFrame, selector: MemberSelector) -> DataFrame:
    """Return one row per selected member, with its header and no records."""

    def read_header(stream: IO[bytes]) -> Blocks:
        yield next(record_blocks(stream, block_bytes=4096))[0], []

    return _unpack(
        archives_df, lambda content: _archive_rows(content, selector, read_header)
    )


def read_blocks(archives_df: DataFrame, selector: MemberSelector) -> DataFrame:
    """Read the selected members as blocks of complete CSV records, about a megabyte each."""
    return _unpack(
        archives_df, lambda content: _archive_rows(content, selector, record_blocks)
    )


def read_unknown_dialect_blocks(
    archives_df: DataFrame, selector: MemberSelector
) -> DataFrame:
    """Like :func:`read_blocks`, for members with an unknown CSV dialect: a quoted field may follow any separator."""
    splitter = partial(record_blocks, separators=SEPARATORS.encode())
    return _unpack(
        archives_df, lambda content: _archive_rows(content, selector, splitter)
    )


def read_detected_dialect_blocks(
    archives_df: DataFrame, selector: MemberSelector, known_columns: frozenset[str]
) -> DataFrame:
    """Like :func:`read_blocks`, but detect each member's header and separator from the known column names.

    Lines before the header are skipped. A member without a header falls back to the first one detected in the
    archive. If no member has a header, all are returned with no header and no records.
    """

    def extract_rows(content: bytes) -> Iterator[_Row]:
        archive = open_verified_zip(content)
        members = (
            {i + 1: archive.infolist()[i] for i in sorted(selector(archive.namelist()))}
            if archive
            else {}
        )
        if not members:
            yield _Row(intact=archive is not None)
        headers = {
            number: unzip.find_header(archive.open(entry), known_columns)
            for number, entry in members.items()
        }
        fallback_header = next(
            (header._replace(end=0) for header in headers.values() if header), None
        )
        for number, entry in members.items():
            header = headers[number] or fallback_header
            blocks = (
                unzip.record_blocks_after_header(archive.open(entry), header)
                if header
                else iter([(None, [])])
            )
            for row in _member_rows(number, entry.filename, entry.file_size, blocks):
                yield row._replace(detected_separator=header and header.separator)

    return _unpack(archives_df, extract_rows)


def read_csv_blocks(files_df: DataFrame) -> DataFrame:
    """Like :func:`read_blocks`, for plain CSV files that are not in an archive."""
    return _unpack(
        files_df,
        lambda content: _member_rows(
            1, None, len(content), record_blocks(io.BytesIO(content))
        ),
    )


def repartition_blocks(blocks_df: DataFrame, together: str = "archive_id") -> DataFrame:
    """Rebalance blocks across tasks before parsing, to avoid skew from very large archives.

    Blocks with the same value in the ``together`` column are co-located where possible.
    """
    striped_df = blocks_df.selectExpr(
        "*", f"bytes_before div {_STRIPE_BYTES} AS stripe"
    )
    return striped_df.hint("rebalance", together, "stripe").drop("stripe")


def explode_records(blocks_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per record, with ``record_no`` and ``record_text``; both are null for a retained empty block."""
    explode_func = "posexplode_outer" if keep_empty else "posexplode"
    return (
        blocks_df.selectExpr(
            "*", f"{explode_func}(records) AS (record_offset, record_bytes)"
        )
        .selectExpr(
            "*",
            "first_record_no + record_offset AS record_no",
            "string(record_bytes) AS record_text",
        )
        .drop("records", "block_no", "first_record_no", "record_offset", "record_bytes")
    )


def with_overflow_chunks(classified_df: DataFrame) -> DataFrame:
    """Flatten each ``overflow`` into a chunk of its record, with a ``piece_no`` and the outcome ``continued``."""
    return classified_df.withColumns(
        {
            "outcome": F.expr("IF(overflow IS NULL, outcome, 'continued')"),
            "record_no": F.coalesce("record_no", "overflow.record_no"),
            "piece_no": F.col("overflow.piece_no"),
            "record_text": F.expr("coalesce(record_text, string(overflow.text))"),
        }
    )


def _archive_rows(
    content: bytes, selector: MemberSelector, splitter: Callable[[IO[bytes]], Blocks]
) -> Iterator[_Row]:
    archive = open_verified_zip(content)
    selected_indexes = sorted(selector(archive.namelist())) if archive else []
    if not selected_indexes:
        yield _Row(intact=archive is not None)
    for index in selected_indexes:
        entry = archive.infolist()[index]
        with archive.open(entry) as stream:
            yield from _member_rows(
                index + 1, entry.filename, entry.file_size, splitter(stream)
            )


def _member_rows(
    member_no: int, name: str | None, size_bytes: int, blocks: Blocks
) -> Iterator[_Row]:
    first_record_no = piece_no = 1
    for block_no, (header, records) in enumerate(blocks):
        row = _Row(True, member_no, name, size_bytes, header, block_no, first_record_no)
        if isinstance(records, OverflowChunk):
            piece_no += 1
            yield row._replace(overflow=(first_record_no - 1, piece_no, records[0]))
        else:
            yield row._replace(records=records)
            first_record_no = first_record_no + len(records)
            piece_no = 1


def _unpack(
    files_df: DataFrame, extract_rows: Callable[[bytes], Iterator[_Row]]
) -> DataFrame:
    passthrough_fields = [
        field for field in files_df.schema if field.name != "file_bytes"
    ]
    names = [field.name for field in passthrough_fields]

    def to_batch(
        source: pa.RecordBatch, indexes: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(zip(*rows), _MEMBER_COLUMNS)
        ]
        return pa.record_batch(
            [source[name].take(indexes) for name in names] + arrays,
            names + _MEMBER_COLUMNS.names,
        )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indexes, rows, buffered_bytes = [], [], 0
            for source_index, content in enumerate(batch["file_bytes"]):
                bytes_before = 0
                for row in extract_rows(content.as_py() or b""):
                    source_indexes.append(source_index)
                    rows.append((*row, bytes_before))
                    size = (
                        len(row.overflow[-1])
                        if row.overflow
                        else sum(map(len, row.records))
                    )
                    bytes_before += size
                    buffered_bytes += size
                    if buffered_bytes >= _BATCH_BYTES:
                        yield to_batch(batch, source_indexes, rows)
                        source_indexes, rows, buffered_bytes = [], [], 0
            if rows:
                yield to_batch(batch, source_indexes, rows)

    blocks_df = files_df.mapInArrow(
        unpack,
        StructType(passthrough_fields + from_arrow_schema(_MEMBER_COLUMNS).fields),
    )
    return blocks_df.withColumn("header_line", F.expr("string(header_line)"))
