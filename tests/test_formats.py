"""Tests for parsing archive members into records, fields and typed values. All data is synthetic."""

from __future__ import annotations

import io
import itertools
import zipfile
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.functions.casts import (
    parse_spreadsheet_timestamp,
    strict_cast,
    parse_timetable_seconds,
)
from spokehouse.functions.delimited import split_record
from spokehouse.functions.literals import sql_string_array
from spokehouse.ingest.trip_archives import TripLoad
from spokehouse.ingest.trip_files import stage_files
from spokehouse.operators.harmonize import map_fields_to_columns, parse_headers
from spokehouse.plans.archives import choose_trip_archives
from spokehouse.schemas import TRIP_COLUMNS, TRIP_FIELDS
from spokehouse.sources import unzip
from spokehouse.sources.archives import explode_records, list_members, read_blocks
from spokehouse.sources.landing import read_unpacked
from spokehouse.sources.unzip import TRIP_MEMBERS, OverflowChunk, record_blocks
from tests.support.deliveries import to_sorted_lines, make_trip_archive
from tests.support.plain_reader import read_csv
from tests.support.tables import make_input_df, make_zip


def evaluate(spark, texts, expression) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


@pytest.mark.parametrize("separator", ",;")
def test_split_record_matches_reference_reader_for_all_short_records(spark, separator):
    texts = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('é",;', repeat=length)
    ]
    for text, fields in evaluate(
        spark, texts, split_record("text", f"'{separator}'")
    ).items():
        assert [fields and [field or None for field in fields]] == read_csv(
            text, separator
        ), text


def test_very_long_fields_do_not_cause_stack_overflow(spark):
    field = 'say "hi", ' * 100_000
    quoted = '"' + field.replace('"', '""') + '"'
    parsed = evaluate(
        spark, [f"{quoted},{'x' * 10**6}", quoted[:-1]], split_record("text", "','")
    )
    assert list(parsed.values()) == [[field, "x" * 10**6], None]


@settings(max_examples=1500, deadline=None)
@given(st.text('a",;\n\r', max_size=40), st.sampled_from(",;"), st.integers(1, 50))
def test_record_boundaries_match_reference_reader_for_any_block_size(
    body, separator, block_bytes
):
    content = f"\ufeff\r\nid{separator}name\n{body}".encode()
    blocks = list(record_blocks(io.BytesIO(content), block_bytes))
    records = [record.decode() for _, block in blocks for record in block]
    assert {header for header, _ in blocks} == {f"id{separator}name".encode()}
    assert [read_csv(record, separator) for record in records] == [
        [fields] for fields in read_csv(body, separator)
    ]


@settings(max_examples=1500, deadline=None)
@given(st.text('a",\n\r', max_size=60), st.integers(1, 4))
def test_chunking_is_lossless_and_only_splits_malformed_records(body, block_bytes):
    content, records = f"id,name\n{body}".encode(), []
    expected = [
        record for _, block in record_blocks(io.BytesIO(content)) for record in block
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(unzip, "BLOCK_BYTES", 1)
        for _, block in record_blocks(io.BytesIO(content), block_bytes):
            if isinstance(block, OverflowChunk):
                records[-1].extend(block)
            else:
                records += [[record] for record in block]
    assert [b"".join(chunks) for chunks in records] == expected
    for chunks in (chunks for chunks in records if len(chunks) > 1):
        assert (
            read_csv(chunks[0].decode(), ",")
            == read_csv(b"".join(chunks).decode(), ",")
            == [None]
        )


def test_unclosed_quote_is_quarantined_as_one_chunked_malformed_record(
    spark, warehouse
):
    long_note = '"' + "line\n" * 2_000_000 + '"'
    malformed_record = 'c,"oops\n' + "d,fine\n" * 5_000_000
    csv_text = f"ride_id,note\na,{long_note}\nb,short\n{malformed_record}"
    archives = make_input_df(
        spark,
        "trip_archives",
        [make_trip_archive(1, 1, "202401", make_zip(("a.csv", csv_text)))],
    )
    staged = TripLoad.stage(archives, choose_trip_archives(archives), warehouse).staged
    chunks = (
        staged.rejected.orderBy("piece_no")
        .select("outcome", "record_no", "record_text")
        .collect()
    )
    assert to_sorted_lines(staged.accepted, "ride_id") == ["a", "b"]
    assert [chunk[:2] for chunk in chunks] == [("malformed", 3)] + [
        ("continued", 3)
    ] * (len(chunks) - 1)
    assert "".join(chunk.record_text for chunk in chunks) == malformed_record
    assert max(len(chunk.record_text) for chunk in chunks) < 10 << 20


def test_unclosed_quote_in_unpacked_file_quarantines_all_chunks(
    spark, warehouse, tmp_path
):
    # The unclosed quote is synthetic test data.
    malformed_record = 'c,"oops\n' + "d,fine\n" * 3_000_000
    source_dir = tmp_path / "files" / "source_id=1"
    source_dir.mkdir(parents=True)
    (source_dir / "202401.csv").write_text(f"ride_id,note\na,short\n{malformed_record}")
    staged = stage_files(*read_unpacked(spark, str(source_dir.parent)), warehouse)
    chunks = (
        staged.rejected.orderBy("piece_no")
        .select("outcome", "record_no", "yyyymm", "record_text")
        .collect()
    )
    assert to_sorted_lines(staged.accepted, "ride_id") == ["a"]
    assert chunks[0][:3] == ("malformed", 2, "202401")
    assert {chunk[:3] for chunk in chunks[1:]} == {("continued", 2, "202401")}
    assert "".join(chunk.record_text for chunk in chunks) == malformed_record


@pytest.mark.parametrize("block_bytes", range(1, 30))
def test_detects_separator_from_multiline_header(block_bytes):
    blocks = list(
        record_blocks(io.BytesIO(b'"ride\nid";name\r\n1;"a\nb"\r\n2;c'), block_bytes)
    )
    assert {header for header, _ in blocks} == {b'"ride\nid";name'}
    assert [record for _, block in blocks for record in block] == [b'1;"a\nb"', b"2;c"]


def test_multi_block_member_preserves_records_and_record_numbers(spark):
    csv_text = "no,note\n" + "".join(
        f'{record_no},"{"x" * 300}\n{record_no}"\n' for record_no in range(1, 40_001)
    )
    archives = spark.createDataFrame(
        [(1, make_zip(("big.csv", csv_text)))], "archive_id bigint, file_bytes binary"
    )
    blocks = read_blocks(archives, TRIP_MEMBERS)
    match_count_expr = (
        "count_if(substring_index(record_text, ',', 1) = string(record_no))"
    )
    assert blocks.count() > 10
    assert tuple(
        explode_records(blocks).selectExpr("count(*)", match_count_expr).first()
    ) == (40_000, 40_000)


@pytest.mark.parametrize(
    "compression", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_corrupt_archives_do_not_fail_tasks_or_alter_records(spark, compression):
    intact = make_zip(("a.csv", "ride_id\nfirst\nsecond\n"), compression=compression)
    truncated = [intact[:length] for length in range(len(intact))]
    bit_flips = itertools.product(range(len(intact)), (1, 255))
    corrupted = [
        intact[:offset] + bytes([intact[offset] ^ mask]) + intact[offset + 1 :]
        for offset, mask in bit_flips
    ]

    def make_archives_df(contents):
        return spark.createDataFrame(
            [(content,) for content in contents], "file_bytes binary"
        )

    assert list_members(make_archives_df(truncated)).filter("intact").isEmpty()
    records = explode_records(read_blocks(make_archives_df(corrupted), TRIP_MEMBERS))
    assert {row.record_text for row in records.collect()} == {"first", "second"}


def test_header_names_are_normalised_and_mapped_by_priority(spark):
    header = '\ufefftrip_id, Ride-ID ,RIDE ID,Durée (s),#,"Fare, net",a__b,e\u0301t'
    headers = parse_headers(spark.createDataFrame([(header,)], "header_line string"))
    mapping = map_fields_to_columns(headers, TRIP_FIELDS).first()
    assert mapping.names == [
        "trip_id",
        "ride_id",
        "ride_id",
        "durée_s",
        "",
        "fare_net",
        "a__b",
        "e_t",
    ]
    assert mapping.positions == [2] + [None] * 12


def test_each_header_alias_maps_only_to_its_own_field(spark):
    expected = {
        name: field.name for field in TRIP_FIELDS for name in field.header_names
    }
    files = spark.createDataFrame(
        [(name.title().replace("_", " "),) for name in expected], "header_line string"
    )
    for header in map_fields_to_columns(parse_headers(files), TRIP_FIELDS).collect():
        assert list(itertools.compress(TRIP_COLUMNS, header.positions)) == [
            expected[header.names[0]]
        ]


@pytest.mark.parametrize(
    ("sql_type", "valid", "invalid"),
    [
        (
            "timestamp_ntz",
            {" 2024-03-10T02:30:00.25 ": datetime(2024, 3, 10, 2, 30, 0, 250_000)},
            [
                "2024",
                "2024-03-10",
                "2024-3-10 02:30:00",
                "2023-02-29 00:00:00",
                "2024-03-10 02:30:00+01:00",
            ],
        ),
        (
            "double",
            {"-71.": -71.0, "+.5e1": 5.0, " 007 ": 7.0},
            ["1,5", "1.5d", "NaN", "inf", "0x1p3", "1\n", "e5"],
        ),
        ("int", {"+3": 3, "-000000001": -1}, ["3.0", "1e1", "0000000001", "٣"]),
    ],
)
def test_strict_cast_accepts_only_supported_formats(spark, sql_type, valid, invalid):
    assert evaluate(
        spark, [*valid, *invalid], strict_cast("text", sql_type)
    ) == valid | dict.fromkeys(invalid)


def test_spreadsheet_timestamps_are_parsed_month_first(spark):
    expected = {
        "3/7/2024 8:05": datetime(2024, 3, 7, 8, 5),
        "13/7/2024 8:05": None,
        "3/7/24 8:05": None,
    }
    assert evaluate(spark, expected, parse_spreadsheet_timestamp("text")) == expected


def test_timetable_times_can_exceed_24_hours(spark):
    expected = {"0:00:01": 1, "25:10:00": 90_600, "7:60:00": None, "7:05": None}
    assert evaluate(spark, expected, parse_timetable_seconds("text")) == expected


def test_sql_string_literals_round_trip(spark):
    texts = ["it's", "back\\slash\\", "\\n", "\n", '"']
    assert spark.sql(
        f"SELECT {sql_string_array(texts)}, {sql_string_array([])}"
    ).first() == (texts, [])
