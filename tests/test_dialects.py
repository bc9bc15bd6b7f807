"""Tests for CSV dialect detection on archive members with known dialects. All data is synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import functions as F

from spokehouse.audits.dialects import csv_dialect_detection, detect_dialects
from spokehouse.ingest.dialects import ingest_any_dialect
from spokehouse.ingest.trip_archives import read_archive_trips
from spokehouse.schemas import TRIP_COLUMNS, TRIPS
from spokehouse.sinks.staging import LOAD_PROBLEMS
from tests.support.deliveries import NOT_A_ZIP, to_sorted_lines, make_trip_archive
from tests.support.plain_dialects import split_header
from tests.support.plain_reader import TripArchive, trip_archives
from tests.support.tables import make_input_df, table_rows, make_zip

DATE_FORMATS = {
    "yyyy-MM-dd HH:mm:ss": "{0:%Y-%m-%d %H:%M:%S}",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]": "{0:%Y-%m-%dT%H:%M:%S.%f}",
    "M/d/yyyy H:mm": "{0.month}/{0.day}/{0.year} {0.hour}:{0:%M}",
    "d/M/yyyy": "{0:%d/%m/%Y}",
    "d.M.yyyy HH:mm": "{0:%d.%m.%Y %H:%M}",
    "yyyyMMdd": "{0:%Y%m%d}",
    None: "{0.minute}.5",
}
QUOTING = [("none", None), ("minimal", '"'), ("all", '"'), ("all", "'")]


def make_csv_text(
    separator: str,
    quoting: str,
    quote: str | None,
    has_header: bool,
    date_format: str | None,
) -> str:
    buffer = io.StringIO()
    quote_mode = csv.QUOTE_ALL if quoting == "all" else csv.QUOTE_MINIMAL
    writer = csv.writer(
        buffer, delimiter=separator, quotechar=quote or '"', quoting=quote_mode
    )
    if has_header:
        writer.writerow(["Id", "Place", "When"])
    for row_id in range(30):
        place = (
            f"Quay{separator} {quote}North{quote}"
            if quote and row_id % 3
            else f"O'Hare {row_id}"
        )
        timestamp = datetime(2024, 3, 1) + timedelta(minutes=1501 * row_id)
        writer.writerow([row_id, place, DATE_FORMATS[date_format].format(timestamp)])
    return buffer.getvalue()


def detect(spark, contents: list[str]):
    archive = make_zip(
        *((f"{index}.csv", content) for index, content in enumerate(contents))
    )
    archives = spark.createDataFrame(
        [(1, archive)], "archive_id bigint, file_bytes binary"
    )
    return detect_dialects(archives).orderBy("member_no")


def test_detects_every_dialect_combination(spark):
    combinations = product(",;\t|", QUOTING, [True, False], DATE_FORMATS)
    dialects = [
        (separator, *quoting, has_header, pattern)
        for separator, quoting, has_header, pattern in combinations
    ]
    detected = detect(spark, [make_csv_text(*dialect) for dialect in dialects]).filter(
        "column_count = 3 AND consistency = 1"
    )
    assert (
        detected.select(
            "separator", "quoting", "quote_char", "has_header", "date_format"
        ).collect()
        == dialects
    )


def test_detection_handles_edge_cases(spark):
    expected = {
        "lat;lng;Fare, net\n42,3;-71,1;2\n42;-71,2;3,5\n42,1;-71,5;3,5\n": (
            ";",
            True,
            3,
        ),
        "name\nElm St, North\nQuay\n": (None, True, 1),
        "classic,member\nelectric,member\n": (",", False, 2),
        "\ufeffid,name\n": (",", True, 2),
        "a,b\n1,2\n3\n4,5\n6,7,8\n": (",", True, 2),
    }
    detected = detect(spark, [*expected, ""]).select(
        "separator", "has_header", "column_count"
    )
    assert detected.collect() == list(expected.values())


def test_infers_separator_from_full_records_and_header_by_column_comparison(spark):
    expected = {
        'id,note\n1,"a,b\nc,d,e\nf,g,h"\n2,"i,j\nk,l,m"\n': (
            ",",
            "minimal",
            True,
            2,
            0,
        ),
        "Trips in March\nid,name\n1,a\n2,b\n": (",", "none", True, 2, 1),
        "42,3;-71,1\n42,4;-71,2\n": (";", "none", False, 2, 0),
        "station,2023,2024\nElm,10,12\nQuay,7,9\n": (",", "none", True, 3, 0),
        "station,2023,2024\nElm,1510,1712\nQuay,2407,1999\n": (",", "none", True, 3, 0),
        "Mill,5,2024\nElm,10,1712\nQuay,7,1999\n": (",", "none", False, 3, 0),
    }
    detected = detect(spark, list(expected)).select(
        "separator", "quoting", "has_header", "column_count", "title_lines"
    )
    assert detected.collect() == list(expected.values())


def test_infers_valid_date_format_per_column(spark):
    samples = {
        "yyyyMMdd": ["20240301", "20240302"],
        "M/d/yyyy H:mm": ["3/7/2024 8:05", "3/17/2024 18:05"],
        "d/M/yyyy HH:mm[:ss]": ["03/07/2024 08:05", "17/03/2024 18:05:09"],
        "yyyy-MM-dd'T'HH:mm:ssXXX": [
            "2024-03-07T08:05:00Z",
            "2024-03-07T08:05:00+01:00",
        ],
        "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS][XX]": [
            "2024-03-07 08:05:00.25-0500",
            "2024-03-07 08:05:00",
        ],
        "M/d/yyyy h:mm:ss a": ["3/7/2024 8:05:00 PM", "3/7/2024 12:05:00 AM"],
    }
    detected = detect(
        spark, ["\n".join(map(",".join, zip(["12345678"] * 2, *samples.values())))]
    ).first()
    assert detected.date_formats == list(enumerate(samples, 2))
    parsed = (
        F.try_to_timestamp(F.lit(text), F.lit(pattern))
        for pattern, texts in samples.items()
        for text in texts
    )
    assert None not in list(spark.range(1).select(*parsed).first())


def test_every_dialect_loads_same_trips_as_standard_csv(spark, warehouse):
    def make_lines(separator: str, time_format: str, decimal_sep: str) -> list[str]:
        timestamps = (datetime(2024, 3, day, 8 + day, 5) for day in (1, 4, 13))
        records = (
            [
                str(ts.day),
                f"{ts:{time_format}}",
                f'"Quay{separator}\nN"',
                f'"42{decimal_sep}5"',
            ]
            for ts in timestamps
        )
        return [
            separator.join(fields)
            for fields in [["Trip ID", "Start Time", "note", "end_lat"], *records]
        ]

    baseline_zip = make_zip(
        ("a.csv", "\n".join(make_lines(",", "%Y-%m-%d %H:%M:%S", ".")))
    )
    tab_lines = make_lines("\t", "%m/%d/%Y %I:%M %p", ".")
    pipe_lines = make_lines("|", "%d.%m.%Y %H:%M", ",")
    contents = [
        make_zip(("a.csv", "\n".join(["Trips, in March", *tab_lines]))),
        make_zip(
            ("b.csv", "\n".join(pipe_lines[3:])), ("a.csv", "\n".join(pipe_lines[:3]))
        ),
        make_zip(("a.csv", "\n".join(pipe_lines[1:]))),
        make_zip(("a.txt", "")),
        NOT_A_ZIP,
    ]
    archives = [
        make_trip_archive(index, index, "202403", content)
        for index, content in enumerate(contents)
    ]
    assert ingest_any_dialect(
        make_input_df(spark, "dialect_archives", archives), warehouse
    ).rows_by_partition == {"202403": 6}
    baseline_archives = make_input_df(
        spark, "trip_archives", [make_trip_archive(1, 1, "202403", baseline_zip)]
    )
    expected = to_sorted_lines(read_archive_trips(baseline_archives), *TRIP_COLUMNS)
    assert to_sorted_lines(warehouse.table(TRIPS).read(), *TRIP_COLUMNS) == sorted(
        expected * 2
    )
    problems = to_sorted_lines(
        warehouse.table(LOAD_PROBLEMS).read(), "archive_id", "problem"
    )
    assert problems == ["2 no_header", "3 no_csv", "4 broken"]


def test_detected_column_counts_match_reference_reader(spark, sample_dir):
    detected = csv_dialect_detection(spark, sample_dir).filter(
        "landing = 'trip_archives' AND has_header"
    )
    expected = {
        (archive.archive_id, member.number, len(member.names))
        for archive in trip_archives(sample_dir)
        for member in archive.trip_members
        if len(member.well_formed) > member.record_count / 2
    }
    assert expected and expected <= set(
        detected.select("archive_id", "member_no", "column_count").collect()
    )


def test_detected_layouts_match_layouts_inferred_from_known_headers(spark, sample_dir):
    expected = set()
    for archive in (
        TripArchive(**row) for row in table_rows(sample_dir, "dialect_archives")
    ):
        headers = {
            member.number: split_header(member)[0]
            for member in archive.trip_members
            if member.content
        }
        fallback_header = next(filter(None, headers.values()), None)
        for member_no, header in headers.items() if fallback_header else ():
            names, separator = header or fallback_header
            expected.add(
                (
                    archive.archive_id,
                    member_no,
                    separator,
                    header is not None,
                    len(names),
                )
            )
    detected = csv_dialect_detection(spark, sample_dir).filter(
        "landing = 'dialect_archives'"
    )
    layouts = detected.select(
        "archive_id", "member_no", "separator", "has_header", "column_count"
    )
    assert expected and expected <= set(layouts.collect())
