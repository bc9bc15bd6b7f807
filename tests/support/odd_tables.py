"""Small input tables covering edge cases: ties, nulls, boundary values and corrupt files.

All data is synthetic, including the deliberately corrupted text and archives.
"""

from __future__ import annotations

import math
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

from spokehouse.sources.tables import WEEKDAYS
from tests.support.tables import add_rows, make_zip

# Each layout is a header and one type code per column: (i)d, (s)tring, (t)imestamp, (c)lock time, (n)umber,
# integer (k), (r)ider type or (m)ixed.
TRIP_LAYOUTS = [
    (
        "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
        "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual",
        "isttsisinnnnr",
    ),
    (
        '\ufeff"tripduration","starttime","stoptime","start station id","Start Station Latitude",usertype',
        "kttinr",
    ),
    (
        'Trip ID;Bike Type;Start Time;Stop Time;"Fare; net, gross";End Longitude;Member Type',
        "isttnnr",
    ),
    (
        ' Ride-ID ,trip_id,Started At:,start_time,End-Time,END TIME,Durée (s),#,,"say ""hi"""',
        "iittttkmms",
    ),
    ("end_time,start_time,trip_id", "tti"),
    ("trip_id,start_time,end_time", "itt"),
    ("trip_id,Start date,Cafe\u0301__no²", "itm"),
    ("ride_id", "i"),
]
HEADLESS_LAYOUTS = [("", "ii"), ("\ufeff", "i"), ('"ride_id"x,started_at', "it")]
STOP_LAYOUTS = [
    ("stop_id,stop_name,stop_lat,stop_lon,location_type,parent_station", "isnnki"),
    ("\ufeffStop Lon;STOP_ID;stop_id;zone", "niim"),
    ("stop_name,stop_lat", "sn"),
]
ROUTE_LAYOUTS = [
    ("route_id,agency_id,route_short_name,route_long_name,route_type", "iiisk"),
    ('"Route Type",route_id', "ki"),
    ('"route_id,agency_id', "ii"),
]
RUN_LAYOUTS = [("route_id,service_id,trip_id,direction_id", "iiik"), ("route_id", "i")]
STOP_TIME_LAYOUTS = [
    ("trip_id,arrival_time,departure_time,stop_id,stop_sequence", "iccik")
]

IDS = [
    "7",
    "07",
    "7 ",
    "a",
    "A",
    "B",
    "é",
    "\U0001f6b2",
    "～",
    "1",
    "12",
    "23",
    "3",
    "1:2",
]
NAMES = [
    "Elm St",
    " elm st ",
    "ELM ST",
    "Elm  St",
    "Quay, North",
    'The "Mill"',
    "Åsen",
    "åsen",
    "",
    "  ",
    None,
]
RIDERS = ["member", "Subscriber", " CASUAL ", "customer", "staff", "\tmember", "", None]
MONTHS = [
    "202212",
    "202301",
    "202312",
    "202401",
    "202403",
    "202408",
    "202409",
    "202410",
    "202411",
    "202412",
]

_VALID_CELLS = {
    "i": [*IDS, "", '""'],
    "s": [
        "Elm St",
        " padded ",
        '"Quay, N; E"',
        '"The ""Mill"""',
        '5" wheel',
        '"two\nlines"',
        '"a\r\n\r\nb"',
        "",
    ],
    "t": [
        "2024-03-10 02:30:00",
        "2024-11-03T01:30:00.5",
        " 2024-02-29 23:59:59.999999 ",
        '"2023-01-01 00:00:00"',
        "2011-01-01 00:00:00",
        "2010-12-31 23:59:59.999999",
        "",
        "  ",
    ],
    "n": ["42.35", "-71.", "+.5", "1e2", " 0 ", "-0.0", "007.5", "400", "", " "],
    "k": ["0", "1", " 3 ", "+2", "-1", "123456789", ""],
    "c": ["7:05:00", "25:00:59", " 00:00:00 ", ""],
    "r": ["member", "Customer", ""],
}
_INVALID_CELLS = {
    "i": ['"7"x', '"a" '],
    "s": [
        '"x"y,"z"',
        "x" * 12_000,
        '"' + 'long, ""text"" ' * 2000 + '"',
        "lone\rreturn",
    ],
    "t": [
        "3/7/2024 8:05",
        " 12/31/2010 23:59:59",
        "03/07/2024 08:05:09",
        "13/1/2024 8:05",
        "2/30/2024 8:05",
        "3/7/2024 24:00",
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00",
        "2024-01-01 10:00:00.1234567",
        "2024-01-01 10:00:00Z",
        "2024-01-01",
        '"2024-01-01 10:00:00\n"',
        "\\N",
    ],
    "n": [
        "\\N",
        " NULL ",
        "null",
        '"42,35"',
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        ".",
        "1e",
        "٤٢",
        "\t1",
    ],
    "k": ["1.0", "1234567890", "two"],
    "c": ["7:05", "07:60:00", "--:--"],
    "r": ['"member'],
}
_MIXED_COLUMNS = [
    ["true", "FALSE", " True "],
    ["0", "-12", "999999999999999999"],
    ["1", "1234567890123456789"],
    ["1", "0.5", "-1e-3"],
    ["12", "007"],
    ["2024-02-29", "2023-12-31"],
    ["2024-02-30", "2023-12-31"],
    ["2024-02-29", "2024-02-29 10:00:00"],
    ["", " "],
]

# Timestamp columns in the formats export tools produce, with both valid and invalid values.
_NONSTANDARD_TIMESTAMPS = [
    ["3/7/2024 8:05", "12/11/2024 23:59:59", "01/02/2010 00:00", ""],
    [
        "3/7/2024 8:05",
        "3/7/2024 12:05 AM",
        " 3/7/2024 12:05:09.25 PM ",
        "3/7/2024 13:05 PM",
        "3/7/2024 0:05 AM",
    ],
    [
        "3.7.2024 8:05",
        "31.01.2024 08:05:00",
        "30.2.2024 8:05",
        "3.7-2024 8:05",
        "3.7.2024 24:00",
        "3.7.0000 8:05",
    ],
    [
        "3-7-2024 8:05",
        "1-31-2024 8:05",
        "2-29-2024 8:05",
        "13-1-2024 8:05",
        "3-7-2024 8:05Z",
        "3-7-2024 8:05.5",
    ],
    [
        "2024-03-10T02:30:00Z",
        "2024-03-10 02:30:00.123456Z ",
        "2024-03-10 02:30Z",
        "3/7/2024 8:05",
        "noon PM",
        "Z",
    ],
]

# A town, a point on the antimeridian and the North Pole.
_CENTRES = [(42.0, -71.0)] * 4 + [(-16.5, 180.0), (89.997, 0.0)]
_INVALID_POSITIONS = [
    (0.0, 0.0),
    (None, None),
    (42.0, None),
    (90.5, 10.0),
    (42.0, -180.5),
    (math.nan, 1.0),
]


class EdgeCaseTables:
    """Generates edge-case input tables. The output is deterministic for a given seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.places = [self._place() for _ in range(50)] + [(90.0, 5.0), (0.0, 0.001)]

    def write(self, data_dir: Path) -> None:
        files, records = self.unpacked_files()
        runs, stop_times = self.timetable()
        tables = {
            "trip_archives": self.trip_archives(),
            "trip_files": files,
            "trip_records": records,
            "trip_history": self.trip_history(),
            "feed_archives": self.feed_archives(),
            "stop_history": self.stop_history(),
            "route_history": self.route_history(),
            "schedule_trips": runs,
            "schedule_stop_times": stop_times,
            "load_log": self.load_log(),
        }
        tables["schedule_calendar"], tables["schedule_calendar_dates"] = (
            self.calendars()
        )
        tables["dialect_archives"] = self.dialect_archives()
        for name, rows in tables.items():
            self.random.shuffle(rows)
            add_rows(data_dir, name, rows[::2])
            add_rows(data_dir, name, rows[1::2])

    def trip_archives(self) -> list[dict]:
        names = [
            f"{month}-{stem}-tripdata.zip"
            for month in MONTHS
            for stem in ("bikeshare", "bikeshare", "legacy")
        ]
        invalid_names = [
            "202413-bikeshare-tripdata.zip",
            "202411-Bikeshare-tripdata.zip",
            "202411-bikeshare-tripdata.zip\n",
            " 202411-legacy-tripdata.zip",
            "202411-legacy-tripdataxzip",
        ]
        trip_members = [
            "a.csv",
            "a.csv",
            "sub/A.CSV",
            "x__MACOSX/b.csv",
            "._d/é.csv",
            ".csv",
        ]
        ignored_members = [
            "sub/",
            "d.csv/",
            "__MACOSX/._a.csv",
            "sub/__MACOSX/b.csv",
            "sub/._b.csv",
            "notes.txt",
            "inner.zip",
        ]
        deliveries = [(self.pick([1, 1, 2, 3]), self.pick(names)) for _ in range(70)]
        deliveries += [
            (1, "202501-bikeshare-tripdata.zip"),
            (1, "201906-legacy-tripdata.zip"),
        ]
        deliveries += [(self.pick([1, 8]), name) for name in invalid_names]
        contents = [
            self._member(TRIP_LAYOUTS * 3 + HEADLESS_LAYOUTS) for _ in range(24)
        ]
        rows = []
        for archive_id, (source_id, name) in enumerate(deliveries, 1):
            entry_names = self.random.choices(
                trip_members * 3 + ignored_members, k=self.pick([0, 1, 2, 4, 6])
            )
            entries = [(entry_name, self.pick(contents)) for entry_name in entry_names]
            rows.append(
                {
                    "archive_id": archive_id,
                    "source_id": source_id,
                    **self._landed(name, entries),
                }
            )
        return rows

    def feed_archives(self) -> list[dict]:
        days = ["2024-12-02", "2024-12-09", "2024-12-30", "2025-01-06"] * 4 + [
            "2025-02-30",
            "latest",
            "2025-1-6",
        ]
        member_layouts = {
            **dict.fromkeys(["stops.txt", "STOPS.TXT", "gtfs/stops.txt"], STOP_LAYOUTS),
            **dict.fromkeys(["routes.txt", "Routes.txt"], ROUTE_LAYOUTS),
            **dict.fromkeys(
                ["TRIPS.txt", "._stops.txt", "sub/trips.txt", "a.csv"], TRIP_LAYOUTS
            ),
            "trips.txt": RUN_LAYOUTS,
            "stop_times.txt": STOP_TIME_LAYOUTS,
        }
        rows = []
        for archive_id in range(1, 41):
            names = self.random.sample(sorted(member_layouts), self.pick([0, 4, 7, 10]))
            entries = [(name, self._member(member_layouts[name])) for name in names]
            file_columns = self._landed(f"FEED_{self.pick(days)}.zip", entries)
            rows.append(
                {
                    "archive_id": archive_id,
                    "feed_id": self.pick([1, 1, 2, 3, 4, 5, 6]),
                    **file_columns,
                }
            )
        return rows

    def unpacked_files(self) -> tuple[list[dict], list[dict]]:
        files, records = [], []
        layouts = TRIP_LAYOUTS * 4 + HEADLESS_LAYOUTS + [(None, "i"), ('"ride_id', "i")]
        for file_id, (header, type_codes) in enumerate(layouts, 1):
            if file_id != 5:
                month_columns = {
                    "source_id": self.pick([1, 1, 2]),
                    "yyyymm": self.pick(MONTHS[:4]),
                }
                file_columns = {
                    "file_name": "trips.csv",
                    "landed_at": self._landing_time(),
                }
                files.append(
                    {
                        "file_id": file_id,
                        **month_columns,
                        **file_columns,
                        "header_line": header,
                    }
                )
            raw_records = self._records(
                header or "", type_codes, self.pick([0, 30, 60])
            )
            raw_records += ["", None, " "] if raw_records else []
            for record_no, text in enumerate(raw_records, 1):
                records += [
                    {"file_id": file_id, "record_no": record_no, "record_text": text}
                ] * self._copies()
        return files, records

    def trip_history(self) -> list[dict]:
        stations = [*IDS, *IDS[:1] * 8, None, None, None]
        station_names = {
            station: [f"Name {self.random.randrange(22)}" for _ in range(2)]
            for station in stations
        }
        durations = [
            0,
            -60,
            0.5,
            600,
            600,
            900.25,
            1800,
            5400,
            86_400,
            86_400.000001,
            500_000,
        ]
        days = [
            date(2024, 3, 10),
            date(2024, 3, 11),
            date(2024, 10, 28),
            date(2024, 11, 3),
            date(1970, 1, 1),
        ]
        rows = []
        for load_id in range(1, 61):
            load_metadata = {
                "source_id": self.pick([1, 1, 2, 4]),
                "yyyymm": self.pick([*MONTHS[1:-1], "000012", "n/a"]),
                "load_id": load_id,
                "loaded_at": self._landing_time(),
            }
            for _ in range(self.pick([1, 30, 60])):
                start = datetime.combine(self.pick(days), datetime.min.time())
                start += timedelta(
                    minutes=self.random.randrange(0, 1440, 30),
                    microseconds=self.pick([0, 0, 0, 1]),
                )
                end = start + timedelta(seconds=self.pick(durations))
                trip = {
                    "ride_id": self._or_null(
                        self.pick([*IDS, *map(str, range(200))]), 0.3
                    ),
                    "rideable_type": self.pick(
                        ["classic_bike", "electric_bike", "Classic_bike", None]
                    ),
                    "start_time": self._or_null(start),
                    "end_time": self._or_null(end),
                    "member_type": self.pick(RIDERS),
                }
                for side in ("start", "end"):
                    trip[f"{side}_station_id"] = station = self.pick(stations)
                    trip[f"{side}_station_name"] = self.pick(
                        NAMES if station in IDS[:2] else station_names[station]
                    )
                    trip[f"{side}_lat"], trip[f"{side}_lng"] = (
                        (0.0, 0.0) if station == "B" else self._position()
                    )
                trip_or_duplicate = (
                    self.pick(rows) if rows and self._chance(0.2) else trip
                )
                rows += [{**trip_or_duplicate, **load_metadata}] * self._copies()
        return rows

    def stop_history(self) -> list[dict]:
        def make_stop() -> dict:
            lat, lon = self._position()
            return {
                "stop_name": self.pick(NAMES),
                "stop_lat": lat,
                "stop_lon": lon,
                "location_type": self.pick([None, 0, 0, 0, 1, 2, 3, 4]),
                "parent_station": self._or_null(self.pick([*IDS, "gone"]), 0.3),
            }

        return self._snapshots("stop_id", make_stop)

    def route_history(self) -> list[dict]:
        def make_route() -> dict:
            string_columns = ("agency_id", "route_short_name", "route_long_name")
            return {
                **{name: self.pick(["1", "01", None]) for name in string_columns},
                "route_type": self.pick([3, None]),
            }

        return self._snapshots("route_id", make_route)

    def timetable(self) -> tuple[list[dict], list[dict]]:
        runs, stop_times = [], []
        malformed_times = [
            None,
            "--:--",
            "7:5:00",
            "07:60:00",
            " 7:05:00",
            "107:05:00",
            "7:05:00\n",
        ]
        for feed_id in (1, 2, 3, 9):
            for route_id in [*self.random.sample(IDS, 6), None]:
                stops = self.random.sample(
                    [*IDS, "elsewhere", None], self.pick([2, 3, 4])
                )
                for _ in range(25):
                    run = {
                        "feed_id": feed_id,
                        "trip_id": self._or_null(f"T{self.random.randrange(9000)}"),
                    }
                    for service_id in self.random.sample(
                        ["weekday", "weekend", None], self.pick([1, 1, 2])
                    ):
                        foreign_keys = {"route_id": route_id, "service_id": service_id}
                        runs += [
                            {
                                **run,
                                **foreign_keys,
                                "direction_id": self.pick(["0", None]),
                            }
                        ] * self._copies()
                    minute = self.random.randrange(0, 1500, 5)
                    for sequence, stop_id in enumerate(stops[:: self.pick([1, -1])], 8):
                        minute += self.pick([0, 2, 5])
                        arrival, departure = (
                            (
                                self.pick(malformed_times)
                                if self._chance(0.08)
                                else f"{minute // 60}:{minute % 60:02d}:{second}"
                            )
                            for second in ("00", "30")
                        )
                        stop_time = {
                            "stop_sequence": str(sequence),
                            "arrival_time": arrival,
                            "departure_time": departure,
                        }
                        stop_times += [
                            {**run, "stop_id": stop_id, **stop_time}
                        ] * self._copies()
        return runs, stop_times

    def calendars(self) -> tuple[list[dict], list[dict]]:
        days = [
            "20240301",
            "20240310",
            " 20240311 ",
            "20240415",
            "20241028",
            "20241105",
        ] * 3
        days += ["20230229", "2024310", "2024-03-10", "\t20240310", None]
        services = [
            (feed_id, name)
            for feed_id in (1, 2, 3, 5)
            for name in ("weekday", "weekend", "Weekday", None)
        ]
        periods, exceptions = [], []
        for feed_id, service_id in services * 3:
            service = {"feed_id": feed_id, "service_id": service_id}
            flags = {
                day: self.pick(["1", "1", " 1 ", "0", "01", "Y", None])
                for day in WEEKDAYS
            }
            periods += [
                service
                | flags
                | {"start_date": self.pick(days), "end_date": self.pick(days)}
            ] * self._copies()
            for exception_type in self.random.choices(
                ["1", "1", " 1", "2", "2 ", "3", None], k=3
            ):
                exceptions += [
                    service
                    | {"date": self.pick(days), "exception_type": exception_type}
                ] * self._copies()
        long_period = {
            "feed_id": 5,
            "service_id": "x",
            "sunday": "1",
            "start_date": "19991231",
            "end_date": "20250101",
        }
        return [*periods, long_period], exceptions

    def dialect_archives(self) -> list[dict]:
        rows = []
        for archive_id in range(1, 41):
            entries = [
                (f"{number}.csv", self._export())
                for number in range(self.pick([0, 1, 2, 4]))
            ]
            file_columns = self._landed(
                f"{self.pick([*MONTHS, '202413'])}-legacy-tripdata.zip", entries
            )
            rows.append(
                {
                    "archive_id": archive_id,
                    "source_id": self.pick([1, 2, 3, 4]),
                    **file_columns,
                }
            )
        return rows

    def _export(self) -> bytes:
        separator = self.pick(",;\t|")
        timestamp_pools = self.random.choices(_NONSTANDARD_TIMESTAMPS, k=2)
        station_names = [
            "Elm St",
            "a,b",
            "a;b|c",
            '"x,;\t|y"',
            '"two\nlines"',
            '5" wheel',
            "",
        ]
        pools = [
            IDS,
            *timestamp_pools,
            station_names,
            ["42.35", '"42,35"', "-,5e1", "1,2,3", ""],
        ]
        names = self.pick(
            [['"Trip ID"', "Start-Time", "ENDED AT", "start_station", "end_lat"]] * 3
            + [["ride_id"]]
        )
        preamble_lines = [
            "Trips, all docks; by start_time",
            'ride_id,"trip_id',
            "ride_id;note",
            "",
        ]
        lines = [
            *self.random.sample(preamble_lines, self.pick([0, 0, 2])),
            separator.join(names),
        ] * self._chance(0.8)
        lines += [
            separator.join(map(self.pick, pools)) for _ in range(self.pick([0, 6, 40]))
        ]
        return (self.pick(["", "﻿"]) + self.pick(["\n", "\r\n"]).join(lines)).encode()

    def load_log(self) -> list[dict]:
        uris = [
            "gs://lake/trips/yyyymm=202401/trips_202401.parquet",
            "gs://lake/yyyymm=1/gtfs_snapshot_date=a=b/feed_stops.parquet",
            "gs://lake/xyyyymm=1/yyyymm=/feed_routes_2.parquet",
            "gs://yyyymm=1/trips_/yyyymm=2",
            "gs://lake//line\nbreak/yyyymm=3/",
            "gs://trips_bucket",
            "gs:///Trips_1",
            "gs://",
            "GS://lake/trips_1",
            "file:///trips_1",
            "",
        ]
        gap_seconds = [0, 300, 300, 300, 1800, 1800.000001, 86_400]
        rows = []
        last_started_at = dict.fromkeys(uris, datetime(2024, 9, 29, 23, 0))
        for load_id in self.random.sample(range(10, 200), 150):
            uri = self.pick(uris)
            last_started_at[uri] += timedelta(
                seconds=self.pick(gap_seconds), days=self.pick([0] * 9 + [45])
            )
            rows.append(
                {
                    "load_id": load_id,
                    self.pick(["source_id", "feed_id"]): 1,
                    "started_at": last_started_at[uri],
                    "uri": uri,
                    "dataset": self.pick(["transport", "a.b", "a.b.c", "", None]),
                    "status": self.pick(
                        ["SUCCEEDED", "FAILED", "FAILED", "RUNNING", "succeeded", None]
                    ),
                }
            )
        return [
            *rows,
            {"load_id": 500, "started_at": datetime(2022, 7, 31), "uri": uris[0]},
        ]

    def _snapshots(self, id_column: str, make_attributes) -> list[dict]:
        days = [
            date(2024, 1, 1),
            date(2024, 3, 11),
            date(2024, 6, 3),
            date(2024, 11, 4),
            date(2024, 12, 2),
        ]
        rows = []
        for feed_id in (1, 2, 3, 4):
            versions = {
                entity_id: [make_attributes(), make_attributes()]
                for entity_id in [*IDS, None]
            }
            for day in sorted(self.random.sample(days, 4)):
                snapshot = {"feed_id": feed_id, "gtfs_snapshot_date": day}
                for entity_id in (
                    [None]
                    if self._chance(0.1)
                    else self.random.sample(list(versions), 13)
                ):
                    for version in self.pick([[0], [0], [0], [0, 0], [1], [0, 1]]):
                        rows.append(
                            {
                                **snapshot,
                                id_column: entity_id,
                                **versions[entity_id][version],
                            }
                        )
        return rows

    def _records(self, header: str, type_codes: str, count: int) -> list[str]:
        separator = ";" if header.count(";") > header.count(",") else ","
        valid_pools = [
            _VALID_CELLS.get(code) or self.pick(_MIXED_COLUMNS) for code in type_codes
        ]
        error_rate = self.pick([0, 0.1])
        records = []
        for _ in range(count):
            pools = (
                _INVALID_CELLS.get(code, valid) if self._chance(error_rate) else valid
                for code, valid in zip(type_codes, valid_pools)
            )
            cells = [self.pick(pool) for pool in pools]
            if self._chance(error_rate):
                cells = self.pick([cells[1:], [*cells, ""], [header]])
            records += [separator.join(cells)] * self._copies()
        return records

    def _member(self, layouts: list[tuple[str, str]]) -> bytes:
        header, type_codes = self.pick(layouts)
        lines = [
            text.encode()
            for text in [
                header,
                *self._records(header, type_codes, self.pick([0, 8, 8, 20])),
            ]
        ]
        for extra_line in (
            b"",
            "Montréal".encode("latin-1") + b"," * (len(type_codes) - 1),
        ):
            if self._chance(0.3):
                lines.insert(self.random.randrange(len(lines) + 1), extra_line)
        line_end = self.pick([b"\n", b"\r\n"])
        return line_end.join(lines) + self.pick([b"", line_end])

    def _landed(self, name: str, entries: list[tuple[str, bytes]]) -> dict:
        content = make_zip(*entries)
        if self._chance(0.15):
            uncompressed = make_zip(
                *entries, ("z.md", "intact"), compression=zipfile.ZIP_STORED
            )
            bad_checksum = uncompressed.replace(b"intact", b"edited")
            content = self.pick(
                [b"", b"<html>not found</html>", content[:-9], bad_checksum]
            )
        return {
            "file_name": name,
            "landed_at": self._landing_time(),
            "file_bytes": content,
        }

    def _landing_time(self) -> datetime:
        return datetime(2024, 12, self.pick([1, 10, 10, 20]))

    def _place(self) -> tuple[float, float]:
        lat, lng = self.pick(_CENTRES)
        lng += self.random.uniform(-1, 1) * (180 if lat > 89 else 0.012)
        return lat + self.random.uniform(-0.003, 0.003), (lng + 180) % 360 - 180

    def _position(self) -> tuple[float | None, float | None]:
        return self.pick(_INVALID_POSITIONS if self._chance(0.1) else self.places)

    def _copies(self) -> int:
        return self.pick([1] * 8 + [2, 3])

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _or_null(self, value, probability: float = 0.05):
        return None if self._chance(probability) else value
