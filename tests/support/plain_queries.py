"""Expected results for the ZIP archive queries, which SQL cannot express. Each function is named after its query."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import pairwise, product
from operator import itemgetter

from spokehouse.schemas import (
    ROUTE_FIELDS,
    RUN_FIELDS,
    STOP_FIELDS,
    STOP_TIME_FIELDS,
    TRIP_COLUMNS,
    TRIP_FIELDS,
    TRIP_ROWS,
)
from tests.support.plain_dialects import parse_dialect_trips
from tests.support.plain_reader import (
    Member,
    TripArchive,
    select_preferred_per_key,
    chosen_feed_archives,
    chosen_trip_archives,
    feed_archives,
    group_by,
    trip_archives,
)
from tests.support.tables import table_rows

PLANNED_MONTHS = ["202411", "202412"]
PUBLISHED_MONTHS = [
    f"{year}{month:02d}" for year in (2022, 2023, 2024) for month in range(1, 13)
][6:]

_month_key = itemgetter("source_id", "yyyymm")
_snapshot_key = itemgetter("feed_id", "gtfs_snapshot_date")


def _multiset(trips: list[dict]) -> Counter:
    return Counter(map(itemgetter(*TRIP_COLUMNS), trips))


def trips_archive_ingest(data_dir: str) -> list[dict]:
    return [
        trip for archive in chosen_trip_archives(data_dir) for trip in archive.trips
    ]


def trips_dialect_ingest(data_dir: str) -> list[dict]:
    eligible = (
        archive
        for row in table_rows(data_dir, "dialect_archives")
        if (archive := TripArchive(**row)).yyyymm
    )
    return [
        trip
        for archive in select_preferred_per_key(eligible, lambda archive: archive.month)
        for trip in parse_dialect_trips(archive)
    ]


def weekly_warehouse_analytics(data_dir: str) -> list[dict]:
    """Return the expected rows without load IDs, whose values are unspecified."""
    rows, current_loads = [], {}
    for run_date, months in {
        date(2024, 12, 9): ["202410", "202411"],
        date(2025, 1, 6): PLANNED_MONTHS,
    }.items():
        landed = (
            archive
            for archive in trip_archives(data_dir)
            if archive.landed_at.date() <= run_date
        )
        selected = select_preferred_per_key(
            (archive for archive in landed if archive.yyyymm in months),
            lambda archive: archive.month,
        )
        current_loads |= {
            archive.month: (run_date, archive.trips)
            for archive in selected
            if archive.trips
        }
        trip_endpoints = product(
            (trip for _, trips in current_loads.values() for trip in trips),
            ("start", "end"),
        )
        events = [
            (side, trip[f"{side}_station_id"], trip[f"{side}_time"])
            for trip, side in trip_endpoints
        ]
        events = [event for event in events if None not in event]
        flow_metrics = {
            "station_days": len(
                {(station, time.date()) for _, station, time in events}
            ),
            "departures": sum(side == "start" for side, _, _ in events),
        }
        for archive in selected:
            load = {
                "run_date": run_date,
                **archive.month_columns,
                "archive_id": archive.archive_id,
                **flow_metrics,
            }
            finding = (
                "failed_clean"
                if archive.problem
                else "ok" if archive.trips else "empty"
            )
            status = "FAILED" if archive.problem else "SUCCEEDED"
            rows.append(
                load
                | {
                    "status": status,
                    "row_count": len(archive.trips),
                    "finding": finding,
                }
            )
    latest_keys = {(run_date, month) for month, (run_date, _) in current_loads.items()}
    return [
        row
        | {
            "current_rows": row["row_count"]
            * ((row["run_date"], _month_key(row)) in latest_keys)
        }
        for row in rows
    ]


def trips_weekly_append(data_dir: str) -> list[dict]:
    new_trips = [
        trip
        for trip in trips_archive_ingest(data_dir)
        if trip["yyyymm"] in PLANNED_MONTHS
    ]
    return [
        {
            "source_id": source_id,
            "yyyymm": yyyymm,
            "rows_before": sum("load_id" in row for row in rows),
            "rows_added": sum("load_id" not in row for row in rows),
            "rows_after": len(rows),
            "repeated_rides": sum(
                ride_id is not None and count > 1
                for ride_id, count in Counter(row["ride_id"] for row in rows).items()
            ),
        }
        for (source_id, yyyymm), rows in group_by(
            table_rows(data_dir, "trip_history") + new_trips, _month_key
        ).items()
    ]


def trips_backfill(data_dir: str) -> list[dict]:
    loaded_months = set(map(_month_key, table_rows(data_dir, "trip_history")))
    sources = {source_id for source_id, _ in loaded_months} | {
        archive.source_id for archive in trip_archives(data_dir)
    }
    outcomes = {
        archive.month: (
            archive.archive_id,
            archive.problem or "loaded",
            len(archive.trips),
        )
        for archive in chosen_trip_archives(data_dir)
    }
    missing_months = {
        (source_id, yyyymm) for source_id in sources for yyyymm in PUBLISHED_MONTHS
    } - loaded_months
    columns = ["source_id", "yyyymm", "archive_id", "status", "rows_added"]
    return [
        dict(zip(columns, month + outcomes.get(month, (None, "no_archive", 0))))
        for month in missing_months
    ]


def trips_month_reload(data_dir: str) -> list[dict]:
    existing_rows = [
        {name: row[name] for name in TRIP_ROWS.columns}
        for row in table_rows(data_dir, "trip_history")
    ]
    rows_by_month = group_by(existing_rows, _month_key) | group_by(
        trips_archive_ingest(data_dir), _month_key
    )
    return [row for rows in rows_by_month.values() for row in rows]


def trips_ingest_restart(data_dir: str) -> list[dict]:
    return [
        {
            **archive.month_columns,
            "archive_id": archive.archive_id,
            "row_count": len(archive.trips),
            "finished_in_run": 1 if archive.yyyymm < "202401" else 2,
        }
        for archive in chosen_trip_archives(data_dir)
        if archive.trips
    ]


def trips_strict_load(data_dir: str) -> list[dict]:
    return [
        {
            **archive.month_columns,
            "archive_id": archive.archive_id,
            "status": archive.problem
            or ("invalid_value" if None in archive.typed_rows else "loaded"),
            "invalid_records": archive.typed_rows.count(None),
            "rows_loaded": 0 if None in archive.typed_rows else len(archive.trips),
        }
        for archive in chosen_trip_archives(data_dir)
    ]


def trips_raw_union(data_dir: str) -> list[dict]:
    return [
        {
            **archive.month_columns,
            "archive_id": archive.archive_id,
            "member_no": member.number,
            "record_no": record_no,
            "column_names": sorted(set(names)),
            "field_values": [cells[names.index(name)] for name in sorted(set(names))],
        }
        for archive in chosen_trip_archives(data_dir)
        for member in archive.trip_members
        if (names := member.names)
        for record_no, cells in member.well_formed.items()
    ]


def stream_archive_ingest(data_dir: str) -> list[dict]:
    eligible = (
        archive
        for archive in trip_archives(data_dir)
        if archive.yyyymm and not archive.problem
    )
    selected = select_preferred_per_key(eligible, lambda archive: archive.month)
    return [
        trip | {"archive_id": archive.archive_id}
        for archive in selected
        for trip in archive.trips
    ]


def archive_member_listing(data_dir: str) -> list[dict]:
    def classify_member(member: Member) -> str:
        if member.name.endswith("/"):
            return "folder"
        return (
            "junk"
            if member.is_junk
            else "trips" if member.name.lower().endswith(".csv") else "other"
        )

    return [
        {
            "archive_id": archive.archive_id,
            "member_no": member.number,
            "member_name": member.name,
            "size_bytes": len(member.content),
            "kind": classify_member(member),
        }
        for archive in trip_archives(data_dir)
        for member in archive.members
    ]


def archive_check(data_dir: str) -> list[dict]:
    rows = []
    for archive in trip_archives(data_dir):
        record_count = sum(member.record_count for member in archive.trip_members)
        well_formed_count = sum(
            len(member.well_formed) for member in archive.trip_members
        )
        status = (
            archive.problem or ("ok" if record_count else "no_records")
            if archive.yyyymm
            else "stray"
        )
        counts = {
            "trip_members": len(archive.trip_members),
            "records": record_count,
            "malformed": record_count - well_formed_count,
        }
        if status in ("stray", "broken"):
            counts = dict.fromkeys(counts)
        rows.append(
            {
                "archive_id": archive.archive_id,
                "yyyymm": archive.yyyymm,
                "status": status,
                **counts,
            }
        )
    return rows


def archive_reissue_diff(data_dir: str) -> list[dict]:
    eligible = [
        archive
        for archive in trip_archives(data_dir)
        if archive.yyyymm and not archive.problem
    ]
    eligible.sort(key=lambda archive: (archive.landed_at, archive.archive_id))
    rows = []
    for versions in group_by(eligible, lambda archive: archive.month).values():
        for previous, current in pairwise(versions):
            before, after = _multiset(previous.trips), _multiset(current.trips)
            changed_ride_ids = {trip[0] for trip in after - before} & {
                trip[0] for trip in before - after
            }
            rows.append(
                {
                    "archive_id": current.archive_id,
                    "previous_archive_id": previous.archive_id,
                    **current.month_columns,
                    "rows_same": (before & after).total(),
                    "rows_added": (after - before).total(),
                    "rows_removed": (before - after).total(),
                    "rides_changed": len(changed_ride_ids - {None}),
                }
            )
    return rows


def archive_table_reconcile(data_dir: str) -> list[dict]:
    archived = group_by(trips_archive_ingest(data_dir), _month_key)
    loaded = group_by(table_rows(data_dir, "trip_history"), _month_key)
    rows = []
    for month in {*archived, *loaded}:
        latest_loaded_at = max(
            (row["loaded_at"] for row in loaded[month]), default=None
        )
        table_trips = _multiset(
            [row for row in loaded[month] if row["loaded_at"] == latest_loaded_at]
        )
        archive_trips = _multiset(archived[month])
        if table_trips and archive_trips:
            status = "equal" if table_trips == archive_trips else "differs"
        else:
            status = "no_archive_rows" if table_trips else "not_loaded"
        rows.append(
            {
                "source_id": month[0],
                "yyyymm": month[1],
                "archive_rows": archive_trips.total(),
                "table_rows": table_trips.total(),
                "matched_rows": (archive_trips & table_trips).total(),
                "status": status,
            }
        )
    return rows


def header_drift(data_dir: str) -> list[dict]:
    headers = [
        (tuple(member.names), archive)
        for archive in trip_archives(data_dir)
        for member in archive.trip_members
        if archive.yyyymm and member.names
    ]
    return [
        {
            "layout": ",".join(names),
            "members": len(occurrences),
            "sources": len({archive.source_id for _, archive in occurrences}),
            "first_yyyymm": min(archive.yyyymm for _, archive in occurrences),
            "last_yyyymm": max(archive.yyyymm for _, archive in occurrences),
            "missing_fields": [
                field.name
                for field in TRIP_FIELDS
                if not set(field.header_names) & set(names)
            ],
        }
        for names, occurrences in group_by(headers, itemgetter(0)).items()
    ]


def source_header_changes(data_dir: str) -> list[dict]:
    columns_by_month = {
        archive.month: {
            name for member in archive.trip_members for name in member.names or []
        }
        for archive in chosen_trip_archives(data_dir)
    }
    monthly_headers = sorted(
        (month, names) for month, names in columns_by_month.items() if names
    )
    return [
        {
            "source_id": source_id,
            "yyyymm": yyyymm,
            "previous_yyyymm": previous[1],
            "added_columns": sorted(after - before),
            "removed_columns": sorted(before - after),
            "lost_fields": [
                field.name
                for field in TRIP_FIELDS
                if after.isdisjoint(field.header_names)
                and not before.isdisjoint(field.header_names)
            ],
        }
        for (previous, before), ((source_id, yyyymm), after) in pairwise(
            monthly_headers
        )
        if previous[0] == source_id and before != after
    ]


def feed_stops_ingest(data_dir: str) -> list[dict]:
    return [
        row
        for archive in chosen_feed_archives(data_dir)
        for row in archive.rows("stops.txt", STOP_FIELDS)
    ]


def feed_routes_ingest(data_dir: str) -> list[dict]:
    return [
        row
        for archive in chosen_feed_archives(data_dir)
        for row in archive.rows("routes.txt", ROUTE_FIELDS)
    ]


def feed_runs_ingest(data_dir: str) -> list[dict]:
    return [
        row
        for archive in chosen_feed_archives(data_dir)
        for row in archive.rows("trips.txt", RUN_FIELDS)
    ]


def feed_stop_times_ingest(data_dir: str) -> list[dict]:
    selected = chosen_feed_archives(data_dir)
    return [
        row
        for archive in selected
        for row in archive.rows("stop_times.txt", STOP_TIME_FIELDS)
    ]


def feed_member_check(data_dir: str) -> list[dict]:
    rows = []
    for archive in chosen_feed_archives(data_dir):
        for name, fields in (("stops.txt", STOP_FIELDS), ("routes.txt", ROUTE_FIELDS)):
            result = {
                "found_as": None,
                "status": "broken" if archive.is_broken else "missing",
                "absent_columns": None,
            }
            if member := archive.top_level.get(name):
                missing_columns = [
                    field.name
                    for field in fields
                    if field.name not in (member.names or [])
                ]
                status = "no_id_column" if fields[0].name in missing_columns else "ok"
                result = {
                    "found_as": member.name,
                    "status": status,
                    "absent_columns": missing_columns,
                }
            rows.append(
                {
                    **archive.snapshot_columns,
                    "member": name,
                    "archive_id": archive.archive_id,
                    **result,
                }
            )
    return rows


def feed_extra_members_load(data_dir: str) -> list[dict]:
    eligible = (archive for archive in feed_archives(data_dir) if not archive.is_broken)
    return [
        {
            **archive.snapshot_columns,
            "member": name,
            "record_no": record_no,
            "column_names": member.names,
            "field_values": cells,
        }
        for archive in select_preferred_per_key(
            eligible, lambda archive: archive.feed_id
        )
        for name, member in archive.top_level.items()
        if name.endswith(".txt") and name not in ("stops.txt", "routes.txt")
        for record_no, cells in member.well_formed.items()
    ]


def feed_snapshot_reload(data_dir: str) -> list[dict]:
    rows = []
    for entity, ingested_rows in (
        ("stop", feed_stops_ingest(data_dir)),
        ("route", feed_routes_ingest(data_dir)),
    ):
        existing, incoming = group_by(
            table_rows(data_dir, f"{entity}_history"), _snapshot_key
        ), group_by(ingested_rows, _snapshot_key)
        rows += [
            {
                "table_name": f"{entity}s",
                "feed_id": snapshot[0],
                "gtfs_snapshot_date": snapshot[1],
                "action": (
                    "kept"
                    if snapshot not in incoming
                    else "replaced" if snapshot in existing else "added"
                ),
                "row_count": len(snapshot_rows),
                "id_count": len(
                    {row[f"{entity}_id"] for row in snapshot_rows} - {None}
                ),
            }
            for snapshot, snapshot_rows in (existing | incoming).items()
        ]
    return rows


def stream_feed_current_stops(data_dir: str) -> list[dict]:
    stops = {
        archive.archive_id: archive.rows("stops.txt", STOP_FIELDS)
        for archive in feed_archives(data_dir)
    }
    eligible = (
        archive for archive in feed_archives(data_dir) if stops[archive.archive_id]
    )
    selected_ids = [
        archive.archive_id
        for archive in select_preferred_per_key(
            eligible, lambda archive: archive.feed_id
        )
    ]
    return [
        stop | {"archive_id": archive_id}
        for archive_id in selected_ids
        for stop in stops[archive_id]
    ]


def weekly_run(data_dir: str) -> list[dict]:
    run_date = date(2025, 1, 6)
    trips_per_month = Counter(trip["yyyymm"] for trip in trips_archive_ingest(data_dir))
    counts = [("trips", month, trips_per_month[month]) for month in PLANNED_MONTHS]
    for table, rows in (
        ("stops", feed_stops_ingest(data_dir)),
        ("routes", feed_routes_ingest(data_dir)),
    ):
        counts.append(
            (
                table,
                str(run_date),
                sum(row["gtfs_snapshot_date"] == run_date for row in rows),
            )
        )
    return [
        dict(zip(["table_name", "partition_value", "row_count"], count))
        for count in counts
    ]
