"""Extraction, header validation and type casting for the members of a transit feed (GTFS) archive."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.literals import sql_string_array
from spokehouse.operators.checkpoints import checkpoint_rows
from spokehouse.operators.harmonize import (
    map_fields_to_columns,
    cast_fields,
    parse_headers,
    split_records,
)
from spokehouse.plans.archives import Workload, choose_feed_archives, with_content
from spokehouse.schemas import FEED_SNAPSHOT_KEY, Field, TableSpec
from spokehouse.sinks.staging import StagedLoad, report_problems, stage
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.archives import (
    explode_records,
    read_blocks,
    read_headers,
    repartition_blocks,
    with_overflow_chunks,
)
from spokehouse.sources.unzip import top_level_members


@dataclass(frozen=True)
class FeedMember:
    """A file in a feed archive, with its fields (id field first) and target table."""

    name: str
    fields: tuple[Field, ...]
    table: TableSpec

    @property
    def id_column(self) -> str:
        return self.fields[0].name


STOPS_MEMBER = FeedMember("stops.txt", schemas.STOP_FIELDS, schemas.STOPS)
ROUTES_MEMBER = FeedMember("routes.txt", schemas.ROUTE_FIELDS, schemas.ROUTES)
RUNS_MEMBER = FeedMember("trips.txt", schemas.RUN_FIELDS, schemas.RUNS)
STOP_TIMES_MEMBER = FeedMember(
    "stop_times.txt", schemas.STOP_TIME_FIELDS, schemas.STOP_TIMES
)
REQUIRED_MEMBERS = (STOPS_MEMBER, ROUTES_MEMBER)
TIMETABLE_MEMBERS = (RUNS_MEMBER, STOP_TIMES_MEMBER)


def member_names_pattern(members: tuple[FeedMember, ...]) -> str:
    """Return a regex that matches any of the members' file names."""
    return "|".join(re.escape(member.name) for member in members)


def unpack_members(
    archives: DataFrame, selected: DataFrame, members: tuple[FeedMember, ...]
) -> DataFrame:
    """Read the members' blocks and parse their headers, checkpointing so each selected archive is opened only once."""
    contents = Workload(selected, "gtfs_snapshot_date").contents(archives)
    blocks = read_blocks(contents, top_level_members(member_names_pattern(members)))
    return checkpoint_rows(parse_headers(repartition_blocks(blocks, together="lane")))


def member_status(headers: DataFrame, members: tuple[FeedMember, ...]) -> DataFrame:
    """Return missing columns and status (``broken``, ``missing``, ``no_id_column``, ``ok``) per archive and member."""
    expected_columns_sql = ", ".join(
        f"'{m.name}', {sql_string_array(field.name for field in m.fields)}"
        for m in members
    )
    member_matches = (
        headers.filter("coalesce(block_no, 0) = 0")
        .selectExpr(
            "*", f"stack({len(members)}, {expected_columns_sql}) AS (member, expected)"
        )
        .groupBy(*FEED_SNAPSHOT_KEY, "archive_id", "intact", "member", "expected")
        .agg(
            F.expr(
                "max(IF(lower(member_name) = member, struct(member_name, names), NULL)) AS found"
            )
        )
    )
    return member_matches.selectExpr(
        *FEED_SNAPSHOT_KEY,
        "member",
        "archive_id",
        "found.member_name AS found_as",
        """CASE WHEN NOT intact THEN 'broken'
                WHEN found IS NULL THEN 'missing'
                WHEN array_contains(found.names, expected[0]) THEN 'ok'
                ELSE 'no_id_column' END AS status""",
        "IF(found IS NULL, NULL, array_except(expected, coalesce(found.names, array()))) AS absent_columns",
    )


def check_members(archives: DataFrame) -> DataFrame:
    """Return the status of the required members in each selected snapshot, based on their headers only."""
    contents = with_content(archives, choose_feed_archives(archives))
    headers = read_headers(
        contents, top_level_members(member_names_pattern(REQUIRED_MEMBERS))
    )
    return member_status(parse_headers(headers), REQUIRED_MEMBERS)


def report_members(
    blocks: DataFrame, members: tuple[FeedMember, ...], warehouse: Warehouse
) -> None:
    """Warn about the members that cannot be loaded."""
    skipped = member_status(blocks, members).filter("status <> 'ok'")
    when_clauses = " ".join(
        f"WHEN '{member.name}' THEN '{member.table.name}'" for member in members
    )
    problems = skipped.selectExpr(
        f"CASE member {when_clauses} END AS table_name",
        "feed_id AS publisher_id",
        "string(gtfs_snapshot_date) AS partition_value",
        "archive_id",
        "status AS problem",
    )
    report_problems(warehouse, problems)


def stage_member(
    blocks: DataFrame, member: FeedMember, warehouse: Warehouse
) -> StagedLoad:
    """Cast and stage a member's records, partitioned by snapshot; malformed and invalid ones are staged as rejected."""
    member_blocks = blocks.filter(
        f"lower(member_name) = '{member.name}' AND array_contains(names, '{member.id_column}')"
    )
    exploded = explode_records(
        map_fields_to_columns(member_blocks, member.fields), keep_empty=True
    )
    records = cast_fields(
        split_records(exploded.filter("record_no IS NOT NULL OR overflow IS NOT NULL")),
        member.fields,
    )
    outcome_sql = "CASE WHEN defect IS NOT NULL THEN 'malformed' WHEN has_invalid_value THEN 'invalid' ELSE 'loaded' END"
    classified = with_overflow_chunks(
        records.selectExpr("*", f"{outcome_sql} AS outcome")
    )
    return stage(
        classified, member.table, warehouse, ["archive_id", "record_no", "piece_no"]
    )
