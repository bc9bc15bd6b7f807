"""Column expressions for the trip schema.

Trip times are wall-clock times. They are never converted to instants, so results do not depend on the
session time zone or its daylight saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.geo import distance_m, is_usable


def rider_class() -> Column:
    """Normalise source-specific ``member_type`` values to ``member``, ``casual`` or ``unknown``."""
    return F.expr(
        """CASE WHEN lower(trim(member_type)) IN ('member', 'subscriber') THEN 'member'
                WHEN lower(trim(member_type)) IN ('casual', 'customer') THEN 'casual'
                ELSE 'unknown' END"""
    )


def exact_duration_s() -> Column:
    """Return the duration in seconds as a decimal, for sums that must not depend on row order."""
    return F.expr("CAST(end_time - start_time AS decimal(20, 6))")


def duration_s() -> Column:
    """Return the duration in fractional seconds."""
    return F.expr("((end_time - start_time) div INTERVAL 1 MICROSECOND) / 1e6")


def has_valid_duration() -> Column:
    """Return whether the duration is positive and at most 24 hours."""
    return F.expr(
        "end_time > start_time AND end_time - start_time <= INTERVAL 24 HOURS"
    )


def has_both_positions() -> Column:
    return is_usable("start_lat", "start_lng") & is_usable("end_lat", "end_lng")


def trip_distance_m() -> Column:
    """Return the straight-line distance in metres between the trip's start and end coordinates."""
    return distance_m("start_lat", "start_lng", "end_lat", "end_lng")


def hour_start(timestamp: str) -> Column:
    """Truncate a wall-clock timestamp to the hour."""
    return F.expr(
        f"CAST(CAST({timestamp} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )


def second_of_day(timestamp: str) -> Column:
    """Convert a wall-clock timestamp to fractional seconds since midnight."""
    return F.expr(
        f"double(CAST({timestamp} - CAST(date({timestamp}) AS timestamp_ntz) AS decimal(11, 6)))"
    )


def explode_trip_sides(*attributes: str) -> Column:
    """Unpivot each trip into start and end rows with ``side`` and its attributes, such as ``station_id`` or ``lat``.

    Spark does not prune the inputs of a generator, so every attribute named here is read from storage.
    """
    stack_rows = (
        ", ".join([f"'{side}'", *(f"{side}_{name}" for name in attributes)])
        for side in ("start", "end")
    )
    return F.expr(
        f"stack(2, {', '.join(stack_rows)}) AS (side, {', '.join(attributes)})"
    )
