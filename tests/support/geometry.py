"""Reference great-circle distances based on unit-vector chord length, independent of the library's formula."""

from __future__ import annotations

import math
from collections.abc import Sequence


def is_valid_position(lat: float | None, lng: float | None) -> bool:
    return (
        None not in (lat, lng)
        and abs(lat) <= 90
        and abs(lng) <= 180
        and (lat, lng) != (0, 0)
    )


def metres_between(start: Sequence[float], end: Sequence[float]) -> float:
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(_unit_vector(start), _unit_vector(end)) / 2))
    )


def _unit_vector(position: Sequence[float]) -> tuple[float, float, float]:
    lat, lng = map(math.radians, position)
    return math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)
