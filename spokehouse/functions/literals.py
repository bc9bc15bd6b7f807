"""Helpers for rendering Python values as SQL literals."""

from __future__ import annotations

from collections.abc import Iterable


def sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_string_array(values: Iterable[str]) -> str:
    """Return an ``array<string>`` literal, cast explicitly so that an empty array keeps its type."""
    return f"CAST(array({', '.join(map(sql_string, values))}) AS array<string>)"
