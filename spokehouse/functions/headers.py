"""Expressions for normalising header names and mapping source columns to schema fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.literals import sql_string_array
from spokehouse.schemas import Field


def normalise_names(raw_names: str) -> Column:
    """Lowercase each name, replace each run of non-word characters with ``_``, and strip leading and trailing ``_``."""
    return F.expr(
        rf"transform({raw_names}, name -> btrim(regexp_replace(lower(name), r'[^\pL\pN_]+', '_'), '_'))"
    )


def mapped_positions(names: str, fields: tuple[Field, ...]) -> Column:
    """Return, per field, the 1-based position of the first column with its highest-priority matching name, or null."""
    return F.expr(
        f"""transform(array({", ".join(sql_string_array(field.header_names) for field in fields)}), accepted ->
                int(get(array_remove(transform(accepted, name -> array_position({names}, name)), 0), 0)))"""
    )


def unmapped_fields(names: str, fields: tuple[Field, ...]) -> Column:
    """Return the fields that have no matching header column, in schema order."""
    checks = (
        f"IF(arrays_overlap({names}, {sql_string_array(field.header_names)}), NULL, '{field.name}')"
        for field in fields
    )
    return F.expr(f"array_compact(array({', '.join(checks)}))")
