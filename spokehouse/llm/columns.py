"""Column helpers that let operators accept any DataFrame without column name collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def sanitise_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once even if ``fn`` references it for each array element."""
    return F.transform(F.array(value), fn)[0]


def count_at_most(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements ``<= value`` in an ascending array of up to ``max_length`` elements using binary search."""
    steps = F.lit([1 << bit for bit in range(max_length.bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(sorted_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )


def pack_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working columns beside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace any columns of the same name."""
    passthrough_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in map(str.lower, result_cols)
    )
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *map(column, result_cols),
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any of the same name. Downstream filters do not re-evaluate it."""
    fields = F.inline(F.array(struct_expr))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(column(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )
