"""Determine which months a run processes."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.literals import sql_string_array
from spokehouse.sources.tables import read_table

DEFAULT_START_MONTH = "202301"
DEFAULT_MAX_MONTHS = 2

# Fixed dates for the built-in queries: their run date and the earliest published month.
RUN_DATE = date(2025, 1, 6)
FIRST_PUBLISHED_MONTH = "202207"


@dataclass(frozen=True)
class RunSettings:
    """Date range settings for one run. The run date is required so that a rerun plans the same months."""

    run_date: date
    start_month: str = DEFAULT_START_MONTH
    max_months: int | None = DEFAULT_MAX_MONTHS

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", self.start_month):
            raise ValueError(
                f"the start month must be YYYYMM, not {self.start_month!r}"
            )
        if self.max_months is not None and self.max_months < 1:
            raise ValueError("the month limit must be at least 1")

    @property
    def months(self) -> list[str]:
        """The latest complete months from ``start_month`` onwards, up to ``max_months``, oldest first."""
        start_index = (
            int(self.start_month) // 100 * 12 + int(self.start_month) % 100 - 1
        )
        current_index = self.run_date.year * 12 + self.run_date.month - 1
        if self.max_months is not None:
            start_index = max(start_index, current_index - self.max_months)
        return [
            f"{index // 12:04d}{index % 12 + 1:02d}"
            for index in range(start_index, current_index)
        ]


def build_source_months(sources: DataFrame, months: list[str]) -> DataFrame:
    """Return one row per distinct ``source_id`` and month."""
    return (
        sources.select("source_id")
        .distinct()
        .selectExpr("source_id", f"explode({sql_string_array(months)}) AS yyyymm")
    )


def plan_months(runs: DataFrame) -> DataFrame:
    """Compute :attr:`RunSettings.months` for each row of ``run_date``, ``start_yyyymm`` and ``max_months``.

    A null ``max_months`` means no limit. Adds ``yyyymm`` and its 1-based ``position``, oldest month first.
    Runs with no months to process produce no rows.
    """
    runs_with_bounds = runs.selectExpr(
        "*",
        "add_months(trunc(run_date, 'month'), -1) AS last_month",
        """greatest(make_date(left(start_yyyymm, 4), right(start_yyyymm, 2), 1),
                    add_months(trunc(run_date, 'month'), -max_months)) AS first_month""",
    )
    planned_months = runs_with_bounds.selectExpr(
        "*",
        "posexplode(IF(first_month <= last_month, sequence(first_month, last_month, INTERVAL 1 MONTH), NULL))",
    )
    return planned_months.selectExpr(
        *runs.columns, "date_format(col, 'yyyyMM') AS yyyymm", "pos + 1 AS position"
    )


def month_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the months for each logged run date under three settings: default, two-year backfill and late start."""
    settings = F.expr(
        f"""stack(3, '{DEFAULT_START_MONTH}', {DEFAULT_MAX_MONTHS}, '{FIRST_PUBLISHED_MONTH}', 24, '202410', 2)
            AS (start_yyyymm, max_months)"""
    )
    run_dates = (
        read_table(spark, data_dir, "load_log")
        .selectExpr("date(started_at) AS run_date")
        .distinct()
    )
    return plan_months(run_dates.select("run_date", settings))
