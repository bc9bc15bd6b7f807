"""Test that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from spokehouse.marts import sketches
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.statements import load_statement
from tests.support.compare import as_dicts, assert_same_rows
from tests.support.tables import run_sql

CURRENT_TRIPS = f"({load_statement('current_trips')})"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT yyyymm, count(*) AS row_count,
                  count(DISTINCT (source_id, ride_id)) FILTER (ride_id IS NOT NULL) AS distinct_rides,
                  count(DISTINCT (start_station_id, end_station_id))
                      FILTER (start_station_id IS NOT NULL AND end_station_id IS NOT NULL) AS distinct_pairs
           FROM trip_history GROUP BY ROLLUP (yyyymm) ORDER BY yyyymm NULLS FIRST""",
    )
    estimated = sketches.approx_monthly_distincts(spark, data_dir).orderBy("yyyymm")
    for estimated_row, exact_row in zip(
        as_dicts(estimated), as_dicts(exact), strict=True
    ):
        for exact_column in ("yyyymm", "row_count"):
            assert estimated_row.pop(exact_column) == exact_row.pop(exact_column)
        assert estimated_row == pytest.approx(exact_row, rel=0.05)


def test_incremental_loads_merge_with_stored_sketches(spark, warehouse):
    def add_sketches(month: str, start_id: int, end_id: int) -> None:
        id_exprs = (
            "1 AS source_id",
            "string(id) AS ride_id",
            "'a' AS start_station_id",
            "string(NULL) AS end_station_id",
        )
        sketches.add_month_sketches(
            spark.range(start_id, end_id).selectExpr(f"'{month}' AS yyyymm", *id_exprs),
            warehouse,
        )

    add_sketches("202401", 0, 200_000)
    add_sketches("202402", 100_000, 300_000)
    before_reload = sketches.estimate_distincts(warehouse).orderBy("yyyymm").collect()
    add_sketches("202401", 0, 200_000)
    after_reload = sketches.estimate_distincts(warehouse).orderBy("yyyymm").collect()
    assert [row.distinct_rides for row in before_reload] == pytest.approx(
        [300_000, 200_000, 200_000], rel=0.05
    )
    assert [(row.row_count, row.distinct_pairs) for row in after_reload] == [
        (600_000, 0),
        (400_000, 0),
        (200_000, 0),
    ]
    assert [row.distinct_rides for row in after_reload] == [
        row.distinct_rides for row in before_reload
    ]


def test_estimates_do_not_depend_on_row_order(spark):
    rides = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "string(least(id div 1000, 9)) AS yyyymm",
        "1 AS source_id",
        *(
            f"string(id) AS {name}"
            for name in ("ride_id", "start_station_id", "end_station_id")
        ),
    )
    warehouses = [Warehouse.scratch(spark) for _ in range(2)]
    for warehouse, df in zip(
        warehouses, (rides, rides.sortWithinPartitions("ride_id", ascending=False))
    ):
        sketches.add_month_sketches(df, warehouse)
    assert_same_rows(*map(sketches.estimate_distincts, warehouses))


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT yyyymm, rider_class, list(duration_s ORDER BY duration_s) AS durations
            FROM {CURRENT_TRIPS} WHERE duration_s > 0 GROUP BY ALL ORDER BY yyyymm, rider_class""",
    )
    estimated = (
        sketches.approx_duration_quantiles(spark, data_dir)
        .orderBy("yyyymm", "rider_class")
        .collect()
    )
    for row, durations in zip(estimated, exact["durations"].to_pylist(), strict=True):
        assert row.trips == len(durations)
        for quantile, estimate in (
            (0.5, row.p50_s),
            (0.9, row.p90_s),
            (0.99, row.p99_s),
        ):
            assert (
                bisect_left(durations, estimate) <= (quantile + 0.005) * row.trips + 1
            )
            assert (
                bisect_right(durations, estimate) >= (quantile - 0.005) * row.trips - 1
            )


def assert_frequent_pairs(actual, exact_counts: dict[tuple, int]) -> None:
    total = sum(exact_counts.values())
    estimates = {
        (start, end): (estimate, reported_total)
        for start, end, estimate, reported_total in actual.collect()
    }
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for pair, (estimate, reported_total) in estimates.items():
        assert reported_total == total
        assert exact_counts[pair] >= 0.001 * total
        assert abs(estimate - exact_counts[pair]) <= max(0.0005 * total, 1)


def test_frequent_pairs_include_all_heavy_hitters_and_no_rare_pairs(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"SELECT start_station_id, end_station_id, count(*) FROM {CURRENT_TRIPS} GROUP BY ALL",
    )
    exact_counts = {
        (start, end): count
        for start, end, count in map(dict.values, as_dicts(exact.drop_null()))
    }
    assert_frequent_pairs(sketches.approx_frequent_pairs(spark, data_dir), exact_counts)


@pytest.mark.parametrize("is_frequent", ["id < 10000", "id >= 390000", "id % 40 = 0"])
def test_frequent_pairs_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, is_frequent
):
    trips = spark.range(0, 400_000, numPartitions=3).selectExpr(
        "'hub' AS start_station_id",
        f"string(IF({is_frequent}, id div 40 % 10, -1 - id)) AS end_station_id",
    )
    exact_counts = {
        ("hub", str(end)): 1000 if end >= 0 else 1 for end in range(-390_000, 10)
    }
    assert_frequent_pairs(sketches.frequent_pairs(trips), exact_counts)
