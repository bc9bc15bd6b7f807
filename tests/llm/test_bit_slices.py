"""Test bit-sliced search against a brute-force reference."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from spokehouse.llm.bit_slices import BitSlicedIndex, quantise
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id bigint, vector array<bigint>"


def search(
    spark, rows: list[tuple], queries: list[tuple], k: int, block_values: int = 600
) -> list[tuple]:
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA), "score", "batch")
    index = BitSlicedIndex.build(df, "vec_id", "vector", block_values)
    return sorted(
        index.search(
            spark.createDataFrame(queries, SCHEMA), "vec_id", "vector", k, 4
        ).collect()
    )


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    expected = []
    for query_id, weights in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(weights, vector)), key)
            for key, vector in rows
            if key != query_id
        )
        expected += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(scored[:k], 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize(
    ("largest", "k"), [(0, 3), (1, 5), (300, 5), (300, 400), (10**9, 1)]
)
def test_scores_and_tie_breaking_match_brute_force(spark, largest, k):
    rng = random.Random(largest)
    rows = [
        (key, [rng.randint(-largest, largest) for _ in range(7)])
        for key in rng.sample(range(-500, 500), 333)
    ]
    assert search(spark, rows, rows[::9], k) == brute_force_top_k(rows, rows[::9], k)


def test_handles_null_duplicate_and_variable_length_vectors(spark):
    valid = [
        (1, []),
        (2, [3]),
        (2, [3]),
        (3, [1, -2, 5]),
        (4, [-7, 0]),
        *((key, [2, 2]) for key in range(5, 90)),
    ]
    invalid = [(None, [9]), (100, None), (101, [9, None])]
    queries = [(1, []), (2, [3]), (3, [1, -2, 5, 8])]
    assert search(
        spark, valid + invalid, queries + invalid + [(2, [4])], 4
    ) == brute_force_top_k(valid, queries, 4)


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], []), ([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_results_without_queries_or_candidates(spark, rows, queries):
    assert search(spark, rows, queries, 5) == []


def test_int64_score_overflow_raises_instead_of_wrapping(spark):
    with pytest.raises(PythonException, match="OverflowError"):
        search(spark, [(1, [2**40])], [(2, [2**40])], 1)


def test_quantise_rounds_down_and_maps_invalid_values_to_null(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, 0.0039, None, math.nan, -math.inf, 1e30],)],
        "vector array<float>",
    )
    assert df.select(quantise(F.col("vector"))).first()[0] == [
        128,
        -1,
        0,
        None,
        None,
        None,
        None,
    ]
