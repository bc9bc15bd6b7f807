"""Test the shared operators against brute-force results on data distributions the sample tables do not cover."""

from __future__ import annotations

import random
import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokehouse.operators.branches import run_in_parallel
from spokehouse.operators.checkpoints import (
    materialize_with_stats,
    materialize_as_parquet,
)
from spokehouse.operators.graphs import (
    connected_components,
    find_roots,
    compute_hop_distances,
    page_rank,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.medians import aggregate_with_median
from spokehouse.operators.ordering import with_previous_row
from spokehouse.workspace import get_checkpoint_dir
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(cramped_spark, how):
    facts = cramped_spark.range(6000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 50, 7)) AS key"
    )
    lookup = cramped_spark.range(60).selectExpr(
        "nullif(id % 40, 5) AS key", "id AS value"
    )
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("partitions", [1, 32])
def test_skewed_key_with_identical_rows_is_split_across_partitions(
    cramped_spark, partitions
):
    facts = cramped_spark.range(0, 3200, numPartitions=partitions).selectExpr(
        "least(id, 0) AS key"
    )
    joined = lookup_join(facts, cramped_spark.range(3).toDF("key"), ["key"])
    cramped_spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        cramped_spark.conf.set("spark.sql.adaptive.enabled", True)
    assert sum(partition_sizes) == 3200
    assert max(partition_sizes) <= 3200 / 3


def test_salting_is_independent_of_row_order_on_task_retry(cramped_spark):
    def get_partition_assignments(id_expr: str) -> dict[int, int]:
        facts = cramped_spark.range(0, 3000, numPartitions=1).selectExpr(
            f"{id_expr} AS id", "least(id, 0) AS key"
        )
        joined = lookup_join(facts, cramped_spark.range(3).toDF("key"), ["key"])
        return dict(joined.select("id", F.spark_partition_id()).collect())

    cramped_spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        assert get_partition_assignments("id") == get_partition_assignments("2999 - id")
    finally:
        cramped_spark.conf.set("spark.sql.adaptive.enabled", True)


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="outer side"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_materialized_stats_reflect_data_size(spark):
    stats = materialize_with_stats(
        spark.range(100).selectExpr("id", "repeat('é', 500) AS text"), top="max(id)"
    )
    assert (stats.count, stats.metrics) == (100, {"top": 99})
    assert 100_000 <= stats.size_bytes <= 120_000


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = materialize_as_parquet(spark.range(3)).inputFiles()
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert files and all(checkpoint_dir in file for file in files)


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_failed_parallel_branch_does_not_cancel_others(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_medians_are_exact_when_groups_are_too_large_to_sort(cramped_spark):
    rng = random.Random(3)
    groups = {
        "spread": [rng.lognormvariate(0, 12) for _ in range(3001)],
        "even": [rng.gauss(0, 1) for _ in range(20_000)],
        "two values": [1.0, 9.0] * 500,
        "mostly one value": [5.0] * 900 + [rng.uniform(0, 10) for _ in range(100)],
        "neighbouring doubles": [1 + step * 2**-52 for step in range(9)] + [1e9],
        None: [2.5],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("only nulls", None)]
    df = cramped_spark.createDataFrame(rows, "key string, value double")
    medians = dict(aggregate_with_median(df, ["key"], "value", "median").collect())
    assert medians == {
        key: statistics.median(values) for key, values in groups.items()
    } | {"only nulls": None}


def test_find_roots_handles_long_chains_and_cycles(spark):
    parents = {0: None, **{node: node - 1 for node in range(1, 700)}}
    parents |= {node: node + 1 for node in range(1000, 1300)}
    parents |= {node: 2000 + (node + 1) % 64 for node in range(2000, 2064)} | {
        2100: 2000,
        2200: 2200,
    }
    roots = find_roots(
        spark.createDataFrame(parents.items(), "node int, parent int")
    ).collect()
    assert len(roots) == len(parents)
    assert {(row.node // 1000, row.status) for row in roots} == {
        (0, "ok"),
        (1, "orphan"),
        (2, "cycle"),
    }
    assert all(
        (row.top, row.depth) == (0, row.node) for row in roots if row.status == "ok"
    )


def test_connected_components_handles_long_shuffled_paths(spark):
    nodes = random.Random(5).sample(range(600), 600)
    paths = [nodes[:400], nodes[400:599], nodes[599:]]
    edges = spark.createDataFrame(
        [edge for path in paths for edge in zip(path, path[1:])],
        "one bigint, other bigint",
    )
    components = dict(
        connected_components(spark.range(600).toDF("node"), edges).collect()
    )
    assert components == {node: min(path) for path in paths for node in path}


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges = spark.createDataFrame(
        [("a", "b", 3), ("a", "c", 1)], "origin string, node string, weight bigint"
    )
    scores = dict(page_rank(edges, iterations=1).select("node", "score").collect())
    base_score = 0.15 / 3 + 0.85 * (2 / 3) / 3
    assert scores == pytest.approx(
        {"a": base_score, "b": base_score + 0.85 / 4, "c": base_score + 0.85 / 12}
    )


def test_hop_distances_use_shortest_path_in_ring(spark):
    ring = [(line, node % 9) for line in range(9) for node in (line, line + 1)]
    memberships = spark.createDataFrame([*ring, (20, 20)], "line bigint, node bigint")
    hops = compute_hop_distances(spark.range(1).toDF("node"), memberships).collect()
    assert sorted(hops) == [(node, min(node, 9 - node)) for node in range(9)]


def test_with_previous_row_matches_lag_across_partition_boundaries(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(3000).selectExpr(
        "IF(id % 2 = 0, 0, id % 100) AS month", "id * 7 % 5 AS hour", "id"
    )
    lagged = F.lag(F.struct("hour", "id")).over(
        Window.partitionBy("month").orderBy("hour", "id")
    )
    actual = with_previous_row(df, ["month"], ["hour", "id"])
    assert sorted(actual.collect()) == sorted(
        df.withColumn("previous", lagged).collect()
    )
