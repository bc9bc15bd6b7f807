"""Iterative graph operators. Each iteration is a join and an aggregation, materialized on shared storage."""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.checkpoints import Materialized, materialize_with_stats
from spokehouse.operators.joins import fits_broadcast, lookup_join
from spokehouse.operators.multisets import distinct_except
from spokehouse.settings import JOIN_ROWS_PER_TASK
from spokehouse.sinks.warehouse import Warehouse


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its root by pointer doubling over ``parent`` (null for a root).

    Returns ``node``, the last id reached as ``top``, the ``depth`` in edges, and a ``status``: ``ok`` if ``top``
    is a root, ``orphan`` if it has no row, ``cycle`` if the chain never terminates. Only parent nodes take part
    in the iterations, and the iteration count is logarithmic in the length of the longest chain.
    """
    initial_pointers = parent_links.selectExpr(
        "node",
        "coalesce(parent, node) AS top",
        "IF(parent IS NULL, 0L, 1L) AS depth",
        "IF(parent IS NULL, 'ok', NULL) AS status",
    )
    parents = (
        parent_links.filter("parent IS NOT NULL")
        .selectExpr("parent AS node")
        .distinct()
    )
    jump_table = _build_jump_table(initial_pointers.join(parents, "node", "semi"))
    while unresolved_count := jump_table.metrics["unfinished"]:
        pointers = jump_table.rows.selectExpr("top AS node", "beyond.*")
        # Broadcast joins need no shuffle, so run several jumps per iteration when the table fits.
        for _ in range(3 if fits_broadcast(jump_table) else 1):
            pointers = _jump_pointers(pointers, jump_table)
        jump_table = _build_jump_table(pointers)
        # Each iteration resolves at least one node of any unresolved acyclic chain, so no progress means only cycles.
        if jump_table.metrics["unfinished"] == unresolved_count:
            break
    return _jump_pointers(initial_pointers, jump_table).fillna({"status": "cycle"})


def _build_jump_table(pointers: DataFrame) -> Materialized:
    jump_table = pointers.selectExpr(
        "node AS top", "struct(top, depth, status) AS beyond"
    )
    return materialize_with_stats(
        jump_table, as_parquet=True, unfinished="count_if(beyond.status IS NULL)"
    )


def _jump_pointers(pointers: DataFrame, jump_table: Materialized) -> DataFrame:
    return lookup_join(pointers, jump_table, ["top"], "left").selectExpr(
        "node",
        "coalesce(beyond.top, top) AS top",
        "depth + coalesce(beyond.depth, 0) AS depth",
        "coalesce(status, IF(beyond IS NULL, 'orphan', beyond.status)) AS status",
    )


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``, given undirected edges (``one``, ``other``).

    Each pass hooks nodes onto their smallest neighbour, contracts the resulting trees, and keeps the edges between
    trees for the next pass. Every two passes at least halve the number of connected nodes, regardless of diameter.
    """
    labels = nodes.selectExpr("node", "node AS component")
    edges = _distinct_edges(input_edges)
    while edges.count:
        parent_links = edges.rows.groupBy(F.col("one").alias("node")).agg(
            F.min("other").alias("parent")
        )
        root_mapping = materialize_with_stats(
            find_roots(parent_links).selectExpr("node AS merged", "top")
        )
        labels = _relabel(labels, "component", root_mapping)
        edges = _distinct_edges(
            _relabel(_relabel(edges.rows, "one", root_mapping), "other", root_mapping)
        )
    return labels


def _distinct_edges(edges: DataFrame) -> Materialized:
    canonical_edges = edges.filter("one <> other").selectExpr(
        "greatest(one, other) AS one", "least(one, other) AS other"
    )
    return materialize_with_stats(canonical_edges.distinct(), as_parquet=True)


def _relabel(df: DataFrame, column: str, root_mapping: Materialized) -> DataFrame:
    joined = lookup_join(
        df.selectExpr("*", f"{column} AS merged"), root_mapping, ["merged"], "left"
    )
    return joined.withColumn(column, F.coalesce("top", column)).drop("merged", "top")


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank over distinct edges of ``origin``, ``node`` (destination) and a positive ``weight``.

    Returns ``node``, ``score``, ``weight_in`` and ``weight_out``. The scores of dangling nodes are redistributed
    over all nodes; their total is observed during materialization, with no extra pass. Iterations never shuffle the
    edges: scores are broadcast if they fit, or else shuffled to match an edge table that is bucketed once.
    """
    edges = materialize_with_stats(edges).rows
    nodes = materialize_with_stats(
        edges.selectExpr(
            "stack(2, node, weight, 0L, origin, 0L, weight) AS (node, incoming, outgoing)"
        )
        .groupBy("node")
        .agg(
            F.sum("incoming").alias("weight_in"), F.sum("outgoing").alias("weight_out")
        )
    )
    node_count = max(nodes.count, 1)
    zero_contributions = nodes.rows.selectExpr("node", "0d AS received", "weight_out")
    scores = nodes.rows.selectExpr("node", f"1d / {node_count} AS score", "weight_out")
    get_salted_edges = cache(lambda: _SaltedEdges(edges))
    for _ in range(iterations):
        origin_scores = materialize_with_stats(
            scores.selectExpr("node AS origin", "score", "weight_out"),
            stranded="coalesce(sum(IF(weight_out = 0, score, 0)), 0)",
        )
        base_score = (
            1 - damping + damping * origin_scores.metrics["stranded"]
        ) / node_count
        scored_edges = (
            lookup_join(edges, origin_scores, ["origin"])
            if fits_broadcast(origin_scores)
            else get_salted_edges().join(origin_scores.rows)
        )
        scores = (
            scored_edges.selectExpr(
                "node", "score * weight / weight_out AS received", "0L AS weight_out"
            )
            .union(zero_contributions)
            .groupBy("node")
            .agg(
                F.expr(f"{base_score!r}d + {damping!r}d * sum(received) AS score"),
                F.max("weight_out").alias("weight_out"),
            )
        )
    return scores.select("node", "score").join(nodes.rows, "node")


class _SaltedEdges:
    """Edges bucketed by ``origin`` and a salt, which spreads high-degree nodes across buckets to reduce skew."""

    def __init__(self, edges: DataFrame) -> None:
        spark = edges.sparkSession
        num_shards = F.ceil(F.count("*") / JOIN_ROWS_PER_TASK.value(spark)).alias(
            "hub_shards"
        )
        self._hubs = materialize_with_stats(
            edges.groupBy("origin").agg(num_shards).filter("hub_shards > 1")
        )
        salted = lookup_join(edges, self._hubs, ["origin"], "left").selectExpr(
            *edges.columns, "pmod(xxhash64(node), coalesce(hub_shards, 1)) AS salt"
        )
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"{Warehouse.scratch(spark).dataset}.edges"
        writer = salted.repartition(num_buckets, "origin", "salt").write.format(
            "parquet"
        )
        writer.bucketBy(num_buckets, "origin", "salt").saveAsTable(table)
        self._edges = spark.table(table)

    def join(self, origin_scores: DataFrame) -> DataFrame:
        replicated_scores = lookup_join(
            origin_scores, self._hubs, ["origin"], "left"
        ).selectExpr(
            *origin_scores.columns,
            "explode(sequence(0, coalesce(hub_shards, 1) - 1)) AS salt",
        )
        return self._edges.join(
            replicated_scores.hint("shuffle_hash"), ["origin", "salt"]
        )


def compute_hop_distances(origins: DataFrame, memberships: DataFrame) -> DataFrame:
    """Run a breadth-first search in which one hop connects a ``node`` to every other node on the same ``line``.

    Returns the reachable nodes with their minimum number of ``hops`` from any origin. The frontier alternates
    between nodes and lines, which avoids generating all pairs of nodes on a line.
    """
    node_frontier = materialize_with_stats(origins.select("node"))
    line_frontier = None
    levels = [node_frontier.rows.withColumn("hops", F.lit(0))]
    while node_frontier.count:
        line_frontier = _expand_frontier(
            memberships, "node", node_frontier, "line", line_frontier
        )
        node_frontier = _expand_frontier(
            memberships, "line", line_frontier, "node", node_frontier
        )
        levels.append(node_frontier.rows.withColumn("hops", F.lit(len(levels))))
    return reduce(DataFrame.union, levels)


def _expand_frontier(
    memberships: DataFrame,
    source_col: str,
    frontier: Materialized,
    target_col: str,
    prev_frontier: Materialized | None,
) -> Materialized:
    """Return the frontier's unvisited neighbours. In a bipartite graph, visited ones are all in ``prev_frontier``."""
    neighbours = lookup_join(memberships, frontier, [source_col], "semi").select(
        target_col
    )
    return materialize_with_stats(
        neighbours.distinct()
        if prev_frontier is None
        else distinct_except(neighbours, prev_frontier.rows)
    )
