"""Skew-aware joins between a large fact table and a lookup table that grows with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.checkpoints import Materialized, materialize_with_stats
from spokehouse.settings import BROADCAST_BYTES, JOIN_ROWS_PER_TASK

# Salt only the most skewed keys. Any other key accounts for under 1/100,000 of the work and is joined unsalted.
_MAX_SALTED_KEYS = 100_000
# Using more salt buckets than a large cluster has cores would only replicate the lookup further.
_MAX_SALT_BUCKETS = 10_000
# Large enough to detect skewed keys. The sample only determines salting; every row is still joined.
_SAMPLE_FRACTION = 0.01


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | Materialized,
    on: list[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join that handles skewed join keys in ``facts``.

    The lookup is materialized first to measure its size. If it fits the broadcast threshold, it is broadcast and
    the facts are not shuffled. Otherwise both sides are shuffled and skewed keys are salted.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be the outer side of a {how} join")
    if not isinstance(lookup, Materialized):
        lookup = materialize_with_stats(lookup)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup.rows), on, how)
    return salted_join(facts, lookup.rows, on, how)


def fits_broadcast(lookup: Materialized) -> bool:
    """Return whether the lookup's measured size is within the session's broadcast threshold."""
    return lookup.size_bytes <= BROADCAST_BYTES.value(lookup.rows.sparkSession)


def _find_skewed_keys(
    facts: DataFrame, lookup: DataFrame, key_hash_expr: str
) -> Materialized:
    """Return the hashes of keys with too many joined rows for one task, with their salt bucket counts (``shards``)."""
    rows_per_task = JOIN_ROWS_PER_TASK.value(facts.sparkSession)
    return materialize_with_stats(
        facts.selectExpr(key_hash_expr, "true AS is_fact")
        .union(lookup.selectExpr(key_hash_expr, "false"))
        .sample(fraction=_SAMPLE_FRACTION, seed=0)
        .groupBy("key_hash")
        .agg(
            F.expr(f"count_if(is_fact) / {_SAMPLE_FRACTION}d AS facts"),
            F.expr(
                f"greatest((count_if(NOT is_fact) - 1) / {_SAMPLE_FRACTION}d, 1) AS matches"
            ),
        )
        .selectExpr(
            "key_hash",
            f"ceil(least(facts * matches / {rows_per_task}, facts, {_MAX_SALT_BUCKETS})) AS shards",
        )
        .filter("shards > 1")
        .orderBy(F.desc("shards"), "key_hash")
        .limit(_MAX_SALTED_KEYS)
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join, salting any skewed keys.

    This is the shuffle path of :func:`lookup_join`, for a lookup known to be about as large as the facts.
    """
    key_hash_expr = f"xxhash64({', '.join(on)}) AS key_hash"
    skewed_keys = _find_skewed_keys(facts, lookup, key_hash_expr)
    if skewed_keys.count == 0:
        return facts.join(lookup.hint("merge"), on, how)

    def with_bucket_counts(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", key_hash_expr).join(
            F.broadcast(skewed_keys.rows), "key_hash", "left"
        )

    # Salting by row position distributes even duplicate rows within an input partition. Sorting keeps the positions
    # deterministic across task retries, regardless of input order.
    hash_inputs = (
        f"string(`{name}`)" if "map<" in sql_type else f"`{name}`"
        for name, sql_type in facts.dtypes
    )
    hashed_facts = with_bucket_counts(facts).selectExpr(
        "*", f"nvl2(shards, xxhash64({', '.join(hash_inputs)}), NULL) AS salt"
    )
    salted_facts = hashed_facts.sortWithinPartitions("salt").selectExpr(
        *facts.columns,
        "pmod(xxhash64(monotonically_increasing_id()), coalesce(shards, 1)) AS salt",
    )
    salted_lookup = with_bucket_counts(lookup).selectExpr(
        *lookup.columns, "explode(sequence(0, coalesce(shards, 1) - 1)) AS salt"
    )
    return salted_facts.join(salted_lookup.hint("merge"), [*on, "salt"], how).drop(
        "salt"
    )
