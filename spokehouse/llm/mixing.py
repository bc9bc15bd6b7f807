"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Each source is treated as a token stream: its documents are concatenated in a seeded order, repeated for additional
epochs and split into blocks. Blocks are allocated to sources by highest quotient and fill the shards sequentially, so
every shard has the same mix as the full dataset. The planner only needs per-source token totals.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, count, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.columns import column, count_at_most, pack_rows, unpack_rows
from spokehouse.llm.offsets import with_offsets
from spokehouse.operators.checkpoints import (
    materialize_with_stats,
    materialize_as_parquet,
)

# The plan is broadcast, so cap its size (sources * shards).
_MOST_SOURCES, _MOST_QUOTAS = 100_000, 8_000_000
_BLOCK_TOKENS, _BLOCKS_PER_SOURCE = 2048, 1024


@dataclass(frozen=True)
class Share:
    """One source's allocation: available tokens, target tokens, block quota per shard, and allocated tokens."""

    size: int
    target: float
    quotas: list[int]
    given: int


@dataclass(frozen=True)
class MixPlan:
    block_tokens: int
    shares: dict[str | None, Share]


def source_sizes(
    df: DataFrame, size: Column, source_col: str = "source"
) -> dict[str | None, int]:
    """Return the token count per source, in code point order. Null is a separate source and sorts last."""
    totals = (
        df.groupBy(column(source_col).cast("string"))
        .agg(F.sum(_clamp_token_count(size)))
        .limit(_MOST_SOURCES + 1)
        .collect()
    )
    if len(totals) > _MOST_SOURCES:
        raise ValueError(
            f"a mix takes at most {_MOST_SOURCES} sources; group them first"
        )
    return dict(sorted(map(tuple, totals), key=lambda row: (row[0] is None, row[0])))


def capped_shares(
    weights: Sequence[Fraction], total: Fraction, caps: Sequence[int]
) -> list[Fraction]:
    """Split ``total`` by weight, redistributing any excess over a cap to the other shares, up to their own caps."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for index in sorted(
        filter(weights.__getitem__, range(len(weights))),
        key=lambda i: caps[i] / weights[i],
    ):
        shares[index] = min(
            Fraction(caps[index]), total * weights[index] / remaining_weight
        )
        total = total - shares[index]
        remaining_weight = remaining_weight - weights[index]
    return shares


def allocate_sainte_lague(
    weights: Sequence[Fraction], num_units: int, caps: Sequence[int]
) -> list[int]:
    """Allocate each unit to the entry below its cap with the highest quotient ``weight / (2 * allocated + 1)``.

    Ties go to the first entry. Rounding the shares of a slightly smaller total matches the sequential allocation up
    to that point, so only the last few units are allocated one at a time.
    """
    initial_shares = capped_shares(
        weights, Fraction(max(0, num_units - len(weights))), caps
    )
    allocated = [math.floor(share + Fraction(1, 2)) for share in initial_shares]

    def build_heap_entries(indices: Iterable[int]) -> list[tuple[Fraction, int]]:
        return [
            (-weights[i] / (2 * allocated[i] + 1), i)
            for i in indices
            if weights[i] and allocated[i] < caps[i]
        ]

    heap = sorted(build_heap_entries(range(len(weights))))
    remaining_units = num_units - sum(allocated)
    while heap and remaining_units:
        _, index = heapq.heappop(heap)
        allocated[index], remaining_units = allocated[index] + 1, remaining_units - 1
        for entry in build_heap_entries([index]):
            heapq.heappush(heap, entry)
    return allocated


def plan_mix(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    total_tokens: int | None = None,
    max_epochs: int = 3,
    shards: int = 24,
    block_tokens: int | None = None,
) -> MixPlan:
    """Compute integer block quotas per source and shard for a mix of ``total_tokens`` (default: the corpus size).

    Each source is capped at ``max_epochs`` times its size, and sources without a weight contribute nothing. Blocks
    default to 2048 tokens, or fewer if the average source would otherwise get under 1024 blocks. A source whose target
    reaches its epoch limit contributes exactly that many tokens, however small it is: its last block is truncated.
    """
    if min(weights.values(), default=0) < 0 or not 1 <= shards <= _MOST_QUOTAS // max(
        len(sizes), 1
    ):
        raise ValueError(
            f"weights must not be negative, and sources times shards must be from 1 to {_MOST_QUOTAS}"
        )
    total = sum(sizes.values()) if total_tokens is None else total_tokens
    block_size = block_tokens or min(
        _BLOCK_TOKENS, max(1, total // (_BLOCKS_PER_SOURCE * max(len(sizes), 1)))
    )
    exact_weights = [Fraction(weights.get(source, 0)) for source in sizes]
    limits = [max_epochs * size for size in sizes.values()]
    targets = capped_shares(exact_weights, Fraction(total), limits)
    blocks = _allocate_blocks(exact_weights, targets, limits, block_size)
    # Allocations never shrink as the total grows, so shard quotas are the differences between cumulative allocations.
    cumulative = [
        allocate_sainte_lague(exact_weights, sum(blocks) * i // shards, blocks)
        for i in range(shards + 1)
    ]
    quotas = (
        [end - start for start, end in pairwise(counts)] for counts in zip(*cumulative)
    )
    allocated = (
        min(num_blocks * block_size, limit) for num_blocks, limit in zip(blocks, limits)
    )
    return MixPlan(
        block_size,
        dict(
            zip(
                sizes,
                map(Share, sizes.values(), map(float, targets), quotas, allocated),
            )
        ),
    )


def _allocate_blocks(
    weights: list[Fraction], targets: list[Fraction], limits: list[int], block_size: int
) -> list[int]:
    """Give sources at their limit all their blocks, including a partial one, and apportion the rest by weight."""
    caps = [-(-limit // block_size) for limit in limits]
    uncapped_weights = [
        weight * (target < limit)
        for weight, target, limit in zip(weights, targets, limits)
    ]
    num_blocks = round(
        sum(target for target, limit in zip(targets, limits) if target < limit)
        / block_size
    )
    allocated = allocate_sainte_lague(uncapped_weights, num_blocks, caps)
    return [
        blocks if target < limit else cap
        for blocks, cap, target, limit in zip(allocated, caps, targets, limits)
    ]


def mix(
    df: DataFrame,
    plan: MixPlan,
    size: Column,
    source_col: str = "source",
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, the sampled ``spans`` and their token total ``taken`` to each row.

    A span covers ``tokens`` consecutive tokens of the row, starting at ``first_token``, within one ``block`` of its
    source, and records that block's ``shard``. The seed orders rows by key and assigns blocks to shard quotas, so the
    result is deterministic regardless of partitioning. Every row is kept and gets its own position, including
    duplicates and rows with null keys. Null or negative sizes count as 0. Existing columns with the output names are
    overwritten. The plan must be built from the sizes of the same rows.
    """
    offsets_df = _with_token_offsets(
        _with_sampling_keys(df, size, source_col, key_col, seed), "size"
    )
    mixed_df = offsets_df.join(
        F.broadcast(_build_plan_df(df.sparkSession, plan, seed)), "lane"
    ).withColumn("spans", _allocated_spans(plan))
    mixed_df = mixed_df.withColumn(
        "taken", F.expr("aggregate(spans, 0L, (total, span) -> total + span.tokens)")
    )
    return unpack_rows(mixed_df, "size", "source_size", "target", "taken", "spans")


def mix_whole_documents(
    df: DataFrame,
    plan: MixPlan,
    size: Column,
    source_col: str = "source",
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Mix without splitting documents, emitting a row each time :func:`mix` would sample its middle token.

    Each source contributes its full epochs, then its rows up to a cutoff in the sampling order. Only keys and sizes are
    shuffled to find the cutoff. The other columns break ties on key and size. Rows with no tokens are dropped.
    """
    plan_df = _build_plan_df(df.sparkSession, plan, seed).filter("source_size > 0")
    budgets_df = plan_df.selectExpr(
        "lane", "given div source_size AS epochs", "given % source_size AS rest"
    )
    tiebreakers = [
        F.xxhash64(F.lit(seed), F.col("row").cast("string")),
        F.xxhash64(F.monotonically_increasing_id()),
    ]
    return unpack_rows(
        _sample_whole_rows(
            _with_sampling_keys(df, size, source_col, key_col, seed),
            budgets_df,
            tiebreakers,
        )
    )


def _sample_whole_rows(
    keyed_df: DataFrame, budgets_df: DataFrame, tiebreakers: list[Column]
) -> DataFrame:
    """Emit each ``row`` ``epochs`` times, plus once more if its midpoint is in its source's first ``rest`` tokens.

    Rows with the same ``draw`` and ``size`` are positioned as a single group, however many there are. Only a group
    split by the ``rest`` cutoff is sorted again, using the next of the ``tiebreakers``.
    """
    groups_df = materialize_as_parquet(
        keyed_df.groupBy("lane", "draw", "size").agg(F.sum("size").alias("tokens"))
    )
    cutoffs = (
        _with_token_offsets(groups_df, "tokens")
        .join(F.broadcast(budgets_df), "lane")
        .filter("rest - offset BETWEEN 0 AND tokens - 1")
        .selectExpr(
            "lane",
            "epochs",
            "rest - offset AS rest",
            "struct(draw, size) AS last",
            "tokens",
        )
        .withColumn("takes_last", F.expr("tokens - last.size + last.size div 2 < rest"))
        .withColumn("splits_last", F.expr("NOT takes_last AND last.size div 2 < rest"))
    )
    cutoffs = materialize_with_stats(cutoffs, splits="count_if(splits_last)")
    joined_df = keyed_df.withColumn("place", F.struct("draw", "size")).join(
        F.broadcast(cutoffs.rows), "lane"
    )
    copies_expr = "IF(size > 0, int(epochs) + int(place < last OR place = last AND takes_last), 0)"
    sampled_df = joined_df.selectExpr(
        "row", f"explode(array_repeat(0, {copies_expr}))"
    ).select("row")
    if not cutoffs.metrics["splits"]:
        return sampled_df
    tied_df = joined_df.filter("splits_last AND place = last").select(
        "row", "lane", "size", tiebreakers[0].alias("draw")
    )
    return sampled_df.union(
        _sample_whole_rows(
            materialize_as_parquet(tied_df),
            cutoffs.rows.selectExpr("lane", "0 AS epochs", "rest"),
            tiebreakers[1:],
        )
    )


def _with_sampling_keys(
    df: DataFrame, size: Column, source_col: str, key_col: str, seed: int
) -> DataFrame:
    """Pack the rows and add the source join key ``lane``, ``size`` and the seeded sort key ``draw``.

    Rows with a null key are hashed by size instead.
    """
    # Wrapping the source in a struct makes equality null-safe, so the window and the join share one shuffle.
    join_key = F.struct(column(source_col).cast("string").alias("source"))
    keyed_df = pack_rows(
        df, lane=join_key, size=_clamp_token_count(size), key=column(key_col)
    )
    return keyed_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), "key", F.expr("nvl2(key, NULL, size)"))
    ).drop("key")


def _with_token_offsets(keyed_df: DataFrame, size_col: str) -> DataFrame:
    """Add ``offset``, the sum of ``size_col`` over the preceding rows of the same source."""
    bucket_bits = (
        4 * int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    bucketed_df = keyed_df.withColumn("stretch", F.shiftright("draw", 64 - bucket_bits))
    return with_offsets(bucketed_df, "lane", "stretch", ["draw", "size"], size_col)


def _clamp_token_count(size: Column) -> Column:
    return F.greatest(size.cast("bigint"), F.lit(0))


def _build_plan_df(spark: SparkSession, plan: MixPlan, seed: int) -> DataFrame:
    """Build one plan row per ``lane``, with a seeded block permutation: ``(block * stride + shift) % blocks``."""
    rows = []
    for source, share in plan.shares.items():
        num_blocks, rng = sum(share.quotas), random.Random(repr((seed, source)))
        stride = next(
            step
            for step in count(rng.randrange(1 << 19, 1 << 20))
            if math.gcd(step, num_blocks or 1) == 1
        )
        permutation = (num_blocks, stride, rng.randrange(num_blocks or 1))
        rows.append(
            (
                source,
                share.size,
                share.target,
                *permutation,
                list(accumulate(share.quotas)),
                share.given,
            )
        )
    fields = {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "blocks": pa.int64(),
    }
    fields |= {
        "stride": pa.int64(),
        "shift": pa.int64(),
        "quota_ends": pa.list_(pa.int64()),
        "given": pa.int64(),
    }
    table = pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))
    return spark.createDataFrame(table).withColumn("lane", F.struct("source"))


def _allocated_spans(plan: MixPlan) -> Column:
    """Return the spans where a row overlaps the allocated blocks, given its ``offset`` in each epoch of its source."""
    block_tokens = F.lit(plan.block_tokens).cast("bigint")
    num_shards = max((len(share.quotas) for share in plan.shares.values()), default=0)

    def build_epoch_spans(start: Column) -> Column:
        end = F.least(start + F.col("size"), F.col("given"))

        def build_block_span(block: Column) -> Column:
            span_start = F.greatest(start, block * block_tokens)
            permuted_block = (block * F.col("stride") + F.col("shift")) % F.col(
                "blocks"
            )
            return F.struct(
                count_at_most(F.col("quota_ends"), permuted_block, num_shards).alias(
                    "shard"
                ),
                block.alias("block"),
                (span_start - start).alias("first_token"),
                (F.least(end, (block + 1) * block_tokens) - span_start).alias("tokens"),
            )

        first_block, last_block = (
            F.call_function("div", offset, block_tokens) for offset in (start, end - 1)
        )
        return F.transform(F.sequence(first_block, last_block), build_block_span)

    last_token = F.col("given") - 1
    is_sampled = (F.col("size") > 0) & (F.col("offset") <= last_token)
    starts = F.when(
        is_sampled, F.sequence("offset", last_token, "source_size")
    ).otherwise(F.array())
    return F.flatten(F.transform(starts, build_epoch_spans))
