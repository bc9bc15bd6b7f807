"""Exact top-k search by inner product over a bit-sliced index.

Each index block stores bit ``b`` of dimension ``d`` for all of its rows as one bitmap. A query sums these bitmaps
using AND, OR and XOR, 64 rows at a time, to get the bit slices of every row's score. It then selects the top rows
by scanning those slices from most to least significant.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from spokehouse.llm.columns import column
from spokehouse.llm.shipping import ship_library
from spokehouse.operators.checkpoints import (
    materialize_with_stats,
    materialize_as_parquet,
)
from spokehouse.workspace import literal_path, new_scratch_dir

_BLOCK_SCHEMA = "lane int, ids binary, floors array<bigint>, width int, slices binary"
_MATCH_SCHEMA = "query_id bigint, match_id bigint, score bigint"
_TASKS_PER_CORE = 4


def quantise(vector: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or ``|scale * x| >= 2^62``."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantise_component)


@dataclass(frozen=True)
class BitSlicedIndex:
    """Materialized blocks of bit slices, split into partitions (``lanes``) that each fit in one task's memory.

    Rows with a null id, vector or vector component are excluded from both candidates and queries.
    Shorter vectors are zero-padded. Other columns are ignored.
    """

    blocks: DataFrame
    lanes: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str,
        vector_col: str,
        values_per_block: int = 1 << 22,
    ) -> BitSlicedIndex:
        """Index integer vectors in blocks of about ``values_per_block`` components. Duplicate rows are kept."""
        ship_library(df.sparkSession)
        valid_vectors = materialize_with_stats(
            _filter_valid_vectors(df, id_col, vector_col),
            as_parquet=True,
            longest="coalesce(max(size(vector)), 0)",
        )
        num_partitions = max(
            1,
            math.ceil(
                valid_vectors.count
                * max(valid_vectors.metrics["longest"], 1)
                / values_per_block
            ),
        )
        partitioned_df = valid_vectors.rows.repartition(num_partitions).withColumn(
            "lane", F.spark_partition_id()
        )
        return cls(
            materialize_as_parquet(
                partitioned_df.mapInArrow(_build_index_block, _BLOCK_SCHEMA)
            ),
            num_partitions,
        )

    def search(
        self,
        queries_df: DataFrame,
        id_col: str,
        vector_col: str,
        k: int,
        queries_per_task: int = 4096,
    ) -> DataFrame:
        """Find up to ``k`` rows with the highest inner product for each query, excluding rows with the query's id.

        Returns ``query_id``, a 1-based ``rank``, ``match_id`` and ``score``; ties go to the smaller id. Queries are
        deduplicated by id, keeping the lexicographically smallest vector. The result is empty if there are no
        queries or no candidates, and the job fails if a score overflows 64 bits.

        Each task searches one index partition for one query batch and emits up to ``k`` rows per query. The index is
        replicated per batch, so batches run in waves sized to just saturate the cluster, each written to Parquet.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = queries_df.sparkSession
        ship_library(spark)
        deduped_df = (
            _filter_valid_vectors(queries_df, id_col, vector_col)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        stored_queries = materialize_with_stats(deduped_df, as_parquet=True)
        min_batches = math.ceil(spark.sparkContext.defaultParallelism / self.lanes)
        num_batches = max(
            math.ceil(stored_queries.count / queries_per_task), min_batches
        )
        batches_per_wave = _TASKS_PER_CORE * min_batches
        batched_df = stored_queries.rows.withColumn(
            "batch", F.pmod(F.xxhash64("id"), F.lit(num_batches)).cast("int")
        )
        output_dir = new_scratch_dir(spark, "matches")
        for start in range(0, num_batches, batches_per_wave):
            self._search_wave(
                batched_df, range(start, min(start + batches_per_wave, num_batches)), k
            ).write.parquet(output_dir, "append")
        return spark.read.parquet(literal_path(output_dir))

    def _search_wave(
        self, queries_df: DataFrame, batch_ids: range, k: int
    ) -> DataFrame:
        def search_partition(
            query_batch: pa.Table, index_partition: pa.Table
        ) -> pa.Table:
            matches = [
                (query_id, *match)
                for block in map(_IndexBlock.unpack, index_partition.to_pylist())
                for query_id, weights in zip(
                    query_batch["id"].to_pylist(), query_batch["vector"]
                )
                for match in block.top(weights.as_py(), k, query_id)
            ]
            return pa.table(
                list(np.array(matches, np.int64).reshape(-1, 3).T),
                ["query_id", "match_id", "score"],
            )

        def replicate_and_group(
            df: DataFrame, key_col: str, key_range: range
        ) -> GroupedData:
            replicated_df = df.withColumn(
                key_col,
                F.explode(F.sequence(F.lit(key_range[0]), F.lit(key_range[-1]))),
            )
            return replicated_df.repartition(
                len(batch_ids) * self.lanes, "lane", "batch"
            ).groupBy("lane", "batch")

        wave_df = queries_df.filter(F.col("batch").between(batch_ids[0], batch_ids[-1]))
        cogrouped = replicate_and_group(wave_df, "lane", range(self.lanes)).cogroup(
            replicate_and_group(self.blocks, "batch", batch_ids)
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
        )
        ranked_df = cogrouped.applyInArrow(search_partition, _MATCH_SCHEMA).select(
            "query_id", rank.alias("rank"), "match_id", "score"
        )
        return ranked_df.filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        column(id_col).cast("bigint").alias("id"),
        column(vector_col).cast("array<bigint>").alias("vector"),
    )
    return vectors_df.filter(
        "id IS NOT NULL AND forall(vector, component -> component IS NOT NULL)"
    )


def _build_index_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one index block from a partition, sorting rows by id and subtracting each dimension's minimum."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches).sort_by("id")
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    values = np.zeros((len(table), max(1, lengths.max())), np.int64)
    values[np.arange(values.shape[1]) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    min_values = values.min(axis=0)
    values -= min_values
    bit_width = max(1, int(values.max()).bit_length())
    slices = np.array(
        [
            [_pack_bitmap(dim_values >> bit & 1) for bit in range(bit_width)]
            for dim_values in map(np.copy, values.T)
        ]
    )
    yield pa.record_batch(
        {
            "lane": pa.array([table["lane"][0].as_py()], pa.int32()),
            "ids": [table["id"].to_numpy().tobytes()],
            "floors": [min_values.tolist()],
            "width": pa.array([bit_width], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


@dataclass(frozen=True)
class _IndexBlock:
    ids: np.ndarray
    floors: list[int]
    width: int
    # Bitmaps indexed by ``dimension * width + bit``, followed by their complements in the same order.
    bitmaps: np.ndarray

    @classmethod
    def unpack(cls, row: dict) -> _IndexBlock:
        slices = np.frombuffer(row["slices"], np.uint64).reshape(
            len(row["floors"]) * row["width"], -1
        )
        return cls(
            np.frombuffer(row["ids"], np.int64),
            row["floors"],
            row["width"],
            np.vstack([slices, ~slices]),
        )

    def top(self, weights: list[int], k: int, query_id: int) -> list[tuple[int, int]]:
        """Return the ids and exact scores of the block's top ``k`` rows, excluding ``query_id``."""
        score_slices, offset = self._weighted_sum(weights)
        top_positions = _top_k_positions(
            score_slices, _pack_bitmap(self.ids != query_id), k
        )
        score_bits = (
            score_slices[:, top_positions // 64]
            >> (top_positions % 64).astype(np.uint64)
            & 1
        )
        scores = (
            int.from_bytes(np.packbits(bits, bitorder="little"), "little") + offset
            for bits in score_bits.T
        )
        return list(zip(self.ids[top_positions].tolist(), scores))

    def _weighted_sum(self, weights: list[int]) -> tuple[np.ndarray, int]:
        """Return the bit slices of ``score - offset`` for all rows, least significant first, and the offset.

        Each weight is decomposed into signed powers of two, each of which shifts the dimension's slices. Negative
        terms use the complemented slices, which encode ``2^width - 1 - value``.
        """
        offset, terms = 0, defaultdict(list)
        for dim, (weight, min_value) in enumerate(zip(weights, self.floors)):
            offset += weight * min_value
            for shift, is_negative in _signed_digits(weight):
                offset -= is_negative * ((1 << self.width) - 1) << shift
                start = (dim + is_negative * len(self.floors)) * self.width
                for bit in range(self.width):
                    terms[shift + bit].append(start + bit)
        score_slices, carries = [], []
        for bit_position in count():
            sum_bits, carries = _add_bitmaps(
                np.vstack([self.bitmaps[terms.pop(bit_position, [])], *carries])
            )
            score_slices.append(sum_bits)
            if not terms and not carries:
                return np.array(score_slices), offset


def _signed_digits(number: int) -> Iterator[tuple[int, bool]]:
    """Yield ``(exponent, is_negative)`` for each term of the non-adjacent form (fewest signed powers of two)."""
    shift = 0
    while number:
        if number & 1:
            is_negative = number & 3 == 3
            yield shift, is_negative
            number += is_negative
        number, shift = number >> 1, shift + 1


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps of one bit position with full adders and return the sum and carries. Mutates the input."""
    carries = []
    while third := len(bitmaps) // 3:
        left = bitmaps[:third]
        right = bitmaps[third : 2 * third]
        sum_bits = bitmaps[2 * third : 3 * third]
        partial_sum = left ^ right
        left &= right
        left |= np.bitwise_and(partial_sum, sum_bits, out=right)
        sum_bits ^= partial_sum
        carries.append(left)
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[0] & bitmaps[1])
    return np.bitwise_xor.reduce(bitmaps), carries


def _top_k_positions(
    score_slices: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the positions of the ``k`` highest-scoring rows in the ``candidates`` bitmap.

    Each slice either confirms that the candidates with that bit set are in the top k, or narrows the search to them.
    Candidates left after the last slice are tied, and the lowest positions (the smallest ids) are selected.
    """
    confirmed = np.zeros_like(candidates)
    for bits in score_slices[::-1]:
        tentative = confirmed | candidates & bits
        if np.bitwise_count(tentative).sum() > k:
            candidates = candidates & bits
        else:
            confirmed = tentative
            candidates = candidates & ~bits
    return np.concatenate(
        [_set_bit_positions(confirmed), _set_bit_positions(candidates)]
    )[:k]


def _pack_bitmap(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros(len(flags) + -len(flags) % 64, bool)
    padded[: len(flags)] = flags
    return np.packbits(padded, bitorder="little").view(np.uint64)


def _set_bit_positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )
