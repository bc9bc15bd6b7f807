"""Near-duplicate search over 64-bit fingerprints by Hamming distance, using pigeonring filtering.

The bits are split into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, there is a starting
segment from which every chain of ``n`` consecutive segments contains at most ``n * d / m`` differing bits. The segments
that must match in such a chain form the bucket key for candidate generation. The thresholds of the longer chains then
prune the candidates, and only the remaining pairs get the full Hamming distance check.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import iter_slices
from spokehouse.llm.shipping import ship_library
from spokehouse.operators.checkpoints import materialize_with_stats
from spokehouse.operators.joins import lookup_join

_ALL_BITS = (1 << 64) - 1
# Number of ring segments that must match exactly. At distance 2 this gives ten keys of 38 or 39 bits.
_KEY_SEGMENTS = 3


class Probe(NamedTuple):
    """A pigeonring filter case: the mask of bits that may differ (``free``) and each chain's mask and threshold."""

    free: int
    chains: tuple[tuple[int, int], ...]


def build_ring_probes(bit_mask: int, max_distance: int) -> list[Probe]:
    """Build probes so that at least one accepts any pair differing in at most ``max_distance`` of the masked bits."""
    num_segments = max_distance + _KEY_SEGMENTS
    set_bits = [1 << bit for bit in range(64) if bit_mask >> bit & 1]
    segments = [
        sum(
            set_bits[
                len(set_bits)
                * i
                // num_segments : len(set_bits)
                * (i + 1)
                // num_segments
            ]
        )
        for i in range(num_segments)
    ]
    thresholds = [
        length * max_distance // num_segments for length in range(1, num_segments + 1)
    ]
    probes = []
    for start in range(num_segments):
        ring = segments[start:] + segments[:start]
        for diff_positions in combinations(range(num_segments), max_distance):
            if all(
                thresholds[i] > prior_diffs
                for prior_diffs, i in enumerate(diff_positions)
            ):
                free_mask = sum(ring[i] for i in diff_positions)
                chains = {
                    (chain & free_mask, threshold)
                    for chain, threshold in zip(accumulate(ring[:-1]), thresholds)
                }
                probes.append(
                    Probe(
                        free_mask, tuple(sorted(chain for chain in chains if chain[0]))
                    )
                )
    return list(dict.fromkeys(probes))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning the near-duplicate components of the distinct ``fingerprint`` values.

    No task compares more than ``max_bucket_size`` fingerprints pairwise. Fingerprints in an oversized bucket differ
    only in its free bits, so they are bucketed again with a ring over just those bits, with no loss of recall. Each
    task emits a spanning forest instead of all matching pairs, which preserves the connected components exactly.
    """
    if (
        not 0 <= max_distance <= 7
        or max_bucket_size < 1 << max_distance + _KEY_SEGMENTS
    ):
        raise ValueError(
            "max_distance must be from 0 to 7, and bucket_rows at least 2^(max_distance + 3)"
        )
    ship_library(fingerprints.sparkSession)
    edge_dfs, ring_masks = [], {0: _ALL_BITS}
    pending_df = fingerprints.selectExpr("fingerprint", "0 AS probe")
    while ring_masks:
        probes, keyed_df = _with_probe_keys(pending_df, ring_masks, max_distance)
        hot_keys = (
            keyed_df.groupBy("probe", "key")
            .count()
            .filter(F.col("count") > max_bucket_size)
            .drop("count")
        )
        hot_keys = materialize_with_stats(hot_keys, probes="collect_set(probe)")
        ring_masks = {
            probe_id: probes[probe_id].free
            for probe_id in sorted(hot_keys.metrics["probes"])
        }
        if ring_masks:
            pending_df = lookup_join(keyed_df, hot_keys, ["probe", "key"], "semi")
            keyed_df = lookup_join(keyed_df, hot_keys, ["probe", "key"], "anti")
        buckets_df = keyed_df.groupBy("probe", "key").agg(
            F.collect_list("fingerprint").alias("members")
        )
        edge_dfs.append(
            _find_bucket_edges(
                buckets_df.filter("size(members) > 1"), probes, max_distance
            )
        )
    return reduce(DataFrame.union, edge_dfs)


def _with_probe_keys(
    df: DataFrame, ring_masks: dict[int, int], max_distance: int
) -> tuple[list[Probe], DataFrame]:
    """Return the new probes and one row per fingerprint and probe, with its bucket ``key``.

    A fingerprint's current ``probe`` value selects the ring whose probes apply to it.
    """
    probes, when_clauses = [], []
    for probe_id, bit_mask in ring_masks.items():
        ring_probes = build_ring_probes(bit_mask, max_distance)
        key_masks = np.array(
            [~probe.free & _ALL_BITS for probe in ring_probes], np.uint64
        ).view(np.int64)
        structs = (
            f"struct({len(probes) + i}, {mask}L)" for i, mask in enumerate(key_masks)
        )
        when_clauses.append(f"WHEN {probe_id} THEN array({', '.join(structs)})")
        probes += ring_probes
    exploded_df = df.selectExpr(
        "fingerprint",
        f"inline(CASE probe {' '.join(when_clauses)} END) AS (probe, mask)",
    )
    return probes, exploded_df.selectExpr(
        "probe", "fingerprint & mask AS key", "fingerprint"
    )


def _find_bucket_edges(
    buckets_df: DataFrame, probes: list[Probe], max_distance: int
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in iter_slices(batch["members"], 1 << 15)
            ):
                pairs = [np.empty((2, 0), np.int64)]
                for probe_id in chunk["probe"].unique().to_pylist():
                    probe_buckets = chunk["members"].filter(
                        pc.equal(chunk["probe"], probe_id)
                    )
                    pairs += _find_near_pairs(
                        probe_buckets, probes[probe_id], max_distance
                    )
                yield pa.record_batch(
                    _spanning_forest(np.hstack(pairs)), ["one", "other"]
                )

    return buckets_df.select("probe", "members").mapInArrow(
        find_edges, "one bigint, other bigint"
    )


def _find_near_pairs(
    buckets: pa.Array, probe: Probe, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the pairs within each bucket that pass the chain filters and Hamming check, vectorised across buckets."""
    values = buckets.flatten().to_numpy()
    sizes = pc.list_value_length(buckets).to_numpy()
    indices = np.arange(len(values))
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_end[indices]]
        candidates = indices
        diff_bits = (values[indices] ^ values[indices + offset]).view(np.uint64)
        for mask, threshold in (*probe.chains, (_ALL_BITS, max_distance)):
            within_threshold = (
                np.bitwise_count(diff_bits & np.uint64(mask)) <= threshold
            )
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        yield np.stack([values[candidates], values[candidates + offset]])


def _spanning_forest(pairs: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != (ancestors := roots[roots])).any():
            roots = ancestors
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = roots != np.arange(len(nodes))
    return [nodes[has_parent], nodes[roots[has_parent]]]
