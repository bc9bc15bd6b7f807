"""Test SimHash and pigeonring filtering against bit-by-bit and pairwise reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from spokehouse.llm.pigeonring import find_near_duplicate_edges, build_ring_probes
from spokehouse.llm.simhash import SimHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    extras_survive,
    generate_text,
    with_clashing_columns,
)

ALL_BITS = (1 << 64) - 1


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_connected_values(values, edges) -> dict[int, set[int]]:
    groups = {value: {value} for value in values}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return groups


def group_by_hamming_distance(values, distance: int) -> dict[int, set[int]]:
    pairs = combinations(set(values), 2)
    return group_connected_values(
        values,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) & ALL_BITS).bit_count() <= distance
        ),
    )


def reference_components(ids: list[int], texts: list[str | None]) -> list[int]:
    fingerprints = list(map(plain_fingerprint, texts))
    groups = group_by_hamming_distance(fingerprints, 2)
    return [
        min(key for key, candidate in zip(ids, fingerprints) if candidate in groups[fp])
        for fp in fingerprints
    ]


def make_near_duplicate_chain(seed: int) -> list[str]:
    """Generate texts that each differ from the previous by one word, so the ends may connect only transitively."""
    words = generate_text(400, seed).split()
    texts = []
    for step in range(25):
        words[step * 15] = "changed"
        texts.append(" ".join(words))
    return texts


def test_fingerprints_match_per_bit_majority_vote(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "la " * 70_000, generate_text(40_000, 1)]
    fingerprints_df = make_documents(spark, texts).select(
        "doc_id", SimHash().fingerprint(F.col("text"))
    )
    assert [value & ALL_BITS for _, value in sorted(fingerprints_df.collect())] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("bits", [ALL_BITS, 0x0F0F00FF00000000])
def test_probes_cover_all_differences_within_hamming_distance(bits, distance):
    probes = build_ring_probes(bits, distance)
    bit_masks = [1 << bit for bit in range(64) if bits >> bit & 1]
    for diff_mask in (
        sum(flips)
        for count in range(distance + 1)
        for flips in combinations(bit_masks, count)
    ):
        matches = (probe for probe in probes if not diff_mask & ~probe.free)
        assert any(
            all(
                (diff_mask & chain).bit_count() <= limit
                for chain, limit in probe.chains
            )
            for probe in matches
        )


@pytest.mark.parametrize(("distance", "bucket_rows"), [(2, 1024), (2, 32), (3, 64)])
def test_oversized_buckets_preserve_connectivity(either_spark, distance, bucket_rows):
    rng = random.Random(4)
    values = {rng.getrandbits(20) << 5 for _ in range(700)} | {
        -1 - rng.getrandbits(8) for _ in range(100)
    }
    values |= {sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in range(200)}
    df = either_spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    expected = group_by_hamming_distance(values, distance)
    assert 1 < len({id(group) for group in expected.values()}) < len(values)
    assert (
        group_connected_values(
            values, find_near_duplicate_edges(df, distance, bucket_rows).collect()
        )
        == expected
    )


def test_components_match_pairwise_reference_and_dedup_keeps_one_row_each(either_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_near_duplicate_chain(1),
        *make_near_duplicate_chain(2),
        *["A copy of it"] * 40,
        "a COPY\nof it",
    ]
    ids = random.Random(5).sample(range(-200, 200), len(texts))
    ids, texts = ids * 2, texts * 2
    df = with_clashing_columns(make_documents(either_spark, texts, ids))
    expected = reference_components(ids, texts)
    components_df = SimHash().components(df).select("doc_id", "component_id")
    assert Counter(components_df.collect()) == Counter(zip(ids, expected))
    deduped = SimHash().deduplicate(df).collect()
    assert sorted(row.doc_id for row in deduped) == sorted(set(expected)) and all(
        map(extras_survive, deduped)
    )


def test_handles_null_and_duplicate_keys(spark):
    df = make_documents(
        spark, ["a", "a", "b", "b", "c", "d"], [None, 5, None, None, 6, 6]
    )
    labels = SimHash().components(df).select("doc_id", "component_id").collect()
    assert Counter(labels) == Counter(
        [(None, 5), (5, 5), (None, None), (None, None), (6, 6), (6, 6)]
    )
    assert Counter(SimHash().deduplicate(df).collect()) == Counter(
        [(5, "a"), (None, "b"), (6, "c"), (6, "d")]
    )


def test_empty_input_has_no_components(spark):
    assert SimHash().components(make_documents(spark, [])).collect() == []
    assert SimHash().deduplicate(make_documents(spark, [])).collect() == []
