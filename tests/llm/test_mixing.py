"""Test apportionment against a seat-by-seat reference, and source mixes against their plans."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokehouse.llm.mixing import (
    mix,
    mix_whole_documents,
    plan_mix,
    allocate_sainte_lague,
    source_sizes,
)
from tests.llm.corpus import extras_survive, with_clashing_columns

SCHEMA = "doc_id bigint, source string, words bigint"
WEIGHTS = {"hot": 1, "mid": 3, "tiny": 5, "void": 2, None: 0.5}


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    sources = (
        ["hot"] * 300 + ["mid"] * 120 + [None] * 40 + ["tiny"] * 3 + ["unweighted"] * 9
    )
    data = [
        (doc_id, source, rng.randrange(60)) for doc_id, source in enumerate(sources)
    ]
    data += [
        (None, "mid", 9),
        (None, "mid", 9),
        data[0],
        (900, "hot", 5000),
        (901, "void", None),
        (902, "hot", -4),
    ]
    return with_clashing_columns(
        spark.createDataFrame(data, SCHEMA), "taken", "document"
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 60)), max_size=6),
    st.integers(0, 200),
)
def test_allocates_seats_to_highest_quotients(parties, seats):
    weights = [Fraction(weight) for weight, _ in parties]
    caps = [cap for _, cap in parties]
    quotients = [
        (-weights[i] / (2 * won + 1), i)
        for i, cap in enumerate(caps)
        for won in range(cap)
        if weights[i]
    ]
    awarded = Counter(party for _, party in sorted(quotients)[:seats])
    assert allocate_sainte_lague(weights, seats, caps) == [
        awarded[party] for party in range(len(parties))
    ]


def test_redistributes_excess_from_capped_sources_by_weight():
    plan = plan_mix(
        {"a": 10, "b": 100, "c": 400, "d": 490}, {"a": 3, "b": 2, "c": 1, "d": 2}
    )
    assert [share.target for share in plan.shares.values()] == pytest.approx(
        [30, 300, 670 / 3, 1340 / 3]
    )


def test_shard_quotas_match_global_mix_for_trillions_of_tokens():
    plan = plan_mix(
        {"a": 10**13, "b": 10**13, "c": 10**13}, {"a": 1, "b": 2, "c": 3}, shards=1000
    )
    for share in plan.shares.values():
        assert share.quotas == pytest.approx(
            [share.target / plan.block_tokens / 1000] * 1000, abs=2
        )


def test_blocks_are_full_and_meet_source_quotas_per_shard(rows):
    sizes = source_sizes(rows, F.col("words"))
    assert list(sizes) == ["hot", "mid", "tiny", "unweighted", "void", None]
    plan = plan_mix(sizes, WEIGHTS, shards=5, block_tokens=32)
    mixed_rows = mix(rows, plan, F.col("words")).collect()
    assert len(mixed_rows) == rows.count() and all(
        extras_survive(row, "size") for row in mixed_rows
    )

    block_sizes, epochs = Counter(), defaultdict(set)
    for row in mixed_rows:
        token_usage = Counter()
        for shard, block, start, tokens in row.spans:
            block_sizes[row.source, shard, block] += tokens
            token_usage.update(range(start, start + tokens))
        assert row.taken == token_usage.total() <= 3 * row.size and set(
            token_usage
        ) <= set(range(row.size))
        epochs[row.source] |= {token_usage[token] for token in range(row.size)}
    caps = {source: 3 * sizes[source] for source in ("mid", "tiny")}
    assert all(plan.shares[source].target == limit for source, limit in caps.items())
    partial_blocks = {
        (source, block): tokens
        for (source, _, block), tokens in block_sizes.items()
        if tokens != 32
    }
    assert partial_blocks == {
        (source, limit // 32): limit % 32 for source, limit in caps.items()
    }
    assert all(max(counts) - min(counts) <= 1 for counts in epochs.values() if counts)
    block_counts = Counter((source, shard) for source, shard, _ in block_sizes)
    for source, share in plan.shares.items():
        assert [block_counts[source, shard] for shard in range(5)] == share.quotas
        assert 32 * sum(share.quotas) == pytest.approx(share.target, abs=32)


def test_small_sources_reach_targets_despite_size_skew(spark):
    small_sizes = {"word": 1, "page": 600, "leaflet": 1300}
    data = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [("huge", 50_000)] * 1000 + list(small_sizes.items())
        )
    ]
    df = spark.createDataFrame(data, SCHEMA)
    size_col = F.col("words")
    plan = plan_mix(
        source_sizes(df, size_col), dict.fromkeys([*small_sizes, "huge"], 1)
    )
    totals = dict(mix(df, plan, size_col).groupBy("source").sum("taken").collect())
    assert plan.block_tokens == 2048 and totals.pop("huge") == pytest.approx(
        plan.shares["huge"].target, abs=1024
    )
    assert totals == {source: 3 * size for source, size in small_sizes.items()}
    whole_docs_df = mix_whole_documents(df, plan, size_col).filter("source <> 'huge'")
    assert Counter(row.source for row in whole_docs_df.collect()) == dict.fromkeys(
        small_sizes, 3
    )


def test_mix_depends_on_seed_but_not_partitioning(rows):
    plan = plan_mix(source_sizes(rows, F.col("words")), WEIGHTS)

    def collect_mix(df, seed: int) -> Counter:
        return Counter(
            mix(df, plan, F.col("words"), seed=seed).select("doc_id", "taken").collect()
        )

    assert (
        collect_mix(rows, 1)
        == collect_mix(rows.repartition(7), 1)
        != collect_mix(rows, 2)
    )


def test_whole_document_mix_is_within_half_a_document_of_targets(rows):
    rows = rows.filter("words < 60")
    plan = plan_mix(source_sizes(rows, F.col("words")), WEIGHTS)
    mixed_df = mix_whole_documents(rows, plan, F.col("words"))
    totals = dict(mixed_df.groupBy("source").sum("words").collect())
    assert mixed_df.columns == rows.columns
    assert all(
        totals.get(source, 0) == pytest.approx(share.target, abs=33)
        for source, share in plan.shares.items()
    )


@pytest.mark.parametrize("seed", range(3))
def test_whole_document_is_sampled_as_often_as_its_middle_token(rows, seed):
    plan = plan_mix(source_sizes(rows, F.col("words")), WEIGHTS)
    expected = Counter()
    for row in mix(rows, plan, F.col("words"), seed=seed).collect():
        expected[row.doc_id, row.words] += sum(
            0 <= row.size // 2 - start < tokens for *_, start, tokens in row.spans
        )
    mixed_df = mix_whole_documents(rows, plan, F.col("words"), seed=seed)
    assert Counter(map(tuple, mixed_df.select("doc_id", "words").collect())) == expected


def test_whole_document_mix_avoids_shuffle(rows, capsys):
    mix_whole_documents(
        rows, plan_mix(source_sizes(rows, F.col("words")), WEIGHTS), F.col("words")
    ).explain()
    assert "partitioning(" not in capsys.readouterr().out


@pytest.mark.parametrize("key", [7, None])
def test_epoch_boundary_can_fall_between_rows_with_same_key_and_size(spark, key):
    input_df = spark.createDataFrame(
        [(key, "hot", 10, i % 3) for i in range(300)], f"{SCHEMA}, variant int"
    )
    plan = plan_mix({"hot": 3000}, WEIGHTS, total_tokens=4500, block_tokens=10)

    def count_variants(df) -> Counter:
        return Counter(
            row.variant
            for row in mix_whole_documents(df, plan, F.col("words")).collect()
        )

    assert sorted((baseline := count_variants(input_df)).values()) == [100, 150, 200]
    assert count_variants(input_df.repartition(5)) == baseline


@pytest.mark.parametrize("listed", [[], [(1, None, None)]])
def test_empty_or_null_input_samples_no_tokens(spark, listed):
    df = spark.createDataFrame(listed, SCHEMA)
    plan = plan_mix(source_sizes(df, F.col("words")), WEIGHTS)
    mixed_df = mix(df, plan, F.col("words"))
    assert mixed_df.select("size", "target", "taken", "spans").collect() == [
        (0, 0.0, 0, [])
    ] * len(listed)
    assert mix_whole_documents(df, plan, F.col("words")).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        plan_mix({"a": 1}, {"a": -1})
