"""Test that resharding minimizes bytes moved, rewrites only affected files and preserves all rows."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokehouse.llm.min_cost_flow import FlowNetwork
from spokehouse.llm.resharding import (
    ShardedCorpus,
    equal_capacities,
    plan_transfers,
    reshard,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    extras_survive,
    generate_text,
    with_clashing_columns,
)


def row_bytes():
    return F.expr("coalesce(octet_length(text), 0) + 8")


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=5, max_size=5), min_size=5, max_size=5
    )
)
def test_min_cost_flow_matches_brute_force_assignment(costs):
    network = FlowNetwork()
    for i in range(5):
        network.connect("source", ("from", i), 3)
        network.connect(("to", i), "sink", 3)
        for j in range(5):
            network.connect(("from", i), ("to", j), 3, costs[i][j])
    paths = network.cheapest_flow("source", "sink")
    min_cost = min(
        sum(costs[i][j] for i, j in enumerate(assignment))
        for assignment in permutations(range(5))
    )
    assert sum(flow for _, flow in paths) == 15
    assert (
        sum(flow * costs[path[0][1]][path[1][1]] for path, flow in paths)
        == 3 * min_cost
    )


@settings(deadline=None)
@given(*[st.dictionaries(st.integers(0, 7), st.integers(0, 50))] * 2)
def test_plan_moves_only_excess_bytes_and_minimizes_cross_site_traffic(
    sizes, capacities
):
    capacities[8] = max(0, sum(sizes.values()) - sum(capacities.values()))
    sites = {shard: "abc"[shard % 3] for shard in range(9)}
    transfers = plan_transfers(sizes, capacities, sites)
    final_sizes = Counter(sizes)
    site_excess = Counter()
    for source, target, size in transfers:
        final_sizes.update({source: -size, target: size})
    for shard in range(9):
        assert 0 <= final_sizes[shard] <= capacities.get(shard, 0)
        site_excess[sites[shard]] += sizes.get(shard, 0) - capacities.get(shard, 0)
    assert (
        sum(transfer.size_bytes for transfer in transfers)
        == (Counter(sizes) - Counter(capacities)).total()
    )
    assert (
        sum(
            size for source, target, size in transfers if sites[source] != sites[target]
        )
        == (+site_excess).total()
    )


def test_twenty_thousand_shards_need_fewer_transfers_than_shards():
    sizes = {shard: 1000 + shard * 7919 % 500 for shard in range(20_000)}
    assert (
        len(plan_transfers(sizes, equal_capacities(sum(sizes.values()), 21_000)))
        < 21_000
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="capacities"):
        plan_transfers({0: 10}, {0: 4, 1: 5})


@pytest.mark.parametrize("count", [2, 7])
def test_balances_shards_and_preserves_rows_in_contiguous_slots(
    either_spark, tmp_path, count
):
    texts = [
        *EDGE_CASE_TEXTS,
        *["same"] * 300,
        *(generate_text(20, seed) for seed in range(700)),
    ]
    ids = [None, None, *range(11), *[11] * 300, *range(12, 712)]
    df = with_clashing_columns(
        make_documents(either_spark, texts, ids), "shard", "slot", "_metadata"
    )
    old = ShardedCorpus.write(
        df, F.expr("least(doc_id % 9, 3)"), row_bytes(), str(tmp_path / "old [1] %20")
    )
    capacities = equal_capacities(sum(old.sizes().values()), count)
    new = reshard(old, capacities, row_bytes(), str(tmp_path / "new")).shards

    resharded_rows = new.read().withColumn("bytes", row_bytes()).collect()
    assert Counter((row.doc_id, row.text) for row in resharded_rows) == Counter(
        zip(ids, texts)
    )
    assert all(map(extras_survive, resharded_rows))
    for shard, capacity in capacities.items():
        shard_rows = [row for row in resharded_rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            sum(row.bytes for row in shard_rows)
            == new.sizes()[shard]
            == pytest.approx(capacity, abs=300)
        )
    assert (
        ShardedCorpus.load(
            either_spark, new.schema, str(tmp_path / "new/manifest")
        ).files
        == new.files
    )


def test_rewrites_only_files_with_moved_rows(spark, tmp_path):
    df = spark.range(0, 400, numPartitions=8).selectExpr("id", "'xx' AS text")
    old = ShardedCorpus.write(
        df, F.expr("id div 200"), row_bytes(), str(tmp_path / "old")
    )
    result = reshard(
        old, {0: 2000, 1: 1300, 2: 700}, row_bytes(), str(tmp_path / "new")
    )
    assert result.transfers == [(1, 2, 700)]
    assert [file.shard for file in result.retired] == [1, 1]
    assert len(set(old.files) & set(result.shards.files)) == 6
    assert sorted(
        row.id for row in result.shards.read().filter("shard = 2").collect()
    ) == list(range(330, 400))
    assert old.read().count() == 400

    rerun = reshard(
        result.shards, result.shards.sizes(), row_bytes(), str(tmp_path / "again")
    )
    assert (rerun.transfers, rerun.retired, rerun.shards.files) == (
        [],
        [],
        result.shards.files,
    )


@pytest.mark.parametrize("texts", [[], ["x" * 3_000_000, "y"]])
def test_handles_empty_input_and_row_exceeding_shard_capacity(spark, tmp_path, texts):
    old = ShardedCorpus.write(
        make_documents(spark, texts), F.lit(None), row_bytes(), str(tmp_path / "old")
    )
    new = reshard(
        old,
        equal_capacities(sum(old.sizes().values()), 4),
        row_bytes(),
        str(tmp_path / "new"),
    ).shards
    assert sorted(row.text for row in new.read().collect()) == texts
