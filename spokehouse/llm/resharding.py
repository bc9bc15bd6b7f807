"""Resharding by minimum-cost flow: fit a sharded corpus into new capacities while moving the fewest bytes.

The planner uses only file sizes. Rows are never shuffled: each file containing a reassigned block is read once and
rewritten to the partition directories of its target shards. All other files are left in place.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.llm.columns import count_at_most, pack_rows, unpack_rows
from spokehouse.llm.min_cost_flow import FlowNetwork
from spokehouse.llm.offsets import with_offsets
from spokehouse.operators.joins import lookup_join
from spokehouse.workspace import literal_path

# The per-byte move cost exceeds the cross-site penalty, so minimising bytes moved takes priority.
_MOVE_COST, _CROSSING_COST = 2, 1
_ROWS_PER_CHUNK = 256
_MANIFEST_SCHEMA = "path string, shard int, rows bigint, size_bytes bigint"

# Maps each file path to the (start offset, target shard) of its blocks.
_BlocksByFile = dict[str, list[tuple[int, int]]]


class ShardFile(NamedTuple):
    path: str
    shard: int
    rows: int
    size_bytes: int


class Transfer(NamedTuple):
    source: int
    target: int
    size_bytes: int


@dataclass(frozen=True)
class ShardedCorpus:
    """A sharded corpus, defined by its row schema and each shard's Parquet files in read order."""

    spark: SparkSession
    schema: StructType
    files: list[ShardFile]

    @classmethod
    def write(
        cls, df: DataFrame, shard: Column, size: Column, folder: str
    ) -> ShardedCorpus:
        """Write to a new directory partitioned by ``shard``, replacing any column of that name. Null maps to shard 0."""
        df.withColumn(
            "shard", F.coalesce(shard.cast("int"), F.lit(0))
        ).write.partitionBy("shard").parquet(folder)
        return cls.scan(df.sparkSession, df.drop("shard").schema, size, folder)

    @classmethod
    def scan(
        cls, spark: SparkSession, schema: StructType, size: Column, folder: str
    ) -> ShardedCorpus:
        """Collect per-file row counts and sizes from a directory partitioned by ``shard``.

        ``size`` is a row's size in bytes. Nulls and values below 1 count as 1.
        """
        df = spark.read.schema(
            StructType(schema.fields[:]).add("shard", "integer")
        ).parquet(literal_path(folder))
        file_stats_df = df.groupBy(
            df.metadataColumn("_metadata")["file_path"], "shard"
        ).agg(F.count("*"), F.sum(F.greatest(size, F.lit(1))))
        return cls(spark, schema, sorted(map(ShardFile._make, file_stats_df.collect())))

    @classmethod
    def load(
        cls, spark: SparkSession, schema: StructType, manifest_path: str
    ) -> ShardedCorpus:
        """Load a corpus from a manifest written by :meth:`save`."""
        entries = (
            spark.read.schema(f"position bigint, {_MANIFEST_SCHEMA}")
            .parquet(literal_path(manifest_path))
            .collect()
        )
        return cls(spark, schema, [ShardFile(*entry[1:]) for entry in sorted(entries)])

    def save(self, manifest_path: str) -> None:
        entries = [(position, *file) for position, file in enumerate(self.files)]
        _create_local_df(
            self.spark, entries, f"position bigint, {_MANIFEST_SCHEMA}"
        ).coalesce(1).write.parquet(manifest_path)

    def sizes(self) -> dict[int, int]:
        totals: Counter[int] = Counter()
        for file in self.files:
            totals[file.shard] += file.size_bytes
        return dict(totals)

    def read(self) -> DataFrame:
        """Read all rows with their ``shard`` and ``slot``, a contiguous zero-based index within the shard."""
        row_counts: Counter[int] = Counter()
        file_offsets = []
        for file in self.files:
            file_offsets.append((file.path, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        df = _read_file_rows(self, (file.path for file in self.files))
        df = lookup_join(
            df,
            _create_local_df(
                self.spark, file_offsets, "path string, shard int, first bigint"
            ),
            ["path"],
        )
        return unpack_rows(
            df.withColumn("slot", F.col("first") + F.col("row_index")), "shard", "slot"
        )


class ReshardResult(NamedTuple):
    """The resharded corpus, the transfers applied, and the old files that are no longer referenced."""

    shards: ShardedCorpus
    transfers: list[Transfer]
    retired: list[ShardFile]


def equal_capacities(total_bytes: int, num_shards: int) -> dict[int, int]:
    """Return capacities for shards numbered from 0 that sum to ``total_bytes`` and differ by at most one byte."""
    return {
        shard: total_bytes // num_shards + (shard < total_bytes % num_shards)
        for shard in range(num_shards)
    }


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    sites: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Plan transfers that fit the current shard sizes into the new capacities while moving the fewest bytes.

    Ties are broken by minimising traffic between ``sites``, such as racks or regions. Shards are connected through
    one hub per site, so the flow network grows linearly rather than quadratically with the number of shards.
    """
    total_bytes = sum(sizes.values())
    if (
        sum(capacities.values()) < total_bytes
        or min(capacities.values(), default=0) < 0
    ):
        raise ValueError(
            f"the capacities must not be negative and must hold all {total_bytes} bytes"
        )
    hubs = {
        shard: ("site", (sites or {}).get(shard, "")) for shard in (*sizes, *capacities)
    }
    network = FlowNetwork()
    for shard, size in sorted(sizes.items()):
        network.connect("supply", ("old", shard), size)
        network.connect(("old", shard), ("new", shard), size)
        network.connect(("old", shard), hubs[shard], size, _MOVE_COST)
    for shard, capacity in sorted(capacities.items()):
        network.connect(hubs[shard], ("new", shard), capacity)
        network.connect(("new", shard), "demand", capacity)
    for hub in sorted(set(hubs.values())):
        network.connect(hub, "backbone", total_bytes, _CROSSING_COST)
        network.connect("backbone", hub, total_bytes)
    transfers = (
        Transfer(path[0][1], path[-1][1], amount)
        for path, amount in network.cheapest_flow("supply", "demand")
    )
    return sorted(
        transfer for transfer in transfers if transfer.source != transfer.target
    )


def reshard(
    corpus: ShardedCorpus,
    capacities: Mapping[int, int],
    size: Column,
    folder: str,
    sites: Mapping[int, str] | None = None,
) -> ReshardResult:
    """Execute the plan from :func:`plan_transfers`, writing the affected files and a ``manifest`` to a new directory.

    Each transfer takes blocks of consecutive rows from the end of its source shard. A row is assigned to the block
    containing its middle byte, so a shard deviates from its capacity by at most half a row per split point. Rows are
    never split, even if larger than a shard. ``size`` must be the expression used to measure ``corpus``.

    Nulls, duplicate texts and duplicate rows get no special handling, and an empty corpus produces no data files.
    Existing files are never modified or deleted.
    """
    transfers = plan_transfers(corpus.sizes(), capacities, sites)
    blocks = _to_row_blocks(corpus, _plan_byte_blocks(corpus, transfers), size)
    reassigned_df = _with_new_shard(
        _read_file_rows(corpus, blocks), blocks, F.col("row_index")
    )
    reassigned_df = unpack_rows(
        reassigned_df.sortWithinPartitions("shard", "path", "row_index"), "shard"
    )
    rewritten = ShardedCorpus.write(
        reassigned_df, F.col("shard"), size, f"{folder}/files"
    )
    new_corpus = ShardedCorpus(
        corpus.spark,
        corpus.schema,
        [file for file in corpus.files if file.path not in blocks] + rewritten.files,
    )
    new_corpus.save(f"{folder}/manifest")
    return ReshardResult(
        new_corpus, transfers, [file for file in corpus.files if file.path in blocks]
    )


def _plan_byte_blocks(
    corpus: ShardedCorpus, transfers: Iterable[Transfer]
) -> _BlocksByFile:
    """Return the byte offset and target shard of each block in every file affected by a transfer."""
    allocations_by_shard = {
        shard: deque([[shard, size]]) for shard, size in corpus.sizes().items()
    }
    for source, target, size_bytes in transfers:
        allocations_by_shard[source][0][1] -= size_bytes
        allocations_by_shard[source].append([target, size_bytes])
    blocks_by_file = {}
    for file in corpus.files:
        blocks = []
        start = 0
        allocations = allocations_by_shard[file.shard]
        while start < file.size_bytes:
            target, remaining_bytes = allocations.popleft()
            if block_size := min(remaining_bytes, file.size_bytes - start):
                blocks.append((start, target))
                allocations.appendleft([target, remaining_bytes - block_size])
                start += block_size
        if blocks != [(0, file.shard)]:
            blocks_by_file[file.path] = blocks
    return blocks_by_file


def _to_row_blocks(
    corpus: ShardedCorpus, blocks: _BlocksByFile, size: Column
) -> _BlocksByFile:
    """Convert block offsets from bytes to rows. Only multi-block files are read, and only row sizes are shuffled."""
    split_files = {
        path: file_blocks
        for path, file_blocks in blocks.items()
        if len(file_blocks) > 1
    }
    df = _read_file_rows(corpus, split_files, size=F.greatest(size, F.lit(1)))
    df = df.selectExpr(
        "path", f"row_index div {_ROWS_PER_CHUNK} AS stretch", "row_index", "size"
    )
    df = with_offsets(df, "path", "stretch", ["row_index"], "size")
    block_starts_df = (
        _with_new_shard(df, split_files, F.expr("offset + size div 2"))
        .groupBy("path", "shard")
        .min("row_index")
    )
    row_blocks = defaultdict(list)
    for path, target, first_row in block_starts_df.collect():
        row_blocks[path].append((first_row, target))
    unchanged_paths = {
        file.path
        for file in corpus.files
        if row_blocks.get(file.path) == [(0, file.shard)]
    }
    return {
        path: sorted(row_blocks.get(path, file_blocks))
        for path, file_blocks in blocks.items()
        if path not in unchanged_paths
    }


def _with_new_shard(
    df: DataFrame, blocks: _BlocksByFile, position: Column
) -> DataFrame:
    """Add each row's target ``shard``, taken from the block containing its position in the file."""
    entries = [(path, *zip(*file_blocks)) for path, file_blocks in blocks.items()]
    lookup_df = _create_local_df(
        df.sparkSession,
        entries,
        "path string, starts array<bigint>, targets array<int>",
    )
    block_index = (
        count_at_most(
            F.col("starts"), position, max(map(len, blocks.values()), default=0)
        )
        - 1
    )
    return (
        lookup_join(df, lookup_df, ["path"])
        .withColumn("shard", F.col("targets")[block_index])
        .drop("starts", "targets")
    )


def _read_file_rows(
    corpus: ShardedCorpus, paths: Iterable[str], **extra_columns: Column
) -> DataFrame:
    """Read the given files as packed rows with ``path`` and ``row_index`` columns."""
    df = corpus.spark.read.schema(corpus.schema).parquet(
        *(literal_path(unquote(path)) for path in paths)
    )
    metadata = df.metadataColumn("_metadata")
    return pack_rows(
        df, path=metadata["file_path"], row_index=metadata["row_index"], **extra_columns
    )


def _create_local_df(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
