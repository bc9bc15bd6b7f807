"""SimHash near-duplicate detection. Texts are read once; only keys and fingerprints are materialized and shuffled."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import apply_in_slices
from spokehouse.llm.columns import column, pack_rows, unpack_rows
from spokehouse.llm.pigeonring import find_near_duplicate_edges
from spokehouse.operators.checkpoints import (
    materialize_with_stats,
    materialize_as_parquet,
)
from spokehouse.operators.graphs import connected_components
from spokehouse.operators.joins import lookup_join

_SEED = 42
# Sum bits in batches small enough not to overflow a 16-bit counter.
_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Detect near-duplicate documents whose fingerprints are within a Hamming distance of ``max_distance``.

    Shingles are n-grams of ``shingle_words`` words, with ASCII letters lowercased; a shorter text is a single shingle.
    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the full text's shingles, counting
    repeats. Null texts and texts with no words get fingerprint 0 and are matched like any other.
    """

    shingle_words: int = 3
    max_distance: int = 2
    bucket_rows: int = 1024

    def fingerprint(self, text: Column) -> Column:
        """Return the 64-bit SimHash fingerprint as a signed bigint."""

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.frombuffer(
                    b"".join(map(self._fingerprint, texts.to_pylist())), np.int64
                )
            )

        return apply_in_slices(
            fingerprint_batch, F.coalesce(text, F.lit("")).cast("binary"), "bigint"
        )

    def components(
        self, df: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's key, ``fingerprint`` and ``component_id`` (the minimum key in its connected component).

        Duplicate rows are preserved and other columns are dropped. ``component_id`` is null only if every key in the
        component is null. Fingerprints are deduplicated first, so exact duplicates add no matching cost.
        """
        fingerprints = materialize_as_parquet(
            df.select(
                column(key).alias("key"),
                self.fingerprint(column(text)).alias("fingerprint"),
            )
        )
        labelled = lookup_join(
            fingerprints, self._groups(fingerprints), ["fingerprint"], "left"
        )
        component_id = F.coalesce("leader", "key").alias("component_id")
        return labelled.select(F.col("key").alias(key), "fingerprint", component_id)

    def deduplicate(
        self, df: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep exactly one row per component, the one with the minimum key (nulls last), with its columns unchanged.

        Ties are broken by a hash of the text. The lookup table only covers rows that have a duplicate.
        """
        sort_key = F.struct(
            column(key).isNull().alias("last"),
            column(key).alias("key"),
            F.xxhash64(column(text)),
        )
        fingerprints = materialize_as_parquet(
            df.select(
                sort_key.alias("key"),
                self.fingerprint(column(text)).alias("fingerprint"),
            )
        )
        duplicate_keys = (
            lookup_join(fingerprints, self._groups(fingerprints), ["fingerprint"])
            .groupBy("key", F.expr("key = leader AS leads"))
            .count()
            .filter("NOT leads OR count > 1")
        )
        duplicate_keys = materialize_with_stats(
            duplicate_keys.drop("count"), repeated_leaders="count_if(leads)"
        )
        flagged = lookup_join(
            pack_rows(df, key=sort_key), duplicate_keys, ["key"], "left"
        )
        deduplicated = flagged.filter("leads IS NULL")
        if duplicate_keys.metrics["repeated_leaders"]:
            deduplicated = deduplicated.union(
                flagged.filter("leads").dropDuplicates(["key"])
            )
        return unpack_rows(deduplicated)

    def _groups(self, fingerprints: DataFrame) -> DataFrame:
        """Map each ``fingerprint`` with an exact or near duplicate to its component's minimum key (``leader``)."""
        distinct_fingerprints = materialize_as_parquet(
            fingerprints.groupBy("fingerprint").agg(
                F.min("key").alias("key"), F.count("*").alias("copies")
            )
        )
        edges = materialize_as_parquet(
            find_near_duplicate_edges(
                distinct_fingerprints, self.max_distance, self.bucket_rows
            )
        )
        nodes = edges.selectExpr("explode(array(one, other)) AS node").distinct()
        components = connected_components(nodes, edges).withColumnRenamed(
            "node", "fingerprint"
        )
        duplicates = distinct_fingerprints.join(
            components, "fingerprint", "left"
        ).filter("copies > 1 OR component IS NOT NULL")
        duplicates = materialize_as_parquet(
            duplicates.selectExpr(
                "fingerprint", "key", "coalesce(component, fingerprint) AS component"
            )
        )
        canonical_keys = duplicates.groupBy("component").agg(
            F.min("key").alias("leader")
        )
        return lookup_join(duplicates, canonical_keys, ["component"]).select(
            "fingerprint", "leader"
        )

    def _fingerprint(self, text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)),
            np.uint64,
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()
