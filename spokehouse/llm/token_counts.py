"""Token counting with a cache keyed by content hash, to avoid re-encoding the same content with the same tokenizer."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from importlib.metadata import version
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import apply_in_slices
from spokehouse.llm.columns import column, sanitise_text
from spokehouse.operators.checkpoints import (
    materialize_with_stats,
    materialize_as_parquet,
)
from spokehouse.operators.joins import lookup_join, salted_join
from spokehouse.workspace import exists, literal_path, unique_id


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a sentencepiece ``.model`` or tokenizers ``.json`` file, and the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> Tokenizer:
        library_by_suffix = {".model": "sentencepiece", ".json": "tokenizers"}
        if Path(path).suffix not in library_by_suffix:
            raise ValueError(f"{path} is neither a .model nor a .json file")
        return cls(library_by_suffix[Path(path).suffix], Path(path).read_bytes())

    def version_digest(self) -> str:
        """Hash the tokenizer file and library version, since either can affect token counts."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def count(self, texts: list[str]) -> list[int]:
        """Count the tokens in each text, without special tokens (BOS, EOS, etc.), truncation or padding."""
        if self.library == "sentencepiece":
            return [len(self._encoder.encode(text)) for text in texts]
        return [
            len(self._encoder.encode(text, add_special_tokens=False)) for text in texts
        ]

    @cached_property
    def _encoder(self) -> sentencepiece.SentencePieceProcessor | tokenizers.Tokenizer:
        if self.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self.content)
        encoder = tokenizers.Tokenizer.from_buffer(self.content)
        encoder.no_truncation()
        encoder.no_padding()
        return encoder


class TokenCounts(NamedTuple):
    """The key, ``n_bytes`` and ``n_tokens`` of every row, and the number of distinct texts encoded (cache misses)."""

    rows: DataFrame
    encoded: int


def count_tokens(
    df: DataFrame,
    tokenizer_path: str | Path,
    cache_dir: str,
    key: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] | None = None,
) -> TokenCounts:
    """Count the tokens in each full text, encoding only cache misses and appending their counts to the cache.

    Before hashing, measuring and encoding, nulls become empty strings, invalid UTF-8 is repaired and the optional
    ``normalise`` is applied (use it to match training preprocessing). Every row gets a result, including duplicates
    and rows with a null key; other columns are dropped. Runs can share a cache, as duplicate entries are harmless.

    Misses are identified by digest in a single cache scan. One input row is then selected per missing digest, so
    the texts are shuffled only if there are too many misses to broadcast.
    """
    spark = df.sparkSession
    tokenizer = Tokenizer.read(tokenizer_path)
    tokenizer_cache_dir = f"{cache_dir}/tokenizer={tokenizer.version_digest()}"
    content = normalise(sanitise_text(text)) if normalise else sanitise_text(text)
    documents = df.select(
        column(key).alias("key"), F.coalesce(content, F.lit("")).alias("content")
    ).selectExpr(
        "*", "unhex(sha2(content, 256)) AS digest", "xxhash64(key, content) AS row_hash"
    )

    digests = materialize_as_parquet(
        documents.selectExpr(
            "key", "bigint(octet_length(content)) AS n_bytes", "digest", "row_hash"
        )
    )
    misses = materialize_with_stats(
        digests.groupBy("digest").agg(F.min("row_hash").alias("row_hash")),
        as_parquet=True,
    )
    counts = digests.selectExpr("digest", "0L AS n_tokens").limit(0)
    if exists(spark, tokenizer_cache_dir):
        cache = spark.read.schema(counts.schema).parquet(
            literal_path(tokenizer_cache_dir), recursiveFileLookup=True
        )
        counts = materialize_as_parquet(lookup_join(cache, misses, ["digest"], "semi"))
        misses = materialize_with_stats(
            misses.rows.join(counts, "digest", "anti"), as_parquet=True
        )
    if misses.count:
        # Write each run to its own directory to avoid conflicts between runs that share the cache.
        run_dir = f"{tokenizer_cache_dir}/run={unique_id()}"
        _build_cache_entries(
            lookup_join(documents, misses, ["row_hash"], "semi"), tokenizer
        ).write.parquet(run_dir)
        counts = counts.union(
            spark.read.schema(counts.schema).parquet(literal_path(run_dir))
        )
    # Materialize before joining: Spark can't split a skewed partition directly after an aggregation on the join key.
    counts = materialize_as_parquet(
        counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    with_counts = salted_join(digests, counts, ["digest"])
    return TokenCounts(
        with_counts.select(F.col("key").alias(key), "n_bytes", "n_tokens"), misses.count
    )


def _build_cache_entries(uncached: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build one cache entry per digest, deduplicating input rows that share both key and content."""
    broadcast_tokenizer = uncached.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        dict_encoded = texts.dictionary_encode()
        return pa.array(
            broadcast_tokenizer.value.count(dict_encoded.dictionary.to_pylist()),
            pa.int64(),
        ).take(dict_encoded.indices)

    return uncached.select(
        "digest",
        apply_in_slices(count_batch_tokens, F.col("content"), "bigint").alias(
            "n_tokens"
        ),
    ).distinct()
