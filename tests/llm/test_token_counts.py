"""Test cached token counts against the tokenizer libraries, and that cache hits skip encoding."""

from __future__ import annotations

from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from spokehouse.llm.token_counts import count_tokens
from spokehouse.llm.tokenizer_files import PIECE_MODEL, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_invalid_utf8_document,
    make_documents,
    generate_text,
    with_clashing_columns,
)

BYTE_BPE = "byte_bpe_50k.json"


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    path = str(tokenizer_path(name))
    if name == PIECE_MODEL:
        return list(
            map(
                len, sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
            )
        )
    return list(
        map(
            len,
            tokenizers.Tokenizer.from_file(path).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    )


@pytest.mark.parametrize("name", [PIECE_MODEL, BYTE_BPE])
def test_token_counts_match_reference_tokenizer(either_spark, tmp_path, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000, 1), *["copied"] * 60]
    ids = [None, *range(13), *[13] * 30, *range(14, 44)]
    df = with_clashing_columns(make_documents(either_spark, texts, ids), "n_tokens")
    counts = count_tokens(df, tokenizer_path(name), str(tmp_path / "cache"))
    contents = [text or "" for text in texts]
    expected = zip(
        ids,
        (len(text.encode()) for text in contents),
        reference_token_counts(name, contents),
    )
    assert Counter(counts.rows.collect()) == Counter(expected)
    assert counts.encoded == len(set(contents))


def test_encodes_and_appends_only_distinct_cache_misses(spark, tmp_path):
    def count_cache_misses(texts: list[str], name: str = PIECE_MODEL) -> int:
        counts = count_tokens(
            make_documents(spark, texts), tokenizer_path(name), str(tmp_path)
        )
        assert [
            row.n_tokens for row in sorted(counts.rows.collect())
        ] == reference_token_counts(name, texts)
        return counts.encoded

    assert count_cache_misses([]) == 0
    assert count_cache_misses(["a b", "c", "c"]) == 2
    assert count_cache_misses(["c", "new", "new", "a b"]) == 1
    cache_files = set(tmp_path.rglob("*.parquet"))
    assert count_cache_misses(["new", "c"]) == 0
    assert set(tmp_path.rglob("*.parquet")) == cache_files
    assert count_cache_misses(["new", "c"], BYTE_BPE) == 2
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_uses_cached_counts_despite_duplicate_entries(spark, tmp_path):
    df = make_documents(spark, ["a b c"])
    count_tokens(df, tokenizer_path(), str(tmp_path))
    cache_dir = str(next(tmp_path.glob("tokenizer=*")))
    spark.read.parquet(cache_dir).withColumn(
        "n_tokens", F.lit(1).cast("bigint")
    ).write.parquet(cache_dir, "append")
    assert count_tokens(df, tokenizer_path(), str(tmp_path)).rows.collect() == [
        (0, 5, 1)
    ]


def test_texts_equal_after_normalisation_share_cache_entry(spark, tmp_path):
    df = make_documents(spark, ["Caf� BAR"]).union(make_invalid_utf8_document(spark))
    assert (
        count_tokens(df, tokenizer_path(), str(tmp_path), normalise=F.lower).encoded
        == 1
    )


def test_rejects_unsupported_tokenizer_format(spark, tmp_path):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(make_documents(spark, []), "ranks.tiktoken", str(tmp_path))
