"""Test bottom-k sketches against exact shingle sets."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from spokehouse.llm.fingerprints import BottomK, sketch_to_hex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)

SKETCHES = BottomK(k=256)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def compute_sketch_estimates(spark, pairs: list[tuple]) -> list:
    df = spark.createDataFrame(pairs, "one string, other string")
    df = df.select(
        "*",
        SKETCHES.sketch(F.col("one")).alias("a"),
        SKETCHES.sketch(F.col("other")).alias("b"),
    )
    a, b = F.col("a"), F.col("b")
    estimates = (
        SKETCHES.resemblance(a, b),
        SKETCHES.containment(a, b),
        SKETCHES.distinct_shingles(a),
    )
    return df.select("one", "other", *estimates).collect()


def test_estimates_are_exact_for_texts_with_few_shingles(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100, 1),
        generate_text(60, 1).upper(),
        generate_text(30, 1) + " " + generate_text(50, 2),
        "la " * 5000,
    ]
    for (
        text_a,
        text_b,
        resemblance,
        containment,
        distinct_count,
    ) in compute_sketch_estimates(spark, list(product(texts, repeat=2))):
        a, b = shingles(text_a), shingles(text_b)
        assert resemblance == (len(a & b) / len(a | b) if a | b else 1)
        assert containment == (len(a & b) / len(a) if a else 1)
        assert distinct_count == len(a)


def test_estimates_for_long_texts_are_within_sampling_error(spark):
    pairs = [
        (
            generate_text(size, 1) + " " + generate_text(suffix_size, 2),
            generate_text(size, 1),
        )
        for size in (3000, 200_000)
        for suffix_size in (0, size)
    ]
    for (
        text_a,
        text_b,
        resemblance,
        containment,
        distinct_count,
    ) in compute_sketch_estimates(spark, pairs):
        a, b = shingles(text_a), shingles(text_b)
        assert resemblance == pytest.approx(len(a & b) / len(a | b), abs=0.1)
        assert containment == pytest.approx(len(a & b) / len(a), abs=0.1)
        assert distinct_count == pytest.approx(len(a), rel=0.2)


def test_containment_is_null_when_no_shingle_of_the_short_text_is_sampled(spark):
    assert (
        compute_sketch_estimates(
            spark, [(generate_text(5, 1), generate_text(200_000, 1))]
        )[0][3]
        is None
    )


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(6000, 3).split()
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 6000, 100)]
    full_sketch, *half_sketches = (
        SKETCHES.sketch(F.lit(" ".join(span)))
        for span in (words, words[:3004], words[3000:])
    )
    expected, merged = (
        spark.range(1)
        .select(full_sketch, SKETCHES.merge(*half_sketches, F.lit(None)))
        .first()
    )
    assert merged == expected and len(expected) == 256

    df = with_clashing_columns(
        make_documents(spark, chunks * 3 + [None], [1] * 120 + [None] * 60 + [2]),
        "hash",
    )
    groups = SKETCHES.merge_groups(
        df.withColumn("sketch", SKETCHES.sketch(F.col("text"))), ["doc_id", "hash"]
    )
    assert {row.doc_id: row.sketch for row in groups.collect()} == {
        1: expected,
        None: expected,
        2: [],
    }


def test_sketching_uses_no_python_udf_and_handles_empty_input(spark, capsys):
    df = make_documents(spark, []).withColumn("sketch", SKETCHES.sketch(F.col("text")))
    merged = SKETCHES.merge_groups(df, ["doc_id"])
    make_documents(spark, ["a"]).select(SKETCHES.sketch(F.col("text"))).explain()
    assert "Python" not in capsys.readouterr().out
    assert merged.collect() == []


def test_sketch_to_hex_uses_sixteen_digits_per_hash(spark):
    encoded = (
        spark.range(1)
        .select(sketch_to_hex(F.expr("array(10L, 255L)")), sketch_to_hex(F.lit(None)))
        .first()
    )
    assert encoded == ("000000000000000a00000000000000ff", "")
