"""Test the output of each corpus pipeline stage, including on edge-case rows and empty input."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from spokehouse.llm.pieces import decode_pieces
from spokehouse.llm.shipping import ship_library
from spokehouse.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    extras_survive,
    generate_text,
    with_clashing_columns,
)
from tests.support.deliveries import list_scratch_entries
from tests.test_retries import fail_first_task_attempt

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = generate_text(60, 99)
CLEAN_DOCS = {doc_id: generate_text(200, doc_id) for doc_id in range(1, 13)}
DIRTY_DOCS = {
    20: None,
    21: "404 ... 404",
    22: CLEAN_DOCS[1],
    23: CLEAN_DOCS[2].upper().replace(" ", "\n", 3),
    24: f"{generate_text(140, 24)}\n{PASSAGE}",
    25: f"{PASSAGE}\n{generate_text(200, 25)}",
    26: PASSAGE,
}


@pytest.fixture
def corpus(spark):
    rows = [
        (key, text, "aa", "ab"[key % 2], text and len(text))
        for key, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_stage_removes_expected_content_despite_task_retries(spark, corpus):
    results = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        results[name] = stage(
            spark, fail_first_task_attempt(corpus.coalesce(2)), ""
        ).collect()
        corpus = spark.createDataFrame(results[name], SCHEMA)
    ids_by_stage = {
        name: sorted(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert ids_by_stage["language_id"] == [*CLEAN_DOCS, 22, 23, 24, 25, 26]
    assert ids_by_stage["near_dedup"] == [*CLEAN_DOCS, 24, 25, 26]
    expected_texts = CLEAN_DOCS | {24: DIRTY_DOCS[24], 25: generate_text(200, 25)}
    assert {
        row.doc_id: (row.text, row.n_chars) for row in results["substring_dedup"]
    } == {key: (text, len(text)) for key, text in expected_texts.items()}
    assert Counter(row.source for row in results["source_mix"]) == {"a": 5, "b": 9}


@pytest.mark.parametrize("labels", [["aa"], ["aa", "aa", None], ["zz"]])
def test_drops_unknown_language_text_regardless_of_label(spark, labels):
    # The foreign-language text and the gibberish are synthetic test data.
    outliers = [
        (99, text, label)
        for text in ("совсем другой язык " * 20, "xqzw jjfh wqxc " * 20)
        for label in labels
    ]
    rows = [(key, text, "aa") for key, text in CLEAN_DOCS.items()] + outliers
    filtered_df = corpus_pipeline.identify_languages(
        spark, spark.createDataFrame(rows, ["doc_id", "text", "lang"]), ""
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(CLEAN_DOCS)


def test_pipeline_writes_token_ids_that_decode_to_cleaned_texts(
    spark, corpus, tmp_path
):
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    ship_library(spark)
    scratch_before = list_scratch_entries(spark)
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    assert list_scratch_entries(spark) <= scratch_before
    rows = decode_pieces(
        spark.read.parquet(str(tmp_path / "out")), tokenizer_path()
    ).collect()
    expected_texts = CLEAN_DOCS | {24: DIRTY_DOCS[24], 25: generate_text(200, 25)}
    assert len(rows) == 14 and all(
        row.round_trips and row.text == expected_texts[row.doc_id] for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(spark, name, stage):
    rows = [
        (doc_id, text, "aa", None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(100_000, 1)])
    ]
    rows += [(None, None, None, None, None), (None, generate_text(50, 2), None, "a", 1)]
    input_df = with_clashing_columns(
        spark.createDataFrame(rows * 2, SCHEMA), "document", "removed", "score", "ids"
    )
    result_df = stage(spark, input_df, "")
    result_rows = result_df.collect()
    assert result_rows and stage(spark, input_df.limit(0), "").collect() == []
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == input_df.dtypes and all(
            map(extras_survive, result_rows)
        )
