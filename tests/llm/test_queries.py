"""Test the corpus queries on the sample tables against independently computed results."""

from __future__ import annotations

import html
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
import sentencepiece

from spokehouse.llm import queries
from spokehouse.llm.tokenizer_files import tokenizer_path
from tests.llm.test_repeats import (
    find_removed_word_indices,
    find_duplicate_word_indices,
)
from tests.llm.test_simhash import reference_components, plain_fingerprint
from tests.support.compare import assert_same_rows
from tests.support.tables import table_rows


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in table_rows(sample_dir, "documents")
    }


def test_top_inner_products_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(queries.TOP_INNER_PRODUCTS_SQL))
    assert_same_rows(queries.top_inner_products(spark, sample_dir), expected)


def test_token_ids_and_counts_match_sentencepiece(spark, sample_dir, texts):
    processor = sentencepiece.SentencePieceProcessor(model_file=str(tokenizer_path()))
    ids_by_doc = {key: processor.encode(text) for key, text in sorted(texts.items())}
    expected_pieces = [(key, ids, len(ids), True) for key, ids in ids_by_doc.items()]
    assert (
        sorted(queries.document_pieces(spark, sample_dir).collect()) == expected_pieces
    )
    expected_counts = [
        (key, len(texts[key].encode()), len(ids), len(ids) > 4096)
        for key, ids in ids_by_doc.items()
    ]
    assert (
        sorted(queries.document_token_counts(spark, sample_dir).collect())
        == expected_counts
    )


def test_main_text_matches_article_element_blocks(spark, sample_dir):
    expected = []
    for page in table_rows(sample_dir, "pages"):
        article = page.pop("html").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same_rows(queries.page_main_texts(spark, sample_dir), expected)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in table_rows(sample_dir, "documents")}
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert len(held_out) == pytest.approx(len(labels) / 4, rel=0.2)
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )


def test_deduplicates_fifty_word_passages_across_documents(spark, sample_dir, texts):
    def count_shared_passages(corpus) -> int:
        docs = ((text or "").lower().split() for text in corpus)
        counts = Counter(
            passage
            for words in docs
            for passage in set(map(hash, zip(*(words[i:] for i in range(50)))))
        )
        return sum(count > 1 for count in counts.values())

    rows = queries.documents_without_repeats(spark, sample_dir).collect()
    assert (
        count_shared_passages(texts.values())
        > 0
        == count_shared_passages(row.text for row in rows)
    )
    assert all(
        len(row.text) + row.removed_chars == len(texts[row.doc_id]) for row in rows
    )
    rows, originals = sorted(rows), [text for _, text in sorted(texts.items())]
    for row, required, allowed in zip(
        rows,
        find_duplicate_word_indices(originals, 50),
        find_duplicate_word_indices(originals, 40),
        strict=True,
    ):
        assert (
            required
            <= find_removed_word_indices(texts[row.doc_id], row.removed)
            <= allowed
        )
        assert allowed or row.text == texts[row.doc_id]


def test_source_totals_are_within_tolerance_of_targets(spark, sample_dir, texts):
    rows = queries.source_mix(spark, sample_dir).collect()
    targets = {row.source: row.target for row in rows}
    totals = Counter()
    for row in rows:
        assert (
            row.size == len(texts[row.doc_id].encode().split())
            and row.taken <= 3 * row.size
        )
        totals[row.source] += row.taken
    assert totals == pytest.approx(targets, rel=0.01)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))


def test_components_match_pairwise_reference(spark, sample_dir, texts):
    fingerprints = (f"{plain_fingerprint(text):016x}" for text in texts.values())
    expected = sorted(
        zip(
            texts, fingerprints, reference_components(list(texts), list(texts.values()))
        )
    )
    assert (
        sorted(queries.near_duplicate_components(spark, sample_dir).collect())
        == expected
    )
