"""Test language identification on synthetic languages against a pure-Python naive Bayes reference."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from spokehouse.llm.language import (
    LanguageModel,
    NGrams,
    filter_identified_leave_one_out,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_invalid_utf8_document,
    make_documents,
    extras_survive,
    generate_text,
    with_clashing_columns,
)

SYLLABLES = {"aa": "ba ko ri ta", "bb": "ba ko sch ü", "cc": "ri ta ño que"}
EXAMPLES = [
    (generate_text(40, seed, SYLLABLES[lang]), lang)
    for seed, lang in enumerate(["aa", "aa", "bb", "cc"] * 10)
]


def fit(spark, examples: list[tuple], **options) -> LanguageModel:
    training_df = with_clashing_columns(
        spark.createDataFrame(examples, "text string, lang string")
    )
    return LanguageModel.fit(training_df, **options)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return fit(spark, [*EXAMPLES, ("unlabelled", None), (None, "dd"), ("123", "dd")])


def test_predicts_language_of_unseen_texts(spark, model):
    labels = list(SYLLABLES) * 20
    texts = [
        generate_text(15, 1000 + seed, SYLLABLES[lang])
        for seed, lang in enumerate(labels)
    ]
    assert model.languages == list(SYLLABLES)
    assert [
        row.lang_pred
        for row in sorted(model.predict(make_documents(spark, texts)).collect())
    ] == labels


def test_scores_match_naive_bayes_without_hashing(spark):
    def extract_ngrams(text: str) -> list[str]:
        padded = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} $"
        return [
            padded[start : start + length]
            for length in (1, 2)
            for start in range(len(padded) - 1)
        ]

    counts = {lang: Counter() for lang in SYLLABLES}
    for text, lang in EXAMPLES:
        counts[lang].update(extract_ngrams(text))
    vocab = set().union(*counts.values())
    priors = Counter(lang for _, lang in EXAMPLES)
    fitted = fit(spark, EXAMPLES, ngrams=NGrams(longest=2, bucket_bits=20))
    for row in fitted.predict(
        make_documents(spark, ["ba", "Ko, BA!", "ri 7 ta", "xyz"])
    ).collect():
        in_vocab = [gram for gram in extract_ngrams(row.text) if gram in vocab]
        joint = {
            lang: priors[lang]
            * math.prod(
                (freqs[gram] + 0.5) / (freqs.total() + 0.5 * len(vocab))
                for gram in in_vocab
            )
            for lang, freqs in counts.items()
        }
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            math.sqrt(joint[row.lang_pred]) / sum(map(math.sqrt, joint.values())), 1e-4
        )
        assert row.familiarity == len(in_vocab) / len(extract_ngrams(row.text))


def test_long_text_is_classified_without_truncation(spark, model):
    text = (
        generate_text(100_000, 1, SYLLABLES["aa"])
        + " "
        + generate_text(400_000, 2, SYLLABLES["bb"])
    )
    assert (
        model.predict(make_documents(spark, ["ri ta que", text, "ño"]))
        .orderBy("doc_id")
        .collect()[1]
        .lang_pred
        == "bb"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    df = make_documents(spark, EDGE_CASE_TEXTS * 2).union(
        make_invalid_utf8_document(spark)
    )
    rows = model.predict(with_clashing_columns(df, "score", "lang_pred")).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 1 and all(map(extras_survive, rows))
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES, 0 < row.score <= 1) == (
            has_letter,
            has_letter,
        )
        assert has_letter or (row.lang_pred, row.score, row.familiarity) == (
            "und",
            0,
            0,
        )


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit(spark, [("same text", "zz"), ("same text", "mm")])
    assert tied_model.predict(make_documents(spark, ["same"])).select(
        "lang_pred", "score"
    ).first() == ("mm", 0.5)


def test_empty_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark, model
):
    empty_model = fit(spark, [])
    assert (
        empty_model.predict(make_documents(spark, ["text"])).first().lang_pred == "und"
    )
    assert empty_model.keep_identified(
        make_documents(spark, ["text", None, "42"])
    ).collect() == [(0, "text")]
    assert model.predict(make_documents(spark, [])).collect() == []


def test_rejects_ambiguous_and_unknown_language_texts(spark, model):
    texts = [
        generate_text(30, 5, SYLLABLES["cc"]),
        None,
        "42",
        "ba",
        "совсем другой язык " * 20,
    ]
    df = with_clashing_columns(make_documents(spark, texts), "score")
    identified_df = model.keep_identified(df)
    assert identified_df.columns == df.columns and [
        row.doc_id for row in identified_df.collect()
    ] == [0]


@pytest.mark.parametrize(
    "text", ["ba xy ko", generate_text(20_000, 1)], ids=["short", "long"]
)
def test_leave_one_out_matches_model_fitted_without_the_example_or_its_duplicates(
    spark, model, text
):
    expected = model.predict(make_documents(spark, [text])).first()
    df = spark.createDataFrame(
        [*EXAMPLES, (text, "bb"), (text, "bb"), (text, "dd")],
        "text string, lang string",
    )

    def count_retained(score_delta: float, familiarity_delta: float) -> int:
        thresholds = {
            "min_score": expected.score + score_delta,
            "min_familiarity": expected.familiarity + familiarity_delta,
        }
        return sum(
            row.text == text
            for row in filter_identified_leave_one_out(df, **thresholds).collect()
        )

    assert (
        count_retained(-1e-5, 0),
        count_retained(1e-5, 0),
        count_retained(-1e-5, 1e-9),
    ) == (3, 0, 0)


def test_fit_raises_when_model_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        fit(spark, EXAMPLES, ngrams=NGrams(bucket_bits=24))
