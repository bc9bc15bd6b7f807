"""Test substring deduplication against a sequential, in-memory reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from spokehouse.llm.repeats import (
    DedupRules,
    _find_occurrences,
    with_deduplicated_text,
    deduplicate_text,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_invalid_utf8_document,
    make_documents,
    extras_survive,
    generate_text,
    with_clashing_columns,
)

LINE_DEDUP_RULES = DedupRules(min_words=1, passage_words=None)


def deduplicate_and_verify(
    spark, texts: list[str | None], rules: DedupRules = DedupRules()
) -> list[str | None]:
    """Return the deduplicated texts, asserting that each equals its original with the reported spans removed."""
    rows = sorted(
        with_deduplicated_text(make_documents(spark, texts), rules=rules).collect()
    )
    for row in rows:
        text = row.text
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text == row.kept_text
    return [row.kept_text for row in rows]


def find_duplicate_word_indices(
    texts: list[str], passage_words: int | None = None
) -> list[set[int]]:
    """Return, per text, the indices of words in a previously seen line or passage of ``passage_words`` words."""
    seen, duplicate_indices = set(), []
    for text in texts:
        words, spans = [], set()
        for line in map(str.split, text.lower().split("\n")):
            spans.add((len(words), len(words) + len(line)))
            words += line
        if passage_words:
            spans |= {
                (end - passage_words, end)
                for end in range(passage_words, len(words) + 1)
            }
        duplicate_indices.append(set())
        for start, end in sorted(spans):
            if (span_text := " ".join(words[start:end])) in seen:
                duplicate_indices[-1].update(range(start, end))
            seen.add(span_text)
    return duplicate_indices


def find_removed_word_indices(
    text: str, removed_spans: list[tuple[int, int]]
) -> set[int]:
    words = enumerate(re.finditer(r"\S+", text))
    return {
        i
        for i, word in words
        if any(start <= word.start() < end for start, end in removed_spans)
    }


def test_keeps_only_first_occurrence_of_each_line(either_spark):
    rng = random.Random(1)
    lines = [
        generate_text(rng.randint(1, 4), seed, "é \U0001f6b2 ko") for seed in range(150)
    ] + ["", " "]
    formatters = [str, str.upper, lambda line: f" {line.replace(' ', '\t ')}\r"]
    texts = [
        "\n".join(
            rng.choice(formatters)(rng.choice(lines)) for _ in range(rng.randrange(7))
        )
        for _ in range(120)
    ]
    seen, expected = {()}, []
    for text in texts:
        expected.append([])
        for line in text.split("\n"):
            if (words := tuple(line.lower().split())) not in seen:
                seen.add(words)
                expected[-1].append(line.split())
    deduped = deduplicate_and_verify(either_spark, texts, LINE_DEDUP_RULES)
    assert [
        [line.split() for line in text.split("\n") if line.strip()] for text in deduped
    ] == expected


def test_removes_one_line_break_with_each_duplicate_line(spark):
    texts = ["x", "x\na", "b\nx\nc", "d\nx", "e\nx\n\nf", "X\nx", "g\ng"]
    assert deduplicate_and_verify(spark, texts, LINE_DEDUP_RULES) == [
        "x",
        "a",
        "b\nc",
        "d",
        "e\n\nf",
        "",
        "g",
    ]


def test_deduplicates_by_paragraph(spark):
    rules = DedupRules(separator="\n\n", min_words=1, passage_words=None)
    assert deduplicate_and_verify(spark, ["a\nb\n\nc", "a b\n\nb"], rules) == [
        "a\nb\n\nc",
        "b",
    ]


def test_removes_short_lines_only_when_run_reaches_min_words(spark):
    short_line = generate_text(19, 1)
    line_run = "\n".join(generate_text(5, seed) for seed in range(2, 6))
    texts = [f"{short_line}\nfirst\n{line_run}", f"{short_line}\nsecond\n{line_run}"]
    assert deduplicate_and_verify(spark, texts, DedupRules(min_words=20)) == [
        texts[0],
        f"{short_line}\nsecond",
    ]


def test_removes_short_boilerplate_between_unique_lines_by_default(spark):
    texts = [f"opening {i}\nShare this page\nending {i}\nTop" for i in range(3)]
    expected = [texts[0], "opening 1\nending 1", "opening 2\nending 2"]
    assert deduplicate_and_verify(spark, texts) == expected
    assert [
        row.text
        for row in sorted(deduplicate_text(make_documents(spark, texts)).collect())
    ] == expected


def test_removes_all_inline_duplicate_passages_and_preserves_other_text(spark):
    passages = [" ".join(f"p{i}-{j}" for j in range(50 + i)) for i in range(40)]
    texts = [
        f"{generate_text(seed % 70, seed)} {passages[seed % 40]} {generate_text(30, -seed - 500)}"
        for seed in range(200)
    ]
    texts += [generate_text(300, 1000 + seed) for seed in range(20)]
    deduped = deduplicate_and_verify(spark, texts)
    assert deduped[:40] == texts[:40] and deduped[200:] == texts[200:]
    # An adjacent word that happens to match an earlier occurrence counts as part of the duplicate span.
    for before, after, duplicates in zip(
        texts[40:200], deduped[40:200], find_duplicate_word_indices(texts, 50)[40:200]
    ):
        assert after.split() == [
            word for i, word in enumerate(before.split()) if i not in duplicates
        ]
        assert "-" not in after


def test_removes_inline_duplicate_passage_at_exact_boundaries(either_spark):
    passages = [generate_text(50 + i, i) for i in range(20)]
    texts = [f"before{i} {passages[i % 20]} after{i}" for i in range(80)]
    assert deduplicate_and_verify(either_spark, texts) == texts[:20] + [
        f"before{i} after{i}" for i in range(20, 80)
    ]


def test_deduplicates_overlapping_excerpts_against_all_earlier_excerpts(spark):
    rng = random.Random(2)
    source_words = generate_text(900, 1).split()

    def sample_excerpt() -> str:
        return " ".join(
            [
                *source_words[rng.randrange(800) :][: rng.randint(30, 110)],
                f"own{rng.random()}",
            ]
        )

    texts = [f"{sample_excerpt()} {sample_excerpt()}" for _ in range(60)]
    rows = sorted(with_deduplicated_text(make_documents(spark, texts)).collect())
    for row, required, allowed in zip(
        rows,
        find_duplicate_word_indices(texts, 50),
        find_duplicate_word_indices(texts, 40),
        strict=True,
    ):
        assert required <= find_removed_word_indices(row.text, row.removed) <= allowed


def test_handles_edge_case_rows(either_spark):
    line = generate_text(25, 1)
    texts = [*EDGE_CASE_TEXTS, line, line, line, f"{line}\nown"]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, 50, 50, 60]
    df = with_clashing_columns(
        make_documents(either_spark, texts, ids), "removed", "kept_text"
    )
    rows = with_deduplicated_text(df).collect()
    expected = zip(ids, [*EDGE_CASE_TEXTS, "", line, line, "own"])
    assert Counter((row.doc_id, row.kept_text) for row in rows) == Counter(expected)
    assert all(map(extras_survive, rows))


def test_rank_tie_keeps_shared_line_in_exactly_one_text(spark):
    tied_df = make_documents(
        spark, ["a\nshared", "b\nshared", "c\nshared"], [7, 7, 7]
    ).union(make_invalid_utf8_document(spark))
    assert (
        sum(
            "shared" in row.kept_text
            for row in with_deduplicated_text(tied_df, rules=LINE_DEDUP_RULES).collect()
        )
        == 1
    )


def test_handles_empty_input_blank_texts_and_duplicate_at_end_of_long_text(spark):
    long_text = generate_text(500_000, 1)
    line = generate_text(30, 2)
    assert deduplicate_and_verify(spark, []) == []
    assert deduplicate_and_verify(spark, [None, " "]) == [None, " "]
    assert deduplicate_and_verify(spark, [line, f"{long_text}\n{line}"]) == [
        line,
        long_text,
    ]


def test_frequent_line_does_not_cause_key_skew():
    batch = pa.record_batch(
        {
            "rank": range(3000),
            "text_hash": [5] * 3000,
            "text": ["common\ncommon"] * 3000,
        }
    )
    occurrences = _find_occurrences(batch, LINE_DEDUP_RULES).to_pydict()
    assert (
        occurrences["is_beaten"].count(False) == 1
        and len(occurrences["digest"]) == 6000
    )
    assert max(Counter(occurrences["digest"]).values()) == 1


@pytest.mark.parametrize(
    "wrong", [{"separator": "."}, {"window_words": 60}, {"min_words": 45}]
)
def test_rejects_invalid_rules(wrong):
    with pytest.raises(ValueError):
        DedupRules(**wrong)
