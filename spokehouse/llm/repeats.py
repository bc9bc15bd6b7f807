"""Substring deduplication by line or paragraph hashing.

Texts are split into units, and each unit is normalised and hashed. Units are grouped by digest across the corpus; the
first occurrence is kept and the rest are removed.

Line matching alone would miss passages that were pasted mid-line or rewrapped, so selected word windows are units too.
Windows are selected by their hashes (winnowing), so every copy of a passage selects the same ones. When a window lies
near the edge of a duplicate span, a second pass extends it word by word to find the exact boundary of the duplicate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.batches import lengths_to_offsets, iter_slices
from spokehouse.llm.columns import (
    column,
    pack_rows,
    sanitise_text,
    unpack_rows,
    with_struct_fields,
)
from spokehouse.llm.shipping import ship_library
from spokehouse.operators.checkpoints import (
    Materialized,
    materialize_with_stats,
    materialize_as_parquet,
)
from spokehouse.operators.joins import lookup_join

_HASH_FACTOR = 0x9E3779B97F4A7C15
_MAX_RANK = (1 << 63) - 1
_DOCUMENT_KEY = ["rank", "text_hash"]
_OCCURRENCE_SCHEMA = (
    "digest bigint, rank bigint, text_hash bigint, first_word int, end_word int, "
    "is_beaten boolean, recurs boolean, has_new_context boolean"
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class DedupRules:
    """Rules for detecting duplicates. Units are compared by their lower-cased words, ignoring whitespace.

    ``separator`` delimits units: one newline for lines, two for paragraphs. By default, duplicate units of any length
    are removed. With a higher ``min_words``, a run of adjacent duplicates must total that many words to be removed.

    Duplicate passages of at least ``passage_words`` words are detected at any position using windows of
    ``window_words`` words, and are removed in full. Shorter passages are also removed if their copies share a selected
    window. Set ``passage_words`` to None to match only whole lines or paragraphs.
    """

    separator: str = "\n"
    min_words: int = 1
    passage_words: int | None = 50
    window_words: int = 40

    def __post_init__(self) -> None:
        if not self.separator.isspace():
            raise ValueError("the separator must be white space")
        if (
            self.passage_words is not None
            and not 1 <= self.min_words <= self.window_words <= self.passage_words
        ):
            raise ValueError(
                "min_words, window_words and passage_words must be positive and ascend"
            )

    @property
    def reach(self) -> int:
        """Maximum number of words a duplicate can extend beyond its outermost selected window."""
        return (
            0 if self.passage_words is None else self.passage_words - self.window_words
        )


def with_deduplicated_text(
    df: DataFrame,
    rank: str = "doc_id",
    text: str = "text",
    rules: DedupRules = DedupRules(),
) -> DataFrame:
    """Add ``kept_text`` (the deduplicated text) and ``removed`` (the ``start`` and ``end`` of each removed span).

    Offsets are zero-based, end-exclusive code point positions in the original text. The first occurrence is determined
    by ascending integer ``rank`` (nulls last), then by position in the text; a hash breaks ties between different texts
    with the same rank. Rows with the same rank and text are treated as one document and get the same result.

    All rows are kept. Null or empty text is unchanged, long text is not truncated, and existing columns with the output
    names are overwritten. Digests are 64-bit, so with a trillion units about one in twenty million has a collision.
    """
    return unpack_rows(
        _deduplicate_packed_text(df, rank, text, rules), "kept_text", "removed"
    )


def deduplicate_text(
    df: DataFrame,
    rank: str = "doc_id",
    text: str = "text",
    rules: DedupRules = DedupRules(),
) -> DataFrame:
    """Replace the text column with the result of :func:`with_deduplicated_text`, dropping rows that lose all words."""
    deduped_df = _deduplicate_packed_text(df, rank, text, rules).filter(
        r"size(removed) = 0 OR kept_text RLIKE r'(?U)\S'"
    )
    columns = (
        F.col("kept_text") if name.lower() == text.lower() else F.col("row")[name]
        for name in df.columns
    )
    return deduped_df.select(*columns).toDF(*df.columns)


def _deduplicate_packed_text(
    df: DataFrame, rank: str, text: str, rules: DedupRules
) -> DataFrame:
    """Return packed rows with ``kept_text`` and ``removed``. Texts are joined only to spans, never to each other."""
    ship_library(df.sparkSession)
    documents_df = pack_rows(
        df,
        rank=F.coalesce(column(rank).cast("bigint"), F.lit(_MAX_RANK)),
        text_hash=F.xxhash64(column(text)),
    )
    original_text = F.col("row")[text]
    texts_df = documents_df.select(
        "rank", "text_hash", original_text.alias("text")
    ).withColumn("text", sanitise_text("text"))
    occurrences_df = _find_duplicate_units(texts_df, rules)
    if rules.reach:
        duplicates_df = _extend_duplicate_spans(
            texts_df, materialize_as_parquet(occurrences_df), rules
        )
    else:
        duplicates_df = occurrences_df.filter("is_repeat")
    spans_df = (
        _with_merged_spans(duplicates_df)
        .filter(F.col("stretch_end") - F.col("stretch_first") >= rules.min_words)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.flatten(
                F.sort_array(F.collect_set(F.array("stretch_first", "stretch_end")))
            ).alias("stretches")
        )
    )
    joined_df = lookup_join(
        documents_df,
        materialize_with_stats(spans_df, as_parquet=True),
        _DOCUMENT_KEY,
        "left",
    )
    # Only send texts with spans to remove through Python a second time.
    affected_text = F.when(F.isnotnull("stretches"), F.make_valid_utf8(original_text))
    result_df = with_struct_fields(
        joined_df, _remove_spans_column(affected_text, F.col("stretches"))
    )
    return result_df.withColumn("kept_text", F.coalesce("kept_text", original_text))


def _find_duplicate_units(texts_df: DataFrame, rules: DedupRules) -> DataFrame:
    """Return all occurrences of units that appear more than once, with ``is_repeat`` true for all but the first."""

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], 16 << 20):
                yield _find_occurrences(batch[row_slice], rules)

    digest_window = Window.partitionBy("digest").orderBy(*_DOCUMENT_KEY, "first_word")
    unsalted_digest = "IF(is_beaten, digest ^ text_hash ^ shiftleft(rank, 32) ^ first_word, digest) AS digest"
    return (
        texts_df.mapInArrow(extract_occurrences, _OCCURRENCE_SCHEMA)
        .withColumns(
            {
                "place": F.rank().over(digest_window),
                "follower": F.lead("rank").over(digest_window),
            }
        )
        .withColumn("is_repeat", F.expr("is_beaten OR place > 1"))
        .filter("is_repeat OR recurs OR follower IS NOT NULL")
        .selectExpr(
            unsalted_digest,
            *_DOCUMENT_KEY,
            "first_word",
            "end_word",
            "is_repeat",
            "has_new_context",
        )
    )


def _with_merged_spans(units_df: DataFrame) -> DataFrame:
    """Add ``stretch_first`` and ``stretch_end``: each unit's span after merging adjacent or overlapping units."""
    document_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy(
        "first_word", "end_word"
    )
    prev_max_end = F.max("end_word").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        units_df.withColumn("reached", prev_max_end)
        .withColumn(
            "stretch_first",
            F.max(F.expr("IF(first_word <= reached, NULL, first_word)")).over(
                document_window
            ),
        )
        .withColumn(
            "stretch_end",
            F.max("end_word").over(Window.partitionBy(*_DOCUMENT_KEY, "stretch_first")),
        )
    )


def _extend_duplicate_spans(
    texts_df: DataFrame, occurrences_df: DataFrame, rules: DedupRules
) -> DataFrame:
    """Return the merged duplicate spans, plus the duplicates found by extending windows near their boundaries.

    Each window is extended in all of its distinct contexts, because the longest match may not be the first occurrence.
    """
    duplicates_df = materialize_as_parquet(
        _with_merged_spans(occurrences_df.filter("is_repeat"))
    )
    is_window = f"end_word - first_word = {rules.window_words}"
    margins_expr = "stack(2, true, first_word - nullif(stretch_first, 0), false, stretch_end - end_word) AS (back, margin)"
    boundary_df = (
        duplicates_df.filter(is_window)
        .selectExpr("*", margins_expr)
        .filter(F.col("margin") < rules.reach)
    )
    directions_df = boundary_df.select("digest", "back").distinct()
    matches_df = lookup_join(
        occurrences_df.filter(is_window).filter("has_new_context"),
        directions_df,
        ["digest"],
    )
    windows_df = (
        boundary_df.unionByName(matches_df, allowMissingColumns=True)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.expr("collect_set(first_word) FILTER (WHERE back) AS backward"),
            F.expr("collect_set(first_word) FILTER (WHERE NOT back) AS forward"),
        )
    )
    extended_df = _find_duplicate_units(
        lookup_join(
            texts_df, materialize_with_stats(windows_df, as_parquet=True), _DOCUMENT_KEY
        ),
        rules,
    ).filter("is_repeat")
    spans_df = duplicates_df.selectExpr(
        *_DOCUMENT_KEY, "stretch_first AS first_word", "stretch_end AS end_word"
    ).distinct()
    return spans_df.union(extended_df.select(*spans_df.columns))


def _find_occurrences(batch: pa.RecordBatch, rules: DedupRules) -> pa.RecordBatch:
    """Extract a batch's units, setting ``is_beaten`` on those that duplicate an earlier unit in the same batch.

    These known duplicates need no grouping, so their digests are salted to avoid skew. However common a line is, its
    group gets only one row per batch, and its other occurrences are spread evenly across partitions. ``recurs`` is true
    if the unit appears again later in the batch. ``has_new_context`` is true unless an earlier occurrence has the same
    ``rules.reach`` words on both sides.
    """
    chunks = [
        (row_slice.start, _extract_units(batch[row_slice], rules))
        for row_slice in iter_slices(batch["text"], 1 << 20)
    ]
    row_indices = np.concatenate([start + units[0] for start, units in chunks])
    digests, starts, ends, contexts = (
        np.concatenate([units[field] for _, units in chunks]) for field in (1, 2, 3, 4)
    )
    ranks = batch["rank"].to_numpy()
    text_hashes = batch["text_hash"].to_numpy()

    # Deduplicate rows by rank and text; ``doc_order`` gives each row's position in document key order.
    _, unique_rows, doc_order = np.unique(
        np.c_[ranks, text_hashes], axis=0, return_index=True, return_inverse=True
    )
    order = np.flatnonzero(unique_rows[doc_order[row_indices]] == row_indices)
    order = order[
        np.lexsort(((doc_order[row_indices] << 32 | starts)[order], digests[order]))
    ]
    row_indices = row_indices[order]
    digests = digests[order]
    starts = starts[order]
    ends = ends[order]
    is_local_duplicate, has_new_context = np.zeros((2, len(order)), bool)
    is_local_duplicate[1:] = digests[1:] == digests[:-1]
    has_new_context[np.unique(contexts[order], return_index=True)[1]] = True
    salted_digests = (
        digests ^ text_hashes[row_indices] ^ (ranks[row_indices] << 32) ^ starts
    )
    columns = [
        np.where(is_local_duplicate, salted_digests, digests),
        ranks[row_indices],
        text_hashes[row_indices],
    ]
    columns += [
        starts.astype(np.int32),
        ends.astype(np.int32),
        is_local_duplicate,
        np.roll(is_local_duplicate, -1),
        has_new_context,
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in _OCCURRENCE_SCHEMA.split(", ")]
    )


def _extract_units(batch: pa.RecordBatch, rules: DedupRules) -> tuple[np.ndarray, ...]:
    """Return the row index, digest, start word, end word and context digest of each line and selected window.

    If the batch has ``backward`` and ``forward`` columns, the units are the extensions of those windows instead.
    """
    texts = batch["text"].to_pylist()
    lines = [
        [line.split() for line in text.lower().split(rules.separator)] for text in texts
    ]
    line_offsets = lengths_to_offsets(
        [len(words) for words in chain.from_iterable(lines)]
    )
    text_offsets = line_offsets[
        lengths_to_offsets([len(text_lines) for text_lines in lines])
    ]
    words = map(str.encode, chain.from_iterable(chain.from_iterable(lines)))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, line_offsets[-1]
    )
    row_by_word = np.repeat(np.arange(len(texts)), np.diff(text_offsets))

    # A polynomial rolling hash over the word hashes, modulo 2^64, gives any range's digest from two prefix sums.
    prefix_sums = np.cumulative_sum(
        hashes * _powers(_HASH_FACTOR, len(hashes)), include_initial=True
    )
    inverse_powers = _powers(pow(_HASH_FACTOR, -1, 1 << 64), len(hashes))

    def hash_range(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return ((prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]).view(
            np.int64
        )

    boundaries = line_offsets[np.append(True, np.diff(line_offsets) > 0)]
    starts, ends = boundaries[:-1], boundaries[1:]
    if "forward" in batch.column_names:
        starts, ends = _extend_windows(batch, text_offsets, rules)
    elif rules.passage_words is not None and len(hashes) >= rules.passage_words:
        window_starts = np.arange(len(hashes) - rules.window_words + 1)
        windows_per_passage = rules.passage_words - rules.window_words + 1
        min_hash_offsets = sliding_window_view(
            hash_range(window_starts, window_starts + rules.window_words),
            windows_per_passage,
        ).argmin(axis=1)
        passage_starts = np.flatnonzero(
            row_by_word[: len(min_hash_offsets)]
            == row_by_word[rules.passage_words - 1 :]
        )
        is_selected = np.zeros(len(hashes), bool)
        is_selected[passage_starts + min_hash_offsets[passage_starts]] = True
        is_selected[starts[ends - starts == rules.window_words]] = False
        selected_starts = np.flatnonzero(is_selected)
        starts = np.concatenate([starts, selected_starts])
        ends = np.concatenate([ends, selected_starts + rules.window_words])
    row_indices = row_by_word[starts]
    left_context = hash_range(
        np.maximum(starts - rules.reach, text_offsets[row_indices]), ends
    )
    right_context = hash_range(
        starts, np.minimum(ends + rules.reach, text_offsets[row_indices + 1])
    )
    return (
        row_indices,
        hash_range(starts, ends),
        starts - text_offsets[row_indices],
        ends - text_offsets[row_indices],
        left_context + 2 * right_context,
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _extend_windows(
    batch: pa.RecordBatch, text_offsets: np.ndarray, rules: DedupRules
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the batch's windows by 1 to ``rules.reach`` words and return the distinct ranges' start and end words."""
    steps = np.arange(1, rules.reach + 1)
    packed_ranges = []
    for windows, left_steps, right_steps in (
        (batch["backward"], steps, 0),
        (batch["forward"], 0, steps),
    ):
        row_indices = windows.value_parent_indices().to_numpy()[:, None]
        window_starts = (
            text_offsets[row_indices] + windows.flatten().to_numpy()[:, None]
        )
        starts = window_starts - left_steps
        ends = window_starts + rules.window_words + right_steps
        packed_ranges.append(
            (starts << 32 | ends)[
                (starts >= text_offsets[row_indices])
                & (ends <= text_offsets[row_indices + 1])
            ]
        )
    return np.divmod(np.unique(np.concatenate(packed_ranges)), 1 << 32)


def _remove_spans_column(text: Column, word_spans: Column) -> Column:
    def remove_batch_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = (
            (
                _remove_spans(value.as_py(), spans.as_py())
                if value.is_valid
                else (None, [])
            )
            for value, spans in zip(texts, span_lists)
        )
        return pa.array(
            results,
            pa.struct({"kept_text": pa.string(), "removed": pa.list_(_SPAN_TYPE)}),
        )

    return F.arrow_udf(
        remove_batch_spans,
        "kept_text string, removed array<struct<start: bigint, end: bigint>>",
    )(text, word_spans)


def _remove_spans(
    text: str, word_spans: list[int]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove each word span and the whitespace on one side of it, keeping the side with more newlines."""
    # Token ``2 * n`` is the whitespace before word ``n``.
    tokens = re.split(r"(\S+)", text)
    offsets = lengths_to_offsets([len(token) for token in tokens]).tolist()
    char_spans = []
    for start, end in zip(word_spans[::2], word_spans[1::2]):
        is_trailing = 2 * end + 1 == len(tokens)
        if start > 0 and (
            is_trailing or tokens[2 * end].count("\n") > tokens[2 * start].count("\n")
        ):
            char_spans.append((offsets[2 * start], offsets[2 * end]))
        else:
            char_spans.append((offsets[2 * start + 1], offsets[2 * end + 1]))
    boundaries = [0, *chain.from_iterable(char_spans), len(text)]
    return (
        "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        char_spans,
    )
