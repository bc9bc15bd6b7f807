"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import apply_in_slices, lengths_to_offsets, iter_slices
from spokehouse.llm.columns import (
    column,
    pack_rows,
    sanitise_text,
    unpack_rows,
    with_struct_fields,
)
from spokehouse.llm.shipping import ship_library
from spokehouse.operators.joins import lookup_join

UNDETERMINED = "und"

# The model is broadcast, so cap languages * buckets at 128 MB of weights.
_MAX_WEIGHTS = 1 << 25
_WINDOW_CHARS = 1 << 18
# Map ASCII digits, punctuation and control characters to spaces, since they do not distinguish languages.
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class NGrams:
    """Lowercased character n-gram features of length 1 to ``longest``, hashed into 2^``bucket_bits`` buckets."""

    longest: int = 4
    bucket_bits: int = 18

    @property
    def buckets(self) -> int:
        return 1 << self.bucket_bits

    def sparse_rows(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield sparse matrices that sum to the texts' n-gram counts, each covering at most one character window.

        Each matrix is a tuple of the slice of texts it covers, each text's start offset and each entry's bucket.
        Separators between texts are assigned to an extra padding bucket at the end.
        """
        separator = "\0" * self.longest
        normalised_texts = (
            b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())
            for text in texts.to_pylist()
        )
        padded = [f" {text.decode()} {separator}" for text in normalised_texts]
        offsets = lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer(
            "".join([*padded, separator]).encode("utf-32-le"), np.uint32
        )
        for start in range(0, offsets[-1], _WINDOW_CHARS):
            end = min(start + _WINDOW_CHARS, offsets[-1])
            row_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            separator_positions = np.flatnonzero(code_points[start:end] == 0)
            hashes = np.ones(end - start, np.uint32)
            for char_index in range(self.longest):
                hashes = (
                    hashes ^ code_points[start + char_index : end + char_index]
                ) * np.uint32(0x9E3779B1)
                buckets = (hashes >> 32 - self.bucket_bits).astype(np.intp)
                buckets[separator_positions] = self.buckets
                yield row_slice, np.maximum(offsets[row_slice] - start, 0), buckets

    def counted(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and n-gram counts of the texts' non-empty buckets."""
        bucket_chunks = (buckets for _, _, buckets in self.sparse_rows(texts))
        if texts.nbytes * self.longest < self.buckets:
            bucket_ids, counts = np.unique(
                np.concatenate(list(bucket_chunks), dtype=np.int32), return_counts=True
            )
        else:
            dense_counts = sum(
                np.bincount(buckets, minlength=self.buckets + 1)
                for buckets in bucket_chunks
            )
            bucket_ids = np.flatnonzero(dense_counts)
            counts = dense_counts[dense_counts > 0]
        return bucket_ids[bucket_ids < self.buckets], counts[bucket_ids < self.buckets]


@dataclass(frozen=True)
class LanguageModel:
    """Log priors by language, log probabilities by language and bucket, and a mask of buckets seen in training."""

    languages: list[str]
    ngrams: NGrams
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    is_seen: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text: str = "text",
        label: str = "lang",
        ngrams: NGrams = NGrams(),
    ) -> LanguageModel:
        """Train on the full text of all labelled rows that contain a letter. The model is empty if there are none.

        Counts are pre-aggregated, so each task emits at most one row per language and bucket regardless of skew.
        """
        languages, counts = _collect_training_counts(df, text, label, ngrams)
        return cls._from_counts(languages, ngrams, counts.astype(np.float32))

    @classmethod
    def _from_counts(
        cls, languages: list[str], ngrams: NGrams, counts: np.ndarray
    ) -> LanguageModel:
        """Build a model with additive smoothing of 0.5. Unseen buckets and the padding bucket get zero weight."""
        doc_counts = counts[:, -1].copy()
        counts[:, -1] = 0
        is_seen = counts.any(axis=0)
        smoothed = counts[:, is_seen] + 0.5
        counts[:, is_seen] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True, dtype=np.float64)
        )
        return cls(
            languages, ngrams, np.log(doc_counts / doc_counts.sum()), counts, is_seen
        )

    def predict(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, and ``familiarity`` (the fraction of n-grams seen in training).

        Only the text column is read, without truncation. If the text is null or has no letters, or the model is
        empty, the prediction is ``und`` and both metrics are 0. Ties go to the language that sorts first. All rows
        are kept, including duplicates, and existing columns with the same names as the outputs are replaced.
        """
        broadcast_model = df.sparkSession.sparkContext.broadcast(self)
        return_type = "lang_pred string, score double, familiarity double"
        return with_struct_fields(
            df,
            apply_in_slices(
                lambda texts: broadcast_model.value.classify(texts),
                sanitise_text(text),
                return_type,
            ),
        )

    def keep_identified(
        self,
        df: DataFrame,
        text: str = "text",
        min_score: float = 0.8,
        min_familiarity: float = 0.5,
    ) -> DataFrame:
        """Keep the rows confidently identified as one of the model's languages, leaving their columns unchanged.

        An empty model cannot score texts, so it only drops those with no letters.
        """
        if not self.languages:
            return df.filter(column(text).rlike(r"\pL"))
        scored_df = self.predict(pack_rows(df, text=column(text)))
        is_confident = (F.col("score") >= min_score) & (
            F.col("familiarity") >= min_familiarity
        )
        return unpack_rows(
            scored_df.filter((F.col("lang_pred") != UNDETERMINED) & is_confident)
        )

    def classify(self, texts: pa.Array) -> pa.Array:
        """Compute the :meth:`predict` outputs for an Arrow array of non-null texts."""
        log_scores = (
            np.zeros((len(self.languages), len(texts))) + self.log_priors[:, None]
        )
        seen_counts = np.zeros(len(texts))
        total_counts = np.zeros(len(texts))
        for row_slice, starts, buckets in self.ngrams.sparse_rows(texts):
            for language_scores, weights in zip(log_scores, self.log_probabilities):
                language_scores[row_slice] += np.add.reduceat(
                    weights.take(buckets), starts, dtype=np.float64
                )
            seen_counts[row_slice] += np.add.reduceat(
                self.is_seen.take(buckets), starts, dtype=np.int32
            )
            total_counts[row_slice] += np.add.reduceat(
                buckets < self.ngrams.buckets, starts, dtype=np.int32
            )

        is_classifiable = _has_letter(texts).to_numpy(zero_copy_only=False) & bool(
            self.languages
        )
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if is_classifiable.any():
            # Each character is counted once per n-gram length, so rescale to avoid overconfident probabilities.
            log_scores = log_scores[:, is_classifiable] / self.ngrams.longest
            predictions[is_classifiable] = log_scores.argmax(axis=0)
            scores[is_classifiable] = 1 / np.exp(
                log_scores - log_scores.max(axis=0)
            ).sum(axis=0)
        results = [
            pa.array([*self.languages, UNDETERMINED]).take(predictions),
            scores,
            is_classifiable * seen_counts / total_counts,
        ]
        return pa.StructArray.from_arrays(
            results, ["lang_pred", "score", "familiarity"]
        )


def filter_identified_leave_one_out(
    df: DataFrame,
    text: str = "text",
    label: str = "lang",
    min_score: float = 0.8,
    min_familiarity: float = 0.5,
) -> DataFrame:
    """Filter rows like :meth:`LanguageModel.keep_identified`, scoring each with a model trained on all other texts.

    A model has seen every n-gram in its training data, so even labelled gibberish would get a high familiarity. To
    avoid this leakage, the counts of each text and its exact duplicates are subtracted before it is scored. If no
    training data remains, the text is kept as long as it contains a letter.
    """
    ngrams = NGrams()
    languages, counts = _collect_training_counts(df, text, label, ngrams)
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        _LeaveOneOut(languages, ngrams, counts)
    )

    documents_df = pack_rows(
        df,
        label=column(label).cast("string"),
        text_hash=F.xxhash64(sanitise_text(text)),
    )
    duplicates_df = (
        documents_df.groupBy("text_hash", "label")
        .count()
        .groupBy("text_hash")
        .agg(F.collect_list(F.struct("label", "count")).alias("copies"))
        .filter("size(copies) > 1 OR copies[0].count > 1")
    )
    score_udf = F.arrow_udf(
        lambda texts, label_counts: broadcast_model.value.classify(texts, label_counts),
        "score double, familiarity double",
    )
    joined_df = lookup_join(
        documents_df, duplicates_df, ["text_hash"], "left"
    ).withColumn("text", F.col("row")[text])
    scored_df = with_struct_fields(
        joined_df,
        score_udf(
            sanitise_text("text"),
            F.expr("coalesce(copies, array(struct(label, 1L AS count)))"),
        ),
    )
    return unpack_rows(
        scored_df.filter(
            (F.col("score") >= min_score) & (F.col("familiarity") >= min_familiarity)
        )
    )


class _LeaveOneOut:
    """Scores each text after subtracting its own contribution from the training counts."""

    def __init__(
        self, languages: list[str], ngrams: NGrams, counts: np.ndarray
    ) -> None:
        self._languages = languages
        self._ngrams = ngrams
        self._counts = counts
        self._totals = counts[:, :-1].sum(axis=1)
        self._seen_buckets = counts[:, :-1].any(axis=0).sum()

    def classify(self, texts: pa.Array, label_counts: pa.Array) -> pa.Array:
        """Score each text given its occurrence ``count`` per ``label``. Returns null for texts with no letters."""
        metrics = [
            (
                self._figures(
                    texts[i : i + 1],
                    {entry["label"]: entry["count"] for entry in entries},
                )
                if has_letter
                else None
            )
            for i, (entries, has_letter) in enumerate(
                zip(label_counts.to_pylist(), _has_letter(texts).to_pylist())
            )
        ]
        return pa.array(
            metrics, pa.struct({"score": pa.float64(), "familiarity": pa.float64()})
        )

    def _figures(
        self, text: pa.Array, label_counts: dict[str | None, int]
    ) -> tuple[float, float]:
        held_out_docs = np.array(
            [label_counts.get(language, 0) for language in self._languages], np.int64
        )
        remaining_docs = self._counts[:, -1] - held_out_docs
        if not (has_docs := remaining_docs > 0).any():
            return 1.0, 1.0
        buckets, ngram_counts = self._ngrams.counted(text)
        training_counts = self._counts.take(buckets, axis=1)
        remaining_counts = (training_counts - np.outer(held_out_docs, ngram_counts))[
            has_docs
        ]
        is_seen = remaining_counts.any(axis=0)
        vocab_size = (
            self._seen_buckets - training_counts.any(axis=0).sum() + is_seen.sum()
        )
        totals = (self._totals - held_out_docs * ngram_counts.sum())[
            has_docs
        ] + 0.5 * vocab_size
        seen_counts = ngram_counts * is_seen
        log_scores = (
            np.log(remaining_docs[has_docs])
            + (np.log(remaining_counts + 0.5) * seen_counts).sum(axis=1)
            - seen_counts.sum() * np.log(totals)
        )
        return (
            1 / np.exp((log_scores - log_scores.max()) / self._ngrams.longest).sum(),
            seen_counts.sum() / ngram_counts.sum(),
        )


def _collect_training_counts(
    df: DataFrame, text: str, label: str, ngrams: NGrams
) -> tuple[list[str], np.ndarray]:
    """Return the labels that have at least one text containing a letter, and their count matrix.

    Each row holds one label's n-gram counts by bucket, followed by its document count.
    """
    labelled_df = df.filter(column(label).isNotNull())
    training_df = labelled_df.select(
        column(label).cast("string").alias("label"), sanitise_text(text).alias("text")
    )
    max_languages = _MAX_WEIGHTS // ngrams.buckets
    labels = sorted(
        row.label
        for row in training_df.select("label")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(labels) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {ngrams.bucket_bits} bucket bits"
        )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, counts in _count_ngrams(batches, ngrams).items():
            bucket_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": labels.index(language) * len(counts) + bucket_ids,
                    "seen": counts[bucket_ids],
                }
            )

    ship_library(df.sparkSession)
    sparse_counts = (
        training_df.mapInArrow(count_partition_ngrams, "cell bigint, seen bigint")
        .groupBy("cell")
        .sum("seen")
        .toArrow()
    )
    counts = np.zeros((len(labels), ngrams.buckets + 1), np.int64)
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    has_docs = counts[:, -1] > 0
    return [language for language, keep in zip(labels, has_docs) if keep], counts[
        has_docs
    ]


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], ngrams: NGrams
) -> dict[str, np.ndarray]:
    """Return each label's n-gram counts by bucket, with its document count as the last element."""
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(ngrams.buckets + 1, np.int64)
    )
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            examples = batch[row_slice].filter(_has_letter(batch["text"][row_slice]))
            for label in examples["label"].unique().to_pylist():
                texts = examples["text"].filter(pc.equal(examples["label"], label))
                counts[label][-1] += len(texts)
                for _, _, buckets in ngrams.sparse_rows(texts):
                    counts[label][:-1] += np.bincount(
                        buckets, minlength=ngrams.buckets + 1
                    )[:-1]
    return counts
