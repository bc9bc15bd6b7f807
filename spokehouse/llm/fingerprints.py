"""Document fingerprints: bottom-k sketches of word shingles, using only built-in Spark functions.

A sketch is the ascending array of a text's ``k`` smallest distinct shingle hashes. This samples shingles uniformly
and consistently across texts, so sketches can be compared and merged without the original texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.columns import WORD_PATTERN, evaluate_once, column

_MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class BottomK:
    """Builds and compares sketches. Estimates are exact below ``k`` shingles, and otherwise within about 1/sqrt(k).

    A shingle is ``shingle_words`` consecutive lowercased words; a shorter text forms a single shingle. Null text or
    text with no words produces an empty sketch, and null sketches are treated as empty. Texts are never truncated.
    All methods except :meth:`merge_groups` return column expressions and do not affect rows or other columns.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs k of at least 2 and shingles of at least one word"
            )

    def sketch(self, text: Column) -> Column:
        def hash_shingles(words: Column) -> Column:
            def hash_shingle_at(word: Column, index: Column) -> Column:
                # ``get`` returns null past the last word, and ``xxhash64`` ignores nulls.
                next_words = (
                    F.get(words, index + offset)
                    for offset in range(1, self.shingle_words)
                )
                return F.shiftrightunsigned(F.xxhash64(word, *next_words), 1)

            return F.transform(
                F.slice(
                    words,
                    1,
                    F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1)),
                ),
                hash_shingle_at,
            )

        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
        )
        return self._smallest(evaluate_once(words, hash_shingles))

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into a sketch of the union of their shingles.

        For chunks of one text that overlap by ``shingle_words - 1`` words, this equals the sketch of the full text.
        """
        return self._smallest(F.concat(*map(_or_empty, sketches)))

    def merge_groups(
        self, df: DataFrame, key_cols: list[str], sketch: str = "sketch"
    ) -> DataFrame:
        """Group by ``key_cols`` and merge each group's sketches. Supports null keys and groups of any size.

        Hashes are deduplicated across the cluster, and each task emits at most ``k`` of them per group.
        """
        hashes_df = df.select(
            F.struct(*map(column, key_cols)).alias("key"),
            F.explode_outer(column(sketch)).alias("hash"),
        ).distinct()
        rank = F.row_number().over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k_df = hashes_df.withColumn("place", rank).filter(
            F.col("place") <= self.k
        )
        merged_df = bottom_k_df.groupBy("key").agg(
            F.sort_array(F.collect_list("hash")).alias("merged")
        )
        return merged_df.select("key.*", F.col("merged").alias(sketch))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both sketches are empty."""
        left, right = _or_empty(left), _or_empty(right)
        union_size = self._comparable(F.array_union(left, right), left, right)
        return F.coalesce(
            F.try_divide(F.size(F.array_intersect(left, right)), union_size), F.lit(1.0)
        )

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of shingles in ``part`` that also occur in ``whole``. Returns 1 if ``part`` is empty.

        Returns null if ``whole`` is so much longer that every hash of ``part`` is above its sketch's threshold.
        """
        part, whole = _or_empty(part), _or_empty(whole)
        fraction = F.try_divide(
            F.size(F.array_intersect(part, whole)), self._comparable(part, part, whole)
        )
        return F.when(F.size(part) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, sketch: Column) -> Column:
        sketch = _or_empty(sketch)
        estimate = (self.k - 1) * float(_MAX_HASH) / self._horizon(sketch)
        return F.when(F.size(sketch) < self.k, F.size(sketch).cast("double")).otherwise(
            estimate
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)

    def _horizon(self, sketch: Column) -> Column:
        """Return the threshold up to which the sketch contains every shingle hash of its text."""
        return F.coalesce(F.get(sketch, self.k - 1), F.lit(_MAX_HASH))

    def _comparable(self, hashes: Column, left: Column, right: Column) -> Column:
        """Count the hashes at or below the thresholds of both sketches."""
        threshold = F.least(self._horizon(left), self._horizon(right))
        return evaluate_once(
            threshold,
            lambda limit: F.size(F.filter(hashes, lambda value: value <= limit)),
        )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(_or_empty(sketch), lambda value: F.lpad(F.hex(value), 16, "0")),
            "",
        )
    )


def _or_empty(sketch: Column) -> Column:
    return F.coalesce(sketch, F.array().cast("array<bigint>"))
