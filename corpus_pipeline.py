"""Build a deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves its input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.columns import word_count
from spokehouse.llm.language import filter_identified_leave_one_out
from spokehouse.llm.mixing import mix_whole_documents
from spokehouse.llm.pieces import encode_pieces
from spokehouse.llm.queries import read_corpus_table, plan_standard_mix
from spokehouse.llm.repeats import deduplicate_text
from spokehouse.llm.simhash import SimHash
from spokehouse.llm.tokenizer_files import tokenizer_path
from spokehouse.session import start_session
from spokehouse.workspace import literal_path, new_scratch_dir, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts it cannot confidently identify.

    Scoring is leave-one-out: it excludes the training contribution of the text and its exact duplicates. Texts that
    are null or contain no letters are dropped. If no document is labelled, all other texts are kept.
    """
    return filter_identified_leave_one_out(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near-duplicates."""
    return SimHash(shingle_words=3, max_distance=2).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen lines and passages, recompute ``n_chars``, and drop documents left with no words.

    Null and empty texts pass through unchanged.
    """
    return deduplicate_text(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most three times) whole documents to match the target source weights.

    A null source is treated as a separate source. Documents with no words are dropped.
    """
    num_words = word_count(F.col("text"))
    return mix_whole_documents(docs, plan_standard_mix(docs, num_words), num_words)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, checked by a round-trip decode. Null texts have no ids."""
    return encode_pieces(docs, tokenizer_path()).select(
        "doc_id", "lang", "source", "ids", "n_tokens", "round_trips"
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = new_scratch_dir(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(literal_path(stage_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenised corpus")
    args = parser.parse_args(argv)
    with scratch_scope():
        run(start_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
