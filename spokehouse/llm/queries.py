"""Queries that run the corpus operators on full tables with production settings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.bit_slices import BitSlicedIndex, quantise
from spokehouse.llm.columns import word_count
from spokehouse.llm.language import LanguageModel
from spokehouse.llm.main_text import with_main_text
from spokehouse.llm.mixing import MixPlan, mix, plan_mix, source_sizes
from spokehouse.llm.pieces import encode_pieces
from spokehouse.llm.repeats import with_deduplicated_text
from spokehouse.llm.simhash import SimHash
from spokehouse.llm.token_counts import count_tokens
from spokehouse.llm.tokenizer_files import tokenizer_path
from spokehouse.operators.checkpoints import materialize_as_parquet
from spokehouse.workspace import hadoop_path, literal_path, new_scratch_dir

CONTEXT_TOKENS = 4096

TOP_INNER_PRODUCTS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table. Repartition it if under 64 MB with fewer files than cores, as it may be one row group."""
    location = f"{data_dir}/{table_name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df, (file_system, path) = spark.read.parquet(literal_path(location)), hadoop_path(
        spark, location
    )
    is_small = (
        len(df.inputFiles()) < parallelism
        and file_system.getContentSummary(path).getLength() < 64 << 20
    )
    return df.repartition(parallelism) if is_small else df


def plan_standard_mix(df: DataFrame, size: Column) -> MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 1, 2, 3 and at most 3 epochs per source."""
    sizes = source_sizes(df, size)
    return plan_mix(sizes, dict(zip(sizes, cycle((1, 2, 3)))), max_epochs=3)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for every 50th embedding, after quantising to 1/256."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = vectors_df.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )
    index = BitSlicedIndex.build(vectors_df, "vec_id", "vector")
    matches_df = index.search(
        vectors_df.filter("vec_id % 50 = 0"), "vec_id", "vector", k=5
    )
    return matches_df.withColumnRenamed("match_id", "vec_id")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded_df = encode_pieces(read_corpus_table(spark, data_dir), tokenizer_path())
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trips")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, starting from an empty cache, and flag those over the context limit."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        tokenizer_path(),
        new_scratch_dir(spark, "token-counts"),
    )
    return counts.rows.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% split marked ``held_out`` from training."""
    documents_df = read_corpus_table(spark, data_dir).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 = 2")
    )
    model = LanguageModel.fit(documents_df.filter("NOT held_out"))
    return model.predict(documents_df).select(
        "doc_id", "held_out", "lang_pred", "score", "familiarity"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages seen earlier in the corpus, and return each document's text and removed spans."""
    return with_deduplicated_text(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "kept_text AS text",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS removed_chars",
        "removed",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the standard mix samples from each document, with their block and shard assignments."""
    documents_df = read_corpus_table(spark, data_dir)
    sizes_df = materialize_as_parquet(
        documents_df.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    mixed_df = mix(sizes_df, plan_standard_mix(sizes_df, F.col("size")), F.col("size"))
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate connected component."""
    components_df = SimHash(shingle_words=3, max_distance=2).components(
        read_corpus_table(spark, data_dir)
    )
    return components_df.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )
