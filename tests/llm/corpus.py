"""Small test corpora. All texts are synthetic, including the edge cases."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "  leading and trailing  ",
    "12345 67.89 !?",
    "ÉCOLE école İstanbul ẞ straße",
    "no break space\x1cand\x85more",
    "日本語のテキスト、句読点。\U0001f6b2\U0001f6b2 é",
    "nul\x00inside <s> </s> <unk> <0x41> <|endoftext|>",
    "line one\r\nline two\n\n\nline three\n",
]

# Column names that the operators use internally, and names that need quoting.
CLASHING_NAMES = """row key rank digest size offset stretch lane draw path row_index fingerprint probe component leader
    count salt key_hash text_hash stretches label content blocks shift first starts col id a.b c`d""".split()


def generate_text(
    num_words: int, seed: int, syllables: str = "ba ko ri ta mu ne so li da ve pu gi"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a DataFrame of the texts in three partitions, numbered from 0 unless ids are given."""
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in [*CLASHING_NAMES, *extra_names])
    )


def extras_survive(row, *replaced: str) -> bool:
    return all(row[name] == "extra" for name in CLASHING_NAMES if name not in replaced)


def make_invalid_utf8_document(spark: SparkSession) -> DataFrame:
    return spark.sql("SELECT 1L AS doc_id, string(X'636166E920626172') AS text")
