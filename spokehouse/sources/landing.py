"""Landing folders: raw files partitioned by publisher, in sub-folders such as ``source_id=7/``.

Files are read with the schema of the archive tables, so any job that accepts archives accepts them too. Filtering on
``file_name`` or the publisher column prunes the file listing, and a file is only opened if ``file_bytes`` is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.checkpoints import materialize_as_parquet
from spokehouse.sources.archives import (
    explode_records,
    read_csv_blocks,
    repartition_blocks,
)
from spokehouse.sources.tables import BYTES_PER_BATCH


def read_landing(spark: SparkSession, folder: str, publisher_col: str) -> DataFrame:
    """Return one row per landed file. ``publisher_col`` is ``source_id`` for trips and ``feed_id`` for feeds."""
    return _as_archives(
        spark.read.format("binaryFile")
        .schema(_binary_file_schema(publisher_col))
        .load(folder),
        publisher_col,
    )


def stream_landing(
    spark: SparkSession,
    folder: str,
    publisher_col: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream files as they land. Each path is read once, so a republished file needs a sub-folder like ``fetch=2/``."""
    reader = spark.readStream.format("binaryFile").schema(
        _binary_file_schema(publisher_col)
    )
    return _as_archives(
        reader.option("maxBytesPerTrigger", bytes_per_batch).load(folder), publisher_col
    )


def read_unpacked(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read landed trip files named ``YYYYMM*.csv`` with the schemas of ``trip_files`` and ``trip_records``.

    Continuation chunks of an oversized malformed record become separate rows, with their content in ``overflow``.
    """
    landed_df = read_landing(spark, folder, "source_id").filter(
        r"file_name RLIKE r'(?is)\A\d{6}.*\.csv\z'"
    )
    blocks_df = materialize_as_parquet(
        repartition_blocks(read_csv_blocks(landed_df))
    ).withColumnRenamed("archive_id", "file_id")
    files_df = blocks_df.filter("block_no = 0").selectExpr(
        "file_id",
        "source_id",
        "left(file_name, 6) AS yyyymm",
        "file_name",
        "landed_at",
        "header_line",
    )
    records_df = explode_records(blocks_df, keep_empty=True).filter(
        "record_no IS NOT NULL OR overflow IS NOT NULL"
    )
    return files_df, records_df.select(
        "file_id", "record_no", "record_text", "overflow"
    )


def _binary_file_schema(publisher_col: str) -> str:
    return f"path string, modificationTime timestamp, length bigint, content binary, {publisher_col} bigint"


def _as_archives(files_df: DataFrame, publisher_col: str) -> DataFrame:
    return files_df.selectExpr(
        "xxhash64(path, modificationTime) AS archive_id",
        publisher_col,
        "_metadata.file_name AS file_name",
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(modificationTime) * INTERVAL 1 MICROSECOND AS landed_at",
        "content AS file_bytes",
    )
