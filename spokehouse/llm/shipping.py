"""Ship this package to the executors so Python tasks can import it without installing it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from spokehouse.workspace import hadoop_path, get_checkpoint_dir

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-for-tasks.zip"
# Prevents concurrent jobs from adding the archive more than once.
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it via the shared checkpoint directory, once per Spark application."""
    with _SHIP_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        file_system, path = hadoop_path(
            spark, f"{get_checkpoint_dir(spark)}/{_ARCHIVE_NAME}"
        )
        stream = file_system.create(path)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(path.toUri().toString())
