"""Where intermediate results go: below the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Concurrent threads must agree on a single checkpoint directory.
_CHECKPOINT_DIR_LOCK = threading.Lock()

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is shared by all executors and survives executor loss.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    context = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = context.getCheckpointDir()
        if configured_dir is not None:
            if (
                current_dir is None
                or f"{urlsplit(configured_dir).path.rstrip('/')}/"
                not in unquote(current_dir)
            ):
                context.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            context.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
        return context.getCheckpointDir()


def unique_id() -> str:
    return uuid.uuid4().hex[:16]


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory. The enclosing :func:`scratch_scope` deletes it."""
    folder = f"{get_checkpoint_dir(spark)}/{prefix}-{unique_id()}"
    register_cleanup(partial(_remove_scratch_dir, spark, folder))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created inside the block on exit. No DataFrame that reads it may outlive the block."""
    with ExitStack() as cleanup_stack:
        token = _CLEANUP_STACK.set(cleanup_stack)
        try:
            yield
        finally:
            _CLEANUP_STACK.reset(token)


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the enclosing :func:`scratch_scope`, if any, exits."""
    if (cleanup_stack := _CLEANUP_STACK.get()) is not None:
        cleanup_stack.callback(callback)


def literal_path(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(location))


def scratch_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory. The enclosing :func:`scratch_scope` deletes the checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    register_cleanup(
        partial(
            _remove_scratch_dir,
            df.sparkSession,
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get(),
        )
    )
    return checkpointed


def _remove_scratch_dir(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only on uniquely named directories created by this module."""
    file_system, path = hadoop_path(spark, folder)
    file_system.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified path for a location in any storage that Spark can access."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)
