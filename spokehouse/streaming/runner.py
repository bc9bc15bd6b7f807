"""Run a streaming query over all available data, then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from spokehouse.sinks.warehouse import Warehouse
from spokehouse.workspace import scratch_scope

BatchHandler = Callable[[DataFrame, int], None]


def process_available_batches(
    stream: DataFrame, warehouse: Warehouse, name: str, handler: BatchHandler
) -> None:
    """Pass each available micro-batch to ``handler``, resuming from the warehouse's checkpoint for ``name``.

    Spark replays a batch with the same id if a run failed before committing it. ``handler`` must therefore be
    idempotent, wherever it is interrupted. Its scratch data is deleted when it returns.
    """

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.folder("checkpoints", name)
    )
    writer.foreachBatch(handle_with_cleanup).trigger(
        availableNow=True
    ).start().awaitTermination()
