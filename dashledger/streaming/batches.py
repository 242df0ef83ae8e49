"""Helpers for exactly-once micro-batch processing with ``foreachBatch``.

Spark replays a micro-batch after a failure, so writes are idempotent: versioned tables detect a replay by its label,
and event tables deduplicate by key. Events are accepted however late they arrive, so no watermark could let Spark
evict state. State that grows with the audit log is therefore stored in tables rather than on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location and trigger interval, such as ``"10 minutes"``.

    Without an interval, the stream processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None


def start_foreach_batch(
    stream: DataFrame,
    config: StreamConfig,
    process_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a label that is stable across replays."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batch 0 of a new checkpoint is not mistaken for a replay.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"stream-{query_id}-{batch_id}")

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(on_batch)
        .trigger(**trigger)
        .start(checkpointLocation=config.checkpoint)
    )
