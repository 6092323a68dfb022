"""Helper for starting checkpointed, resumable streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardledger.folders import Folder

# Maximum files per micro-batch. Limits how much of a backlog is reprocessed after a failure.
FILES_PER_BATCH = 20_000


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: Folder,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its ID.

    The query polls for new data every `trigger_interval`, e.g. "1 minute". Without an interval, it
    processes the available data and stops. On restart, it resumes from its checkpoint under
    `folder`. After a failure, the last micro-batch is replayed with the same rows and ID, so
    `process_batch` must be idempotent.
    """
    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", (folder / "progress").path)
        .trigger(**trigger_options)
        .start()
    )
