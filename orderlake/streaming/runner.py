"""Starting streaming queries with a checkpoint and running them to the end
of the available input."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame


def batch_tag(checkpoint: str) -> str:
    """A short stable name for a query's checkpoint.

    Micro-batch ids restart at 0 with a fresh checkpoint, so a batch is
    identified by checkpoint *and* id; retries of the same batch reuse both.
    """
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


def run_available(
    stream: DataFrame,
    process_batch,
    checkpoint: str,
    output_mode: str = "append",
    processing_time: str | None = None,
    name: str | None = None,
) -> None:
    """Run ``process_batch(batch_df, batch_id)`` over every available record.

    With no ``processing_time`` the query uses the available-now trigger
    (process everything, then stop).  With one it runs on that fixed interval
    until all available input is processed, then stops.  A restart with the
    same checkpoint continues after the last committed batch.
    """
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if processing_time:
        query = writer.trigger(processingTime=processing_time).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    else:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
