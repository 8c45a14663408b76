"""Micro-batch processing that recovers from failures without losing or duplicating data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.sources.workspace import Run


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Run], None],
    run: Run,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or an ``availableNow`` trigger if omitted.

    On restart, Spark replays the incomplete micro-batch with the same batch ID. Each batch
    therefore gets its own nested run, whose completed steps are skipped on replay.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, run.part(f"batches/{batch_id:010d}")
            )
        )
        .outputMode(output_mode)
        .option("checkpointLocation", run.path("checkpoint"))
        .trigger(**trigger)
        .start()
    )
