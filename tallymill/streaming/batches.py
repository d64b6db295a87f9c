"""Shared micro-batch runner for the streaming jobs.

Late data must never be dropped, so a watermark cannot be used to bound Spark's state stores. Instead, the jobs keep
their state in tables partitioned by event time, and each micro-batch reads and rewrites only the affected days or
months. Every write is idempotent, which turns Spark's at-least-once batches into exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymill.sources.scratch import ScratchSpace


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int, ScratchSpace], None],
    output: str,
    checkpoint_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id, scratch)`` for each micro-batch.

    ``trigger_interval`` is a processing-time interval such as ``"1 minute"``. Without one, the query processes the
    available data and stops. The checkpoint is stored in ``output`` because it is only valid with the tables there.
    """

    def process_with_scratch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(stream.sparkSession) as scratch:
            process_batch(batch_df, batch_id, scratch)

    writer = stream.writeStream.foreachBatch(process_with_scratch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{output}/_progress/{checkpoint_name}"
    ).start()
