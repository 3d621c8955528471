"""Start streaming jobs that write micro-batches to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.warehouse import Warehouse


def start_job(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    job_name: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, resuming from its checkpoint in the warehouse.

    With a ``trigger_interval`` such as ``5 minutes`` the query keeps running; otherwise it processes all available
    data and stops. Spark replays interrupted batches, so ``write_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.progress_folder(job_name))
        .trigger(**trigger)
        .start()
    )
