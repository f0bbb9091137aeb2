"""Start streaming queries that write to workspace tables and resume from their checkpoints.

``every`` is the processing-time trigger interval, such as ``"30 seconds"``. If omitted, the query
uses the ``availableNow`` trigger: it processes all available data and then stops.
"""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bunchwatch.session import default_settings, is_local_mode
from bunchwatch.sources.files import FileSystem
from bunchwatch.sources.workspace import Workspace

STREAM_SETTINGS = {
    # Merges a vehicle's reports into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Keeps state on disk rather than on the heap, and uploads only what a batch changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_INTERVAL_S = 5

# A query copies the session config when it starts, so queries must not be started concurrently.
_START_LOCK = threading.Lock()


class LateRowsError(RuntimeError):
    """Raised when rows arrive too late for a stateful query to produce correct results."""

    def __init__(self, batch_id: int):
        super().__init__(
            f"Batch {batch_id} brought rows from beyond the slack. They are in the landed table:"
            " drop the derived tables and follow the feed again, with a greater slack"
        )


def append_to_table(
    stream: DataFrame, workspace: Workspace, name: str, every: str | None = None
) -> StreamingQuery:
    """Append each row of a stream to a table exactly once.

    While the query runs, committed batches are visible through ``workspace.load(name)``, and
    through SQL after ``REFRESH TABLE``.
    """
    path = workspace.append_folder(name, stream.schema)
    writer = stream.writeStream.format("parquet").option("path", path)
    return _start_query(writer, workspace, workspace.checkpoint_folder(name), every)


def dry_run_stream(stream: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Return the rows the stream would append next, without modifying the table or checkpoint.

    The query runs on a copy of the checkpoint, which holds only recent state.
    """
    checkpoint_path = workspace.scratch_folder()
    output_path = workspace.scratch_folder()
    fs = FileSystem(workspace.spark, workspace.location)
    fs.copy(workspace.checkpoint_folder(name), checkpoint_path)
    fs.make_folder(output_path)
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: batch.write.parquet(output_path, "append")
    )
    await_queries(_start_query(writer, workspace, checkpoint_path, None))
    fs.remove(checkpoint_path)
    return workspace.spark.read.schema(stream.schema).parquet(output_path)


def for_each_batch(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table with ``write_batch(batch, batch_id)``. A restart may reprocess a batch."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return _start_query(writer, workspace, workspace.checkpoint_folder(name), every)


def overwrite_table_per_batch(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite a small table with ``transform(batch)`` after each micro-batch.

    A restart may reprocess a batch, so ``transform`` must be idempotent.
    """

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        workspace.save(name, transform(batch))
        workspace.discard_superseded(name)

    workspace.attach(name)
    return for_each_batch(stream, workspace, name, write_batch, output_mode, every)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    Raises :class:`LateRowsError` if a query receives rows older than its watermark.
    """
    running = list(queries)
    try:
        while running:
            for query in list(running):
                if query.awaitTermination(_POLL_INTERVAL_S):
                    running.remove(query)
                _raise_on_late_rows(query)
    finally:
        for query in running:
            query.stop()


def _raise_on_late_rows(query: StreamingQuery) -> None:
    for progress in query.recentProgress:
        # numRowsDroppedByWatermark misses rows that are late for a closed session but open a new one.
        min_event_time, watermark = (
            progress.eventTime.get(key, "") for key in ("min", "watermark")
        )
        has_late_rows = min_event_time and (len(min_event_time), min_event_time) < (
            len(watermark),
            watermark,
        )
        if has_late_rows or any(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            raise LateRowsError(progress.batchId)


def _start_query(
    writer: DataStreamWriter,
    workspace: Workspace,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    spark = workspace.spark
    settings = dict(STREAM_SETTINGS)
    if is_local_mode(spark):
        # Spark cannot coalesce state partitions, and its default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _START_LOCK, default_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint_path).start()
