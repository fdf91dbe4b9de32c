"""Shared streaming helpers for triggers, checkpoints, query termination and idempotent writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hirelake.sources.tables import Table
from hirelake.warehouse import Warehouse

_POLL_INTERVAL_SECONDS = 1


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with the trigger interval ``every``, such as "5 minutes", or with ``availableNow`` if unset.

    Checkpoints are stored in the warehouse, alongside the tables they track.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=warehouse.folder("checkpoints", name))


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the rest and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return whether a micro-batch has yet to be committed. Spark retries the last one after a failure."""
    return table.notes().get("batch", -1) < batch_id


def append_once(
    table: Table, batch_id: int, build_rows: Callable[[], DataFrame]
) -> None:
    """Append a micro-batch unless it is already committed, then compact the table's revisions if needed."""
    read_revision = table.latest()
    if is_new_batch(table, batch_id):
        table.append(build_rows(), read_revision, batch=batch_id)
    table.keep_few_revisions()
