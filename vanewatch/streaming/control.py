"""Start, await and stop streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vanewatch.session import by_default, get_execution_settings
from vanewatch.sources.batch_table import BatchTable


def start_append_stream(
    df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to the Parquet table at ``path`` with exactly-once semantics.

    ``interval`` is a trigger interval such as ``"1 minute"``. If omitted, the query processes available data and stops.
    """
    return _start_query(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", path),
        path,
        interval,
    )


def start_foreach_batch(
    df: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` at least once with each micro-batch and its ID, checkpointing under ``path``."""
    return _start_query(
        df.sparkSession, df.writeStream.foreachBatch(process_batch), path, interval
    )


def start_batch_table_stream(
    df: DataFrame,
    table: BatchTable,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its ID, skipping batches already in ``table``."""

    def write_batch_if_absent(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            write_batch(batch_df, batch_id)

    return start_foreach_batch(df, table.path, write_batch_if_absent, interval)


@contextmanager
def stopping(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Stop all ``queries`` when the context exits, including on error."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def process_all_available(*queries: StreamingQuery) -> None:
    """Wait for each running query, in order, to process all input available at the start of its wait."""
    for query in queries:
        # The first call can return after a source poll that started before the latest input arrived.
        query.processAllAvailable()
        query.processAllAvailable()


def await_all_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with stopping(queries):
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    # Keep the checkpoint inside the table directory so that both are moved, copied or dropped together.
    writer = writer.option("checkpointLocation", f"{path}/_progress")
    writer = (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )
    # The query runs in a cloned session, so it keeps these settings after the caller's session is restored.
    with by_default(spark, get_execution_settings(spark)):
        return writer.start()
