"""Run streaming queries with exactly-once output across restarts.

Each query's checkpoint is stored inside its output folder so that the two stay together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from laneledger.sinks.versioned import PendingVersion, VersionedStore
from laneledger.workspace import short_lived_scratch


def start_versioned_stream(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, PendingVersion], object],
    *,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Commit each micro-batch as exactly one version of the ``VersionedStore`` in ``folder``.

    ``write_batch`` should write its input batch first. This consumes a stateful batch fully and
    only once, which Spark requires in order to commit the state.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = VersionedStore(stream.sparkSession, folder)
        if batch_id < store.next_version():
            # Replayed batch: its output was committed, but the query stopped before Spark
            # checkpointed it. Consume it only to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(store.spark), store.step() as version:
            write_batch(batch_df, version)

    return _start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        folder,
        interval,
    )


def start_append_stream(
    stream: DataFrame, folder: str, *, interval: str | None = None
) -> StreamingQuery:
    """Append a stateless stream to the Parquet table ``rows`` in ``folder``."""
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/rows")
    return _start_query(writer, folder, interval)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for queries to terminate, stopping them all if one fails or the wait is interrupted."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
