"""Shared streaming helpers: idempotent micro-batches, sinks and state partitioning."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from makeready.workspace import scratch_scope


def foreach_versioned_batch(
    stream: DataFrame, folder: str, batch_fn: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` with each micro-batch and the table version to write.

    A retried batch gets the same version. Version 0 is reserved for the initial state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(batch_df, batch_id + 1)

    writer = stream.writeStream.option("checkpointLocation", f"{folder}/progress")
    return writer.outputMode("update").foreachBatch(process_batch)


def build_append_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends the stream to the Parquet table at ``path``, exactly once."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return writer.option("checkpointLocation", f"{path}_progress")


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the writers until all available data is processed, then stop them."""
    queries = [writer.trigger(availableNow=True).start() for writer in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def clone_session_with_state_partitions(
    spark: SparkSession, state_partitions: int
) -> SparkSession:
    """Return a copy of the session whose new streams use ``state_partitions`` state partitions.

    The count is fixed once a stream has a checkpoint. The caller's session is not modified.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session
