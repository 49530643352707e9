"""Replay stored tables through a streaming job to backfill its output table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from makeready.sources.folders import Folder
from makeready.sources.tables import read_table
from makeready.streaming.batches import (
    run_available_now,
    clone_session_with_state_partitions,
)
from makeready.workspace import create_scratch_folder, run_concurrently

DEFAULT_NUM_BATCHES = 3

_MIN_ROWS_PER_FILE = 10_000


class ReplayFeed:
    """A file stream source that range-partitions a table on its first column into ordered batches."""

    def __init__(self, rows: DataFrame, num_batches: int) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = create_scratch_folder(self._spark)
        order_col = col(rows.columns[0])
        fractions = [n / num_batches for n in range(1, num_batches + 1)]
        quantiles = percentile_approx(order_col, fractions, accuracy=100)
        self.size, upper_bounds = rows.agg(count("*"), quantiles).first()
        batch_index = sum(
            ((order_col > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
            lit(0),
        )
        # Write enough files for reads to use every core, even if a single task writes them.
        rows_per_file = (
            self.size // (num_batches * self._spark.sparkContext.defaultParallelism) + 1
        )
        (
            rows.withColumn("portion", batch_index)
            .write.option("maxRecordsPerFile", max(rows_per_file, _MIN_ROWS_PER_FILE))
            .parquet(f"{self._folder}/waiting", partitionBy="portion")
        )
        Folder(self._spark, f"{self._folder}/inbox").create()

    def deliver(self, batch_index: int) -> None:
        """Move one batch's staged files into the stream's input folder."""
        staging_folder = Folder(
            self._spark, f"{self._folder}/waiting/portion={batch_index}"
        )
        if staging_folder.exists():
            staging_folder.move_to(f"{self._folder}/inbox/{batch_index}")

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the input folder as a streaming DataFrame."""
        reader = spark.readStream.schema(self._schema)
        return reader.parquet(f"{self._folder}/inbox", recursiveFileLookup=True)


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    build_writer: Callable[..., DataStreamWriter],
    state_partitions: int | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay the tables in batches, resuming the job from its checkpoint after each one arrives.

    For stateful queries, ``state_partitions`` sets the number of state store partitions.
    """
    feeds = run_concurrently(
        spark,
        *(
            partial(ReplayFeed, read_table(spark, data_dir, table), num_batches)
            for table in tables
        ),
    )
    session = (
        clone_session_with_state_partitions(spark, state_partitions)
        if state_partitions
        else spark
    )
    for batch_index in range(num_batches):
        for feed in feeds:
            feed.deliver(batch_index)
        run_available_now(build_writer(*(feed.stream(session) for feed in feeds)))
