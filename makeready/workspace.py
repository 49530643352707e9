"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from makeready.sources.folders import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="makeready-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder, deleted when the enclosing :func:`scratch_scope` or the application exits."""
    folder = Folder(spark, new_folder_path(spark, "scratch"))
    folder.create()
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)
    return folder.path


def materialize(rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size
    statistics for choosing join strategies. Set ``rows_per_file`` if rows are so large that
    a reader should hold only a few in memory at once.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession), rows_per_file
    )


class IterationCheckpointer:
    """Materialize the state of each loop iteration and delete that of the previous iteration."""

    def __init__(self) -> None:
        self._previous: Folder | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession)
        materialized_df = _write_and_read_back(rows, folder)
        if self._previous:
            self._previous.remove()
        self._previous = Folder(rows.sparkSession, folder)
        return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Required for each micro-batch."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as that query finishes.

    They would otherwise remain until the next garbage collection. Intended for steps that
    materialize their results and therefore never reuse shuffle output.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so that small jobs use cores that large ones leave idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def _write_and_read_back(
    rows: DataFrame, folder: str, rows_per_file: int = 0
) -> DataFrame:
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
