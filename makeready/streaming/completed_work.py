"""Flag time log updates made after the plan marked the work as completed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, pmod, sequence, when
from pyspark.sql.streaming import DataStreamWriter

from makeready.functions import clock
from makeready.operators.filters import filter_completed
from makeready.operators.preparation import parse_entries, parse_plans
from makeready.operators.slices import JOB_KEYS
from makeready.rules import DAY_MINUTES
from makeready.sources.tables import read_table
from makeready.streaming.batches import build_append_writer
from makeready.streaming.replay import replay
from makeready.workspace import new_folder_path

_MATCH_COLUMN_TYPES = {
    "plan_seq": "bigint",
    "entry_seq": "bigint",
    "order_id": "string",
    "stage": "bigint",
    "entry_id": "string",
    "is_void": "boolean",
    "completed_at": "timestamp_ntz",
    "changed_at": "timestamp_ntz",
}


class ChangesAfterCompletion:
    """Detects log updates made within ``days`` after their order stage was reported completed.

    The feeds are combined in a stream-stream join, so either side may arrive first. The join key
    includes a time bucket of ``days``, which avoids comparisons with old rows. Updates for the
    skewed orders in ``standing_orders`` are salted with ``lanes`` salt values, and only those
    orders' completions are replicated per salt. None of these settings can change on a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        standing_orders: Sequence[str] = (),
        lanes: int = 8,
        days: int = 7,
    ) -> None:
        self._spark = spark
        self._path = f"{folder}/changes_after_completion"
        self._days = days
        self._lanes = when(col("order_id").isin(*standing_orders), lanes).otherwise(1)

    def follow(
        self, raw_entry_updates: DataFrame, raw_plan_updates: DataFrame
    ) -> DataStreamWriter:
        """Return the stream writer that joins the two raw update feeds."""
        updates = parse_entries(raw_entry_updates).selectExpr(
            "update_seq AS entry_seq", *JOB_KEYS, "entry_id", "is_void", "changed_at"
        )
        updates = updates.dropDuplicates(["entry_seq"]).withColumns(
            {
                "period": self._period("changed_at"),
                "lane": pmod(F.hash("entry_seq"), self._lanes),
            }
        )
        completions = parse_plans(
            filter_completed(raw_plan_updates).filter("not is_void")
        ).selectExpr("update_seq AS plan_seq", *JOB_KEYS, "changed_at AS completed_at")
        period = self._period("completed_at")
        completions = (
            completions.dropDuplicates(["plan_seq"])
            .withColumn("period", explode(array(period, period + 1)))
            .withColumn("lane", explode(sequence(lit(0), self._lanes - 1)))
        )
        matches = updates.join(completions, [*JOB_KEYS, "period", "lane"]).filter(
            f"changed_at > completed_at AND changed_at <= completed_at + INTERVAL {self._days} DAYS"
        )
        return build_append_writer(matches.select(*_MATCH_COLUMN_TYPES), self._path)

    def read(self) -> DataFrame:
        """Return one row per matched pair of a completion and a later log update."""
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _MATCH_COLUMN_TYPES.items()
        )
        return self._spark.read.schema(schema).parquet(self._path)

    def _period(self, timestamp_col: str) -> Column:
        return floor(
            clock.to_epoch_minute(col(timestamp_col)) / (self._days * DAY_MINUTES)
        )


def find_skewed_orders(df: DataFrame, num_partitions: int) -> list[str]:
    """Return the IDs of orders that each account for more than ``1 / num_partitions`` of the rows."""
    order_counts = df.groupBy("order_id").count().dropna()
    skewed = order_counts.filter(col("count") > df.count() / num_partitions)
    return sorted(row.order_id for row in skewed.collect())


def stream_changes_after_completion(
    spark: SparkSession, data_dir: str, *, state_partitions: int | None = None
) -> DataFrame:
    """Stream both update feeds and flag log changes made within a week after completion.

    ``state_partitions`` defaults to one per core. Orders larger than half an average partition
    are salted, with one salt value per partition.
    """
    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    skewed_orders = find_skewed_orders(
        read_table(spark, data_dir, "entry_updates"), 2 * num_partitions
    )
    job = ChangesAfterCompletion(
        spark, new_folder_path(spark, "completed_work"), skewed_orders, num_partitions
    )
    replay(
        spark, data_dir, ["entry_updates", "plan_updates"], job.follow, num_partitions
    )
    return job.read()
