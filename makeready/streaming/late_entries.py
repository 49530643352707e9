"""Detect late-arriving entries for business dates that have already been reported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, datediff
from pyspark.sql.streaming import DataStreamWriter

from makeready.functions import clock
from makeready.operators.filters import keep
from makeready.operators.ordered import max_preceding, order_within_groups
from makeready.operators.preparation import parse_entries
from makeready.rules import DEFAULT_RULES, ShopRules
from makeready.sources.stored import StoredTable
from makeready.streaming.batches import foreach_versioned_batch
from makeready.streaming.replay import replay
from makeready.workspace import new_folder_path, run_concurrently

_LATE_ENTRIES_SCHEMA = (
    "src_seq bigint, machine_id string, order_id string, business_date date, reached_date date, "
    "days_late bigint"
)


class LateEntries:
    """Detects entries that arrive after their machine has logged a later business date.

    Batches must arrive in ``src_seq`` order. The only state is each machine's high-water mark,
    the latest business date seen so far.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: ShopRules = DEFAULT_RULES
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._late = StoredTable(spark, f"{folder}/late_entries", _LATE_ENTRIES_SCHEMA)
        self._reached = StoredTable(
            spark, f"{folder}/reached_dates", "machine_id string, business_date date"
        )

    def follow(self, raw_entries: DataFrame) -> DataStreamWriter:
        """Return the stream writer that detects late entries in the raw log rows."""
        business_date = clock.business_date(col("end_ts"), self._rules).alias(
            "business_date"
        )
        entries = keep(parse_entries(raw_entries), col("end_ts").isNotNull())
        dated_entries = entries.select(
            "src_seq", "machine_id", "order_id", business_date
        )
        return foreach_versioned_batch(dated_entries, self._folder, self._step)

    def read(self) -> DataFrame:
        """Return the late entries, each with its machine's high-water mark at arrival."""
        return self._late.read()

    def _step(self, batch_df: DataFrame, version: int) -> None:
        high_water_marks = self._reached.at(version)
        combined = batch_df.unionByName(
            high_water_marks.read(), allowMissingColumns=True
        )
        ordered = order_within_groups(
            combined, ["machine_id"], [asc_nulls_first("src_seq")]
        )
        late_entries = (
            ordered.with_earlier(reached_date=max_preceding(col("business_date")))
            .rows.withColumn("days_late", datediff("reached_date", "business_date"))
            .filter("days_late > 0")
        )
        max_date = F.max("business_date").alias("business_date")
        run_concurrently(
            self._spark,
            lambda: self._late.at(version).merge(late_entries),
            lambda: high_water_marks.replace(
                ordered.rows.groupBy("machine_id").agg(max_date)
            ),
        )


def stream_late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the time log and return the late entries for dates that were already reported."""
    job = LateEntries(spark, new_folder_path(spark, "late_entries"))
    replay(spark, data_dir, ["time_entries"], job.follow)
    return job.read()
