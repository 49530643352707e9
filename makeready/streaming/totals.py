"""Streaming per-machine aggregates that handle duplicate deliveries and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, sha2, struct, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter

from makeready.functions import clock
from makeready.functions.measures import (
    double_casts,
    total,
    sum_by_entry_type,
    sum_quantity,
)
from makeready.operators import changes
from makeready.operators.filters import keep
from makeready.operators.preparation import parse_entries
from makeready.plans.upserts import (
    filter_active_records,
    upsert_updates,
    open_upsert_table,
)
from makeready.rules import DEFAULT_RULES, IDLE, RUN, SETUP, ShopRules
from makeready.sources.layouts import ENTRY_FIELDS
from makeready.sources.stored import DEFAULT_NUM_BUCKETS, REMOVED, StoredTable
from makeready.sources.tables import read_table
from makeready.streaming.batches import foreach_versioned_batch
from makeready.streaming.replay import replay
from makeready.workspace import materialize, new_folder_path

_SHIFT_KEYS = ("machine_id", "shift_start")
_SHIFT_TOTALS_SCHEMA = (
    "machine_id string, shift_start timestamp_ntz, entries bigint, produced_qty bigint, "
    "setup_h double, run_h double, idle_h double"
)

_DAY_KEYS = ("machine_id", "business_date")
_DAY_MEASURES = ("entries", "spent_h", "produced_qty")
_DAY_TOTALS_SCHEMA = (
    "machine_id string, business_date date, entries bigint, spent_h decimal(38,6), "
    "produced_qty decimal(38,0)"
)
_CONTRIBUTIONS_SCHEMA = (
    "entry_id string, machine_id string, business_date date, spent_h decimal(18,6), "
    "produced_qty decimal(19,0)"
)


class ShiftOutput:
    """Aggregate output and hours per machine and shift, deduplicating entries on all fields."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: ShopRules = DEFAULT_RULES
    ) -> None:
        self._folder = folder
        self._rules = rules
        self._totals = StoredTable(
            spark, f"{folder}/shift_output", _SHIFT_TOTALS_SCHEMA, _SHIFT_KEYS
        )

    def follow(self, raw_entries: DataFrame) -> DataStreamWriter:
        """Build the stream writer for raw entries. Deduplication state holds only row hashes."""
        entries = keep(parse_entries(raw_entries), col("end_ts").isNotNull()).select(
            unhex(sha2(to_json(struct(*ENTRY_FIELDS)), 256)).alias("digest"),
            "machine_id",
            clock.shift_start(col("end_ts"), self._rules).alias("shift_start"),
            "entry_type",
            "spent_h",
            "produced_qty",
        )
        totals = (
            entries.dropDuplicates(["digest"])
            .groupBy(*_SHIFT_KEYS)
            .agg(
                count("*").alias("entries"),
                sum_quantity("produced_qty").try_cast("bigint").alias("produced_qty"),
                sum_by_entry_type(SETUP).alias("setup_h"),
                sum_by_entry_type(RUN).alias("run_h"),
                sum_by_entry_type(IDLE).alias("idle_h"),
            )
        )
        return foreach_versioned_batch(
            totals, self._folder, lambda df, version: self._totals.at(version).merge(df)
        )

    def read(self) -> DataFrame:
        """Return the totals, keyed by machine and the start of the shift in which entries ended."""
        return self._totals.read()


class CorrectedHours:
    """Incrementally maintain daily machine totals from a stream of time entry updates.

    Each entry's contribution is stored so that a correction can retract it exactly.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: ShopRules = DEFAULT_RULES,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ) -> None:
        self._folder = folder
        self._rules = rules
        self._totals = StoredTable(
            spark,
            f"{folder}/daily_hours",
            _DAY_TOTALS_SCHEMA,
            _DAY_KEYS,
            ("machine_id",),
            buckets,
        )
        self._contributions = open_upsert_table(
            spark,
            f"{folder}/contributions",
            _CONTRIBUTIONS_SCHEMA,
            changes.ENTRY_KEYS,
            buckets,
        )

    def load(self, raw_entries: DataFrame) -> None:
        """Load the initial snapshot of time entries, unless the totals table already exists."""
        if not self._totals.exists():
            entries = changes.export_to_changes(parse_entries(raw_entries))
            self._contributions.at(0).replace(self._placed(entries))
            self._totals.at(0).replace(
                _sum_by_day(_to_signed_deltas(self._contributions.read(), sign=1))
            )

    def follow(self, raw_updates: DataFrame) -> DataStreamWriter:
        """Build the stream writer that applies raw entry updates to the totals."""
        return foreach_versioned_batch(raw_updates, self._folder, self._step)

    def read(self) -> DataFrame:
        """Return the totals per machine and business date."""
        quantity_cast = {"produced_qty": col("produced_qty").try_cast("bigint")}
        return self._totals.read().withColumns(double_casts("spent_h") | quantity_cast)

    def _step(self, raw_updates: DataFrame, version: int) -> None:
        contributions = self._contributions.at(version)
        totals = self._totals.at(version)
        new_df = upsert_updates(
            contributions, self._placed(changes.parse_entry_updates(raw_updates))
        )
        old_df = contributions.rows_for(new_df.select(*contributions.keys))
        deltas = materialize(
            _sum_by_day(
                _to_signed_deltas(new_df, sign=1).union(
                    _to_signed_deltas(old_df, sign=-1)
                )
            )
        )
        updated_totals = _sum_by_day(
            totals.rows_for(deltas.select(*_DAY_KEYS)).unionByName(deltas)
        )
        totals.merge(updated_totals.withColumn(REMOVED, col("entries") == 0))

    def _placed(self, entries: DataFrame) -> DataFrame:
        business_date = clock.business_date(col("end_ts"), self._rules)
        return entries.withColumn("business_date", business_date)


def stream_shift_output(
    spark: SparkSession, data_dir: str, *, state_partitions: int | None = None
) -> DataFrame:
    """Stream the time entries and aggregate output and hours per machine and eight-hour shift.

    ``state_partitions`` sets the number of state store partitions, by default one per core.
    """
    state_partitions = state_partitions or spark.sparkContext.defaultParallelism
    job = ShiftOutput(spark, new_folder_path(spark, "shift_output"))
    replay(spark, data_dir, ["time_entries"], job.follow, state_partitions)
    return job.read()


def stream_corrected_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time entries, then stream their corrections into the daily machine totals."""
    job = CorrectedHours(spark, new_folder_path(spark, "corrected_hours"))
    job.load(read_table(spark, data_dir, "time_entries"))
    replay(spark, data_dir, ["entry_updates"], job.follow)
    return job.read()


def _to_signed_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    active_df = filter_active_records(contributions).filter(
        col("business_date").isNotNull()
    )
    signed_measures = ((col(name) * sign).alias(name) for name in _DAY_MEASURES)
    return active_df.withColumn("entries", lit(1)).select(*_DAY_KEYS, *signed_measures)


def _sum_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy(*_DAY_KEYS).agg(
        *(total(name).alias(name) for name in _DAY_MEASURES)
    )
