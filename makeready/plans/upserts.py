"""Maintain the stored time log and production plan by upserting their update feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from makeready.operators import changes
from makeready.operators.joins import lookup
from makeready.operators.preparation import parse_plans
from makeready.sources.layouts import ENTRY_CSV, PLAN_FIELDS, typed_schema
from makeready.sources.stored import DEFAULT_NUM_BUCKETS, StoredTable
from makeready.sources.tables import SCHEMAS, read_table
from makeready.workspace import new_folder_path


def open_upsert_table(
    spark: SparkSession,
    path: str,
    fields_ddl: str,
    keys: tuple[str, ...],
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> StoredTable:
    """Open a target table for :func:`upsert_updates`, bucketed by its first key.

    Voided records are retained as tombstones so that an older update cannot restore them.
    """
    schema = f"origin string, seq bigint, {fields_ddl}, is_void boolean"
    return StoredTable(spark, path, schema, keys, keys[:1], buckets, spread_by="seq")


def filter_newer_updates(table: StoredTable, updates: DataFrame) -> DataFrame:
    """Return the latest update for each key, unless it or a newer one is already applied."""
    applied_seqs = (
        table.rows_for(updates.select(*table.keys))
        .filter(col("origin") == changes.UPDATE)
        .select(*table.keys, col("seq").alias("applied_seq"))
    )
    latest_updates = lookup(
        changes.get_latest_changes(updates, table.keys),
        applied_seqs,
        table.keys,
        "left",
    )
    return latest_updates.filter("(seq > applied_seq) IS NOT FALSE").drop("applied_seq")


def upsert_updates(table: StoredTable, updates: DataFrame) -> DataFrame:
    """Upsert and return the updates selected by :func:`filter_newer_updates`.

    Only those rows are written, so duplicate, late and out-of-order updates are safe and cheap.
    """
    shared_columns = [name for name in updates.columns if name in table.columns]
    return table.merge(
        filter_newer_updates(table, updates.select("update_seq", *shared_columns))
    )


def filter_active_records(records: DataFrame) -> DataFrame:
    """Filter out the tombstones from rows of a table opened with :func:`open_upsert_table`."""
    return records.filter("not is_void").drop("is_void")


class StoredLog:
    """The raw time log stored under ``folder``. Updates without an entry key are quarantined."""

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_NUM_BUCKETS
    ) -> None:
        fields_ddl = ENTRY_CSV.schema
        self.table = open_upsert_table(
            spark, f"{folder}/entries", fields_ddl, changes.ENTRY_KEYS, buckets
        )
        self.rejected = _open_quarantine_table(spark, folder, "entry_updates")

    def load(self, raw_entries: DataFrame) -> None:
        """Overwrite the table with a full export."""
        self.table.replace(changes.export_to_changes(raw_entries))

    def apply(self, raw_updates: DataFrame) -> None:
        """Upsert new, corrected and voided entries."""
        _quarantine_updates(self.rejected, raw_updates, ~changes.has_entry_key())
        upsert_updates(self.table, raw_updates.filter(changes.has_entry_key()))

    def read(self) -> DataFrame:
        """Return the current time log, excluding voided entries."""
        return filter_active_records(self.table.read())


class StoredPlan:
    """The typed plan stored under ``folder``. Updates without an order stage key are quarantined."""

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_NUM_BUCKETS
    ) -> None:
        fields_ddl = typed_schema(PLAN_FIELDS)
        self.table = open_upsert_table(
            spark, f"{folder}/plans", fields_ddl, changes.PLAN_KEYS, buckets
        )
        self.rejected = _open_quarantine_table(spark, folder, "plan_updates")

    def load(self, raw_plans: DataFrame) -> None:
        """Overwrite the table with a full export."""
        self.table.replace(changes.export_to_changes(parse_plans(raw_plans)))

    def apply(self, raw_updates: DataFrame) -> None:
        """Upsert new, closed, revised, reopened and voided plan rows."""
        _quarantine_updates(self.rejected, raw_updates, ~changes.has_plan_key())
        upsert_updates(self.table, changes.parse_plan_updates(raw_updates))

    def read(self) -> DataFrame:
        """Return the current plan, excluding voided rows."""
        return filter_active_records(self.table.read())


def upsert_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the time log and merge its update feed into it."""
    time_log = StoredLog(spark, new_folder_path(spark, "time_log"))
    time_log.load(read_table(spark, data_dir, "time_entries"))
    time_log.apply(read_table(spark, data_dir, "entry_updates"))
    return time_log.read()


def upsert_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed production plan and merge its update feed into it."""
    plan = StoredPlan(spark, new_folder_path(spark, "production_plan"))
    plan.load(read_table(spark, data_dir, "production_plans"))
    plan.apply(read_table(spark, data_dir, "plan_updates"))
    return plan.read()


def _open_quarantine_table(
    spark: SparkSession, folder: str, feed_name: str
) -> StoredTable:
    return StoredTable(
        spark, f"{folder}/rejected_{feed_name}", SCHEMAS[feed_name], ("update_seq",)
    )


def _quarantine_updates(
    table: StoredTable, raw_updates: DataFrame, is_rejected: Column
) -> None:
    table.merge(raw_updates.filter(is_rejected).distinct())
