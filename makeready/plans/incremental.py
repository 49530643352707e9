"""Apply the update feeds to the published shift report incrementally, without a full refresh."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from makeready.operators import changes
from makeready.operators.allocation import earned_hours
from makeready.operators.changes import ENTRY_KEYS, PLAN_KEYS
from makeready.operators.filters import filter_press_stage
from makeready.operators.preparation import parse_entries, parse_plans
from makeready.plans.ledger import ReportLedger
from makeready.plans.upserts import (
    filter_active_records,
    upsert_updates,
    filter_newer_updates,
    open_upsert_table,
)
from makeready.rules import DEFAULT_RULES, ShopRules
from makeready.sources.layouts import ENTRY_FIELDS, PLAN_FIELDS, typed_schema
from makeready.sources.published import FolderStore, read_sorted_report
from makeready.sources.stored import DEFAULT_NUM_BUCKETS, REMOVED, StoredTable
from makeready.sources.tables import read_table
from makeready.workspace import (
    materialize,
    new_folder_path,
    scratch_scope,
    run_concurrently,
)

# The only columns that earned hours depend on.
ENTRY_INPUT_COLUMNS = (
    "entry_id",
    "order_id",
    "stage",
    "machine",
    "entry_type",
    "employee",
    "planned_qty",
    "start_ts",
    "end_ts",
    "spent_h",
    "produced_qty",
)
PLAN_INPUT_COLUMNS = ("order_id", "stage", "status", "plan_setup_h", "plan_run_h")

_ENTRY_LOCATOR_KEYS = ("order_id", *ENTRY_KEYS)


class IncrementalReport:
    """A shift report stored under ``folder`` along with its inputs, for incremental updates.

    Entries and plans are bucketed by order. An update identifies an entry but not its previous
    order, so that is looked up in a narrow secondary index bucketed by entry. Only the buckets
    affected by an update are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: ShopRules = DEFAULT_RULES,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ) -> None:
        def open_table(name: str, schema: str, keys: tuple[str, ...]) -> StoredTable:
            return open_upsert_table(spark, f"{folder}/{name}", schema, keys, buckets)

        self.store = FolderStore(spark, folder)
        self._spark = spark
        self._rules = rules
        self._ledger = partial(ReportLedger, spark, folder, buckets=buckets)
        self._index = open_table(
            "entry_orders", typed_schema(ENTRY_FIELDS, _ENTRY_LOCATOR_KEYS), ENTRY_KEYS
        )
        self._entries = open_table(
            "report_entries",
            typed_schema(ENTRY_FIELDS, ENTRY_INPUT_COLUMNS),
            _ENTRY_LOCATOR_KEYS,
        )
        self._plans = open_table(
            "report_plans", typed_schema(PLAN_FIELDS, PLAN_INPUT_COLUMNS), PLAN_KEYS
        )

    def load(self, raw_entries: DataFrame, raw_plans: DataFrame) -> None:
        """Run a full refresh from the two exports and publish the report."""
        version = self.store.outlet.versions.next_number()
        entries = changes.export_to_changes(parse_entries(raw_entries))
        plans = changes.export_to_changes(
            filter_press_stage(parse_plans(raw_plans), self._rules)
        )
        with scratch_scope():
            run_concurrently(
                self._spark,
                lambda: self._index.at(version).replace(
                    entries.dropna(subset=ENTRY_KEYS)
                ),
                lambda: self._entries.at(version).replace(entries),
                lambda: self._plans.at(version).replace(plans),
            )
            self._ledger(version).rebuild(
                self._detail(self._entries.read(), self._plans.read())
            )

    def apply(self, raw_entry_updates: DataFrame, raw_plan_updates: DataFrame) -> None:
        """Reallocate the orders affected by the updates and merge the result into the report.

        A failed run leaves the report unchanged; retry with the same updates or a superset of them.
        """
        version = self.store.outlet.versions.next_number()
        if version == 0 or self._entries.versions.next_number() < version:
            raise RuntimeError(
                "the report is new, or another job has changed it; load it first"
            )
        plan_updates = filter_press_stage(
            changes.parse_plan_updates(raw_plan_updates), self._rules
        )
        with scratch_scope():
            merged_order_ids = run_concurrently(
                self._spark,
                lambda: self._merge_entries(raw_entry_updates, version).select(
                    "order_id"
                ),
                lambda: upsert_updates(self._plans.at(version), plan_updates).select(
                    "order_id"
                ),
            )
            affected_orders = merged_order_ids[0].union(merged_order_ids[1])
            affected_inputs = run_concurrently(
                self._spark,
                lambda: materialize(self._entries.rows_for(affected_orders)),
                lambda: self._plans.rows_for(affected_orders),
            )
            self._ledger(version).reallocate(
                affected_orders, self._detail(*affected_inputs)
            )

    def _merge_entries(self, raw_updates: DataFrame, version: int) -> DataFrame:
        """Delete each changed entry from its previous orders and upsert it under its new order."""
        index = self._index.at(version)
        updates = changes.parse_entry_updates(raw_updates)
        updates = updates.select("update_seq", "is_void", *ENTRY_INPUT_COLUMNS)
        newer_updates = materialize(filter_newer_updates(index, updates))
        upserts = newer_updates.filter("NOT is_void").withColumn(REMOVED, lit(False))
        existing_keys = (
            filter_active_records(index.rows_for(newer_updates.select(*ENTRY_KEYS)))
            .select(*_ENTRY_LOCATOR_KEYS)
            .distinct()
        )
        deletes = existing_keys.join(
            upserts, list(_ENTRY_LOCATOR_KEYS), "left_anti"
        ).withColumn(REMOVED, lit(True))
        entry_changes = upserts.unionByName(deletes, allowMissingColumns=True)
        return run_concurrently(
            self._spark,
            lambda: self._entries.at(version).merge(entry_changes),
            lambda: index.merge(newer_updates),
        )[0]

    def _detail(self, entries: DataFrame, plans: DataFrame) -> DataFrame:
        entries = changes.with_file_order(filter_active_records(entries))
        return earned_hours(entries, filter_active_records(plans), self._rules)


def shift_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shift report, then update it incrementally from the two update feeds."""
    report = IncrementalReport(spark, new_folder_path(spark, "shift_report"))
    report.load(
        read_table(spark, data_dir, "time_entries"),
        read_table(spark, data_dir, "production_plans"),
    )
    report.apply(
        read_table(spark, data_dir, "entry_updates"),
        read_table(spark, data_dir, "plan_updates"),
    )
    return read_sorted_report(report.store)
