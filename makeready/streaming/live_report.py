"""Incrementally update the published shift report from a stream of log entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from makeready.operators import slices
from makeready.operators.allocation import build_earned_hours_detail
from makeready.operators.filters import filter_press_stage, filter_completed
from makeready.operators.joins import GROUP_ROWS
from makeready.operators.preparation import (
    compute_order_planned_quantities,
    parse_entries,
)
from makeready.operators.rollups import REPORT_COLUMNS
from makeready.plans.inputs import load_completed_plans
from makeready.plans.ledger import ORDER_KEYS, ReportLedger
from makeready.rules import DEFAULT_RULES, ShopRules
from makeready.sources.published import FolderStore, read_sorted_report
from makeready.sources.stored import DEFAULT_NUM_BUCKETS, StoredTable
from makeready.streaming.batches import foreach_versioned_batch
from makeready.streaming.replay import replay
from makeready.workspace import new_folder_path, create_scratch_folder, run_concurrently

_WORK_SCHEMA = (
    "order_id string, stage bigint, employee string, calc_date date, machine string, "
    "machine_seq bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, produced_qty bigint, "
    "setup_h decimal(28,6), run_h decimal(28,6)"
)
_QUANTITIES_SCHEMA = f"order_id string, order_planned_qty bigint, {GROUP_ROWS} bigint"
_JOBS_SCHEMA = (
    "order_id string, stage bigint, plan_rows bigint, plan_setup_h decimal(18,6), "
    "plan_run_h decimal(18,6)"
)


class LiveShiftReport:
    """Reallocates earned hours for the orders affected by each micro-batch.

    Raw entries are not stored. Each batch appends partial aggregates (slices and planned
    quantities), which can be merged in any order, to tables bucketed by order ID. ``plans`` must
    be parsed and is assumed to be static: after a restart with different plans, only orders that
    receive new entries use them.
    """

    def __init__(
        self,
        plans: DataFrame,
        folder: str,
        rules: ShopRules = DEFAULT_RULES,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ) -> None:
        def make_bucketed_table(path: str, schema: str) -> StoredTable:
            return StoredTable(
                self._spark, path, schema, bucket_by=ORDER_KEYS, buckets=buckets
            )

        self._spark = plans.sparkSession
        self._folder = folder
        self._rules = rules
        self._buckets = buckets
        self._work = make_bucketed_table(f"{folder}/partial_slices", _WORK_SCHEMA)
        self._quantities = make_bucketed_table(
            f"{folder}/planned_quantities", _QUANTITIES_SCHEMA
        )
        self._jobs = make_bucketed_table(
            create_scratch_folder(self._spark), _JOBS_SCHEMA
        )
        self._jobs.replace(
            slices.aggregate_planned_jobs(
                filter_press_stage(filter_completed(plans), rules)
            )
        )

    def follow(self, raw_entries: DataFrame) -> DataStreamWriter:
        """Return the stream writer for raw log rows. The report is empty until the first batch."""
        store = FolderStore(self._spark, self._folder)
        if not store.outlet.versions.latest():
            null_columns = {name: lit(None) for name in REPORT_COLUMNS}
            store.publish(self._spark.range(0).withColumns(null_columns))
        return foreach_versioned_batch(raw_entries, self._folder, self._step)

    def read(self) -> DataFrame:
        """Return the published report."""
        return read_sorted_report(FolderStore(self._spark, self._folder))

    def _step(self, raw_entries: DataFrame, version: int) -> None:
        entries = parse_entries(raw_entries)
        new_slices = slices.aggregate_work_slices(
            filter_press_stage(entries, self._rules)
        )
        _, new_quantities = run_concurrently(
            self._spark,
            lambda: self._work.at(version).merge(new_slices),
            lambda: self._quantities.at(version).merge(
                compute_order_planned_quantities(entries)
            ),
        )
        affected_orders = new_quantities.select(*ORDER_KEYS)
        work_slices = slices.merge_partial_slices(self._work.rows_for(affected_orders))
        quantities = (
            self._quantities.rows_for(affected_orders)
            .groupBy("order_id")
            .agg(
                F.max("order_planned_qty").alias("order_planned_qty"),
                F.sum(GROUP_ROWS).alias(GROUP_ROWS),
            )
        )
        jobs = self._jobs.rows_for(affected_orders)
        detail = build_earned_hours_detail(
            slices.join_planned_jobs(work_slices, jobs, quantities), self._rules
        )
        ReportLedger(self._spark, self._folder, version, self._buckets).reallocate(
            affected_orders, detail
        )


def stream_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shift report by streaming the time log against a static plan."""
    plans = load_completed_plans(spark, data_dir)
    report = LiveShiftReport(plans, new_folder_path(spark, "live_report"))
    replay(spark, data_dir, ["time_entries"], report.follow)
    return report.read()
