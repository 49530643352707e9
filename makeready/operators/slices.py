"""Aggregate log entries into slices: one employee's work on one order stage on one calendar day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when

from makeready.functions.measures import sum_by_entry_type
from makeready.operators.filters import filter_press_stage, filter_completed, keep
from makeready.operators.joins import salted_join
from makeready.operators.preparation import compute_order_planned_quantities
from makeready.rules import DEFAULT_RULES, IDLE, RUN, SETUP, ShopRules

# A job is one stage of one order.
JOB_KEYS = ("order_id", "stage")
SLICE_KEYS_WITHIN_JOB = ("employee", "calc_date")
SLICE_KEYS = (*JOB_KEYS, *SLICE_KEYS_WITHIN_JOB)

SLICE_HOURS = ("plan_setup_h", "plan_run_h", "setup_h", "run_h")
SLICE_COLUMNS = (
    "order_id",
    "employee",
    "calc_date",
    "machine",
    "start_ts",
    "end_ts",
    "plan_setup_h",
    "plan_run_h",
    "order_planned_qty",
    "produced_qty",
    "setup_h",
    "run_h",
)


def aggregate_planned_jobs(plans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per job with its ``plan_rows`` count and the maximum of each planned duration.

    Joining this aggregate replaces a many-to-many join between entries and plan rows.
    ``extra_aggs`` are additional aggregate expressions over the job's plan rows.
    """
    return plans.groupBy(*JOB_KEYS).agg(
        count("*").alias("plan_rows"),
        F.max("plan_setup_h").alias("plan_setup_h"),
        F.max("plan_run_h").alias("plan_run_h"),
        *extra_aggs,
    )


def is_employee_work() -> Column:
    """Return whether an entry has an employee and is not idle. Never null."""
    return ~col("entry_type").eqNullSafe(IDLE) & col("employee").isNotNull()


def aggregate_work_slices(entries: DataFrame) -> DataFrame:
    """Aggregate non-idle entries that have an employee and an end time into one row per slice.

    Entries of a null or unknown type add no hours but count toward all other aggregates. A slice
    takes its latest start and end, its maximum output, and the first non-null machine in file
    order (``src_seq``). ``machine_seq`` is the ``src_seq`` of the row that supplied the machine.
    """
    machine_seq = when(col("machine").isNotNull(), col("src_seq"))
    return (
        keep(entries.filter(is_employee_work()), col("end_ts").isNotNull())
        .withColumn("calc_date", col("end_ts").cast("date"))
        .groupBy(*SLICE_KEYS)
        .agg(
            min_by("machine", machine_seq).alias("machine"),
            F.min(machine_seq).alias("machine_seq"),
            F.max("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.max("produced_qty").alias("produced_qty"),
            sum_by_entry_type(SETUP).alias("setup_h"),
            sum_by_entry_type(RUN).alias("run_h"),
        )
    )


def merge_partial_slices(partial_slices: DataFrame) -> DataFrame:
    """Merge partial :func:`aggregate_work_slices` results into the slices of the whole log."""
    return partial_slices.groupBy(*SLICE_KEYS).agg(
        min_by("machine", "machine_seq").alias("machine"),
        F.min("machine_seq").alias("machine_seq"),
        *(F.max(name).alias(name) for name in ("start_ts", "end_ts", "produced_qty")),
        *(F.sum(name).alias(name) for name in ("setup_h", "run_h")),
    )


def join_planned_jobs(
    work_slices: DataFrame, jobs: DataFrame, quantities: DataFrame
) -> DataFrame:
    """Join slices to their planned hours and quantity, dropping slices without a plan row.

    A slice counts once for each plan row of its job, so k rows multiply its hours by k.
    """
    joined = salted_join(
        work_slices, jobs.join(quantities, "order_id"), JOB_KEYS, SLICE_KEYS_WITHIN_JOB
    )
    return joined.withColumns(
        {name: col(name) * col("plan_rows") for name in ("setup_h", "run_h")}
    )


def build_press_slices(
    entries: DataFrame, jobs: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Build press slices for ``jobs`` from :func:`aggregate_planned_jobs`. Hours stay exact decimals.

    ``entries`` must include all stages, because any of them can set an order's planned quantity.
    """
    work_slices = aggregate_work_slices(filter_press_stage(entries, rules)).drop(
        "machine_seq"
    )
    return join_planned_jobs(
        work_slices, jobs, compute_order_planned_quantities(entries)
    )


def build_completed_press_slices(
    entries: DataFrame, plans: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Build slices for the press jobs that are marked completed in the plan."""
    return build_press_slices(
        entries,
        aggregate_planned_jobs(filter_press_stage(filter_completed(plans), rules)),
        rules,
    )
