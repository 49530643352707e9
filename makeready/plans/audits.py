"""Data quality audits of the exports: unparseable values, excluded rows and inconsistencies."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least, lit, max_by, when

from makeready.functions import parsing
from makeready.functions.clock import minutes_between
from makeready.functions.measures import double_casts, zero_if_null, total, sum_quantity
from makeready.operators.filters import filter_press_stage, filter_completed, keep
from makeready.operators.intervals import build_timeline
from makeready.operators.joins import lookup
from makeready.operators.preparation import (
    find_unparseable_values,
    parse_entries,
    typed_entry_fields,
)
from makeready.operators.slices import JOB_KEYS, aggregate_work_slices
from makeready.plans.inputs import load_completed_plans, load_entries, load_plans
from makeready.rules import DAY_MINUTES, DEFAULT_RULES, IDLE, RUN, SETUP, ShopRules
from makeready.sources.layouts import ENTRY_FIELDS, PLAN_FIELDS
from makeready.sources.outlet import PublishLocation
from makeready.sources.stored import StoredTable
from makeready.sources.tables import read_table
from makeready.workspace import materialize, new_folder_path

COUNTED = "counted"

_CLOCK_TOLERANCE_MIN = 1
_COST_TOLERANCE = Decimal("0.01")
_PARSE_ERRORS_SCHEMA = "source string, src_seq bigint, field string, raw_value string, stops_strict_run boolean"


def quarantine_unparseable_values(
    raw_entries: DataFrame, raw_plans: DataFrame, path: str
) -> DataFrame:
    """Overwrite the table at ``path`` with the unparseable values of both exports and return it."""
    entry_errors = find_unparseable_values(raw_entries, ENTRY_FIELDS)
    plan_errors = find_unparseable_values(raw_plans, PLAN_FIELDS)
    table = StoredTable(raw_entries.sparkSession, path, _PARSE_ERRORS_SCHEMA)
    table.replace(
        entry_errors.withColumn("source", lit("time_entries")).unionByName(
            plan_errors.withColumn("source", lit("production_plans"))
        )
    )
    return table.read()


def with_outcome(
    raw_entries: DataFrame, plans: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Label each raw log row with the first rule that excludes it from earned hours, or ``COUNTED``."""
    typed = typed_entry_fields()
    has_keys = parsing.is_present(col("order_id")) & parsing.is_present(
        col("machine_id")
    )
    row_outcome = (
        when(~has_keys, "missing_key")
        .when(~parsing.is_order_id(col("order_id")), "bad_order_id")
        .when(col("entry_type") == IDLE, "idle")
        .when(typed["stage"] != rules.press_stage, "other_stage")
    )
    joined_outcome = (
        when(col("order_output").isNull(), "no_completed_plan")
        .when(typed["employee"].isNull(), "no_employee")
        .when(typed["end_ts"].isNull(), "no_end_time")
        .when(col("order_output") <= 0, "no_output")
        .otherwise(COUNTED)
    )
    # Row-level rules classify most rows. Only the rest are materialized, aggregated and joined.
    excluded = raw_entries.filter(row_outcome.isNotNull()).withColumn(
        "outcome", row_outcome
    )
    remaining = materialize(raw_entries.filter(row_outcome.isNull()))
    work_slices = aggregate_work_slices(parse_entries(remaining))
    order_output = work_slices.groupBy("order_id").agg(
        sum_quantity("produced_qty").alias("order_output")
    )
    orders = (
        filter_press_stage(filter_completed(plans), rules).select("order_id").distinct()
    )
    orders = materialize(
        orders.join(order_output, "order_id", "left").fillna(0, "order_output")
    )
    remaining = lookup(remaining, orders, ["order_id"], "left").withColumn(
        "outcome", joined_outcome
    )
    return excluded.unionByName(remaining.drop("order_output"))


def write_outcomes(outcomes: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/entries`` with the output of :func:`with_outcome` and read it back.

    The table is partitioned by outcome, so each rule's excluded rows have their own directory.
    """
    destination = PublishLocation(outcomes.sparkSession, output_dir, "entries")
    destination.replace(outcomes.write.partitionBy("outcome").parquet)
    return outcomes.sparkSession.read.schema(outcomes.schema).parquet(destination.path)


def find_duplicate_entries(entries: DataFrame) -> DataFrame:
    """Return duplicated entries with their number of distinct ``versions`` and surplus hours.

    The last copy is treated as authoritative. Ids are counted first, so that only the few
    duplicate rows are parsed and compared in full.
    """
    duplicate_ids = (
        entries.groupBy("entry_id").count().filter("entry_id IS NOT NULL AND count > 1")
    )
    duplicates = lookup(
        entries,
        materialize(duplicate_ids.select("entry_id")),
        ["entry_id"],
        "left_semi",
    )
    versions = duplicates.groupBy(*ENTRY_FIELDS).agg(
        count("*").alias("version_copies"),
        F.min("src_seq").alias("version_first"),
        F.max("src_seq").alias("version_last"),
        F.sum("spent_h").alias("version_h"),
    )
    surplus_hours = total("version_h") - zero_if_null(max_by("spent_h", "version_last"))
    return versions.groupBy("entry_id").agg(
        F.sum("version_copies").alias("copies"),
        count("*").alias("versions"),
        F.min("version_first").alias("first_seq"),
        F.max("version_last").alias("last_seq"),
        surplus_hours.cast("double").alias("surplus_h"),
    )


def find_inconsistent_entries(entries: DataFrame) -> DataFrame:
    """Return one row per entry and ``fault``. A check with a null input reports no fault."""
    minutes = col("minutes")
    hours = col("spent_h")
    cost_diff = F.abs(hours * col("hourly_cost") - col("total_cost"))
    fault_conditions = {
        "ends_before_start": minutes < 0,
        "over_24_hours": minutes > DAY_MINUTES,
        "hours_off_clock": F.abs(hours * 60 - minutes) > _CLOCK_TOLERANCE_MIN,
        "cost_mismatch": cost_diff > _COST_TOLERANCE,
        "run_without_output": (col("entry_type") == RUN) & (col("produced_qty") <= 0),
    }
    faults = array(*(when(cond, fault) for fault, cond in fault_conditions.items()))
    return (
        entries.withColumn("minutes", minutes_between(col("start_ts"), col("end_ts")))
        .select("src_seq", explode(faults).alias("fault"), "order_id", "machine_id")
        .filter(col("fault").isNotNull())
    )


def reconcile_hours(
    entries: DataFrame, plans: DataFrame, tolerance_h: Decimal = Decimal("0.1")
) -> DataFrame:
    """Reconcile logged setup and run hours with those recorded in the plan, per order and stage."""
    is_productive = col("entry_type").isin(SETUP, RUN)
    logged = entries.groupBy(*JOB_KEYS).agg(
        count("*").alias("entries"),
        total(when(is_productive, col("spent_h"))).alias("logged_h"),
    )
    recorded = (
        keep(plans, col("stage").isNotNull())
        .groupBy(*JOB_KEYS)
        .agg(
            count("*").alias("plan_rows"),
            (total("effective_setup_h") + total("effective_run_h")).alias("recorded_h"),
        )
    )
    match_status = (
        when(col("plan_rows").isNull(), "log_only")
        .when(col("entries").isNull(), "plan_only")
        .when(F.abs(col("logged_h") - col("recorded_h")) <= tolerance_h, "agree")
        .otherwise("differ")
    )
    return (
        logged.join(recorded, list(JOB_KEYS), "full")
        .select(*JOB_KEYS, "entries", "plan_rows", "logged_h", "recorded_h")
        .withColumns({"verdict": match_status} | double_casts("logged_h", "recorded_h"))
        .fillna(0, ["entries", "plan_rows"])
    )


def find_overlaps_and_gaps(entries: DataFrame, max_gap_min: int = 30) -> DataFrame:
    """Return entries that ``overlap`` earlier ones on their machine or start after a ``gap``."""
    intervals = keep(entries, col("end_ts") > col("start_ts"))
    intervals = materialize(
        intervals.select("src_seq", "machine_id", "start_ts", "end_ts")
    )
    is_overlap = col("gap_min") < 0
    overlap_min = minutes_between(col("start_ts"), least("end_ts", "covered_until"))
    return (
        build_timeline(intervals, "machine_id")
        .rows.filter(~col("gap_min").between(0, max_gap_min))
        .select(
            "src_seq",
            "machine_id",
            when(is_overlap, "overlap").otherwise("gap").alias("fault"),
            "start_ts",
            "covered_until",
            when(is_overlap, overlap_min).otherwise(col("gap_min")).alias("fault_min"),
        )
    )


def unreadable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unparseable number, stage, time or date, and whether it fails a strict run."""
    return quarantine_unparseable_values(
        read_table(spark, data_dir, "time_entries"),
        read_table(spark, data_dir, "production_plans"),
        new_folder_path(spark, "unreadable_fields"),
    )


def entry_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw log row counts toward earned hours, or which rule excludes it."""
    raw_entries = read_table(spark, data_dir, "time_entries")
    outcomes = with_outcome(raw_entries, load_completed_plans(spark, data_dir))
    return write_outcomes(outcomes, new_folder_path(spark, "disposition")).select(
        "src_seq", "outcome"
    )


def repeated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entries that were exported more than once, and their double-counted hours."""
    return find_duplicate_entries(load_entries(spark, data_dir))


def entry_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log entries with inconsistent times, hours, output or cost."""
    return find_inconsistent_entries(load_entries(spark, data_dir))


def log_plan_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report work without a plan, plans without work, and hour mismatches between log and plan."""
    return reconcile_hours(load_entries(spark, data_dir), load_plans(spark, data_dir))


def machine_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlapping entries and unlogged gaps in each machine's timeline."""
    return find_overlaps_and_gaps(load_entries(spark, data_dir))
