"""Earned-hours report pipelines, from slice-level detail to the published table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from makeready.functions.measures import double_casts
from makeready.operators.allocation import earned_hours, reassign_shift_by_duration
from makeready.operators.filters import filter_completed
from makeready.operators.preparation import (
    validate_parseable,
    parse_entries,
    parse_plans,
)
from makeready.operators.rollups import (
    REPORT_COLUMNS,
    build_daily_rollup,
    build_machine_report,
    build_shift_report,
)
from makeready.operators.slices import (
    SLICE_COLUMNS,
    SLICE_HOURS,
    build_completed_press_slices,
)
from makeready.plans.corrections import load_corrections
from makeready.plans.incremental import ENTRY_INPUT_COLUMNS, PLAN_INPUT_COLUMNS
from makeready.plans.inputs import load_completed_plans, load_detail, load_entries
from makeready.rules import DEFAULT_RULES, ShopRules
from makeready.sources.archive import restore_files
from makeready.sources.files import read_fields
from makeready.sources.layouts import (
    ENTRY_CSV,
    ENTRY_FIELDS,
    PLAN_FIELDS,
    PLAN_TSV,
    FileLayout,
)
from makeready.sources.published import (
    COLUMN_LABELS,
    TABLE_NAME,
    FolderStore,
    ReportStore,
    read_sorted_report,
)
from makeready.sources.tables import read_table
from makeready.workspace import materialize, new_folder_path, run_concurrently


def refresh_report(
    raw_entries: DataFrame,
    raw_plans: DataFrame,
    store: ReportStore,
    rules: ShopRules = DEFAULT_RULES,
    strict: bool = False,
) -> None:
    """Compute the shift report from both raw exports and overwrite the published table.

    With ``strict``, an unparseable number in either export fails the run before publishing.
    """
    store.publish(build_shift_report(_detail(raw_entries, raw_plans, rules, strict)))


def refresh_report_from_files(
    spark: SparkSession,
    entry_path: str,
    plan_path: str,
    store: ReportStore,
    quarantine_dir: str,
    rules: ShopRules = DEFAULT_RULES,
    strict: bool = False,
) -> None:
    """Run :func:`refresh_report` on CSV log files and TSV plan files.

    Log files are concatenated in file name order. Lines with too many fields are written to the
    ``entries`` and ``plans`` tables under ``quarantine_dir``, and fail a ``strict`` run.
    """
    exports = _read_files(spark, entry_path, plan_path, quarantine_dir, strict)
    refresh_report(*exports, store, rules, strict)


def compute_machine_report(
    raw_entries: DataFrame,
    raw_plans: DataFrame,
    rules: ShopRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Compute daily and month-to-date earned and target hours per press.

    Totals cover all employees and shifts. Aggregating the detail directly gives the same result
    as aggregating the employee rollup, and saves a shuffle.
    """
    detail = _detail(raw_entries, raw_plans, rules, strict)
    return build_machine_report(detail).orderBy("machine", "business_date")


def compute_machine_report_from_files(
    spark: SparkSession,
    entry_path: str,
    plan_path: str,
    quarantine_dir: str,
    rules: ShopRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Run :func:`compute_machine_report` on files, read as in :func:`refresh_report_from_files`."""
    exports = _read_files(spark, entry_path, plan_path, quarantine_dir, strict)
    return compute_machine_report(*exports, rules, strict)


def publish_and_apply_corrections(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Publish the report to ``<folder>/aggregate_data``, and then that of the corrected data.

    Gives what a program that knows only this address and Parquet finds after each ``run_no``.
    """
    corrections = load_corrections(spark, data_dir)
    details = run_concurrently(
        spark,
        lambda: load_detail(spark, data_dir),
        lambda: earned_hours(corrections.entries(), corrections.plans()),
    )
    snapshots = []
    for run_no, detail in enumerate(details, 1):
        FolderStore(spark, output_dir, by_month=False).publish(
            build_shift_report(detail)
        )
        table = spark.read.parquet(f"{output_dir}/{TABLE_NAME}")
        columns = (table[COLUMN_LABELS[name]].alias(name) for name in REPORT_COLUMNS)
        snapshots.append(
            materialize(table.select(lit(run_no).alias("run_no"), *columns))
        )
    return snapshots[0].union(snapshots[1])


def shift_report_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ShopRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Publish daily and month-to-date earned and target hours per press and shift."""
    store = FolderStore(spark, new_folder_path(spark, "shift_report"))
    exports = (
        read_table(spark, data_dir, name)
        for name in ("time_entries", "production_plans")
    )
    refresh_report(*exports, store, rules, strict)
    return read_sorted_report(store)


def shift_report_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ShopRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Publish the shift report from the archived export files."""
    output_dir = new_folder_path(spark, "shift_report")
    store = FolderStore(spark, output_dir)
    paths = _restore_export_files(spark, data_dir)
    refresh_report_from_files(
        spark, *paths, store, f"{output_dir}/rejected_lines", rules, strict
    )
    return read_sorted_report(store)


def machine_report(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ShopRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Return daily and month-to-date earned and target hours per press."""
    exports = (
        read_table(spark, data_dir, name)
        for name in ("time_entries", "production_plans")
    )
    return compute_machine_report(*exports, rules, strict)


def machine_report_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ShopRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Compute the machine report from the archived export files."""
    paths = _restore_export_files(spark, data_dir)
    quarantine_dir = new_folder_path(spark, "rejected_lines")
    return compute_machine_report_from_files(
        spark, *paths, quarantine_dir, rules, strict
    )


def press_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed press work with its planned hours, per order, employee and calendar day."""
    plans = load_completed_plans(spark, data_dir)
    slices = build_completed_press_slices(load_entries(spark, data_dir), plans)
    return slices.withColumns(double_casts(*SLICE_HOURS)).select(*SLICE_COLUMNS)


def earned_hours_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return earned and target hours per press slice, with the shift assigned by start time."""
    return load_detail(spark, data_dir)


def earned_hours_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return earned and target hours per press slice, assigning a shift to short slices only."""
    return reassign_shift_by_duration(load_detail(spark, data_dir))


def daily_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily earned and target hours, split into setup and run, per shift and press."""
    return build_daily_rollup(load_detail(spark, data_dir), "shift")


def daily_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily earned and target hours, split into setup and run, per employee and press."""
    return build_daily_rollup(load_detail(spark, data_dir), "employee")


def _detail(
    entries: DataFrame, plans: DataFrame, rules: ShopRules, strict: bool
) -> DataFrame:
    if strict:
        validate_parseable(entries, ENTRY_FIELDS)
        validate_parseable(plans, PLAN_FIELDS)
    return earned_hours(
        parse_entries(entries), parse_plans(filter_completed(plans)), rules
    )


def _read_files(
    spark: SparkSession,
    entry_path: str,
    plan_path: str,
    quarantine_dir: str,
    strict: bool,
) -> list[DataFrame]:
    """Read the raw entries and plans, pruned to the earned-hours inputs unless ``strict``."""

    def read(
        path: str, layout: FileLayout, required_fields: Sequence[str], name: str
    ) -> DataFrame:
        fields = layout.fields if strict else required_fields
        return read_fields(
            spark, path, layout, fields, f"{quarantine_dir}/{name}", strict
        )

    return run_concurrently(
        spark,
        lambda: read(
            entry_path, ENTRY_CSV, ("machine_id", *ENTRY_INPUT_COLUMNS[1:]), "entries"
        ),
        lambda: read(plan_path, PLAN_TSV, PLAN_INPUT_COLUMNS, "plans"),
    )


def _restore_export_files(spark: SparkSession, data_dir: str) -> list[str]:
    return run_concurrently(
        spark,
        lambda: restore_files(spark, data_dir, "entry_csv_lines"),
        lambda: restore_files(spark, data_dir, "plan_tsv_lines"),
    )
