"""Report restatements caused by late or corrected rows, and backfill a month of the shift report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, when

from makeready.functions import clock
from makeready.functions.measures import exact_sum3
from makeready.operators import changes
from makeready.operators.allocation import earned_hours
from makeready.operators.changes import ENTRY_KEYS, PLAN_KEYS
from makeready.operators.filters import filter_press_stage, keep
from makeready.operators.joins import lookup
from makeready.operators.rollups import REPORT_COLUMNS, REPORT_KEYS, build_shift_report
from makeready.plans.incremental import ENTRY_INPUT_COLUMNS, PLAN_INPUT_COLUMNS
from makeready.plans.inputs import load_detail, load_entries, load_plans
from makeready.rules import DEFAULT_RULES, ShopRules
from makeready.sources.published import FolderStore
from makeready.sources.tables import read_table
from makeready.workspace import materialize, new_folder_path, run_concurrently


class CorrectedInputs:
    """Typed entries and plans with their raw update feeds applied, without persisting the result."""

    def __init__(
        self,
        entries: DataFrame,
        plans: DataFrame,
        entry_feed: DataFrame,
        plan_feed: DataFrame,
    ) -> None:
        cdc_columns = ("update_seq", "is_void")
        entry_updates = changes.parse_entry_updates(entry_feed).select(
            *cdc_columns, *ENTRY_INPUT_COLUMNS
        )
        plan_updates = changes.parse_plan_updates(plan_feed).select(
            *cdc_columns, *PLAN_INPUT_COLUMNS
        )
        self._old_entries = changes.export_to_changes(
            entries.select("src_seq", *ENTRY_INPUT_COLUMNS)
        )
        self._old_plans = changes.export_to_changes(
            plans.select("src_seq", *PLAN_INPUT_COLUMNS)
        )
        self._entry_changes, self._plan_changes = run_concurrently(
            entries.sparkSession,
            lambda: materialize(changes.get_latest_changes(entry_updates, ENTRY_KEYS)),
            lambda: materialize(changes.get_latest_changes(plan_updates, PLAN_KEYS)),
        )

    def entries(self) -> DataFrame:
        """Return the time entries with updates applied."""
        entries = changes.apply_changes(
            self._old_entries, self._entry_changes, ENTRY_KEYS
        )
        return changes.with_file_order(entries)

    def plans(self) -> DataFrame:
        """Return the production plans with updates applied."""
        return changes.apply_changes(self._old_plans, self._plan_changes, PLAN_KEYS)

    def restatements(
        self, old_detail: DataFrame, rules: ShopRules = DEFAULT_RULES
    ) -> DataFrame:
        """Return the ``added``, ``changed`` and ``removed`` daily totals with old and new values.

        Only affected orders are reallocated. All others contribute equally to both totals.
        """
        plan_changes = filter_press_stage(self._plan_changes, rules)
        affected_orders = _find_affected_orders(
            self._old_entries, self._entry_changes, plan_changes
        )
        old_df = lookup(
            old_detail,
            affected_orders.withColumn("side", lit("old")),
            ["order_id"],
            "left",
        )
        new_df = _compute_order_detail(
            affected_orders, self.entries(), self.plans(), rules
        )
        agg_exprs = []
        for measure in ("earned_h", "target_h"):
            for side in ("old", "new"):
                is_included = coalesce(col("side") == side, lit(True))
                side_total = when(
                    bool_or(is_included), exact_sum3(when(is_included, col(measure)))
                )
                agg_exprs.append(side_total.alias(f"{side}_{measure}"))
        grouped = old_df.unionByName(new_df.withColumn("side", lit("new"))).groupBy(
            *REPORT_KEYS
        )
        change_kind = (
            when(col("old_earned_h").isNull(), "added")
            .when(col("new_earned_h").isNull(), "removed")
            .when(
                expr("old_earned_h != new_earned_h OR old_target_h != new_target_h"),
                "changed",
            )
        )
        daily_totals = grouped.agg(*agg_exprs)
        return daily_totals.filter(change_kind.isNotNull()).select(
            "business_date",
            "machine",
            "shift",
            change_kind.alias("change_kind"),
            *daily_totals.drop(*REPORT_KEYS).columns,
        )


def rebuild_month(
    store: FolderStore,
    entries: DataFrame,
    plans: DataFrame,
    month: date,
    rules: ShopRules = DEFAULT_RULES,
) -> None:
    """Overwrite the month containing the date ``month``, leaving other months unchanged.

    Orders with press work in that month are allocated over all their slices, in any month.
    """
    first_day = clock.date_literal(month.replace(day=1))
    ends_in_month = (
        clock.month_start(clock.business_date(col("end_ts"), rules)) == first_day
    )
    orders = (
        keep(filter_press_stage(entries, rules), ends_in_month)
        .select("order_id")
        .distinct()
    )
    detail = _compute_order_detail(materialize(orders), entries, plans, rules)
    report = build_shift_report(
        detail.filter(clock.month_start("business_date") == first_day)
    )
    overwrite_scope = materialize(
        entries.sparkSession.range(1).select(first_day.alias("month_start"))
    )
    store.revise(overwrite_scope, report)


def load_corrections(spark: SparkSession, data_dir: str) -> CorrectedInputs:
    """Load the exports in ``data_dir`` together with their update feeds."""
    return CorrectedInputs(
        load_entries(spark, data_dir),
        load_plans(spark, data_dir),
        read_table(spark, data_dir, "entry_updates"),
        read_table(spark, data_dir, "plan_updates"),
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published daily totals that the update feeds add, change or remove."""
    corrections, old_detail = run_concurrently(
        spark,
        lambda: load_corrections(spark, data_dir),
        lambda: load_detail(spark, data_dir),
    )
    return corrections.restatements(old_detail)


def report_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shift report, then backfill its latest month from the corrected data."""
    store = FolderStore(spark, new_folder_path(spark, "shift_report"))
    corrections, _ = run_concurrently(
        spark,
        lambda: load_corrections(spark, data_dir),
        lambda: store.publish(build_shift_report(load_detail(spark, data_dir))),
    )
    latest_month = store.read().agg(F.max("month_start")).first()[0]
    if latest_month is not None:
        rebuild_month(store, corrections.entries(), corrections.plans(), latest_month)
    is_rebuilt = col("month_start") == clock.date_literal(latest_month)
    return store.read().select(*REPORT_COLUMNS, is_rebuilt.alias("rebuilt"))


def _find_affected_orders(
    entries: DataFrame, entry_changes: DataFrame, plan_changes: DataFrame
) -> DataFrame:
    """Return the orders referenced by the changes, plus the previous orders of changed entries."""
    replaced_entries = entries.join(entry_changes, list(ENTRY_KEYS), "left_semi")
    referenced_orders = entry_changes.select("order_id").union(
        plan_changes.select("order_id")
    )
    return materialize(
        replaced_entries.select("order_id").union(referenced_orders).distinct()
    )


def _compute_order_detail(
    orders: DataFrame, entries: DataFrame, plans: DataFrame, rules: ShopRules
) -> DataFrame:
    entries, plans = (
        lookup(df, orders, ["order_id"], "left_semi") for df in (entries, plans)
    )
    return earned_hours(entries, plans, rules)
