"""Impact analysis of the allocation rules and what-if comparisons with alternative rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    nullif,
    when,
)

from makeready.functions import clock
from makeready.functions.measures import (
    double_casts,
    zero_if_null,
    ratio,
    to_thousandths,
    total,
    exact_sum3,
)
from makeready.operators import allocation, slices
from makeready.operators.filters import (
    filter_press_stage,
    filter_completed,
    keep,
    filter_entry_types,
)
from makeready.operators.joins import lookup
from makeready.operators.preparation import compute_order_planned_quantities
from makeready.plans.inputs import (
    load_completed_plans,
    load_detail,
    load_entries,
    load_plans,
)
from makeready.rules import (
    COMPLETED,
    DEFAULT_RULES,
    RUN,
    SETUP,
    UNKNOWN_STAGE,
    ShopRules,
)
from makeready.workspace import materialize


def measure_duplicate_plans(
    entries: DataFrame, plans: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Measure the effect on hours for orders with multiple completed press plan rows.

    Allocation uses the maximum planned hours rather than their sum, and counts the logged hours
    once per plan row.
    """
    jobs = slices.aggregate_planned_jobs(
        filter_press_stage(filter_completed(plans), rules),
        (total("plan_setup_h") + total("plan_run_h")).alias("summed_plan_h"),
    )
    logged_hours = (
        slices.aggregate_work_slices(filter_press_stage(entries, rules))
        .groupBy(*slices.JOB_KEYS)
        .agg(F.sum(col("setup_h") + col("run_h")).alias("job_h"))
    )
    return (
        jobs.filter("plan_rows > 1")
        .join(logged_hours, list(slices.JOB_KEYS), "left")
        .select(
            "order_id",
            "plan_rows",
            (zero_if_null("plan_setup_h") + zero_if_null("plan_run_h")).alias(
                "used_plan_h"
            ),
            "summed_plan_h",
            (zero_if_null("job_h") * col("plan_rows")).alias("counted_h"),
            zero_if_null("job_h").alias("logged_h"),
        )
        .withColumns(
            double_casts("used_plan_h", "summed_plan_h", "counted_h", "logged_h")
        )
    )


def reconcile_order_allocations(detail: DataFrame) -> DataFrame:
    """Reconcile each order's allocatable hours with the hours allocated to its slices."""
    # These order-level values are repeated on every slice, so take the max instead of the sum.
    setup, run, adjusted, produced, capped = (
        zero_if_null(to_thousandths(F.max(name)))
        for name in (
            "plan_setup_h",
            "plan_run_h",
            "adjusted_run_h",
            "order_produced_qty",
            "capped_qty",
        )
    )
    earned, target = (total(to_thousandths(name)) for name in ("earned_h", "target_h"))
    metrics = {
        "actual_h": total(allocation.actual_thousandths()),
        "planned_h": setup + run,
        "creditable_h": setup + adjusted,
        "earned_h": earned,
        "target_h": target,
        "unearned_h": setup + adjusted - earned,
        "lost_target_h": setup + run - target,
        "uncredited_qty": produced - capped,
    }
    return detail.groupBy("order_id").agg(
        count("*").alias("slices"),
        *((value / 1000).alias(name) for name, value in metrics.items()),
    )


def compare_shift_rules(
    detail: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate each month's slices by start-time shift and duration-based shift."""
    elapsed = clock.minutes_between(col("start_ts"), col("end_ts"))
    shift_pairs = detail.groupBy(
        clock.month_start("business_date").alias("month_start"),
        col("shift").alias("start_shift"),
        clock.shift_by_duration(col("start_ts"), elapsed, rules).alias(
            "duration_shift"
        ),
    ).agg(count("*").alias("slices"), exact_sum3("earned_h").alias("earned_h"))
    slices_per_shift = F.sum("slices").over(
        Window.partitionBy("month_start", "start_shift")
    )
    return shift_pairs.withColumn("slice_share", ratio("slices", slices_per_shift))


def compute_hours_by_stage(
    entries: DataFrame, plans: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly hours per stage and machine, applying the press allocation to all stages."""
    stage_slices = slices.join_planned_jobs(
        slices.aggregate_work_slices(keep(entries, col("stage") != UNKNOWN_STAGE)),
        slices.aggregate_planned_jobs(filter_completed(plans)),
        compute_order_planned_quantities(entries),
    )
    return (
        allocation.allocate_hours(stage_slices.drop("start_ts", "machine_seq"), rules)
        .groupBy(
            "stage", "machine", clock.month_start("business_date").alias("month_start")
        )
        .agg(
            count("*").alias("slices"),
            exact_sum3("earned_h").alias("earned_h"),
            exact_sum3("target_h").alias("target_h"),
            (total(allocation.actual_thousandths()) / 1000).alias("actual_h"),
        )
    )


def compare_overrun_caps(
    entries: DataFrame,
    plans: DataFrame,
    cap_percents: Sequence[int] = (100, 105, 110, 120, 150),
    rules: ShopRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute monthly earned hours per press under each cap and the change from the current cap."""
    current_cap = round(rules.overrun_cap * 100)
    cap = col("cap_percent")
    planned_qty = col("order_planned_qty").cast("decimal(19,0)")
    is_capped = (planned_qty > 0) & (
        col("order_produced_qty") * 100 > planned_qty * cap
    )
    month = clock.month_start(clock.business_date(col("end_ts"), rules))
    monthly = (
        allocation.with_job_totals(
            slices.build_completed_press_slices(entries, plans, rules)
        )
        .withColumn("month_start", month)
        .withColumn("cap_percent", explode(lit(sorted({*cap_percents, current_cap}))))
        .transform(allocation.with_credited_output, cap / 100)
        .transform(allocation.with_earned_hours)
        .groupBy("cap_percent", "machine", "month_start")
        .agg(
            exact_sum3("earned_h").alias("earned_h"),
            count_distinct(when(is_capped, col("order_id"))).alias("capped_orders"),
        )
    )
    earned = to_thousandths("earned_h")
    baseline = F.max(when(cap == current_cap, earned)).over(
        Window.partitionBy("machine", "month_start")
    )
    change = ((earned - baseline) / 1000).alias("change_h")
    return monthly.select(
        cap, "machine", "month_start", "earned_h", change, "capped_orders"
    )


def compute_pending_hours(
    entries: DataFrame, plans: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the hours that orders with no completed press plan row would earn once completed."""
    jobs = slices.aggregate_planned_jobs(
        filter_press_stage(plans, rules),
        count_if(col("status") == COMPLETED).alias("completed_rows"),
        max_by("status", "src_seq").alias("status"),
    )
    pending_slices = slices.build_press_slices(
        entries, jobs.filter("completed_rows = 0"), rules
    )
    return (
        allocation.allocate_hours(pending_slices, rules)
        .groupBy("order_id", "status")
        .agg(
            count("*").alias("slices"),
            exact_sum3("earned_h").alias("pending_earned_h"),
            F.max("business_date").alias("last_business_date"),
        )
    )


def find_misattributed_hours(
    entries: DataFrame, detail: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly earned hours credited to one press for time logged on another.

    Each slice is credited entirely to its first logged machine. Other machines' shares are
    prorated by their setup and run hours in the slice, counting positive hours only.
    """
    slice_keys = ["order_id", *slices.SLICE_KEYS_WITHIN_JOB]
    logged_hours = (
        keep(
            filter_press_stage(filter_entry_types(entries, SETUP, RUN), rules),
            col("spent_h") > 0,
        )
        .withColumn("calc_date", col("end_ts").cast("date"))
        .groupBy(*slice_keys, col("machine").alias("logged_machine"))
        .agg(F.sum("spent_h").alias("machine_h"))
    )
    credited_hours = detail.selectExpr(
        *slice_keys, "machine AS credited_machine", "business_date", "earned_h"
    )
    machine_hours = materialize(lookup(logged_hours, credited_hours, slice_keys))
    slice_totals = machine_hours.groupBy(*slice_keys).agg(
        F.sum("machine_h").alias("slice_h")
    )
    misattributed = machine_hours.filter(
        nullif("logged_machine", "credited_machine").isNotNull()
    )
    month = clock.month_start("business_date").alias("month_start")
    return (
        lookup(misattributed, slice_totals, slice_keys)
        .groupBy(month, "credited_machine", "logged_machine")
        .agg(
            count("*").alias("slices"),
            F.sum("machine_h").cast("double").alias("logged_h"),
            F.sum(col("earned_h") * ratio("machine_h", "slice_h")).alias(
                "misplaced_earned_h"
            ),
        )
    )


def repeated_plan_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose duplicate press plans inflate actual and understate planned hours."""
    plans = load_completed_plans(spark, data_dir)
    return measure_duplicate_plans(load_entries(spark, data_dir), plans)


def order_allocation_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned, actual, earned, target and unallocated hours per order."""
    return reconcile_order_allocations(load_detail(spark, data_dir))


def shift_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the two shift rules assign slices and earned hours to shifts."""
    return compare_shift_rules(load_detail(spark, data_dir))


def all_stage_earned_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return earned and target hours for every production stage, per machine and month."""
    plans = load_completed_plans(spark, data_dir)
    return compute_hours_by_stage(load_entries(spark, data_dir), plans)


def overrun_cap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in monthly earned hours under other caps on credited overproduction."""
    plans = load_completed_plans(spark, data_dir)
    return compare_overrun_caps(load_entries(spark, data_dir), plans)


def pending_earned_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return earned hours not yet credited because the press stage is not marked completed."""
    return compute_pending_hours(
        load_entries(spark, data_dir), load_plans(spark, data_dir)
    )


def misplaced_machine_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return earned hours that the reports attribute to a press that did not do the work."""
    entries = load_entries(spark, data_dir, [SETUP, RUN])
    return find_misattributed_hours(entries, load_detail(spark, data_dir))
