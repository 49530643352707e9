"""Allocate a job's planned hours to its slices as earned hours and target hours.

Earned hours reflect output: planned run hours are scaled by the produced quantity, up to the
overrun cap. Target hours use the unscaled plan. Both are prorated by each slice's logged time.

Published figures depend on the order of operations and on where values are rounded, so the
formulas here must not be rearranged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from makeready.functions import clock
from makeready.functions.measures import (
    double_casts,
    zero_if_null,
    ratio,
    round3,
    to_thousandths,
    exact_sum3,
    sum_quantity,
)
from makeready.operators.joins import with_key_aggregates
from makeready.operators.slices import (
    JOB_KEYS,
    SLICE_COLUMNS,
    SLICE_HOURS,
    build_completed_press_slices,
)
from makeready.rules import DEFAULT_RULES, ShopRules
from makeready.workspace import materialize

DETAIL_COLUMNS = (
    *SLICE_COLUMNS,
    "order_produced_qty",
    "capped_qty",
    "adjusted_run_h",
    "earned_setup_h",
    "earned_run_h",
    "earned_h",
    "target_setup_h",
    "target_run_h",
    "target_h",
    "business_date",
)


def with_job_totals(slices: DataFrame) -> DataFrame:
    """Add each job's totals to its slices, and drop jobs with no output.

    The slices are materialized first, as the totals and shares would otherwise each parse the log.
    """
    with_totals = with_key_aggregates(
        materialize(slices),
        JOB_KEYS,
        count("*").alias("job_slices"),
        sum_quantity("produced_qty").alias("order_produced_qty"),
        F.sum("setup_h").cast("double").alias("job_setup_h"),
        F.sum("run_h").cast("double").alias("job_run_h"),
        exact_sum3("setup_h").alias("job_rounded_setup_h"),
        exact_sum3("run_h").alias("job_rounded_run_h"),
    )
    return with_totals.filter("order_produced_qty > 0").withColumns(
        double_casts(*SLICE_HOURS)
    )


def with_credited_output(slices: DataFrame, overrun_cap: Column | float) -> DataFrame:
    """Add ``capped_qty`` and ``adjusted_run_h``; both are null without a planned quantity."""
    planned_qty = col("order_planned_qty")
    capped_qty = when(
        planned_qty.isNotNull(), least("order_produced_qty", planned_qty * overrun_cap)
    )
    return slices.withColumns(
        {
            "capped_qty": capped_qty,
            "adjusted_run_h": ratio(capped_qty * col("plan_run_h"), planned_qty),
        }
    )


def with_earned_hours(slices: DataFrame) -> DataFrame:
    """Add the earned hours, and round all measures computed so far to three decimals.

    If a job has a single slice, it gets the full allocation regardless of logged time. A component
    that cannot be prorated, because no time of that type was logged, is null and counts as 0 in
    ``earned_h``.
    """

    def prorate(available_col: str, logged_col: str) -> Column:
        share = ratio(available_col, f"job_{logged_col}") * col(logged_col)
        return round3(when(col("job_slices") == 1, col(available_col)).otherwise(share))

    earned_columns = {
        "earned_setup_h": prorate("plan_setup_h", "setup_h"),
        "earned_run_h": prorate("adjusted_run_h", "run_h"),
    }
    rounded_inputs = {
        name: round3(name) for name in (*SLICE_HOURS, "capped_qty", "adjusted_run_h")
    }
    return slices.withColumns(earned_columns | rounded_inputs).withColumn(
        "earned_h",
        round3(zero_if_null("earned_setup_h") + zero_if_null("earned_run_h")),
    )


def with_target_hours(slices: DataFrame) -> DataFrame:
    """Add the target hours, computed from rounded inputs.

    ``target_h`` is null for a job that logged no setup time or no run time. Reports treat that
    as 0 but still include the job's earned hours, which understates their targets.
    """
    setup_target = col("plan_setup_h") * ratio("setup_h", "job_rounded_setup_h")
    run_target = col("plan_run_h") * ratio("run_h", "job_rounded_run_h")
    targets = {
        "target_setup_h": setup_target,
        "target_run_h": run_target,
        "target_h": setup_target + run_target,
    }
    return slices.withColumns({name: round3(value) for name, value in targets.items()})


def allocate_hours(slices: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Add earned hours, target hours and business date to the slices of every job with output."""
    return (
        with_job_totals(slices)
        .transform(with_credited_output, rules.overrun_cap)
        .transform(with_earned_hours)
        .transform(with_target_hours)
        .fillna(0, ["order_planned_qty", "produced_qty"])
        .withColumn("order_produced_qty", col("order_produced_qty").try_cast("bigint"))
        .withColumn("business_date", clock.business_date(col("end_ts"), rules))
    )


def build_earned_hours_detail(
    slices: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Build the earned-hours detail from press slices, assigning shifts by start time."""
    return allocate_hours(slices, rules).select(
        *DETAIL_COLUMNS,
        clock.minutes_into_shift(col("end_ts"), rules)
        .cast("double")
        .alias("into_shift_min"),
        clock.shift_by_start(col("start_ts"), rules).alias("shift"),
    )


def earned_hours(
    entries: DataFrame, plans: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Build the earned-hours detail from typed entries and plans."""
    return build_earned_hours_detail(
        build_completed_press_slices(entries, plans, rules), rules
    )


def reassign_shift_by_duration(
    detail: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Return the detail with ``elapsed_min``, assigning a shift to short slices only.

    A slice's start and end are both maxima, so the elapsed time can be negative.
    """
    elapsed_min = clock.minutes_between(col("start_ts"), col("end_ts"))
    return detail.select(
        *DETAIL_COLUMNS,
        elapsed_min.cast("double").alias("elapsed_min"),
        clock.shift_by_duration(col("start_ts"), elapsed_min, rules).alias("shift"),
    )


def actual_thousandths() -> Column:
    """Return the sum of a detail row's logged setup and run time, in thousandths of an hour."""
    return to_thousandths("setup_h") + to_thousandths("run_h")
