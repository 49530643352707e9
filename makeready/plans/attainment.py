"""Compare earned hours with target hours, actual hours and prior periods.

Per-machine windows run on the daily report, so each partition has at most one row per calendar
day, regardless of how many entries the machine logged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    grouping_id,
    lead,
    min_by,
    month,
    row_number,
    sequence,
    unix_date,
    when,
    year,
)

from makeready.functions.clock import business_date, month_start
from makeready.functions.measures import (
    double_casts,
    zero_if_null,
    ratio,
    to_thousandths,
    total,
    exact_sum3,
    sum_by_entry_type,
)
from makeready.operators import rollups, slices
from makeready.operators.allocation import actual_thousandths, allocate_hours
from makeready.operators.filters import filter_press_stage, filter_completed, keep
from makeready.operators.ordered import exact_percentile, order_within_groups
from makeready.plans.inputs import load_completed_plans, load_detail, load_entries
from makeready.rules import DEFAULT_RULES, IDLE, ShopRules


def compute_attainment_cube(detail: DataFrame) -> DataFrame:
    """Compute hours and ratios for all eight grouping sets of month, machine and shift.

    ``rolled_up`` is the grouping id bitmask: 4 if month is rolled up, 2 for machine and 1 for
    shift. It distinguishes a subtotal from the group whose machine is null.
    """
    dimensions = ("month_start", "machine", "shift")
    measures = ("earned_h", "target_h", "actual_h")
    derived_columns = {
        "month_start": month_start("business_date"),
        "actual_h": actual_thousandths() / 1000,
    }
    return (
        detail.withColumns(derived_columns)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count_distinct("order_id").alias("order_count"),
            *(exact_sum3(name).alias(name) for name in measures),
        )
        .select(
            "rolled_up",
            *dimensions,
            "order_count",
            *measures,
            ratio("earned_h", "target_h").alias("attainment"),
            ratio("earned_h", "actual_h").alias("efficiency"),
        )
    )


def fill_missing_days(report: DataFrame) -> DataFrame:
    """Densify the shift report so each monthly series has a row for every day of its month.

    Each row is exploded over the days until the next row, forward-filling month-to-date totals.
    The first row of a series also generates zero-filled rows for the days before it.
    """
    day = col("day")
    report_date = col("business_date")
    series_window = Window.partitionBy(
        "machine", "shift", month_start(report_date)
    ).orderBy(report_date)
    first_day = when(row_number().over(series_window) == 1, 1).otherwise(
        F.day(report_date)
    )
    last_day = coalesce(
        F.day(lead(report_date).over(series_window)) - 1, F.day(F.last_day(report_date))
    )
    is_report_day = day == F.day(report_date)
    is_on_or_after_report_day = day >= F.day(report_date)
    measure_conditions = {
        "earned_h": is_report_day,
        "target_h": is_report_day,
        "earned_mtd_h": is_on_or_after_report_day,
        "target_mtd_h": is_on_or_after_report_day,
    }
    measures = {
        name: when(cond, col(name)).otherwise(0.0)
        for name, cond in measure_conditions.items()
    }
    day_columns = {
        "business_date": date_add(month_start(report_date), day - 1),
        "worked": is_report_day,
    }
    return (
        report.withColumn("days", sequence(first_day, last_day))
        .withColumn("day", explode("days"))
        .withColumns(measures | day_columns)
        .select(*rollups.REPORT_COLUMNS, "worked")
    )


def compute_trailing_attainment(
    machine_days: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute earned hours, target hours and their ratio over trailing calendar-day windows."""
    day_window = Window.partitionBy("machine").orderBy(unix_date("business_date"))
    columns = []
    for num_days in window_sizes:
        trailing_window = day_window.rangeBetween(1 - num_days, 0)
        earned, target = (
            F.sum(to_thousandths(name)).over(trailing_window) / 1000
            for name in ("earned_h", "target_h")
        )
        columns += [
            earned.alias(f"earned_{num_days}d_h"),
            target.alias(f"target_{num_days}d_h"),
            ratio(earned, target).alias(f"attainment_{num_days}d"),
        ]
    return machine_days.select("machine", "business_date", *columns)


def compare_with_earlier_months(machine_days: DataFrame) -> DataFrame:
    """Compare month-to-date earned hours with the same day of the prior month and prior year.

    A prior value is null if the machine did not work in that month at all.
    """
    # Pad every month to the same length, so the same day of an earlier month is at a fixed offset.
    slots_per_month = 32
    month_index = year("business_date") * 12 + month("business_date")
    month_window = Window.partitionBy("machine").orderBy("month_no")
    day_window = Window.partitionBy("machine").orderBy("slot")
    earned = F.sum(to_thousandths("earned_h"))

    def compute_prior_mtd(months: int) -> Column:
        prior_month_window = month_window.rangeBetween(-months, -months)
        before_month_window = month_window.rangeBetween(
            Window.unboundedPreceding, -months - 1
        )
        through_day_window = day_window.rangeBetween(
            Window.unboundedPreceding, -months * slots_per_month
        )
        mtd = zero_if_null(earned.over(through_day_window)) - zero_if_null(
            earned.over(before_month_window)
        )
        return when(count("*").over(prior_month_window) > 0, mtd / 1000)

    index_columns = {
        "month_no": month_index,
        "slot": month_index * slots_per_month + F.day("business_date"),
    }
    return machine_days.withColumns(index_columns).select(
        "machine",
        "business_date",
        "earned_mtd_h",
        compute_prior_mtd(1).alias("prior_month_mtd_h"),
        compute_prior_mtd(12).alias("prior_year_mtd_h"),
    )


def compute_order_type_efficiency(
    entries: DataFrame, plans: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact percentiles of order efficiency (earned / actual hours) per product family."""
    jobs = slices.aggregate_planned_jobs(
        filter_press_stage(filter_completed(plans), rules),
        min_by("order_type", "src_seq").alias("order_type"),
    )
    orders = (
        allocate_hours(slices.build_press_slices(entries, jobs, rules), rules)
        .groupBy("order_id", "order_type")
        .agg(
            exact_sum3("earned_h").alias("earned_h"),
            (total(actual_thousandths()) / 1000 / F.max("plan_rows")).alias("actual_h"),
        )
        .filter("actual_h > 0")
        .withColumn("efficiency", ratio("earned_h", "actual_h"))
    )
    ranked = order_within_groups(
        orders, ["order_type"], ["efficiency", "order_id"]
    ).ranked("efficiency")
    return ranked.groupBy("order_type").agg(
        count("*").alias("order_count"),
        exact_sum3("earned_h").alias("earned_h"),
        F.sum("actual_h").alias("actual_h"),
        *(
            exact_percentile("efficiency", p / 100).alias(f"efficiency_p{p}")
            for p in (10, 50, 90)
        ),
    )


def compute_press_efficiency(
    entries: DataFrame, detail: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Compare earned hours with logged time and cost per press and month, including idle time."""
    logged = keep(filter_press_stage(entries, rules), col("end_ts").isNotNull()).select(
        "machine",
        business_date(col("end_ts"), rules).alias("business_date"),
        "entry_type",
        "spent_h",
        "total_cost",
    )
    earned = detail.select("machine", "business_date", "earned_h")
    working_hours = col("logged_h") - col("idle_h")
    ratios = {
        "availability": ratio(working_hours, "logged_h"),
        "performance": ratio("earned_h", working_hours),
        "cost_per_earned_h": ratio("logged_cost", "earned_h"),
    }
    return (
        logged.unionByName(earned, allowMissingColumns=True)
        .groupBy("machine", month_start("business_date").alias("month_start"))
        .agg(
            total("spent_h").alias("logged_h"),
            sum_by_entry_type(IDLE).alias("idle_h"),
            total("total_cost").alias("logged_cost"),
            exact_sum3("earned_h").alias("earned_h"),
        )
        .withColumns(ratios | double_casts("logged_h", "idle_h", "logged_cost"))
    )


def attainment_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report earned, target and actual hours by month, press and shift, with all subtotals."""
    return compute_attainment_cube(load_detail(spark, data_dir))


def dense_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shift report with a row for every date, as required by month-to-date charts."""
    return fill_missing_days(rollups.build_shift_report(load_detail(spark, data_dir)))


def rolling_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trailing 7- and 28-day earned hours and attainment per press, across month ends."""
    detail = load_detail(spark, data_dir)
    return compute_trailing_attainment(
        rollups.sum_hours(detail, ["machine", "business_date"])
    )


def month_to_date_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each press's month-to-date hours with the same day of the prior month and year."""
    return compare_with_earlier_months(
        rollups.build_machine_report(load_detail(spark, data_dir))
    )


def order_type_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report earned hours relative to actual hours for each product family."""
    plans = load_completed_plans(spark, data_dir)
    return compute_order_type_efficiency(load_entries(spark, data_dir), plans)


def press_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report availability, performance and cost per earned hour, by press and month."""
    return compute_press_efficiency(
        load_entries(spark, data_dir), load_detail(spark, data_dir)
    )
