"""Run speed analysis per machine: outliers, planning standards and change points."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    least,
    log,
    min_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from makeready.functions.measures import ratio, sum_quantity
from makeready.operators.filters import keep, filter_entry_types
from makeready.operators.joins import lookup
from makeready.operators.ordered import (
    OrderedGroups,
    exact_percentile,
    order_within_groups,
)
from makeready.plans.inputs import load_entries
from makeready.rules import RUN
from makeready.workspace import materialize

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
_MIN_RUNS_FOR_FIT = 3
_SPLIT_TIE_TOLERANCE = 1e-9


def productive_runs(entries: DataFrame) -> DataFrame:
    """Return run entries with positive output and hours, adding ``speed`` in units per hour."""
    runs = filter_entry_types(entries, RUN)
    runs = keep(runs, (col("produced_qty") > 0) & (col("spent_h") > 0))
    return runs.withColumn("speed", ratio("produced_qty", "spent_h"))


def find_speed_outliers(entries: DataFrame, score_threshold: float = 3.5) -> DataFrame:
    """Return runs whose absolute modified z-score for speed exceeds ``score_threshold``.

    Scores use each machine's median and MAD, which are robust to the data entry errors being
    detected. Machines with a MAD of zero produce no rows.
    """
    runs = productive_runs(entries).select("src_seq", "machine_id", "order_id", "speed")
    by_speed = order_within_groups(
        materialize(runs), ["machine_id"], ["speed", "src_seq"]
    )
    medians = _compute_medians(by_speed, "speed", "median_speed")
    deviation = col("speed") - col("median_speed")
    abs_deviations = lookup(by_speed.rows, medians, ["machine_id"]).select(
        "machine_id", "src_seq", F.abs(deviation).alias("distance")
    )
    by_deviation = order_within_groups(
        abs_deviations, ["machine_id"], ["distance", "src_seq"]
    )
    machine_stats = medians.join(
        _compute_medians(by_deviation, "distance", "spread"), "machine_id"
    )
    return (
        lookup(by_speed.rows, machine_stats, ["machine_id"])
        .withColumn("score", ratio(deviation, _MAD_SCALE_FACTOR * col("spread")))
        .filter(F.abs("score") > score_threshold)
        .select(*runs.columns, "median_speed", "score")
    )


def fit_speed_standards(entries: DataFrame) -> DataFrame:
    """Fit a linear regression of run hours on thousands of units for each machine.

    The coefficients are null if a machine has too few runs or its quantities do not vary.
    """
    hours = col("spent_h").cast("double")
    qty_thousands = col("produced_qty") / 1000
    can_fit = (count("*") >= _MIN_RUNS_FOR_FIT) & (
        F.min(qty_thousands) < F.max(qty_thousands)
    )
    hours_vary = F.min(hours) < F.max(hours)
    return (
        productive_runs(entries)
        .groupBy("machine_id")
        .agg(
            count("*").alias("runs"),
            when(can_fit, regr_intercept(hours, qty_thousands)).alias("fixed_h"),
            when(can_fit, regr_slope(hours, qty_thousands)).alias("hours_per_thousand"),
            when(can_fit & hours_vary, regr_r2(hours, qty_thousands)).alias(
                "r_squared"
            ),
        )
    )


def find_speed_change_points(
    entries: DataFrame, min_segment_days: int = 14
) -> DataFrame:
    """Find the date that best splits each machine's daily log speeds into two constant segments.

    Each segment has at least ``min_segment_days`` run days. Minimizing the squared error is
    equivalent to maximizing the explained sum of squares, which running sums give for all
    candidate splits at once. Each window partition has at most one row per calendar day.
    """
    speed = ratio(sum_quantity("produced_qty"), F.sum("spent_h"))
    daily_log_speeds = (
        keep(productive_runs(entries), col("end_ts").isNotNull())
        .groupBy("machine_id", col("end_ts").cast("date").alias("change_date"))
        .agg(log(speed).alias("level"))
    )
    machine_window = Window.partitionBy("machine_id")
    preceding_window = machine_window.orderBy("change_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_sums = daily_log_speeds.select(
        "machine_id",
        "change_date",
        count("*").over(machine_window).alias("run_days"),
        count("*").over(preceding_window).alias("days_before"),
        F.sum("level").over(machine_window).alias("levels"),
        F.sum("level").over(preceding_window).alias("levels_before"),
    )
    days_before = col("days_before")
    days_after = col("run_days") - col("days_before")
    mean_before = ratio("levels_before", days_before)
    mean_after = ratio(col("levels") - col("levels_before"), days_after)
    explained_ss = (
        (mean_before - mean_after) ** 2 * days_before * days_after / col("run_days")
    )
    return (
        running_sums.filter(least(days_before, days_after) >= min_segment_days)
        .withColumn(
            "shortfall", F.max(explained_ss).over(machine_window) - explained_ss
        )
        .filter(col("shortfall") <= _SPLIT_TIE_TOLERANCE)
        .groupBy("machine_id", "run_days")
        .agg(
            F.min("change_date").alias("change_date"),
            exp(min_by(mean_before, "change_date")).alias("speed_before"),
            exp(min_by(mean_after, "change_date")).alias("speed_after"),
        )
    )


def run_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs whose speed is an outlier for their machine, e.g. due to a mistyped quantity."""
    return find_speed_outliers(load_entries(spark, data_dir, [RUN]))


def machine_speed_standards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate planning standards for each machine: fixed hours and hours per thousand units."""
    return fit_speed_standards(load_entries(spark, data_dir, [RUN]))


def machine_speed_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each machine's strongest speed change point, which may indicate wear or a repair."""
    return find_speed_change_points(load_entries(spark, data_dir, [RUN]))


def _compute_medians(
    groups: OrderedGroups, value_col: str, output_col: str
) -> DataFrame:
    median = exact_percentile(value_col, 0.5).alias(output_col)
    return materialize(groups.ranked(value_col).groupBy(*groups.keys).agg(median))
