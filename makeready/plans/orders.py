"""Order metrics: wait times between stages, work in progress and cost variance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    lit,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
)

from makeready.functions.clock import minutes_between
from makeready.functions.measures import double_casts, ratio, total, sum_by_entry_type
from makeready.operators.filters import keep
from makeready.operators.ordered import (
    exact_percentile,
    max_preceding,
    order_within_groups,
    sum_preceding,
)
from makeready.operators.slices import JOB_KEYS
from makeready.plans.inputs import load_entries, load_plans
from makeready.rules import IDLE, UNKNOWN_STAGE


def measure_stage_waits(entries: DataFrame) -> DataFrame:
    """Compute wait times between consecutive order stages, counting overlaps as 0 minutes.

    Stage codes have three characters, which bounds the size of each order's window partition.
    """
    is_valid = (col("stage") != UNKNOWN_STAGE) & (col("end_ts") >= col("start_ts"))
    order_window = Window.partitionBy("order_id").orderBy("start_ts", "stage")
    transitions = (
        keep(entries, is_valid)
        .groupBy(*JOB_KEYS)
        .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
        .select(
            "order_id",
            lag("stage").over(order_window).alias("from_stage"),
            col("stage").alias("to_stage"),
            minutes_between(lag("end_ts").over(order_window), col("start_ts")).alias(
                "gap"
            ),
        )
        .filter(col("from_stage").isNotNull())
        .withColumn("wait", greatest("gap", lit(0)))
    )
    group_keys = ["from_stage", "to_stage"]
    ranked = order_within_groups(transitions, group_keys, ["wait", "order_id"]).ranked(
        "wait"
    )
    return ranked.groupBy(*group_keys).agg(
        count("*").alias("handovers"),
        count_if(col("gap") < 0).alias("overlapping"),
        ratio(F.sum("wait"), count("*")).alias("mean_wait_min"),
        exact_percentile("wait", 0.5).alias("median_wait_min"),
        exact_percentile("wait", 0.9).alias("p90_wait_min"),
    )


def compare_with_budget(entries: DataFrame, plans: DataFrame) -> DataFrame:
    """Compare logged and budgeted cost for orders with both, and find the most overrun stage."""
    logged = entries.select(
        *JOB_KEYS, "entry_type", "total_cost", lit(True).alias("is_logged")
    )
    planned = plans.select(*JOB_KEYS, "budgeted_cost", lit(True).alias("is_planned"))
    stage_costs = (
        logged.unionByName(planned, allowMissingColumns=True)
        .groupBy(*JOB_KEYS)
        .agg(
            total("budgeted_cost").alias("budgeted"),
            total("total_cost").alias("logged"),
            sum_by_entry_type(IDLE, "total_cost").alias("idle"),
            *(bool_or(flag).alias(flag) for flag in ("is_logged", "is_planned")),
        )
    )
    variance = col("logged") - col("budgeted")
    stage = col("stage")
    overrun_sort_key = when(
        (variance > 0) & stage.isNotNull(), struct(-variance, stage)
    )
    return (
        stage_costs.groupBy("order_id")
        .agg(
            F.sum("budgeted").alias("budgeted_cost"),
            F.sum("logged").alias("logged_cost"),
            F.sum("idle").alias("idle_cost"),
            F.sum(variance).alias("variance_cost"),
            ratio(F.sum(variance), F.sum("budgeted")).alias("variance_ratio"),
            min_by(stage, overrun_sort_key).alias("worst_stage"),
            (bool_or("is_logged") & bool_or("is_planned")).alias("has_both"),
        )
        .filter("has_both")
        .drop("has_both")
        .withColumns(
            double_casts("budgeted_cost", "logged_cost", "idle_cost", "variance_cost")
        )
    )


def count_work_in_progress(entries: DataFrame) -> DataFrame:
    """Count the open orders per day and compute their mean age.

    An order is open from its first to its last logged day. It emits one start and one end event
    rather than being exploded into a row per open day.
    """
    order_spans = (
        keep(entries, col("end_ts") >= col("start_ts"))
        .groupBy("order_id")
        .agg(
            unix_date(F.min("start_ts").cast("date")).alias("first_day"),
            unix_date(F.max("end_ts").cast("date")).alias("last_day"),
        )
    )
    events = (
        order_spans.selectExpr(
            "first_day", "stack(2, first_day, 1, last_day, -1) AS (event_day, change)"
        )
        .groupBy("event_day")
        .agg(
            count_if(col("change") > 0).alias("starts"),
            count_if(col("change") < 0).alias("ends"),
            F.sum(col("change") * col("first_day")).alias("first_days"),
        )
    )
    running_totals = order_within_groups(events, [], ["event_day"]).with_earlier(
        previous_day=max_preceding(col("event_day")),
        still_open=sum_preceding(col("starts") - col("ends")),
        open_first_days=sum_preceding(col("first_days")),
    )
    # Fill date gaps: each event day also generates the days since the previous event.
    days = sequence(coalesce(col("previous_day") + 1, "event_day"), "event_day")
    started, finished = (
        when(col("day") == col("event_day"), col(name)).otherwise(0)
        for name in ("starts", "ends")
    )
    in_progress = col("still_open") + started
    total_age = col("still_open") * col("day") - col("open_first_days")
    return running_totals.rows.withColumn("day", explode(days)).select(
        date_from_unix_date("day").alias("floor_date"),
        started.alias("started"),
        finished.alias("finished"),
        in_progress.alias("in_progress"),
        ratio(total_age, in_progress).alias("mean_age_days"),
    )


def stage_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order wait times between consecutive production stages."""
    return measure_stage_waits(load_entries(spark, data_dir))


def order_cost_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's logged versus budgeted cost and the stage with the largest overrun."""
    return compare_with_budget(
        load_entries(spark, data_dir), load_plans(spark, data_dir)
    )


def orders_in_progress_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of started, finished and in-progress orders, with mean order age."""
    return count_work_in_progress(load_entries(spark, data_dir))
