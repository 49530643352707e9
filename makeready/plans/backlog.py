"""Propose moving open press jobs between presses to balance load and reduce lateness.

Jobs can only move between presses of the same model, so each model forms a separate pool:

1. Simulate each press's queue in due-date order, using its median daily logged hours as capacity.
2. Compute the pool's horizon: the day on which all its presses would finish if evenly loaded.
   Jobs that fall mostly beyond it are released for reassignment.
3. Sort the released jobs by product family and assign them to presses in contiguous ranges sized
   to each press's spare capacity, so that a family tends to stay together.
4. Bucket each queue by due date and run each family as one campaign within a bucket. For each
   press, pick the bucket size with the least lateness, then the fewest changeovers.

Step 4 is also evaluated without any moves. A proposal is accepted only if it is no worse for its
pool in lateness, longest queue and changeovers, and better in at least one. Otherwise the pool
keeps its current bookings.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from makeready.functions.clock import business_date, date_literal
from makeready.functions.measures import zero_if_null, ratio, total
from makeready.operators.filters import filter_press_stage, keep, filter_entry_types
from makeready.operators.joins import lookup
from makeready.operators.ordered import (
    count_preceding,
    last_preceding,
    order_within_groups,
    sum_preceding,
)
from makeready.plans.inputs import load_entries, load_plans
from makeready.rules import DEFAULT_RULES, OPEN, RUN, RUNNING, SETUP, ShopRules
from makeready.workspace import materialize, run_concurrently

# Default daily capacity for a press with no logged work.
_ONE_SHIFT_H = 8.0
_CAMPAIGN_DAYS = [1, 3, 7, 14, 3650]
_JOB_COLUMNS = (
    "src_seq",
    "order_id",
    "order_type",
    "due_date",
    "booked_h",
    "from_machine_id",
)
_OUTCOME_COLUMNS = ("queue_no", "finish_date", "late_days", "changeover")


def propose_moves(
    entries: DataFrame,
    plans: DataFrame,
    as_of: date | None = None,
    rules: ShopRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each open, booked press job with its proposed press and its schedule before and after.

    Planning starts on the day after ``as_of``, which defaults to the median of the presses' last
    logged days so that one mistyped year cannot skew it. Running jobs are never moved, and their
    remaining hours are scheduled first.
    """
    bookings, capacity = run_concurrently(
        plans.sparkSession,
        lambda: materialize(_select_press_bookings(plans, rules)),
        lambda: materialize(_estimate_daily_capacity(entries, rules)),
    )
    as_of_date = date_literal(
        as_of or capacity.agg(percentile_approx("last_day", 0.5)).first()[0]
    )
    presses = materialize(_compute_press_loads(bookings, capacity))
    jobs = bookings.filter(col("status") == OPEN).select(*_JOB_COLUMNS, "machine_id")
    baseline = _simulate_queues(
        jobs, presses, as_of_date, [], [asc_nulls_last("due_date"), "src_seq"]
    )
    reassigned = jobs.drop("machine_id").join(
        _reassign_released_jobs(baseline, presses), "src_seq", "left"
    )
    scenarios = reassigned.withColumn(
        "with_moves", explode(lit([False, True]))
    ).withColumn(
        "machine_id",
        expr("if(with_moves, nvl(machine_id, from_machine_id), from_machine_id)"),
    )
    candidates = _sequence_campaigns(materialize(scenarios), presses, as_of_date)
    best_scenarios = materialize(_select_best_improvements(baseline, candidates))
    selected = lookup(
        candidates, best_scenarios, best_scenarios.columns, "left_semi"
    ).select(*baseline.columns)
    selected = selected.union(lookup(baseline, best_scenarios, ["pool"], "left_anti"))
    proposal = selected.select(
        "src_seq",
        col("machine_id").alias("to_machine_id"),
        (col("machine_id") != col("from_machine_id")).alias("moved"),
        *(col(name).alias(f"{name}_after") for name in _OUTCOME_COLUMNS),
    )
    booked = baseline.select(
        *_JOB_COLUMNS, *(col(n).alias(f"{n}_before") for n in _OUTCOME_COLUMNS)
    )
    return booked.withColumn("booked_h", col("booked_h").cast("double")).join(
        proposal, "src_seq"
    )


def press_backlog_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose moves of open press jobs to balance load and reduce lateness and changeovers."""
    return propose_moves(load_entries(spark, data_dir), load_plans(spark, data_dir))


def _select_press_bookings(plans: DataFrame, rules: ShopRules) -> DataFrame:
    planned_hours = greatest(
        zero_if_null("plan_setup_h") + zero_if_null("plan_run_h"), lit(0)
    )
    booked_hours = when(col("scheduled_h") > 0, col("scheduled_h")).otherwise(
        planned_hours
    )
    spent_hours = zero_if_null("effective_setup_h") + zero_if_null("effective_run_h")
    status = col("status")
    unspent_hours = greatest(booked_hours - spent_hours, lit(0))
    remaining_hours = when(status == OPEN, booked_hours).when(
        status == RUNNING, unspent_hours
    )
    machine_id = col("scheduled_machine_id")
    return filter_press_stage(plans.filter(machine_id.isNotNull()), rules).select(
        "src_seq",
        "order_id",
        "order_type",
        "machine_code",
        "status",
        col("calc_end_date").alias("due_date"),
        remaining_hours.alias("booked_h"),
        machine_id.alias("from_machine_id"),
        machine_id.alias("machine_id"),
    )


def _estimate_daily_capacity(entries: DataFrame, rules: ShopRules) -> DataFrame:
    """Return each press's median daily setup and run hours (the upper median for even counts)."""
    work_entries = filter_press_stage(filter_entry_types(entries, SETUP, RUN), rules)
    work_entries = keep(work_entries, col("end_ts").isNotNull() & (col("spent_h") > 0))
    day = business_date(col("end_ts"), rules).alias("day")
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hours DESC)")
    daily_hours = work_entries.groupBy("machine_id", day).agg(
        F.sum("spent_h").alias("hours")
    )
    return daily_hours.groupBy("machine_id").agg(
        median.alias("daily_h"), F.max("day").alias("last_day")
    )


def _compute_press_loads(bookings: DataFrame, capacity: DataFrame) -> DataFrame:
    """Compute each press's pool, load and ``fair_h``, its capacity up to the pool's horizon.

    A press's model is the most frequent ``machine_code`` in its plan rows. A press without one
    forms its own pool.
    """
    running_hours = when(col("status") == RUNNING, col("booked_h"))
    model_frequency = when(
        col("machine_code").isNotNull(), struct("rows", "machine_code")
    )
    fallback_pool = concat(lit("press "), "machine_id")
    presses = (
        bookings.groupBy("machine_id", "machine_code")
        .agg(
            count("*").alias("rows"),
            total("booked_h").alias("load_h"),
            total(running_hours).alias("running_h"),
        )
        .groupBy("machine_id")
        .agg(
            coalesce(max_by("machine_code", model_frequency), fallback_pool).alias(
                "pool"
            ),
            F.sum("load_h").alias("load_h"),
            F.sum("running_h").alias("running_h"),
        )
        .join(capacity.select("machine_id", "daily_h"), "machine_id", "left")
        .fillna(_ONE_SHIFT_H, "daily_h")
    )
    horizon = ratio(F.sum("load_h"), F.sum("daily_h")).alias("horizon_days")
    return lookup(presses, presses.groupBy("pool").agg(horizon), ["pool"]).withColumn(
        "fair_h", (col("horizon_days") * col("daily_h")).cast("decimal(28,6)")
    )


def _simulate_queues(
    jobs: DataFrame,
    presses: DataFrame,
    as_of_date: Column,
    scenario_keys: list[str],
    order_by: list,
) -> DataFrame:
    """Simulate the job queue of each ``machine_id``, separately for each scenario."""
    family = struct("order_type")
    jobs = lookup(jobs, presses, ["machine_id"])
    queues = order_within_groups(
        jobs, [*scenario_keys, "machine_id"], order_by
    ).with_earlier(
        ahead=count_preceding(),
        ahead_h=sum_preceding(col("booked_h")),
        previous=last_preceding(family),
    )
    cumulative_hours = col("running_h") + col("ahead_h") + col("booked_h")
    queue_days = ratio(cumulative_hours, "daily_h")
    finish_date = date_add(
        as_of_date, greatest(ceil(queue_days), lit(1)).try_cast("int")
    )
    return materialize(
        queues.rows.select(
            *_JOB_COLUMNS,
            *scenario_keys,
            "machine_id",
            "pool",
            (cumulative_hours - col("booked_h") / 2 > col("fair_h")).alias(
                "beyond_horizon"
            ),
            queue_days.alias("queue_days"),
            (col("ahead") + 1).alias("queue_no"),
            finish_date.alias("finish_date"),
            greatest(datediff(finish_date, "due_date"), lit(0)).alias("late_days"),
            coalesce(col("previous") != family, lit(False)).alias("changeover"),
        )
    )


def _reassign_released_jobs(queued_jobs: DataFrame, presses: DataFrame) -> DataFrame:
    """Return the new ``machine_id`` of each released job.

    Running totals map spare capacity and jobs to separate sequences of hour intervals. Each job
    is assigned to the press whose capacity interval contains the job's midpoint.
    """
    spare_capacity = presses.filter("fair_h > load_h").selectExpr(
        "pool", "false AS is_job", "machine_id", "fair_h - load_h AS hours"
    )
    released_jobs = queued_jobs.filter("beyond_horizon").selectExpr(
        "pool", "true AS is_job", "order_type", "src_seq", "booked_h AS hours"
    )
    combined = spare_capacity.unionByName(released_jobs, allowMissingColumns=True)
    ordered = order_within_groups(
        combined, ["pool", "is_job"], ["machine_id", "order_type", "src_seq"]
    )
    offsets = ordered.with_earlier(start_h=sum_preceding(col("hours"))).rows.selectExpr(
        "pool",
        "is_job",
        "machine_id",
        "src_seq",
        "start_h + if(is_job, hours / 2, 0) AS place_h",
    )
    return (
        order_within_groups(offsets, ["pool"], ["place_h", "is_job", "src_seq"])
        .with_earlier(taker=last_preceding(col("machine_id")))
        .rows.filter("is_job")
        .selectExpr("src_seq", "taker AS machine_id")
    )


def _sequence_campaigns(
    scenarios: DataFrame, presses: DataFrame, as_of_date: Column
) -> DataFrame:
    """Return each press's lowest-cost sequence. Within a bucket, the earliest-due family runs first."""
    days_until_due = datediff("due_date", as_of_date)
    due_bucket = when(
        days_until_due.isNotNull(),
        floor(greatest(days_until_due, lit(0)) / col("days")),
    )
    jobs = scenarios.withColumn("days", explode(lit(_CAMPAIGN_DAYS)))
    jobs = jobs.withColumn("stretch", due_bucket)
    queue_keys = ["with_moves", "machine_id"]
    campaign_keys = [*queue_keys, "days", "stretch", "order_type"]
    jobs = lookup(
        jobs,
        jobs.groupBy(*campaign_keys).agg(F.min("due_date").alias("lead")),
        campaign_keys,
    )
    order_by = [
        *map(asc_nulls_last, ("stretch", "lead", "order_type", "due_date")),
        "src_seq",
    ]
    queued_jobs = _simulate_queues(
        jobs, presses, as_of_date, ["with_moves", "days"], order_by
    )
    costs = queued_jobs.groupBy(*queue_keys, "days").agg(_schedule_cost().alias("cost"))
    best_bucket_sizes = costs.groupBy(*queue_keys).agg(
        F.min(struct("cost", "days"))["days"].alias("days")
    )
    return lookup(
        queued_jobs, best_bucket_sizes, best_bucket_sizes.columns, "left_semi"
    )


def _schedule_cost() -> Column:
    return struct(
        F.sum("late_days").alias("lateness"),
        F.max("queue_days").alias("queue"),
        count_if("changeover").alias("changeovers"),
    )


def _select_best_improvements(baseline: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``with_moves`` flag of the best scenario for each ``pool`` that can be improved."""
    baseline_costs = baseline.groupBy("pool").agg(_schedule_cost().alias("old"))
    candidate_costs = candidates.groupBy("pool", "with_moves").agg(
        _schedule_cost().alias("new")
    )
    return (
        baseline_costs.join(candidate_costs, "pool")
        .filter(
            "new < old AND new.queue <= old.queue AND new.changeovers <= old.changeovers"
        )
        .groupBy("pool")
        .agg(F.min(struct("new", "with_moves"))["with_moves"].alias("with_moves"))
    )
