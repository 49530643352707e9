"""Schedule versus actuals: adherence, daily machine load and delay root causes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from makeready.functions.clock import month_start
from makeready.functions.measures import double_casts, ratio, total
from makeready.operators.filters import filter_completed, keep
from makeready.operators.graphs import find_roots
from makeready.operators.joins import lookup
from makeready.operators.ordered import last_preceding, order_within_groups
from makeready.operators.slices import JOB_KEYS
from makeready.plans.inputs import load_completed_plans, load_entries, load_plans
from makeready.workspace import materialize


def select_finished_jobs(plans: DataFrame) -> DataFrame:
    """Return completed plan rows with both scheduled and actual end dates, adding ``delay_days``."""
    with_delay = filter_completed(plans).withColumn(
        "delay_days", datediff("finish_date", "calc_end_date")
    )
    return keep(with_delay, col("delay_days").isNotNull())


def measure_adherence(entries: DataFrame, plans: DataFrame) -> DataFrame:
    """Aggregate late jobs and jobs logged only on other machines, by scheduled machine and month."""
    booking_keys = [*JOB_KEYS, "scheduled_machine_id"]
    job_machines = materialize(
        entries.select(*JOB_KEYS, "machine_id").distinct().toDF(*booking_keys)
    )
    logged_jobs = job_machines.select(*JOB_KEYS).distinct()
    delay = col("delay_days")
    return (
        select_finished_jobs(plans)
        .transform(
            lookup, logged_jobs.withColumn("was_logged", lit(True)), JOB_KEYS, "left"
        )
        .transform(
            lookup,
            job_machines.withColumn("ran_as_booked", lit(True)),
            booking_keys,
            "left",
        )
        .groupBy(
            "scheduled_machine_id", month_start("calc_end_date").alias("month_start")
        )
        .agg(
            count("*").alias("jobs"),
            count_if(delay > 0).alias("late_jobs"),
            ratio(F.sum(delay), count("*")).alias("mean_delay_days"),
            F.max(delay).cast("bigint").alias("max_delay_days"),
            (count("was_logged") - count("ran_as_booked")).alias("moved_jobs"),
        )
    )


def allocate_bookings_by_day(entries: DataFrame, plans: DataFrame) -> DataFrame:
    """Sum booked and logged hours by machine and day, splitting each booking evenly over its days."""
    num_days = datediff("calc_end_date", "calc_start_date") + 1
    bookings = plans.withColumnRenamed("scheduled_machine_id", "machine_id")
    is_valid_booking = (
        col("machine_id").isNotNull() & (col("scheduled_h") > 0) & (num_days > 0)
    )
    booked_hours = (
        keep(bookings, is_valid_booking)
        .groupBy("machine_id", "calc_start_date", "calc_end_date")
        .agg(
            count("*").alias("bookings"),
            ratio(F.sum("scheduled_h"), num_days).alias("share_h"),
        )
        .withColumn("offset", explode(sequence(lit(0), num_days - 1)))
        .withColumn("load_date", date_add("calc_start_date", "offset"))
        .select("machine_id", "load_date", "bookings", "share_h")
    )
    logged_hours = keep(entries, col("end_ts").isNotNull()).select(
        "machine_id", col("end_ts").cast("date").alias("load_date"), "spent_h"
    )
    return (
        booked_hours.unionByName(logged_hours, allowMissingColumns=True)
        .groupBy("machine_id", "load_date")
        .agg(
            total("bookings").alias("bookings"),
            total("share_h").alias("booked_h"),
            total("spent_h").alias("logged_h"),
        )
        .withColumns(double_casts("logged_h"))
    )


def trace_delay_root_causes(entries: DataFrame, plans: DataFrame) -> DataFrame:
    """Trace each late job to its root cause: a late job with no late immediate predecessor.

    A job's parent is the previous job on the same machine or in the same order, if that job was
    also late. If both were late, the one that ended last is used; ties go to the same-order job.
    """
    due_dates = plans.groupBy(*JOB_KEYS).agg(F.max("calc_end_date").alias("due_date"))
    jobs = (
        keep(entries, col("start_ts").isNotNull() & col("end_ts").isNotNull())
        .groupBy(*JOB_KEYS)
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            min_by("machine_id", "src_seq").alias("machine_id"),
        )
        .join(due_dates, list(JOB_KEYS), "left")
        .withColumn(
            "late_end", when(to_date("end_ts") > col("due_date"), col("end_ts"))
        )
    )
    job_struct = struct(struct(*JOB_KEYS).alias("id"), "late_end")
    order_window = Window.partitionBy("order_id").orderBy("start_ts", "stage")
    jobs = jobs.withColumn("in_order", lag(job_struct).over(order_window)).drop(
        "end_ts", "due_date"
    )
    jobs_by_machine = order_within_groups(jobs, ["machine_id"], ["start_ts", *JOB_KEYS])
    latest_end = greatest("in_order.late_end", "on_machine.late_end")
    parent_id = when(col("in_order.late_end") == latest_end, col("in_order.id")).when(
        latest_end.isNotNull(), col("on_machine.id")
    )
    edges = (
        jobs_by_machine.with_earlier(on_machine=last_preceding(job_struct))
        .rows.filter(col("late_end").isNotNull())
        .select(struct(*JOB_KEYS).alias("node"), parent_id.alias("parent"))
    )
    return find_roots(edges).select(
        "node.*",
        col("root.order_id").alias("root_order_id"),
        col("root.stage").alias("root_stage"),
        col("steps").alias("chain_length"),
    )


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often completed jobs finished late or did not run on their scheduled machine."""
    plans = load_completed_plans(spark, data_dir)
    return measure_adherence(load_entries(spark, data_dir), plans)


def scheduled_machine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily booked and logged hours for each machine."""
    return allocate_bookings_by_day(
        load_entries(spark, data_dir), load_plans(spark, data_dir)
    )


def delay_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the root-cause job for each late job."""
    return trace_delay_root_causes(
        load_entries(spark, data_dir), load_plans(spark, data_dir)
    )
