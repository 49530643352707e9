"""Monthly employee rankings, work sessions and identity resolution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    lag,
    lit,
    when,
)

from makeready.functions.clock import minutes_between, month_start
from makeready.functions.measures import ratio, exact_sum3
from makeready.operators.filters import keep
from makeready.operators.graphs import connected_components
from makeready.operators.intervals import sessionise
from makeready.operators.joins import lookup
from makeready.operators.ordered import order_within_groups
from makeready.plans.inputs import load_detail, load_entries
from makeready.workspace import materialize


def rank_employees(detail: DataFrame) -> DataFrame:
    """Rank employees by earned hours per month. As in SQL ``RANK``, ties leave a gap."""
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    days_worked = bit_count(expr("bit_or(shiftleft(1L, day(business_date)))"))
    monthly = detail.groupBy(
        month_start("business_date").alias("month_start"), "employee"
    ).agg(
        exact_sum3("earned_h").alias("earned_h"),
        exact_sum3("target_h").alias("target_h"),
        ratio(exact_sum3("earned_h"), exact_sum3("target_h")).alias("attainment"),
        days_worked.cast("bigint").alias("days_worked"),
    )
    ordered = order_within_groups(
        monthly, ["month_start"], [desc("earned_h"), "employee"]
    )
    rank_keys = ["month_start", "earned_h"]
    ranks = (
        ordered.ranked("earned_h")
        .groupBy(*rank_keys)
        .agg((F.min("rank") + 1).alias("earned_rank"))
    )
    employee_window = Window.partitionBy("employee").orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(employee_window), 1) == col(
        "month_start"
    )
    return lookup(ordered.rows, ranks, rank_keys).select(
        *monthly.columns,
        "earned_rank",
        when(is_consecutive, lag("earned_rank").over(employee_window)).alias(
            "previous_rank"
        ),
    )


def find_work_sessions(entries: DataFrame, max_gap_minutes: int = 240) -> DataFrame:
    """Sessionise each employee's entries and compute busy and preceding rest time per session."""
    intervals = keep(
        entries.filter(col("employee").isNotNull()), expr("end_ts >= start_ts")
    )
    intervals = materialize(
        intervals.select("employee", "start_ts", "end_ts", "src_seq", "machine_id")
    )
    newly_covered = minutes_between(
        greatest("start_ts", "covered_until"), col("end_ts")
    )
    return (
        sessionise(intervals, "employee", max_gap_minutes)
        .groupBy("employee", col("spell_start").alias("session_start"))
        .agg(
            F.max("end_ts").alias("session_end"),
            count("*").alias("entries"),
            count_distinct("machine_id").alias("machines"),
            F.sum(greatest(newly_covered, lit(0))).alias("busy_min"),
            F.max(when(col("opens_spell"), col("gap_min"))).alias("rest_min"),
        )
    )


def resolve_identities(entries: DataFrame) -> DataFrame:
    """Group (employee ID, name) pairs into connected components by shared ID or name.

    Each ID is linked only to the minimum ID for the same name, so edges never outnumber pairs.
    Different people with the same name are merged. ``group_id`` is the group's minimum ID.
    """
    pairs = materialize(
        entries.dropna(subset=["employee_id", "employee"])
        .groupBy("employee_id", "employee")
        .agg(count("*").alias("entries"))
    )
    min_ids = pairs.groupBy("employee").agg(F.min("employee_id").alias("other"))
    edges = lookup(pairs, min_ids, ["employee"]).select(
        col("employee_id").alias("one"), "other"
    )
    components = connected_components(edges).toDF("employee_id", "group_id")
    return lookup(pairs, components, ["employee_id"], "left").withColumn(
        "group_id", coalesce("group_id", "employee_id")
    )


def with_group_sizes(identities: DataFrame) -> DataFrame:
    """Add each group's distinct ID and name counts to the output of :func:`resolve_identities`."""
    group_sizes = identities.groupBy("group_id").agg(
        count_distinct("employee_id").alias("group_numbers"),
        count_distinct("employee").alias("group_names"),
    )
    return lookup(identities, group_sizes, ["group_id"])


def employee_month_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return press operators ranked by monthly earned hours, with their previous month's rank."""
    return rank_employees(load_detail(spark, data_dir))


def employee_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's work sessions, with the rest time before each."""
    return find_work_sessions(load_entries(spark, data_dir))


def employee_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of linked employee IDs and names. Earned hours are keyed by name only."""
    return with_group_sizes(resolve_identities(load_entries(spark, data_dir)))
