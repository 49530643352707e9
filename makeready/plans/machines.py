"""Machine time usage metrics for shifts, stops and changeovers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    nullif,
    sequence,
    when,
)

from makeready.functions import clock
from makeready.functions.measures import double_casts, ratio, total, sum_by_entry_type
from makeready.operators.filters import filter_press_stage, keep, filter_entry_types
from makeready.operators.joins import lookup
from makeready.operators.ordered import (
    count_preceding,
    exact_percentile,
    last_preceding,
    order_within_groups,
    sum_preceding,
)
from makeready.plans.inputs import load_entries, load_plans
from makeready.rules import DEFAULT_RULES, IDLE, RUN, SETUP, SHIFT_MINUTES, ShopRules
from makeready.workspace import materialize


def split_over_shifts(
    entries: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Split entries at shift boundaries and sum minutes by entry type per machine and shift.

    Overlapping entries all count toward the per-type totals, but only once in ``covered_min``,
    which is the bit count of a bitmask of the shift's minutes. This avoids sorting the entries.
    """
    start = col("start_minute")
    end = col("end_minute")
    shifts = sequence(
        clock.shift_number(start, rules), clock.shift_number(end - 1, rules)
    )
    shift_start = clock.shift_start_minute(col("shift_no"), rules)
    segments = (
        keep(entries, col("end_ts") > col("start_ts"))
        .withColumn("start_minute", clock.to_epoch_minute(col("start_ts")))
        .withColumn("end_minute", clock.to_epoch_minute(col("end_ts")))
        .withColumn("shift_no", explode(shifts))
        .withColumn("since", greatest(start - shift_start, lit(0)))
        .withColumn("until", least(end - shift_start, lit(SHIFT_MINUTES)))
    )
    minutes = col("until") - col("since")
    setup, run, idle = (
        sum_by_entry_type(entry_type, minutes) for entry_type in (SETUP, RUN, IDLE)
    )
    covered = sum(
        bit_count(bit_or(_minute_mask(hour))) for hour in range(SHIFT_MINUTES // 60)
    )
    usage = segments.groupBy("machine_id", "shift_no").agg(
        clock.from_epoch_minute(shift_start).cast("date").alias("shift_date"),
        clock.shift_by_start(clock.from_epoch_minute(shift_start), rules).alias(
            "shift"
        ),
        setup.alias("setup_min"),
        run.alias("run_min"),
        idle.alias("idle_min"),
        (total(minutes) - setup - run - idle).alias("other_min"),
        covered.cast("bigint").alias("covered_min"),
    )
    return usage.drop("shift_no")


def rank_stop_codes(entries: DataFrame) -> DataFrame:
    """Rank each machine's stop codes by idle hours and compute their cumulative share.

    Stop codes can contain free text, so their cardinality may approach the number of stops.
    """
    code_totals = (
        keep(filter_entry_types(entries, IDLE), col("spent_h") > 0)
        .groupBy("machine_id", "stop_code")
        .agg(
            count("*").alias("stops"),
            total("spent_h").alias("idle_h"),
            total("total_cost").alias("idle_cost"),
        )
    )
    ordered = order_within_groups(
        code_totals, ["machine_id"], [desc("idle_h"), asc_nulls_last("stop_code")]
    )
    ranked = ordered.with_earlier(
        better=count_preceding(), better_h=sum_preceding(col("idle_h"))
    )
    machine_totals = ordered.rows.groupBy("machine_id").agg(
        F.sum("idle_h").alias("machine_h")
    )
    return (
        lookup(ranked.rows, machine_totals, ["machine_id"])
        .select(
            *code_totals.columns,
            (col("better") + 1).alias("code_rank"),
            ratio(col("better_h") + col("idle_h"), "machine_h").alias(
                "cumulative_share"
            ),
        )
        .withColumns(double_casts("idle_h", "idle_cost"))
    )


def measure_reliability(entries: DataFrame) -> DataFrame:
    """Compute stop duration and run hours between stops for each machine with at least one stop."""
    events = filter_entry_types(entries, IDLE, RUN)
    events = keep(events, col("end_ts").isNotNull() & (col("spent_h") > 0))
    events = materialize(
        events.select("machine_id", "end_ts", "src_seq", "entry_type", "spent_h")
    )
    # Grouping by the count of preceding stops pairs each stop with the runs leading up to it.
    stops = (
        order_within_groups(events, ["machine_id"], ["end_ts", "src_seq"])
        .with_earlier(
            earlier_stops=sum_preceding((col("entry_type") == IDLE).cast("int"))
        )
        .rows.groupBy("machine_id", "earlier_stops")
        .agg(
            sum_by_entry_type(IDLE).alias("stop_h"),
            when(col("earlier_stops") > 0, sum_by_entry_type(RUN)).alias("between_h"),
        )
        .filter("stop_h > 0")
    )
    sort_keys = [asc_nulls_last("between_h"), "earlier_stops"]
    ranked = order_within_groups(stops, ["machine_id"], sort_keys).ranked("between_h")
    return ranked.groupBy("machine_id").agg(
        count("*").alias("stops"),
        ratio(F.sum("stop_h"), count("*")).alias("mean_stop_h"),
        ratio(F.sum("between_h"), count("between_h")).alias("mean_between_h"),
        exact_percentile("between_h", 0.5).alias("median_between_h"),
        F.max("between_h").cast("double").alias("longest_between_h"),
    )


def measure_changeovers(
    entries: DataFrame, plans: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate press setup hours by previous and next product family.

    A changeover spans all of the press's consecutive entries for the new order.
    """
    press_entries = filter_press_stage(filter_entry_types(entries, SETUP, RUN), rules)
    press_entries = keep(press_entries, col("start_ts").isNotNull()).select(
        "machine_id",
        "start_ts",
        "src_seq",
        "order_id",
        when(col("entry_type") == SETUP, col("spent_h")).alias("setup_h"),
    )
    changeovers = (
        order_within_groups(
            materialize(press_entries), ["machine_id"], ["start_ts", "src_seq"]
        )
        .with_earlier(previous_order=last_preceding(col("order_id")))
        .with_columns(just_left=nullif("previous_order", "order_id"))
        .with_earlier(last_left=last_preceding(col("just_left")))
        .rows.groupBy(
            coalesce("just_left", "last_left").alias("from_order"), "order_id"
        )
        .agg(count("just_left").alias("switches"), total("setup_h").alias("setup_h"))
        .filter("switches > 0")
    )
    families = (
        filter_press_stage(plans, rules)
        .groupBy("order_id")
        .agg(min_by("order_type", "src_seq"))
    )
    return (
        changeovers.transform(
            lookup, families.toDF("from_order", "from_type"), ["from_order"], "left"
        )
        .transform(lookup, families.toDF("order_id", "to_type"), ["order_id"], "left")
        .groupBy("from_type", "to_type")
        .agg(
            F.sum("switches").alias("changeovers"),
            F.sum("setup_h").cast("double").alias("total_setup_h"),
            ratio(F.sum("setup_h"), F.sum("switches")).alias("mean_setup_h"),
        )
    )


def shift_time_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's time usage per eight-hour shift."""
    return split_over_shifts(load_entries(spark, data_dir))


def stop_code_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's stop codes, ranked by idle hours."""
    return rank_stop_codes(load_entries(spark, data_dir, [IDLE]))


def time_between_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's run hours between stops and mean stop duration."""
    return measure_reliability(load_entries(spark, data_dir, [IDLE, RUN]))


def changeover_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return press setup time by previous and next product family."""
    return measure_changeovers(
        load_entries(spark, data_dir), load_plans(spark, data_dir)
    )


def _minute_mask(hour: int) -> Column:
    """Build a bitmask of the minutes in ``[since, until)`` for one hour of the shift."""

    def boundary_bit(col_name: str) -> Column:
        minute = least(greatest(col(col_name) - hour * 60, lit(0)), lit(60))
        return call_function("shiftleft", lit(1).cast("bigint"), minute.cast("int"))

    return boundary_bit("until") - boundary_bit("since")
