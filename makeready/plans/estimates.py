"""Approximate profiling of the time log using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from makeready.functions.clock import business_date, month_start
from makeready.functions.measures import total
from makeready.operators.filters import keep, filter_entry_types
from makeready.plans.inputs import load_entries
from makeready.rules import DEFAULT_RULES, IDLE, RUN, SETUP, ShopRules
from makeready.workspace import materialize

# The theta sketch is exact up to 2**14 distinct values, with a standard error of 0.8% above that.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_active_counts(
    entries: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct orders and employees per stage and month; null keys mark subtotals.

    Sketches are built once at the finest grain and merged to compute the subtotals.
    """
    source_columns = {"orders_estimate": "order_id", "employees_estimate": "employee"}
    month = month_start(business_date(col("end_ts"), rules))
    sketches = (
        keep(entries, col("end_ts").isNotNull())
        .groupBy("stage", month.alias("month_start"))
        .agg(
            count("*").alias("entries"),
            *(
                theta_sketch_agg(field, _SKETCH_BITS).alias(field)
                for field in source_columns.values()
            ),
        )
    )
    measures = (
        total("entries").alias("entries"),
        *(
            theta_sketch_estimate(theta_union_agg(field, _SKETCH_BITS)).alias(name)
            for name, field in source_columns.items()
        ),
    )
    sketches = materialize(sketches)
    keys = ("stage", "month_start")
    subtotals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*measures)
    # Unlike a grouping set, a global aggregate returns a grand total row even for empty input.
    return subtotals.unionByName(sketches.agg(*measures), allowMissingColumns=True)


def estimate_duration_quantiles(
    entries: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of setup, run and stop durations per machine, in hours."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("spent_h").cast("double"), fractions, _QUANTILE_ACCURACY
    )
    return (
        keep(filter_entry_types(entries, SETUP, RUN, IDLE), col("spent_h") > 0)
        .groupBy("machine_id", "entry_type")
        .agg(
            count("*").alias("entries"),
            *(
                quantiles[i].alias(f"p{percentile}_h")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequent_values(
    entries: DataFrame,
    fields: Sequence[str] = ("order_id", "machine_id", "employee", "stop_code"),
    min_percent: int = 1,
) -> DataFrame:
    """Find the values that account for at least ``min_percent`` of a field's non-null rows.

    A frequent-items sketch yields a few hundred candidates per field, including every heavy
    hitter, and a second pass counts only those. Neither pass shuffles all distinct values.
    """
    # Halve the support threshold to double the counters, since null takes up one of them.
    candidates = entries.freqItems(list(fields), min_percent / 200).first()
    field_structs = []
    for field, frequent_items in zip(fields, candidates):
        value = col(field)
        is_candidate = value.isin([item for item in frequent_items if item is not None])
        field_structs.append(
            struct(
                when(value.isNotNull(), field).alias("field"),
                when(is_candidate, value).alias("field_value"),
            )
        )
    return (
        entries.select(inline(array(*field_structs)))
        .filter(col("field").isNotNull())
        .groupBy("field", "field_value")
        .agg(count("*").alias("rows_estimate"))
        .withColumn(
            "field_rows", F.sum("rows_estimate").over(Window.partitionBy("field"))
        )
        .filter(col("rows_estimate") * 100 >= col("field_rows") * min_percent)
        .filter(col("field_value").isNotNull())
        .select("field", "field_value", "field_rows", "rows_estimate")
    )


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active orders and employees per stage and month, and overall."""
    return estimate_active_counts(load_entries(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail durations of setups, runs and stops per machine."""
    return estimate_duration_quantiles(load_entries(spark, data_dir))


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent orders, machines, employees and stop codes in the time log."""
    return find_frequent_values(load_entries(spark, data_dir))
