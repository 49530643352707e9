"""Forecast each press's monthly earned hours from its history and the first fifteen days.

The daily rate for the rest of the month is a weighted average of the month-to-date rate and the
press's baseline rate, its median over prior months. Each month uses the weight that minimises
absolute error across all prior months and all presses. There are no absolute hour thresholds, so
the model is scale-invariant and treats presses of any size alike.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    day,
    greatest,
    last_day,
    lit,
    median,
    percentile,
    sort_array,
    when,
)

from makeready.functions.clock import month_start
from makeready.functions.measures import zero_if_null, exact_sum3
from makeready.models import HOLDOUT_FROM
from makeready.operators.rollups import sum_hours
from makeready.plans.inputs import load_detail
from makeready.workspace import materialize

_OBSERVED_DAYS = 15
# Candidate weights for the month-to-date rate. Ties go to the first, which is closest to 0.5.
_BLEND_WEIGHTS = sorted(
    (tenths / 10 for tenths in range(11)), key=lambda weight: abs(weight - 0.5)
)


def forecast_months(
    machine_days: DataFrame,
    first_month: date = HOLDOUT_FROM,
    outlier_factor: float = 8.0,
) -> DataFrame:
    """Return ``forecast_h`` and the actual ``month_h`` for presses active in a month's first half.

    One mistyped plan can credit a press with thousands of hours in a day. A day that exceeds
    ``outlier_factor`` times the median day of its half month counts in full towards the total,
    but is replaced by the median when estimating the daily rate.
    """
    monthly_rates = materialize(
        _compute_monthly_rates(machine_days, outlier_factor).filter("size(known) > 0")
    )
    rate = greatest(
        _blended_rate(_fit_blend_weight(monthly_rates, first_month)), lit(0.0)
    )
    forecast = col("first_half_h") + rate * col("days_left")
    return monthly_rates.filter(col("month_start") >= first_month).select(
        "machine",
        "month_start",
        "first_half_h",
        "month_h",
        forecast.alias("forecast_h"),
    )


def month_end_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mid-month forecasts of each press's earned hours for recent months."""
    return forecast_months(
        sum_hours(load_detail(spark, data_dir), ["machine", "business_date"])
    )


def _compute_monthly_rates(machine_days: DataFrame, outlier_factor: float) -> DataFrame:
    def add_adjusted_hours(acc: Column, day_h: Column) -> Column:
        is_outlier = (col("median_h") > 0) & (
            F.abs(day_h) > outlier_factor * col("median_h")
        )
        return acc + when(is_outlier, col("median_h")).otherwise(day_h)

    observed_h = when(day("business_date") <= _OBSERVED_DAYS, col("earned_h"))
    days_in_month = day(last_day("month_start"))
    history_window = Window.partitionBy("machine").orderBy("month_start")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    baseline_rate = percentile(col("month_h") / days_in_month, 0.5).over(history_window)
    return (
        machine_days.filter(col("machine").isNotNull())
        .groupBy("machine", month_start("business_date").alias("month_start"))
        .agg(
            sort_array(collect_list(observed_h)).alias("known"),
            zero_if_null(median(observed_h)).alias("median_h"),
            exact_sum3(observed_h).alias("first_half_h"),
            exact_sum3("earned_h").alias("month_h"),
        )
        .withColumn("days_left", days_in_month - _OBSERVED_DAYS)
        .withColumn(
            "rate_so_far",
            aggregate("known", lit(0.0), add_adjusted_hours) / _OBSERVED_DAYS,
        )
        .withColumn("usual_rate", coalesce(baseline_rate, "rate_so_far"))
    )


def _blended_rate(weight: Column | float) -> Column:
    return col("usual_rate") + (col("rate_so_far") - col("usual_rate")) * weight


def _fit_blend_weight(monthly_rates: DataFrame, first_month: date) -> Column:
    """Select each month's weight from absolute errors summed per month and candidate weight."""
    second_half_h = col("month_h") - col("first_half_h")
    error_aggs = (
        F.sum(F.abs(_blended_rate(w) * col("days_left") - second_half_h))
        for w in _BLEND_WEIGHTS
    )
    total_errors = np.zeros(len(_BLEND_WEIGHTS))
    weight = when(lit(False), 0.0)
    for month, *month_errors in sorted(
        monthly_rates.groupBy("month_start").agg(*error_aggs).collect()
    ):
        if month >= first_month:
            weight = weight.when(
                col("month_start") == month,
                _BLEND_WEIGHTS[total_errors.round(6).argmin()],
            )
        total_errors += month_errors
    return weight
