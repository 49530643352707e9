"""Tests for model holdout accuracy, data leakage and fallbacks when training data is missing."""

import calendar
import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, least, log, when

from makeready.models import (
    bookings,
    entry_types,
    machine_days,
    month_end,
    speed_effects,
)
from makeready.plans.inputs import load_entries, load_plans
from makeready.rules import IDLE, RUN, SETUP
from tests.support import assert_rows_equal, at, run_reference_sql, entry, make_df, plan

NO_HISTORY_DATE = date(2000, 1, 1)


def test_run_hours_model_outperforms_planned_hours(spark, medium_data):
    jobs = bookings.run_hours_model(spark, medium_data).toPandas()
    errors = np.log(
        jobs[["predicted_run_h", "plan_run_h"]].div(jobs.effective_run_h, axis=0)
    )
    assert errors.predicted_run_h.abs().mean() < 0.7 * errors.plan_run_h.abs().mean()


def test_late_risk_meets_auc_threshold_and_is_calibrated(spark, medium_data):
    jobs = bookings.late_finish_model(spark, medium_data).toPandas()
    late_scores = jobs.late_risk[jobs.was_late].values
    on_time_scores = jobs.late_risk[~jobs.was_late].values
    assert (np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2 > 0.78
    assert jobs.late_risk.mean() == pytest.approx(jobs.was_late.mean(), abs=0.05)


def test_booking_models_do_not_leak_holdout_labels(spark, odd_data):
    plans_df = load_plans(spark, odd_data)
    is_holdout = least("finish_date", "calc_end_date") >= "2024-11-01"
    perturbed_df = plans_df.withColumns(
        {
            "effective_run_h": col("effective_run_h")
            * when(is_holdout, 9).otherwise(1),
            "finish_date": date_add("finish_date", when(is_holdout, 90).otherwise(0)),
        }
    )
    holdout_filters = {
        bookings.predict_run_hours: "finish_date >= '2024-11-01' AND 0 < plan_run_h"
        " AND 0 < effective_run_h",
        bookings.predict_late_finish: "calc_end_date >= '2024-11-01' AND finish_date IS NOT NULL",
    }
    for predict, predicate in holdout_filters.items():
        before = {job.src_seq: job[-1] for job in predict(plans_df).collect()}
        after = {job.src_seq: job[-1] for job in predict(perturbed_df).collect()}
        expected = run_reference_sql(
            "completed_plans", odd_data, f"FROM result WHERE {predicate}"
        )
        assert before.keys() == {row[0] for row in expected} != set()
        assert all(0 < value < math.inf for value in before.values())
        assert after == pytest.approx(before)


def test_booking_models_fall_back_to_defaults_without_training_data(spark, odd_data):
    plans_df = load_plans(spark, odd_data)
    hour_predictions = bookings.predict_run_hours(plans_df, NO_HISTORY_DATE).collect()
    assert hour_predictions and all(
        job.predicted_run_h == job.plan_run_h for job in hour_predictions
    )
    risk_predictions = bookings.predict_late_finish(plans_df, NO_HISTORY_DATE).collect()
    assert {job.late_risk for job in risk_predictions} == {0.5}


def test_booking_models_fit_single_training_example(spark, shop):
    def make_job(day, **fields):
        return plan(effective_run_h="4", calc_end_date=day, finish_date=day, **fields)

    data = shop(
        production_plans=[
            make_job("1/1/2024"),
            make_job("1/1/2025", stage=None, order_type="new"),
        ]
    )
    assert bookings.run_hours_model(
        spark, data
    ).first().predicted_run_h == pytest.approx(4)
    assert 0 < bookings.late_finish_model(spark, data).first().late_risk < 0.5


def test_entry_type_model_has_high_recall_for_every_class(spark, medium_data):
    predictions = entry_types.entry_type_model(spark, medium_data).toPandas()
    recall = (
        (predictions.predicted_type == predictions.entry_type)
        .groupby(predictions.entry_type)
        .mean()
    )
    assert set(recall.index) == {SETUP, RUN, IDLE} and recall.min() > 0.85


@pytest.mark.parametrize("holdout_from", [NO_HISTORY_DATE, date(2024, 11, 1)])
def test_predicts_type_for_all_unlabelled_and_holdout_entries(
    spark, odd_data, holdout_from
):
    rows = entry_types.predict_entry_types(
        load_entries(spark, odd_data), holdout_from
    ).collect()
    query = f"""
        SELECT src_seq, entry_type FROM result WHERE entry_type IS NULL
        OR entry_type IN ('{SETUP}', '{RUN}', '{IDLE}') AND (end_ts < '{holdout_from}') IS NOT TRUE
    """
    assert_rows_equal(
        [row[:2] for row in rows], run_reference_sql("prepare_entries", odd_data, query)
    )
    assert {row.predicted_type for row in rows} <= {SETUP, RUN, IDLE}


def test_forecast_outperforms_run_rate_baseline(spark, medium_data):
    forecasts = month_end.month_end_forecast(spark, medium_data).collect()
    query = """
        SELECT machine, date_trunc('month', business_date)::DATE,
               sum(earned_h) FILTER (day(business_date) <= 15) AS first_half, sum(earned_h)
        FROM result WHERE machine IS NOT NULL AND business_date >= '2024-11-01'
        GROUP BY ALL HAVING first_half IS NOT NULL
    """
    assert_rows_equal(
        [row[:4] for row in forecasts],
        run_reference_sql("machine_report", medium_data, query),
    )

    def extrapolate_run_rate(row):
        return (
            row.first_half_h
            * calendar.monthrange(*row.month_start.timetuple()[:2])[1]
            / 15
        )

    error = sum(abs(row.forecast_h - row.month_h) for row in forecasts)
    assert error < sum(
        abs(extrapolate_run_rate(row) - row.month_h) for row in forecasts
    )


def test_forecast_ignores_data_after_mid_month_cutoff(spark):
    def forecast_november(post_cutoff_h):
        rows = [
            ("old", date(2024, month, day), 5.0) for month in (9, 10) for day in (3, 20)
        ]
        rows += [(machine, date(2024, 11, 15), 4.0) for machine in ("old", "new", None)]
        rows += [
            ("old", date(2024, 11, 16), post_cutoff_h),
            ("new", date(2024, 12, 1), post_cutoff_h),
        ]
        report_df = make_df(
            spark, "machine string, business_date date, earned_h double", rows
        )
        november_df = month_end.forecast_months(report_df).where(
            "month_start = '2024-11-01'"
        )
        return dict(november_df.select("machine", "forecast_h").collect())

    baseline = forecast_november(0.0)
    assert baseline == pytest.approx(forecast_november(40.0))
    assert baseline.keys() == {"old", "new"} and all(
        4 <= hours < 20 for hours in baseline.values()
    )


def test_forecast_is_exact_for_constant_output_and_does_not_extrapolate_outliers(spark):
    daily_hours = {"small": 2.0, "large": 100.0, "mistyped": 10.0}
    dates = [date(2024, month, day) for month in (9, 11) for day in range(1, 31)]
    hours_by_machine_day = {
        (machine, day): hours for machine, hours in daily_hours.items() for day in dates
    }
    hours_by_machine_day["mistyped", date(2024, 11, 3)] += 5000
    rows = [(*key, hours) for key, hours in hours_by_machine_day.items()]
    report_df = make_df(
        spark, "machine string, business_date date, earned_h double", rows
    )
    forecasts_df = month_end.forecast_months(report_df).select("machine", "forecast_h")
    assert_rows_equal(
        forecasts_df, [("small", 60.0), ("large", 3000.0), ("mistyped", 5300.0)]
    )


def test_run_hours_model_fits_per_machine_effects_at_high_cardinality(spark):
    train_df = spark.range(200_000).selectExpr(
        "string(id % 20000) AS scheduled_machine_id",
        "1D AS plan_run_h",
        "if(id % 2 = 0, 2D, 0.5D) AS effective_run_h",
        *(
            f"'x' AS {name}"
            for name in ("stage", "order_type", "machine_code", "pass_count")
        ),
    )
    abs_log_error = F.abs(log(col("predicted_run_h") / col("effective_run_h")))
    assert (
        bookings.fit_run_hours(train_df)(train_df).agg(F.max(abs_log_error)).first()[0]
        < 0.12
    )


def test_machine_days_form_four_compact_clusters(spark, medium_data):
    days = machine_days.machine_day_clusters(spark, medium_data).toPandas()
    points = days[["setup_share", "run_share", "idle_share"]]
    centroids = points.groupby(days.cluster_no).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(days)), days.cluster_no]
    assert list(centroids.index) == [0, 1, 2, 3] and np.allclose(points.sum(axis=1), 1)
    assert (assigned_distances <= distances.min(axis=1)).mean() > 0.99
    assert assigned_distances.sum() < 0.3 * ((points - points.mean()) ** 2).values.sum()


@pytest.mark.parametrize(("mixes", "clusters"), [(0, 0), (1, 1), (3, 3), (6, 4)])
def test_clustering_separates_nearly_identical_time_shares(
    spark, shop, mixes, clusters
):
    entries = []
    for day in range(3 * mixes):
        entries.append(entry(end_ts=at(0, day), spent_h="1000"))
        entries.append(
            entry(end_ts=at(0, day), entry_type=IDLE, spent_h=f"0,{day % mixes + 1}")
        )
    days = machine_days.machine_day_clusters(
        spark, shop(time_entries=entries)
    ).collect()
    assert {day.cluster_no for day in days} == set(range(clusters))
    assert len({(day.idle_share, day.cluster_no) for day in days}) == mixes


@pytest.mark.parametrize("block_size", [128, 2])
def test_speed_effects_match_ridge_regression_solution(spark, odd_data, block_size):
    query = """
        SELECT machine_id, employee, ln(speed) FROM result WHERE stage = 201 AND employee NOT NULL
    """
    runs = run_reference_sql("productive_runs", odd_data, query)
    pairs = [
        (("machine", machine), ("employee", employee)) for machine, employee, _ in runs
    ]
    level_counts = Counter(level for pair in pairs for level in pair)
    design = np.array(
        [[level in pair for level in level_counts] for pair in pairs], float
    )
    penalty = np.diag([25.0 * (kind == "employee") for kind, _ in level_counts])
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ [run[2] for run in runs]
    )
    entries_df = load_entries(spark, odd_data)
    effects_df = speed_effects.fit_speed_effects(entries_df, block_size=block_size)
    assert_rows_equal(
        effects_df,
        [
            (*level, level_counts[level], math.exp(e))
            for level, e in zip(level_counts, effects)
        ],
    )


def test_speed_effects_solver_iterations_do_not_broadcast(spark, odd_data, monkeypatch):
    query_plans = []
    original_write = DataFrameWriter.parquet

    def spy_write_parquet(writer, *args, **kwargs):
        if "direction" in writer._df.columns:
            query_plans.append(
                writer._df._jdf.queryExecution().executedPlan().toString()
            )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    speed_effects.employee_machine_effects(spark, odd_data)
    assert len(query_plans) > 1 and not any(
        "Broadcast" in query_plan for query_plan in query_plans
    )


@pytest.mark.parametrize("runs", [0, 1])
def test_speed_effects_handle_zero_or_one_run(spark, shop, runs):
    effects_df = speed_effects.employee_machine_effects(
        spark, shop(time_entries=[entry()] * runs)
    )
    assert_rows_equal(
        effects_df, [("machine", "1", 1, 1000.0), ("employee", "Ana", 1, 1.0)] * runs
    )
