"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import numpy as np
import pytest

from makeready.plans import estimates
from tests.support import assert_rows_equal, run_reference_sql


def test_low_cardinality_distinct_counts_are_exact(spark, odd_data):
    query = """
        SELECT stage, date_trunc('month', business_date)::DATE AS month_start, count(*),
               count(DISTINCT order_id), count(DISTINCT employee)
        FROM result GROUP BY CUBE (stage, month_start)
    """
    expected = run_reference_sql("dated_entries", odd_data, query)
    assert_rows_equal(estimates.approx_active_counts(spark, odd_data), expected)


def test_high_cardinality_estimates_are_accurate_and_unaffected_by_duplicates(spark):
    def estimate_grand_total(num_rows, num_partitions):
        entries_df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
            "string(id % 200000) AS order_id",
            "string(null) AS employee",
            "id % 2 AS stage",
            "TIMESTAMP_NTZ '2024-01-02 12:00:00' AS end_ts",
        )
        return (
            estimates.estimate_active_counts(entries_df)
            .orderBy("stage", "month_start")
            .first()
        )

    unique = estimate_grand_total(200_000, 1)
    duplicated = estimate_grand_total(500_000, 5)
    assert (
        unique.orders_estimate
        == duplicated.orders_estimate
        == pytest.approx(200_000, rel=0.03)
    )
    assert (duplicated.entries, duplicated.employees_estimate) == (500_000, 0)


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_quantiles_are_observed_values_within_rank_error(spark, request, data):
    data = request.getfixturevalue(data)
    query = """
        SELECT machine_id, entry_type, list(spent_h::DOUBLE) FROM result
        WHERE spent_h > 0 AND entry_type IN ('Acerto', 'Produção', 'Ocioso') GROUP BY ALL
    """
    groups = {
        row[:2]: np.array(row[2])
        for row in run_reference_sql("prepare_entries", data, query)
    }
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_duration_quantiles(spark, data).collect()
    }
    assert actual.keys() == groups.keys()
    for key, (size, *quantiles) in actual.items():
        hours = groups[key]
        assert size == len(hours)
        for fraction, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in hours
            assert (hours < quantile).sum() <= (fraction + 0.005) * size + 1
            assert (hours <= quantile).sum() >= (fraction - 0.005) * size - 1


@pytest.mark.parametrize("data", ["odd_data", "medium_data", "empty_data"])
def test_finds_all_frequent_values_with_exact_counts(spark, request, data):
    data = request.getfixturevalue(data)
    query = """
        SELECT name, value, sum(count(*)) OVER (PARTITION BY name) AS filled, count(*)
        FROM (UNPIVOT (SELECT order_id, machine_id, employee, stop_code FROM result) ON COLUMNS(*))
        GROUP BY name, value QUALIFY 100 * count(*) >= filled
    """
    expected = run_reference_sql("prepare_entries", data, query)
    assert_rows_equal(estimates.approx_dominant_values(spark, data), expected)


def test_finds_frequent_value_in_mostly_null_column(spark):
    stop_code_expr = "CASE WHEN id % 4000 = 0 THEN 'jam' WHEN id % 40 = 0 THEN string(id) END AS stop_code"
    entries_df = spark.range(400_000, numPartitions=7).selectExpr(stop_code_expr)
    result = estimates.find_frequent_values(entries_df, ["stop_code"])
    assert result.collect() == [("stop_code", "jam", 10_000, 100)]


def test_empty_input_returns_grand_total_row(spark, empty_data):
    assert estimates.approx_active_counts(spark, empty_data).collect() == [
        (None, None, 0, 0, 0)
    ]
