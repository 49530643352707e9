"""Tests that block-wise scans match a window function over the whole group."""

import numpy as np
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, col, lit

from makeready.operators import ordered
from tests.support import assert_rows_equal, make_df

SCHEMA = "id bigint, key string, value bigint"
ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", None]),
        st.none() | st.integers(-5, 5),
    ),
    min_size=20,
    max_size=80,
).map(lambda rows: [(row_id, *row) for row_id, row in enumerate(rows)])
SINGLE_VALUE_THEN_NULL_ROWS = [
    (row_id, "hot", None if row_id else 3) for row_id in range(40)
]


@given(rows=ROWS_STRATEGY)
@example(rows=[])
@example(rows=SINGLE_VALUE_THEN_NULL_ROWS)
def test_aggregates_over_preceding_rows(spark, rows):
    value = col("value")
    scanned = ordered.order_within_groups(
        make_df(spark, SCHEMA, rows), ["key"], ["id"]
    ).with_earlier(
        rows=ordered.count_preceding(),
        total=ordered.sum_preceding(value),
        greatest=ordered.max_preceding(value),
        latest=ordered.last_preceding(value),
    )
    expected = []
    for row_id, key, _ in rows:
        preceding = [row[2] for row in rows[:row_id] if row[1] == key]
        values = [x for x in preceding if x is not None]
        latest = values[-1] if values else None
        expected.append(
            (row_id, len(preceding), sum(values), max(values, default=None), latest)
        )
    assert_rows_equal(
        scanned.rows.select("id", "rows", "total", "greatest", "latest"), expected
    )


@given(rows=ROWS_STRATEGY)
@example(rows=SINGLE_VALUE_THEN_NULL_ROWS)
def test_exact_percentiles(spark, rows):
    quantiles = (0.0, 0.1, 0.5, 0.9, 1.0)
    order_by = [asc_nulls_last("value"), "id"]
    ranked_df = ordered.order_within_groups(
        make_df(spark, SCHEMA, rows), ["key"], order_by
    ).ranked("value")
    percentiles_df = ranked_df.groupBy("key").agg(
        *(ordered.exact_percentile("value", q) for q in quantiles)
    )
    expected = []
    for key in {row[1] for row in rows}:
        values = [row[2] for row in rows if row[1] == key and row[2] is not None]
        expected.append(
            (key, *(np.quantile(values, quantiles).tolist() if values else [None] * 5))
        )
    assert_rows_equal(percentiles_df, expected)


def test_single_group_of_equal_values_is_distributed_across_blocks(spark):
    df = spark.range(20_000).withColumns({"key": lit("hot"), "value": lit(1)})
    block_sizes_df = (
        ordered.order_within_groups(df, ["key"], ["value", "id"])
        .rows.groupBy("_block")
        .count()
    )
    assert max(size for _, size in block_sizes_df.collect()) < 20_000 / 3
