import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import GroupedData
from pyspark.sql.functions import expr

from makeready.operators.equations import solve_by_conjugate_gradients
from makeready.operators.graphs import connected_components, find_roots
from tests.support import assert_rows_equal, make_df


def test_find_roots_handles_long_chain_and_star_graph(spark):
    chain = [(node, node - 1 if node else None) for node in range(100)]
    star = [(1000, None), *((node, 1000) for node in range(1001, 1200)), (5000, None)]
    roots_df = find_roots(make_df(spark, "node int, parent int", chain + star))
    expected = [(node, 0, node) for node, _ in chain]
    assert_rows_equal(
        roots_df,
        expected
        + [(node, parent or node, 1 if parent else 0) for node, parent in star],
    )


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 40)
    edges = [*zip(path, path[1:]), (7, 7), (300, 300)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(50)] * 2
    labels = {node: node for edge in edges for node in edge}
    for _ in labels:
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    components_df = connected_components(make_df(spark, "one int, other int", edges))
    assert_rows_equal(
        components_df, [(node, root) for node, root in labels.items() if node != root]
    )


def test_conjugate_gradients_solves_system_or_raises_if_not_converged(spark):
    matrix = np.array([[4.0, 1, 0, 0], [1, 3, 2, 0], [0, 2, 5, 0], [0, 0, 0, 2]])
    rhs = [1.0, -2.0, 3.0, 4.0]
    rhs_df = make_df(spark, "unknown string, value double", zip("abcd", rhs))
    elements = [
        (i // 2, "abcd"[i], "abcd"[j], value)
        for (i, j), value in np.ndenumerate(matrix)
    ]
    matrix_df = make_df(
        spark, "block bigint, row string, unknown string, value double", elements
    )
    blocks_df = matrix_df.filter("(row < 'c') = (unknown < 'c')")

    def multiply(vector_df):
        terms_df = matrix_df.join(vector_df.toDF("unknown", "factor"), "unknown")
        return (
            terms_df.groupBy("row")
            .agg(expr("sum(value * factor)"))
            .toDF("unknown", "value")
        )

    expected = zip("abcd", np.linalg.solve(matrix, rhs).tolist())
    assert_rows_equal(
        solve_by_conjugate_gradients(rhs_df, multiply, blocks_df), expected
    )
    with pytest.raises(ArithmeticError):
        solve_by_conjugate_gradients(rhs_df, multiply, blocks_df, max_steps=1)


def test_solver_does_not_require_makeready_on_executors(spark, monkeypatch):
    captured_udfs = []
    original_apply = GroupedData.applyInArrow

    def spy_apply_in_arrow(grouped_data, func, schema):
        captured_udfs.append(func)
        return original_apply(grouped_data, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    rhs_df = make_df(spark, "unknown string, value double", [("a", 2.0)])
    blocks_df = rhs_df.selectExpr(
        "0L AS block", "unknown AS row", "unknown", "1D AS value"
    )
    assert_rows_equal(
        solve_by_conjugate_gradients(rhs_df, lambda vector_df: vector_df, blocks_df),
        [("a", 2.0)],
    )
    unpickle_script = "import pickle, sys; sys.modules['makeready'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(captured_udfs[0]),
        check=True,
    )
