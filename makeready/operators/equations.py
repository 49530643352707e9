"""Distributed solver for sparse linear systems that are too large for a single machine."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import aggregate, col, collect_list, expr, lit, zip_with

from makeready.functions.measures import total
from makeready.workspace import IterationCheckpointer, materialize

_INVERSE_SCHEMA = "block bigint, unknown string, place bigint, inverse array<double>"


def solve_by_conjugate_gradients(
    rhs: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    blocks: DataFrame,
    tolerance: float = 1e-11,
    max_steps: int = 1000,
) -> DataFrame:
    """Return the ``solution`` for each ``unknown`` of a symmetric positive definite system.

    Each diagonal block is inverted once, in a task, to form a block Jacobi preconditioner, so the
    iterations only have to resolve the coupling between blocks. Each iteration collects four sums
    to the driver and releases the previous iteration's checkpoint files. Vectors are never
    broadcast, as that would route them through the driver on every iteration; ``matvec`` should
    avoid broadcasts too.

    Args:
        rhs: Right-hand side vector, with a string ``unknown`` and its ``value`` in each row.
        matvec: Multiplies a vector with the same schema as ``rhs`` by the matrix.
        blocks: Elements of the diagonal blocks: ``block``, ``row``, ``unknown``, ``value``.
        tolerance: Convergence tolerance, relative to the initial residual.
        max_steps: Maximum number of iterations before ``ArithmeticError`` is raised.
    """

    # Nested so that it is serialized with its tasks and executors need not import this package.
    def invert_block(block: pa.Table) -> pa.Table:
        unknowns, col_indices = np.unique(
            block["unknown"].to_numpy(), return_inverse=True
        )
        matrix = np.zeros((len(unknowns), len(unknowns)))
        matrix[np.searchsorted(unknowns, block["row"].to_numpy()), col_indices] = block[
            "value"
        ].to_numpy()
        return pa.table(
            {
                "block": block["block"][: len(unknowns)],
                "unknown": unknowns,
                "place": np.arange(len(unknowns)),
                "inverse": list(np.linalg.inv(matrix)),
            }
        )

    inverses = blocks.groupBy("block").applyInArrow(invert_block, _INVERSE_SCHEMA)
    inverses, checkpoint = materialize(inverses).hint("merge"), IterationCheckpointer()

    def apply_preconditioner(vector: DataFrame) -> DataFrame:
        return vector.join(inverses, "unknown").select(
            "unknown", "value", _multiply_by_inverse("value")
        )

    state = checkpoint(
        apply_preconditioner(rhs)
        .toDF("unknown", "residual", "scaled")
        .withColumns({"direction": col("scaled"), "solution": lit(0.0)})
    )
    threshold = None
    for _ in range(max_steps):
        products = apply_preconditioner(
            matvec(state.selectExpr("unknown", "direction AS value"))
        )
        products = products.toDF("unknown", "product", "scaled_product")
        state = checkpoint(state.join(products.hint("merge"), "unknown"))
        residual_sq, curvature, cross_term, product_sq = state.agg(
            total(expr("residual * scaled")),
            total(expr("direction * product")),
            total(expr("residual * scaled_product")),
            total(expr("product * scaled_product")),
        ).first()
        threshold = residual_sq * tolerance**2 if threshold is None else threshold
        if residual_sq <= threshold:
            return state.select("unknown", "solution")
        step_size = residual_sq / curvature
        next_residual_sq = max(
            residual_sq - 2 * step_size * cross_term + step_size**2 * product_sq, 0.0
        )
        preconditioned = col("scaled") - step_size * col("scaled_product")
        state = state.select(
            "unknown",
            (col("residual") - step_size * col("product")).alias("residual"),
            preconditioned.alias("scaled"),
            (preconditioned + next_residual_sq / residual_sq * col("direction")).alias(
                "direction"
            ),
            (col("solution") + step_size * col("direction")).alias("solution"),
        )
    raise ArithmeticError(f"no solution within {max_steps} steps")


def _multiply_by_inverse(value_col: str) -> Column:
    block_window = Window.partitionBy("block").orderBy("place")
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    terms = zip_with(
        "inverse", collect_list(value_col).over(full_window), lambda x, y: x * y
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
