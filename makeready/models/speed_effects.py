"""Separate operator and press speed effects, so that operators on slow presses compare fairly.

Log run speed is modelled as a press effect plus an employee effect and fitted by least squares.
A ridge penalty on the employee effects alone makes the solution unique, and shrinks employees
with few runs toward the average.

Given the press effects, an employee's effect is the shrunken mean of their residuals. Substituting
this eliminates the employee terms and leaves one equation per press.

All joins are sort-merge joins. The numbers of presses and employees grow with the log, and a
broadcast would collect them to the driver again on every solver iteration.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, first, length, lit, log

from makeready.operators.equations import solve_by_conjugate_gradients
from makeready.operators.filters import filter_press_stage
from makeready.operators.joins import lookup
from makeready.operators.ordered import order_within_groups
from makeready.plans.inputs import load_entries
from makeready.plans.speeds import productive_runs
from makeready.rules import DEFAULT_RULES, RUN, ShopRules
from makeready.workspace import materialize


def fit_speed_effects(
    entries: DataFrame,
    ridge_penalty: float = 25.0,
    rules: ShopRules = DEFAULT_RULES,
    block_size: int = 128,
) -> DataFrame:
    """Estimate a ``factor`` for each press (units per hour) and each employee (a multiplier).

    Presses with adjacent numbers tend to share crews, so they are grouped into preconditioner
    blocks of ``block_size``. This speeds up convergence and does not affect the result.
    """
    runs = productive_runs(
        filter_press_stage(entries, rules).filter(col("employee").isNotNull())
    )
    pair_stats = materialize(
        runs.groupBy(col("machine_id").alias("unknown"), "employee").agg(
            count("*").alias("runs"), avg(log("speed")).alias("value")
        )
    )
    weights = pair_stats.drop("value")

    def compute_shrunken_means(df: DataFrame) -> DataFrame:
        mean = F.sum(expr("runs * value")) / (F.sum("runs") + ridge_penalty)
        return df.groupBy("employee").agg(
            F.sum("runs").alias("entries"), mean.alias("mean")
        )

    def sum_press_residuals(df: DataFrame) -> DataFrame:
        """Sum the residuals of each press's runs after subtracting the employee effects."""
        joined = lookup(df, compute_shrunken_means(df).hint("merge"), ["employee"])
        return joined.groupBy("unknown").agg(
            expr("sum(runs * (value - mean)) AS value")
        )

    solution = solve_by_conjugate_gradients(
        sum_press_residuals(pair_stats),
        lambda vector: sum_press_residuals(
            weights.join(vector.hint("merge"), "unknown")
        ),
        _build_diagonal_blocks(weights, ridge_penalty, block_size),
    )
    fitted = pair_stats.join(solution.hint("merge"), "unknown")
    press_effects = fitted.groupBy("unknown").agg(F.sum("runs"), first("solution"))
    employee_effects = compute_shrunken_means(
        fitted.withColumn("value", expr("value - solution"))
    )
    effects = press_effects.select(lit("machine"), "*").union(
        employee_effects.select(lit("employee"), "*")
    )
    return effects.toDF("kind", "member", "entries", "factor").withColumn(
        "factor", exp("factor")
    )


def employee_machine_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate press speeds and operator multipliers, each controlling for the other."""
    return fit_speed_effects(load_entries(spark, data_dir, [RUN]))


def _build_diagonal_blocks(
    weights: DataFrame, ridge_penalty: float, block_size: int
) -> DataFrame:
    """Build the system matrix's diagonal blocks, in which shared employees couple the presses."""
    sort_keys = [length("unknown"), "unknown"]
    presses = order_within_groups(weights.select("unknown").distinct(), [], sort_keys)
    ranks = presses.ranked("unknown", few_groups=True)
    blocks = ranks.selectExpr("unknown", f"rank div {block_size} AS block")
    shrinkage = weights.groupBy("employee").agg(
        (F.sum("runs") + ridge_penalty).alias("shrinkage")
    )
    block_weights = lookup(weights, shrinkage.hint("merge"), ["employee"])
    block_weights = materialize(block_weights.join(blocks.hint("merge"), "unknown"))
    matrix_rows = block_weights.selectExpr(
        "block", "employee", "unknown AS row", "runs / shrinkage AS share"
    )
    element = expr("sum(runs * (int(row = unknown) - share)) AS value")
    return (
        matrix_rows.join(block_weights, ["block", "employee"])
        .groupBy("block", "row", "unknown")
        .agg(element)
    )
