"""Predict a job's run hours and its risk of finishing late from features known at booking time.

Both models are linear in hashed categorical features, so unseen values need no special handling.
Machine ids have too high a cardinality for that. Instead, a lookup table holds one effect per
machine: the model's residual on its jobs, shrunk towards zero when it has few of them.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log,
    log2,
    when,
)

from makeready.functions.measures import double_casts, ratio, total
from makeready.models import HOLDOUT_FROM
from makeready.operators.filters import filter_completed, keep
from makeready.operators.joins import lookup
from makeready.plans.inputs import load_completed_plans
from makeready.plans.schedule import select_finished_jobs
from makeready.workspace import materialize

Predictor = Callable[[DataFrame], DataFrame]

_MACHINE_COLUMN = "scheduled_machine_id"
_MACHINE_EFFECT_COLUMN = "machine_effect"
_NUM_HASHED_FEATURES = 1 << 15
# The ridge penalty as a pseudo-count: a value with fewer examples has most of its effect shrunk away.
_PRIOR_CASES = 2.0
_FIT_PARAMS = {
    "maxIter": 25,
    "tol": 1e-4,
    "standardization": False,
    "weightCol": "cases",
}


def predict_run_hours(plans: DataFrame, holdout_from: date = HOLDOUT_FROM) -> DataFrame:
    """Return ``predicted_run_h`` for completed jobs that finished on or after ``holdout_from``.

    The model learns the log ratio of actual to planned hours, so it applies a correction factor to
    the planned hours. Without training examples, it predicts the planned hours unchanged.
    """
    hour_cols = double_casts("plan_run_h", "effective_run_h")
    is_valid = expr(
        "finish_date IS NOT NULL AND plan_run_h > 0 AND effective_run_h > 0"
    )
    examples = keep(filter_completed(plans), is_valid).withColumns(hour_cols)
    is_held_out = col("finish_date") >= holdout_from
    predict = fit_run_hours(keep(examples, ~is_held_out))
    return predict(keep(examples, is_held_out)).select(
        "src_seq", *hour_cols, "predicted_run_h"
    )


def fit_run_hours(examples: DataFrame) -> Predictor:
    """Fit on planned and actual run hours and return a predictor that adds ``predicted_run_h``."""
    features = _HashedFeatures(
        {
            name: col(name)
            for name in ("stage", "order_type", "machine_code", "pass_count")
        }
    )
    log_ratio = log(ratio("effective_run_h", "plan_run_h"))
    train_df = features.summarise(examples, [], avg(log_ratio).alias("label"))
    num_examples = train_df.agg(total("cases")).first()[0]
    planned_hours = col("plan_run_h").cast("double")
    if not num_examples:
        return lambda jobs: jobs.withColumn("predicted_run_h", planned_hours)
    model = LinearRegression(regParam=_PRIOR_CASES / num_examples, **_FIT_PARAMS).fit(
        train_df
    )
    residual = expr("sum(cases * (label - prediction))") / (
        F.sum("cases") + _PRIOR_CASES
    )
    predicted_hours = planned_hours * exp(
        col("prediction") + col(_MACHINE_EFFECT_COLUMN)
    )
    return features.predictor(
        model, train_df, residual, predicted_hours.alias("predicted_run_h")
    )


def predict_late_finish(
    plans: DataFrame, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Return ``late_risk`` for completed jobs that were due on or after ``holdout_from``.

    Jobs due before that date but not finished by then are excluded to avoid leakage: their outcome
    was not yet known.
    """
    examples = select_finished_jobs(plans).withColumn("was_late", col("delay_days") > 0)
    is_outcome_known = greatest("calc_end_date", "finish_date") < holdout_from
    predict = fit_late_finish(keep(examples, is_outcome_known))
    holdout_df = keep(examples, col("calc_end_date") >= holdout_from)
    return predict(holdout_df).select("src_seq", "was_late", "late_risk")


def fit_late_finish(examples: DataFrame) -> Predictor:
    """Fit on plan rows labelled ``was_late`` and return a predictor that adds ``late_risk``."""
    span_days = datediff("calc_end_date", "calc_start_date")
    categories = {
        **{
            name: col(name)
            for name in ("stage", "order_type", "machine_code", "sequence_no")
        },
        # Log-scale buckets, four per doubling: one per day in the first week, then increasingly wide.
        "span": when(span_days < 0, -1).otherwise(floor(4 * log2(span_days + 1))),
        "size": floor(log2(greatest("scheduled_h", lit(0)) + 1)),
    }
    features = _HashedFeatures(categories)
    train_df = features.summarise(
        examples, [col("was_late").cast("int").alias("label")]
    )
    num_examples, num_late = train_df.agg(
        total("cases"), total(col("cases") * col("label"))
    ).first()
    if num_late in (0, num_examples):
        return lambda jobs: jobs.withColumn(
            "late_risk", lit((num_late + 1) / (num_examples + 2))
        )
    model = LogisticRegression(regParam=_PRIOR_CASES / num_examples, **_FIT_PARAMS).fit(
        train_df
    )
    observed = col("label")
    expected = vector_to_array(col("probability"))[1]
    odds = exp(vector_to_array(col("rawPrediction"))[1] + col(_MACHINE_EFFECT_COLUMN))
    risk = (1 - 1 / (1 + odds)).alias("late_risk")
    return features.predictor(
        model, train_df, _log_odds(observed) - _log_odds(expected), risk
    )


def run_hours_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted, planned and actual run hours of jobs in the holdout period."""
    return predict_run_hours(load_completed_plans(spark, data_dir))


def late_finish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted late-finish risk and actual outcome of jobs in the holdout period."""
    return predict_late_finish(load_completed_plans(spark, data_dir))


def _log_odds(probability: Column) -> Column:
    """Aggregate weighted examples into an outcome's log odds, smoothed by the prior pseudo-count."""
    pos, neg = (
        F.sum(col("cases") * p) + _PRIOR_CASES / 2
        for p in (probability, 1 - probability)
    )
    return log(pos / neg)


class _HashedFeatures:
    """Encode a job's categorical features as one hashed feature vector."""

    def __init__(self, categories: Mapping[str, Column]) -> None:
        self._values = {f"by_{name}": value for name, value in categories.items()}
        names = list(self._values)
        self._hasher = FeatureHasher(
            numFeatures=_NUM_HASHED_FEATURES,
            inputCols=names,
            categoricalCols=names,
            outputCol="features",
        )

    def summarise(
        self, examples: DataFrame, keys: list[Column], *aggregates: Column
    ) -> DataFrame:
        """Aggregate examples with identical features into weighted rows to speed up fitting."""
        grouped = examples.withColumns(self._values).groupBy(
            _MACHINE_COLUMN, *self._values, *keys
        )
        summary = materialize(grouped.agg(count("*").alias("cases"), *aggregates))
        return self._hasher.transform(summary)

    def predictor(
        self,
        model: Model,
        train_df: DataFrame,
        machine_effect: Column,
        output_col: Column,
    ) -> Predictor:
        """Return a transform that adds ``output_col`` to plan rows. Unseen machines have effect 0."""
        by_machine = model.transform(train_df).groupBy(_MACHINE_COLUMN)
        effects_df = materialize(
            by_machine.agg(machine_effect.alias(_MACHINE_EFFECT_COLUMN))
        )

        def predict(jobs: DataFrame) -> DataFrame:
            joined = lookup(jobs, effects_df, [_MACHINE_COLUMN], "left").fillna(
                0.0, _MACHINE_EFFECT_COLUMN
            )
            hashed = self._hasher.transform(joined.withColumns(self._values))
            return model.transform(hashed).select(*jobs.columns, output_col)

        return predict
