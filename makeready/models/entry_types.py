"""Classify entries as setup, run or idle to impute missing entry types."""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, count_if, get, lit

from makeready.functions import parsing
from makeready.functions.measures import ratio
from makeready.models import HOLDOUT_FROM
from makeready.plans.inputs import load_entries
from makeready.rules import IDLE, RUN, SETUP
from makeready.workspace import materialize

# Labels are indices into this list. The first type is the default when there is no training data.
_ENTRY_TYPES = [RUN, SETUP, IDLE]
_MISSING_VALUE = -1.0
_TREE_DEPTH = 5


def predict_entry_types(
    entries: DataFrame, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Return ``predicted_type`` for unlabelled entries and for labelled holdout entries.

    A decision tree is trained on the entries that ended before ``holdout_from``. Class weights
    are balanced so that the majority classes do not dominate the rare idle class.
    """
    features = _build_features()
    entry_type = col("entry_type")
    is_training = entry_type.isNotNull() & (
        col("end_ts").cast("date") < holdout_from
    ).eqNullSafe(True)
    samples = materialize(
        entries.filter(entry_type.isNull() | entry_type.isin(_ENTRY_TYPES)).select(
            "src_seq",
            entry_type,
            (array_position(lit(_ENTRY_TYPES), entry_type) - 1)
            .cast("int")
            .alias("label"),
            is_training.alias("is_training"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    samples = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        samples
    )
    train_df = samples.filter("is_training")
    scoring_df = samples.filter("not is_training")
    class_counts = train_df.agg(
        *(count_if(entry_type == name) for name in _ENTRY_TYPES)
    ).first()
    label = lit(0)
    if any(class_counts):
        class_weights = lit(
            [sum(class_counts) / max(count, 1) for count in class_counts]
        )
        tree = DecisionTreeClassifier(maxDepth=_TREE_DEPTH, weightCol="weight", seed=1)
        model = tree.fit(train_df.withColumn("weight", get(class_weights, "label")))
        scoring_df = model.transform(scoring_df)
        label = col("prediction").cast("int")
    return scoring_df.select(
        "src_seq", entry_type, get(lit(_ENTRY_TYPES), label).alias("predicted_type")
    )


def entry_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict types for unlabelled entries, and for recent labelled entries for evaluation."""
    return predict_entry_types(load_entries(spark, data_dir))


def _build_features() -> dict[str, Column]:
    features = {
        "stage_no": col("stage"),
        "place_in_order": parsing.integer(col("entry_no")),
        "hours": col("spent_h"),
        "output": col("produced_qty"),
        "share_of_plan": ratio("produced_qty", "planned_qty"),
        "speed": ratio("produced_qty", "spent_h"),
        "has_stop_code": col("stop_code").isNotNull(),
    }
    return {
        n: coalesce(value.cast("double"), lit(_MISSING_VALUE))
        for n, value in features.items()
    }
