"""SCD Type 2 history of when each order stage was completed, reopened or voided."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, explode, lit, max_by, struct, when

from makeready.operators.changes import parse_plan_updates
from makeready.operators.joins import lookup
from makeready.operators.ordered import (
    last_preceding,
    order_within_groups,
    sum_preceding,
)
from makeready.operators.preparation import parse_plans
from makeready.operators.slices import JOB_KEYS
from makeready.sources.stored import DEFAULT_NUM_BUCKETS, StoredTable
from makeready.sources.tables import read_table
from makeready.workspace import new_folder_path, scratch_scope

_STATES_SCHEMA = (
    "order_id string, stage bigint, update_seq bigint, changed_at timestamp_ntz, "
    "status string, voided boolean"
)
_HISTORY_SCHEMA = (
    "order_id string, stage bigint, version_no bigint, status string, voided boolean, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)


def build_status_versions(states: DataFrame) -> DataFrame:
    """Collapse each job's consecutive identical states into one row per version.

    The initial state from the export has a null ``update_seq``.
    """
    state = struct("status", "voided")
    state_changes = (
        order_within_groups(states, JOB_KEYS, ["update_seq"])
        .with_earlier(previous=last_preceding(state))
        .with_columns(is_change=~state.eqNullSafe(col("previous")))
        .with_earlier(earlier_versions=sum_preceding(col("is_change").cast("int")))
        .rows.filter("is_change")
    )
    # Explode each change into two rows: one opens the new version, one closes the previous one.
    opens_version = col("opens")
    return (
        state_changes.withColumn("opens", explode(lit([True, False])))
        .withColumn("version_no", col("earlier_versions") + opens_version.cast("int"))
        .filter("version_no > 0")
        .groupBy(*JOB_KEYS, "version_no")
        .agg(
            max_by("status", opens_version).alias("status"),
            max_by("voided", opens_version).alias("voided"),
            max_by("changed_at", opens_version).alias("valid_from"),
            F.max(when(~opens_version, col("changed_at"))).alias("valid_to"),
            bool_and(opens_version).alias("is_current"),
        )
    )


class StatusHistory:
    """The status history table stored under ``folder``.

    A second table retains every state received, because a late-arriving update can split an
    earlier version. Both tables are bucketed by order, so only buckets with updated orders are read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_NUM_BUCKETS
    ) -> None:
        bucket_options = {"bucket_by": ("order_id",), "buckets": buckets}
        self._states = StoredTable(
            spark, f"{folder}/plan_states", _STATES_SCHEMA, **bucket_options
        )
        self.table = StoredTable(
            spark,
            f"{folder}/plan_status_history",
            _HISTORY_SCHEMA,
            (*JOB_KEYS, "version_no"),
            **bucket_options,
        )

    def load(self, raw_plans: DataFrame) -> None:
        """Overwrite the history, using the status of each job's last exported row as version 1."""
        table_version = self.table.versions.next_number()
        null_value = lit(None)
        self._states.at(table_version).replace(
            parse_plans(raw_plans)
            .filter(col("stage").isNotNull())
            .groupBy(*JOB_KEYS)
            .agg(max_by("status", "src_seq").alias("status"))
            .withColumns(
                {
                    "update_seq": null_value,
                    "changed_at": null_value,
                    "voided": lit(False),
                }
            )
        )
        initial_columns = {
            "version_no": lit(1),
            "valid_from": null_value,
            "valid_to": null_value,
        }
        self.table.at(table_version).replace(
            self._states.read().withColumns(initial_columns | {"is_current": lit(True)})
        )

    def apply(self, raw_updates: DataFrame) -> None:
        """Store previously unseen updates and rebuild the history of the affected jobs.

        Adding a state never reduces a job's version count, so no rows need to be deleted.
        """
        table_version = self.table.versions.next_number()
        states_table = self._states.at(table_version)
        updates = parse_plan_updates(raw_updates).select(
            *JOB_KEYS,
            "update_seq",
            "changed_at",
            when(~col("is_void"), col("status")).alias("status"),
            col("is_void").alias("voided"),
        )
        seen_seqs = states_table.rows_for(
            updates.select(*JOB_KEYS, "update_seq")
        ).select("update_seq")
        new_states = states_table.merge(
            lookup(updates.distinct(), seen_seqs, ["update_seq"], "left_anti")
        )
        with scratch_scope():
            affected_states = self._states.rows_for(
                new_states.select(*JOB_KEYS).distinct()
            )
            self.table.at(table_version).merge(build_status_versions(affected_states))


def plan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the status history of every order stage from the plan and its update feed."""
    history = StatusHistory(spark, new_folder_path(spark, "status_history"))
    history.load(read_table(spark, data_dir, "production_plans"))
    history.apply(read_table(spark, data_dir, "plan_updates"))
    return history.table.read()
