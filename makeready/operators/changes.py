"""Merge update feeds into the exports, keeping the highest ``update_seq`` for each record.

Each row has an ``origin`` (``export`` or ``update``) and a sequence number ``seq`` within it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from makeready.functions import parsing
from makeready.operators.joins import anti_join
from makeready.operators.preparation import (
    has_valid_entry_keys,
    parse_plans,
    typed_entry_fields,
)
from makeready.operators.slices import JOB_KEYS

EXPORT = "export"
UPDATE = "update"
ENTRY_KEYS = ("entry_id",)
PLAN_KEYS = JOB_KEYS


def has_entry_key() -> Column:
    """Check whether a raw log update has an ``entry_id``. Never null."""
    return parsing.is_present(col("entry_id"))


def has_plan_key() -> Column:
    """Check whether a raw plan update has a valid order ID and stage. Never null."""
    return (
        parsing.is_order_id(col("order_id")) & parsing.integer(col("stage")).isNotNull()
    )


def parse_entry_updates(raw_df: DataFrame) -> DataFrame:
    """Parse raw log updates into typed columns, treating those with invalid keys as deletes."""
    void_flag = {"is_void": col("is_void") | ~has_valid_entry_keys()}
    return raw_df.filter(has_entry_key()).withColumns(typed_entry_fields() | void_flag)


def parse_plan_updates(raw_df: DataFrame) -> DataFrame:
    """Parse raw plan updates into typed columns."""
    return parse_plans(raw_df.filter(has_plan_key()))


def export_to_changes(export_df: DataFrame) -> DataFrame:
    """Convert exported rows to the change record schema."""
    metadata_columns = {"origin": lit(EXPORT), "is_void": lit(False)}
    return export_df.withColumnRenamed("src_seq", "seq").withColumns(metadata_columns)


def get_latest_changes(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest update for each key, including deletes."""
    value_columns = [
        name for name in updates.columns if name not in (*keys, "changed_at")
    ]
    return (
        updates.groupBy(*keys)
        .agg(max_by(struct(*value_columns), "update_seq").alias("latest"))
        .select(*keys, "latest.*", lit(UPDATE).alias("origin"))
        .withColumnRenamed("update_seq", "seq")
    )


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply upserts and deletes from :func:`get_latest_changes` to all rows with the same key."""
    unchanged_df = anti_join(df, changes, keys, "seq")
    return unchanged_df.unionByName(changes.filter("not is_void").select(*df.columns))


def with_file_order(df: DataFrame) -> DataFrame:
    """Add a ``src_seq`` sort key that orders exported rows before updates, then by ``seq``."""
    return df.withColumn("src_seq", struct("origin", "seq"))
