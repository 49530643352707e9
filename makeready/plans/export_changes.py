"""Derive time log changes by diffing two full exports, for plants that provide no update feed.

Exports are compared as strings, with missing-value markers normalized to null. An entry consists
of all rows sharing an id, and rows with a null id count as one entry. Duplicate rows are
significant; row order is not.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat_ws,
    count_if,
    expr,
    getbit,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from makeready.functions import parsing
from makeready.operators import changes
from makeready.operators.joins import lookup
from makeready.sources.layouts import ENTRY_FIELDS
from makeready.sources.tables import read_table
from makeready.workspace import materialize, new_folder_path

_KEY_COLUMNS = ["entry_id"]
_VALUE_COLUMNS = [name for name in ENTRY_FIELDS if name not in _KEY_COLUMNS]


def compare_exports(old_df: DataFrame, new_df: DataFrame, path: str) -> DataFrame:
    """Summarize each entry that differs, and write the change set to the new directory ``path``.

    Returns the ``change_kind`` (``added``, ``removed`` or ``changed``), the ``old_rows`` and
    ``new_rows`` counts and, for changed entries, the ``changed_fields`` whose value sets differ.
    The change set holds all new rows of these entries plus an id-only tombstone for each removed
    entry, as expected by :func:`apply_export_changes`.
    """
    tagged_dfs = (
        _select_export_fields(old_df, is_new=lit(False)),
        _select_export_fields(new_df, is_new=lit(True)),
    )
    combined_df = DataFrame.union(*tagged_dfs)
    # Nearly all rows are unchanged, so shuffle only row hashes to find the differences.
    row_hash = unhex(sha2(to_json(struct(*_VALUE_COLUMNS)), 224))
    count_delta = F.sum(when(col("is_new"), 1).otherwise(-1)).alias("surplus")
    diff_keys = (
        combined_df.groupBy(*_KEY_COLUMNS, row_hash)
        .agg(count_delta)
        .filter("surplus != 0")
        .select(*_KEY_COLUMNS)
    )
    diff_df = materialize(
        lookup(
            combined_df, materialize(diff_keys.distinct()), _KEY_COLUMNS, "left_semi"
        )
    )
    summary = materialize(_summarize_entries(diff_df))

    tombstones = summary.filter("change_kind = 'removed'").select(
        *_KEY_COLUMNS, lit(True).alias("is_void")
    )
    upserts = diff_df.filter("is_new").select(
        *ENTRY_FIELDS, lit(False).alias("is_void")
    )
    upserts.unionByName(tombstones, allowMissingColumns=True).write.parquet(path)
    return summary


def apply_export_changes(old_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Reconstruct the new export from the old one and the :func:`compare_exports` change set."""
    unchanged_df = lookup(
        _select_export_fields(old_df),
        changes_df.select(*_KEY_COLUMNS).distinct(),
        _KEY_COLUMNS,
        "left_anti",
    )
    return unchanged_df.unionByName(changes_df.filter("NOT is_void").drop("is_void"))


def entry_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the exported time log against the same log with its updates applied."""
    old_df = read_table(spark, data_dir, "time_entries")
    updates = read_table(spark, data_dir, "entry_updates").filter(
        changes.has_entry_key()
    )
    latest_changes = materialize(changes.get_latest_changes(updates, _KEY_COLUMNS))
    new_df = changes.apply_changes(
        changes.export_to_changes(old_df), latest_changes, _KEY_COLUMNS
    )
    return compare_exports(old_df, new_df, new_folder_path(spark, "export_changes"))


def _select_export_fields(export_df: DataFrame, **extra_columns: Column) -> DataFrame:
    fields = (parsing.text(col(name)).alias(name) for name in ENTRY_FIELDS)
    return export_df.select(
        *fields, *(column.alias(name) for name, column in extra_columns.items())
    )


def _summarize_entries(diff_df: DataFrame) -> DataFrame:
    """Return the change kind, row counts and changed fields for each entry.

    Values are exploded to one per row, because the null-id entry can have any number of them.
    """
    exploded_df = diff_df.select(
        *_KEY_COLUMNS,
        "is_new",
        posexplode(array(*_VALUE_COLUMNS)).alias("field", "value"),
    )
    value_counts = exploded_df.groupBy(*_KEY_COLUMNS, "field", "value").agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    changed_field_bit = expr("if(old = 0 OR new = 0, shiftleft(1, field), 0)")
    entry_stats = value_counts.groupBy(*_KEY_COLUMNS).agg(
        *(
            expr(f"sum({side}) FILTER (WHERE field = 0) {side}_rows")
            for side in ("old", "new")
        ),
        bit_or(changed_field_bit).alias("fields"),
    )
    change_kind = when(col("old_rows") == 0, "added").when(
        col("new_rows") == 0, "removed"
    )
    changed_fields = (
        when(getbit("fields", lit(i)) == 1, name)
        for i, name in enumerate(_VALUE_COLUMNS)
    )
    return entry_stats.select(
        *_KEY_COLUMNS,
        change_kind.otherwise("changed").alias("change_kind"),
        "old_rows",
        "new_rows",
        when(change_kind.isNull(), concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
    )
