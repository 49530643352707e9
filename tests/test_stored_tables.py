from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from makeready.sources.folders import Folder
from makeready.sources.stored import REMOVED, StoredTable
from tests.support import assert_rows_equal, corrupt_parquet_files, make_df

SCHEMA = "key string, value int, part int"


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "table"), SCHEMA, ("key",), ("key",), buckets=64
    )
    table.replace(
        make_df(spark, SCHEMA, [("a", 1, 0), ("a", 2, 0), ("b", 3, 1), (None, 4, 1)])
    )
    return table


def make_changes_df(table, *rows):
    return make_df(table.spark, f"{SCHEMA}, {REMOVED} boolean", rows)


def test_folder_listing_handles_special_characters(spark, tmp_path):
    folder = Folder(spark, f"{tmp_path}/a, b [1] 5%/")
    assert folder.names() == []
    folder.create()
    assert folder.names() == []
    for name in ("x, y]", "z"):
        Path(folder.path, name).touch()
    assert sorted(folder.names()) == ["x, y]", "z"]


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "none"), SCHEMA)
    assert not table.exists()
    assert (table.read().columns, table.read().count()) == (["key", "value", "part"], 0)


def test_merge_upserts_deletes_and_reinserts_rows(table):
    table.merge(
        make_changes_df(
            table, ("a", 5, 0, False), ("b", 0, 1, True), (None, 0, 1, True)
        )
    )
    assert_rows_equal(table.read(), [("a", 5, 0)])
    table.merge(
        make_changes_df(
            table, ("a", 0, 0, True), (None, 6, 1, False), ("c", None, 2, False)
        )
    )
    assert_rows_equal(table.read(), [(None, 6, 1), ("c", None, 2)])


def test_failed_or_uncommitted_write_is_not_visible(spark, table):
    before = table.read().collect()
    failing_expr = "if(id = 3, raise_error('made-up failure'), 1) AS value"
    failing_df = spark.range(4).selectExpr(
        "string(id) AS key", failing_expr, "0 AS part"
    )
    with pytest.raises(SparkRuntimeException):
        table.merge(failing_df)
    table.replace(make_df(spark, SCHEMA, [("half", 0, 0)]))
    Path(table.path, table.versions.latest(), "_committed.json").unlink()
    assert_rows_equal(table.read(), before)
    table.replace(make_df(spark, SCHEMA, [("whole", 0, 0)]))
    assert_rows_equal(table.read(), [("whole", 0, 0)])


def test_retried_step_reads_same_snapshot_and_replaces_previous_attempt(table):
    table_at_step = table.at(1)
    before = table.read().collect()
    table_at_step.merge(make_changes_df(table, ("first try", 0, 0, False)))
    assert_rows_equal(table_at_step.read(), before)
    table_at_step.merge(make_changes_df(table, ("second try", 0, 0, False)))
    assert_rows_equal(table.read(), [*before, ("second try", 0, 0)])
    with pytest.raises(ValueError, match="already past"):
        table.at(0).merge(make_changes_df(table))


def test_exchange_writes_only_changed_rows(spark, table):
    old_df = table.rows_for(make_df(spark, "part int", [(1,)]))
    changes_df = table.exchange(
        old_df, make_df(spark, SCHEMA, [(None, 4, 1), ("c", 9, 1)])
    )
    assert_rows_equal(changes_df, [("b", 3, 1, True), ("c", 9, 1, False)])
    assert_rows_equal(
        table.read(), [("a", 1, 0), ("a", 2, 0), (None, 4, 1), ("c", 9, 1)]
    )


def test_lookup_prunes_snapshots_and_patches_of_other_buckets(spark, table):
    table.merge(make_changes_df(table, ("a", 5, 0, False), ("b", 6, 1, False)))
    assert corrupt_parquet_files(table.path, unless={"key": "b"}) == 3
    assert_rows_equal(
        table.rows_for(make_df(spark, "key string", [("b",)])), [("b", 6, 1)]
    )


def test_reopened_table_keeps_original_bucket_count(spark, table):
    reopened = replace(table, buckets=3)
    reopened.merge(make_changes_df(table, ("a", 5, 0, False)))
    matched_df = reopened.rows_for(make_df(spark, "key string", ["a", "b"]))
    assert_rows_equal(matched_df, [("a", 5, 0), ("b", 3, 1)])


def test_compacts_only_buckets_over_patch_limit_and_does_not_delete_expired_folders(
    spark, table
):
    table = replace(table, max_patches=2)
    corrupt_parquet_files(table.path, unless={"key": "a"})
    for value in range(4):
        table.merge(make_changes_df(table, ("a", value, 0, False)))
    assert_rows_equal(
        table.rows_for(make_df(spark, "key string", ["a"])), [("a", 3, 0)]
    )
    assert sorted(map(len, table.versions.note()["folders"].values())) == [1, 1, 2]
    assert [int(Path(folder).name[:10]) for folder in table.expired()] == [1, 2]
    assert all(Path(folder).exists() for folder in table.expired())
