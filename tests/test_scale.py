"""Tests for the physical plan properties that determine how jobs scale on a large cluster."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from makeready.operators import joins
from makeready.operators.joins import GROUP_ROWS, lookup, salted_join
from makeready.plans import audits, machines, reports
from makeready.sources.layouts import ENTRY_FIELDS, PLAN_FIELDS
from makeready.sources.stored import StoredTable
from makeready.workspace import (
    materialize,
    scratch_scope,
    get_shared_folder,
    run_concurrently,
)
from tests.support import assert_rows_equal, make_df, noting_writes, session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one hot key."""
    return spark.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )


def test_salted_join_distributes_hot_key_without_aqe(spark, skewed):
    lookup_df = skewed.groupBy("key").agg(count("*").alias(GROUP_ROWS))
    with session_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(skewed, lookup_df, ["key"], ["id"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 0.4 * 200_000


def test_salted_join_replicates_lookup_rows_only_for_hottest_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "_SALTED_KEYS", 1)
    monkeypatch.setattr(joins, "_lookup_by_salt", lambda df, lookup_df, keys: lookup_df)
    lookup_df = make_df(spark, f"key int, {GROUP_ROWS} bigint", [(1, 9000), (2, 8000)])
    assert_rows_equal(
        salted_join(lookup_df, lookup_df, ["key"], ["key"]), [(1, 4), (2, 0)]
    )


def test_anti_join_distributes_null_keys_across_partitions(spark):
    df = spark.range(20_000).selectExpr("id AS seq", "if(id % 2 = 0, NULL, id) AS key")
    with session_settings(spark, NO_BROADCAST_CONF):
        unmatched_df = joins.anti_join(df, df.filter("seq < 100"), ["key"], "seq")
        partition_sizes = [
            size
            for _, size in unmatched_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 19_950 and max(partition_sizes) < 0.3 * 20_000


def test_shift_report_from_files_materializes_only_required_columns(spark, small_data):
    with noting_writes() as written_dfs:
        reports.shift_report_from_files(spark, small_data)
    export_fields = {*ENTRY_FIELDS, *PLAN_FIELDS}
    written_fields = [
        export_fields & set(df.columns)
        for df in written_dfs
        if "record_id" in df.columns
    ]
    assert sorted(map(len, written_fields)) == [5, 11]


def test_entry_disposition_scans_raw_entries_twice(spark, small_data):
    with noting_writes() as written_dfs:
        written_dfs.append(audits.entry_disposition(spark, small_data))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        query_plans = "".join(
            df._jdf.queryExecution().sparkPlan().toString() for df in written_dfs
        )
    assert query_plans.count("time_entries.parquet") == 2


def test_aqe_splits_skewed_partitions_in_lookup_against_aggregate(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        joined_df = lookup(
            skewed, skewed.groupBy("key").agg(F.max("id").alias("top")), ["key"]
        )
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.sum(col("top") - col("id")))
        )


def test_press_slices_prunes_columns_pushes_down_filters_and_avoids_python_udfs(
    spark, small_data
):
    with session_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        query_plan = get_executed_plan(reports.press_slices(spark, small_data))
    read_schemas = re.findall(r"ReadSchema: struct<(.*?)>", query_plan)
    assert sorted(len(schema.split(",")) for schema in read_schemas) == [3, 5, 11]
    assert "EqualTo(status,Concluído)" in query_plan
    assert not re.search("Python|Window|CartesianProduct|NestedLoop", query_plan)


def test_filter_on_parsed_timestamps_does_not_repeat_parsing(spark, small_data):
    query_plan = get_executed_plan(machines.shift_time_usage(spark, small_data))
    assert len(re.findall(r"RLIKE\(end_ts", query_plan)) == 1


def test_table_without_snapshot_avoids_nested_loop_join(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint", ("id",))
    keys_df = materialize(spark.range(5))
    for expected_count in (0, 5):
        matched_df = table.rows_for(keys_df)
        assert (
            "NestedLoop"
            not in matched_df._jdf.queryExecution().executedPlan().toString()
        )
        assert matched_df.count() == expected_count
        table.merge(keys_df)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dfs = run_concurrently(spark, *[lambda: materialize(spark.range(3))] * 2)
        files = [
            Path(urlparse(file).path) for df in scoped_dfs for file in df.inputFiles()
        ]
        shared_dir = urlparse(get_shared_folder(spark)).path
        assert files and all(
            file.exists() and file.is_relative_to(shared_dir) for file in files
        )
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
