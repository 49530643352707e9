"""Streaming jobs match the batch results regardless of arrival order or restarts."""

import os
from pathlib import Path

import pytest

from makeready.plans.inputs import load_plans
from makeready.rules import IDLE
from makeready.sources.tables import read_table, stream_table
from makeready.streaming.batches import (
    run_available_now,
    clone_session_with_state_partitions,
)
from makeready.streaming.completed_work import ChangesAfterCompletion
from makeready.streaming.entry_files import EntryLoader
from makeready.streaming.live_machines import IdleEpisodes
from makeready.streaming.live_report import LiveShiftReport
from makeready.streaming.overruns import OverrunAlerts
from makeready.streaming.totals import CorrectedHours
from tests import worked_example
from tests.support import (
    assert_rows_equal,
    at,
    run_reference_sql,
    corrupt_parquet_files,
    entry,
    plan,
    raw,
    update,
)

IN_ORDER_BATCH_FILTERS = ("src_seq < 4000", "src_seq >= 4000")
INTERLEAVED_BATCH_FILTERS = ("src_seq % 2 = 0", "src_seq % 2 != 0")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends rows to a raw table and reads the table as a stream."""

    def append_and_stream(table, rows):
        rows = raw(spark, table, rows) if isinstance(rows, list) else rows
        rows.write.parquet(f"{tmp_path}/{table}.parquet", mode="append")
        return stream_table(spark, str(tmp_path), table)

    return append_and_stream


def delete_last_checkpoint_commit(job_dir):
    """Simulate a crash after the job's writes finish but before Spark commits the micro-batch."""
    for commits_dir in Path(job_dir).glob("*progress/commits"):
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()


def test_corrections_are_idempotent_and_ignore_stale_updates(
    spark, odd_data, folder, arrive
):
    updates_df = read_table(spark, odd_data, "entry_updates")
    for batch_filter in ("update_seq >= 60", "update_seq < 80"):
        job = CorrectedHours(spark, folder)
        job.load(read_table(spark, odd_data, "time_entries"))
        stream = arrive("entry_updates", updates_df.filter(batch_filter))
        run_available_now(job.follow(stream))
    delete_last_checkpoint_commit(folder)
    run_available_now(job.follow(stream))
    assert_rows_equal(job.read(), run_reference_sql("stream_corrected_hours", odd_data))


def test_late_idle_entry_merges_two_episodes(spark, folder, arrive):
    def make_idle_entry(start, end):
        return entry(entry_type=IDLE, start_ts=at(start), end_ts=at(end))

    job = IdleEpisodes(spark, folder)
    run_available_now(
        job.follow(
            arrive(
                "time_entries",
                [
                    make_idle_entry(0, 10),
                    make_idle_entry(128, 140),
                    make_idle_entry(200, 210),
                ],
            )
        )
    )
    assert job.read().count() == 3
    run_available_now(job.follow(arrive("time_entries", [make_idle_entry(69, 69)])))
    assert_rows_equal(job.read().select("stops", "idle_h"), [(3, 3.0), (1, 1.0)])


def test_overrun_alert_fires_once_and_only_above_cap(spark, folder, arrive):
    rows = [
        entry(order_id="000001", planned_qty="5", produced_qty="6"),
        entry(order_id="000002", planned_qty="100", produced_qty="110"),
        entry(order_id="000002", planned_qty="100", produced_qty="110"),
        entry(
            order_id="000002",
            planned_qty=None,
            produced_qty="1",
            employee="Bia",
            src_seq=4,
        ),
        entry(order_id="000001", planned_qty="5", produced_qty="60", src_seq=5),
    ]
    alerts = OverrunAlerts(spark, folder)
    for batch in (rows[:3], rows[3:]):
        run_available_now(alerts.follow(arrive("time_entries", batch)))
    assert_rows_equal(alerts.read(), [("000001", 1, 5, 6), ("000002", 4, 100, 111)])


@pytest.mark.parametrize("kind", [LiveShiftReport, OverrunAlerts])
def test_micro_batch_skips_files_of_unaffected_orders(
    spark, shop, folder, arrive, kind
):
    def make_entry(n, **fields):
        return entry(
            order_id=f"10000{n}", machine=f"P{n}", end_ts=at(60, 31 * n), **fields
        )

    data_dir = shop(production_plans=[plan(order_id=f"10000{n}") for n in range(4)])
    job = kind(
        load_plans(spark, data_dir) if kind is LiveShiftReport else spark,
        folder,
        buckets=101,
    )
    run_available_now(
        job.follow(arrive("time_entries", [make_entry(n) for n in range(4)]))
    )
    affected_keys = {"order_id": "100002", "machine": "P2", "Nome do Equipamento": "P2"}
    assert corrupt_parquet_files(folder, unless=affected_keys) >= 3
    run_available_now(
        job.follow(
            arrive("time_entries", [make_entry(2, produced_qty="2.000", src_seq=9)])
        )
    )
    if kind is OverrunAlerts:
        assert job.read().collect() == [("100002", 9, 1000, 2000)]
    else:
        may_df = spark.read.parquet(f"{folder}/aggregate_data/month_start=2024-05-01")
        assert may_df.select("Hora Ouro").collect() == [(3.2,)]


def test_only_standing_orders_are_replicated_across_salt_buckets(spark, folder, arrive):
    completions = [update(n, plan(order_id=f"10000{n}")) for n in range(4)]
    streams = arrive("entry_updates", []), arrive("plan_updates", completions)
    job = ChangesAfterCompletion(spark, folder, standing_orders=["100002"], lanes=5)
    query = job.follow(*streams).trigger(availableNow=True).start()
    query.awaitTermination()
    state_row_counts = {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }
    assert state_row_counts["symmetricHashJoin"] == 2 * (3 + 5)


def test_sets_state_partitions_without_modifying_original_session(spark):
    cloned_session = clone_session_with_state_partitions(spark, 11)
    timezone_key = "spark.sql.session.timeZone"
    partition_counts = [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, cloned_session)
    ]
    assert partition_counts == ["4", "11"] and cloned_session.conf.get(
        timezone_key
    ) == spark.conf.get(timezone_key)


@pytest.mark.parametrize("standing", [[], ["100001"]])
def test_changes_join_with_late_arriving_completions(spark, folder, arrive, standing):
    week_minutes = 7 * 24 * 60
    entry_updates = [
        update(n, entry(), minutes=offset)
        for n, offset in enumerate([0, 1, week_minutes, week_minutes + 0.01])
    ]
    completions = [
        update(1, plan()),
        update(2, plan(), void=True),
        update(3, plan(stage=None)),
    ]
    job = ChangesAfterCompletion(spark, folder, standing)
    for plan_updates in ([], completions * 2):
        run_available_now(
            job.follow(
                arrive("entry_updates", entry_updates),
                arrive("plan_updates", plan_updates),
            )
        )
    delete_last_checkpoint_commit(folder)
    run_available_now(
        job.follow(arrive("entry_updates", []), arrive("plan_updates", completions))
    )
    assert_rows_equal(job.read().select("plan_seq", "entry_seq"), [(1, 1), (1, 2)])


def test_loads_each_file_exactly_once_regardless_of_age(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    loader = EntryLoader(spark, folder)
    (input_dir / "new.txt").write_text(
        worked_example.TIME_ENTRIES_CSV + "," * 18, encoding="utf-8"
    )
    run_available_now(loader.follow(str(input_dir)))
    delete_last_checkpoint_commit(folder)
    (input_dir / "old.txt").write_text(
        worked_example.TIME_ENTRIES_CSV * 2, encoding="utf-8"
    )
    os.utime(input_dir / "old.txt", (1e9, 1e9))
    run_available_now(loader.follow(str(input_dir)))
    assert_rows_equal(
        loader.read().groupBy("file_name").count(), [("new.txt", 20), ("old.txt", 40)]
    )
    rejection_counts_df = loader.rejected().groupBy("reason").count()
    assert_rows_equal(
        rejection_counts_df, [("invalid_keys", 6), ("too_many_fields", 1)]
    )
