"""Stored results do not depend on how updates are batched, replayed or interrupted."""

from datetime import date
from pathlib import Path

import pytest

from makeready.plans.corrections import load_corrections, rebuild_month
from makeready.plans.export_changes import apply_export_changes, compare_exports
from makeready.plans.incremental import IncrementalReport
from makeready.plans.reports import refresh_report
from makeready.plans.status_history import StatusHistory
from makeready.plans.upserts import StoredLog, StoredPlan
from makeready.sources.published import FolderStore, read_sorted_report
from makeready.sources.tables import read_table
from tests import worked_example
from tests.stops import stop_before_merging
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
from tests.worked_example import FEB_1, EXPECTED_SHIFT_REPORT

# Overlapping batch filters, applied newest first to simulate out-of-order and duplicate updates.
NEWER = "update_seq >= 35"
OLDER = "update_seq < 50"


def read_source_tables(spark, data_dir):
    return read_table(spark, data_dir, "time_entries"), read_table(
        spark, data_dir, "production_plans"
    )


@pytest.mark.parametrize(
    ("kind", "export", "feed", "result"),
    [
        (StoredLog, "time_entries", "entry_updates", "upsert_entries"),
        (StoredPlan, "production_plans", "plan_updates", "upsert_plans"),
    ],
)
def test_upserts_handle_out_of_order_updates(
    spark, odd_data, tmp_path, kind, export, feed, result
):
    kind(spark, str(tmp_path)).load(read_table(spark, odd_data, export))
    for batch_filter in (NEWER, OLDER):
        kind(spark, str(tmp_path)).apply(
            read_table(spark, odd_data, feed).filter(batch_filter)
        )
    assert_rows_equal(
        kind(spark, str(tmp_path)).read(), run_reference_sql(result, odd_data)
    )


def test_tombstone_overrides_stale_updates_and_missing_ids_are_rejected_once(
    spark, tmp_path
):
    log = StoredLog(spark, str(tmp_path))
    log.load(
        raw(
            spark,
            "time_entries",
            [entry(entry_id=entry_id) for entry_id in ("1", "1", "NA")],
        )
    )
    missing_id_update = update(9, entry(entry_id="NA"))
    for change in (
        update(5, entry(entry_id="1"), void=True),
        update(4, entry(entry_id="1")),
    ):
        log.apply(
            raw(spark, "entry_updates", [change, missing_id_update, missing_id_update])
        )
    assert log.read().select("origin", "seq", "entry_id").collect() == [
        ("export", 3, "NA")
    ]
    assert log.rejected.read().select("update_seq").collect() == [(9,)]


def test_reassigning_entry_rewrites_only_rows_of_old_and_new_orders(
    spark, example_data, tmp_path
):
    report = IncrementalReport(spark, str(tmp_path))
    report.load(*read_source_tables(spark, example_data))
    reassigned_entry = worked_example.build_source_tables()["time_entries"][14] | {
        "order_id": "100006"
    }
    report.apply(
        raw(spark, "entry_updates", [update(1, reassigned_entry)]),
        raw(spark, "plan_updates", []),
    )
    recomputed_row = (FEB_1, "PRESS-B", "2 Turno", 2.0, 2.0, 2.0, 2.0)
    assert read_sorted_report(report.store).collect() == [
        *EXPECTED_SHIFT_REPORT[:-1],
        recomputed_row,
    ]
    assert report.store.outlet.versions.note() == {
        "replaces": ["/month_start=2024-02-01"]
    }


def test_update_skips_files_of_unaffected_orders_entries_and_months(spark, tmp_path):
    def make_entry(n, **fields):
        keys = {"entry_id": str(n), "order_id": f"10000{n}", "machine": f"P{n}"}
        return entry(**keys, start_ts=at(0, 31 * n), end_ts=at(60, 31 * n), **fields)

    def apply_entry_updates(*updates):
        report.apply(
            raw(spark, "entry_updates", updates), raw(spark, "plan_updates", [])
        )

    report = IncrementalReport(spark, str(tmp_path), buckets=101)
    plans_df = raw(
        spark, "production_plans", [plan(order_id=f"10000{n}") for n in range(4)]
    )
    report.load(raw(spark, "time_entries", [make_entry(n) for n in range(4)]), plans_df)
    apply_entry_updates(
        *(update(n, make_entry(n, produced_qty="900")) for n in range(4))
    )
    affected_keys = {"order_id": "100002", "machine": "P2", "Nome do Equipamento": "P2"}
    assert corrupt_parquet_files(tmp_path, unless=affected_keys) >= 30
    apply_entry_updates(update(9, make_entry(2, produced_qty="500")))
    may_df = report.store.read().filter("month_start = '2024-05-01'")
    assert may_df.select("machine", "earned_h").collect() == [("P2", 2.0)]


def test_status_update_skips_files_of_unaffected_orders(spark, tmp_path):
    plans = [plan(order_id=f"10000{n}") for n in range(4)]
    history = StatusHistory(spark, str(tmp_path), buckets=101)
    history.load(raw(spark, "production_plans", plans))
    history.apply(
        raw(
            spark, "plan_updates", [update(*row, void=True) for row in enumerate(plans)]
        )
    )
    assert corrupt_parquet_files(tmp_path, unless={"order_id": "100002"}) == 12
    history.apply(raw(spark, "plan_updates", [update(9, plans[2])]))
    versions_df = history.table.rows_for(
        raw(spark, "production_plans", plans[2:3]).select("order_id")
    )
    assert_rows_equal(
        versions_df.select("version_no", "voided"), [(1, False), (2, True), (3, False)]
    )


def test_applying_diff_to_old_export_reproduces_new_export(spark, tmp_path):
    def make_export(*rows):
        fields = ("entry_id", "employee", "spent_h")
        return raw(
            spark, "time_entries", [entry(**dict(zip(fields, row))) for row in rows]
        )

    old_df = make_export(
        "1A1", "1B2", "2A1", "3A1", "4A1", "4B2", ("5", "NA"), ("NA", "A", "1")
    )
    new_df = make_export(
        "1B2", "1A1", "2A1", "2A1", "4A2", "4B1", ("5", None), "6A1", (None, "B", "2")
    )
    expected = [
        ("2", "changed", 1, 2, ""),
        ("3", "removed", 1, 0, None),
        ("4", "changed", 2, 2, ""),
        ("6", "added", 0, 1, None),
        (None, "changed", 1, 1, "employee,spent_h"),
    ]
    assert_rows_equal(compare_exports(old_df, new_df, f"{tmp_path}/changes"), expected)
    rebuilt_df = apply_export_changes(old_df, spark.read.parquet(f"{tmp_path}/changes"))
    assert_rows_equal(rebuilt_df, new_df.drop("src_seq"))


def test_backfill_leaves_other_month_partitions_unchanged(spark, shop, tmp_path):
    reopened_plans = [
        plan(order_id=order_id, status="Aberto") for order_id in ("100001", "100004")
    ]
    plan_updates = [update(seq, row) for seq, row in enumerate(reopened_plans)]
    data_dir = shop(**worked_example.build_source_tables(), plan_updates=plan_updates)
    store = FolderStore(spark, str(tmp_path))
    refresh_report(*read_source_tables(spark, data_dir), store)
    january_files = {
        file: file.read_bytes() for file in tmp_path.rglob("*=2024-01-01/*.parquet")
    }
    corrections = load_corrections(spark, data_dir)
    for _ in range(2):
        rebuild_month(
            store, corrections.entries(), corrections.plans(), date(2024, 2, 20)
        )
        assert (
            read_sorted_report(store).collect()
            == EXPECTED_SHIFT_REPORT[:4] + EXPECTED_SHIFT_REPORT[-1:]
        )
    assert january_files and all(
        Path(file).read_bytes() == content for file, content in january_files.items()
    )


def test_status_history_handles_interrupted_merge_and_late_updates(
    spark, odd_data, tmp_path
):
    updates_df = read_table(spark, odd_data, "plan_updates")
    history = StatusHistory(spark, str(tmp_path))
    history.load(read_table(spark, odd_data, "production_plans"))
    with stop_before_merging("plan_status_history"):
        history.apply(updates_df.filter(NEWER))
    for batch_filter in (NEWER, OLDER, "true"):
        history.apply(updates_df.filter(batch_filter))
    assert_rows_equal(
        history.table.read(), run_reference_sql("plan_status_history", odd_data)
    )
