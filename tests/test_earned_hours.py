"""Tests for the earned-hours allocation and its reports, using hand-computed expected values."""

import pytest

from makeready.operators.allocation import earned_hours
from makeready.operators.preparation import UnreadableFieldError
from makeready.operators.rollups import build_daily_rollup, build_machine_report
from makeready.plans import audits, reports
from makeready.plans.inputs import load_detail, load_entries, load_plans
from makeready.rules import SETUP, ShopRules
from makeready.sources.files import rejected_lines
from makeready.sources.published import FolderStore, read_sorted_report
from makeready.sources.tables import read_table
from tests import worked_example
from tests.support import assert_rows_equal, entry, plan, raw
from tests.worked_example import FEB_1, JAN_30, JAN_31, EXPECTED_SHIFT_REPORT


def test_detail_matches_worked_example(spark, example_data):
    detail_df = reports.earned_hours_detail(spark, example_data).select(
        "order_id",
        "employee",
        "machine",
        "setup_h",
        "run_h",
        "capped_qty",
        "adjusted_run_h",
        "earned_setup_h",
        "earned_run_h",
        "earned_h",
        "target_h",
    )
    expected = [
        ("100001", "Ana", "PRESS-A", 0.5, 3.5, 9000.0, 3.6, 1.0, 3.6, 4.6, 5.0),
        ("100002A", "Bruno", "PRESS-A", 1.5, 2.0, 2200.0, 6.6, 1.5, 2.2, 3.7, 3.5),
        ("100002A", "Carla", "PRESS-A", 0.5, 4.0, 2200.0, 6.6, 0.5, 4.4, 4.9, 4.5),
        ("100003", "Ana", "PRESS-A", 0.0, 0.58, 500.0, 2.0, 0.75, 2.0, 2.75, None),
        ("100004", "Ana", "PRESS-A", 0.0, 0.5, 300.0, 1.0, None, 0.333, 0.333, None),
        ("100004", "Bruno", "PRESS-A", 0.0, 1.0, 300.0, 1.0, None, 0.667, 0.667, None),
        ("100005", "Davi", "PRESS-B", 0.5, 1.0, 100.0, 3.0, 0.5, 3.0, 3.5, 3.5),
    ]
    assert_rows_equal(detail_df, expected, tolerance=0)


def test_shift_report_is_sorted(spark, example_data):
    assert (
        reports.shift_report_refresh(spark, example_data).collect()
        == EXPECTED_SHIFT_REPORT
    )


def test_shift_report_from_text_files(spark, tmp_path):
    lines = worked_example.TIME_ENTRIES_CSV.splitlines(keepends=True)
    malformed_line = lines[1].strip() + ",,,,,"
    (tmp_path / "logs").mkdir()
    # Split one slice across both files, so its machine must come from the earlier file.
    (tmp_path / "logs/b.txt").write_text(
        "".join(lines[5:]) + malformed_line, encoding="utf-8"
    )
    (tmp_path / "logs/a.txt").write_text("".join(lines[:5]), encoding="utf-8")
    (tmp_path / "plan.txt").write_text(
        worked_example.PLAN_FILE_CONTENT, encoding="latin-1"
    )
    store = FolderStore(spark, str(tmp_path))
    reports.refresh_report_from_files(
        spark, f"{tmp_path}/logs", f"{tmp_path}/plan.txt", store, f"{tmp_path}/rejected"
    )
    assert read_sorted_report(store).collect() == EXPECTED_SHIFT_REPORT
    rejected_df = rejected_lines(spark, f"{tmp_path}/rejected/entries").read()
    assert rejected_df.collect() == [("b.txt", malformed_line)]


def test_machine_report_matches_report_built_from_employee_rollup(spark, example_data):
    expected = [
        (JAN_30, "PRESS-A", 4.6, 4.6, 5.0, 5.0),
        (JAN_31, "PRESS-A", 11.35, 15.95, 8.0, 13.0),
        (FEB_1, "PRESS-A", 1.0, 1.0, 0.0, 0.0),
        (FEB_1, "PRESS-B", 3.5, 3.5, 3.5, 3.5),
    ]
    assert reports.machine_report(spark, example_data).collect() == expected
    rollup_df = build_daily_rollup(
        reports.earned_hours_by_duration(spark, example_data), "employee"
    )
    assert_rows_equal(build_machine_report(rollup_df), expected, tolerance=0)


def test_dropped_rows_are_labelled_with_rejection_reason(spark, example_data):
    dropped_df = audits.entry_disposition(spark, example_data).filter(
        "outcome != 'counted'"
    )
    assert dict(dropped_df.collect()) == {
        4: "idle",
        9: "other_stage",
        16: "no_output",
        17: "no_completed_plan",
        18: "bad_order_id",
        19: "missing_key",
        20: "no_end_time",
        21: "no_employee",
        22: "other_stage",
    }


def test_dropped_rows_are_quarantined_with_their_raw_fields(
    spark, example_data, tmp_path
):
    raw_df = read_table(spark, example_data, "time_entries")
    outcomes_df = audits.with_outcome(raw_df, load_plans(spark, example_data))
    stored_df = audits.write_outcomes(outcomes_df, str(tmp_path))
    quarantined_df = stored_df.filter(stored_df.outcome != audits.COUNTED)
    assert_rows_equal(
        quarantined_df.drop("outcome"),
        raw_df.filter("src_seq IN (4, 9) OR src_seq > 15"),
    )


def test_strict_refresh_fails_on_invalid_unused_plan_row_without_publishing(
    spark, tmp_path
):
    entries_df = raw(spark, "time_entries", [entry()])
    plans_df = raw(
        spark, "production_plans", [plan(), plan(status="Aberto", unit_cost="?")]
    )
    store = FolderStore(spark, str(tmp_path))
    with pytest.raises(UnreadableFieldError, match="unit_cost"):
        reports.refresh_report(entries_df, plans_df, store, strict=True)
    assert not any(tmp_path.iterdir())


def test_missing_values_affect_only_their_own_slice(spark, shop):
    entries = [
        entry(order_id="000001", planned_qty=None),
        entry(order_id="000002", planned_qty="0"),
        entry(order_id="000003", machine=None, start_ts=None),
        *(entry(order_id="000004", machine=name) for name in (None, "B", "A")),
    ]
    plans = [plan(order_id=f"00000{number}") for number in range(1, 5)]
    detail_df = load_detail(spark, shop(time_entries=entries, production_plans=plans))
    assert_rows_equal(
        detail_df.select(
            "order_id", "machine", "shift", "capped_qty", "adjusted_run_h", "earned_h"
        ),
        [
            ("000001", "PRESS-A", "1 Turno", None, None, 1.0),
            ("000002", "PRESS-A", "1 Turno", 0.0, None, 1.0),
            ("000003", None, "Sem Registro", 1000.0, 2.0, 3.0),
            ("000004", "B", "1 Turno", 1000.0, 2.0, 3.0),
        ],
    )


def test_overflowing_quantities_are_capped_without_failing_job(spark, shop):
    entries = [
        entry(employee=name, produced_qty=str(2**63 - 1)) for name in ("Ana", "Bia")
    ]
    detail_df = load_detail(
        spark, shop(time_entries=entries, production_plans=[plan()])
    )
    assert_rows_equal(
        detail_df.select("order_produced_qty", "earned_run_h"), [(None, 1.1)] * 2
    )


def test_order_with_many_slices_allocates_planned_hours_once(spark, shop):
    employees = [f"worker {number}" for number in range(5000)]
    variants = ({"entry_type": SETUP, "produced_qty": "0"}, {"produced_qty": "1"})
    entries = [
        entry(employee=name, stage="301", **variant)
        for name in employees
        for variant in variants
    ]
    plans = [plan(stage="301", plan_setup_h="500", plan_run_h="1.000")]
    data_dir = shop(time_entries=entries, production_plans=plans)
    rules = ShopRules(press_stage=301, overrun_cap=1.5)
    detail_df = earned_hours(
        load_entries(spark, data_dir), load_plans(spark, data_dir), rules
    )
    totals = detail_df.selectExpr("count(*)", "sum(earned_h)", "sum(target_h)").first()
    assert tuple(totals) == pytest.approx((5000, 500 + 1500, 500 + 1000))
