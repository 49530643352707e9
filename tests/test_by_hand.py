"""Boundary tests for each job's rules, with hand-computed expected results.

The default entry is a one-hour run starting at 08:00 on Monday 4 March 2024. On its own, it earns
all three hours of the default plan row, but has no target because it logs no setup time.
Employee names are fictional.
"""

from datetime import date, datetime, timedelta

import pytest

from makeready.cli import get_batch_jobs
from makeready.rules import COMPLETED, IDLE, NO_SHIFT, OPEN, SETUP
from tests.support import assert_rows_equal, at, entry, plan, update

MARCH = date(2024, 3, 1)
PRESS = "PRESS-A"
FIRST = "1 Turno"


@pytest.fixture
def run(spark, shop):
    def run_job(name, entries=(), plans=(), **tables):
        return get_batch_jobs()[name](
            spark, shop(time_entries=entries, production_plans=plans, **tables)
        )

    return run_job


def day(days=0):
    return date(2024, 3, 4) + timedelta(days)


def moment(minutes):
    return datetime(2024, 3, 4, 8) + timedelta(minutes=minutes)


def order(number):
    return f"{number:06}"


def span(start, end, **overrides):
    return entry(start_ts=at(start), end_ts=at(end), **overrides)


def jobs(*specs):
    """Build entries and plans for orders that each log one setup hour and one run hour.

    Each spec is a tuple of (day offset, earned hours, entry field overrides).
    """
    entries, plans = [], []
    for number, (days, hours, overrides) in enumerate(specs):
        run_entry = entry(
            order_id=order(number),
            start_ts=at(0, days),
            end_ts=at(60, days),
            **overrides,
        )
        entries += [run_entry, run_entry | {"entry_type": SETUP}]
        plans.append(plan(order_id=order(number), plan_run_h=str(hours - 1)))
    return entries, plans


def test_subtotals_distinguish_rollup_rows_from_null_machine(run):
    totals_df = run(
        "attainment_subtotals", *jobs((0, 3, {}), (1, 5, {"machine": None}))
    )
    assert totals_df.count() == 12
    expected = [
        (5, None, PRESS, None, 1, 3.0, 3.0, 2.0, 1.0, 1.5),
        (5, None, None, None, 1, 5.0, 5.0, 2.0, 1.0, 2.5),
        (7, None, None, None, 2, 8.0, 8.0, 4.0, 1.0, 2.0),
    ]
    assert_rows_equal(totals_df.filter("rolled_up IN (5, 7)"), expected)


def test_dense_month_to_date_fills_leap_february_and_resets_monthly(run):
    daily_df = run("dense_month_to_date", *jobs((-5, 3, {}), (-2, 5, {}))).orderBy(
        "business_date"
    )
    rows = daily_df.collect()
    assert [row.earned_mtd_h for row in rows] == [0] * 27 + [3, 3] + [0] + [5] * 30
    assert [row.business_date for row in rows if row.worked or row.earned_h] == [
        day(-5),
        day(-2),
    ]


def test_rolling_windows_cover_exactly_7_and_28_days(run):
    specs = [(0, 2, {}), (6, 4, {}), (7, 8, {}), (27, 16, {}), (28, 32, {})]
    rolling_df = run("rolling_attainment", *jobs(*specs)).orderBy("business_date")
    expected = [(2, 2), (6, 6), (12, 14), (16, 30), (48, 60)]
    assert rolling_df.select("earned_7d_h", "earned_28d_h").collect() == expected


def test_month_to_date_comparison_uses_full_total_of_shorter_prior_month(run):
    specs = [
        (-366, 2, {}),
        (-29, 4, {}),
        (-4, 8, {}),
        (-1, 3, {}),
        (0, 3, {}),
        (27, 3, {}),
    ]
    comparison_df = run("month_to_date_comparison", *jobs(*specs)).drop("machine")
    expected = [
        (date(2023, 3, 4), 2.0, None, None),
        (date(2024, 2, 4), 4.0, None, None),
        (date(2024, 2, 29), 12.0, None, None),
        (date(2024, 3, 3), 3.0, 0.0, 0.0),
        (date(2024, 3, 4), 6.0, 4.0, 2.0),
        (date(2024, 3, 31), 9.0, 12.0, 2.0),
    ]
    assert_rows_equal(comparison_df, expected)


def test_efficiency_corrects_for_duplicate_plans_and_interpolates_percentiles(run):
    entries, plans = jobs((0, 2, {}), (0, 4, {}), (0, 10, {}), (0, 9, {"spent_h": "0"}))
    result = run(
        "order_type_efficiency", entries, [*plans, plans[0] | {"order_type": "later"}]
    )
    assert_rows_equal(result, [(None, 3, 16.0, 6.0, 1.2, 2.0, 4.4)])


def test_effectiveness_counts_idle_time_by_business_date(run):
    def make_idle_entry(end_time):
        return entry(
            entry_type=IDLE,
            spent_h="3",
            total_cost="30",
            end_ts=f"01/03/2024-{end_time}",
        )

    entries = [
        entry(total_cost="60"),
        make_idle_entry("06:34"),
        make_idle_entry("06:35"),
    ]
    expected = [
        (PRESS, date(2024, 2, 1), 3.0, 3.0, 30.0, 0.0, 0.0, None, None),
        (PRESS, MARCH, 4.0, 3.0, 90.0, 3.0, 0.25, 3.0, 30.0),
    ]
    assert_rows_equal(run("press_effectiveness", entries, [plan()]), expected)


def test_time_is_split_at_shift_boundaries(run):
    entries = [span(-121, 360), span(350, 361, entry_type=None), span(900, 900)]
    expected = [
        ("1", day(-1), "3 Turno", 0, 1, 0, 0, 1),
        ("1", day(), FIRST, 0, 480, 0, 10, 480),
        ("1", day(), "2 Turno", 0, 0, 0, 1, 1),
    ]
    assert_rows_equal(run("shift_time_usage", entries), expected)


def test_tied_stop_codes_sort_by_code_point_with_nulls_last(run):
    stops = [(None, "2"), ("a", "2"), ("B", "1"), ("B", "1"), ("z", "4"), ("z", "0")]
    entries = [
        entry(entry_type=IDLE, stop_code=code, spent_h=hours) for code, hours in stops
    ]
    ranked_df = run("stop_code_pareto", entries).drop(
        "machine_id", "idle_h", "idle_cost"
    )
    assert_rows_equal(
        ranked_df,
        [("z", 1, 1, 0.4), ("B", 2, 2, 0.6), ("a", 1, 3, 0.8), (None, 1, 4, 1.0)],
    )


def test_time_between_stops_excludes_leading_and_trailing_runs(run):
    # Negative hours denote stops (idle entries).
    entries = [
        span(0, n, spent_h=str(abs(hours)), **{"entry_type": IDLE} if hours < 0 else {})
        for n, hours in enumerate([9, -1, 2, 3, -2, -3, 9])
    ]
    assert_rows_equal(
        run("time_between_stops", entries), [("1", 3, 2.0, 2.5, 2.5, 5.0)]
    )


def test_returning_to_order_counts_as_new_changeover(run):
    order_sequence = enumerate([1, 2, 2, 1, 3])
    entries = [
        span(n, 60, order_id=order(number), entry_type=SETUP)
        for n, number in order_sequence
    ]
    plans = [
        plan(order_id=order(n), order_type=kind)
        for n, kind in [(1, "A"), (1, "X"), (2, "B")]
    ]
    expected = [
        ("A", "B", 1, 2.0, 2.0),
        ("B", "A", 1, 1.0, 1.0),
        ("A", None, 1, 1.0, 1.0),
    ]
    assert_rows_equal(run("changeover_matrix", entries, plans), expected)


def test_back_to_back_stages_do_not_count_as_overlap(run):
    entries = [span(0, 60, order_id=order(n)) for n in range(3)]
    entries += [
        span(t, 999, order_id=order(n), stage="301") for n, t in enumerate([59, 60, 90])
    ]
    assert_rows_equal(
        run("stage_waiting_times", entries), [(201, 301, 3, 1, 10.0, 0.0, 24.0)]
    )


def test_worst_stage_must_exceed_budget_and_ties_pick_lowest_stage(run):
    entries = [
        entry(total_cost="15"),
        entry(stage="301", total_cost="5", entry_type=IDLE),
    ]
    entries.append(entry(order_id=order(2), total_cost="10"))
    plans = [plan(budgeted_cost="10"), plan(order_id=order(2), budgeted_cost="10")]
    expected = [
        ("100001", 10.0, 20.0, 5.0, 10.0, 1.0, 201),
        (order(2), 10.0, 10.0, 0.0, 0.0, 0.0, None),
    ]
    assert_rows_equal(run("order_cost_variance", entries, plans), expected)


def test_orders_are_in_progress_on_their_first_and_last_day(run):
    entries = [entry(end_ts=at(0, 1)), span(1440, 1440, order_id=order(2))]
    entries.append(span(4320, 4321, order_id=order(3)))
    counts = [(1, 0, 1, 0.0), (1, 2, 2, 0.5), (0, 0, 0, None), (1, 1, 1, 0.0)]
    expected = [(day(n), *row) for n, row in enumerate(counts)]
    assert_rows_equal(run("orders_in_progress_daily", entries), expected)


def test_tied_employees_share_rank_and_previous_rank_is_null_after_missed_month(run):
    earnings = [
        (0, 5, "Ana"),
        (0, 5, "Bia"),
        (0, 4, "Caio"),
        (31, 2, "Caio"),
        (62, 2, "Ana"),
    ]
    ranks_df = run(
        "employee_month_ranking",
        *jobs(*((d, h, {"employee": e}) for d, h, e in earnings)),
    )
    result = ranks_df.orderBy("month_start", "employee").select(
        "earned_rank", "previous_rank"
    )
    assert result.collect() == [(1, None), (1, None), (3, None), (1, 3), (1, None)]


def test_gap_of_exactly_240_minutes_does_not_end_session(run):
    entries = [
        span(0, 60),
        span(10, 20, machine_id="2"),
        span(300, 310),
        span(551, 560),
    ]
    expected = [
        ("Ana", moment(0), moment(310), 3, 2, 70, None),
        ("Ana", moment(551), moment(560), 1, 1, 9, 241),
    ]
    assert_rows_equal(run("employee_work_sessions", entries), expected)


def test_identities_link_transitively_but_ids_never_match_names(run):
    pairs = [("9", "Ana"), ("10", "Ana"), ("10", "ANA"), ("7", "9")]
    entries = [
        entry(employee_id=employee_id, employee=name) for employee_id, name in pairs
    ]
    expected = [
        *((*pair, 1, "10", 2, 2) for pair in pairs[:3]),
        ("7", "9", 1, "7", 1, 1),
    ]
    assert_rows_equal(run("employee_identity_groups", entries), expected)


def test_job_finished_on_due_date_is_not_late(run):
    booking = {"scheduled_machine_id": "1", "calc_end_date": "10/03/2024"}
    finish_days = enumerate([6, 10, 11])
    plans = [
        plan(order_id=order(n), finish_date=f"{end}/03/2024", **booking)
        for n, end in finish_days
    ]
    entries = [
        entry(order_id=order(n), machine_id=m)
        for n, m in [(0, "1"), (0, "2"), (1, "2")]
    ]
    assert_rows_equal(
        run("schedule_adherence", entries, plans), [("1", MARCH, 3, 1, -1.0, 1, 1)]
    )


def test_scheduled_hours_are_spread_over_inclusive_date_range(run):
    booking = {"scheduled_machine_id": "1", "calc_end_date": "05/03/2024"}
    starts = [(4, "6"), (5, "2"), (6, "9"), (4, "0")]
    plans = [
        plan(calc_start_date=f"{d}/03/2024", scheduled_h=h, **booking)
        for d, h in starts
    ]
    expected = [("1", day(), 1, 3.0, 1.0), ("1", day(1), 2, 5.0, 0.0)]
    assert_rows_equal(run("scheduled_machine_load", [entry()], plans), expected)


@pytest.mark.parametrize(("others_end", "root"), [(60, order(1)), (61, order(2))])
def test_root_cause_tie_prefers_same_order(run, others_end, root):
    operations = [
        (1, "201", "1", 0, 60),
        (2, "201", "2", 0, others_end),
        (1, "301", "2", 100, 160),
    ]
    entries = [
        span(a, b, order_id=order(n), stage=s, machine_id=m)
        for n, s, m, a, b in operations
    ]
    plans = [
        plan(order_id=order(n), stage=s, calc_end_date="03/03/2024")
        for n, s, *_ in operations
    ]
    entries.append(span(200, 260, order_id=order(3)))
    plans.append(plan(order_id=order(3), calc_end_date="04/03/2024"))
    expected = [
        *((order(n), 201, order(n), 201, 0) for n in (1, 2)),
        (order(1), 301, root, 201, 1),
    ]
    assert_rows_equal(run("delay_root_causes", entries, plans), expected)


def test_speed_is_outlier_only_beyond_modified_z_score_threshold(run):
    speeds = [481, 900, 1000, 1000, 1000, 1100, 1518]
    result = run(
        "run_speed_outliers", [entry(produced_qty=str(speed)) for speed in speeds]
    )
    assert_rows_equal(result, [(1, "1", "100001", 481.0, 1000.0, -519 / 148.26)])


def test_speed_standard_requires_three_runs(run):
    # Each string encodes the machine ID, quantity produced (in thousands) and hours.
    runs = ["a11", "a22", "a36", "b11", "b22", "c11", "c21", "c31"]
    entries = [
        entry(machine_id=m, produced_qty=f"{q}000", spent_h=h) for m, q, h in runs
    ]
    expected = [
        ("a", 3, -2.0, 2.5, 25 / 28),
        ("b", 2, None, None, None),
        ("c", 3, 1.0, 0.0, None),
    ]
    assert_rows_equal(run("machine_speed_standards", entries), expected)


def test_change_point_requires_14_days_on_each_side(run):
    speeds = {"worn": [900] * 16 + [600] * 14, "steady": [500] * 30, "new": [100] * 27}
    entries = [
        entry(machine_id=machine, end_ts=at(0, n), produced_qty=str(speed))
        for machine, daily_speeds in speeds.items()
        for n, speed in enumerate(daily_speeds)
    ]
    expected = [
        ("worn", 30, day(16), 900.0, 600.0),
        ("steady", 30, day(14), 500.0, 500.0),
    ]
    assert_rows_equal(run("machine_speed_change_points", entries), expected)


def test_flags_unparseable_values_that_fail_strict_mode(run):
    entries = [
        entry(
            order_id=None, planned_qty="1,5", stage="x", spent_h="NA", avg_output="***"
        )
    ]
    expected = [
        ("time_entries", 1, "planned_qty", "1,5", True),
        ("time_entries", 1, "stage", "x", False),
        ("production_plans", 1, "stage", "x", True),
        ("production_plans", 1, "finish_date", "30/02/2024", False),
    ]
    plans = [plan(stage="x", finish_date="30/02/2024")]
    assert_rows_equal(run("unreadable_fields", entries, plans), expected)


def test_first_matching_rule_determines_outcome(run):
    overrides_by_outcome = {
        "counted": {},
        "no_output": {"order_id": order(2), "produced_qty": "0"},
        "no_end_time": {"end_ts": "x"},
        "no_employee": {"employee": "NA"},
        "no_completed_plan": {"order_id": order(3)},
        "other_stage": {"stage": "301"},
        "idle": {"entry_type": IDLE},
        "bad_order_id": {"order_id": "12"},
        "missing_key": {"machine_id": ""},
    }
    entries = [entry()]
    for overrides in overrides_by_outcome.values():
        entries.append(entries[-1] | overrides)
    result = run("entry_disposition", entries[1:], [plan(), plan(order_id=order(2))])
    assert_rows_equal(result, enumerate(overrides_by_outcome, 1))


def test_duplicates_are_compared_after_type_casting(run):
    rows = [
        ("7", "1,0"),
        ("7", "1,00"),
        ("8", "1"),
        ("7", "5"),
        (None, "1"),
        (None, "1"),
    ]
    entries = [entry(entry_id=entry_id, spent_h=hours) for entry_id, hours in rows]
    assert_rows_equal(run("repeated_entries", entries), [("7", 3, 2, 1, 4, 2.0)])


def test_consistency_audit_flags_only_values_beyond_thresholds(run):
    entries = [
        *(span(0, minutes, spent_h=None) for minutes in (0, -1, 1440, 1441)),
        *(span(0, minutes) for minutes in (61, 62)),
        *(entry(hourly_cost="5", total_cost=cost) for cost in ("5,01", "5,02")),
        *(entry(produced_qty=qty) for qty in ("1", "0")),
    ]
    faults = "ends_before_start over_24_hours hours_off_clock cost_mismatch run_without_output"
    result = run("entry_consistency_audit", entries).select("src_seq", "fault")
    assert_rows_equal(result, zip((2, 4, 6, 8, 10), faults.split()))


def test_reconciliation_tolerates_difference_up_to_tenth_of_hour(run):
    plan_hours = {1: "1,1", 2: "0,9", 3: "1,1001", 5: None}
    plans = [
        plan(order_id=order(n), effective_run_h=hours)
        for n, hours in plan_hours.items()
    ]
    result = run(
        "log_plan_reconciliation",
        [entry(order_id=order(n)) for n in range(1, 5)],
        plans,
    )
    verdicts = [row.verdict for row in result.orderBy("order_id").collect()]
    assert verdicts == ["agree", "agree", "differ", "log_only", "plan_only"]


def test_timeline_ignores_30_minute_gaps_and_adjacent_intervals(run):
    entries = [
        span(0, 60),
        span(60, 70),
        span(100, 200),
        span(110, 120),
        span(231, 240),
    ]
    expected = [
        (4, "1", "overlap", moment(110), moment(200), 10),
        (5, "1", "gap", moment(231), moment(200), 31),
    ]
    assert_rows_equal(run("machine_timeline_faults", entries), expected)


def test_duplicate_plans_use_max_of_each_component_and_multiply_hours(run):
    plans = [plan(), plan(plan_setup_h=None, plan_run_h="5"), plan(status=OPEN)]
    assert_rows_equal(
        run("repeated_plan_effect", [entry()], plans),
        [("100001", 2, 6.0, 8.0, 2.0, 1.0)],
    )


def test_unlogged_setup_hours_are_not_allocated(run):
    entries = [entry(), entry(employee="Bia", produced_qty="500")]
    expected = [("100001", 2, 2.0, 3.0, 3.2, 2.2, 0.0, 1.0, 3.0, 400.0)]
    assert_rows_equal(run("order_allocation_balance", entries, [plan()]), expected)


def test_slice_of_exactly_30_minutes_keeps_its_shift(run):
    intervals = [(0, 30), (0, 31), (839, 850), (840, 850)]
    entries = [
        span(*interval, order_id=order(n)) for n, interval in enumerate(intervals)
    ]
    result = run(
        "shift_rule_comparison", entries, [plan(order_id=order(n)) for n in range(4)]
    )
    expected = [(FIRST, FIRST, 0.5), (FIRST, NO_SHIFT, 0.5)]
    expected += [("2 Turno", "2 Turno", 1.0), ("3 Turno", NO_SHIFT, 1.0)]
    assert_rows_equal(
        result.select("start_shift", "duration_shift", "slice_share"), expected
    )


def test_all_stages_use_max_planned_quantity_of_order(run):
    entries = [entry(), entry(stage="301", planned_qty="2.000", produced_qty="2.000")]
    result = run("all_stage_earned_hours", entries, [plan(), plan(stage="301")])
    assert_rows_equal(result.select("stage", "earned_h"), [(201, 2.0), (301, 3.0)])


def test_order_exactly_at_overrun_cap_is_not_capped(run):
    result = run("overrun_cap_sensitivity", [entry(produced_qty="1.200")], [plan()])
    expected = [
        (100, -0.2, 1),
        (105, -0.1, 1),
        (110, 0.0, 1),
        (120, 0.2, 0),
        (150, 0.2, 0),
    ]
    assert_rows_equal(
        result.select("cap_percent", "change_h", "capped_orders"), expected
    )


def test_order_with_any_completed_plan_row_is_not_pending(run):
    plans = [plan(status=OPEN), plan(status=None)]
    plans += [plan(order_id=order(2), status=status) for status in (COMPLETED, OPEN)]
    result = run("pending_earned_hours", [entry(), entry(order_id=order(2))], plans)
    assert_rows_equal(result, [("100001", None, 1, 3.0, day())])


def test_hours_on_second_machine_are_reported_as_misplaced(run):
    result = run(
        "misplaced_machine_hours", [entry(), entry(machine="B", spent_h="2")], [plan()]
    )
    assert_rows_equal(result, [(MARCH, PRESS, "B", 1, 2.0, 2.0)])


def test_restates_only_days_whose_daily_values_changed(run):
    entries, plans = jobs((0, 3, {}), (1, 3, {}), (2, 3, {}), (3, 3, {}))
    updates = [
        update(1, plans[0], void=True),
        update(2, plans[1] | {"plan_run_h": "2,001"}),
    ]
    updates += [update(3, plans[2]), update(4, plans[3])]
    result = run("report_restatements", entries, plans[:3], plan_updates=updates)
    expected = [(day(0), "removed", 3.0, None), (day(1), "changed", 3.0, 3.001)]
    changes_df = result.select(
        "business_date", "change_kind", "old_earned_h", "new_earned_h"
    )
    assert_rows_equal(changes_df, [*expected, (day(3), "added", None, 3.0)])


def test_unchanged_status_does_not_create_new_version(run):
    updates = [update(n, plan(), void=n == 3, minutes=n) for n in (4, 1, 2, 2, 3)]
    history_df = run(
        "plan_status_history", plans=[plan(), plan(status=OPEN)], plan_updates=updates
    )
    t1, t3, t4 = (datetime(2024, 4, 1, 0, minute) for minute in (1, 3, 4))
    expected = [
        (1, OPEN, False, None, t1, False),
        (2, COMPLETED, False, t1, t3, False),
        (3, None, True, t3, t4, False),
        (4, COMPLETED, False, t4, None, True),
    ]
    assert_rows_equal(history_df.drop("order_id", "stage"), expected)


def test_daily_rollup_counts_order_planned_hours_once_per_slice(run):
    result = run("daily_by_shift", [entry(), entry(employee="Bia")], [plan()])
    assert_rows_equal(
        result, [(FIRST, day(), PRESS, 2.2, 0.0, 2.2, 0.0, 2.0, 0.0, 2.0, 4.4)]
    )


def test_employees_are_numbered_by_first_occurrence_and_null_markers_are_merged(run):
    entries = [
        entry(employee=name, order_id=None)
        for name in ("Bia", "NA", "Bia", None, "bia")
    ]
    assert_rows_equal(
        run("distinct_employees", entries), [("Bia", 1, 1), (None, 2, 2), ("bia", 5, 3)]
    )


def test_well_formed_file_requires_complete_line_and_no_extra_fields(run):
    full_line = "," * 17
    files = {
        "a": [full_line, f'","{full_line}', full_line[1:], " \t"],
        "b": [full_line, f"{full_line},"],
        "c": [""],
    }
    lines = [
        {"file_name": name, "line_text": line} for name in files for line in files[name]
    ]
    result = run("export_file_check", entry_csv_lines=lines).drop("source")
    expected = [("a", 4, 1, 1, 2, 0, True), ("b", 2, 0, 0, 1, 1, False)]
    assert_rows_equal(result, [*expected, ("c", 1, 1, 0, 0, 0, False)])
