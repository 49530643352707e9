from collections import Counter

from makeready.plans.backlog import press_backlog_rebalance
from makeready.rules import OPEN, RUNNING
from tests.support import at, run_reference_sql, entry, plan


def make_booking(press_id, model="OFF1", status=OPEN, **overrides):
    defaults = {"scheduled_h": "8", "calc_end_date": "08/03/2024"}
    return plan(
        scheduled_machine_id=press_id,
        machine_code=model,
        status=status,
        **defaults | overrides,
    )


def test_rebalances_overloaded_press_within_model_and_groups_order_types(spark, shop):
    plans = [
        make_booking("1", order_type=("Bula", "Rótulo")[job % 2]) for job in range(12)
    ]
    plans += [make_booking(press, status="Concluído") for press in "23"]
    plans += [
        make_booking("4", "DIG1", "Concluído"),
        make_booking("5", status=RUNNING, scheduled_h="32"),
    ]
    entries = [entry(machine_id=press, spent_h="8") for press in "12345"]
    jobs = press_backlog_rebalance(
        spark, shop(time_entries=entries, production_plans=plans)
    )
    jobs = jobs.toPandas()
    assert Counter(jobs.to_machine_id) == {"1": 4, "2": 4, "3": 4}
    assert jobs[jobs.moved].groupby("to_machine_id").order_type.nunique().tolist() == [
        1,
        1,
    ]
    assert (jobs.late_days_before.sum(), jobs.late_days_after.sum()) == (36, 0)
    assert (jobs.changeover_before.sum(), jobs.changeover_after.sum()) == (11, 1)


def test_does_not_move_job_if_it_would_finish_later(spark, shop):
    plans = [
        make_booking("1", scheduled_h="40"),
        *(make_booking(p, status="Concluído") for p in "234"),
    ]
    entries = [
        entry(machine_id=press, spent_h="8" if press == "1" else "4")
        for press in "1234"
    ]
    data_dir = shop(time_entries=entries, production_plans=plans)
    (job,) = press_backlog_rebalance(spark, data_dir).collect()
    assert not job.moved and job.finish_date_after == job.finish_date_before


def test_schedules_each_open_job_once_without_increasing_lateness_or_makespan(
    spark, odd_data
):
    jobs = press_backlog_rebalance(spark, odd_data).toPandas()
    query = f"FROM result WHERE stage = 201 AND status = '{OPEN}' AND scheduled_machine_id NOT NULL"
    open_bookings = run_reference_sql("prepare_plans", odd_data, query)
    assert sorted(jobs.src_seq) == sorted(row[0] for row in open_bookings)
    for _, queue in jobs.groupby("to_machine_id"):
        assert sorted(queue.queue_no_after) == list(range(1, len(queue) + 1))
    assert jobs.late_days_after.sum() <= jobs.late_days_before.sum()
    assert jobs.finish_date_after.max() <= jobs.finish_date_before.max()


def test_mistyped_year_does_not_change_balanced_schedule(spark, shop):
    plans = [make_booking(press) for press in "12" * 4]
    entries = [entry(machine_id=press, spent_h="8") for press in "12"]
    entries.append(entry(machine_id="1", end_ts=at(days=-3653)))
    jobs = press_backlog_rebalance(
        spark, shop(time_entries=entries, production_plans=plans)
    )
    assert {(job.moved, job.late_days_before) for job in jobs.collect()} == {(False, 0)}


def test_reduces_lateness_and_changeovers_on_sample_data(spark, medium_data):
    jobs = press_backlog_rebalance(spark, medium_data).toPandas()
    assert jobs.late_days_after.sum() < jobs.late_days_before.sum()
    assert jobs.changeover_after.sum() < 0.9 * jobs.changeover_before.sum()
