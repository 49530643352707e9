"""Tests for employee entity resolution. All people are fictional."""

import pytest

from makeready.plans.persons import earned_hours_by_person
from tests import support
from tests.support import at, run_reference_sql, entry, plan

# (name, employee ID, active days). Each name/ID pair earns three hours per active day.
OPERATOR_ACTIVITY = [
    ("Ana", "1", range(25)),
    ("Bruno", "2", range(20)),
    ("Bruno", "1", [3]),
    ("Bruno", "99", [4]),
    ("Bruno", None, [5]),
    ("Caio Lima", "3", range(0, 20)),
    ("Caio Lima", "4", range(5, 15)),
    ("CAIO LIMA ", "4", [6]),
    ("Dora Reis", "5", range(0, 8)),
    ("Dora Melo", "5", range(8, 20)),
    ("Édson", "6", range(0, 10)),
    ("Édson", "7", range(10, 22)),
    ("Edson", "7", [22]),
    ("Flor", None, [1, 2]),
]


@pytest.fixture(scope="module")
def persons(spark, tmp_path_factory):
    employee_days = [
        (name, employee_id, day)
        for name, employee_id, days in OPERATOR_ACTIVITY
        for day in days
    ]
    entries = [
        entry(
            order_id=f"{order:06}",
            employee=name,
            employee_id=employee_id,
            end_ts=at(60, day),
        )
        for order, (name, employee_id, day) in enumerate(employee_days)
    ]
    plans = [plan(order_id=row["order_id"]) for row in entries]
    data_dir = tmp_path_factory.mktemp("persons")
    data = support.write_tables(data_dir, time_entries=entries, production_plans=plans)
    rows = earned_hours_by_person(spark, data).collect()
    return {row.person_id: (row.person, row.names, row.earned_h / 3) for row in rows}


def test_mistyped_or_missing_id_does_not_merge_or_split_persons(persons):
    assert (persons["1"], persons["2"]) == (("Ana", 1, 25), ("Bruno", 1, 23))
    assert "99" not in persons and persons[None] == ("Flor", 1, 2)


def test_same_name_with_overlapping_activity_is_not_merged(persons):
    assert (persons["3"], persons["4"]) == (("Caio Lima", 1, 20), ("Caio Lima", 2, 11))


def test_name_or_id_change_resolves_to_same_person(persons):
    assert (persons["5"], persons["6"]) == (("Dora Melo", 2, 20), ("Édson", 2, 23))
    assert "7" not in persons


def test_monthly_earned_hours_reconcile_with_reference(spark, odd_data):
    monthly_totals_df = (
        earned_hours_by_person(spark, odd_data).groupBy("month_start").sum("earned_h")
    )
    query = "SELECT month_start, sum(earned_h)::DOUBLE FROM result GROUP BY ALL"
    support.assert_rows_equal(
        monthly_totals_df, run_reference_sql("summable_detail", odd_data, query)
    )
