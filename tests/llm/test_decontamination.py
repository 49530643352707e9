"""Tests for benchmark decontamination. The benchmark questions in these tests are synthetic."""

import pytest

from makeready.llm import templates
from makeready.llm.decontamination import (
    LeakRule,
    benchmark_leaks,
    decontaminate,
    find_leaks,
    flag_leaks,
)
from makeready.llm.tables import read_corpus
from makeready.workspace import materialize
from tests.llm.texts import (
    assert_no_python_udf_or_cross_join,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

QUESTION_TEMPLATE = (
    "{} walks {} {} to school and meets {} on the way. If {} walks back {} {} alone, how much "
    "further has {} walked than the friend?"
)
WALK_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "miles", "Bo", "Ann", 3, "miles", "Ann"
)
RIVER_QUESTION = "Wie groß ist der längste Fluss, der durch mehr als zwei europäische Hauptstädte fließt?"
SHORT_QUESTION = "Name the largest moon of Neptune."
CHANGED_NUMBERS_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "1,250.5", "miles", "Bo", "Ann", "seven", "miles", "Ann"
)

CASES = [
    (f"Homework\n{WALK_QUESTION} Thanks!", [1], False),
    (WALK_QUESTION.lower().replace(" ", " | "), [1], False),
    (RIVER_QUESTION.upper(), [2], False),
    (f"Quiz: {SHORT_QUESTION}", [3], False),
    (f"{RIVER_QUESTION} {WALK_QUESTION}", [1, 2], False),
    (" ".join(WALK_QUESTION.split()[4:17]), [1], False),
    ("filler " * 100_000 + WALK_QUESTION, [1], False),
    (
        QUESTION_TEMPLATE.format(
            "Éloïse", 12, "km", "Raj", "Éloïse", 12, "km", "Éloïse"
        ),
        [1],
        True,
    ),
    (CHANGED_NUMBERS_QUESTION.upper(), [1], True),
    (QUESTION_TEMPLATE.format("Cy", 1, "foot", "Di", "Cy", 9, "feet", "Cy"), [1], True),
    (
        QUESTION_TEMPLATE.format("Cy", 9, "inches", "Di", "Cy", 1, "inch", "Cy"),
        [1],
        True,
    ),
    (WALK_QUESTION.replace("on the way", "on the very long way"), [1], False),
    (QUESTION_TEMPLATE.format("Cy", 5, "km", "Di", "Di", 5, "km", "Eve"), [], False),
    (QUESTION_TEMPLATE.format("Cy", 5, "km", "Cy", "Cy", 5, "km", "Cy"), [], False),
    (QUESTION_TEMPLATE.format("Cy", 5, "km", "Di", "Cy", 5, "hours", "Cy"), [], False),
    (" ".join(WALK_QUESTION.split()[4:16]), [], False),
    ("Name the largest moon you know. Yes.", [], False),
    ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", [], False),
    ("", [], False),
    (None, [], False),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    numbers = " ".join(map(str, range(100, 115)))
    items = [
        (1, WALK_QUESTION),
        (1, WALK_QUESTION),
        (2, RIVER_QUESTION),
        (3, SHORT_QUESTION),
        (4, "Yes."),
        (5, None),
        (6, numbers),
    ]
    return make_df(spark, "item_id bigint, text string", items)


@pytest.fixture(scope="module")
def flagged(spark, benchmark):
    return sorted(
        flag_leaks(documents(spark, [case[0] for case in CASES]), benchmark).collect()
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_flags_leaks_without_false_positives(flagged, number):
    row, (_, item_ids, reparameterised) = flagged[number], CASES[number]
    assert (row.item_ids, row.reparameterised) == (item_ids, reparameterised)
    assert row.contaminated == bool(item_ids)


def test_detects_reparameterised_items_that_are_mostly_placeholders(spark):
    mean_template = "Find the mean of {} and then round it to the nearest whole number."
    items = [
        (1, "What is 15% of 80 dollars?"),
        (2, mean_template.format("1 2 3 4 5 6 7 8 9 10")),
        (3, "Ann owes Bo 5 dollars, Bo owes Cy 7 dollars."),
    ]
    cases = [
        ("Quiz: What is 20% of 50 dollars? Thanks!", [1]),
        ("Find the mean of 11 12 13 14 15 16 17 18 19 20.", [2]),
        ("Di owes Eve 2 euros, Eve owes Raj 9 euros.", [3]),
        ("Di owes Eve 2 euros, Raj owes Di 9 euros.", []),
        ("We kept 20% of 50 dollars.", []),
        (" ".join(map(str, range(20, 40))), []),
    ]
    docs = documents(spark, [text for text, _ in cases])
    rows = sorted(
        flag_leaks(docs, make_df(spark, "item_id bigint, text string", items)).collect()
    )
    assert [row.item_ids for row in rows] == [item_ids for _, item_ids in cases]
    assert all(row.reparameterised == row.contaminated for row in rows)


def test_long_texts_matching_on_every_ngram_fit_in_memory(spark, benchmark):
    texts = [f"{WALK_QUESTION} " * 800, " ".join(map(str, range(1000, 6000)))]
    flagged_df = flag_leaks(documents(spark, texts), benchmark)
    assert_rows_equal(
        flagged_df.select("doc_id", "matched_tokens"),
        [(0, len(WALK_QUESTION.split())), (1, 0)],
    )


def test_matches_do_not_fan_out_and_are_not_broadcast(spark, benchmark):
    def iter_row_counts(plan):
        if plan.nodeName().endswith("QueryStage"):
            plan = plan.plan()
        if plan.metrics().contains("numOutputRows"):
            yield plan.nodeName(), plan.metrics().apply("numOutputRows").value()
        for n in range(plan.children().size()):
            yield from iter_row_counts(plan.children().apply(n))

    num_docs = 200
    matches_per_doc = 3 * (len(WALK_QUESTION.split()) - 7)
    docs = materialize(documents(spark, [WALK_QUESTION] * num_docs).coalesce(1))
    leaks = find_leaks(docs, benchmark.filter("item_id = 1"))
    assert len(leaks.collect()) == num_docs
    row_counts = list(
        iter_row_counts(leaks._jdf.queryExecution().executedPlan().executedPlan())
    )
    assert max(num_rows for _, num_rows in row_counts) == num_docs * matches_per_doc
    assert all(
        num_rows < num_docs
        for name, num_rows in row_counts
        if name == "BroadcastExchange"
    )


def test_tied_slots_can_require_consistent_numbers(spark, benchmark):
    texts = [
        QUESTION_TEMPLATE.format("Cy", 5, "km", "Di", "Cy", n, "km", "Cy")
        for n in (5, 6)
    ]
    rule = LeakRule(tied_slots=templates.PLACEHOLDERS)
    assert_rows_equal(
        find_leaks(documents(spark, texts), benchmark, rule).select("doc_id"), [(0,)]
    )


def test_filters_rows_by_text_despite_duplicate_or_null_ids(spark, benchmark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (2, None)]
    docs = documents(spark, [(1, WALK_QUESTION), (None, WALK_QUESTION), *clean_rows])
    docs = with_conflicting_columns(docs, "text_hash", "window", "row", "item_id")
    assert_rows_equal(
        decontaminate(docs, benchmark), [(*row, *["mine"] * 4) for row in clean_rows]
    )


def test_handles_empty_inputs(spark, benchmark):
    assert decontaminate(documents(spark, []), benchmark).count() == 0
    assert (
        decontaminate(documents(spark, [WALK_QUESTION]), benchmark.limit(0)).count()
        == 1
    )


def test_full_dataset_matches_substring_search(spark, medium_data, monkeypatch):
    def normalize(text):
        return "".join(filter(str.isalnum, text.upper()))

    items = [
        normalize(row.text)
        for row in read_corpus(spark, medium_data, "benchmark").collect()
    ]
    docs = [
        (row.doc_id, normalize(row.text))
        for row in read_corpus(spark, medium_data).collect()
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    leaks = assert_no_python_udf_or_cross_join(
        monkeypatch, lambda: benchmark_leaks(spark, medium_data)
    )
    assert_rows_equal(leaks.select("doc_id", "contaminated"), expected)
