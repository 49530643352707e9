from collections import Counter

import pytest

from makeready.llm.mixing import fixed_weights, mix_sources, mixed_stream, source_mix
from tests.llm.texts import assert_no_python_udf_or_cross_join, with_conflicting_columns
from tests.support import assert_rows_equal, make_df


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_df(spark, "doc_id bigint, source string", list(enumerate(sources)))


def assert_proportional_mix(rows):
    """Assert that slots are contiguous, within their windows, and less than one block off the target weights."""
    blocks = sorted(
        {(r.slot, r.source, r.release, r.deadline, r.target_weight) for r in rows}
    )
    assert [block[0] for block in blocks] == list(range(len(blocks)))
    weights = {block[1]: block[4] for block in blocks}
    block_counts = Counter()
    for slot, source, release, deadline, _ in blocks:
        block_counts[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(block_counts[s] - w * (slot + 1)) < 1 - 1e-9 for s, w in weights.items()
        )


@pytest.mark.parametrize("block_rows", [1, 3])
def test_high_weight_source_is_not_scheduled_ahead_of_its_share(spark, block_rows):
    # Sorting by deadline alone would start with twelve blocks of the high-weight source.
    weights = {"web": 0.6, **{f"small{n}": 0.05 for n in range(8)}}
    docs = make_corpus(
        spark, {source: 900 if source == "web" else 30 for source in weights}
    )
    mix = mix_sources(docs, fixed_weights(weights), block_rows, cycle=100)
    mix = mix.filter("selected").collect()
    assert_proportional_mix(mix)
    assert sorted(row.position for row in mix) == list(range(len(mix)))
    selected_counts = Counter(row.source for row in mix)
    # Two more "web" blocks are scheduled before the first slot that a low-weight source cannot fill.
    assert (selected_counts["small3"], selected_counts["web"]) == (
        30,
        360 + 2 * block_rows,
    )


def test_small_corpus_yields_expected_schedule(spark):
    stream = mixed_stream(
        make_corpus(spark, {"a": 9, "b": 2}), weight=fixed_weights({"a": 2, "b": 1})
    )
    assert "".join(row.source for row in stream.collect()) == "aabaabaa"


def test_exhausting_tiny_source_does_not_truncate_mix(spark):
    docs = make_corpus(spark, {"big": 900, "tiny": 1})
    weight = fixed_weights({"big": 199, "tiny": 1})
    assert mix_sources(docs, weight, cycle=200).filter("selected").count() == 901
    assert (
        mix_sources(docs, weight, cycle=200, tolerance=0).filter("selected").count()
        == 399
    )


def test_preserves_duplicate_null_and_unweighted_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, None), (None, None), (5, "unweighted")]
    docs = make_df(spark, "doc_id bigint, source string", rows)
    docs = with_conflicting_columns(docs, "slot", "rank", "lane", "row")
    mix = mix_sources(docs, fixed_weights({"a": 1, None: 1, "absent": 5}), cycle=10)
    expected = [(None, 0, True), ("a", 1, True), (None, 2, True), ("a", 3, True)]
    assert_rows_equal(
        mix.select("source", "slot", "selected"),
        [*expected, ("unweighted", None, False)],
    )
    assert_rows_equal(mix.select("rank", "lane", "row").distinct(), [("mine",) * 3])


def test_partitioning_does_not_change_the_mix(spark):
    docs = make_corpus(spark, {"a": 200, "b": 40})
    assert_rows_equal(
        mix_sources(docs.repartition(7), cycle=50), mix_sources(docs, cycle=50)
    )


def test_weights_stay_exact_when_denominator_does_not_divide_cycle(spark):
    sizes = {"a": 300, "b": 600, "c": 1200}
    mix = mix_sources(
        make_corpus(spark, sizes), fixed_weights(sizes), cycle=100
    ).collect()
    assert {row.target_weight for row in mix} == {1 / 7, 2 / 7, 4 / 7}
    assert all(row.selected for row in mix)
    assert_proportional_mix(mix)


def test_low_weight_sources_share_a_lane_proportionally(spark):
    weights = (
        {"web": 400}
        | {f"a{n}": 1 for n in range(100)}
        | {f"b{n}": 3 for n in range(100)}
    )
    docs = make_corpus(
        spark, {source: 1000 if source == "web" else 20 for source in weights}
    )
    mix = (
        mix_sources(docs, fixed_weights(weights), cycle=10).filter("selected").collect()
    )
    stream = [row.source[0] for row in sorted(mix, key=lambda row: row.position)]
    assert stream[::2] == ["w"] * 1000
    assert Counter(stream[1::2]) == pytest.approx({"a": 250, "b": 750}, abs=40)
    assert {round(row.target_weight * 800, 9) for row in mix} == {400, 1, 3}


def test_handles_empty_input_and_invalid_weights(spark):
    assert mix_sources(make_corpus(spark, {})).count() == 0
    weights = {"a": float("nan"), "b": float("inf"), "c": -1}
    mix = mix_sources(
        make_corpus(spark, dict.fromkeys(weights, 1)), fixed_weights(weights)
    )
    assert_rows_equal(mix.select("slot", "selected"), [(None, False)] * 3)


def test_mixes_full_corpus_without_python_udfs(spark, medium_data, monkeypatch):
    mix = assert_no_python_udf_or_cross_join(
        monkeypatch, lambda: source_mix(spark, medium_data)
    ).collect()
    assert len(mix) == 1000
    assert_proportional_mix([row for row in mix if row.selected])
