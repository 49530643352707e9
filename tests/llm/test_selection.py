import numpy as np
import pyarrow as pa

from makeready.llm import selection
from makeready.llm.arrays import rechunk_batches, concat_ranges, runs
from tests.llm.texts import documents, with_conflicting_columns
from tests.support import assert_rows_equal, make_df


def test_bloom_anti_join_is_exact_when_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(selection, "_ADDRESS_BITS", 1)
    df = with_conflicting_columns(spark.range(500), "address", "bits")
    result = selection.bloom_anti_join(df, spark.range(0, 500, 3), ["id"])
    assert_rows_equal(result, [(n, "mine", "mine") for n in range(500) if n % 3])


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    result = selection.bloom_semi_join(
        spark.range(100_000), spark.range(0, 100_000, 50), ["id"]
    )
    assert result.filter("id % 50 = 0").count() == 2000 and result.count() < 2010


def test_bloom_anti_join_is_exact_when_serial_keys_share_a_page(spark, monkeypatch):
    monkeypatch.setattr(selection, "_PAGES", 1)
    ids = [(n,) for n in (None, -(2**63), 2**63 - 1, *range(-2000, 2000))]
    df = with_conflicting_columns(make_df(spark, "id bigint", ids), "address", "words")
    result = selection.bloom_anti_join(
        df, make_df(spark, "id bigint", ids[::3]), ["id"], serial=True
    )
    assert_rows_equal(result, [(*row, "mine", "mine") for row in ids[1::3] + ids[2::3]])


def test_bloom_semi_join_distinguishes_adjacent_serial_keys(spark):
    df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 7)
    result = selection.bloom_semi_join(df, keys_df, ["id"], serial=True)
    assert_rows_equal(result, [(n,) for n in range(0, 10_000, 7)])


def test_deduplicate_by_id_keeps_one_row_per_non_null_id(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (2, None),
        (2, None),
        (3, "c"),
        (None, "d"),
        (None, "d"),
    ]
    assert_rows_equal(
        selection.deduplicate_by_id(documents(spark, rows)), [(1, "b"), *rows[3:]]
    )


def test_rechunk_splits_and_merges_batches_without_losing_rows():
    texts = ["x" * 10, None, "y" * 100, "", "z" * 30, "w" * 30, "v"]
    batches = pa.table({"text": texts}).to_batches(2)
    chunks = [
        chunk["text"].to_pylist()
        for chunk in rechunk_batches(batches, "text", 50, row_bytes=1)
    ]
    assert chunks == [texts[:3], texts[3:6], texts[6:]]


def test_runs_and_concat_ranges():
    starts, lengths = runs(np.array([4, 4, 7, 9, 9, 9]))
    assert (starts.tolist(), lengths.tolist()) == ([0, 2, 3], [2, 1, 3])
    assert concat_ranges(np.array([5, 0, 9]), np.array([2, 0, 1])).tolist() == [5, 6, 9]
    assert [len(part) for part in runs(np.array([]))] == [0, 0]
