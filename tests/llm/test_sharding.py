import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit

from makeready.llm.sharding import (
    assign_shards,
    document_shards,
    file_order_columns,
    write_shards,
)
from makeready.llm.tables import read_corpus
from tests.llm.texts import documents, with_conflicting_columns
from tests.support import assert_rows_equal, make_df


def assign_shards_sequentially(sizes, num_shards):
    offset, row_counts = 0, Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        yield shard, row_counts[shard]
        offset, row_counts[shard] = offset + size, row_counts[shard] + 1


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_shard_assignment_matches_sequential_reference(spark, shards):
    rng = Random(shards)
    texts = ["é" * rng.randrange(300) for _ in range(200)] + [None, "", "x" * 200_000]
    rng.shuffle(texts)
    expected = assign_shards_sequentially(
        [len((text or "").encode()) + 8 for text in texts], shards
    )
    assigned = assign_shards(documents(spark, texts), shards)
    assert_rows_equal(
        assigned, [(n, texts[n], *assignment) for n, assignment in enumerate(expected)]
    )


def test_duplicate_and_null_id_rows_get_distinct_slots(spark):
    docs = documents(spark, [(1, "ab"), (1, "ab"), (None, "cd"), (2, "ef")])
    assigned = assign_shards(
        with_conflicting_columns(docs, "shard", "size", "row", "offset"), 2
    )
    assert assigned.columns == [
        "doc_id",
        "text",
        "shard",
        "size",
        "row",
        "offset",
        "slot",
    ]
    expected = [
        (None, 0, 0, "mine"),
        (1, 0, 1, "mine"),
        (1, 1, 0, "mine"),
        (2, 1, 1, "mine"),
    ]
    assert_rows_equal(assigned.select("doc_id", "shard", "slot", "size"), expected)


def test_keeps_small_groups_together_and_splits_oversized_groups(spark):
    rows = [("a", 8), *[("b", 1)] * 3, *[("c", 1)] * 19]
    df = make_df(spark, "name string, bytes int", rows)
    assigned = assign_shards(df, 3, ["name"], col("bytes"), keep_groups=True)
    expected = [("a", 0, 1), ("b", 0, 3), ("c", 1, 9), ("c", 2, 10)]
    assert_rows_equal(assigned.groupBy("name", "shard").count(), expected)


def test_handles_empty_input_and_null_sizes(spark):
    assert assign_shards(documents(spark, [])).count() == 0
    assigned = assign_shards(documents(spark, ["a", "b"]), size=lit(None))
    assert_rows_equal(assigned, [(0, "a", 0, 0), (1, "b", 0, 1)])


def test_written_shards_preserve_input_file_order(spark, tmp_path):
    docs = documents(spark, [str(n) for n in range(300)]).orderBy(desc("doc_id"))
    docs.write.parquet(f"{tmp_path}/in")
    assigned = assign_shards(
        spark.read.parquet(f"{tmp_path}/in"), 5, file_order_columns()
    )
    write_shards(assigned, f"{tmp_path}/out")
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    ids = [
        row.doc_id for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert ids == list(reversed(range(300)))


def test_manifest_is_balanced_and_records_sizes_and_checksums(spark, medium_data):
    manifest = document_shards(spark, medium_data).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in read_corpus(spark, medium_data).collect()
    }
    expected = [(n, len(text) + 8, zlib.crc32(text)) for n, text in texts.items()]
    assert_rows_equal([row[:3] for row in manifest], expected)
    sizes = [row.size for row in manifest]
    for shard in range(24):
        shard_rows = [row for row in manifest if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 24) <= max(sizes)
