"""Synthetic text generators, DataFrame builders and shared helpers for the LLM tests."""

import re
import string
from random import Random

from pyspark.sql import DataFrameWriter

from tests.support import make_df


def generate_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    return " ".join(word(int(vocabulary ** rng.random())) for _ in range(num_words))


def word(number: int) -> str:
    return "".join(Random(number).choices(string.ascii_lowercase, k=4 + number % 5))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[index : index + num_removed] = [word(rng.randrange(10**6))] * num_added
    return " ".join(words)


def documents(spark, texts):
    """Build a documents DataFrame from (doc_id, text) tuples or from texts numbered from 0."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with columns that an operator uses itself."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def assert_no_python_udf_or_cross_join(monkeypatch, job):
    """Run the job and assert that no DataFrame it writes or returns needs Python workers or a cross join."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    result = job()
    plans.append(result._jdf.queryExecution().executedPlan().toString())
    assert not re.findall(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
    return result
