import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from makeready.llm.search import build_index, search, similar_documents
from makeready.llm.tables import read_corpus
from makeready.llm.wand import Bm25Params, ShardSearcher, build_shard
from tests.llm.texts import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal


def brute_force_search(texts, queries, k, bm25=Bm25Params()):
    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    term_freqs = {doc_id: count_terms(text) for doc_id, text in texts.items()}
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    idf = {
        term: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_len = sum(tf.total() for tf in term_freqs.values()) / len(texts)

    def score(query_terms, tf):
        norm = bm25.k1 * (1 - bm25.b + bm25.b * tf.total() / avg_doc_len)
        return sum(
            idf[t] * tf[t] * (bm25.k1 + 1) / (tf[t] + norm)
            for t in query_terms
            if t in tf
        )

    for query_id, text in queries.items():
        query_terms = count_terms(text)
        hits = sorted(
            (-round(score(query_terms, tf), 6), doc_id)
            for doc_id, tf in term_freqs.items()
        )
        yield from (
            (query_id, rank, doc_id, -s)
            for rank, (s, doc_id) in enumerate(hits[:k], 1)
            if s
        )


def make_queries(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "query_id")


@pytest.mark.parametrize(
    ("shard_bytes", "k", "bm25"),
    [(3000, 5, Bm25Params()), (1 << 20, 10, Bm25Params(0.9, 0.4))],
)
def test_search_matches_brute_force(spark, shard_bytes, k, bm25):
    rng = Random(8)
    texts = [generate_text(rng, rng.randint(1, 120), 400) for _ in range(300)]
    texts += [texts[0]] * 40 + [
        None,
        "",
        "?!",
        "Él, e-mail; ÉL",
        generate_text(rng, 50_000) + " last",
    ]
    rng.shuffle(texts)
    queries = [*texts[::12], "él E", "last", "unheard", None, ""]
    index = build_index(documents(spark, texts), shard_bytes)
    hits = search(index, make_queries(spark, queries), k, bm25, block_terms=400)
    expected = brute_force_search(
        dict(enumerate(texts)), dict(enumerate(queries)), k, bm25
    )
    assert_rows_equal(hits, list(expected), tolerance=1e-6)


def test_pruning_skips_full_scoring_for_most_documents():
    rng = Random(9)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(1500)]
    shard = build_shard(pa.record_batch({"doc_id": range(len(texts)), "text": texts}))
    searcher = ShardSearcher(shard.to_struct_array()[0], 115, Bm25Params())
    query_terms = sorted(set(texts[7].split()))
    weights = np.array(
        [math.log(1501 / sum(term in text for text in texts)) for term in query_terms]
    )
    ids, _ = searcher.top(searcher.term_numbers(pa.array(query_terms)), weights, 5)
    assert ids[0] == 7 and searcher.fully_scored < len(texts) / 5


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a"), (1, "b"), (2, "b c"), (2, "b c"), (None, "b")]
    index = build_index(
        with_conflicting_columns(documents(spark, rows), "terms", "score")
    )
    queries = with_conflicting_columns(
        make_queries(spark, [(9, "a b")] * 2 + [(None, "b")]), "term"
    )
    expected = brute_force_search({1: "b", 2: "b c"}, {9: "a b"}, 10)
    assert_rows_equal(search(index, queries), list(expected), tolerance=1e-6)


@pytest.mark.parametrize(
    ("texts", "asked"), [([], ["a"]), (["a"], []), ([None, ""], ["a"])]
)
def test_empty_corpus_or_queries_return_no_hits(spark, texts, asked):
    assert (
        search(build_index(documents(spark, texts)), make_queries(spark, asked)).count()
        == 0
    )


def test_similar_documents_has_full_recall(spark, medium_data):
    texts = {row.doc_id: row.text for row in read_corpus(spark, medium_data).collect()}
    queries = {doc_id: text for doc_id, text in texts.items() if doc_id % 100 == 0}
    expected = list(brute_force_search(texts, queries, 10))
    assert_rows_equal(similar_documents(spark, medium_data), expected, tolerance=1e-6)
