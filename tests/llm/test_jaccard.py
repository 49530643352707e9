from collections import Counter
from itertools import combinations
from random import Random

import pytest

from makeready.llm import jaccard
from makeready.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    jaccard_groups,
    cluster_near_duplicates,
)
from makeready.llm.tables import read_corpus
from tests.llm.texts import (
    find_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    word,
)
from tests.support import assert_rows_equal


def brute_force_clusters(texts, shingle_size, threshold_percent):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(shingles_a & shingles_b))
        and 100 * overlap >= threshold_percent * len(shingles_a | shingles_b)
    ]
    labels = find_connected_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles), labels[doc_id], degrees[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def make_edge_case_texts():
    rng = Random(5)
    base_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *[base_text] * 30,
        *(apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(150)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.choice([3, 6, 9, 80]))}"
            for _ in range(80)
        ),
        *(generate_text(rng, rng.randint(1, 12), vocabulary=3) for _ in range(80)),
        *edit_chain,
        *(
            long_text,
            apply_random_edits(rng, long_text, 300),
            apply_random_edits(rng, long_text, 900),
        ),
        *(None, "", " \t\n", "A  b\tC", "a b c", "É", "é", "a\N{NO-BREAK SPACE}b c"),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


@pytest.mark.parametrize(
    ("join", "percent"),
    [
        (JaccardJoinConfig(), 80),
        (
            JaccardJoinConfig(4, 0.85, bin_size=5000, block_rows=16, block_tokens=1000),
            85,
        ),
        (JaccardJoinConfig(2, 0.5, orders=1, block_rows=64), 50),
    ],
)
def test_clusters_match_brute_force(spark, join, percent):
    texts = make_edge_case_texts()
    clusters = cluster_near_duplicates(documents(spark, list(texts.items())), join)
    assert_rows_equal(clusters, brute_force_clusters(texts, join.width, percent))


def test_heavily_edited_copies_avoid_quadratic_shuffle(spark, monkeypatch):
    rng = Random(8)
    shuffled_row_counts = []
    original_verify = jaccard._verify

    def verify_spy(members, probes, config):
        shuffled_row_counts.append(members.join(probes, "block").count())
        return original_verify(members, probes, config)

    def drop_random_words(drop_rate):
        return " ".join(token for token in base_words if rng.random() > drop_rate)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    base_words = [word(number) for number in range(200)]
    texts = {doc_id: drop_random_words(rng.uniform(0, 0.12)) for doc_id in range(500)}
    clusters = cluster_near_duplicates(
        documents(spark, list(texts.items())), JaccardJoinConfig(4, 0.85)
    )
    assert_rows_equal(clusters, brute_force_clusters(texts, 4, 85))
    assert sum(shuffled_row_counts) < 5 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(start, count):
        return " ".join(map(word, range(start, start + count)))

    texts = [
        make_text(0, 103),
        make_text(0, 88),
        make_text(500, 103),
        make_text(500, 87),
    ]
    clusters = cluster_near_duplicates(
        documents(spark, texts), JaccardJoinConfig(4, 0.85)
    )
    assert_rows_equal(
        clusters, [(0, 100, 0, 1), (1, 85, 0, 1), (2, 100, 2, 0), (3, 84, 3, 0)]
    )


def test_keeps_one_document_per_cluster(spark):
    expected_rows = [
        (1, "a b"),
        (2, "z"),
        (None, "a b"),
        (4, None),
        (5, None),
        (6, ""),
        (7, ""),
    ]
    docs = documents(spark, [*expected_rows, (1, "a b"), (2, "y"), (3, "A B")])
    docs = with_conflicting_columns(docs, "component_id", "node", "row")
    assert_rows_equal(
        drop_near_duplicates(docs), [(*row, *["mine"] * 3) for row in expected_rows]
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_full_dataset_matches_brute_force(spark, small_data):
    texts = {row.doc_id: row.text for row in read_corpus(spark, small_data).collect()}
    assert_rows_equal(
        jaccard_groups(spark, small_data), brute_force_clusters(texts, 4, 85)
    )
