from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from makeready.llm import lines as line_dedup
from makeready.llm.lines import LineMatchConfig, dedup_lines, deduplicated_lines
from tests.llm.texts import (
    assert_no_python_udf_or_cross_join,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_deduplicate_lines(texts, config):
    lines = {
        (doc_id, line_no): line.split()
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    }
    word_counts = {key: Counter(words) for key, words in lines.items()}

    def is_similar(a, b):
        max_len = max(len(lines[a]), len(lines[b]))
        # Word overlap bounds the similarity: each word missing from the other line costs an edit.
        if (
            word_counts[a] & word_counts[b]
        ).total() / max_len < config.similarity - 1e-9:
            return False
        return (
            1 - edit_distance(lines[a], lines[b]) / max_len >= config.similarity - 1e-9
        )

    components = find_connected_components(
        lines, [pair for pair in combinations(lines, 2) if is_similar(*pair)]
    )
    retained = [
        (key[0], " ".join(words))
        for key, words in lines.items()
        if components[key] == key
    ]
    return [
        (n, "\n".join(line for doc_id, line in retained if doc_id == n))
        for n in range(len(texts))
    ]


@pytest.mark.parametrize("match", [LineMatchConfig(), LineMatchConfig(0.9)])
def test_dedup_matches_brute_force(spark, match):
    rng = Random(2)
    base_lines = [generate_text(rng, num_words) for num_words in (10, 25, 40, 40)]
    # Reversed lines have the same fingerprint but are not similar, so they do not match the pivot.
    base_lines += [" ".join(reversed(base.split())) for base in base_lines[2:]]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(5))
        for _ in range(200)
    ]
    lines += [generate_text(rng, rng.randint(1, 30)) for _ in range(100)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    result = dedup_lines(documents(spark, texts), match).collect()
    assert_rows_equal(
        [row[:2] for row in result], brute_force_deduplicate_lines(texts, match)
    )
    assert sum(row.n_removed for row in result) > len(lines) - len(set(lines)) + 30


@pytest.mark.parametrize("edits", [1, 2, 8])
def test_removes_near_duplicates_and_keeps_other_lines(spark, edits):
    rng = Random(3)
    lines = [generate_text(rng, rng.randint(5 * edits, 60)) for _ in range(300)]
    near_duplicates = [apply_random_edits(rng, line, edits) for line in lines]
    docs = documents(spark, ["\n".join(lines), "\n".join(near_duplicates)])
    original, duplicate = sorted(dedup_lines(docs).collect())
    assert original.n_removed == 0 and duplicate.n_removed == len(lines)


@pytest.mark.parametrize(
    ("match", "vocabulary"), [(LineMatchConfig(), 4), (LineMatchConfig(0.5), 40)]
)
def test_small_vocabulary_matches_brute_force(spark, match, vocabulary):
    rng = Random(6)
    texts = [generate_text(rng, rng.randint(1, 24), vocabulary) for _ in range(250)]
    result = dedup_lines(documents(spark, texts), match)
    assert_rows_equal(
        result.select("doc_id", "text"), brute_force_deduplicate_lines(texts, match)
    )


def test_removes_near_duplicates_of_short_lines_with_short_words(spark):
    lines = "it is up to us\nwe go on as we do\nso be it my boy\nas it is\nas it was"
    near_duplicates = "it is up to me\nwe go on as we all do\nso be it boy"
    result = dedup_lines(documents(spark, [lines, near_duplicates]))
    assert_rows_equal(result.select("doc_id", "text"), [(0, lines), (1, "")])


def test_large_clusters_in_same_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = Random(5)
    pair_counts = []
    compare = line_dedup._compared

    def compare_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return compare(pairs, *args)

    monkeypatch.setattr(line_dedup, "_compared", compare_spy)
    forward = generate_text(rng, 50)
    backward = " ".join(reversed(forward.split()))
    texts = [
        apply_random_edits(rng, base, 1)
        for _ in range(1000)
        for base in (forward, backward)
    ]
    retained = dedup_lines(documents(spark, texts)).filter("n_removed = 0").collect()
    assert sorted(row.doc_id for row in retained) == [0, 1]
    assert sum(pair_counts) < 20 * len(texts)


def test_unrelated_lines_with_common_words_and_phrases_are_rarely_compared(
    spark, monkeypatch
):
    rng = Random(7)
    pair_counts = []
    compare = line_dedup._compared

    def compare_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return compare(pairs, *args)

    def random_words(count):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(count))

    monkeypatch.setattr(line_dedup, "_compared", compare_spy)
    phrases = [random_words(6) for _ in range(5)]
    texts = [f"of the {random_words(3)}" for _ in range(1000)]
    texts += [
        f"{random_words(20)} {rng.choice(phrases)} {random_words(20)}"
        for _ in range(1000)
    ]
    assert dedup_lines(documents(spark, texts)).filter("n_removed = 0").count() == len(
        texts
    )
    assert sum(pair_counts) < len(texts)


def test_edit_distance_threshold_is_exact_at_every_line_length(spark):
    rows, expected = [], []
    for length in range(5, 65):
        for edit_type, replacement in enumerate(([], ["other"])):
            for edits in (length // 5, length // 5 + 1):
                words = [f"w{length}x{edit_type}x{edits}x{n}" for n in range(length)]
                edit_positions = range(2, 3 * edits, 3) if length > 5 else range(edits)
                edited = sum(
                    (
                        replacement if n in edit_positions else [word]
                        for n, word in enumerate(words)
                    ),
                    [],
                )
                expected.append((len(rows), int(edits == length // 5)))
                rows.append(f"{' '.join(words)}\n{' '.join(edited)}")
    assert_rows_equal(
        dedup_lines(documents(spark, rows)).select("doc_id", "n_removed"), expected
    )


def test_borderline_line_finds_its_only_match_in_large_cluster(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_ENVOYS", 1)
    base_words = [f"w{n}" for n in range(40)]

    def make_variant(variant_id, edits):
        return " ".join(
            [*(f"v{variant_id}x{n}" for n in range(edits)), *base_words[edits:]]
        )

    texts = [make_variant(0, 0)] * 2 + [
        make_variant(variant_id, 2) for variant_id in range(60)
    ]
    texts += [make_variant(variant_id, 10) for variant_id in range(5)] + [
        make_variant(5, 11)
    ]
    result = dedup_lines(documents(spark, texts))
    assert_rows_equal(
        result.select("doc_id", "text"),
        brute_force_deduplicate_lines(texts, LineMatchConfig()),
    )


@pytest.fixture
def comparisons(monkeypatch):
    pair_counts, compare = [], line_dedup._compared

    def compare_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return compare(pairs, *args)

    monkeypatch.setattr(line_dedup, "_compared", compare_spy)
    return pair_counts


def test_dissimilar_lines_sharing_long_passage_avoid_all_pairs_comparison(
    spark, comparisons
):
    passage = [f"p{n}" for n in range(42)]

    def make_line(line_id, edits=0):
        prefix = [
            f"w{line_id}x{n}" if n % 3 == 0 and n >= 3 * (edits - 12) else ""
            for n in range(18)
        ]
        return " ".join(
            [word or f"v{line_id}x{n}x{edits}" for n, word in enumerate(prefix)]
            + passage
        )

    # The edited copies keep at most every third prefix word, so all shared n-grams come from the passage.
    texts = [make_line(line_id) for line_id in range(400)]
    texts += [make_line(line_id, 12) for line_id in range(10)] + [
        make_line(line_id, 13) for line_id in range(10, 20)
    ]
    removed = dedup_lines(documents(spark, texts)).filter("n_removed = 1").collect()
    assert sorted(row.doc_id for row in removed) == list(range(400, 410))
    assert sum(comparisons) < 10 * len(texts)


def test_cluster_of_truncated_lines_avoids_all_pairs_comparison(spark, comparisons):
    rng = Random(8)
    base_words = generate_text(rng, 120).split()
    texts = [
        apply_random_edits(rng, " ".join(base_words[: rng.randint(40, 120)]), 3)
        for _ in range(1500)
    ]
    retained = dedup_lines(documents(spark, texts)).filter("n_removed = 0").collect()
    assert [row.doc_id for row in retained] == [0]
    assert sum(comparisons) < 10 * len(texts)


def test_lines_sharing_only_a_phrase_are_not_split_into_words(spark, monkeypatch):
    split_counts = []
    by_rarest_words = line_dedup._by_rarest_words

    def by_rarest_words_spy(df, *args):
        split_counts.append(df.count())
        return by_rarest_words(df, *args)

    monkeypatch.setattr(line_dedup, "_by_rarest_words", by_rarest_words_spy)
    # In a large corpus, many phrases fill a bucket without being among the most frequent.
    monkeypatch.setattr(line_dedup, "_STOCK_PHRASES", 0)
    rng = Random(9)
    common_words = [f"c{n}" for n in range(60)]
    lines = [
        [*(f"p{n % 8}x{k}" for k in range(5)), *rng.sample(common_words, 45)]
        for n in range(800)
    ]
    # Each near duplicate is keyed on only the six n-grams it must share, three of them in the phrase.
    near_duplicates = [
        [f"v{n}x{k}" if k in range(20, 48, 3) else word for k, word in enumerate(line)]
        for n, line in enumerate(lines[:40])
    ]
    docs = documents(spark, [" ".join(line) for line in lines + near_duplicates])
    removed = dedup_lines(docs).filter("n_removed = 1").collect()
    assert sorted(row.doc_id for row in removed) == list(range(800, 840))
    assert split_counts == [0]


def test_driver_holds_no_per_line_or_per_word_data(spark, monkeypatch):
    rng, max_sizes = Random(10), Counter()
    lines = [generate_text(rng, 30) for _ in range(2000)]
    near_duplicates = [apply_random_edits(rng, line, 1) for line in lines]
    docs = documents(
        spark, ["\n".join(doc_lines) for doc_lines in (lines, lines, near_duplicates)]
    )

    def track_max_size(target, name, size_fn):
        original = getattr(target, name)

        def wrapper(value):
            max_sizes[name] = max(max_sizes[name], size_fn(value))
            return original(value)

        monkeypatch.setattr(target, name, wrapper)

    track_max_size(F, "broadcast", lambda df: df.count())
    track_max_size(type(docs), "collect", lambda df: df.count())
    track_max_size(
        F, "lit", lambda value: len(value) if isinstance(value, (str, list)) else 1
    )
    result = dedup_lines(docs).select("doc_id", "n_removed")
    assert_rows_equal(result, [(0, 0), (1, len(lines)), (2, len(lines))])
    assert max(max_sizes.values()) < 100, max_sizes


def test_ngrams_misclassified_as_frequent_do_not_lose_matches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_WORD_SLOTS", 16)
    monkeypatch.setattr(line_dedup, "_LINES_PER_ESTIMATE", 1)
    rng = Random(11)
    base_lines = [generate_text(rng, num_words) for num_words in range(20, 50)]
    texts = [
        apply_random_edits(rng, base, edits)
        for base in base_lines
        for edits in (0, 1, 4, 7, 10)
    ]
    result = dedup_lines(documents(spark, texts))
    assert_rows_equal(
        result.select("doc_id", "text"),
        brute_force_deduplicate_lines(texts, LineMatchConfig()),
    )


def test_handles_edge_case_rows(spark):
    rng = Random(4)
    long_text = generate_text(rng, 20_000)
    rows = [
        (1, "Sign up, now!\n\n---\nsign  UP now\r\nOwn line"),
        *[(2, "SIGN UP NOW")] * 2,
        (3, None),
        (4, ""),
        (None, "Own line\nOwn line"),
        (5, long_text),
        (6, f"---\n{apply_random_edits(rng, long_text, 3)}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "n_lines", "lines")
    expected = [
        (1, "Sign up, now!\n\n---\nOwn line", 5, 1),
        (2, "", 1, 1),
        (3, None, 0, 0),
        (4, "", 1, 0),
        (None, "Own line\nOwn line", 2, 0),
        (5, long_text, 1, 0),
        (6, "---", 2, 1),
    ]
    result = dedup_lines(docs).select("doc_id", "text", "n_lines", "n_removed", "kept")
    assert_rows_equal(result, [(*row, "mine") for row in expected])


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_deduplicated_corpus_has_no_duplicate_lines(spark, small_data, monkeypatch):
    docs = assert_no_python_udf_or_cross_join(
        monkeypatch, lambda: deduplicated_lines(spark, small_data)
    ).collect()
    lines = [
        line
        for doc in docs
        for line in doc.text.split("\n")
        if any(map(str.isalnum, line))
    ]
    assert len(docs) == 200 and len(lines) == len(set(lines))
