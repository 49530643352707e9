"""Tests for toxicity scoring. All insults and their obfuscated spellings are synthetic."""

import math
from random import Random

import pytest

from makeready.llm.lexicon import Lexicon, LexiconMatcher, normalise_words
from makeready.llm.tables import read_corpus
from makeready.llm.toxicity import (
    learn_corpus_lexicon,
    is_held_out,
    learn_lexicon,
    score_toxicity,
    toxicity_scores,
    drop_toxic,
)
from tests.llm.texts import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

LEXICON = Lexicon({"idiot": 2.0, "trash": 1.0, "stupid*": 1.0, "shut up": 0.5})


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}di\N{GREEK SMALL LETTER OMICRON}t",
        "ｉｄｉｏｔ",
        "id\N{ZERO WIDTH SPACE}iot",
        "id\N{COMBINING LONG STROKE OVERLAY}iot",
    ],
)
def test_normalises_obfuscated_spellings(disguised):
    assert normalise_words(f"you {disguised}.") == ["you", "idiot"]


def test_normalisation_preserves_numbers_and_accents():
    assert normalise_words("455 años, $5!") == ["455", "años", "$5"]


@pytest.mark.parametrize(
    ("text", "counts"),
    [
        ("idiot idiot, idiot", {"idiot": 3}),
        ("idiotic antitrash", {}),
        ("stupidity; shut\n up", {"stupid*": 1, "shut up": 1}),
        ("the trash can is not trash", {"trash": 1}),
        ("take out the tr4sh", {}),
    ],
)
def test_entries_match_whole_words_outside_exceptions(text, counts):
    entries = list(LEXICON.weights)
    length_norm = 1 + len(normalise_words(text)) / 100
    rates = LexiconMatcher(entries, LEXICON.exceptions).rates(text)
    assert {
        entries[index]: round(rate * length_norm) for index, rate in rates.items()
    } == counts


def test_scores_are_length_normalised_and_cover_full_text(spark):
    long_text = "fine " * 199_999 + "idiot"
    rows = [(1, "idiot"), (1, "idiot"), (None, long_text), (3, ""), (4, None)]
    docs = with_conflicting_columns(documents(spark, rows), "score", "rates")
    short_score = 1 - math.exp(-2 / 1.01)
    long_score = 1 - math.exp(-2 / 2001)
    expected = [
        (1, short_score, 1),
        (1, short_score, 1),
        (None, long_score, 0),
        (3, 0.0, 0),
        (4, 0.0, 0),
    ]
    assert_rows_equal(
        score_toxicity(docs, LEXICON).select("doc_id", "score", "predicted"), expected
    )
    assert_rows_equal(
        drop_toxic(docs, LEXICON), [(*row, "mine", "mine") for row in rows[2:]]
    )


def test_learns_toxic_terms_but_not_cooccurring_words(spark):
    rng = Random(3)
    toxic = [
        f"{generate_text(rng, 60)} {rng.choice(['zorp', 'grunk'])} forum"
        for _ in range(60)
    ]
    clean = [generate_text(rng, 60) + " forum" * (n % 10 == 0) for n in range(400)]
    rows = [
        *((text, 1) for text in toxic),
        *((text, 0) for text in clean),
        (None, 1),
        ("x", None),
    ]
    lexicon = learn_lexicon(make_df(spark, "text string, toxic int", rows))
    assert lexicon.weights.keys() == {"zorp", "grunk"}


def test_ignores_weak_association_even_if_statistically_significant(spark):
    def make_rows(word, toxic_pct):
        return [(f"{word} {n}", int(n % 100 < toxic_pct)) for n in range(3000)]

    examples = make_df(
        spark,
        "text string, toxic int",
        [*make_rows("forum", 20), *make_rows("garden", 5)],
    )
    assert learn_lexicon(examples).weights == {}


def test_downsampling_does_not_lower_weights(spark):
    rng = Random(5)
    rows = [(f"{generate_text(rng, 99)} zorp", int(n % 4 > 0)) for n in range(400)]
    rows += [(generate_text(rng, 100), 0) for _ in range(1200)]
    examples = make_df(spark, "text string, toxic int", rows)
    lexicon = learn_lexicon(examples, max_entries=1, max_toxic_examples=30)
    assert 1 - math.exp(-lexicon.weights["zorp"] / 2) == pytest.approx(0.75, abs=0.01)


def test_prior_weights_are_kept_unless_contradicted_by_labels(spark):
    rows = [(f"film {n} is about a clown", 0) for n in range(100)]
    prior = Lexicon({"clown": 1.0, "idiot": 2.0}, exceptions=["idiot proof"])
    lexicon = learn_lexicon(make_df(spark, "text string, toxic int", rows), prior)
    assert lexicon == Lexicon({"idiot": 2.0}, ["idiot proof"])


def test_default_lexicon_works_without_labels(spark):
    texts = [
        "You m0rons!",
        "Shut up, you pathetic l0ser.",
        "Empty the trash can.",
        "A dumb error.",
    ]
    assert_rows_equal(
        drop_toxic(documents(spark, texts)).select("doc_id"), [(2,), (3,)]
    )


@pytest.mark.parametrize("rows", [[], [("calm", 0)], [(None, 0), ("", 1)]])
def test_uninformative_training_data_yields_zero_scores(spark, rows):
    lexicon = learn_lexicon(make_df(spark, "text string, toxic int", rows))
    assert_rows_equal(
        score_toxicity(documents(spark, ["idiot"]), lexicon), [(0, "idiot", 0.0, 0)]
    )
    assert score_toxicity(documents(spark, []), lexicon).count() == 0


def test_held_out_labels_do_not_leak_into_training(spark, medium_data, tmp_path):
    read_corpus(spark, medium_data).write.parquet(f"{tmp_path}/documents.parquet")
    labels = read_corpus(spark, medium_data, "labels")
    flipped = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    assert learn_corpus_lexicon(spark, str(tmp_path)) == learn_corpus_lexicon(
        spark, medium_data
    )


def test_held_out_precision_and_recall(spark, large_data):
    scores = toxicity_scores(spark, large_data).filter("held_out")
    rows = scores.join(read_corpus(spark, large_data, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
