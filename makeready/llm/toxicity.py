"""Score texts with a weighted lexicon, and learn such a lexicon from labelled texts.

A text's score is ``1 - exp(-x)``, where ``x`` is the sum of its matched weights per unit of length.
This is a noisy-OR model: the probability that at least one match makes the text toxic. Weights are
fitted to the same model, so a word that merely co-occurs with insults is explained away by them.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    crc32,
    inline,
    lit,
    log,
    pmod,
    xxhash64,
    zeroifnull,
)

from makeready.llm.arrays import rechunk_batches, runs, split_words
from makeready.llm.lexicon import (
    ENGLISH_ABUSE,
    Lexicon,
    LexiconMatcher,
    folded_entry,
    normalise_words,
)
from makeready.llm.tables import read_corpus
from makeready.workspace import materialize, scratch_scope

THRESHOLD = 0.3

_STEM_LENGTHS = (4, 5, 6, 7)
_TERM_COUNT_CHUNK_BYTES = 4 << 20
_MIN_LIKELIHOOD_RATIO = 6.0
_MIN_EFFECT_SIZE = 0.3
_FIT_ITERATIONS = 300
_MIN_WEIGHT = 0.05


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_ABUSE, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the document-level ``score`` (0 to 1) and ``predicted`` (0 or 1) columns.

    Every row is kept and scored on its ``text`` alone. Null and empty texts score 0.
    """
    scored = docs.withColumn("score", _toxicity_score(lexicon))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_ABUSE, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(_toxicity_score(lexicon) < threshold)


def learn_lexicon(
    examples: DataFrame,
    prior: Lexicon = Lexicon({}),
    max_entries: int = 20_000,
    max_toxic_examples: int = 20_000,
    penalty: float = 1.0,
) -> Lexicon:
    """Learn words and stems, with their weights, from rows of ``text`` and ``toxic`` (0 or 1).

    Term counts use all examples, but duplicate texts count once when fitting weights. Unlabelled
    rows are ignored, and no entries are added unless both classes are present.

    Args:
        examples: The labelled texts.
        prior: The initial lexicon. Its exceptions are preserved, and its weights change only as
            far as the examples support.
        max_entries: The model size: the maximum number of discriminative terms to select and fit.
        max_toxic_examples: The maximum number of toxic texts sampled for fitting. The sample is
            reweighted to represent all of them.
        penalty: The L1 penalty on weights; higher values give a smaller, more conservative lexicon.
    """
    with scratch_scope():
        labelled = examples.select(
            "text", (col("toxic").cast("int") > 0).alias("toxic")
        )
        labelled = materialize(labelled.dropna())
        prior_terms = set(map(folded_entry, prior.weights))
        new_terms = [
            term
            for term in _select_discriminative_terms(labelled, max_entries)
            if term not in prior_terms
        ]
        entries = [*prior.weights, *new_terms]
        rates_col = _match_rates(entries, prior.exceptions).alias("rates")
        rates_df = labelled.select("toxic", xxhash64("text").alias("draw"), rates_col)
        rates_df = materialize(rates_df.distinct())
        clean_rates = (
            rates_df.filter("NOT toxic")
            .select(inline("rates"))
            .groupBy("entry")
            .sum("rate")
        )
        costs = np.full(len(entries), float(penalty))
        for entry, rate in clean_rates.collect():
            costs[entry] += rate
        toxic_df = rates_df.filter("toxic AND size(rates) > 0")
        sample = toxic_df.orderBy("draw").limit(max_toxic_examples).toArrow()["rates"]
        sample_weight = toxic_df.count() / max(len(sample), 1)
    prior_counts = penalty * np.array(
        [prior.weights.get(entry, 0.0) for entry in entries]
    )
    weights = (
        _fit_weights(sample.combine_chunks(), sample_weight, costs, prior_counts)
        .round(4)
        .tolist()
    )
    return Lexicon(
        {e: w for e, w in zip(entries, weights) if w >= _MIN_WEIGHT}, prior.exceptions
    )


def is_held_out() -> Column:
    """Return whether a ``doc_id`` is in the 25% holdout set used to measure accuracy."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def learn_corpus_lexicon(
    spark: SparkSession, data_dir: str, max_labels: int = 500_000
) -> Lexicon:
    """Refine the default lexicon on the labelled documents that are not in the holdout set.

    At most ``max_labels`` labels are sampled by id, and broadcast to avoid shuffling the texts.
    """
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    labels = labels.select("doc_id", "toxic").dropna().distinct()
    is_sampled = pmod(xxhash64("doc_id"), lit(labels.count() or 1)) < max_labels
    sample = (
        labels.filter(is_sampled)
        .orderBy(F.hash("doc_id"), *labels.columns)
        .limit(max_labels)
    )
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return learn_lexicon(
        docs.join(broadcast(materialize(sample)), "doc_id"), ENGLISH_ABUSE
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    scored = score_toxicity(
        read_corpus(spark, data_dir), learn_corpus_lexicon(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _toxicity_score(lexicon: Lexicon) -> Column:
    entries = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    if min(weights, default=0) < 0:
        raise ValueError("weights cannot be negative; use exceptions instead")

    @arrow_udf("double")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(entries, lexicon.exceptions)
        for texts in batches:
            matches = (matcher.rates(text.as_py()).items() for text in texts)
            raw_scores = (
                sum(weights[entry] * rate for entry, rate in rates) for rates in matches
            )
            yield pa.array(
                [1 - math.exp(-raw_score) for raw_score in raw_scores], pa.float64()
            )

    return toxicity_udf("text")


def _match_rates(entries: Sequence[str], exceptions: Sequence[str]) -> Column:
    @arrow_udf("array<struct<entry: int, rate: double>>")
    def rates_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(entries, exceptions)
        arrow_type = pa.list_(pa.struct({"entry": pa.int32(), "rate": pa.float64()}))
        for texts in batches:
            yield pa.array(
                [list(matcher.rates(text.as_py()).items()) for text in texts],
                arrow_type,
            )

    return rates_udf("text")


def _select_discriminative_terms(labelled: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems most associated with toxicity, ranked by log-likelihood ratio.

    With enough examples even a slight association is significant, so a term must also reach a
    minimum effect size: the fraction of its otherwise clean texts that are toxic.
    """
    base_rate = labelled.agg(avg(col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return []
    counts = labelled.mapInArrow(_count_terms, "term string, texts long, toxic long")
    totals = counts.groupBy("term").sum("texts", "toxic").toDF("term", "texts", "toxic")
    toxic_rate = col("toxic") / col("texts")
    llr = col("texts") * sum(
        zeroifnull(observed * log(observed / expected))
        for observed, expected in (
            (toxic_rate, base_rate),
            (1 - toxic_rate, 1 - base_rate),
        )
    )
    effect_size = (toxic_rate - base_rate) / (1 - base_rate)
    candidates = totals.filter(
        (effect_size >= _MIN_EFFECT_SIZE) & (llr >= _MIN_LIKELIHOOD_RATIO)
    )
    top_terms = candidates.orderBy(llr.desc(), "term").limit(max_terms).collect()
    # A stem that matches no more toxic texts than one longer term would only risk false positives.
    redundant_stems = {
        (f"{row.term[:n]}*", row.toxic)
        for row in top_terms
        for n in _STEM_LENGTHS
        if row.term[n:] != "*"
    }
    return [
        row.term for row in top_terms if (row.term, row.toxic) not in redundant_stems
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "text", _TERM_COUNT_CHUNK_BYTES):
        normalised = [
            " ".join(normalise_words(text)) for text in chunk["text"].to_pylist()
        ]
        vocabulary, word_ids, word_doc_idx = split_words(
            pa.array(normalised, pa.string())
        )
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        for forms in (
            vocabulary,
            *(_stems(vocabulary, length) for length in _STEM_LENGTHS),
        ):
            forms = forms.dictionary_encode(null_encoding="encode")
            pairs = np.sort(
                forms.indices.to_numpy().astype(np.int64)[word_ids] * len(chunk)
                + word_doc_idx
            )
            term_ids, doc_idx = np.divmod(pairs[runs(pairs)[0]], len(chunk))
            starts, doc_counts = runs(term_ids)
            toxic_counts = np.add.reduceat(is_toxic[doc_idx], starts, dtype=np.int64)
            terms = forms.dictionary.take(term_ids[starts])
            yield pa.record_batch(
                {"term": terms, "texts": doc_counts, "toxic": toxic_counts}
            ).drop_null()


def _stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's first ``length`` characters plus ``*``, or null if the word is shorter."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.less(pc.utf8_length(words), length), None, stems)


def _fit_weights(
    toxic_rates: pa.ListArray,
    sample_weight: float,
    costs: np.ndarray,
    prior_counts: np.ndarray,
) -> np.ndarray:
    """Maximise the toxic texts' log scores, plus ``prior_count * log(weight) - cost * weight``.

    A weight's cost is its entry's summed rate in clean texts plus the penalty. Its prior count is a
    pseudo-count that offsets the penalty at the prior weight. Updates are multiplicative, based on
    the ratio of gain to cost, which keeps the weights non-negative.
    """
    doc_idx = toxic_rates.value_parent_indices().to_numpy()
    entries, rates = (column.to_numpy() for column in toxic_rates.flatten().flatten())
    weights = 0.1 / costs
    for _ in range(_FIT_ITERATIONS):
        raw_scores = np.bincount(doc_idx, weights[entries] * rates).clip(1e-9, 50)
        gains = sample_weight * np.bincount(
            entries, rates / np.expm1(raw_scores)[doc_idx], len(costs)
        )
        weights *= np.sqrt((gains + prior_counts / weights) / costs).clip(0.5, 1.2)
    return weights
