"""Remove duplicate and near-duplicate lines from a corpus.

Candidates come from prefix filtering. Each line emits its rarest word n-grams or word combinations
as blocking keys, more of them than its edit budget can change. By the pigeonhole principle two
similar lines then share a key (Xiao et al., 2008), so bucketing by key misses no similar pair.
Candidates are verified by edit similarity, and only the first occurrence in each connected
component is kept.

Large buckets are not expanded into all pairs. Their lines are first compared with a pivot and a few
neighbours to form clusters, leaving only cross-cluster pairs to check. If there are many of those,
a pair must also share one of the rarest words in the bucket. Lines that only contain a common
phrase skip this step, because their matches are found in other buckets.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    getbit,
    greatest,
    lag,
    lead,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    percentile,
    pmod,
    posexplode,
    rint,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from makeready.llm.selection import bloom_semi_join, deduplicate_by_id, bloom_anti_join
from makeready.llm.tables import read_corpus
from makeready.operators.graphs import connected_components
from makeready.operators.joins import lookup
from makeready.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    short_lived_shuffles,
)

_WORD_CHARACTER = r"\p{javaLetterOrDigit}\p{M}"
_FIVE_DIGIT_CODES = range(0x10000, 0x100000)
# The following settings tune performance and do not affect the result.
# Number of hash slots used to count word frequencies.
_WORD_SLOTS = 1 << 16
# A blocking key is a weighted sum of word ranks. Near-equal multipliers make rare keys sort first.
_WORD_HASH_MULTIPLIERS = (262147, 258127, 266293, 254161)
# Lines with at most this edit budget are short: they have too few n-grams to avoid common ones.
_SHORT_LINE_MAX_EDITS = 3
# Shared n-grams required to compare long lines. A single common phrase rarely yields this many.
_TARGET_SHARED_NGRAMS = 6
# Sampling interval for frequency estimates, and the maximum number of stock phrases to track.
_LINES_PER_ESTIMATE, _STOCK_PHRASES = 16, 1 << 17
_STOCK_PHRASE_KEY_OFFSET = 1 << 50
# Buckets with more lines than this are large, and use pivots instead of all-pairs comparison.
_PIVOT_BUCKET_THRESHOLD = 32
# Same-pivot neighbours to compare first. The rest are compared only if still in different clusters.
_ENVOYS = 2
_SPARK_CONF_OVERRIDES = {
    # The driver regenerates the plan description after every stage and retains the last one.
    "spark.sql.ui.explainMode": "simple",
    # Only correlated subqueries are unsafe in a lambda, and the lookup tables are uncorrelated.
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
}


@dataclass(frozen=True)
class LineMatchConfig:
    """Threshold for treating two distinct lines as near-duplicates.

    Attributes:
        similarity: Minimum value of 1 - edits / word count of the longer line, where an edit
            inserts, deletes or replaces one word.
    """

    similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("need a similarity in (0, 1]")


def dedup_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add or replace ``n_lines`` and ``n_removed``.

    Lines are split on ``\\n`` and compared by their lowercase words, ignoring punctuation. In each
    duplicate group, the line with the lowest ``doc_id`` and line number is kept verbatim. Lines
    without words are always kept. A document that loses all its lines gets an empty text, and a
    null text stays null. Rows with the same id are merged into one document with the maximum text.
    Rows with a null id are excluded from matching and keep all their lines.
    """
    docs = deduplicate_by_id(docs)
    docs_with_id = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    spark = docs.sparkSession
    scratch_dir = create_scratch_folder(spark)
    with scratch_scope(), short_lived_shuffles(spark), _override_spark_conf(spark):
        coded = materialize(_encode_lines(docs_with_id))
        unique_lines = materialize(
            coded.groupBy("digest", "length")
            .agg(
                F.min(struct("place", "line")).alias("first"),
                count("*").alias("copies"),
            )
            .select("first.*", "copies")
        )
        near_duplicates = _find_near_duplicate_lines(
            _generate_candidates(coded, unique_lines, match), coded, unique_lines, match
        )
        _collect_kept_line_numbers(unique_lines, near_duplicates).write.parquet(
            scratch_dir, mode="append"
        )
    return _filter_document_lines(docs, spark.read.parquet(scratch_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicates and near-duplicates of earlier lines removed."""
    return dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


@contextmanager
def _override_spark_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``_SPARK_CONF_OVERRIDES``, restoring the session's values on exit."""
    original_conf = {name: spark.conf.get(name) for name in _SPARK_CONF_OVERRIDES}
    try:
        for name, value in _SPARK_CONF_OVERRIDES.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "doc_id", posexplode(F.split("text", "\n")).alias("number", "raw")
    )
    return lines.select(struct("doc_id", "number").alias("place"), "raw")


def _split_line_words(line_col: str) -> Column:
    """Split a line into lowercase words, with an empty string as the first and last element."""
    padded = concat(lit(" "), lower(line_col), lit(" "))
    return F.split(padded, f"[^{_WORD_CHARACTER}]+")


def _has_words(line: Column) -> Column:
    return line.rlike(f"[{_WORD_CHARACTER}]")


def _edit_budget(fraction: float, length: Column) -> Column:
    """Return the number of edits that make up ``fraction`` of a line, rounded down."""
    return (length * (min(fraction, 1) + 1e-12)).cast("int")


def _min_length_for_edits(edits: int, match: LineMatchConfig) -> int:
    """Return the minimum line length that allows the given number of edits."""
    return math.ceil(edits / (1 - match.similarity + 1e-12))


def _encode_lines(docs: DataFrame) -> DataFrame:
    """Encode each line with words as a ``line`` id, ``place``, ``length``, ``digest`` and ``codes``."""

    def hash_word(word: Column) -> Column:
        return pmod(xxhash64(word), len(_FIVE_DIGIT_CODES)).cast("int")

    length = size("words") - 2
    tokenized = (
        _explode_lines(docs)
        .filter(_has_words(col("raw")))
        .withColumn("words", _split_line_words("raw"))
    )
    return tokenized.select(
        "place",
        length.alias("length"),
        xxhash64("words").alias("digest"),
        F.slice(transform("words", hash_word), 2, length).alias("codes"),
    ).withColumn("line", monotonically_increasing_id())


def _generate_candidates(
    coded: DataFrame, unique_lines: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Generate candidates among ``unique_lines`` with :func:`_pair_within_buckets`.

    Any key ordering finds every similar pair, so sampled frequencies are sufficient. Shorter and
    longer lines run in separate passes, which halves peak shuffle disk usage. Mid-length lines are
    in both, but a pair is emitted only in the pass (``turn``) of its longer line.
    """
    sample = coded.filter(col("digest") % _LINES_PER_ESTIMATE == 0)
    sample = materialize(sample.selectExpr("digest AS line", "length", "codes"))
    word_frequencies = _build_word_frequency_table(sample)
    phrase_filter = _build_stock_phrase_filter(
        _generate_blocking_keys(sample, word_frequencies, None, match)
    )

    exact_duplicates = coded.join(unique_lines, "line", "left_anti")
    length = col("length")
    lines = bloom_anti_join(
        coded["line", "length", "codes"], exact_duplicates, ["line"], serial=True
    )
    median_length = lit(int(coded.agg(percentile(length, 0.5, length)).first()[0] or 0))
    pass_filters = length <= median_length, length > median_length - _edit_budget(
        1 - match.similarity, median_length + 1
    )
    keys_by_pass = (
        _generate_blocking_keys(
            lines.filter(condition), word_frequencies, phrase_filter, match
        )
        for condition in pass_filters
    )
    shorter, longer = (
        _pair_within_buckets(blocking_keys, match) for blocking_keys in keys_by_pass
    )
    longer = longer.filter(col("one").isNull() | (col("one.length") > median_length))
    shorter = materialize(shorter)
    longer = materialize(longer)
    return shorter.withColumn("turn", lit(0)).union(longer.withColumn("turn", lit(1)))


def _slot_index(code: Column) -> Column:
    return code.bitwiseAND(_WORD_SLOTS - 1)


def _build_lookup_table(entries: DataFrame) -> Column:
    """Build a constant array holding the bitwise OR of every ``value`` in each ``slot``.

    A scalar subquery ships to the tasks as a single 0.5 MB block. A literal would need one object
    per slot, which the driver prints, compares and serialises with every plan that contains it.
    """
    empty_slots = entries.sparkSession.range(_WORD_SLOTS).selectExpr(
        "id AS slot", "0L AS value"
    )
    slots = (
        empty_slots.unionByName(entries)
        .groupBy("slot")
        .agg(bit_or("value").alias("value"))
    )
    sorted_slots = sort_array(collect_list(struct("slot", "value")))
    return materialize(slots.agg(sorted_slots["value"].alias("values"))).scalar()


def _build_word_frequency_table(coded: DataFrame) -> Column:
    """Build a lookup table of log-scaled word frequency per slot.

    One step on the scale exceeds any word code, so frequency dominates when the two are added.
    """
    words = coded.select(explode("codes").alias("code"))
    counts = words.groupBy(_slot_index(col("code")).alias("slot")).count()
    log_frequency = rint(4 * log2("count")).cast("long")
    return _build_lookup_table(
        counts.select("slot", (log_frequency * _FIVE_DIGIT_CODES.stop).alias("value"))
    )


def _bloom_positions(key: Column) -> tuple[list[Column], Column]:
    """Return the two Bloom filter slots for an n-gram key, and the bit index used in both."""
    bit = shiftright(key, 16).bitwiseAND(63).cast("int")
    return [_slot_index(key), _slot_index(shiftright(key, 22))], bit


def _build_stock_phrase_filter(blocking_keys: DataFrame) -> Column:
    """Build a Bloom filter of stock phrases: n-grams that are frequent though their words are not.

    These are the keys emitted by the most lines. False positives affect all lines equally, so no
    pair is lost.
    """
    counts = (
        blocking_keys.filter("bucket >= 0")
        .repartition("bucket")
        .distinct()
        .groupBy("bucket")
        .count()
    )
    most_frequent = (
        counts.filter("count > 1")
        .orderBy(desc("count"), "bucket")
        .limit(_STOCK_PHRASES)
    )
    slots, bit = _bloom_positions(col("bucket"))
    bitmask = call_function("shiftleft", lit(1).cast("long"), bit).alias("value")
    return _build_lookup_table(
        most_frequent.select(explode(array(*slots)).alias("slot"), bitmask)
    )


def _generate_blocking_keys(
    lines: DataFrame,
    word_frequencies: Column,
    phrase_filter: Column | None,
    match: LineMatchConfig,
) -> DataFrame:
    """Return one row per blocking key (``bucket``) of each ``line``, with the line's ``length``."""

    def rank_word(code: Column) -> Column:
        return word_frequencies[_slot_index(code)] + code

    buckets = concat(
        _rarest_ngram_keys(phrase_filter, match), _rarest_combination_keys(match)
    )
    ranked = lines.withColumn("ranks", transform("codes", rank_word))
    keyed = ranked.select("line", "length", buckets.alias("buckets"))
    # A plain explode would make Spark evaluate the buckets twice, first to check for emptiness.
    return keyed.select(
        explode_outer("buckets").alias("bucket"), "line", "length"
    ).dropna()


def _hash_ranks(ranks: Iterable[Column]) -> Column:
    return reduce(
        add,
        (rank * multiplier for rank, multiplier in zip(ranks, _WORD_HASH_MULTIPLIERS)),
    )


def _ngram_width(match: LineMatchConfig) -> int:
    """Return the largest n-gram width at which the allowed edits change at most 60% of n-grams."""
    widths = range(2, len(_WORD_HASH_MULTIPLIERS) + 1)
    return max(
        (width for width in widths if width * (1 - match.similarity) < 0.61), default=1
    )


def _min_intact_ngrams(length: Column, match: LineMatchConfig) -> Column:
    """Return a lower bound on the n-grams shared with a similar line, unless both lines are short.

    Each edit changes up to n n-grams.
    """
    width = _ngram_width(match)
    effective_length = greatest(
        length, lit(_min_length_for_edits(_SHORT_LINE_MAX_EDITS + 1, match))
    )
    return (
        effective_length
        - width
        + 1
        - _edit_budget(width * (1 - match.similarity + 1e-12), effective_length)
    )


def _required_shared_ngrams(length: Column, match: LineMatchConfig) -> Column:
    """Return how many intact n-grams a line is guaranteed to emit as blocking keys."""
    third_of_intact = (_min_intact_ngrams(length, match) / 3).cast("long")
    return greatest(lit(1), least(third_of_intact, lit(_TARGET_SHARED_NGRAMS)))


def _ngram_keys(width: int) -> Column:
    """Apply :func:`_hash_ranks` to each n-gram. Adding shifted arrays is cheaper than rank lookups."""
    keys, *shifted = (
        F.slice("ranks", n + 1, col("length") - width + 1) for n in range(width)
    )

    def extend_keys(keys: Column, n: int) -> Column:
        def add_rank(key: Column, rank: Column) -> Column:
            return (
                key + rank * _WORD_HASH_MULTIPLIERS[n + 1]
                if n
                else _hash_ranks([key, rank])
            )

        return zip_with(keys, shifted[n], add_rank)

    return reduce(extend_keys, range(width - 1), keys)


def _rarest_ngram_keys(phrase_filter: Column | None, match: LineMatchConfig) -> Column:
    """Return the keys for matching long lines: the rarest n-grams, ranking stock phrases last."""
    length = col("length")
    width = _ngram_width(match)

    def demote_stock_phrase(key: Column) -> Column:
        (first_slot, second_slot), bit = _bloom_positions(key)
        is_stock_phrase = (getbit(phrase_filter[first_slot], bit) == 1) & (
            getbit(phrase_filter[second_slot], bit) == 1
        )
        # Arrays with non-nullable elements sort several times faster.
        return coalesce(
            when(is_stock_phrase, key + _STOCK_PHRASE_KEY_OFFSET), key, lit(0)
        )

    ngrams = (
        _ngram_keys(width)
        if phrase_filter is None
        else transform(_ngram_keys(width), demote_stock_phrase)
    )
    suffix_length = _min_intact_ngrams(length, match) - _required_shared_ngrams(
        length, match
    )
    prefix = F.slice(
        sort_array(ngrams), 1, (length - width + 1 - suffix_length).cast("int")
    )
    min_length = (
        _min_length_for_edits(_SHORT_LINE_MAX_EDITS + 1, match)
        - _SHORT_LINE_MAX_EDITS
        - 1
    )
    return when(length >= min_length, prefix).otherwise(array())


def _rarest_combination_keys(match: LineMatchConfig) -> Column:
    """Return the keys for matching short lines: combinations of their rarest words, as negatives.

    A line emits one key for every way of omitting as many of those words as its edit budget.
    """
    length = col("length")
    min_length = max(_min_length_for_edits(1, match) - 1, 1)
    max_edits = _edit_budget(1 - match.similarity, length)
    width = min(min_length, len(_WORD_HASH_MULTIPLIERS))

    def hash_combinations(ranks: Column) -> Column:
        index_combinations = sorted(
            map(list, combinations(range(width + _SHORT_LINE_MAX_EDITS), width)),
            key=max,
        )
        num_combinations = lit(
            [math.comb(width + n, n) for n in range(_SHORT_LINE_MAX_EDITS + 1)]
        )[max_edits]
        return transform(
            F.slice(lit(index_combinations), 1, num_combinations),
            lambda indices: -1
            - _hash_ranks(get(ranks, indices[n]) for n in range(width)),
        )

    # Pass the sorted ranks through a lambda so they are sorted once, not once per combination.
    keys = flatten(transform(array(sort_array("ranks")), hash_combinations))
    return when(
        (length >= min_length) & (max_edits <= _SHORT_LINE_MAX_EDITS), keys
    ).otherwise(array())


def _pair_within_buckets(blocking_keys: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the candidate pairs (``one``, ``other``) in each ``bucket``, with the bucket ``size``.

    Large buckets are not paired: each of their lines is listed as ``other`` with a null ``one``.
    """
    bucket_window = Window.partitionBy("bucket")
    is_large = col("size") > _PIVOT_BUCKET_THRESHOLD
    return (
        blocking_keys.withColumn("size", count("*").over(bucket_window))
        .filter("size > 1")
        .select("bucket", "size", struct("line", "length").alias("other"))
        .withColumn(
            "one", collect_list(when(~is_large, col("other"))).over(bucket_window)
        )
        .withColumn("one", explode_outer("one"))
        .filter(is_large | _passes_length_filter("one", "other", match))
    )


def _find_near_duplicate_lines(
    candidates: DataFrame,
    coded: DataFrame,
    unique_lines: DataFrame,
    match: LineMatchConfig,
) -> DataFrame:
    """Return the ``place`` of each line that directly or transitively matches an earlier one."""

    def verify_pairs(pairs: DataFrame, lines: DataFrame) -> DataFrame:
        pairs = materialize(pairs)
        line_ids = pairs.select(explode(array("one_line", "other_line")).alias("line"))
        return _compared(pairs, _get_encoded_strings(lines, line_ids), match)

    # A single shared word combination is enough to meet the n-gram overlap threshold.
    candidates = candidates.withColumn(
        "times", when(col("bucket") < 0, _TARGET_SHARED_NGRAMS).otherwise(1)
    )
    large_buckets = materialize(_get_large_bucket_members(candidates, unique_lines))
    large_bucket_lines = materialize(
        bloom_semi_join(coded["line", "codes"], large_buckets, ["line"], serial=True)
    )
    clusters = connected_components(
        verify_pairs(_generate_pivot_pairs(large_buckets, match), large_bucket_lines)
    )

    small_bucket_pairs = candidates.filter("one IS NOT NULL").select(
        "one", "other", "times"
    )
    # Drop single-cluster buckets before merging, or their n-grams would count as shared with others.
    unresolved = _find_unresolved_buckets(large_buckets, clusters).select(
        large_buckets.columns
    )
    memberships = materialize(
        _flag_required_memberships(_merge_overlapping_buckets(unresolved), match)
    )
    required = _find_unresolved_buckets(
        memberships.filter("is_needed").drop("stake", "is_needed"), clusters
    )
    collisions = small_bucket_pairs.union(
        _find_cross_cluster_candidates(required, large_bucket_lines, match)
    ).union(_count_pruned_collisions(small_bucket_pairs, memberships))
    edges = verify_pairs(_filter_by_min_overlap(collisions, match), coded)
    return _find_non_first_occurrences(
        connected_components(edges.union(clusters)), unique_lines
    )


def _get_large_bucket_members(
    candidates: DataFrame, unique_lines: DataFrame
) -> DataFrame:
    """Return one row per large bucket and ``line``, with the ``times`` the line emits that key.

    ``size`` is the number of lines in the bucket. ``company`` is the total size of the line's
    buckets, and ``home`` is the largest of them.
    """
    duplicate_counts = unique_lines.filter("copies > 1")["line", "copies"]
    line_window = Window.partitionBy("line")
    largest_bucket = F.max(struct("size", "bucket")).over(line_window)["bucket"]
    counts_by_pass = (
        F.sum(when(col("turn") == pass_id, col("times"))) for pass_id in (0, 1)
    )
    return (
        candidates.filter("one IS NULL")
        .groupBy("bucket", "other.line", "other.length")
        .agg(greatest(*counts_by_pass).alias("times"))
        .withColumn("size", count("*").over(Window.partitionBy("bucket")))
        .filter("size > 1")
        .join(duplicate_counts, "line", "left")
        .withColumns(
            {"company": F.sum("size").over(line_window), "home": largest_bucket}
        )
    )


def _generate_pivot_pairs(memberships: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Pair each line with its pivots, and with the same-pivot lines adjacent to it in length."""
    large_buckets = memberships.filter(col("size") > _PIVOT_BUCKET_THRESHOLD)
    large_buckets = large_buckets.withColumn("other", struct("line", "length"))
    # The line with the most copies and bucket neighbours is representative, not a chance collision.
    pivot = F.max(struct("copies", "company", "other"))["other"].alias("pivot")
    length_window = Window.partitionBy("pivot").orderBy("other.length", "other.line")
    neighbours = (lag("other", n + 1).over(length_window) for n in range(_ENVOYS))
    collisions = (
        lookup(large_buckets, large_buckets.groupBy("bucket").agg(pivot), ["bucket"])
        .groupBy("pivot", "other")
        .agg(F.sum("times").alias("times"))
        .filter(col("times") >= _required_shared_ngrams(col("other.length"), match))
        .withColumn("one", array("pivot", *neighbours))
        .withColumn("one", explode("one"))
    )
    return _filter_by_min_overlap(
        _filter_and_orient_by_length(collisions, match), match
    )


def _merge_overlapping_buckets(memberships: DataFrame) -> DataFrame:
    """Merge each bucket into the ``home`` bucket shared by a majority of its lines, if any.

    Lines with a common passage are then paired once, not once per n-gram. Buckets are merged
    whole, so no pair is lost.
    """
    merge_targets = (
        memberships.groupBy("bucket", "size", "home").count().filter("2 * count > size")
    )
    merged = lookup(
        memberships.drop("home"), merge_targets["bucket", "home"], ["bucket"], "left"
    )
    merged = merged.withColumn("bucket", coalesce("home", "bucket"))
    return merged.groupBy("bucket", "line", "length").agg(F.sum("times").alias("times"))


def _flag_required_memberships(seats: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Add ``stake`` (the line's total ``times``) and ``is_needed`` to each bucket membership.

    Similar lines share at least the required number of n-grams for either line. A line whose total
    is lower therefore shares a small bucket with each of its matches, so its large-bucket
    memberships can be pruned.
    """
    with_totals = seats.withColumn(
        "stake", F.sum("times").over(Window.partitionBy("line"))
    )
    return with_totals.withColumn(
        "is_needed", col("stake") >= _required_shared_ngrams(col("length"), match)
    )


def _count_pruned_collisions(
    small_bucket_pairs: DataFrame, seats: DataFrame
) -> DataFrame:
    """Return, as ``times``, an upper bound on each pair's collisions in pruned memberships."""
    line_totals = seats.select("line", struct("stake", "is_needed")).distinct()
    pairs = bloom_semi_join(
        small_bucket_pairs.select("one", "other", "one.line"),
        seats,
        ["line"],
        serial=True,
    )
    return (
        pairs.distinct()
        .join(line_totals.toDF("line", "ones"), "line")
        .withColumn("line", col("other.line"))
        .join(line_totals.toDF("line", "others"), "line")
        .filter("NOT (ones.is_needed AND others.is_needed)")
        .select("one", "other", least("ones.stake", "others.stake").alias("times"))
    )


def _find_unresolved_buckets(memberships: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the memberships of buckets that span multiple clusters.

    ``family`` is the line's cluster, ``largest`` is the bucket's largest cluster, and ``pairs`` is
    the bucket's number of cross-cluster pairs per line.
    """
    clustered = memberships.join(clusters.toDF("line", "family"), "line", "left")
    clustered = materialize(clustered.withColumn("family", coalesce("family", "line")))
    largest_cluster = F.max(struct("count", "family"))["family"].alias("largest")
    pairs_per_line = expr("(sum(count) - sum(pow(count, 2)) / sum(count)) / 2").alias(
        "pairs"
    )
    bucket_stats = (
        clustered.groupBy("bucket", "family")
        .count()
        .groupBy("bucket")
        .agg(largest_cluster, pairs_per_line)
    )
    return materialize(lookup(clustered, bucket_stats.filter("pairs > 0"), ["bucket"]))


def _find_cross_cluster_candidates(
    seats: DataFrame, coded: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Return cross-cluster candidate pairs, with an upper bound on their overlap as ``times``."""
    needs_split = col("pairs") > _PIVOT_BUCKET_THRESHOLD
    unsplit = seats.filter(~needs_split).withColumn("word", lit(0))
    split = _by_rarest_words(seats.filter(needs_split), coded, match)
    right = materialize(split.unionByName(unsplit, allowMissingColumns=True))
    right = right.withColumn("other", struct("line", "length"))
    left = right.filter("family != largest").selectExpr(
        "bucket", "word", "other AS one", "struct(family, times, previous) AS own"
    )
    collisions = (
        left.join(right, ["bucket", "word"])
        .filter("family = largest OR own.family < family")
        # Lines that also share the previous word have already been paired.
        .filter("(own.previous = previous) IS NOT TRUE")
        .withColumn("times", least("own.times", "times"))
    )
    return _filter_and_orient_by_length(collisions, match)


def _by_rarest_words(
    seats: DataFrame, coded: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Expand each membership to one row per prefix ``word``, along with the ``previous`` word.

    Words are ordered by how many lines in the bucket contain them, so a common passage sorts last.
    Every word before the first shared one costs an edit, which bounds the prefix. Words found in
    only one cluster sort first, and are counted but not emitted.
    """
    words = materialize(
        seats.join(coded, "line")
        .select(*seats.columns, explode("codes").alias("word"))
        .groupBy(*seats.columns, "word")
        .agg(count("*").alias("uses"))
    )
    is_shared = (F.min("family") < F.max("family")).alias("is_shared")
    word_stats = words.groupBy("bucket", "word").agg(
        count("*").alias("holders"), is_shared
    )
    frequency_desc_window = Window.partitionBy("bucket", "line").orderBy(
        desc("holders"), desc("word")
    )
    num_preceding = col("length") - F.sum("uses").over(frequency_desc_window)
    return (
        lookup(words, word_stats.filter("is_shared"), ["bucket", "word"])
        .withColumns(
            {
                "before": num_preceding,
                "previous": lead("word").over(frequency_desc_window),
            }
        )
        .filter(col("before") <= _edit_budget(1 - match.similarity, col("length")))
        .select(*seats.columns, "word", "previous")
    )


def _passes_length_filter(
    longer_col: str, shorter_col: str, match: LineMatchConfig
) -> Column:
    """Check that the first line is longer and its edit budget covers the length difference.

    Ties in length are broken by line id.
    """
    longer = col(longer_col)
    shorter = col(shorter_col)
    length_diff = longer["length"] - shorter["length"]
    max_edits = _edit_budget(1 - match.similarity, longer["length"])
    return length_diff.between(1, max_edits) | (length_diff == 0) & (max_edits > 0) & (
        longer["line"] < shorter["line"]
    )


def _filter_and_orient_by_length(
    collisions: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Keep the ``collisions`` that pass the length filter, with the longer line as ``one``."""
    is_longer = _passes_length_filter("one", "other", match)
    return collisions.filter(
        is_longer | _passes_length_filter("other", "one", match)
    ).select(
        when(is_longer, col("one")).otherwise(col("other")).alias("one"),
        when(is_longer, col("other")).otherwise(col("one")).alias("other"),
        "times",
    )


def _filter_by_min_overlap(collisions: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Keep the pairs that share a word combination or the required number of n-grams."""
    pair_keys = col("one.line").alias("one_line"), col("other.line").alias("other_line")
    has_min_overlap = F.sum("times") >= _required_shared_ngrams(
        F.min("other.length"), match
    )
    pairs = collisions.groupBy(*pair_keys).agg(has_min_overlap.alias("is_enough"))
    return pairs.filter("is_enough").drop("is_enough")


def _get_encoded_strings(coded: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Return the encoded string (``spelling``) for ``line_ids`` only, to avoid shuffling the rest."""
    encoded_string = _codes_to_string("codes").alias("spelling")
    return materialize(
        bloom_semi_join(coded, line_ids, ["line"], serial=True).select(
            "line", encoded_string
        )
    )


def _compared(pairs: DataFrame, spelt: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the (``one_line``, ``other_line``) pairs within the edit budget, as ``one``, ``other``."""
    joined = pairs.join(spelt.toDF("one_line", "ones"), "one_line")
    joined = joined.join(spelt.toDF("other_line", "others"), "other_line")

    def is_within_distance(threshold: Column) -> Column:
        return call_function("levenshtein", col("ones"), col("others"), threshold) >= 0

    max_edits = _edit_budget(
        1 - match.similarity, greatest(F.length("ones"), F.length("others"))
    )
    # Most pairs differ by a word or two, so try a cheap, narrow-band Levenshtein check first.
    edges = joined.filter(
        is_within_distance(least(max_edits, lit(2))) | is_within_distance(max_edits)
    )
    return edges.selectExpr("one_line AS one", "other_line AS other")


def _codes_to_string(codes_col: str) -> Column:
    """Map each word code to one of about a million characters, so ``levenshtein`` counts words."""
    code_points = transform(
        codes_col, lambda code: F.hex(code + _FIVE_DIGIT_CODES.start)
    )
    return decode(unhex(concat(lit("000"), array_join(code_points, "000"))), "UTF-32")


def _find_non_first_occurrences(
    components: DataFrame, unique_lines: DataFrame
) -> DataFrame:
    """Return the ``place`` of every line except the earliest in each connected component."""
    members = components.select(
        explode(array("node", "component")).alias("line"), "component"
    )
    members = materialize(
        members.distinct().join(unique_lines["line", "place"], "line")
    )
    earliest = members.groupBy("component").agg(F.min("place").alias("earliest"))
    return (
        lookup(members, earliest, ["component"])
        .filter("place != earliest")
        .select("place")
    )


def _collect_kept_line_numbers(
    unique_lines: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Return each ``doc_id`` with an array of its ``kept`` line numbers."""
    unique_numbers = unique_lines.selectExpr("place.doc_id", "place.number AS first")
    duplicate_numbers = near_duplicates.selectExpr(
        "place.doc_id", "place.number AS surplus"
    )
    kept_numbers = array_except(collect_list("first"), collect_list("surplus")).alias(
        "kept"
    )
    return (
        unique_numbers.unionByName(duplicate_numbers, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(kept_numbers)
    )


def _filter_document_lines(docs: DataFrame, kept_lines: DataFrame) -> DataFrame:
    def is_exempt(line_number: Column) -> Column:
        return col("doc_id").isNull() | ~_has_words(col("lines")[line_number])

    kept_numbers = coalesce("kept", array())
    other_numbers = array_except(
        sequence(lit(0), array_size("lines") - 1), kept_numbers
    )
    output_numbers = concat(kept_numbers, F.filter(other_numbers, is_exempt))
    text = array_join(
        transform("kept", lambda line_number: col("lines")[line_number]), "\n"
    )
    row = (
        col("row")
        .withField("text", text)
        .withField("n_lines", zeroifnull(array_size("lines")))
        .withField("n_removed", zeroifnull(array_size("lines") - array_size("kept")))
    )
    return (
        docs.select("doc_id", struct("*").alias("row"))
        .join(kept_lines.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn("kept", sort_array(output_numbers))
        .select(row.alias("row"))
        .select("row.*")
    )
