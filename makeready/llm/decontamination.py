"""Detect benchmark items in documents, including copies with different numbers, units or names.

Documents and items are normalised at three template levels: unmasked, with numbers and units
masked, and with names masked as well. Only the last is case-sensitive. The n-gram windows of each
level are hashed and joined on the hash. Matches at the same offset form an alignment, which is
valid if it substitutes the item's slots consistently: a question about Ann and Bo is not leaked by
a text that confuses the two names.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_sort,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    flatten,
    get,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from makeready.llm import templates
from makeready.llm.selection import bloom_semi_join, bloom_anti_join
from makeready.llm.tables import read_corpus
from makeready.operators.joins import lookup
from makeready.workspace import materialize

_TEMPLATE_LEVELS = [templates.WORD, templates.UNIT, templates.NAME]
# The text hash distinguishes rows with null or duplicate IDs.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class LeakRule:
    """Criteria for deciding whether a document leaks a benchmark item.

    Attributes:
        window: Window size in tokens. A shorter item forms a single window.
        min_tokens: Minimum number of item tokens that must match. Shorter items must match in full.
        shortest_item: Minimum item length in tokens. Shorter items are ignored because they would
            match by chance.
        tied_slots: Slot types in which a value repeated in the item must have the same replacement
            each time. Numbers are excluded by default, as they are often equal by coincidence.
        min_literals: Minimum number of literal words for a full-template match. Windows of mostly
            placeholders match any list of numbers or names, so they count only in a full match
            that meets this minimum, or in a match with at least half a window of literal words.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 5
    tied_slots: tuple[int, ...] = (templates.NAME, templates.UNIT)
    min_literals: int = 2


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and leaked item, ignoring case and punctuation.

    ``docs`` has ``doc_id`` and ``text``, and ``benchmark`` has ``item_id`` and ``text``. Returns
    ``doc_id``, ``text_hash``, ``item_id``, ``item_tokens``, ``matched_tokens`` and whether any
    slot was ``reparameterised``. Null and empty texts match nothing; duplicate rows count once.
    """
    items = _tokenise(benchmark.select("item_id", "text").distinct(), "item_id")
    items = items.withColumn("item_tokens", size("tokens"))
    items = materialize(items.filter(col("item_tokens") >= rule.shortest_item))
    item_width = least("item_tokens", lit(rule.window))
    widths = [row[0] for row in items.select(item_width).distinct().collect()] or [
        rule.window
    ]

    item_windows = materialize(
        _build_item_windows(
            _build_ngram_windows(items, widths).filter(col("width") == item_width)
        )
    )
    candidate_windows = bloom_semi_join(
        _build_ngram_windows(_tokenise(docs, "doc_id"), widths),
        item_windows,
        ["window"],
    )
    hits = candidate_windows.select(
        *_DOCUMENT_KEYS,
        "window",
        "start",
        _map_window_tokens(templates.value).alias("found"),
    )
    # Force a sort-merge join: Spark estimates the hits to be no larger than the stored texts, and
    # might broadcast them.
    alignments = _compute_alignments(
        hits.join(item_windows.hint("merge"), "window"), rule
    )
    has_substitution = exists("slots", lambda slot: slot["wanted"] != slot["found"])
    return (
        alignments.groupBy(*_DOCUMENT_KEYS, "item_id", "item_hash", "item_tokens")
        .agg(
            size(array_distinct(flatten(collect_set("places")))).alias(
                "matched_tokens"
            ),
            bool_or(has_substitution).alias("reparameterised"),
        )
        .filter(col("matched_tokens") >= least("item_tokens", lit(rule.min_tokens)))
        .drop("item_hash")
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and leak details for every row of ``docs``.

    ``item_ids`` lists the leaked items, ``matched_tokens`` is the maximum over those items, and
    ``reparameterised`` is true if any matched with substituted values. See :func:`find_leaks`.
    """
    leaks = (
        find_leaks(docs, benchmark, rule)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            array_sort(collect_set("item_id")).alias("item_ids"),
            F.max("matched_tokens").alias("matched_tokens"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    all_docs = docs.select("doc_id", xxhash64("text").alias("text_hash"))
    return lookup(all_docs, leaks, _DOCUMENT_KEYS, "left").select(
        "doc_id",
        col("matched_tokens").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("matched_tokens").alias("matched_tokens"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows of ``docs`` that leak no benchmark item, unchanged."""
    keyed_docs = docs.select("doc_id", xxhash64("text"), struct("*")).toDF(
        *_DOCUMENT_KEYS, "row"
    )
    return bloom_anti_join(
        keyed_docs, find_leaks(docs, benchmark, rule), _DOCUMENT_KEYS
    ).select("row.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every document in the corpus with the benchmark items it leaks."""
    return flag_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def _tokenise(df: DataFrame, id_col: str) -> DataFrame:
    words = templates.extract_raw_tokens(coalesce("text", lit(""))).alias("words")
    words_df = df.select(id_col, xxhash64("text").alias("text_hash"), words)
    return words_df.select(
        id_col, "text_hash", templates.tokens(col("words")).alias("tokens")
    )


def _build_ngram_windows(tokenised: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per ``level``, ``width`` and ``start``, with the n-gram hash in ``window``.

    Each row carries only its own window's tokens, in ``members``. Carrying the full token array
    would use memory quadratic in the text length when every window matches.
    """
    start, width = col("start"), col("width")
    token_cols = {
        f"at_{n}": when(width > n, get("tokens", start + n)) for n in range(max(widths))
    }
    masked_tokens = (_mask_token(col(col_name)) for col_name in token_cols)
    last_start = size("tokens") - width
    return (
        tokenised.withColumn("width", explode(lit(list(widths))))
        .withColumn(
            "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumns(token_cols)
        .withColumn("level", explode(lit(_TEMPLATE_LEVELS)))
        .withColumn("window", xxhash64("level", *masked_tokens))
        .withColumn("members", array(*token_cols))
        .drop("tokens", *token_cols)
    )


def _mask_token(token: Column) -> Column:
    return templates.mask_token(token, col("level"))


def _map_window_tokens(func: Callable[[Column], Column]) -> Column:
    return transform(F.slice("members", 1, col("width")), func)


def _build_item_windows(windows: DataFrame) -> DataFrame:
    """Return the item windows with the ``place``, ``kind`` and ``wanted`` value of their ``slots``."""
    tokens = arrays_zip(
        sequence("start", col("start") + col("width") - 1).alias("place"),
        _map_window_tokens(_mask_token).alias("kind"),
        _map_window_tokens(templates.value).alias("wanted"),
    )
    slots = F.filter(tokens, lambda token: token["kind"].isin(*templates.PLACEHOLDERS))
    return windows.select(
        "window",
        "level",
        "item_id",
        col("text_hash").alias("item_hash"),
        "item_tokens",
        col("start").alias("item_start"),
        slots.alias("slots"),
        (2 * size(slots) <= col("width")).alias("stands_alone"),
    )


def _compute_alignments(hits: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the matched item positions (``places``) and filled ``slots`` of each valid alignment.

    Windows of mostly placeholders can extend an alignment but never invalidate the rest of it.
    Literal tokens are equal on both sides, so each hit is sorted as one narrow row of its slots.
    """
    width = least("item_tokens", lit(rule.window))

    def fill_slot(slot: Column) -> Column:
        return slot.withField("found", get("found", slot["place"] - col("item_start")))

    def get_positions(windows: Column) -> Column:
        ranges = transform(
            windows["item_start"], lambda start: sequence(start, start + width - 1)
        )
        return array_distinct(flatten(ranges))

    def get_slots(windows: Column) -> Column:
        return flatten(windows["slots"])

    def is_valid_alignment(windows: Column) -> Column:
        return (size(windows) > 0) & _is_consistent_substitution(
            get_slots(windows), rule.tied_slots
        )

    all_windows = col("every")
    valid_windows = col("counted")
    num_literals = col("covered") - size(
        array_distinct(get_slots(all_windows)["place"])
    )
    is_full_match = (col("covered") == col("item_tokens")) & (
        num_literals >= rule.min_literals
    )
    all_valid = (
        is_full_match | (2 * num_literals >= rule.window)
    ) & is_valid_alignment(all_windows)
    standalone_windows = F.filter(all_windows, lambda window: window["stands_alone"])
    alignment_or_empty = when(all_valid, array(all_windows)).otherwise(
        F.filter(array(standalone_windows), is_valid_alignment)
    )
    hit = struct(
        "item_start", "stands_alone", transform("slots", fill_slot).alias("slots")
    )
    alignment_keys = [
        *_DOCUMENT_KEYS,
        "item_id",
        "item_hash",
        "item_tokens",
        "level",
        "shift",
    ]
    return (
        hits.withColumn("shift", col("start") - col("item_start"))
        .select(*alignment_keys, hit.alias("hit"))
        .repartition(*_DOCUMENT_KEYS, "item_id")
        .groupBy(*alignment_keys)
        .agg(collect_set("hit").alias("every"))
        .withColumn("covered", size(get_positions(all_windows)))
        .withColumn("counted", explode(alignment_or_empty))
        .select(
            *alignment_keys,
            get_positions(valid_windows).alias("places"),
            get_slots(valid_windows).alias("slots"),
        )
    )


def _is_consistent_substitution(
    substitutions: Column, tied_slots: Sequence[int]
) -> Column:
    """Check that each tied value has a single replacement and that no two names share one."""

    def count_distinct(slots: Column, *fields: str) -> Column:
        return size(array_distinct(arrays_zip(*(slots[field] for field in fields))))

    def is_consistent_for(kind: int) -> Column:
        slots = F.filter(substitutions, lambda slot: slot["kind"] == kind)
        num_pairs = count_distinct(slots, "wanted", "found")
        has_single_replacement = num_pairs == count_distinct(slots, "wanted")
        is_injective = num_pairs == count_distinct(slots, "found")
        return (
            has_single_replacement & is_injective
            if kind == templates.NAME
            else has_single_replacement
        )

    return array_min(array(lit(True), *map(is_consistent_for, tied_slots)))
