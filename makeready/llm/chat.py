"""Deduplicate chat logs and render them for training.

Services often log the full history again on every new turn, under a new id. A rolling hash
over the turns identifies every prefix of every conversation, and an anti-join drops snapshots
that are a prefix of a longer conversation. Only hashes are shuffled to find them; the remaining
texts are shuffled once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    length,
    lit,
    max_by,
    replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from makeready.llm.selection import bloom_anti_join
from makeready.llm.tables import read_corpus
from makeready.operators.joins import lookup
from makeready.operators.ordered import (
    PrecedingAggregate,
    count_preceding,
    order_within_groups,
)
from makeready.workspace import materialize

# Two independent 64-bit hashes that together identify a turn or a prefix.
_HASH_HALVES = ("high", "low")
_TURN_KEYS = ["conv_id", "turn", *_HASH_HALVES]


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn. Defaults to ChatML.

    Attributes:
        before_role: Prefix that opens a turn.
        after_role: Separator between the role and the text.
        after_text: Suffix that closes a turn.
        trained_roles: Roles whose text and suffix are included in the loss.
        control_tokens: Tokens escaped with a space in logged content, to prevent turn injection.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    control_tokens: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render conversations that are not a prefix of another, keeping the lowest id of duplicates.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``, the half-open character
    ranges to train on. Each conversation is one row with ``part`` 0, unless it has more than
    ``turns_per_part`` turns, in which case it is split into several parts to bound row size.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turn numbers are used only for ordering, with nulls first and ties broken by content hash.
    Duplicate rows count once, a null role becomes ``unknown``, a null text becomes empty, and
    rows with a null ``conv_id`` are dropped.
    """
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turns = turns.withColumns(
        {half: xxhash64(lit(half), "role", "text") for half in _HASH_HALVES}
    )
    prefixes = materialize(
        _compute_prefix_hashes(materialize(turns.select(_TURN_KEYS).distinct()))
    )
    deduplicated = bloom_anti_join(turns, _find_superseded_chats(prefixes), ["conv_id"])

    parts = prefixes.select(
        *_TURN_KEYS, expr(f"place div {turns_per_part}").alias("part")
    )
    with_parts = lookup(
        deduplicated, materialize(parts.filter("part > 0")), _TURN_KEYS, "left"
    )
    sorted_turns = array_sort(
        collect_set(struct("turn", *_HASH_HALVES, "role", "text"))
    )
    chats = (
        with_parts.fillna({"part": 0})
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
    return _render_chats(chats, template)


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the logged conversations as ChatML, dropping earlier snapshots and duplicates."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's position (``place``) and the prefix hashes ``before`` and ``after`` it.

    A prefix hash is the XOR of its turn hashes, each salted with its position. Unlike a chained
    hash, it can be computed block by block, so a very long conversation is spread across tasks.
    """
    indexed = order_within_groups(
        turns, ["conv_id"], ["turn", *_HASH_HALVES]
    ).with_earlier(place=count_preceding())
    salted_hashes = {half: xxhash64(half, "place") for half in _HASH_HALVES}
    with_prefixes = indexed.with_earlier(
        **{f"{h}_before": _prefix_xor(salted) for h, salted in salted_hashes.items()}
    )
    before = {half: col(f"{half}_before") for half in _HASH_HALVES}
    return with_prefixes.rows.select(
        *_TURN_KEYS,
        "place",
        array(*before.values()).alias("before"),
        array(
            *(before[half].bitwiseXOR(salted_hashes[half]) for half in _HASH_HALVES)
        ).alias("after"),
    )


def _prefix_xor(value: Column) -> PrecedingAggregate:
    def combine(preceding_blocks: Column, current_block: Column) -> Column:
        return zeroifnull(preceding_blocks).bitwiseXOR(zeroifnull(current_block))

    return PrecedingAggregate(value, bit_xor, bit_xor(value), combine)


def _find_superseded_chats(prefixes: DataFrame) -> DataFrame:
    """Find conversations that are a proper prefix of another or duplicate one with a lower id."""
    chat_hashes = prefixes.groupBy("conv_id").agg(
        max_by("after", "place").alias("hash")
    )
    proper_prefixes = (
        prefixes.filter("place > 0").select(col("before").alias("hash")).distinct()
    )
    deduplicated = chat_hashes.groupBy("hash").agg(F.min("conv_id").alias("conv_id"))
    maximal = deduplicated.join(proper_prefixes, "hash", "left_anti")
    return chat_hashes.join(maximal, "conv_id", "left_anti")


def _render_chats(chats: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape_control_tokens(text: Column) -> Column:
        for token in template.control_tokens:
            text = replace(text, lit(token), lit(f"{token[0]} {token[1:]}"))
        return text

    def render_turn(turn: Column) -> Column:
        role = escape_control_tokens(turn["role"])
        text = escape_control_tokens(turn["text"])
        return struct(
            concat(lit(template.before_role), role, lit(template.after_role)).alias(
                "head"
            ),
            concat(text, lit(template.after_text)).alias("body"),
            turn["role"].isin(*template.trained_roles).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return struct(end.alias("length"), spans.alias("spans"))

    initial_acc = struct(lit(0), array())
    initial_acc = initial_acc.cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    turn_texts = transform("turns", lambda turn: concat(turn["head"], turn["body"]))
    return chats.withColumn("turns", transform("turns", render_turn)).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(turn_texts, "").alias("text"),
        aggregate("turns", initial_acc, accumulate_spans)["spans"].alias("loss_spans"),
    )
