"""Interleave sources so that every prefix of the stream follows their target weights.

Uses proportionate-fair (Pfair) scheduling (Baruah et al., 1996). Block ``j`` of a source with
weight ``w`` is released at slot ``floor(j / w)`` and due by ``ceil((j + 1) / w)``, and each slot
is assigned to the released block with the earliest deadline. After any ``t`` slots, each source's
block count differs from ``w * t`` by less than one.

Weights are integer quotas per cycle, so the schedule is periodic. One cycle is computed from the
weights alone, and each document's slot is derived from its rank within its source.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_repeat,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    posexplode,
    rint,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from makeready.llm.tables import read_corpus
from makeready.operators.joins import lookup
from makeready.operators.ordered import order_within_groups
from makeready.workspace import materialize

_OUTPUT_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)


def smoothed_weights(exponent: float = 0.7) -> Column:
    """Weight each source by a power of its size: 1 is proportional to size, and 0 is uniform."""
    return F.pow("documents", exponent)


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Use the given weights, which need not be normalised. Unlisted sources get zero weight."""
    cases = (when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items())
    return coalesce(*cases, lit(0.0))


def mix_sources(
    docs: DataFrame,
    weight: Column | None = None,
    block_rows: int = 1,
    cycle: int = 3600,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Schedule every document, and select those scheduled before the sources are exhausted.

    Adds or replaces the source's ``target_weight``; the document's ``block`` number within its
    source, with that block's ``release``, ``deadline`` and ``slot``; the document's ``position``
    in the stream; and the ``selected`` flag. Documents are sampled without replacement.

    All rows are returned, and duplicate rows are scheduled separately. A null source is treated
    like any other. Rows whose source has no positive, finite weight are not scheduled or selected.

    Any number of sources is supported. Those weighted below half a block per cycle share one lane,
    which is scheduled as a single source with their total weight and samples from them by weight.

    Args:
        docs: Rows with ``doc_id`` and ``source``.
        weight: An expression over ``source`` and its ``documents`` count; defaults to
            :func:`smoothed_weights`. Weights are normalised to sum to 1 over the sources present.
        block_rows: Number of consecutive documents from one source per block.
        cycle: Maximum common denominator of the weights. Weights that fit are kept exactly, and
            others are rounded to the best-fitting denominator. Also bounds the broadcast size.
        tolerance: The mix ends once the total weight of exhausted sources exceeds this, so a tiny
            source cannot end it early. Until then, their slots stay empty.
        seed: Random seed for the document order within a source.
    """
    if min(block_rows, cycle) < 1 or not 0 <= tolerance < 1:
        raise ValueError(
            "block_rows and cycle must be positive, and tolerance in [0, 1)"
        )
    sources = _compute_source_shares(
        docs, smoothed_weights() if weight is None else weight, cycle
    )
    lanes = materialize(_lanes(sources, cycle))
    schedule = materialize(_schedule_edf_cycle(lanes))
    cutoff_slot = _find_cutoff_slot(lanes, schedule, block_rows, tolerance)

    packed = docs.select(struct("*").alias("row"), "source", "doc_id")
    # Scale the hash by how long the source lasts, so sources sharing a lane are sampled by weight.
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 1) * expr(
        "documents / share"
    )
    with_sort_key = lookup(packed, sources, ["source"], "left").withColumn(
        "draw", sort_key
    )
    with_lanes = with_sort_key.join(broadcast(lanes), "lane_name", "left")
    ranked = order_within_groups(with_lanes, ["lane"], ["draw", "doc_id"]).ranked(
        "draw", few_groups=True
    )
    block = expr(f"if(lane IS NULL, NULL, rank div {block_rows})")
    scheduled = _with_slot(ranked.withColumn("block", block), schedule).withColumns(
        {
            "target_weight": zeroifnull(expr("quota / period * (share / lane_share)")),
            "release": _release_slot(col("block"), col("quota")),
            "deadline": _deadline_slot(col("block"), col("quota")),
            "position": col("slot") * block_rows + col("rank") % block_rows,
            "selected": coalesce(col("slot") < cutoff_slot, lit(False)),
        }
    )
    row = col("row")
    for name in _OUTPUT_COLUMNS:
        row = row.withField(name, col(name))
    return scheduled.select(row.alias("row")).select("row.*")


def mixed_stream(docs: DataFrame, **options) -> DataFrame:
    """Return the rows selected by :func:`mix_sources`, unchanged and in stream order."""
    mix = mix_sources(
        docs.select("doc_id", "source", struct("*").alias("document")), **options
    )
    return mix.filter("selected").orderBy("position").select("document.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a stream that downweights the largest sources."""
    return mix_sources(read_corpus(spark, data_dir).select("doc_id", "source"))


def _compute_source_shares(docs: DataFrame, weight: Column, cycle: int) -> DataFrame:
    """Return each weighted ``source`` with its ``documents`` count, ``share`` and ``lane_name``."""
    source_counts = docs.groupBy("source").agg(count("*").alias("documents"))
    weighted = source_counts.withColumn("weight", weight.cast("double"))
    weighted = materialize(weighted.filter("weight > 0 AND weight < double('inf')"))
    share = col("weight") / (weighted.agg(F.sum("weight")).first()[0] or 1)
    is_low_weight = share * cycle < 0.5
    lane_name = struct(
        is_low_weight.alias("is_shared"),
        when(~is_low_weight, col("source")).alias("source"),
    )
    return weighted.select(
        "source", "documents", share.alias("share"), lane_name.alias("lane_name")
    )


def _lanes(sources: DataFrame, cycle: int) -> DataFrame:
    """Build at most ``2 * cycle + 1`` numbered lanes, each with a slot ``quota`` per ``period``."""
    lanes = sources.groupBy("lane_name").agg(
        F.sum("documents").alias("lane_documents"), F.sum("share").alias("lane_share")
    )

    def compute_quota(num_slots: Column | int) -> Column:
        return greatest(rint(col("lane_share") * num_slots).cast("long"), lit(1))

    rounding_error = F.abs(
        compute_quota(col("slots")) / col("slots") - col("lane_share")
    )
    candidates = lanes.withColumn("slots", explode(sequence(lit(1), lit(cycle))))
    max_errors = candidates.groupBy("slots").agg(
        F.round(F.max(rounding_error), 12).alias("error")
    )
    best_num_slots = (
        max_errors.agg(min_by("slots", struct("error", "slots"))).first()[0] or 1
    )
    global_window = Window.partitionBy(lit(0))
    return (
        lanes.withColumn(
            "lane", row_number().over(global_window.orderBy("lane_name")) - 1
        )
        .withColumn("quota", compute_quota(best_num_slots))
        .withColumn("period", F.sum("quota").over(global_window))
    )


def _release_slot(block: Column, quota: Column) -> Column:
    return call_function("div", block * col("period"), quota)


def _deadline_slot(block: Column, quota: Column) -> Column:
    return call_function("div", (block + 1) * col("period") + quota - 1, quota)


def _schedule_edf_cycle(lanes: DataFrame) -> DataFrame:
    """Schedule one period earliest-deadline-first, giving an ``offset`` per lane and ``turn``."""

    def assign_slot(state: Column, slot: Column) -> Column:
        def get_priority(quota: Column, lane: Column) -> Column:
            block = state["served"][lane]
            priority = struct(
                _deadline_slot(block, quota).alias("deadline"), lane.alias("lane")
            )
            return when(_release_slot(block, quota) <= slot, priority)

        def update_state(selected_lane: Column) -> Column:
            served_counts = transform(
                state["served"], lambda n, lane: n + (lane == selected_lane).cast("int")
            )
            lane_order = array_append(state["winners"], selected_lane)
            return struct(served_counts.alias("served"), lane_order.alias("winners"))

        return transform(
            array(array_min(transform("quotas", get_priority))["lane"]), update_state
        )[0]

    quotas = array_sort(collect_list(struct("lane", "quota")))["quota"]
    initial_state = struct(array_repeat(lit(0), size("quotas")), array())
    initial_state = initial_state.cast(
        "struct<served: array<int>, winners: array<int>>"
    )
    lane_order = aggregate(
        sequence(lit(0), col("period") - 1), initial_state, assign_slot
    )["winners"]
    return (
        lanes.groupBy("period")
        .agg(quotas.alias("quotas"))
        .select(posexplode(lane_order).alias("offset", "lane"))
        .withColumn(
            "turn", row_number().over(Window.partitionBy("lane").orderBy("offset")) - 1
        )
    )


def _with_slot(blocks: DataFrame, schedule: DataFrame) -> DataFrame:
    with_turn = blocks.withColumn("turn", col("block") % col("quota"))
    with_offset = with_turn.join(broadcast(schedule), ["lane", "turn"], "left")
    return with_offset.withColumn("slot", expr("block div quota * period + offset"))


def _find_cutoff_slot(
    lanes: DataFrame, schedule: DataFrame, block_rows: int, tolerance: float
) -> int:
    """Return the first slot where the weight of lanes with no full block left exceeds ``tolerance``."""
    num_full_blocks = expr(f"lane_documents div {block_rows}")
    exhaustion_slots = _with_slot(lanes.withColumn("block", num_full_blocks), schedule)
    exhausted_weight = F.sum("quota").over(
        Window.partitionBy("period").orderBy("slot")
    ) / col("period")
    over_tolerance = exhaustion_slots.withColumn("dry", exhausted_weight).filter(
        col("dry") > tolerance
    )
    return over_tolerance.agg(F.min("slot")).first()[0] or 0
