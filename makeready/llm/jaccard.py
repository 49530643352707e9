"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Two sets with similarity of at least ``t`` must share one of the first ``n - ceil(t * n) + 1``
tokens of each, under any token ordering. The filter is therefore applied under several orderings,
and only candidates that pass all of them are verified (Rong et al., 2013).

Document pairs are never materialized as rows. Identical sets are deduplicated, and the rest are
partitioned into bounded blocks of likely matches. Spark joins blocks on their prefix tokens; each
task then filters and verifies one block (the host) against a batch of others (its guests), and
returns a spanning forest and link counts.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from makeready.llm.arrays import concat_ranges, runs
from makeready.llm.selection import deduplicate_by_id, bloom_anti_join
from makeready.llm.shingles import (
    count_bins,
    hash_bucket,
    hash_ids,
    find_shared_tokens,
    summarise_shingle_sets,
)
from makeready.llm.tables import read_corpus
from makeready.operators.graphs import connected_components
from makeready.operators.joins import lookup
from makeready.workspace import materialize

_MATRIX_COLUMNS = 2048
# Tokens shared by at most this many pairs in a task are summed per pair, not as a matrix column.
_MIN_PAIRS_PER_COLUMN = 64


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity and partitioning settings. Only ``width`` and ``threshold`` affect the result.

    Attributes:
        width: Number of words per shingle.
        threshold: Minimum Jaccard similarity, compared as an exact decimal.
        orders: Number of token orderings under which a pair must share a prefix token. Each sorts
            rare tokens first, and permutes tokens of similar frequency differently.
        bin_size: Approximate number of shingles per task when counting shingles.
        block_rows: Approximate maximum number of sets per block.
        block_tokens: Approximate maximum number of tokens per block.
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3
    bin_size: int = 1 << 20
    block_rows: int = 512
    block_tokens: int = 1 << 18

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1 or not 1 <= self.orders <= 30:
            raise ValueError(
                "need a width of 1 or more, a threshold in (0, 1] and 1 to 30 orders"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold's numerator and denominator."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def cluster_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``n_links``.

    Text is split on ASCII whitespace, and A to Z are lower-cased. A document's set contains its
    distinct shingles, or its whole word sequence if that is shorter than one shingle. Documents
    are linked if their similarity meets the threshold. ``component_id`` is the minimum id in the
    connected component, and ``n_links`` is the number of directly linked documents.

    Null or blank text has an empty set and no links. Rows with the same id are deduplicated,
    keeping the maximum text. Rows with a null id cannot be linked and are dropped.
    """
    docs = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    docs = deduplicate_by_id(docs)
    sets = materialize(summarise_shingle_sets(docs, join.width))
    unique_sets = materialize(
        sets.filter("n_shingles > 0")
        .groupBy("digest", col("n_shingles").alias("size"))
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    )
    redundant_sets = sets.join(
        unique_sets, sets["doc_id"] == unique_sets["node"], "left_anti"
    )
    unique_docs = bloom_anti_join(docs, redundant_sets, ["doc_id"])
    num_bins = count_bins(sets, join.bin_size)
    shared_tokens = find_shared_tokens(
        unique_docs, sets, join.width, join.bin_size, num_bins
    )
    bucketed_sets = unique_sets.drop("digest").withColumn(
        "lot", hash_bucket(col("node"), num_bins)
    )
    members = _assign_blocks(
        _build_prefix_sets(shared_tokens, bucketed_sets, join), join
    )
    links = materialize(_verify(members, _build_block_pairs(members, join), join))

    components = connected_components(links.selectExpr("node AS one", "root AS other"))
    degrees = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    clustered_sets = unique_sets.join(components, "node", "left").join(
        degrees, "node", "left"
    )
    return lookup(sets, clustered_sets, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "node", "doc_id").alias("component_id"),
        zeroifnull(col("copies") - 1 + zeroifnull("partners")).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the lowest-id row of each :func:`cluster_near_duplicates` cluster and all null-id rows."""
    docs = deduplicate_by_id(docs)
    duplicates = cluster_near_duplicates(docs, join).filter("doc_id != component_id")
    join_key = col("doc_id").cast(docs.schema["doc_id"].dataType)
    return bloom_anti_join(docs, duplicates.select(join_key), ["doc_id"])


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the corpus using four-word shingles and a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir), JaccardJoinConfig(width=4, threshold=0.85)
    )


def _build_prefix_sets(
    shared_tokens: DataFrame, unique_sets: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return the tokens and ``anchor`` of each set with enough shared shingles to have a match.

    Bit ``k`` of a token's ``prefixes`` is set if the token is in the prefix under ordering ``k``.
    Unshared shingles sort first in every ordering, so this holds when the total weight from that
    token onward is at least ``t * n``.

    The anchor is the blocking key: the first token in the set's median frequency band. That
    frequency reflects the size of its cluster, so even heavily edited copies usually share an
    anchor. Their prefixes contain only their edits, so blocking on those would split a large
    cluster into small blocks that all have to be compared with each other.
    """
    numerator, denominator = join.ratio

    def compute_prefixes(token_lists: pa.Table, sets: pa.Table) -> pa.Table:
        sets = sets.sort_by("node")
        node_ids, tokens, frequencies, weights = (
            pc.list_flatten(column).to_numpy()
            for column in token_lists.drop_columns("lot").columns
        )
        row_indices = np.searchsorted(sets["node"].to_numpy(), node_ids)
        shared_weights = np.bincount(row_indices, weights, len(sets)).astype(np.int64)
        scaled_min_overlap = sets["size"].to_numpy() * numerator

        selected = np.flatnonzero(
            (shared_weights * denominator >= scaled_min_overlap)[row_indices]
        )
        selected = selected[np.lexsort((tokens[selected], row_indices[selected]))]
        group_starts = np.union1d(
            runs(row_indices[selected])[0], runs(tokens[selected])[0]
        )
        weights = np.add.reduceat(weights[selected], group_starts)
        selected = selected[group_starts]
        row_indices, tokens, bands = (
            row_indices[selected],
            tokens[selected],
            np.log2(frequencies[selected]).astype(int),
        )

        starts, counts = runs(row_indices)
        weight_ends = np.repeat(np.cumsum(shared_weights[row_indices[starts]]), counts)
        prefixes = np.zeros(len(tokens), np.int64)
        for order in range(join.orders):
            ranked = np.lexsort((hash_ids(tokens + order), bands, row_indices))
            suffix_weights = weight_ends - np.cumsum(weights[ranked]) + weights[ranked]
            prefixes[ranked] += (
                suffix_weights * denominator >= scaled_min_overlap[row_indices]
            ) * (1 << order)

        medians = (
            starts
            + np.add.reduceat(
                2 * suffix_weights >= shared_weights[row_indices], starts, dtype=int
            )
            - 1
        )
        band_starts = np.repeat(*runs(row_indices * 64 + bands[ranked]))
        entries = pa.record_batch(
            {"token": tokens, "weight": weights, "prefixes": prefixes}
        )
        offsets = np.append(starts, len(entries)).astype(np.int32)
        return pa.table(
            {
                **{
                    name: sets[name].take(row_indices[starts])
                    for name in ("node", "size", "copies")
                },
                "tokens": pa.ListArray.from_arrays(offsets, entries.to_struct_array()),
                "n_tokens": counts,
                "anchor": tokens[ranked[band_starts[medians]]],
            }
        )

    entry_type = "struct<token: long, weight: long, prefixes: long>"
    schema = f"node long, size long, copies long, tokens array<{entry_type}>, n_tokens long, anchor long"
    return (
        shared_tokens.groupBy("lot")
        .cogroup(unique_sets.groupBy("lot"))
        .applyInArrow(compute_prefixes, schema)
    )


def _required_blocks(join: JaccardJoinConfig) -> Column:
    """Return an aggregate expression for the fractional number of blocks a group of sets needs."""
    return greatest(count("*") / join.block_rows, F.sum("n_tokens") / join.block_tokens)


def _assign_blocks(sets: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Assign sets to blocks by anchor, salting anchors that need more than one block."""
    sets = materialize(sets)
    skewed_anchors = (
        sets.groupBy("anchor")
        .agg(ceil(_required_blocks(join)).alias("parts"))
        .filter("parts > 1")
    )
    salt = pmod(xxhash64("node"), coalesce("parts", lit(1)))
    sets_with_parts = lookup(sets, materialize(skewed_anchors), ["anchor"], "left")
    block = xxhash64("anchor", salt).alias("block")
    return sets_with_parts.select(block, "node", "size", "copies", "tokens", "n_tokens")


def _build_block_pairs(members: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return the candidate (``host``, ``block``) pairs, each with its ``batch`` for that host.

    Blocks are compared if they share a prefix token under every ordering. The larger block is the
    host. Its guests are grouped into block-sized batches, so that the host is not replicated for
    every small block.
    """
    block_stats = members.groupBy("block").agg(
        _required_blocks(join).alias("load"), count("*").alias("sets")
    )
    postings = materialize(
        members.select("block", inline("tokens"))
        .withColumn("order", explode(lit([1 << order for order in range(join.orders)])))
        .filter(col("prefixes").bitwiseAND(col("order")) > 0)
        .select("order", "token", "block")
        .distinct()
        .join(block_stats, "block")
    )
    host_postings = postings.selectExpr(
        "order", "token", "block AS host", "load AS host_load"
    )
    block_pairs = materialize(
        postings.join(host_postings, ["order", "token"])
        .filter(
            "load < host_load OR load = host_load AND block < host OR block = host AND sets > 1"
        )
        .groupBy("host", "block", "load")
        .agg(bit_count(bit_or("order")).alias("orders"))
        .filter(col("orders") == join.orders)
    )
    batch_counts = block_pairs.groupBy("host").agg(ceil(F.sum("load")).alias("batches"))
    batch = pmod(xxhash64("block"), col("batches")).alias("batch")
    return lookup(block_pairs, batch_counts, ["host"]).select("host", batch, "block")


def _verify(
    members: DataFrame, visits: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Verify the candidate block pairs in ``visits``, one host and batch at a time.

    Returns each linked ``node`` with its component ``root`` and its number of linked documents
    (``partners``), both local to that batch.
    """

    def verify_batch(sets: pa.Table) -> pa.Table:
        nodes = sets["node"].to_numpy()
        copies = sets["copies"].to_numpy()
        left, right = _find_similar_pairs(sets, join)
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        degrees = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
        roots = nodes.copy()
        while (roots[left] != roots[right]).any():
            np.minimum.at(roots, src, roots[dst])
        return pa.table({"node": nodes, "root": roots, "partners": degrees}).filter(
            degrees > 0
        )

    guest_blocks = visits.withColumn("is_guest", lit(True))
    host_blocks = visits.select("host", "batch", "host", lit(False))
    assignments = (
        guest_blocks.union(host_blocks)
        .groupBy(visits.columns)
        .agg(F.max("is_guest").alias("is_guest"))
    )
    tasks = members.join(assignments, "block").groupBy("host", "batch")
    return tasks.applyInArrow(verify_batch, "node long, root long, partners long")


def _find_similar_pairs(
    sets: pa.Table, join: JaccardJoinConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the host and guest row indices of similar pairs. A host may also be its own guest."""
    numerator, denominator = join.ratio
    is_host = pc.equal(sets["block"], sets["host"]).to_numpy()
    sizes = sets["size"].to_numpy()
    token_lists = sets["tokens"].combine_chunks()
    row_indices = pc.list_parent_indices(token_lists).to_numpy()
    tokens, weights, prefixes = (
        field.to_numpy() for field in token_lists.flatten().flatten()
    )

    def compute_overlaps(
        left: np.ndarray, right: np.ndarray, selected: np.ndarray
    ) -> np.ndarray:
        """Return the total weight of the selected tokens shared by each (left, right) row pair."""
        entries = row_indices[selected], tokens[selected], weights[selected]
        totals, is_frequent = _compute_rare_token_overlaps(left, right, *entries)
        selected = selected[is_frequent]
        unique_tokens, columns = np.unique(tokens[selected], return_inverse=True)
        for start in range(0, len(unique_tokens), _MATRIX_COLUMNS):
            in_chunk = columns // _MATRIX_COLUMNS == start // _MATRIX_COLUMNS
            matrix = np.zeros(
                (len(sizes), min(_MATRIX_COLUMNS, len(unique_tokens) - start))
            )
            matrix[row_indices[selected[in_chunk]], columns[in_chunk] - start] = (
                weights[selected[in_chunk]]
            )
            totals += matrix[left] @ np.sign(matrix[right]).T
        return totals

    left, right = np.flatnonzero(is_host), np.flatnonzero(sets["is_guest"])
    min_sizes, max_sizes = (
        ufunc.outer(sizes[left], sizes[right]) for ufunc in (np.minimum, np.maximum)
    )
    candidates = (min_sizes * denominator >= max_sizes * numerator) & (
        ~is_host[right] | (left[:, None] < right)
    )
    for order in range(join.orders):
        candidates &= (
            compute_overlaps(left, right, np.flatnonzero(prefixes >> order & 1)) > 0
        )

    rows, columns = candidates.any(axis=1), candidates.any(axis=0)
    left, right, candidates = left[rows], right[columns], candidates[rows][:, columns]
    intersection = compute_overlaps(
        left, right, np.flatnonzero(np.isin(row_indices, [*left, *right]))
    )
    union = np.add.outer(sizes[left], sizes[right]) - intersection
    rows, columns = np.nonzero(
        candidates & (intersection * denominator >= union * numerator)
    )
    return left[rows], right[columns]


def _compute_rare_token_overlaps(
    left: np.ndarray,
    right: np.ndarray,
    row_indices: np.ndarray,
    tokens: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rare-token overlap of each (left, right) row pair, and a frequent-token mask."""
    unique_tokens, columns = np.unique(tokens, return_inverse=True)
    left_entries, right_entries = (
        np.flatnonzero(np.isin(row_indices, side)) for side in (left, right)
    )
    right_entries = right_entries[np.argsort(columns[right_entries])]
    right_counts = np.bincount(columns[right_entries], minlength=len(unique_tokens))
    pair_counts = right_counts * np.bincount(
        columns[left_entries], minlength=len(unique_tokens)
    )
    is_frequent = pair_counts[columns] > _MIN_PAIRS_PER_COLUMN

    left_entries = left_entries[~is_frequent[left_entries]]
    match_counts = right_counts[columns[left_entries]]
    right_entries = right_entries[
        concat_ranges(
            (np.cumsum(right_counts) - right_counts)[columns[left_entries]],
            match_counts,
        )
    ]
    flat_indices = np.repeat(
        np.searchsorted(left, row_indices[left_entries]) * len(right), match_counts
    )
    flat_indices += np.searchsorted(right, row_indices[right_entries])
    totals = np.bincount(
        flat_indices,
        np.repeat(weights[left_entries], match_counts),
        len(left) * len(right),
    )
    return totals.astype(float).reshape(len(left), len(right)), is_frequent
