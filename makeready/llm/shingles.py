"""Compute word shingle sets and reduce them to the shingles shared between documents.

Nearly all shingles in a corpus occur in a single document and cannot produce a match. One shuffle
of packed 64-bit hashes finds the rest, with their exact document frequencies. Shingles that occur
in exactly the same documents are then merged into one weighted token, so a thousand shingles shared
by two near-duplicates are processed downstream as one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, inline

from makeready.llm.arrays import rechunk_batches, concat_ranges, runs, split_words

_CHUNK_BYTES = 4 << 20
_RECURRING_MIN_COUNT = 4
_MAX_HOT_SHINGLES = 1 << 18
_HOT_SHINGLE_BIN_FRACTION = 1 / 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PRIME, _PRIMITIVE_ROOT = 2**31 - 1, 950706376


def summarise_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with its shingle set's size (``n_shingles``) and 128-bit ``digest``.

    One row per chunk of text also lists the shingles ``recurring`` in that chunk.
    """

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "text", _CHUNK_BYTES):
            shingle_sets = _compute_shingle_sets(chunk["text"], width)
            hashes = np.sort(np.concatenate(shingle_sets))
            starts, counts = runs(hashes)
            is_recurring = counts >= _RECURRING_MIN_COUNT
            recurring = pa.record_batch(
                {"hash": hashes[starts[is_recurring]], "n": counts[is_recurring]}
            )
            offsets = [0, *[len(recurring)] * len(shingle_sets)]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "recurring": pa.ListArray.from_arrays(
                        offsets, recurring.to_struct_array()
                    ),
                }
            )

    recurring_type = "array<struct<hash: long, n: long>>"
    schema = f"doc_id long, n_shingles long, digest binary, recurring {recurring_type}"
    return docs.mapInArrow(summarise_batches, schema)


def count_bins(summaries: DataFrame, bin_size: int) -> int:
    """Count the bins of about ``bin_size`` shingles needed for :func:`summarise_shingle_sets`."""
    return (summaries.agg(F.sum("n_shingles")).first()[0] or 0) // bin_size + 1


def hash_bucket(ids: Column | np.ndarray, num_buckets: int) -> Column | np.ndarray:
    """Assign ids to buckets, using a hash that gives the same result in Spark and NumPy."""
    return (ids % _PRIME + _PRIME) * _PRIMITIVE_ROOT % _PRIME % num_buckets


def find_shared_tokens(
    docs: DataFrame, summaries: DataFrame, width: int, bin_size: int, num_bins: int
) -> DataFrame:
    """Return ``holders``, ``tokens``, ``frequencies`` and ``weights`` arrays for shared shingles.

    A shingle is shared if it occurs in at least two documents. A token's weight is the number of
    shingles it represents, and a document can have the same token several times. The document ids
    (``holders``) in a row belong to one hash bucket (``lot``), and there are ``num_bins`` buckets.

    ``summaries`` comes from :func:`summarise_shingle_sets`. Shingles are hash-partitioned into
    ``num_bins`` bins of about ``bin_size``. Hot shingles would skew their bins; as they are known to
    be shared, they are partitioned by document instead and take their frequency from ``summaries``.
    """
    totals = (
        summaries.select(inline("recurring")).groupBy("hash").agg(F.sum("n").alias("n"))
    )
    hot_shingles = totals.filter(F.col("n") >= bin_size * _HOT_SHINGLE_BIN_FRACTION)
    hot_shingles = (
        hot_shingles.orderBy(desc("n"), "hash").limit(_MAX_HOT_SHINGLES).toArrow()
    )
    hot_broadcast = docs.sparkSession.sparkContext.broadcast(hot_shingles)

    def get_hot_counts(shingles: np.ndarray) -> np.ndarray:
        indices = pc.index_in(shingles, hot_broadcast.value["hash"])
        return hot_broadcast.value["n"].take(indices).fill_null(0).to_numpy()

    def pack_by_key(
        key: str, bucket_ids: np.ndarray, **columns: np.ndarray
    ) -> pa.RecordBatch:
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_bins)), kind="stable"
        )
        starts, _ = runs(bucket_ids[order])
        offsets = np.append(starts, len(order)).astype(np.int32)
        arrays = {
            name: pa.ListArray.from_arrays(offsets, col[order])
            for name, col in columns.items()
        }
        return pa.record_batch({key: bucket_ids[order[starts]], **arrays})

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "text", _CHUNK_BYTES):
            shingle_sets = _compute_shingle_sets(chunk["text"], width)
            shingles = np.concatenate(shingle_sets)
            doc_ids = np.repeat(
                chunk["doc_id"].to_numpy(), [len(s) for s in shingle_sets]
            )
            bin_ids = (
                np.where(get_hot_counts(shingles) > 0, hash_ids(doc_ids), shingles)
                % num_bins
            )
            yield pack_by_key("bin", bin_ids, hashes=shingles, holders=doc_ids)

    def merge_shingles(table: pa.Table) -> pa.Table:
        shingles, doc_ids = (
            pc.list_flatten(table[c]).to_numpy() for c in ("hashes", "holders")
        )
        order = np.argsort(shingles)
        shingles = shingles[order]
        doc_ids = doc_ids[order]
        starts, counts = runs(shingles)
        hot_counts = get_hot_counts(shingles[starts])
        tokens = np.where(
            hot_counts > 0, shingles[starts], np.add.reduceat(hash_ids(doc_ids), starts)
        )
        frequencies = np.where(hot_counts > 0, hot_counts, counts)
        shared_idx = np.flatnonzero(frequencies > 1)
        _, first_idx, weights = np.unique(
            tokens[shared_idx], return_index=True, return_counts=True
        )
        unique_idx = shared_idx[first_idx]
        columns = {
            "tokens": tokens[unique_idx],
            "frequencies": frequencies[unique_idx],
            "weights": weights,
        }
        columns = {
            name: np.repeat(values, counts[unique_idx])
            for name, values in columns.items()
        }
        doc_ids = doc_ids[concat_ranges(starts[unique_idx], counts[unique_idx])]
        return pa.table(
            pack_by_key(
                "lot", hash_bucket(doc_ids, num_bins), holders=doc_ids, **columns
            )
        )

    array_fields = (
        f"{name} array<long>"
        for name in ("holders", "tokens", "frequencies", "weights")
    )
    return (
        docs.mapInArrow(
            partition_shingles, "bin long, hashes array<long>, holders array<long>"
        )
        .groupBy("bin")
        .applyInArrow(merge_shingles, ", ".join(["lot long", *array_fields]))
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles."""
    vocabulary, word_ids, doc_idx = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[word_ids]
    shingle_sets = []
    for word_hashes in np.split(
        hashes, np.searchsorted(doc_idx, np.arange(1, len(texts)))
    ):
        span = min(width, len(word_hashes))
        shingles = word_hashes[: len(word_hashes) - span + 1]
        for offset in range(1, span):
            shingles = (
                shingles * _ODD_MULTIPLIER
                + word_hashes[offset : offset + len(shingles)]
            )
        shingles = np.sort(shingles.view(np.int64))
        shingle_sets.append(shingles[runs(shingles)[0]])
    return shingle_sets


def hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash each id so that the sum of the hashes can serve as a fingerprint of a set of ids."""
    bits = ids.view(np.uint64) + _ODD_MULTIPLIER
    for shift in (32, 29, 32, 29):
        bits ^= bits >> np.uint64(shift)
        bits *= _ODD_MULTIPLIER
    return bits.view(np.int64)
