"""Filter a wide table by key without shuffling the rows that do not match.

The keys are hashed into a blocked Bloom filter of at most 2**20 words, and only that filter is
broadcast. Its false positive rate is low up to about ten million keys. Beyond that, more rows reach
the exact join that follows it, but the results are unchanged.

The driver builds the broadcast from nearly one row per key. For a single, mostly sequential key,
``serial`` uses a much smaller bitmap instead: one bit per key, in pages of 1,024 consecutive values.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    lit,
    max_by,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from makeready.operators.joins import lookup
from makeready.workspace import materialize

_ADDRESS_BITS = 20
_BITS_PER_KEY = 3
_PAGES, _WORDS_PER_PAGE = 1 << 16, 16


def bloom_semi_join(
    rows: DataFrame, include_df: DataFrame, keys: Sequence[str], serial: bool = False
) -> DataFrame:
    """Return ``rows`` with keys in ``include_df``, plus false positives. Key types must match."""
    probe = _probe_paged_bitmap if serial else _probe_bloom_filter
    return probe(rows, include_df, keys, "left_semi")


def bloom_anti_join(
    rows: DataFrame, exclude_df: DataFrame, keys: Sequence[str], serial: bool = False
) -> DataFrame:
    """Return exactly the ``rows`` whose keys are not in ``exclude_df``. Matching is null-safe."""
    probe = _probe_paged_bitmap if serial else _probe_bloom_filter
    exclude_df = materialize(exclude_df.select(*keys))
    false_positives = lookup(
        probe(rows, exclude_df, keys, "left_semi"), exclude_df, keys, "left_anti"
    )
    return probe(rows, exclude_df, keys, "left_anti").union(false_positives)


def deduplicate_by_id(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deduplicate by id, keeping the row whose text sorts last. Rows with a null id are all kept.

    Duplicates are detected from the id column alone; a table without any is returned unchanged.
    """
    counts = docs.select(key).dropna().groupBy(key).count()
    duplicate_ids = materialize(counts.filter("count > 1").select(key))
    if duplicate_ids.isEmpty():
        return docs
    duplicates = bloom_semi_join(docs, duplicate_ids, [key]).join(
        duplicate_ids, key, "left_semi"
    )
    deduplicated = (
        duplicates.select(key, struct("text").alias("rank"), struct("*").alias("row"))
        .groupBy(key)
        .agg(max_by("row", "rank").alias("row"))
    )
    return bloom_anti_join(docs, duplicate_ids, [key]).unionByName(
        deduplicated.select("row.*")
    )


def _probe_bloom_filter(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    address, bits = _bloom_position(members, keys)
    words = members.groupBy(address.alias("address")).agg(bit_or(bits).alias("bits"))
    address, bits = _bloom_position(rows, keys)
    is_set = (words["address"] == address) & (words["bits"].bitwiseAND(bits) == bits)
    return rows.join(broadcast(words), is_set, how)


def _bloom_position(rows: DataFrame, keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word address in the Bloom filter and its bit mask within that word."""
    key_hash = xxhash64(*(rows[key] for key in keys))
    shifts = (shiftright(key_hash, _ADDRESS_BITS + 6 * n) for n in range(_BITS_PER_KEY))
    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, shift.bitwiseAND(63).cast("int"))
        for shift in shifts
    )
    return key_hash.bitwiseAND(2**_ADDRESS_BITS - 1), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


def _probe_paged_bitmap(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    (key,) = keys
    address, word, bit = _bitmap_position(members[key])
    words = (bit_or(when(word == n, bit).otherwise(0)) for n in range(_WORDS_PER_PAGE))
    pages = members.groupBy(address.alias("address")).agg(array(*words).alias("words"))
    address, word, bit = _bitmap_position(rows[key])
    is_set = (pages["address"] == address) & (pages["words"][word].bitwiseAND(bit) != 0)
    return rows.join(broadcast(pages), is_set, how)


def _bitmap_position(key: Column) -> tuple[Column, Column, Column]:
    """Return a serial key's page address, its word index within that page, and its bit mask."""
    key_value = zeroifnull(key.cast("long"))
    word = shiftrightunsigned(key_value, 6)
    word_in_page = word % _WORDS_PER_PAGE
    bit = call_function(
        "shiftleft", lit(1).cast("long"), key_value.bitwiseAND(63).cast("int")
    )
    return pmod(xxhash64(word - word_in_page), _PAGES), word_in_page, bit
