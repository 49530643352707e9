"""Deterministic pseudonyms derived from a real name and a secret key."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, get, lit, sha2, substring, unhex

KEY_BYTES = 128

# Brazilian birds and trees, so that a pseudonym is not mistaken for a real name.
_FIRST_WORDS = (
    "Andorinha",
    "Arara",
    "Canário",
    "Colibri",
    "Coruja",
    "Curió",
    "Garça",
    "Gavião",
    "Jandaia",
    "Sabiá",
    "Seriema",
    "Tucano",
    "Uirapuru",
)
_SECOND_WORDS = (
    "Angico",
    "Araucária",
    "Aroeira",
    "Buriti",
    "Embaúba",
    "Ipê",
    "Jacarandá",
    "Jatobá",
    "Jequitibá",
    "Paineira",
    "Sucupira",
)
_SUFFIX_DIGITS = 16


def keyed_digest(name: Column, key: Column) -> Column:
    """Compute an HMAC-style nested SHA-256, using half of the ``KEY_BYTES`` key for each pass."""
    half_length = KEY_BYTES // 2
    inner_hash = unhex(
        sha2(concat(substring(key, 1, half_length), name.cast("binary")), 256)
    )
    return sha2(concat(substring(key, half_length + 1, half_length), inner_hash), 256)


def pseudonym(name: Column, key: Column) -> Column:
    """Return a pseudonym such as ``Sabiá Jatobá 3f09c1d27be4a580``, or null for a null name.

    The hash suffix prevents collisions, which would merge the slices of different employees.
    """
    digest = keyed_digest(name, key)
    hash_value = conv(substring(digest, -8, 8), 16, 10).cast("bigint")
    words = (
        get(lit(list(choices)), (hash_value % len(choices)).cast("int"))
        for choices in (_FIRST_WORDS, _SECOND_WORDS)
    )
    first, second = (concat(word, lit(" ")) for word in words)
    return concat(first, second, substring(digest, 1, _SUFFIX_DIGITS))
