"""Skew-resistant equi-joins for data where a hot key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
)

GROUP_ROWS = "group_rows"
SALT = "_salt"

_SALTED_KEYS = 1000
_ROWS_PER_SALT = 2000
_MAX_SALTS = 8192


def lookup(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``facts``, which must have one row per key, using null-safe equality.

    Aggregating and joining the result back replaces a window partitioned by key, which would send
    a hot key such as a standing order through one task. A plain join has the same problem: it
    reuses the aggregate's partitioning, and adaptive query execution only splits a skewed
    partition when both sides come directly from a shuffle. Null-safe keys hash differently, which
    forces that shuffle on ``facts``. Spark still broadcasts ``facts`` instead if it is small.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(facts.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def anti_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Return the ``rows`` whose keys have no match in ``right``. Null keys never match.

    Rows with null keys would still shuffle to a single task, so they are salted with the
    ``spread_by`` column, which must exist on both sides.
    """

    def salt_null_keys(df: DataFrame) -> DataFrame:
        has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
        return df.withColumn(SALT, when(has_null_key, F.hash(spread_by)).otherwise(0))

    return (
        salt_null_keys(rows)
        .join(salt_null_keys(right), [*keys, SALT], "left_anti")
        .select(*rows.columns)
    )


def salted_join(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`lookup` on skewed keys without relying on adaptive query execution.

    ``facts`` must hold each key's approximate row count in ``GROUP_ROWS``. Facts for the thousand
    largest keys, which include every key with at least 0.1% of the rows, are replicated once per
    few thousand rows. Each row of those keys is salted by hashing the ``spread_by`` columns. The
    result keeps the salt in ``SALT``.
    """
    num_salts = least(ceil(col(GROUP_ROWS) / _ROWS_PER_SALT), lit(_MAX_SALTS))
    # Both uses of the facts need all of their columns, so Spark shuffles them only once.
    hot_keys = facts.orderBy(desc(GROUP_ROWS), *facts.columns).limit(_SALTED_KEYS)
    hot_keys = broadcast(hot_keys.select(*keys, num_salts.alias(SALT)))
    row_salt = pmod(F.hash(*spread_by), coalesce(SALT, lit(1)))
    salted_df = lookup(rows, hot_keys, keys, "left").withColumn(SALT, row_salt)
    max_salt = when(col(SALT).isNotNull(), num_salts - 1).otherwise(0)
    facts = (
        lookup(facts, hot_keys, keys, "left")
        .withColumn(SALT, max_salt)
        .drop(GROUP_ROWS)
    )
    return _lookup_by_salt(salted_df, facts, keys)


def with_key_aggregates(
    salted_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to the output of :func:`salted_join`, as a window function would."""
    totals = salted_df.groupBy(*keys).agg(*aggregates, F.max(SALT).alias(SALT))
    return _lookup_by_salt(salted_df, totals, keys)


def _lookup_by_salt(
    salted_df: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each fact for salts 0 through its ``SALT``, then join on the keys and salt."""
    replicated_facts = facts.withColumn(SALT, explode(sequence(lit(0), SALT)))
    return lookup(salted_df, replicated_facts, [*keys, SALT])
