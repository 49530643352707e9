"""Running totals, lagged values, ranks and exact percentiles within groups of any size.

A window function processes a whole group in one task. Here the rows are range-partitioned by both
group and sort keys, which splits a large group into consecutive, evenly sized blocks. Each block
is scanned independently, and a one-row summary per block carries the result into the next.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from makeready.functions.measures import zero_if_null
from makeready.operators.joins import lookup
from makeready.workspace import materialize

_BLOCK = "_block"
_POSITION = "_position"
_DUMMY_GROUP_KEY = "_only_group"


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate over the rows that precede the current row in its group.

    Attributes:
        value: Input expression, evaluated for each row.
        fold: Window function that aggregates the values in order.
        summary: Aggregate over a whole block, independent of the order its rows arrive in.
        combine: Merges the result of the preceding blocks with that of the current block.
    """

    value: Column
    fold: Callable[[Column], Column]
    summary: Column
    combine: Callable[[Column, Column], Column]


def sum_preceding(value: Column) -> PrecedingAggregate:
    """Sum ``value`` over the preceding rows, returning 0 if there are no values."""
    return PrecedingAggregate(
        value,
        F.sum,
        F.sum(value),
        lambda carry, local: zero_if_null(carry) + zero_if_null(local),
    )


def count_preceding() -> PrecedingAggregate:
    """Count the preceding rows."""
    return sum_preceding(lit(1))


def max_preceding(value: Column) -> PrecedingAggregate:
    """Take the maximum ``value`` over the preceding rows, or null if there are no values."""
    return PrecedingAggregate(value, F.max, F.max(value), greatest)


def last_preceding(value: Column) -> PrecedingAggregate:
    """Take the last non-null ``value`` from the preceding rows."""
    return PrecedingAggregate(
        value,
        lambda values: last(values, ignorenulls=True),
        max_by(value, when(value.isNotNull(), col(_POSITION))),
        lambda carry, local: coalesce(local, carry),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within their groups, as returned by :func:`order_within_groups`."""

    rows: DataFrame
    keys: tuple[str, ...]

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        """Add columns that depend only on the current row."""
        return replace(self, rows=self.rows.withColumns(columns))

    def with_earlier(self, **aggregates: PrecedingAggregate) -> "OrderedGroups":
        """Add a column for each aggregate over the preceding rows."""
        block_keys = [*self.keys, _BLOCK]
        preceding_blocks = _preceding_window(self.keys, _BLOCK)
        preceding_rows = _preceding_window(block_keys, _POSITION)
        carry_df = (
            self.rows.groupBy(*block_keys)
            .agg(*(agg.summary.alias(name) for name, agg in aggregates.items()))
            .withColumns(
                {
                    n: agg.fold(col(n)).over(preceding_blocks)
                    for n, agg in aggregates.items()
                }
            )
            .withColumn("_continues", count("*").over(preceding_blocks) > 0)
            .filter("_continues")
            .drop("_continues")
        )
        # Only one group can span each partition boundary, so carry_df has fewer rows than blocks.
        df = lookup(self.rows, broadcast(carry_df), block_keys, "left").withColumns(
            {
                name: agg.combine(col(name), agg.fold(agg.value).over(preceding_rows))
                for name, agg in aggregates.items()
            }
        )
        return replace(self, rows=df)

    def ranked(self, value_col: str, few_groups: bool = False) -> DataFrame:
        """Add a zero-based ``rank`` without ties and the group's non-null count, ``ranked_values``.

        ``value_col`` is the column that the rows are sorted by, and its nulls must sort last. If
        the number of groups is bounded, set ``few_groups`` to broadcast the block offsets and
        avoid a shuffle.
        """
        block_keys = [*self.keys, _BLOCK]
        preceding_count = zero_if_null(
            F.sum("values").over(_preceding_window(self.keys, _BLOCK))
        )
        block_offsets = (
            self.rows.groupBy(*block_keys)
            .agg(count(value_col).alias("values"), F.min(_POSITION).alias("first"))
            .select(
                *block_keys,
                (preceding_count - col("first")).alias("rank"),
                F.sum("values")
                .over(Window.partitionBy(*self.keys))
                .alias("ranked_values"),
            )
        )
        df = lookup(
            self.rows,
            broadcast(block_offsets) if few_groups else block_offsets,
            block_keys,
        )
        return df.withColumn("rank", col("rank") + col(_POSITION))


def order_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> OrderedGroups:
    """Sort the rows within each group. Null keys form groups like any other key.

    ``order_by`` should end in a column that is unique within the group, because tied rows land in
    the same block. Range partitioning samples ``df`` for block boundaries, which costs an extra
    scan; materialize it first if it was just parsed. The result is materialized, since the
    boundaries would change if they were recomputed.
    """
    sorted_df = (
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {_BLOCK: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
    )
    if not keys:
        sorted_df = sorted_df.withColumn(_DUMMY_GROUP_KEY, lit(True))
        keys = [_DUMMY_GROUP_KEY]
    return OrderedGroups(materialize(sorted_df), tuple(keys))


def exact_percentile(value_col: str, fraction: float) -> Column:
    """Aggregate :meth:`OrderedGroups.ranked` rows into a linearly interpolated percentile."""
    target_rank = (col("ranked_values") - 1) * fraction
    lower, upper = (
        F.max(when(col("rank") == rank, col(value_col).cast("double")))
        for rank in (floor(target_rank), ceil(target_rank))
    )
    return lower + (upper - lower) * F.max(target_rank - floor(target_rank))


def _preceding_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
