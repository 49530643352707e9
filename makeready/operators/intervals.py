"""Gap detection and sessionisation for intervals with a ``start_ts`` and an ``end_ts``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from makeready.functions.clock import minutes_between
from makeready.operators.ordered import (
    OrderedGroups,
    max_preceding,
    order_within_groups,
)


def build_timeline(df: DataFrame, key: str, tiebreak: str = "src_seq") -> OrderedGroups:
    """Order each key's rows by start, end and ``tiebreak``.

    Adds ``covered_until``, the latest end of all preceding rows, and ``gap_min``, the minutes
    from then to the row's start. Overlaps have a negative gap. Both columns are null for the
    first row of each key.
    """
    return (
        order_within_groups(df, [key], ["start_ts", "end_ts", tiebreak])
        .with_earlier(covered_until=max_preceding(col("end_ts")))
        .with_columns(gap_min=minutes_between(col("covered_until"), col("start_ts")))
    )


def sessionise(
    df: DataFrame, key: str, max_gap_min: int, tiebreak: str = "src_seq"
) -> DataFrame:
    """Split the output of :func:`build_timeline` into sessions at gaps above ``max_gap_min``.

    Adds ``opens_spell``, which flags the first row of a session, and ``spell_start``, which
    identifies the session within its key.
    """
    is_new_session = coalesce(col("gap_min") > max_gap_min, lit(True))
    session_start = when(col("opens_spell"), col("start_ts"))
    return (
        build_timeline(df, key, tiebreak)
        .with_columns(opens_spell=is_new_session)
        .with_earlier(spell_start=max_preceding(session_start))
        .rows.withColumn("spell_start", coalesce(session_start, "spell_start"))
    )
