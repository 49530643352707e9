"""Parse the raw exports into typed, validated tables.

Columns that are not export fields, such as ``src_seq`` or an update's header, pass through, so
the same transforms work on tables, files, update feeds and streams.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from makeready.functions import parsing
from makeready.operators.joins import GROUP_ROWS, SALT, salted_join
from makeready.rules import UNKNOWN_STAGE
from makeready.sources.layouts import ENTRY_FIELDS, PLAN_FIELDS, FieldParser

# An unparseable time, date or log stage never fails a run, even in strict mode.
_LENIENT_PARSERS = (
    parsing.wall_clock_time,
    parsing.calendar_date,
    parsing.stage_suffix,
)
# The export writes asterisks here when it has no average, so parse failures are not reported.
_UNCHECKED_FIELDS = ("avg_output",)
_MAX_ERROR_EXAMPLES = 5


class UnreadableFieldError(ValueError):
    """Raised in strict mode when a numeric field cannot be parsed."""


def has_valid_entry_keys() -> Column:
    """Return whether a raw log row has a machine id and a valid order id. Never null."""
    return parsing.is_present(col("machine_id")) & parsing.is_order_id(col("order_id"))


def typed_entry_fields() -> dict[str, Column]:
    """Return the parsed log fields by name. An unparseable stage becomes ``UNKNOWN_STAGE``."""
    typed = _typed_fields(ENTRY_FIELDS)
    return typed | {"stage": coalesce(typed["stage"], lit(UNKNOWN_STAGE))}


def parse_entries(raw_entries: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the log rows that have valid keys.

    Unparseable values become null. With ``strict``, an unparseable quantity, duration or cost
    anywhere in ``raw_entries`` raises :class:`UnreadableFieldError` instead.
    """
    if strict:
        validate_parseable(raw_entries, ENTRY_FIELDS)
    return raw_entries.filter(has_valid_entry_keys()).withColumns(typed_entry_fields())


def parse_plans(raw_plans: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the plan rows that have a valid order id.

    Unparseable values become null. With ``strict``, an unparseable stage or number anywhere in
    ``raw_plans`` raises :class:`UnreadableFieldError` instead.
    """
    if strict:
        validate_parseable(raw_plans, PLAN_FIELDS)
    return raw_plans.filter(parsing.is_order_id(col("order_id"))).withColumns(
        _typed_fields(PLAN_FIELDS)
    )


def compute_order_planned_quantities(entries: DataFrame) -> DataFrame:
    """Return each order's maximum planned quantity across entries of all stages and types."""
    return entries.groupBy("order_id").agg(
        F.max("planned_qty").alias("order_planned_qty"), count("*").alias(GROUP_ROWS)
    )


def with_order_planned_qty(entries: DataFrame) -> DataFrame:
    """Add ``order_planned_qty`` to every parsed entry."""
    quantities = compute_order_planned_quantities(entries)
    return salted_join(entries, quantities, ["order_id"], ["src_seq"]).drop(SALT)


def find_unparseable_values(
    raw_df: DataFrame, fields: Mapping[str, FieldParser]
) -> DataFrame:
    """Return one row per value in ``raw_df`` that is present but cannot be parsed.

    The output has the pass-through columns plus ``field``, ``raw_value`` and ``stops_strict_run``.
    """
    checked_fields = {
        name: reader
        for name, reader in fields.items()
        if reader is not parsing.text and name not in _UNCHECKED_FIELDS
    }
    lenient_fields = [
        name for name, reader in checked_fields.items() if reader in _LENIENT_PARSERS
    ]
    passthrough_columns = [name for name in raw_df.columns if name not in fields]
    unparseable_values = [
        when(
            _parse_field(name, reader).isNull(), _parse_field(name, parsing.text)
        ).alias(name)
        for name, reader in checked_fields.items()
    ]
    field_errors = array(
        *(
            struct(lit(name).alias("field"), col(name).alias("raw_value"))
            for name in checked_fields
        )
    )
    return (
        raw_df.select(*passthrough_columns, *unparseable_values)
        .select(*passthrough_columns, inline(field_errors))
        .filter(col("raw_value").isNotNull())
        .withColumn("stops_strict_run", ~col("field").isin(lenient_fields))
    )


def validate_parseable(raw_df: DataFrame, fields: Mapping[str, FieldParser]) -> None:
    """Raise :class:`UnreadableFieldError` if any value in ``raw_df`` fails strict parsing.

    This runs as a separate pass because column pruning would drop a failing cast on an unused column.
    """
    fatal_errors = (
        find_unparseable_values(raw_df, fields)
        .filter("stops_strict_run")
        .drop("stops_strict_run")
    )
    examples = [
        row.asDict(recursive=True) for row in fatal_errors.take(_MAX_ERROR_EXAMPLES)
    ]
    if examples:
        raise UnreadableFieldError(
            f"the export holds unreadable values, such as {examples}"
        )


def _typed_fields(fields: Mapping[str, FieldParser]) -> dict[str, Column]:
    """Build parse expressions for all fields but ``order_id``, so filters on it still push down."""
    return {
        name: _parse_field(name, reader)
        for name, reader in fields.items()
        if name != "order_id"
    }


@cache
def _parse_field(name: str, reader: FieldParser) -> Column:
    """Build a field's parse expression. Cached, as a full export takes several hundred JVM calls."""
    return reader(col(name))
