"""Parse and serialize lines of the delimited exports.

A field that starts with a double quote extends to its closing quote, and quotes inside it are
escaped by doubling. Any other quote is literal, as in ``Rótulo 9"``. Spark's CSV reader is not
used because it does not expose a line's field count, which determines whether it is loaded.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

_QUOTE = '"'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return ~line.rlike(r"[^ \t]")


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, preserving empty fields and enclosing quotes."""
    escaped_sep = f"\\{separator}"
    field_pattern = f'((?:"[^"]*+")++|[^{escaped_sep}]*+){escaped_sep}'
    quote_aware = regexp_extract_all(concat(line, lit(separator)), lit(field_pattern))
    return when(line.contains(_QUOTE), quote_aware).otherwise(
        split(line, escaped_sep, limit=-1)
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_fields` field and unescape inner quotes."""
    content = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith(_QUOTE) & field.endswith(_QUOTE) & (field != _QUOTE)
    return when(is_quoted, replace(content, lit(_QUOTE * 2), lit(_QUOTE))).otherwise(
        field
    )


def join_fields(fields: Sequence[Column], separator: str) -> Column:
    """Join ``fields`` into a line that round-trips. Never blank, as readers skip blank lines."""

    def quote(field: Column) -> Column:
        escaped = replace(field, lit(_QUOTE), lit(_QUOTE * 2))
        return concat(lit(_QUOTE), escaped, lit(_QUOTE))

    def quote_if_needed(field: Column) -> Column:
        needs_quoting = field.startswith(_QUOTE) | field.contains(separator)
        return when(needs_quoting, quote(field)).otherwise(field)

    first, *rest = (coalesce(field, lit("")) for field in fields)
    serialized_first = when(is_blank(first), quote(first)).otherwise(
        quote_if_needed(first)
    )
    return concat_ws(separator, serialized_first, *map(quote_if_needed, rest))
