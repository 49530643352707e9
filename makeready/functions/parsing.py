"""Parse the Brazilian-format text fields of the exports.

Every parser returns null for invalid input. A regex guards each cast, because casts accept
more than the exports allow (exponents, tabs, seconds) and are slow on invalid input. Results
do not depend on the session's time zone, ANSI mode or date parser policy.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring,
    substring_index,
    when,
)

# Strings treated as null in any exported field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Hours and money are exact decimals, so that their sums do not depend on partitioning.
DECIMAL_TYPE = "decimal(18,6)"

# Patterns for the exported values. Anchored with \z because $ would allow a trailing newline.
_ORDER_ID_PATTERN = r"^\d{6}[A-Za-z]?\z"
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:[.,]\d*)?|[.,]\d+) *\z"
_WHOLE_DECIMAL_PATTERN = r"^ *[+-]?\d+(?:,0*)? *\z"
_BARE_ZERO_PATTERN = r"^ *[+-]?,0+ *\z"
_DATE_PATTERN = r"^\d\d?/\d\d?/(?!0000)\d{4}\z"
_DATE_TIME_PATTERN = r"^\d\d?/\d\d?/(?!0000)\d{4}-\d\d?:\d\d?\z"
_PADDED_DATE_LENGTH = len("31/01/2024")
_PADDED_TIME_LENGTH = len("31/01/2024-06:35")


def is_present(raw: Column) -> Column:
    """Check that the field is neither null nor a missing-value marker."""
    return raw.isNotNull() & ~raw.isin(*_marker_literals())


def is_order_id(raw: Column) -> Column:
    """Check that the field is exactly six digits followed by an optional letter."""
    return raw.isNotNull() & raw.rlike(_ORDER_ID_PATTERN)


def text(raw: Column) -> Column:
    """Return the untrimmed text, replacing missing-value markers with null."""
    return when(~raw.isin(*_marker_literals()), raw)


def integer(raw: Column) -> Column:
    """Parse the entire field as an integer: ``0201`` is 201 and ``01.201`` is invalid."""
    return when(raw.rlike(_INTEGER_PATTERN), raw.try_cast("bigint"))


def stage_suffix(raw: Column) -> Column:
    """Parse the last three characters as an integer: ``01.201`` is 201."""
    return integer(substring(raw, -3, 3))


def grouped_integer(raw: Column) -> Column:
    """Parse an integer with dots as thousands separators: ``12.000`` is 12000."""
    return integer(_remove_dots(raw))


def plain_decimal(raw: Column) -> Column:
    """Parse a number with a comma or dot as decimal separator: ``1,5`` and ``1.5`` are 1.5."""
    return when(
        raw.rlike(_DECIMAL_PATTERN),
        replace(raw, lit(","), lit(".")).try_cast(DECIMAL_TYPE),
    )


def grouped_decimal(raw: Column) -> Column:
    """Parse a number with dots as thousands separators: ``1.234,5`` is 1234.5, ``1.5`` is 15."""
    return plain_decimal(_remove_dots(raw))


def whole_quantity(raw: Column) -> Column:
    """Parse a grouped number that must be whole: ``1.000,00`` is 1000 and ``12,5`` is invalid."""
    ungrouped = _remove_dots(raw)
    integer_part = substring_index(ungrouped, ",", 1).try_cast("bigint")
    return when(ungrouped.rlike(_WHOLE_DECIMAL_PATTERN), integer_part).when(
        ungrouped.rlike(_BARE_ZERO_PATTERN), 0
    )


def calendar_date(raw: Column) -> Column:
    """Parse a date such as ``31/01/2024``; zero-padding of the day and month is optional."""
    padded = concat_ws("-", raw.substr(7, 4), raw.substr(4, 2), raw.substr(1, 2))
    unpadded = regexp_replace(raw, r"(\d+)/(\d+)/(\d+)", "$3-$2-$1")
    iso = when(octet_length(raw) == _PADDED_DATE_LENGTH, padded).otherwise(unpadded)
    return when(raw.rlike(_DATE_PATTERN), iso.try_cast("date"))


def wall_clock_time(raw: Column) -> Column:
    """Parse a ``TIMESTAMP_NTZ`` such as ``31/01/2024-06:35``; only the year needs zero-padding.

    Nearly all values are zero-padded, and slicing those by position is much faster than a regex.
    """
    iso_date = concat_ws("-", raw.substr(7, 4), raw.substr(4, 2), raw.substr(1, 2))
    padded = concat_ws(" ", iso_date, raw.substr(12, 5))
    unpadded = regexp_replace(raw, r"(\d+)/(\d+)/(\d+)-", "$3-$2-$1 ")
    iso = when(octet_length(raw) == _PADDED_TIME_LENGTH, padded).otherwise(unpadded)
    return when(raw.rlike(_DATE_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def _remove_dots(raw: Column) -> Column:
    return replace(raw, lit("."))


@cache
def _marker_literals() -> tuple[Column, ...]:
    return tuple(lit(marker) for marker in MISSING_MARKERS)
