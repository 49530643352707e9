"""Business dates, shifts and wall-clock arithmetic on ``TIMESTAMP_NTZ`` columns.

Three day boundaries are in use: midnight for slices, the first shift's start for shifts, and
the cut-off for business dates. By default, work from 06:10 to 06:30 therefore belongs to the
first shift of the previous business date.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, floor, greatest, hour, lit, trunc, when

from makeready.rules import DEFAULT_RULES, NO_SHIFT, SHIFTS, SHIFT_MINUTES, ShopRules

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def minutes_between(start: Column, end: Column) -> Column:
    """Return the whole wall-clock minutes from ``start`` to ``end``; may be negative."""
    return (end - start).cast("interval minute").cast("bigint")


def to_epoch_minute(moment: Column) -> Column:
    """Convert a timestamp to wall-clock minutes since 1970-01-01."""
    return minutes_between(expr(_EPOCH), moment)


def from_epoch_minute(epoch_minute: Column) -> Column:
    """Convert an epoch minute to a timestamp; the inverse of :func:`to_epoch_minute`."""
    return expr(_EPOCH) + epoch_minute.cast("interval minute")


def minute_of_day(moment: Column) -> Column:
    """Return the minutes since midnight."""
    return hour(moment) * 60 + F.minute(moment)


def business_date(end: Column, rules: ShopRules = DEFAULT_RULES) -> Column:
    """Return the date of ``end``, or the previous date if ``end`` is before the cut-off."""
    return (end - expr(f"INTERVAL {rules.cutoff_minute} MINUTES")).cast("date")


def date_literal(day: date | None) -> Column:
    """Build a date literal from a string, since ``lit`` rejects mistyped years such as 0224."""
    return lit(day and day.isoformat()).cast("date")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def format_iso_midnight(day: Column) -> Column:
    """A date written like ``2024-01-31T00:00:00``."""
    return concat(day.cast("string"), lit("T00:00:00"))


def shift_number(epoch_minute: Column, rules: ShopRules = DEFAULT_RULES) -> Column:
    """Return the sequence number of the shift containing a :func:`to_epoch_minute` value."""
    return floor((epoch_minute - rules.shift_start_minutes[0]) / SHIFT_MINUTES)


def shift_start_minute(shift_index: Column, rules: ShopRules = DEFAULT_RULES) -> Column:
    """Return the epoch minute at which the shift with the given :func:`shift_number` starts."""
    return shift_index * SHIFT_MINUTES + rules.shift_start_minutes[0]


def shift_start(moment: Column, rules: ShopRules = DEFAULT_RULES) -> Column:
    """Return the latest shift start at or before ``moment``."""
    shift_index = shift_number(to_epoch_minute(moment), rules)
    return from_epoch_minute(shift_start_minute(shift_index, rules))


def shift_by_start(start: Column, rules: ShopRules = DEFAULT_RULES) -> Column:
    """Return the shift containing ``start``, or ``NO_SHIFT`` if ``start`` is null."""
    first_start, second_start, third_start = rules.shift_start_minutes
    minute = minute_of_day(start)
    return (
        when(start.isNull(), NO_SHIFT)
        .when(minute.between(first_start, second_start - 1), SHIFTS[0])
        .when(minute.between(second_start, third_start - 1), SHIFTS[1])
        .otherwise(SHIFTS[2])
    )


def shift_by_duration(
    start: Column, elapsed_min: Column, rules: ShopRules = DEFAULT_RULES
) -> Column:
    """Return the shift of a short slice starting before the night shift, else ``NO_SHIFT``."""
    is_short = elapsed_min <= rules.short_slice_min
    starts_before_night = minute_of_day(start) < rules.shift_start_minutes[-1]
    return when(is_short & starts_before_night, shift_by_start(start, rules)).otherwise(
        NO_SHIFT
    )


def minutes_into_shift(end: Column, rules: ShopRules = DEFAULT_RULES) -> Column:
    """Return the minutes since that calendar day's latest shift start; 0 before the first shift."""
    return (
        greatest(minute_of_day(end) - rules.shift_start_minutes[0], lit(0))
        % SHIFT_MINUTES
    )
