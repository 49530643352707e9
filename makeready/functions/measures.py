"""Rounding, ratios and sums that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null rather than infinity or an error for a zero divisor."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def to_thousandths(value: Column | str) -> Column:
    """Convert to whole thousandths, rounding half to even.

    Doubles represent integers exactly up to 2**53, so thousandths sum exactly in any order.
    """
    return rint(_to_column(value).cast("double") * 1000)


def round3(value: Column | str) -> Column:
    """Round to three decimal places using binary floating-point arithmetic.

    ``round`` and ``bround`` convert through a decimal string and break some ties differently.
    """
    return to_thousandths(value) / 1000


def total(value: Column | str) -> Column:
    """Sum the non-null values, or return 0 if there are none. Exact for integers and decimals."""
    return zero_if_null(F.sum(value))


def exact_sum3(value: Column | str) -> Column:
    """Sum doubles with three decimal places exactly, or return 0 if there are no values."""
    return total(to_thousandths(value)) / 1000


def sum_quantity(value: Column | str) -> Column:
    """Compute the :func:`total` as a decimal, so a mistyped quantity cannot overflow it."""
    return total(_to_column(value).cast("decimal(19,0)"))


def sum_by_entry_type(entry_type: str, value: Column | str = "spent_h") -> Column:
    """Compute the :func:`total` over log entries of the given type."""
    return total(when(col("entry_type") == entry_type, _to_column(value)))


def double_casts(*column_names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that casts exact sums to doubles for reporting."""
    return {name: col(name).cast("double") for name in column_names}
