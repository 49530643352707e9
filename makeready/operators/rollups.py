"""Daily and month-to-date rollups of the earned-hours detail. A null machine is its own group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from makeready.functions.clock import month_start
from makeready.functions.measures import to_thousandths, exact_sum3

REPORT_KEYS = ("machine", "business_date", "shift")
REPORT_MEASURES = ("earned_h", "earned_mtd_h", "target_h", "target_mtd_h")
REPORT_COLUMNS = ("business_date", "machine", "shift", *REPORT_MEASURES)

_DAILY_MEASURES = (
    "earned_h",
    "target_h",
    "earned_run_h",
    "earned_setup_h",
    "target_run_h",
    "target_setup_h",
    "plan_setup_h",
    "adjusted_run_h",
)


def sum_hours(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = ("earned_h", "target_h"),
) -> DataFrame:
    """Return exact sums of three-decimal measures per key, treating nulls as 0."""
    return df.groupBy(*keys).agg(*(exact_sum3(name).alias(name) for name in measures))


def build_daily_rollup(detail: DataFrame, dimension: str) -> DataFrame:
    """Sum earned and target hours and their components by ``dimension``, business date and machine.

    ``plan_setup_h`` and ``adjusted_run_h`` are order-level values repeated on every slice,
    so their sums do not equal the planned hours.
    """
    return sum_hours(detail, [dimension, "business_date", "machine"], _DAILY_MEASURES)


def with_month_to_date(daily: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add running totals that reset each month. A window partition has at most 31 rows."""
    mtd_window = (
        Window.partitionBy(*series_keys, month_start("business_date"))
        .orderBy("business_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumns(
        {
            "earned_mtd_h": F.sum(to_thousandths("earned_h")).over(mtd_window) / 1000,
            "target_mtd_h": F.sum(to_thousandths("target_h")).over(mtd_window) / 1000,
        }
    )


def build_shift_report(detail: DataFrame) -> DataFrame:
    """Return daily and month-to-date earned and target hours per machine and shift."""
    daily = sum_hours(detail, REPORT_KEYS)
    return with_month_to_date(daily, ["machine", "shift"]).select(*REPORT_COLUMNS)


def build_machine_report(detail: DataFrame) -> DataFrame:
    """Return daily and month-to-date earned and target hours per machine.

    Sums are exact, so the output of :func:`build_daily_rollup` gives the same report as the
    underlying detail.
    """
    daily = sum_hours(detail, ["machine", "business_date"])
    report = with_month_to_date(daily, ["machine"])
    return report.select("business_date", "machine", *REPORT_MEASURES)
