"""Incrementally maintain the published shift report at the order level.

Any change to an order can move hours between all of its slices, in any month. A ledger stored
with the report holds each order's contribution to each report row, bucketed by order, and the
daily totals, bucketed by monthly series. An update replaces the affected orders' contributions,
applies the delta to the totals, and recomputes running totals only for the series that changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from makeready.functions.clock import month_start
from makeready.operators.rollups import REPORT_KEYS, build_shift_report, sum_hours
from makeready.sources.published import FolderStore
from makeready.sources.stored import DEFAULT_NUM_BUCKETS, REMOVED, StoredTable
from makeready.workspace import materialize, run_concurrently

ORDER_KEYS = ("order_id",)

_SERIES_KEYS = ("machine", "shift", "month_start")
_DAY_KEYS = (*REPORT_KEYS, "month_start")
_MEASURES = ("earned_h", "target_h", "orders")
_DAILY_SCHEMA = (
    "machine string, business_date date, shift string, month_start date, "
    "earned_h double, target_h double, orders bigint"
)


def compute_order_contributions(detail: DataFrame) -> DataFrame:
    """Sum the earned and target hours that each order contributes to each report row."""
    order_hours = sum_hours(detail, (*ORDER_KEYS, *REPORT_KEYS))
    return order_hours.withColumns(
        {"month_start": month_start("business_date"), "orders": lit(1)}
    )


class ReportLedger:
    """Writes one version of the report under ``folder``. The report is written last, as the commit."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        version: int,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ) -> None:
        schema = f"order_id string, {_DAILY_SCHEMA}"
        keys = (*ORDER_KEYS, *REPORT_KEYS)
        order_table = StoredTable(
            spark, f"{folder}/order_hours", schema, keys, ORDER_KEYS, buckets
        )
        daily_table = StoredTable(
            spark,
            f"{folder}/daily_hours",
            _DAILY_SCHEMA,
            _DAY_KEYS,
            _SERIES_KEYS,
            buckets,
        )
        self._spark = spark
        self._contributions = order_table.at(version)
        self._sums = daily_table.at(version)
        self._new_sums = daily_table.at(version + 1)
        self._report = FolderStore(spark, folder, version)

    def rebuild(self, detail: DataFrame) -> None:
        """Rebuild the ledger and publish the report from the full earned-hours ``detail``."""
        contributions = materialize(compute_order_contributions(detail))
        run_concurrently(
            self._spark,
            lambda: self._contributions.replace(contributions),
            lambda: self._sums.replace(_sum_by_day(contributions)),
        )
        self._report.publish(build_shift_report(self._new_sums.read()))

    def reallocate(self, orders: DataFrame, detail: DataFrame) -> None:
        """Replace the contributions of ``orders`` using their new ``detail``, and update the report."""
        old_contributions = self._contributions.rows_for(orders.select(*ORDER_KEYS))
        new_contributions = materialize(compute_order_contributions(detail))
        _, changed_totals = run_concurrently(
            self._spark,
            lambda: self._contributions.exchange(old_contributions, new_contributions),
            lambda: self._add_difference(old_contributions, new_contributions),
        )
        affected_series = changed_totals.select(*_SERIES_KEYS)
        self._report.revise(
            affected_series,
            build_shift_report(self._new_sums.rows_for(affected_series)),
        )

    def _add_difference(
        self, old_contributions: DataFrame, new_contributions: DataFrame
    ) -> DataFrame:
        retractions = old_contributions.withColumns(
            {name: -col(name) for name in _MEASURES}
        )
        delta = _sum_by_day(new_contributions.unionByName(retractions))
        delta = materialize(delta.filter(" OR ".join(f"{m} != 0" for m in _MEASURES)))
        updated_totals = _sum_by_day(
            self._sums.rows_for(delta.select(*_DAY_KEYS)).unionByName(delta)
        )
        return self._sums.merge(updated_totals.withColumn(REMOVED, col("orders") == 0))


def _sum_by_day(df: DataFrame) -> DataFrame:
    return sum_hours(df, _DAY_KEYS, _MEASURES)
