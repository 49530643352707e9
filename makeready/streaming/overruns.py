"""Streaming alerts for orders whose output exceeds the overrun cap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from makeready.functions.measures import zero_if_null
from makeready.operators.joins import lookup
from makeready.operators.ordered import (
    max_preceding,
    order_within_groups,
    sum_preceding,
)
from makeready.operators.preparation import parse_entries
from makeready.operators.slices import is_employee_work
from makeready.rules import DEFAULT_RULES, ShopRules
from makeready.sources.stored import DEFAULT_NUM_BUCKETS, StoredTable
from makeready.streaming.batches import foreach_versioned_batch
from makeready.streaming.replay import replay
from makeready.workspace import materialize, new_folder_path, run_concurrently

_PEAK_KEYS = ("order_id", "employee", "calc_date")
_PEAKS_SCHEMA = "order_id string, employee string, calc_date date, planned_qty bigint, produced_qty bigint"
_OVERRUNS_SCHEMA = (
    "order_id string, src_seq bigint, planned_qty bigint, output_qty bigint"
)


class OverrunAlerts:
    """Emit one alert per order, at the first entry that takes press output over the overrun cap.

    Output is the sum of each slice's maximum quantity, so these peaks are persisted as state.
    Entries outside any slice can only raise the planned quantity, and are stored with a null
    employee and date. Micro-batches must arrive in ``src_seq`` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: ShopRules = DEFAULT_RULES,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ) -> None:
        bucket_options = {"bucket_by": ("order_id",), "buckets": buckets}
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._peaks = StoredTable(
            spark, f"{folder}/slice_peaks", _PEAKS_SCHEMA, _PEAK_KEYS, **bucket_options
        )
        self._alerts = StoredTable(
            spark, f"{folder}/overrun_alerts", _OVERRUNS_SCHEMA, **bucket_options
        )

    def follow(self, raw_entries: DataFrame) -> DataStreamWriter:
        """Build the stream writer that generates alerts from raw time entries."""
        is_press_work = (col("stage") == self._rules.press_stage) & is_employee_work()
        in_slice = col("calc_date").isNotNull()
        readings = (
            parse_entries(raw_entries)
            .withColumn("calc_date", when(is_press_work, col("end_ts").cast("date")))
            .withColumns(
                {
                    name: when(in_slice, col(name))
                    for name in ("employee", "produced_qty")
                }
            )
            .select(*_PEAK_KEYS, "planned_qty", "produced_qty", "src_seq")
        )
        return foreach_versioned_batch(readings, self._folder, self._step)

    def read(self) -> DataFrame:
        """Return the alerts, with each order's planned quantity and output when it overran."""
        return self._alerts.read()

    def _step(self, batch_df: DataFrame, version: int) -> None:
        peaks = self._peaks.at(version)
        alerts = self._alerts.at(version)
        grouped = batch_df.groupBy(*_PEAK_KEYS, "planned_qty", "produced_qty")
        deduplicated = materialize(grouped.agg(F.min("src_seq").alias("src_seq")))
        order_ids = deduplicated.select("order_id").distinct()
        readings = deduplicated.unionByName(
            peaks.rows_for(order_ids), allowMissingColumns=True
        )
        readings = lookup(
            readings,
            alerts.rows_for(order_ids).select("order_id"),
            ["order_id"],
            "left_anti",
        )
        new_peaks = readings.groupBy(*_PEAK_KEYS).agg(
            *(F.max(name).alias(name) for name in ("planned_qty", "produced_qty"))
        )
        run_concurrently(
            self._spark,
            lambda: alerts.merge(self._first_overruns(readings)),
            lambda: peaks.merge(new_peaks),
        )

    def _first_overruns(self, readings: DataFrame) -> DataFrame:
        """Find each order's first overrun. Stored peaks have a null ``src_seq``, so they sort first."""
        by_slice = order_within_groups(readings, _PEAK_KEYS, ["src_seq"])
        by_slice = by_slice.with_earlier(old_peak=max_preceding(col("produced_qty")))
        peak = zero_if_null(greatest("produced_qty", "old_peak")).cast("decimal(19,0)")
        deltas = by_slice.rows.select(
            *readings.columns, (peak - zero_if_null("old_peak")).alias("gain")
        )
        by_order = order_within_groups(
            deltas, ["order_id"], ["src_seq", "employee", "calc_date"]
        )
        by_order = by_order.with_earlier(
            planned_before=max_preceding(col("planned_qty")),
            output_before=sum_preceding(col("gain")),
        )
        planned = greatest("planned_qty", "planned_before")
        # At maximum decimal precision, Spark would drop the limit's fractional part in the comparison.
        output = (col("output_before") + col("gain")).cast("decimal(30,0)")
        limit = planned * lit(self._rules.overrun_cap).cast("decimal(9,6)")
        alert = struct(
            "src_seq",
            planned.alias("planned_qty"),
            output.try_cast("bigint").alias("output_qty"),
        )
        return (
            by_order.rows.filter(
                col("src_seq").isNotNull() & (planned > 0) & (output > limit)
            )
            .groupBy("order_id")
            .agg(F.min(alert).alias("first"))
            .select("order_id", "first.*")
        )


def stream_overrun_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the time entries as a stream and return one alert per order that overruns."""
    alerts = OverrunAlerts(spark, new_folder_path(spark, "overrun_alerts"))
    replay(spark, data_dir, ["time_entries"], alerts.follow)
    return alerts.read()
