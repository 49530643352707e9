"""Serve filtered time series of the published shift report to the dashboard, as rows or JSON.

Report rows are never aggregated, so a date can repeat unless both machine and shift are filtered,
and filters never change a running total. A month filter matches that month in every year.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from makeready.functions import clock, parsing
from makeready.operators.rollups import build_shift_report
from makeready.plans.inputs import load_detail
from makeready.sources.outlet import PublishLocation
from makeready.sources.published import FolderStore
from makeready.sources.tables import read_table
from makeready.workspace import materialize, new_folder_path

# JSON keys that the dashboard expects for the date and each report measure.
_DATE_KEY = "data_conclusao"
_MEASURE_KEYS = {
    "earned_h": "ho_diaria_realizada",
    "earned_mtd_h": "ho_acumulada",
    "target_h": "ho_meta_diaria",
    "target_mtd_h": "ho_meta_acumulada",
}

# The response that the dashboard expects when a request fails.
_ERROR_STATUS = 500
_ERROR_REPLY = '{"error": "Erro ao buscar dados"}'
_OK_STATUS = 200

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
# An empty argument means no filter. This is safe because machine and shift names are never empty.
_WILDCARD = ""
_FILTER_ARG_COLUMNS = ["month_arg", "machine_arg", "shift_arg"]


def series(
    report: DataFrame,
    month: int | str | None = None,
    machine: str | None = None,
    shift: str | None = None,
) -> DataFrame:
    """Return a filtered series of a published report, sorted by date. Names must match exactly.

    Raises ``ValueError`` if ``month`` is not an integer.
    """
    filtered_df = _filter_report(report, month, machine, shift)
    return filtered_df.orderBy("business_date", "machine", "shift").select(
        *_data_point_columns()
    )


def export_series(
    report: DataFrame,
    output_dir: str,
    month: int | str | None = None,
    machine: str | None = None,
    shift: str | None = None,
) -> None:
    """Write one :func:`series` to ``<output_dir>/reply`` as a JSON array split over name-ordered files."""
    request = report.sparkSession.range(1).selectExpr(
        "id AS request_id", f"{_OK_STATUS} AS status"
    )
    results = _filter_report(report, month, machine, shift).withColumn(
        "request_id", lit(0)
    )
    chunks = (
        materialize(_split_into_chunks(results, request))
        .orderBy("piece_no")
        .select("piece")
    )
    PublishLocation(report.sparkSession, output_dir, "reply").replace(chunks.write.text)


def query_series_batch(report: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the :func:`series` for a batch of requests, keyed by ``request_id``."""
    return _join_requests_to_report(report, requests).select(
        "request_id", *_data_point_columns()
    )


def build_response_chunks(report: DataFrame, requests: DataFrame) -> DataFrame:
    """Build each request's JSON response, split into one chunk (``piece``) per business date.

    Concatenated in ``piece_no`` order, the chunks form the request's :func:`series` array, or the
    error body if ``status`` is 500. An empty or failed response is one chunk with a null date.
    """
    status = when(_parse_requested_month().isNull(), _ERROR_STATUS).otherwise(
        _OK_STATUS
    )
    return _split_into_chunks(
        _join_requests_to_report(report, requests),
        requests.withColumn("status", status),
    )


def write_responses(
    report: DataFrame, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Give the :func:`reply_pieces`, and write each reply to ``<folder>/replies/request_id=<n>``.

    The files there, in name order, are the document; a long one is written by many tasks.
    """
    chunks = materialize(build_response_chunks(report, requests))
    sort_keys = ("request_id", "piece_no")
    sorted_chunks = chunks.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    writer = sorted_chunks.select("request_id", "piece").write.partitionBy("request_id")
    PublishLocation(report.sparkSession, output_dir, "replies").replace(writer.text)
    return chunks


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests whose month cannot be parsed, with an ``error`` column."""
    invalid_df = requests.filter(_parse_requested_month().isNull())
    return invalid_df.select(
        "request_id", "month_arg", lit("unreadable month").alias("error")
    )


def export_request_results(
    report: DataFrame, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Export results to ``series`` and invalid requests to ``errors``, and return the results."""
    export_json(find_invalid_requests(requests), output_dir, "errors")
    results = query_series_batch(report, requests).orderBy("request_id", _DATE_KEY)
    return export_json(results, output_dir)


def build_monthly_payloads(report: DataFrame) -> DataFrame:
    """Build one JSON array per machine, shift and month, with at most 31 ``points``."""
    return (
        report.withColumn("month_start", clock.month_start("business_date"))
        .groupBy("machine", "shift", "month_start")
        .agg(
            count("*").alias("points"),
            sort_array(collect_list(struct(*_data_point_columns()))).alias("payload"),
        )
        .withColumn("payload", to_json("payload", _KEEP_NULLS_OPTIONS))
    )


def export_json(df: DataFrame, output_dir: str, name: str = "series") -> DataFrame:
    """Overwrite ``<output_dir>/<name>`` with JSON Lines files and read them back."""
    location = PublishLocation(df.sparkSession, output_dir, name)
    location.replace(df.write.options(**_KEEP_NULLS_OPTIONS).json)
    return df.sparkSession.read.schema(df.schema).json(location.path)


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shift report and export the series for each recorded dashboard request."""
    output_dir = new_folder_path(spark, "dashboard")
    report = _publish_and_read_report(spark, data_dir, output_dir)
    return export_request_results(
        report, read_table(spark, data_dir, "dashboard_requests"), output_dir
    )


def dashboard_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shift report and write the full JSON response for each recorded request."""
    output_dir = new_folder_path(spark, "dashboard")
    report = _publish_and_read_report(spark, data_dir, output_dir)
    return write_responses(
        report, read_table(spark, data_dir, "dashboard_requests"), output_dir
    )


def dashboard_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the shift report as JSON series that a static web server can serve."""
    payloads = build_monthly_payloads(build_shift_report(load_detail(spark, data_dir)))
    return export_json(payloads, new_folder_path(spark, "dashboard"))


def _publish_and_read_report(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    store = FolderStore(spark, output_dir)
    store.publish(build_shift_report(load_detail(spark, data_dir)))
    return store.read()


def _filter_report(
    report: DataFrame, month: int | str | None, machine: str | None, shift: str | None
) -> DataFrame:
    if month not in (None, _WILDCARD):
        if not re.fullmatch(" *[+-]?[0-9]+ *", str(month)):
            raise ValueError(f"the month must be an integer, not {month!r}")
        report = report.filter(F.month("month_start").cast("string") == str(int(month)))
    if machine:
        report = report.filter(col("machine") == machine)
    if shift:
        report = report.filter(col("shift") == shift)
    return report


def _join_requests_to_report(report: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to the report rows that match its filters.

    Each report row matches eight combinations of filter values and wildcards. Exploding those
    turns the optional filters into an equi-join, regardless of the number of requests.
    """
    exploded_report = report
    filter_values = (
        F.month("business_date").cast("string"),
        col("machine"),
        col("shift"),
    )
    for arg_column, value in zip(_FILTER_ARG_COLUMNS, filter_values):
        exploded_report = exploded_report.withColumn(
            arg_column, explode(array(value, lit(_WILDCARD)))
        )
    parsed_requests = requests.fillna(_WILDCARD, _FILTER_ARG_COLUMNS).withColumn(
        "month_arg", _parse_requested_month()
    )
    return exploded_report.join(parsed_requests, _FILTER_ARG_COLUMNS)


def _split_into_chunks(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Serialize each request's results into numbered JSON chunks, one per business date.

    Each request gets a placeholder row with a null date, kept only if it has no results. Chunks
    are numbered using only their dates, so a response's JSON is never shuffled to a single task.
    """
    keys = ["request_id", "business_date"]
    json_objects = array_sort(
        collect_list(to_json(struct(*_data_point_columns()), _KEEP_NULLS_OPTIONS))
    )
    daily_json = results.groupBy(*keys).agg(
        count("*").alias("points"), json_objects.alias("objects")
    )
    daily_json = materialize(
        daily_json.withColumn("objects", array_join("objects", ","))
    )
    request_window = Window.partitionBy("request_id")
    chunk_positions = (
        requests.select("request_id", "status")
        .unionByName(daily_json.select(*keys), allowMissingColumns=True)
        .select(
            *keys,
            F.max("status").over(request_window).alias("status"),
            count("business_date").over(request_window).alias("dates"),
            count("business_date")
            .over(request_window.orderBy("business_date"))
            .alias("place"),
        )
        .filter("place > 0 OR dates = 0")
    )
    prefix = when(col("place") <= 1, "[").otherwise(",")
    chunk_text = concat_ws("", prefix, "objects", when(expr("place = dates"), "]"))
    return chunk_positions.join(daily_json, keys, "left").select(
        "request_id",
        greatest("place", lit(1)).alias("piece_no"),
        "status",
        "business_date",
        zeroifnull("points").alias("points"),
        when(col("status") == _OK_STATUS, chunk_text)
        .otherwise(_ERROR_REPLY)
        .alias("piece"),
    )


def _data_point_columns() -> list[Column]:
    measures = (col(name).alias(key) for name, key in _MEASURE_KEYS.items())
    return [clock.format_iso_midnight(col("business_date")).alias(_DATE_KEY), *measures]


def _parse_requested_month() -> Column:
    """Parse ``month_arg`` to a normalized integer string, ``_WILDCARD`` if unset, or null if invalid."""
    month = coalesce("month_arg", lit(_WILDCARD))
    return when(month == _WILDCARD, month).otherwise(
        parsing.integer(month).cast("string")
    )
