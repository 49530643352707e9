"""Schemas and readers for the raw Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from makeready.sources.layouts import ENTRY_CSV, PLAN_TSV

_UPDATE_HEADER = "update_seq bigint, changed_at timestamp_ntz, is_void boolean"

SCHEMAS = {
    "time_entries": f"src_seq bigint, {ENTRY_CSV.schema}",
    "production_plans": f"src_seq bigint, {PLAN_TSV.schema}",
    "entry_updates": f"{_UPDATE_HEADER}, {ENTRY_CSV.schema}",
    "plan_updates": f"{_UPDATE_HEADER}, {PLAN_TSV.schema}",
    "entry_csv_lines": "src_seq bigint, file_name string, line_text string",
    "entry_tsv_lines": "src_seq bigint, file_name string, line_bytes binary",
    "plan_tsv_lines": "src_seq bigint, file_name string, line_bytes binary",
    "dashboard_requests": (
        "request_id bigint, month_arg string, machine_arg string, shift_arg string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the folder ``<data_dir>/<name>.parquet`` as a streaming file source."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
