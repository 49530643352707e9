"""Line archives: Parquet tables that store delivered export files as one row per line."""

from pyspark.sql import DataFrame, SparkSession

from makeready.sources.files import write_lines
from makeready.sources.layouts import ENTRY_CSV, ENTRY_TSV, PLAN_TSV
from makeready.sources.tables import read_table
from makeready.workspace import new_folder_path

ARCHIVE_LAYOUTS = {
    "entry_csv_lines": ENTRY_CSV,
    "entry_tsv_lines": ENTRY_TSV,
    "plan_tsv_lines": PLAN_TSV,
}


def read_archived_lines(
    spark: SparkSession, data_dir: str, archive_name: str
) -> DataFrame:
    """Read an archive's ``file_name``, ``src_seq`` and ``line``, keeping the original encoding."""
    lines = read_table(spark, data_dir, archive_name).toDF(
        "src_seq", "file_name", "line"
    )
    return lines.select("file_name", "src_seq", "line")


def restore_files(spark: SparkSession, data_dir: str, archive_name: str) -> str:
    """Restore an archive as export files under the shared folder and return the output path."""
    output_dir = new_folder_path(spark, archive_name)
    write_lines(read_archived_lines(spark, data_dir, archive_name), output_dir)
    return output_dir
