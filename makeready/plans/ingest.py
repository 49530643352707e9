"""Validate and read the raw export files, and parse them into typed tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, size, when

from makeready.functions import delimited
from makeready.operators.preparation import (
    parse_entries,
    parse_plans,
    with_order_planned_qty,
)
from makeready.sources import files
from makeready.sources.archive import (
    ARCHIVE_LAYOUTS,
    read_archived_lines,
    restore_files,
)
from makeready.sources.layouts import FileLayout
from makeready.sources.tables import read_table
from makeready.workspace import new_folder_path


def check_field_counts(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Decode the lines and count the blank, short, full and long ones per ``file_name``.

    A file is well formed if at least one line has the layout's field count and none exceeds it.
    Short lines are tolerated because every page of an export ends in a footer.
    """
    line = col("line")
    field_count = when(
        ~delimited.is_blank(line), size(delimited.split_fields(line, layout.separator))
    )
    return (
        lines.withColumn("line", files.decode_line(line, layout))
        .withColumn("width", field_count)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(col("width").isNull()).alias("blank_lines"),
            count_if(col("width") < layout.width).alias("short_lines"),
            count_if(col("width") == layout.width).alias("full_lines"),
            count_if(col("width") > layout.width).alias("long_lines"),
        )
        .withColumn("well_formed", (col("long_lines") == 0) & (col("full_lines") > 0))
    )


def export_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each archived export file has the expected number of fields."""
    checks = (
        check_field_counts(
            read_archived_lines(spark, data_dir, archive), layout
        ).select(lit(archive).alias("source"), "*")
        for archive, layout in ARCHIVE_LAYOUTS.items()
    )
    return reduce(DataFrame.unionByName, checks)


def read_entry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived UTF-8 CSV time logs, numbering records in file order."""
    return _read_archive(spark, data_dir, "entry_csv_lines")


def read_entry_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived Latin-1 TSV time logs, numbering records in file order."""
    return _read_archive(spark, data_dir, "entry_tsv_lines")


def read_plan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived Latin-1 TSV plans, numbering records in file order."""
    return _read_archive(spark, data_dir, "plan_tsv_lines")


def prepare_entries(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse and validate the time log, and add each order's planned quantity."""
    return with_order_planned_qty(
        parse_entries(read_table(spark, data_dir, "time_entries"), strict)
    )


def prepare_plans(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse and validate the production plan."""
    return parse_plans(read_table(spark, data_dir, "production_plans"), strict)


def _read_archive(spark: SparkSession, data_dir: str, archive: str) -> DataFrame:
    restored_dir = restore_files(spark, data_dir, archive)
    quarantine_dir = new_folder_path(spark, "rejected_lines")
    return files.read_export(
        spark, restored_dir, ARCHIVE_LAYOUTS[archive], quarantine_dir
    )
