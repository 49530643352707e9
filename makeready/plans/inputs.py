"""Load the typed input tables that most jobs use from a data directory.

Label filters are applied to the raw columns to allow predicate pushdown. Once missing-value
markers have been converted to null, Spark can no longer push them down to the Parquet scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from makeready.operators.allocation import earned_hours
from makeready.operators.filters import filter_completed, filter_entry_types
from makeready.operators.preparation import parse_entries, parse_plans
from makeready.sources.tables import read_table


def load_entries(
    spark: SparkSession, data_dir: str, entry_types: Sequence[str] = ()
) -> DataFrame:
    """Load the typed time log, optionally filtered to the given entry types."""
    raw_df = read_table(spark, data_dir, "time_entries")
    return parse_entries(
        filter_entry_types(raw_df, *entry_types) if entry_types else raw_df
    )


def load_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed production plan."""
    return parse_plans(read_table(spark, data_dir, "production_plans"))


def load_completed_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the completed rows of the typed production plan."""
    return parse_plans(
        filter_completed(read_table(spark, data_dir, "production_plans"))
    )


def load_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earned-hours detail under the default rules."""
    return earned_hours(
        load_entries(spark, data_dir), load_completed_plans(spark, data_dir)
    )
