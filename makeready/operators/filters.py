"""Common row filters used by most jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from makeready.rules import COMPLETED, DEFAULT_RULES, ShopRules


def filter_press_stage(df: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Keep the typed entries or plan rows of the press stage."""
    return df.filter(col("stage") == rules.press_stage)


def filter_completed(plans: DataFrame) -> DataFrame:
    """Keep the plan rows, raw or typed, whose status is exactly ``COMPLETED``."""
    return plans.filter(col("status") == COMPLETED)


def filter_entry_types(entries: DataFrame, *entry_types: str) -> DataFrame:
    """Keep the entries, raw or typed, whose type exactly matches one of ``entry_types``."""
    return entries.filter(col("entry_type").isin(*entry_types))


def keep(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where`` but without predicate pushdown, for columns just parsed from text.

    Spark pushes a plain filter below the projection by inlining the parsing expressions, so a
    value is parsed up to three times, and no scan could use such a predicate anyway. A generator
    acts as a pushdown barrier for this condition. Column pruning and other filters are unaffected.
    """
    return (
        df.withColumn("_keep", explode(array(condition))).filter("_keep").drop("_keep")
    )
