"""List and pseudonymise the employee names in a log so that its files can be shared.

Only names are replaced. Employee IDs and working times are preserved, so the result is
pseudonymous, not anonymous.
"""

import hashlib
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from makeready.functions import parsing
from makeready.functions.pseudonyms import KEY_BYTES, keyed_digest, pseudonym
from makeready.operators.ordered import order_within_groups
from makeready.sources.archive import restore_files
from makeready.sources.files import read_redacted_export, write_export
from makeready.sources.layouts import ENTRY_TSV, FileLayout
from makeready.sources.tables import read_table
from makeready.workspace import new_folder_path

_KEY_STRETCH_ITERATIONS = 50_000


def number_employees_by_first_seen(raw_entries: DataFrame) -> DataFrame:
    """Number each distinct ``employee``, including null, from 1 in ``first_seq`` order."""
    names = raw_entries.groupBy(parsing.text(col("employee")).alias("employee")).agg(
        F.min("src_seq").alias("first_seq")
    )
    ranked = order_within_groups(names, [], ["first_seq"]).ranked("first_seq")
    return ranked.select("employee", "first_seq", (col("rank") + 1).alias("seen_no"))


def pseudonymise(df: DataFrame, secret: str, column: str = "employee") -> DataFrame:
    """Replace every name in ``column`` with a pseudonym derived from ``secret``.

    Distinct names get distinct pseudonyms, and no pseudonym equals a name in ``df``. Both are
    verified, and a rare collision triggers a retry with the next key derived from the secret.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    for attempt in count():
        key = _derive_key(df.sparkSession, secret, attempt)
        replacement = pseudonym(col(column), key)
        name_pairs = (
            df.select(column).dropna().select(array(column, replacement).alias("pair"))
        )
        # Shuffle files are written to executor disks, so shuffle only digests, never raw names.
        digest_pairs = name_pairs.select(
            array(*(keyed_digest(col("pair")[i], key) for i in (0, 1)))
        )
        digests = (
            digest_pairs.toDF("pair").distinct().select(explode("pair").alias("digest"))
        )
        if digests.groupBy("digest").count().filter("count > 1").isEmpty():
            return df.withColumn(column, replacement)


def pseudonymise_files(
    spark: SparkSession,
    source: str,
    target: str,
    secret: str,
    layout: FileLayout = ENTRY_TSV,
) -> DataFrame:
    """Write pseudonymised log files to the new folder ``target`` and return the rows written.

    Names are replaced before anything is persisted, including temporary data. Lines with too many
    fields are dropped because any of their fields could contain a name.
    """
    records = read_redacted_export(
        spark, source, layout, lambda df: pseudonymise(df, secret)
    )
    write_export(records, target, layout)
    return records


def distinct_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct employee names in the raw log, numbered by first appearance."""
    return number_employees_by_first_seen(read_table(spark, data_dir, "time_entries"))


def pseudonymise_entry_export(
    spark: SparkSession, data_dir: str, *, secret: str
) -> DataFrame:
    """Write a shareable copy of the archived tab-separated time logs."""
    source = restore_files(spark, data_dir, "entry_tsv_lines")
    return pseudonymise_files(
        spark, source, new_folder_path(spark, "pseudonymised"), secret
    )


def _derive_key(spark: SparkSession, secret: str, attempt: int) -> Column:
    """Derive the key as a scalar subquery; a literal would leak into query plans and event logs."""
    salt = f"employee-pseudonyms-{attempt}".encode()
    key = hashlib.pbkdf2_hmac(
        "sha512", secret.encode(), salt, _KEY_STRETCH_ITERATIONS, KEY_BYTES
    )
    return spark.createDataFrame(pa.table({"key": [key]})).scalar()
