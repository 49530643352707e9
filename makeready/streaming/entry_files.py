"""Load log files into a typed table as they arrive."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from makeready.operators.preparation import has_valid_entry_keys, typed_entry_fields
from makeready.sources import files
from makeready.sources.archive import restore_files
from makeready.sources.folders import Folder
from makeready.sources.layouts import ENTRY_CSV, ENTRY_FIELDS, FileLayout, typed_schema
from makeready.streaming.batches import build_append_writer, run_available_now
from makeready.streaming.replay import DEFAULT_NUM_BATCHES
from makeready.workspace import new_folder_path

_LOADED = "loaded"


class EntryLoader:
    """Appends each file's valid rows exactly once and quarantines invalid lines."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: FileLayout = ENTRY_CSV
    ) -> None:
        self._spark = spark
        self._layout = layout
        self._path = f"{folder}/entries"

    def follow(self, input_dir: str, files_per_batch: int = 1000) -> DataStreamWriter:
        """Return the stream writer that ingests files from ``input_dir``.

        Quarantined lines are written to separate partitions of the same table.
        """
        lines = files.stream_lines(
            self._spark, input_dir, self._layout, files_per_batch
        )
        field_count_check = when(
            files.has_too_many_fields(self._layout), "too_many_fields"
        )
        outcome = field_count_check.when(
            ~has_valid_entry_keys(), "invalid_keys"
        ).otherwise(_LOADED)
        is_loaded = col("outcome") == _LOADED
        fields = {"order_id": col("order_id")} | typed_entry_fields()
        typed_cols = (
            when(is_loaded, fields[name]).alias(name) for name in ENTRY_FIELDS
        )
        df = files.with_named_fields(lines, self._layout).withColumn("outcome", outcome)
        rejected_line = when(~is_loaded, col("line")).alias("line")
        df = df.select(files.export_name(), *typed_cols, rejected_line, "outcome")
        return build_append_writer(df, self._path).partitionBy("outcome")

    def read(self) -> DataFrame:
        """Return the typed entries loaded so far, each with its ``file_name``."""
        return (
            self._table()
            .filter(col("outcome") == _LOADED)
            .select("file_name", *ENTRY_FIELDS)
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined lines, each with its ``file_name`` and ``reason``."""
        rejected = self._table().filter(col("outcome") != _LOADED)
        return rejected.selectExpr("file_name", "line", "outcome AS reason")

    def _table(self) -> DataFrame:
        schema = f"file_name string, {typed_schema(ENTRY_FIELDS)}, line string, outcome string"
        return self._spark.read.schema(schema).parquet(self._path)


def stream_entry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived log files into a typed, validated table."""
    input_dir = restore_files(spark, data_dir, "entry_csv_lines")
    loader = EntryLoader(spark, new_folder_path(spark, "entry_loader"))
    files_per_batch = max(
        ceil(len(Folder(spark, input_dir).names()) / DEFAULT_NUM_BATCHES), 1
    )
    run_available_now(loader.follow(input_dir, files_per_batch))
    return loader.read()
