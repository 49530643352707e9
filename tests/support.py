"""Test helpers for building small tables, running the reference SQL, and comparing rows."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from makeready.definitions import build_query
from makeready.rules import COMPLETED, RUN
from makeready.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(minutes=0, days=0):
    """Return a timestamp string in the log's format, offset from Monday 4 March 2024, 08:00."""
    timestamp = datetime(2024, 3, 4, 8) + timedelta(days=days, minutes=minutes)
    return timestamp.strftime("%d/%m/%Y-%H:%M")


def entry(**overrides):
    """Build a raw time entry row, defaulting to a one-hour press run."""
    return {
        "order_id": "100001",
        "stage": "201",
        "machine_id": "1",
        "machine": "PRESS-A",
        "entry_type": RUN,
        "employee": "Ana",
        "planned_qty": "1.000",
        "start_ts": at(0),
        "end_ts": at(60),
        "spent_h": "1,00",
        "produced_qty": "1.000",
        **overrides,
    }


def plan(**overrides):
    """Build a raw plan row, defaulting to the completed press job that matches :func:`entry`."""
    hours = {"plan_setup_h": "1,00", "plan_run_h": "2,00"}
    return {
        "order_id": "100001",
        "stage": "201",
        "status": COMPLETED,
        **hours,
        **overrides,
    }


def update(update_seq, row, void=False, minutes=0):
    changed_at = datetime(2024, 4, 1) + timedelta(minutes=minutes)
    return {**row, "update_seq": update_seq, "is_void": void, "changed_at": changed_at}


def make_arrow_table(table_name, rows):
    """Build a raw table in Arrow, with sequence numbers defaulting to the input order."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    numbered_rows = [{schema.names[0]: seq, **row} for seq, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(numbered_rows, schema)


def raw(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_tables(folder, **tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_reference_sql(name, data_dir, query="SELECT * FROM result"):
    """Run ``query`` in DuckDB over ``data_dir``, with the named SQL definition as ``result``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(f"WITH result AS ({build_query(name)}) {query}").fetchall()


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(*pair, tolerance) for pair in pairs
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{actual[len(expected):]} for {expected[len(actual):]}"


def corrupt_parquet_files(folder, unless):
    """Corrupt the Parquet files under ``folder`` and return how many were corrupted.

    ``unless`` maps column names to values. A file is skipped if the first of these columns
    present in it contains the corresponding value.
    """
    corrupted_count = 0
    for path in Path(folder).rglob("*.parquet"):
        table = pq.ParquetFile(path).read()
        column = next(name for name in unless if name in table.column_names)
        if unless[column] not in table[column].to_pylist():
            path.write_bytes(b"made-up damage")
            corrupted_count += 1
    return corrupted_count


@contextmanager
def noting_writes():
    """Capture the DataFrames that are written as Parquet within the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_write):
        yield written_dfs


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _sort_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            (i, round(v, 6)) for i, v in enumerate(row) if isinstance(v, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
