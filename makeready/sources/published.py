"""Read and publish the shift report table ``aggregate_data``, as Parquet or in a SQL database."""

import uuid
from collections.abc import Mapping
from contextlib import closing
from functools import partial, reduce
from typing import Protocol

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, collect_set, lit

from makeready.functions.clock import date_literal, month_start
from makeready.operators.joins import lookup
from makeready.operators.rollups import REPORT_COLUMNS, REPORT_KEYS
from makeready.sources.folders import Folder
from makeready.sources.outlet import PublishLocation
from makeready.workspace import materialize

TABLE_NAME = "aggregate_data"

# The label and data type the dashboard expects for each report column, in table order.
_PUBLISHED_COLUMNS = {
    "business_date": ("Data de Conclusão", "timestamp_ntz"),
    "machine": ("Nome do Equipamento", "string"),
    "earned_h": ("Hora Ouro", "double"),
    "earned_mtd_h": ("hora ouro acumulada", "double"),
    "target_h": ("Hora Ouro Meta", "double"),
    "target_mtd_h": ("hora ouro meta acumulada", "double"),
    "shift": ("Turno", "string"),
}
COLUMN_LABELS = {name: label for name, (label, _) in _PUBLISHED_COLUMNS.items()}


class ReportStore(Protocol):
    """Storage backend for the published shift report."""

    def publish(self, report: DataFrame) -> None:
        """Atomically overwrite the table. Readers see the old or the new rows, never a mix."""

    def read(self) -> DataFrame:
        """Return the published rows with internal column names, plus ``month_start``."""


def read_sorted_report(store: ReportStore) -> DataFrame:
    """Return the published report sorted by machine, date and shift."""
    return store.read().select(*REPORT_COLUMNS).orderBy(*REPORT_KEYS)


class FolderStore:
    """Keeps the report as plain Parquet in ``<folder>/aggregate_data``, for any program to read.

    It is partitioned by ``month_start``, which readers see as an eighth column. Without
    ``by_month`` it has only the seven labels, but can only be replaced whole. A job that updates
    the report in steps says which ``version`` a step writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        version: int | None = None,
        by_month: bool = True,
    ) -> None:
        self.outlet = PublishLocation(spark, folder, TABLE_NAME)
        self._spark = spark
        self._version = version
        self._by_month = by_month

    def publish(self, report: DataFrame) -> None:
        """Overwrite the whole table, regardless of its existing schema."""
        self.outlet.replace(partial(self._write, report), version=self._version)

    def revise(self, scope: DataFrame, report: DataFrame) -> None:
        """Replace the rows matching ``scope`` with ``report``, touching only those months.

        ``scope`` must contain ``month_start``, and may also contain ``machine`` and ``shift``.
        """
        self.outlet.settle()
        if not self._by_month or self._is_flat():
            raise RuntimeError(
                "only a report that is published by month can be revised"
            )
        months = scope.agg(collect_set(col("month_start").cast("string"))).first()[0]
        published = self.read().filter(col("month_start").cast("string").isin(months))
        unchanged = lookup(published, scope, scope.columns, "left_anti").select(
            *REPORT_COLUMNS
        )
        partitions = [f"month_start={month}" for month in months]
        self.outlet.replace(
            partial(self._write, unchanged.unionByName(report)),
            partitions,
            self._version,
        )

    def read(self) -> DataFrame:
        """Return the published rows. Filtering on ``month_start`` enables partition pruning."""
        if not Folder(self._spark, self.outlet.path).exists():
            raise FileNotFoundError(
                f"no report has been published to {self.outlet.path}"
            )
        columns = ", ".join(
            f"`{label}` {dtype}" for label, dtype in _PUBLISHED_COLUMNS.values()
        )
        published = self._spark.read.schema(f"{columns}, month_start date").parquet(
            self.outlet.path
        )
        df = _from_published_schema(published)
        return _with_month_start(df, "business_date") if self._is_flat() else df

    def _is_flat(self) -> bool:
        return len(Folder(self._spark, self.outlet.path).matches("*.parquet")) > 0

    def _write(self, report: DataFrame, path: str) -> None:
        df = _to_published_schema(report)
        sort_columns = [COLUMN_LABELS[key] for key in REPORT_KEYS]
        if self._by_month:
            df = _with_month_start(df, COLUMN_LABELS["business_date"]).hint(
                "rebalance", "month_start"
            )
            df = df.sortWithinPartitions("month_start", *sort_columns)
            df.write.parquet(path, partitionBy="month_start")
        else:
            df.orderBy(*sort_columns).write.parquet(path)


class DatabaseStore:
    """Stores the report in a SQL database, such as PostgreSQL, over JDBC.

    ``options`` are passed to Spark's JDBC source: ``user``, ``password``, ``numPartitions`` and
    so on. The JDBC driver jar must be on Spark's classpath.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        table: str = TABLE_NAME,
    ) -> None:
        self._spark = spark
        self._table = table
        self._options = {
            "url": url,
            "preferTimestampNTZ": "true",
            "numPartitions": "16",
        }
        self._options.update(options or {})

    def publish(self, report: DataFrame) -> None:
        """Load a staging table in parallel, then replace the target's rows in one transaction.

        If the schema matches, the target keeps its grants and indexes; otherwise it is recreated.
        """
        df = materialize(
            _to_published_schema(report).orderBy(
                *(COLUMN_LABELS[key] for key in REPORT_KEYS)
            )
        )
        staging = f"{self._table}_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(f'"{label}"' for label in COLUMN_LABELS.values())
        self._write(df.limit(0), self._table, "ignore")
        self._write(df.limit(0), staging, "errorifexists")
        try:
            self._write(df, staging, "append")
            # A task that fails right after committing is retried and inserts duplicate rows.
            if self._scan(staging).count() != df.count():
                raise RuntimeError(
                    "a retried task loaded rows twice; nothing was published"
                )
            insert_sql = (
                f"INSERT INTO {self._table} ({columns}) SELECT {columns} FROM {staging}"
            )
            self._execute(*self._emptying(df, self._scan(staging)), insert_sql)
        finally:
            self._execute(f"DROP TABLE {staging}")

    def read(self) -> DataFrame:
        """Return the published rows, using one query and one task per month.

        Filtering on ``month_start`` prunes the other months' queries, and filters on machine and
        shift are pushed down to the database.
        """
        label = COLUMN_LABELS["business_date"]
        df = self._scan(self._table)
        date_col = col(label)
        dates = self._scan(
            f'(SELECT DISTINCT "{label}" FROM {self._table}) report_days'
        )
        monthly_dfs = [df.limit(0).withColumn("month_start", lit(None).cast("date"))]
        month_starts = dates.agg(
            collect_set(month_start(date_col.cast("date")))
        ).first()[0]
        for first_day in map(date_literal, month_starts):
            start, end = (
                add_months(first_day, n).cast("timestamp_ntz") for n in (0, 1)
            )
            month_df = df.filter((date_col >= start) & (date_col < end))
            monthly_dfs.append(month_df.withColumn("month_start", first_day))
        return _from_published_schema(reduce(DataFrame.union, monthly_dfs))

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.save(format="jdbc", mode=mode, dbtable=table, **self._options)

    def _scan(self, table: str) -> DataFrame:
        return self._spark.read.load(format="jdbc", dbtable=table, **self._options)

    def _emptying(self, df: DataFrame, staging_df: DataFrame) -> list[str]:
        """Return SQL to empty the target table, recreating it if its schema differs from staging."""
        if self._scan(self._table).dtypes == staging_df.dtypes:
            return [f"DELETE FROM {self._table}"]
        jvm = self._spark._jvm
        no_overrides = jvm.scala.Option.empty()
        columns = (
            jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils.schemaString(
                self._dialect, df._jdf.schema(), False, no_overrides
            )
        )
        return [f"DROP TABLE {self._table}", f"CREATE TABLE {self._table} ({columns})"]

    @property
    def _dialect(self) -> JavaObject:
        return self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )

    def _execute(self, *statements: str) -> None:
        """Run the statements in one transaction, using Spark's JDBC connection factory."""
        jvm = self._spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(self._options | {"dbtable": self._table})
        )
        with closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _with_month_start(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn("month_start", month_start(col(date_col).cast("date")))


def _to_published_schema(report: DataFrame) -> DataFrame:
    return report.select(
        *(
            col(name).cast(dtype).alias(label)
            for name, (label, dtype) in _PUBLISHED_COLUMNS.items()
        )
    )


def _from_published_schema(df: DataFrame) -> DataFrame:
    renamed = df.withColumnsRenamed(
        {label: name for name, label in COLUMN_LABELS.items()}
    )
    return renamed.withColumn("business_date", col("business_date").cast("date"))
