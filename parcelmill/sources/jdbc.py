"""Extract from and publish to relational databases over parallel JDBC connections."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime
from itertools import pairwise
from numbers import Number
from threading import Lock

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, NumericType

from parcelmill.months import add_months, first_day
from parcelmill.sources.scratch import materialize_with
from parcelmill.sources.targets import BATCH_COLUMN, Target

_ROWS_PER_ROUND_TRIP = 10_000


class Database:
    """A client for the database at a JDBC URL.

    ``properties`` are JDBC connection properties, such as the user and password.
    ``max_connections`` limits how many tasks of a job access the database concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        max_connections: int = 8,
    ):
        self._spark = spark
        self.url = url
        self._properties = dict(properties or {})
        self._options = {
            **self._properties,
            "numPartitions": str(max_connections),
            "fetchsize": str(_ROWS_PER_ROUND_TRIP),
            "batchsize": str(_ROWS_PER_ROUND_TRIP),
            "preferTimestampNTZ": "true",
        }

    def query(self, query: str, split_by: str | None = None) -> DataFrame:
        """Push a query down to the database and return its result.

        ``split_by`` names a numeric, date or timestamp partition column (case-insensitive). Its
        range is split across the connections; rows where it is null are included.
        """
        subquery = f"({query}) answer"
        unpartitioned_df = self._spark.read.jdbc(
            self.url, subquery, properties=self._options
        )
        if split_by is None:
            return unpartitioned_df
        column = _resolve_column_name(unpartitioned_df, split_by)
        quoted_column = self.column_list([column])
        bounds_query = f"SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {subquery}"
        low, high = (
            int(v) if isinstance(v, Number) else v
            for v in self.query(bounds_query).first()
        )
        if low is None:
            return unpartitioned_df
        if isinstance(low, datetime):
            predicates = _build_time_predicates(
                quoted_column, low, high, int(self._options["numPartitions"])
            )
            return self._read_slices(subquery, predicates)
        reader = self._spark.read.options(
            partitionColumn=column, lowerBound=low, upperBound=high
        )
        return reader.jdbc(self.url, subquery, properties=self._options)

    def months(self, table: str, date_column: str, months: Sequence[int]) -> DataFrame:
        """Read a table's rows for the given months, using one query per month."""
        column = self.column_list(
            [_resolve_column_name(self.query(f"SELECT * FROM {table}"), date_column)]
        )
        predicates = [
            f"{column} >= {{d '{first_day(month)}'}} "
            f"AND {column} < {{d '{first_day(add_months(month, 1))}'}}"
            for month in months
        ]
        return self._read_slices(table, predicates)

    def write(self, table: str, df: DataFrame, mode: str = "error") -> None:
        """Write a DataFrame to a table. Each task commits independently."""
        df.write.jdbc(self.url, table, mode, self._options)

    def has_table(self, table: str) -> bool:
        """Return whether the table exists and is readable."""
        with self.transaction() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError:
                connection.rollback()
                return False
        return True

    def column_list(self, columns: Sequence[str]) -> str:
        """Return a comma-separated column list, quoted for this database's SQL dialect."""
        with self.transaction() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return ", ".join(
            quote + name.replace(quote, quote * 2) + quote for name in columns
        )

    def execute(self, statement: str) -> None:
        """Execute and commit a single statement."""
        with self.transaction() as connection:
            connection.createStatement().executeUpdate(statement)

    @contextmanager
    def transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC connection, committing on success and rolling back on error."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _read_slices(self, table: str, predicates: list[str]) -> DataFrame:
        return self._spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options
        )


class DatabaseTarget(Target):
    """A target backed by database tables. Missing tables are created from the first batch's schema.

    Spark commits once per task, so tasks write to a staging table. A single transaction then
    inserts the staged rows into the target and records the batch in ``batch_log_table``.
    """

    _STAGING_ATTEMPTS = 3

    def __init__(self, database: Database, batch_log_table: str = "published_batches"):
        self._database = database
        self._ledger = batch_log_table
        self._defining_tables = Lock()
        if not database.has_table(batch_log_table):
            database.execute(
                f"CREATE TABLE {batch_log_table} (target_name VARCHAR(128) NOT NULL, "
                "batch_name VARCHAR(255) NOT NULL, PRIMARY KEY (target_name, batch_name))"
            )

    def read_batch(self, table: str, batch: str) -> DataFrame:
        # Some databases cannot compare their long text type (e.g. CLOB), so filter in Spark.
        is_in_batch = col(BATCH_COLUMN).cast("binary") == batch.encode()
        return self.read(table).filter(is_in_batch).drop(BATCH_COLUMN)

    def columns(self, table: str) -> list[str]:
        if not self._database.has_table(table):
            return []
        return self._database.query(f"SELECT * FROM {table}").columns

    def holds(self, table: str, batch: str) -> bool:
        query = f"SELECT 1 FROM {self._ledger} WHERE target_name = ? AND batch_name = ?"
        with self._database.transaction() as connection:
            return (
                _prepare_statement(connection, query, table, batch)
                .executeQuery()
                .next()
            )

    def count(self, table: str) -> int:
        if not self._database.has_table(table):
            return 0
        return int(
            self._database.query(f"SELECT COUNT(*) AS row_total FROM {table}").first()[
                0
            ]
        )

    def read(self, table: str) -> DataFrame:
        query = f"SELECT * FROM {table}"
        schema = self._database.query(query).schema
        partition_candidates = (
            f.name for f in schema if isinstance(f.dataType, NumericType | DateType)
        )
        return self._database.query(query, split_by=next(partition_candidates, None))

    def _append(self, table: str, df: DataFrame, batch: str) -> int:
        batch_df, expected_count = materialize_with(df, F.count("*"))
        with self._defining_tables:
            self._database.write(table, batch_df.limit(0), mode="ignore")
        for _ in range(self._STAGING_ATTEMPTS):
            with self._staged(batch_df) as staging_table:
                # A task that is lost after committing is retried and stages duplicate rows.
                if self.count(staging_table) == expected_count:
                    self._move(staging_table, table, batch_df.columns, batch)
                    return expected_count
        raise RuntimeError(f"Could not stage exactly {expected_count} rows for {table}")

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        staging_table = f"staged_{uuid.uuid4().hex[:20]}"
        with self._defining_tables:
            self._database.write(staging_table, df.limit(0))
        try:
            self._database.write(staging_table, df, mode="append")
            yield staging_table
        finally:
            with self._defining_tables:
                self._database.execute(f"DROP TABLE {staging_table}")

    def _move(
        self, staging_table: str, table: str, columns: Sequence[str], batch: str
    ) -> None:
        log_batch_sql = (
            f"INSERT INTO {self._ledger} (target_name, batch_name) VALUES (?, ?)"
        )
        column_list = self._database.column_list(columns)
        with self._database.transaction() as connection:
            _prepare_statement(connection, log_batch_sql, table, batch).executeUpdate()
            connection.createStatement().executeUpdate(
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
            )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for running jobs without a database server.

    Executors in other JVMs cannot access it, so it only works with a ``local[n]`` session.
    """
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def _resolve_column_name(table: DataFrame, column: str) -> str:
    """Resolve a column name case-insensitively to the spelling used by the database."""
    return {name.lower(): name for name in table.columns}[column.lower()]


def _build_time_predicates(
    column: str, low: datetime, high: datetime, num_partitions: int
) -> list[str]:
    """Build partition predicates such that every row matches exactly one.

    Spark cannot partition a JDBC read on a timestamp column without a time zone.
    """
    boundaries = (
        low + (high - low) / num_partitions * i
        for i in range(max(num_partitions - 1, 1), 0, -1)
    )
    lower_bounds = [
        f"{column} >= {{ts '{boundary.isoformat(' ', 'seconds')}'}}"
        for boundary in boundaries
    ]
    range_predicates = [
        f"{earlier} AND NOT ({later})" for later, earlier in pairwise(lower_bounds)
    ]
    return [
        lower_bounds[0],
        *range_predicates,
        f"NOT ({lower_bounds[-1]}) OR {column} IS NULL",
    ]


def _prepare_statement(
    connection: JavaObject, statement: str, *values: str
) -> JavaObject:
    prepared = connection.prepareStatement(statement)
    for index, value in enumerate(values, start=1):
        prepared.setString(index, value)
    return prepared
