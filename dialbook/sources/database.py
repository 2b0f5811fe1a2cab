"""Read and write relational database tables over JDBC.

Data is transferred through Spark's JDBC source over parallel connections. That source only supports
inserts, and task retries can insert duplicates, so tasks never write to a live table. Rows are
loaded into a staging table, validated by row count, and then moved atomically by one SQL statement.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any, Self
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.scratch import materialize, is_local_mode, scratch_scope

# Spark redacts settings and options with "url" in their name from its logs and plans.
URL_SETTING = "spark.dialbook.database.url"
CONNECTIONS_SETTING = "spark.dialbook.database.connections"

# In some databases Spark maps strings to CLOB, which cannot be compared or indexed.
_KEY_TEXT_TYPE = "VARCHAR(4000)"

# SQLSTATE classes for data exceptions and integrity constraint violations.
_REJECTION_SQLSTATE_CLASSES = ("22", "23")

_SLICE_COLUMN = "staging_slice"
_MAX_STAGING_ATTEMPTS = 3


class RowsRejectedError(ValueError):
    """Raised after rollback when a statement fails on invalid data or a constraint violation."""


@dataclass(frozen=True)
class Database:
    """A JDBC client with a URL, options such as ``user`` and ``password``, and a connection limit."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> Self:
        """Return the session's configured database, or a new in-memory one for a local dry run."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"set {URL_SETTING} to a database that all executors can reach"
                )
            # Derby would otherwise leave a log file in the working directory.
            java_system = spark._jvm.java.lang.System
            java_system.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
            url = f"jdbc:derby:memory:{uuid4().hex};create=true"
        return cls(
            url,
            connections=int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections))),
        )

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        columns: Sequence[str] = ("*",),
        **options: object,
    ) -> DataFrame:
        """Read a table, passing ``options`` such as ``partitionColumn`` to Spark's JDBC source."""
        jdbc_options = {
            "fetchsize": 10_000,
            **self.options,
            "url": self.url,
            "dbtable": table,
        }
        df = spark.read.format("jdbc").load(
            preferTimestampNTZ=True, **jdbc_options | options
        )
        return df.select(*columns)

    def read_in_ranges(
        self, spark: SparkSession, table: str, partition_column: str
    ) -> DataFrame:
        """Read a table in parallel over all connections, range-partitioned on a numeric column."""
        lower_bound, upper_bound = self.bounds(spark, table, partition_column) or (0, 0)
        partition_options = {
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self.connections,
        }
        return self.read_table(
            spark, table, partitionColumn=partition_column, **partition_options
        )

    def write_table(
        self, df: DataFrame, table: str, mode: str = "append", keys: Sequence[str] = ()
    ) -> None:
        """Insert rows in batches over parallel connections, creating the table if needed.

        When the table is created, string columns in ``keys`` use VARCHAR so they can be compared.
        """
        jdbc_options = {
            "batchsize": 10_000,
            **self.options,
            "url": self.url,
            "dbtable": table,
        }
        if string_keys := [key for key in keys if dict(df.dtypes)[key] == "string"]:
            jdbc_options["createTableColumnTypes"] = ", ".join(
                f"{k} {_KEY_TEXT_TYPE}" for k in string_keys
            )
        df.write.format("jdbc").save(
            mode=mode, numPartitions=self.connections, **jdbc_options
        )

    def create_table(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Create a table indexed on each of ``keys``, published by rename once fully loaded."""
        staging_table = _generate_unique_name(table)
        self._fill(df, staging_table, keys)
        is_derby = self.url.startswith("jdbc:derby")
        rename_clause = (
            f"RENAME TABLE {staging_table}"
            if is_derby
            else f"ALTER TABLE {staging_table} RENAME"
        )
        self.execute(df.sparkSession, f"{rename_clause} TO {table}")

    def stage(self, df: DataFrame, table: str, key: str) -> DataFrame:
        """Overwrite ``<table>_staging`` with ``df`` and read the rows back from the database.

        The indexed ``staging_slice`` column holds a hash of the key to partition the read evenly,
        since a string key cannot be used as a JDBC partition column.
        """
        staging_table = f"{table}_staging"
        self._fill(
            df.withColumn(_SLICE_COLUMN, F.hash(key)), staging_table, [_SLICE_COLUMN]
        )
        return self.read_in_ranges(df.sparkSession, staging_table, _SLICE_COLUMN).drop(
            _SLICE_COLUMN
        )

    @contextmanager
    def staged(
        self, df: DataFrame, table: str, keys: Sequence[str] = ()
    ) -> Iterator[str]:
        """Load ``df`` into a new staging table, yield its name, and drop it on exit."""
        staging_table = _generate_unique_name(table)
        try:
            self._fill(df, staging_table, keys)
            yield staging_table
        finally:
            if self.has_table(df.sparkSession, staging_table):
                self.execute(df.sparkSession, f"DROP TABLE {staging_table}")

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run statements in one transaction. To avoid SQL injection, never embed text from data."""
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for sql in statements:
                        jdbc_statement.executeUpdate(sql)
                connection.commit()
            except Py4JJavaError as error:
                connection.rollback()
                cause = error.java_exception
                gateway = spark.sparkContext._gateway
                is_sql_exception = is_instance_of(
                    gateway, cause, "java.sql.SQLException"
                )
                if is_sql_exception and (cause.getSQLState() or "").startswith(
                    _REJECTION_SQLSTATE_CLASSES
                ):
                    raise RowsRejectedError(cause.getMessage()) from error
                raise

    def bounds(
        self, spark: SparkSession, table: str, column: str, condition: str = "1 = 1"
    ) -> tuple[int, int] | None:
        """Return a numeric column's min and max in the matching rows, or None if it has no values."""
        quoted_column = self.quoted(spark, column)
        query = f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {table} WHERE {condition}"
        with self._connection(spark) as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(query)
            result_set.next()
            bounds = result_set.getLong(1), result_set.getLong(2)
            return None if result_set.wasNull() else bounds

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists."""
        with self._connection(spark) as connection:
            return _jdbc_package(spark).JdbcUtils.tableExists(
                connection, self._jdbc_options(spark, table)
            )

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name for the database's SQL dialect."""
        return self._dialect(spark).quoteIdentifier(column)

    def _fill(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Overwrite and index a table, reloading it if task retries inserted duplicate rows."""
        spark = df.sparkSession
        count_subquery = f"(SELECT COUNT(*) AS n FROM {table}) counted"
        with scratch_scope(spark):
            df = materialize(df)
            for _ in range(_MAX_STAGING_ATTEMPTS):
                self.write_table(df, table, "overwrite", keys)
                if self.read_table(spark, count_subquery).first()[0] == df.count():
                    break
            else:
                raise RuntimeError(
                    f"{table} keeps holding other rows than those written to it"
                )
        for column in (self.quoted(spark, key) for key in keys):
            self.execute(
                spark,
                f"CREATE INDEX {_generate_unique_name('index')} ON {table} ({column})",
            )

    def _connection(self, spark: SparkSession) -> closing:
        """Open a connection using the same connection factory as Spark's tasks."""
        factory = self._dialect(spark).createConnectionFactory(
            self._jdbc_options(spark, "none")
        )
        return closing(factory.apply(-1))

    def _dialect(self, spark: SparkSession) -> Any:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _jdbc_options(self, spark: SparkSession, table: str) -> Any:
        options = spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        return _jdbc_package(spark).JdbcOptionsInWrite(self.url, table, options)


def _jdbc_package(spark: SparkSession) -> Any:
    return spark._jvm.org.apache.spark.sql.execution.datasources.jdbc


def _generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid4().hex[:12]}"
