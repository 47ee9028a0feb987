"""Load tables into a relational database over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import UnknownException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

log = logging.getLogger(__name__)

# The declared width of the warehouse's text columns, in characters.
VARCHAR_LENGTH = 255

MAX_LOAD_ATTEMPTS = 2
DERBY_MAX_PRECISION = 31

SAMPLED_KEYS_PER_CONNECTION = 50


class RowCountMismatchError(RuntimeError):
    """Raised when a loaded table's row count differs from the source DataFrame's."""


@dataclass(frozen=True)
class Warehouse:
    """A JDBC database client. ``properties`` are Spark's JDBC options, including credentials."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite ``table`` with the schema and rows of ``df``.

        If an executor is lost just after a task commits, the task is retried and inserts
        duplicates. The row count is therefore validated, and the load is retried on a mismatch.
        """
        expected_count = df.count()
        df = self._with_exact_decimals(df)
        options = {"batchsize": "10000", **self.properties}
        for _ in range(MAX_LOAD_ATTEMPTS):
            df.coalesce(self.connections).write.jdbc(
                self.url, table, "overwrite", options
            )
            loaded_count = self.row_count(df.sparkSession, table)
            if loaded_count == expected_count:
                return
            log.warning(
                "%s has %d rows after a load of %d", table, loaded_count, expected_count
            )
        raise RowCountMismatchError(
            f"{table} has {loaded_count} rows instead of {expected_count}"
        )

    def row_count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        query = f"(SELECT COUNT(*) AS row_total FROM {table}) counted"
        return int(
            spark.read.jdbc(self.url, query, properties=dict(self.properties)).first()[
                0
            ]
        )

    def replace_view(self, view: str, table: str, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df`` and recreate ``view``, which is dropped during the load."""
        with closing(self._connect(df.sparkSession)) as connection:
            metadata = connection.getMetaData()
            statement = connection.createStatement()
            stored_name = (
                view.upper() if metadata.storesUpperCaseIdentifiers() else view
            )
            namespace = connection.getCatalog(), connection.getSchema()
            with closing(
                metadata.getTables(*namespace, stored_name, None)
            ) as result_set:
                view_exists = result_set.next()
            if view_exists:
                statement.execute(f"DROP VIEW {view}")
            self.replace(table, df)
            statement.execute(f"CREATE VIEW {view} AS SELECT * FROM {table}")

    def read(
        self, spark: SparkSession, table: str, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read a table or view, using a partitioned JDBC read if ``keys_df`` is given.

        ``keys_df`` holds a single string column of the loaded data. It is sampled to choose the key
        range that each connection reads.
        """
        options = {"preferTimestampNTZ": "true", **self.properties}
        predicates = None if keys_df is None else self._key_ranges(keys_df)
        return spark.read.jdbc(
            self.url, table, predicates=predicates or None, properties=options
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby")

    def _with_exact_decimals(self, df: DataFrame) -> DataFrame:
        """Cap decimal precision for Derby, preserving the scale that Spark would otherwise reduce."""
        casts = {
            column.name: df[column.name].cast(
                DecimalType(DERBY_MAX_PRECISION, dtype.scale)
            )
            for column in df.schema
            if isinstance(dtype := column.dataType, DecimalType)
            and dtype.precision > DERBY_MAX_PRECISION
        }
        return df.withColumns(casts) if self._is_derby else df

    def _key_ranges(self, keys_df: DataFrame) -> list[str]:
        """Build range predicates such that each row matches exactly one, under any collation."""
        (key,) = keys_df.columns
        prefixes_df = keys_df.dropna().select(
            F.regexp_extract(key, "^[0-9A-Za-z]{0,32}", 0)
        )
        size = SAMPLED_KEYS_PER_CONNECTION * self.connections
        sample = sorted(
            prefix
            for (prefix,) in prefixes_df.orderBy(F.rand(seed=0)).take(size)
            if prefix
        )
        step = len(sample) // self.connections + 1

        column = self._dialect(keys_df.sparkSession).quoteIdentifier(key)
        if self._is_derby:
            # Spark stores strings in Derby as CLOBs, which can't be compared without a cast.
            column = f"CAST({column} AS VARCHAR({VARCHAR_LENGTH}))"
        predicates, lower_bounds = [], []
        for boundary in dict.fromkeys(sample[step::step]):
            predicates.append(" AND ".join([*lower_bounds, f"{column} < '{boundary}'"]))
            lower_bounds.append(f"{column} >= '{boundary}'")
        return predicates and [
            *predicates,
            f"({' AND '.join(lower_bounds)}) OR {column} IS NULL",
        ]

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _connect(self, spark: SparkSession) -> JavaObject:
        """Open a connection through Spark's connection factory so the same JDBC options apply."""
        options_class = getattr(
            spark._jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        jdbc_options = options_class(self.url, "none", properties)
        connection_factory = self._dialect(spark).createConnectionFactory(jdbc_options)
        return connection_factory.apply(-1)


@contextmanager
def embedded_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a temporary in-memory database for a local session and drop it on exit.

    Uses the embedded Derby engine that ships with Spark. No server is started and no port is
    opened, so executors in other processes cannot connect to it.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("on a cluster, pass a Warehouse that every executor can reach")
    java = spark._jvm.java
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    java.lang.System.setProperty("derby.stream.error.method", null_stream_method)
    url = f"jdbc:derby:memory:mart_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Warehouse(url, connections=4)
    finally:
        # Derby signals a successful database drop by raising an exception.
        with suppress(Py4JJavaError, UnknownException):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
