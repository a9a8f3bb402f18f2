"""Read and write relational database tables over JDBC."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.scale.scratch import is_local_session
from tallybook.sources.local_rows import create_empty_df

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.tallybook.jdbc"
ROWS_PER_ROUND_TRIP = 10_000
MAX_APPEND_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The URL and properties may contain a password, so both are excluded from `repr`."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """The database named by `spark.tallybook.jdbc.url`, if any, with at most `.connections` connections.

        Every other setting with that prefix, such as `.user` or `.password`, is passed on as a JDBC property.
        """
        prefix = f"{SETTINGS_PREFIX}."
        conf = spark.conf.getAll
        settings = {
            key.removeprefix(prefix): value
            for key, value in conf.items()
            if key.startswith(prefix)
        }
        url = settings.pop("url", None)
        max_connections = int(settings.pop("connections", cls.max_connections))
        return cls(url, settings, max_connections) if url else None

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an embedded in-memory Derby database for trial runs in local mode. It opens no port."""
        if not is_local_session(spark):
            raise RuntimeError(
                f"Executors cannot share an in-process database; set {SETTINGS_PREFIX}.url"
            )
        # Derby would otherwise write its log into the working directory.
        system = spark.sparkContext._jvm.java.lang.System
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        # More writers than this mostly add lock contention.
        return cls(f"jdbc:derby:memory:{uuid4().hex};create=true", max_connections=4)

    def append_table(self, table: str, df: DataFrame) -> None:
        """Atomically append `df` by column name, creating the table if it does not exist.

        Tasks commit independently, so a task retried after executor loss can write duplicates. The tasks therefore
        write to a staging table. Once its row count is validated, a single INSERT copies the rows to the target.
        """
        spark = df.sparkSession
        expected_count = df.count()
        self._write(table, create_empty_df(spark, df.schema))
        target_names = {
            column.lower(): column for column in self.read_table(spark, table).columns
        }
        df = df.toDF(*[target_names[column.lower()] for column in df.columns])

        with self._connection(spark) as connection:
            statement = connection.createStatement()
            quote = connection.getMetaData().getIdentifierQuoteString()
            columns = ", ".join(
                quote + column.replace(quote, quote * 2) + quote
                for column in df.columns
            )
            for _ in range(MAX_APPEND_ATTEMPTS):
                staging = f"tallybook_{uuid4().hex[:16]}"
                self._write(staging, create_empty_df(spark, df.schema))
                try:
                    self._write(staging, df)
                    if (
                        staged_count := _count_rows(statement, staging)
                    ) == expected_count:
                        statement.executeUpdate(
                            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"
                        )
                        return
                    log.warning(
                        "%d rows were staged for %s instead of %d",
                        staged_count,
                        table,
                        expected_count,
                    )
                finally:
                    statement.executeUpdate(f"DROP TABLE {staging}")
        raise RuntimeError(
            f"Nothing was appended to {table}: no attempt staged every row exactly once"
        )

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        columns: Sequence[str] = ("*",),
        spread_by: str | Sequence[str] = (),
    ) -> DataFrame:
        """Read a table, fetching only the requested columns.

        `spread_by` is a date or numeric partition column whose range is split across the connections. Without it, a
        single task reads the whole table. If several are given, rows where one is null are partitioned by the next.
        """

        def read_jdbc(**options) -> DataFrame:
            reader = spark.read.options(
                fetchsize=ROWS_PER_ROUND_TRIP, preferTimestampNTZ=True, **options
            )
            return reader.format("jdbc").options(url=self.url, **self.properties).load()

        def read_ranges(key: str, *fallback_keys: str) -> DataFrame:
            low, high = read_jdbc(
                query=f'SELECT MIN("{key}") AS lo, MAX("{key}") AS hi FROM {table}'
            ).first()
            bounds = (
                {}
                if low is None
                else {
                    "partitionColumn": key,
                    "lowerBound": str(low),
                    "upperBound": str(high),
                }
            )
            df = read_jdbc(dbtable=table, numPartitions=self.max_connections, **bounds)
            if not fallback_keys:
                return df
            return df.filter(F.isnotnull(key)).union(
                read_ranges(*fallback_keys).filter(F.isnull(key))
            )

        keys = [spread_by] if isinstance(spread_by, str) else spread_by
        return (
            (read_ranges(*keys) if keys else read_jdbc(dbtable=table))
            .select(*columns)
            .coalesce(self.max_connections)
        )

    def _write(self, table: str, df: DataFrame) -> None:
        writer = df.write.options(
            batchsize=ROWS_PER_ROUND_TRIP, numPartitions=self.max_connections
        )
        writer.jdbc(self.url, table, mode="append", properties=dict(self.properties))

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[JavaObject]:
        java = spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _count_rows(statement: JavaObject, table: str) -> int:
    result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
    result.next()
    return result.getLong(1)
