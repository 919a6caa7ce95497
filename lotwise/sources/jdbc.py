"""Parallel JDBC reads and writes for SQL tables with a primary key."""

import hashlib
import math
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, reflect
from pyspark.sql.types import StructType

from lotwise.scratch import materialize
from lotwise.session import is_local_mode
from lotwise.sources.sql_dialects import dialect_for

URL_SETTING = "spark.lotwise.database.url"

_COPY_MARKER_COLUMN = "copy_mark"
_EMBEDDED_URL = "jdbc:derby:memory:lotwise;create=true"
_TABLE_NAME = re.compile(r"([A-Za-z]\w*\.)?[A-Za-z]\w*", re.ASCII)


@dataclass(frozen=True)
class Database:
    """Connection settings for a database, including its connection limit and batch size."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    batch_size: int = 5000

    def properties(self) -> dict[str, str]:
        """Return the JDBC connection properties."""
        credentials = {"user": self.user, "password": self.password}
        provided = {
            name: value for name, value in credentials.items() if value is not None
        }
        return {"driver": dialect_for(self.url).jdbc_class, **provided}


def get_session_database(spark: SparkSession) -> Database | None:
    """Return the configured database, falling back to an embedded one in local mode, else None."""
    url = spark.conf.get(URL_SETTING, None)
    if url or is_local_mode(spark):
        return Database(url or _EMBEDDED_URL)
    return None


class JdbcTable:
    """A table with typed columns and a text primary key."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType,
        key: str,
    ):
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"not a plain table name: {name!r}")
        self.spark = spark
        self.database = database
        self.name = name
        self.schema, self.key = schema, key
        self._dialect = dialect_for(database.url)
        self._types = self._dialect.column_types(schema, key)

    def identity(self) -> str:
        """Return a unique table identifier. The URL is hashed, as it may contain a password."""
        return (
            f"{hashlib.sha256(self.database.url.encode()).hexdigest()[:8]}/{self.name}"
        )

    def create_if_absent(self) -> None:
        """Create the table with its primary key. An existing table is left unchanged."""
        try:
            self.execute(
                f'CREATE TABLE {self.name} ({self._definitions()}, PRIMARY KEY ("{self.key}"))'
            )
        except Py4JJavaError as error:
            if self._sql_state(error) != self._dialect.table_exists_state:
                raise

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's rows with ``df``, preserving its definition and primary key."""
        self._load(df, lambda _: self._dialect.clear_table.format(table=self.name))

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the row for each key in ``df``."""
        key = f'"{self.key}"'

        def prepare_delete(staging_table: str) -> str:
            self._index(staging_table)
            return f"DELETE FROM {self.name} WHERE {key} IN (SELECT {key} FROM {staging_table})"

        self._load(df, prepare_delete)

    def read(self) -> DataFrame:
        """Read the table in evenly sized, disjoint key ranges, each using the primary key index."""
        stored_df = self.spark.read.jdbc(
            self.database.url,
            self.name,
            predicates=self._key_ranges(),
            properties={
                **self.database.properties(),
                "fetchsize": str(self.database.batch_size),
            },
        )
        return self._dialect.from_stored(stored_df, self.schema, self.key)

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)

    def _load(self, df: DataFrame, prepare_delete: Callable[[str], str]) -> None:
        """Write a staging table in parallel, then move its rows to the target in one transaction.

        ``prepare_delete`` takes the staging table name and returns the SQL that deletes the rows
        being replaced. A failure at any point leaves the existing data intact.
        """
        self.create_if_absent()
        staging_table = f"{self.name}_load_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(f'"{name}"' for name in self._types)
        self.execute(
            f'CREATE TABLE {staging_table} ({self._definitions()}, "{_COPY_MARKER_COLUMN}" DOUBLE PRECISION)'
        )
        try:
            # Materialize so that the rows are computed once and the count reads only file footers.
            df = materialize(df)
            self._append(df, staging_table)
            source = self._without_copies(staging_table, df.count())
            self.execute(
                prepare_delete(staging_table),
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {source}",
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _append(self, df: DataFrame, staging_table: str) -> None:
        stored_df = self._dialect.to_stored(df, self.schema, self.key)
        coalesced_df = stored_df.coalesce(self.database.connections)
        # Unlike Spark's rand, this produces different values when a task is retried.
        copy_marker = reflect(lit("java.lang.Math"), lit("random")).cast("double")
        coalesced_df.withColumn(_COPY_MARKER_COLUMN, copy_marker).write.option(
            "batchsize", self.database.batch_size
        ).jdbc(self.database.url, staging_table, "append", self.database.properties())

    def _without_copies(self, staging_table: str, expected_count: int) -> str:
        """Build a FROM clause that drops duplicates staged by tasks retried after committing."""
        key = f'"{self.key}"'
        if (
            self._count(staging_table) == expected_count
            or self._count(staging_table, f"DISTINCT {key}") != expected_count
        ):
            return staging_table
        self._index(staging_table)
        return (
            f"{staging_table} kept WHERE NOT EXISTS (SELECT 1 FROM {staging_table} other"
            f' WHERE other.{key} = kept.{key} AND other."{_COPY_MARKER_COLUMN}" < kept."{_COPY_MARKER_COLUMN}")'
        )

    def _index(self, staging_table: str) -> None:
        self.execute(
            f'CREATE INDEX index_{uuid.uuid4().hex} ON {staging_table} ("{self.key}")'
        )

    def _key_ranges(self) -> list[str]:
        row_count = self._count(self.name)
        rows_per_partition = max(
            math.ceil(row_count / self.database.connections), self.database.batch_size
        )
        key = f'"{self.key}"'
        if row_count <= rows_per_partition:
            return ["1 = 1"]
        boundaries = self._first_column(
            f"SELECT {key} FROM (SELECT {key}, ROW_NUMBER() OVER () AS place"
            f" FROM (SELECT {key} FROM {self.name} ORDER BY {key}) AS sorted) AS numbered"
            f" WHERE MOD(place, {rows_per_partition}) = 0 AND place < {row_count} ORDER BY {key}"
        )
        literals = ["'" + boundary.replace("'", "''") + "'" for boundary in boundaries]
        lower_bounds = ["1 = 1"] + [f"{key} > {literal}" for literal in literals]
        upper_bounds = [f"{key} <= {literal}" for literal in literals] + ["1 = 1"]
        return [
            f"{lower} AND {upper}"
            for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
        ]

    def _definitions(self) -> str:
        return ", ".join(
            f'"{name}" {sql_type}' + (" NOT NULL" if name == self.key else "")
            for name, sql_type in self._types.items()
        )

    def _count(self, table: str, expression: str = "*") -> int:
        return int(self._first_column(f"SELECT COUNT({expression}) FROM {table}")[0])

    def _first_column(self, query: str) -> list[str]:
        with self._transaction() as statement:
            result_set = statement.executeQuery(query)
            values = []
            while result_set.next():
                values.append(result_set.getString(1))
            return values

    def _sql_state(self, error: Py4JJavaError) -> str | None:
        sql_exception_class = self.spark._jvm.java.lang.Class.forName(
            "java.sql.SQLException"
        )
        cause = error.java_exception
        return cause.getSQLState() if sql_exception_class.isInstance(cause) else None

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction; Spark can't declare keys or swap rows itself."""
        java = self.spark._jvm.java
        settings = self.database.properties()
        class_loader = java.lang.Thread.currentThread().getContextClassLoader()
        jdbc_driver = java.lang.Class.forName(
            settings.pop("driver"), True, class_loader
        ).newInstance()
        properties = java.util.Properties()
        properties.putAll(settings)
        connection = jdbc_driver.connect(self.database.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@contextmanager
def scratch_table(
    spark: SparkSession, schema: StructType, key: str
) -> Iterator[JdbcTable]:
    """Create a scratch table in the session's database and drop it on exit."""
    database = get_session_database(spark)
    if database is None:
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    table = JdbcTable(spark, database, f"lotwise_{uuid.uuid4().hex[:16]}", schema, key)
    table.create_if_absent()
    try:
        yield table
    finally:
        table.execute(f"DROP TABLE {table.name}")
