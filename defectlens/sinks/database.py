"""Upsert into a relational database table by primary key over JDBC.

Executors write the batch to a staging table in parallel. A single database transaction then
merges those rows into the target, so a failure at any point leaves the target unchanged.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from defectlens.schemas import Feed
from defectlens.session import is_local
from defectlens.sinks.files import Folder

# Dialect-specific column types. Derby can't compare CLOBs, so its key is a VARCHAR.
_COLUMN_TYPES = {
    "derby": {
        "key": "VARCHAR(32672)",
        "string": "CLOB",
        "json": "CLOB",
        "timestamp": "TIMESTAMP",
    },
    "postgresql": {
        "key": "TEXT",
        "string": "TEXT",
        "json": "JSONB",
        "timestamp": "TIMESTAMPTZ",
    },
}
_PAYLOAD_COLUMN = "raw_payload"
# SQLSTATE codes for "table already exists" in Derby and PostgreSQL.
_ALREADY_EXISTS_SQLSTATES = ("X0Y32", "42P07")

ROWS_PER_STATEMENT = 500

# Spark config key for the database's JDBC URL.
URL_CONF_KEY = "spark.defectlens.database.url"
# Read credentials from the environment to keep them out of process listings.
_CREDENTIAL_ENV_VARS = {"user": "PGUSER", "password": "PGPASSWORD"}


def raw_database_table(spark: SparkSession, url: str, feed: Feed) -> "DatabaseTable":
    """Return the feed's table in the ``raw`` schema of the database at ``url``."""
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return DatabaseTable(spark, url, f"raw.{feed.name}", feed, credentials)


def embedded_database_url(spark: SparkSession, folder: str) -> str:
    """Return the JDBC URL of an embedded Derby database in ``folder``.

    The database is visible only to the process that opens it, so it requires local mode. On a
    cluster, pass the URL of a database server to :class:`DatabaseTable` instead.
    """
    if not is_local(spark):
        raise RuntimeError(
            "executors can't reach an embedded database; use a database server"
        )
    Folder(spark, folder).create()
    # Derby interprets a name starting with "//" as a server address.
    local_path = folder.removeprefix("file://").removeprefix("file:")
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{local_path}/derby.log"
    )
    return f"jdbc:derby:{local_path}/database;create=true"


class DatabaseTable:
    """A feed's raw table in Derby or PostgreSQL. ``properties`` holds JDBC credentials."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        feed: Feed,
        properties: dict[str, str] | None = None,
        max_connections: int = 8,
    ):
        self._dialect = url.removeprefix("jdbc:").partition(":")[0]
        if self._dialect not in _COLUMN_TYPES:
            raise ValueError(
                f"only {' and '.join(_COLUMN_TYPES)} databases are supported"
            )
        self.spark = spark
        self.url = url
        self.name = name
        self.feed = feed
        self._key = f'"{feed.key}"'
        self._properties = properties or {}
        self._connections = max_connections

    def create(self) -> bool:
        """Create the table if it doesn't exist and return whether it was created."""
        constraint = f"PRIMARY KEY ({self._key})"
        if self._dialect == "derby":
            # Derby ignores trailing spaces in comparisons; the length keeps such keys distinct.
            key_length_ddl = (
                f"key_length INT NOT NULL GENERATED ALWAYS AS (LENGTH({self._key}))"
            )
            constraint = f"{key_length_ddl}, PRIMARY KEY ({self._key}, key_length)"
        definitions = self._definitions(is_target=True)
        try:
            self._execute(f"CREATE TABLE {self.name} ({definitions}, {constraint})")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() not in _ALREADY_EXISTS_SQLSTATES:
                raise
            return False
        return True

    def upsert(self, df: DataFrame) -> None:
        """Insert new rows and replace existing ones in one transaction. Expects one row per key."""
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        identity_ddl = "row_no BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY"
        self._execute(
            f"CREATE TABLE {staging_table} ({self._definitions(is_target=False)}, {identity_ddl})"
        )
        try:
            df.select(*self.feed.schema.names).write.options(
                batchsize=ROWS_PER_STATEMENT, numPartitions=self._connections
            ).jdbc(self.url, staging_table, "append", self._properties)
            self._execute(*self._swap_statements(staging_table))
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def read(self) -> DataFrame:
        """Read the table over parallel JDBC connections, range-partitioned by event date."""
        date_column = f'"{self.feed.event_date}"'
        with self._transaction() as statement:
            result_set = statement.executeQuery(
                f"SELECT MIN({date_column}), MAX({date_column}) FROM {self.name}"
            )
            result_set.next()
            min_date = result_set.getString(1)
            max_date = result_set.getString(2)
        reader = self.spark.read.option("fetchsize", ROWS_PER_STATEMENT)
        if min_date is not None:
            reader = reader.options(
                partitionColumn=self.feed.event_date,
                lowerBound=min_date,
                upperBound=max_date,
                numPartitions=self._connections,
            )
        df = reader.jdbc(self.url, self.name, properties=self._properties)
        return df.select(*self.feed.schema.names)

    def _definitions(self, is_target: bool) -> str:
        """Build the target or staging column DDL. Staging allows nulls and non-JSON payloads."""
        column_types = _COLUMN_TYPES[self._dialect]
        type_overrides = {
            self.feed.key: "key",
            _PAYLOAD_COLUMN: "json" if is_target else "string",
        }
        definitions = []
        for field in self.feed.schema:
            logical_type = type_overrides.get(field.name, field.dataType.simpleString())
            constraint = (
                " NOT NULL" if is_target and field.name in self.feed.required else ""
            )
            definitions.append(
                f'"{field.name}" {column_types.get(logical_type, logical_type)}{constraint}'
            )
        return ", ".join(definitions)

    def _swap_statements(self, staging_table: str) -> list[str]:
        key = self._key
        target_table = self.name
        column_types = _COLUMN_TYPES[self._dialect]
        select_exprs = {f'"{name}"': f'"{name}"' for name in self.feed.schema.names}
        if column_types["json"] != column_types["string"]:
            select_exprs[f'"{_PAYLOAD_COLUMN}"'] = (
                f'CAST("{_PAYLOAD_COLUMN}" AS {column_types["json"]})'
            )
        join_condition = f"s.{key} = {target_table}.{key} AND LENGTH(s.{key}) = LENGTH({target_table}.{key})"
        # Deduplicate by key, since a task retried after committing stages its rows twice.
        dedup_sql = f"SELECT MIN(row_no) AS first_no FROM {staging_table} GROUP BY {key}, LENGTH({key})"
        return [
            f"CREATE INDEX by_key_{uuid.uuid4().hex[:12]} ON {staging_table} ({key})",
            f"DELETE FROM {target_table} WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {join_condition})",
            f"INSERT INTO {target_table} ({', '.join(select_exprs)}) SELECT {', '.join(select_exprs.values())}"
            f" FROM ({dedup_sql}) f JOIN {staging_table} s ON s.row_no = f.first_no",
        ]

    def _execute(self, *statements: str) -> None:
        with self._transaction() as statement:
            for sql in statements:
                statement.executeUpdate(sql)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
