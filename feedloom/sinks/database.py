"""JDBC sink for relational database tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.frames import align_columns, create_empty_df
from feedloom.schemas import TEXT, TIME, TableSpec
from feedloom.workspace import checkpoint


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL templates for column types and timestamp conversions. Defaults to standard SQL."""

    integer: str = "BIGINT"
    # Widths are in code points. Databases that count UTF-16 code units need two for characters such as emoji.
    text: str = "VARCHAR({units})"
    parse_time: str = "CAST({0} AS TIMESTAMP)"
    print_time: str = "CAST({0} AS VARCHAR(40))"


DIALECTS = {
    "oracle": Dialect(
        integer="NUMBER(19)",
        text="VARCHAR2({characters} CHAR)",
        parse_time="TO_TIMESTAMP({0}, 'YYYY-MM-DD HH24:MI:SS.FF')",
        print_time="TO_CHAR(CAST({0} AS TIMESTAMP), 'YYYY-MM-DD HH24:MI:SS.FF6')",
    ),
    # Derby casts use the JVM time zone, which shifts timestamps that fall in a daylight saving gap.
    "derby": Dialect(
        parse_time="TIMESTAMP({0})",
        print_time="SUBSTR(CHAR({0}), 1, 11) || TRIM(CHAR(HOUR({0}))) || SUBSTR(CHAR({0}), 14)",
    ),
}
_TIMESTAMP_TEXT_LENGTH = 30


@dataclass(frozen=True)
class DatabaseTable:
    """The table ``name`` at a JDBC ``url``, created from ``layout`` on the first append.

    Empty strings are stored as null because some databases do not distinguish them. Timestamps are transferred as
    strings because JDBC would shift them by the JVM time zone. ``connections`` limits concurrent JDBC tasks.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    layout: TableSpec
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        schema_name, _, table_name = self.name.rpartition(".")
        with self._connection() as connection:
            metadata = connection.getMetaData()
            fold_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            return metadata.getTables(
                None,
                fold_case(schema_name) or connection.getSchema(),
                fold_case(table_name),
                None,
            ).next()

    def is_empty(self) -> bool:
        """Return whether the table has yet to be created, leaving no existing rows to compare against."""
        return not self.exists()

    def query(self, statement: str, **partition_options: object) -> DataFrame:
        """Push a query down to the database and return its result. Every result column must be named."""

        def read_jdbc(sql: str, **options: object) -> DataFrame:
            source = {
                "dbtable": f"({sql}) result_rows",
                "preferTimestampNTZ": True,
                "fetchsize": 10_000,
            }
            return (
                self.spark.read.format("jdbc")
                .options(url=self.url, **self.credentials, **source, **options)
                .load()
            )

        schema = read_jdbc(statement).schema
        columns = []
        for column in schema:
            name = f'"{column.name}"'
            columns.append(
                f"{self._dialect.print_time.format(name)} AS {name}"
                if column.dataType == TIME
                else name
            )
        return align_columns(
            read_jdbc(
                f"SELECT {', '.join(columns)} FROM ({statement}) asked",
                **partition_options,
            ),
            schema,
        )

    def greatest(self, column: str) -> str | None:
        """Return a column's maximum as a string, aggregating in the database to avoid transferring rows."""
        if not self.exists():
            return None
        max_df = self.query(f"SELECT MAX({column}) AS {column} FROM {self.name}")
        return (
            align_columns(max_df, self.layout.schema)
            .select(F.col(column).cast("string"))
            .first()[0]
        )

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by ``id`` range."""
        if not self.exists():
            return create_empty_df(self.spark, self.layout.schema)
        min_id, max_id = self.query(
            f"SELECT MIN(id) AS low, MAX(id) AS high FROM {self.name}"
        ).first()
        partition_options = {
            "partitionColumn": "id",
            "lowerBound": int(min_id or 0),
            "upperBound": int(max_id or 0),
        }
        df = self.query(
            f"SELECT * FROM {self.name}",
            numPartitions=self.connections,
            **partition_options,
        )
        return align_columns(df, self.layout.schema)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows atomically and return them.

        Spark commits each task's inserts separately and retries tasks after executor loss. Rows are therefore
        written to a staging table with stable keys, then deduplicated and inserted in a single statement.
        """
        schema = self.layout.schema
        dialect = self._dialect
        keyed_df = checkpoint(
            align_columns(df, schema).withColumn(
                "row_key", F.monotonically_increasing_id()
            )
        )
        string_columns = [
            column.name for column in schema if column.dataType in (TEXT, TIME)
        ]
        # Spark binds null strings as CLOBs, which some databases reject for VARCHAR columns.
        staging_df = keyed_df.withColumns(
            {name: F.expr(f"coalesce(STRING({name}), '')") for name in string_columns}
        )

        def build_select_expr(name: str) -> str:
            value = (
                dialect.parse_time.format(name)
                if schema[name].dataType == TIME
                else name
            )
            return (
                f"CASE WHEN LENGTH({name}) > 0 THEN {value} END"
                if name in string_columns
                else value
            )

        column_list = ", ".join(schema.names)
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        if not self.exists():
            self._execute(
                f"CREATE TABLE {self.name} ({self._definitions('TIMESTAMP')})"
            )
        staging_columns = self._definitions(self._text_type(_TIMESTAMP_TEXT_LENGTH))
        self._execute(
            f"CREATE TABLE {staging_table} ({staging_columns}, row_key {dialect.integer})"
        )
        try:
            options = {
                "url": self.url,
                "dbtable": staging_table,
                "numPartitions": self.connections,
                "batchsize": 10_000,
            }
            staging_df.write.format("jdbc").options(**options, **self.credentials).mode(
                "append"
            ).save()
            self._execute(
                f"INSERT INTO {self.name} ({column_list}) SELECT {', '.join(map(build_select_expr, schema.names))} "
                f"FROM (SELECT DISTINCT row_key, {column_list} FROM {staging_table}) staged"
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")
        return keyed_df.drop("row_key")

    @property
    def _dialect(self) -> Dialect:
        return DIALECTS.get(self.url.split(":")[1], Dialect())

    def _text_type(self, width: int) -> str:
        return self._dialect.text.format(characters=width, units=2 * width)

    def _definitions(self, timestamp_type: str) -> str:
        """Build the column DDL. String columns need a width; any other non-timestamp column becomes an integer."""
        sql_types = {
            name: self._text_type(width) for name, width in self.layout.widths.items()
        }
        sql_types |= {
            column.name: timestamp_type
            for column in self.layout.schema
            if column.dataType == TIME
        }
        return ", ".join(
            f"{name} {sql_types.get(name, self._dialect.integer)}"
            for name in self.layout.schema.names
        )

    def _connection(self) -> closing[JavaObject]:
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self.credentials.items():
            properties.setProperty(key, value)
        return closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def _execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().execute(statement)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Create an in-memory Derby database, yield its JDBC URL, and drop it on exit.

    It is visible only to the current process, so it only works in local mode. Clusters need an external database.
    """
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:feedloom_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield url
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
