"""JDBC source for the MySQL warehouse, the SQL Server ledgers and other relational databases."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clinicmart.functions.arguments import validate_integer
from clinicmart.sources.base import Source, reading
from clinicmart.storage.scratch import materialize

_UNQUOTED_IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_$]*"
_IDENTIFIER = rf'(?:{_UNQUOTED_IDENTIFIER}|\[[\w $-]+\]|"[\w $-]+"|`[\w $-]+`)'
_QUALIFIED_IDENTIFIER = re.compile(rf"{_IDENTIFIER}(?:\.{_IDENTIFIER}){{0,2}}")

_DIALECT_OPTIONS = {
    "mysql": {
        "driver": "com.mysql.cj.jdbc.Driver",
        # Without a cursor, MySQL ignores the fetch size and sends the entire result set at once.
        "useCursorFetch": "true",
        # Read TINYINT(1) and YEAR as numbers, and the date 0000-00-00 as null.
        "tinyInt1isBit": "false",
        "yearIsDateType": "false",
        "zeroDateTimeBehavior": "CONVERT_TO_NULL",
    },
    "sqlserver": {"driver": "com.microsoft.sqlserver.jdbc.SQLServerDriver"},
}

# Spark does not push row limits down to the database, so they are written in the database's SQL dialect.
_DEFAULT_LIMIT_TEMPLATE = "SELECT * FROM {relation} FETCH FIRST {limit} ROWS ONLY"
_LIMIT_TEMPLATES = {
    "mysql": "SELECT * FROM {relation} LIMIT {limit}",
    "mariadb": "SELECT * FROM {relation} LIMIT {limit}",
    "sqlserver": "SELECT TOP {limit} * FROM {relation}",
}


def _validate_identifier(name: str) -> str:
    """Reject invalid identifiers to prevent SQL injection, since names are interpolated into queries."""
    if not _QUALIFIED_IDENTIFIER.fullmatch(name):
        raise ValueError(f"not a table or column name: {name!r}")
    return name


def _require_settings(**settings: object) -> None:
    missing = [name for name, value in settings.items() if value is None]
    if missing:
        raise ValueError(f"missing database settings: {', '.join(missing)}")


@dataclass(frozen=True)
class Database(Source):
    """A JDBC database source. Queries run in the database and use its SQL dialect.

    Each read is eagerly materialized to scratch storage. The data is fetched once regardless of how many jobs use
    it, and all of them see the same rows even if the database changes in the meantime.

    Attributes:
        fetch_size: number of rows fetched per round trip.
        connections: number of parallel tasks per table read, each covering one range of a numeric partition column.
        split_columns: the partition column for each table name. Defaults to the table's first integer column.
        query_split_column: the partition column for query results. If unset, a query uses one connection, because
            partitioning runs the query once per range, which is only correct for deterministic queries.
        options: additional options for Spark's JDBC reader.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    fetch_size: int = 10_000
    connections: int = 16
    split_columns: Mapping[str, str] = field(default_factory=dict)
    query_split_column: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.url.startswith("jdbc:"):
            raise ValueError("the database URL must start with jdbc:")
        validate_integer(self.fetch_size, "fetch_size", minimum=1)
        validate_integer(self.connections, "connections", minimum=1)

    @classmethod
    def mysql(
        cls,
        host: str,
        database: str,
        user: str,
        password: str,
        port: int = 3306,
        **kwargs,
    ) -> "Database":
        """Create a MySQL source. The JDBC driver JAR must be on Spark's classpath."""
        _require_settings(host=host, database=database, user=user, password=password)
        return cls(f"jdbc:mysql://{host}:{port}/{database}", user, password, **kwargs)

    @classmethod
    def sql_server(
        cls,
        host: str,
        database: str,
        user: str,
        password: str,
        port: int = 1433,
        **kwargs,
    ) -> "Database":
        """Create a SQL Server source. The JDBC driver JAR must be on Spark's classpath."""
        _require_settings(host=host, database=database, user=user, password=password)
        return cls(
            f"jdbc:sqlserver://{host}:{port};databaseName={database}",
            user,
            password,
            **kwargs,
        )

    @property
    def dialect(self) -> str:
        return self.url.split(":")[1].lower()

    def reader_options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader. Timestamps without a time zone are read as ``TIMESTAMP_NTZ``."""
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "fetchsize": str(self.fetch_size),
            "preferTimestampNTZ": "true",
            **_DIALECT_OPTIONS.get(self.dialect, {}),
            **self.options,
        }
        return {name: value for name, value in options.items() if value is not None}

    def limited(self, relation: str, limit: int) -> str:
        """Build a query that selects at most ``limit`` rows from a table or subquery."""
        if limit == 0:
            return f"SELECT * FROM {relation} WHERE 1 = 0"
        return _LIMIT_TEMPLATES.get(self.dialect, _DEFAULT_LIMIT_TEMPLATE).format(
            relation=relation, limit=limit
        )

    def rows_where(
        self, spark: SparkSession, name: str, condition: Column
    ) -> DataFrame:
        with reading(f"table {name}"):
            return materialize(
                self._scan_table(spark, name, None).filter(condition), "jdbc"
            )

    def value_counts(self, spark: SparkSession, name: str, column: str) -> DataFrame:
        with reading(f"table {name}"):
            column_lookup = {
                col.lower(): col
                for col in self._reader(spark, _validate_identifier(name))
                .load()
                .columns
            }
            key = self._quoted(column_lookup[column.lower()])
            counts = self._reader(
                spark,
                f"(SELECT {key}, COUNT(*) AS n FROM {name} GROUP BY {key}) counted",
            ).load()
            return materialize(
                counts.toDF(column, "count").withColumn(
                    "count", F.col("count").cast("long")
                ),
                "jdbc",
            )

    def _table(self, spark: SparkSession, name: str, limit: int | None) -> DataFrame:
        return materialize(self._scan_table(spark, name, limit), "jdbc")

    def _query(
        self, spark: SparkSession, statement: str, limit: int | None
    ) -> DataFrame:
        return materialize(
            self._scan(
                spark, f"(\n{statement}\n) queried", limit, self.query_split_column
            ),
            "jdbc",
        )

    def _reader(self, spark: SparkSession, relation: str) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            **self.reader_options(), dbtable=relation
        )

    def _quoted(self, column: str) -> str:
        return _validate_identifier(
            f"`{column}`" if self.dialect in ("mysql", "mariadb") else f'"{column}"'
        )

    def _first_integer_column(self, spark: SparkSession, table: str) -> str | None:
        for column in self._reader(spark, table).load().schema:
            if isinstance(column.dataType, IntegralType) and re.fullmatch(
                _UNQUOTED_IDENTIFIER, column.name
            ):
                return self._quoted(column.name)
        return None

    def _scan_table(
        self, spark: SparkSession, name: str, limit: int | None
    ) -> DataFrame:
        table = _validate_identifier(name)
        return self._scan(
            spark,
            table,
            limit,
            self.split_columns.get(name) or self._first_integer_column(spark, table),
        )

    def _scan(
        self,
        spark: SparkSession,
        relation: str,
        limit: int | None,
        split_column: str | None,
    ) -> DataFrame:
        if limit is not None:
            return self._reader(
                spark, f"({self.limited(relation, limit)}) limited"
            ).load()
        return (
            self._reader(spark, relation)
            .options(**self._ranges(spark, relation, split_column))
            .load()
        )

    def _ranges(
        self, spark: SparkSession, relation: str, split_column: str | None
    ) -> dict[str, str]:
        """Build JDBC partition options. No rows are lost: outer ranges are unbounded and the first includes nulls."""
        if split_column is None or self.connections == 1:
            return {}
        column = _validate_identifier(split_column)
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {relation}) bounds"
        lower_bound, upper_bound = self._reader(spark, bounds_query).load().first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.connections),
        }
