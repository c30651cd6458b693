"""The table source interface and the sources that Spark reads natively."""

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

from clinicmart.functions.arguments import validate_row_limit
from clinicmart.storage.files import list_names
from clinicmart.storage.scratch import Location

# Match a trailing semicolon and any comments after it. Quoted text and other comments are matched only to skip them.
_COMMENT = r"--[^\n]*+|(?>/\*.*?\*/)"
_QUOTED = r"(?P<quote>['\"`])(?:\\.|(?!(?P=quote)).)*+(?P=quote)"
_STATEMENT_END = re.compile(
    rf"(?P<skipped>{_QUOTED}|{_COMMENT})|;(?:[\s;]|{_COMMENT})*+\Z", re.DOTALL
)


class SourceError(RuntimeError):
    """Raised when a table or query cannot be read. The original exception is chained."""


@contextmanager
def reading(what: str) -> Iterator[None]:
    """Re-raise read failures inside the block as ``SourceError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError, LookupError) as error:
        raise SourceError(
            f"cannot read {what}: {str(error).strip().splitlines()[0]}"
        ) from error


class Source(ABC):
    """Base class for data sources that provide named tables."""

    def table(
        self, spark: SparkSession, name: str, limit: int | None = None
    ) -> DataFrame:
        """Read a table with its source schema, returning at most ``limit`` arbitrary rows if a limit is given."""
        limit = validate_row_limit(limit)
        with reading(f"table {name}"):
            return self._table(spark, name, limit)

    def rows_where(
        self, spark: SparkSession, name: str, condition: Column
    ) -> DataFrame:
        """Read the rows of a table that match ``condition``. Simple comparisons are pushed down to the source."""
        return self.table(spark, name).filter(condition)

    def value_counts(self, spark: SparkSession, name: str, column: str) -> DataFrame:
        """Return each distinct value of a column with its row ``count``, without fetching the full rows."""
        return self.table(spark, name).groupBy(column).count()

    def query(
        self, spark: SparkSession, sql: str, limit: int | None = None
    ) -> DataFrame:
        """Run a SQL query against the source's tables."""
        limit = validate_row_limit(limit)
        statement = _STATEMENT_END.sub(r"\g<skipped>", sql).strip()
        if not statement:
            raise ValueError("the query is empty")
        with reading("the query's result"):
            return self._query(spark, statement, limit)

    @abstractmethod
    def _table(
        self, spark: SparkSession, name: str, limit: int | None
    ) -> DataFrame: ...

    @abstractmethod
    def _query(
        self, spark: SparkSession, statement: str, limit: int | None
    ) -> DataFrame: ...


class SparkTableSource(Source):
    """Base class for sources that Spark reads natively. Queries use Spark SQL."""

    @abstractmethod
    def _names(self, spark: SparkSession) -> list[str]: ...

    @abstractmethod
    def _open(self, spark: SparkSession, name: str) -> DataFrame: ...

    def _table(self, spark: SparkSession, name: str, limit: int | None) -> DataFrame:
        df = self._open(spark, name)
        return df if limit is None else df.limit(limit)

    def _query(
        self, spark: SparkSession, statement: str, limit: int | None
    ) -> DataFrame:
        # Bind the tables as CTEs scoped to this statement, leaving the session's views untouched.
        tokens = set(re.findall(r"\w+", statement.lower()))
        referenced_names = [
            name for name in self._names(spark) if name.lower() in tokens
        ]
        tables = {
            f"table{index}": self._open(spark, name)
            for index, name in enumerate(referenced_names)
        }
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{{param}}})"
            for name, param in zip(referenced_names, tables)
        )
        if tables:
            escaped_statement = statement.replace("{", "{{").replace("}", "}}")
            df = spark.sql(
                f"WITH {ctes} SELECT * FROM (\n{escaped_statement}\n)", **tables
            )
        else:
            df = spark.sql(f"SELECT * FROM (\n{statement}\n)")
        return df if limit is None else df.limit(limit)


@dataclass(frozen=True)
class Folder(SparkTableSource):
    """A folder with one file or subfolder per table, named like ``f_sales.parquet``."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def _names(self, spark: SparkSession) -> list[str]:
        suffix = f".{self.format}"
        return [
            entry.removesuffix(suffix)
            for entry in list_names(spark, self.path)
            if entry.endswith(suffix)
        ]

    def _open(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.load(
            f"{self.path.rstrip('/')}/{name}.{self.format}", self.format, **self.options
        )


@dataclass(frozen=True)
class Catalog(SparkTableSource):
    """A database in the session's catalog."""

    database: str

    def _names(self, spark: SparkSession) -> list[str]:
        return [
            table.name
            for table in spark.catalog.listTables(self.database)
            if not table.isTemporary
        ]

    def _open(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(f"{self.database}.{name}")


@dataclass(frozen=True)
class Frames(SparkTableSource):
    """A source backed by existing DataFrames, keyed by table name."""

    frames: Mapping[str, DataFrame]

    def _names(self, spark: SparkSession) -> list[str]:
        return list(self.frames)

    def _open(self, spark: SparkSession, name: str) -> DataFrame:
        if name not in self.frames:
            raise LookupError("no DataFrame has this name")
        return self.frames[name]


SourceLike = Source | Location | Mapping[str, DataFrame]


def as_source(source: SourceLike) -> Source:
    """Convert to a ``Source``, treating a path as a folder of Parquet tables and a mapping as named DataFrames."""
    if isinstance(source, Source):
        return source
    if isinstance(source, Mapping):
        return Frames(source)
    return Folder(os.fspath(source))
