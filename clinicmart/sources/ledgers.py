"""Readers for the accounting ledgers: one table of journal lines per practice, each with its own schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.operators.columns import stack
from clinicmart.operators.versions import get_latest_versions
from clinicmart.session import run_concurrently
from clinicmart.sources.base import SourceLike, as_source

# Columns common to all ledgers. Account codes are strings to preserve leading zeros.
JOURNAL_SCHEMA = (
    "journal_line_id BIGINT, journal_id BIGINT, journal_date DATE, source_type STRING, invoice_no BIGINT, "
    "account_code STRING, account_name STRING, account_type STRING, description STRING, amount DECIMAL(12,2), "
    "synced_at TIMESTAMP_NTZ"
)

# Line IDs are assigned per ledger, so the key includes the ledger name.
LINE_KEY = ("ledger", "journal_line_id")


def read_ledgers(
    spark: SparkSession,
    source: SourceLike,
    table_names: Sequence[str],
    limit: int | None = None,
) -> dict[str, DataFrame]:
    """Read each ledger with its own schema, optionally limited to ``limit`` rows per ledger."""
    if isinstance(table_names, str) or not table_names:
        raise ValueError("ledgers must be a list of at least one table name")
    if len(set(table_names)) < len(table_names):
        raise ValueError(f"a ledger is listed twice in {', '.join(table_names)}")
    data_source = as_source(source)
    return run_concurrently(
        spark, lambda name: data_source.table(spark, name, limit), table_names
    )


def union_ledgers(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Union all ledgers, prepending a ``ledger`` column with the name of each row's source ledger."""
    return stack(
        df.select(F.lit(name).alias("ledger"), "*") for name, df in ledgers.items()
    )


def read_current_journal_lines(
    spark: SparkSession, source: SourceLike, table_names: Sequence[str]
) -> DataFrame:
    """Read the most recently synced version of each journal line in the ledgers, dropping exact duplicates."""
    return get_latest_versions(
        union_ledgers(read_ledgers(spark, source, table_names)), LINE_KEY, "synced_at"
    )
