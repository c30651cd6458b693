"""Union of the ledgers into a single journal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.defaults import LEDGERS
from clinicmart.functions.text import quoted
from clinicmart.operators.columns import drop_empty_columns, has_value, stack
from clinicmart.sources.base import SourceLike
from clinicmart.sources.ledgers import union_ledgers, read_ledgers
from clinicmart.storage.scratch import materialize


def journals_union(
    spark: SparkSession,
    source: SourceLike,
    *,
    ledgers: Sequence[str] = LEDGERS,
    limit: int | None = None,
    keep_empty_columns: bool = False,
) -> DataFrame:
    """Union all ledgers by column name, by default dropping columns that are empty in every ledger.

    If all ledgers are empty, the result has the schema of the last one.

    Args:
        limit: maximum number of rows to read from each ledger.
    """
    tables = list(read_ledgers(spark, source, ledgers, limit).values())
    journal = stack(tables)
    if keep_empty_columns:
        return journal
    # A limit is non-deterministic, so materialize the rows before checking for empty columns.
    pruned_df = drop_empty_columns(
        journal if limit is None else materialize(journal, "journal")
    )
    return (
        tables[-1]
        if pruned_df.columns == journal.columns and pruned_df.isEmpty()
        else pruned_df
    )


def journals_limited(
    spark: SparkSession,
    source: SourceLike,
    *,
    ledgers: Sequence[str] = LEDGERS,
    limit: int | None = 100,
) -> DataFrame:
    """Preview up to ``limit`` rows per ledger (all if ``None``), keeping only the columns common to all ledgers."""
    tables = read_ledgers(spark, source, ledgers, limit)
    common_columns = [
        name
        for name in tables[ledgers[0]].columns
        if all(name in df.columns for df in tables.values())
    ]
    return union_ledgers(
        {name: df.select(*map(quoted, common_columns)) for name, df in tables.items()}
    )


def journal_empty_columns(
    spark: SparkSession, source: SourceLike, *, ledgers: Sequence[str] = LEDGERS
) -> DataFrame:
    """Profile column presence and completeness per ledger, and flag the columns that ``journals_union`` keeps."""
    tables = read_ledgers(spark, source, ledgers)
    column_names = list(
        dict.fromkeys(name for df in tables.values() for name in df.columns)
    )

    def profile_columns(df: DataFrame) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(name in df.columns).alias("present"),
                F.count("*").alias("row_count"),
                F.count_if(
                    has_value(df.schema[name]) if name in df.columns else F.lit(False)
                ).alias("filled_rows"),
            )
            for name in column_names
        )
        return df.agg(F.array(*column_stats).alias("entries")).select(
            F.inline("entries")
        )

    profiles = union_ledgers({name: profile_columns(df) for name, df in tables.items()})
    return profiles.withColumn(
        "kept", F.max("filled_rows").over(Window.partitionBy("column_name")) > 0
    )
