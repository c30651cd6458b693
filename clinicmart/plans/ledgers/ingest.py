"""Ingestion of ledgers delivered as CSV files."""

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicmart.functions.money import total
from clinicmart.operators.columns import stack
from clinicmart.sources.csv_files import read_csv_by_name
from clinicmart.sources.ledgers import JOURNAL_SCHEMA, union_ledgers
from clinicmart.storage.scratch import Location, materialize, resolve_output_folder
from clinicmart.storage.tables import StoredTable

ACCEPTED = "accepted"


def _validation_outcome() -> Column:
    """Return a column with each line's first validation failure, or ``accepted`` if it has none."""
    return (
        F.when(F.col("amount").isNull(), "no_amount")
        .when(F.col("journal_date").isNull(), "no_date")
        .when(F.coalesce(F.trim("account_code"), F.lit("")) == "", "no_account")
        .otherwise(ACCEPTED)
    )


def ingest_journal_files(
    spark: SparkSession,
    deliveries: Mapping[str, Location],
    *,
    output: Location | None = None,
) -> DataFrame:
    """Load ledger files into one table, and return the row count and total amount per ledger and outcome.

    Valid lines overwrite the ``journal`` table in ``output``. Invalid lines overwrite the ``quarantine`` table,
    each with its ``outcome``. In both, a line with a value that could not be parsed keeps its raw text.

    Args:
        deliveries: mapping of ledger name to its folder of CSV files. Columns and their order may differ by ledger.
    """
    schema = StructType.fromDDL(JOURNAL_SCHEMA)
    ledger_dfs = {
        name: read_csv_by_name(spark, os.fspath(folder), schema)
        for name, folder in deliveries.items()
    }
    validated_df = materialize(
        union_ledgers(ledger_dfs).withColumn("outcome", _validation_outcome()),
        "deliveries",
    )

    folder = resolve_output_folder(spark, output, "ingest")
    journal = StoredTable(spark, f"{folder}/journal")
    quarantine = StoredTable(spark, f"{folder}/quarantine")
    quarantine.replace(validated_df.filter(F.col("outcome") != ACCEPTED))
    journal.replace(validated_df.filter(F.col("outcome") == ACCEPTED).drop("outcome"))

    return (
        stack(
            [journal.read().withColumn("outcome", F.lit(ACCEPTED)), quarantine.read()]
        )
        .groupBy("ledger", "outcome")
        .agg(F.count("*").alias("row_count"), total("amount").alias("amount_total"))
    )
