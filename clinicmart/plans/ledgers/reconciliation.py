"""Reconcile ledger revenue against warehouse sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.defaults import LEDGERS
from clinicmart.functions.money import line_sale, total
from clinicmart.operators.columns import stack
from clinicmart.sources.base import SourceLike
from clinicmart.sources.ledgers import read_current_journal_lines
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import Location, materialize, resolve_output_folder
from clinicmart.storage.tables import StoredTable


def reconcile_invoices(sales_df: DataFrame, journal_df: DataFrame) -> DataFrame:
    """Return one row per invoice in either input, with its ``sold`` and ``booked`` amounts and the ``outcome``.

    The inputs are unioned and aggregated, which does the work of a full outer join in a single shuffle.
    """
    sold_df = sales_df.select(
        F.col("visit_id").alias("invoice_no"),
        "practice_tk",
        line_sale().alias("sold"),
        F.lit(True).alias("is_sale"),
    )
    booked_df = journal_df.filter(F.upper("account_type") == "REVENUE").select(
        "invoice_no", (-F.col("amount")).alias("booked"), F.lit(False).alias("is_sale")
    )
    outcome = (
        F.when(F.bool_and("is_sale"), "not_booked")
        .when(~F.bool_or("is_sale"), "no_sale")
        .when(total("sold") == total("booked"), "matched")
        .otherwise("differs")
    )
    return (
        stack([sold_df, booked_df])
        .filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.min("practice_tk").alias("practice_tk"),
            outcome.alias("outcome"),
            total("sold").alias("sold"),
            total("booked").alias("booked"),
        )
    )


def ledger_sales_reconciliation(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: Location | None = None,
    ledgers: Sequence[str] = LEDGERS,
    ledger_source: SourceLike | None = None,
) -> DataFrame:
    """Reconcile sales with booked revenue per invoice, and return the totals per practice and outcome.

    Invoices that need manual review, because the amounts differ or no sale matches, are written to ``output``.

    Args:
        ledger_source: the source to read the ledgers from. Defaults to ``source``.
    """
    journal_df = read_current_journal_lines(
        spark, source if ledger_source is None else ledger_source, ledgers
    )
    invoices_df = materialize(
        reconcile_invoices(Warehouse(spark, source).sales, journal_df), "invoices"
    )
    discrepancy_table = StoredTable(
        spark, resolve_output_folder(spark, output, "differences")
    )
    discrepancy_table.replace(
        invoices_df.filter(F.col("outcome").isin("differs", "no_sale"))
    )
    return invoices_df.groupBy("practice_tk", "outcome").agg(
        F.count("*").alias("invoices"),
        total("sold").alias("sold"),
        total("booked").alias("booked"),
    )
