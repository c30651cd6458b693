"""Upsert nightly batches to maintain the latest version of every sale and journal line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.defaults import LEDGERS, LOAD_CUTOFFS
from clinicmart.functions.arguments import DateLike
from clinicmart.plans.refresh.batches import split_into_batches
from clinicmart.sources.base import SourceLike
from clinicmart.sources.ledgers import LINE_KEY, union_ledgers, read_ledgers
from clinicmart.sources.warehouse import SALE_KEY, Warehouse
from clinicmart.storage.scratch import Location, resolve_output_folder
from clinicmart.storage.versioned import VersionedTable


class CurrentSales:
    """Stores the latest version of every sale in ``lines``, and rows with a null ``sale_id`` in ``quarantine``.

    Duplicate rows are quarantined as one ``line`` with a ``copies`` count, which replaying a batch does not increase.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self.lines = VersionedTable(spark, f"{folder}/lines", SALE_KEY, "loaded_at")
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", ["line"], "copies"
        )

    def merge(self, batch_df: DataFrame) -> None:
        has_sale_id = F.col("sale_id").isNotNull()
        invalid_df = batch_df.filter(~has_sale_id).select(F.struct("*").alias("line"))
        self.quarantine.append(
            invalid_df.groupBy("line").agg(F.count("*").alias("copies"))
        )
        self.lines.append(batch_df.filter(has_sale_id))


def current_journal(spark: SparkSession, folder: Location) -> VersionedTable:
    """Return the table of latest journal line versions across all ledgers. A ledger may add columns at any time."""
    return VersionedTable(spark, f"{folder}/lines", LINE_KEY, "synced_at")


def sales_correction_upsert(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: Location | None = None,
    since: DateLike | None = None,
    cutoffs: Sequence[DateLike] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert sales loads into the table in ``output``, and return the current sale lines.

    Args:
        since: the first load date to upsert. A nightly run passes the date of its previous run; overlap is safe.
        cutoffs: the boundary dates between batches.
    """
    current_sales = CurrentSales(
        spark, resolve_output_folder(spark, output, "current-sales")
    )
    for batch_df in split_into_batches(
        Warehouse(spark, source).sales, "loaded_at", cutoffs, since
    ):
        current_sales.merge(batch_df)
    return current_sales.lines.read()


def journal_sync_upsert(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: Location | None = None,
    ledgers: Sequence[str] = LEDGERS,
    since: DateLike | None = None,
    cutoffs: Sequence[DateLike] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert the synced lines of all ledgers into the table in ``output``, and return the current journal lines.

    Args:
        since: the first sync date to upsert. A nightly run passes the date of its previous run; overlap is safe.
        cutoffs: the boundary dates between batches.
    """
    journal_table = current_journal(
        spark, resolve_output_folder(spark, output, "current-journal")
    )
    for batch_df in split_into_batches(
        union_ledgers(read_ledgers(spark, source, ledgers)), "synced_at", cutoffs, since
    ):
        journal_table.append(batch_df)
    return journal_table.read()
