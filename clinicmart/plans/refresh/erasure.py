"""Erase customer PII from the published datasets while preserving all rows and measures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.operators.columns import stack
from clinicmart.operators.joins import sparse_lookup_join
from clinicmart.plans.refresh.full import DATASET_COMPRESSION, DATASETS
from clinicmart.session import run_concurrently
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.releases import (
    get_current_release,
    new_release,
    invalidate_other_releases,
)
from clinicmart.storage.scratch import Location, materialize, scratch_scope

PII_COLUMNS = ("customer_id", "name", "remarks", "patient_id")


class IncompleteErasureError(RuntimeError):
    """Raised when the current release is redacted, but ``folders`` left by other runs may still contain the PII."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"the current release is erased; to finish, remove these older ones: {', '.join(folders)}"
        )
        self.folders = folders


def erase_closed_accounts(
    spark: SparkSession, source: SourceLike, output: Location
) -> DataFrame:
    """Erase the PII of closed accounts from the published datasets, and return a summary of the remaining PII.

    Releases from earlier runs are never deleted. If any exist, the job raises an error that lists them.
    """
    erase_customers(
        spark, output, Warehouse(spark, source).customers.filter(F.col("active") == 0)
    )
    return summarize_stored_pii(spark, output)


def erase_customers(
    spark: SparkSession, output: Location, customers_df: DataFrame
) -> None:
    """Republish the datasets in ``output`` with the given customers' IDs, names, remarks and patient IDs set to null.

    All datasets are published atomically, so an interrupted erasure is safe to rerun. If no PII is left to erase,
    nothing is rewritten. Earlier releases created by this run are then deleted. A later refresh publishes whatever
    the warehouse contains, so the PII must be erased there too.

    Args:
        customers_df: any number of rows with a ``customer_tk``. Null, duplicate and unknown keys are ignored.

    Raises:
        IncompleteErasureError: if releases from other runs remain, which only their owner may delete.
    """
    release = get_current_release(spark, output)
    datasets = _read_datasets(spark, release)
    with scratch_scope():
        keys_df = materialize(
            customers_df.select("customer_tk").dropna().distinct(), "erased"
        )
        if any(_contains_pii(df, keys_df) for df in datasets.values()):
            with new_release(spark, output, successor_of=release) as release:
                # Build the plans in this thread so the scratch scope also cleans up the filters built from the keys.
                redacted_datasets = {
                    name: redact_pii(df, keys_df) for name, df in datasets.items()
                }

                def write_redacted_dataset(name: str) -> None:
                    redacted_datasets[name].write.parquet(
                        f"{release}/{name}", compression=DATASET_COMPRESSION
                    )

                run_concurrently(spark, write_redacted_dataset, datasets)
    if remaining_releases := invalidate_other_releases(spark, output, release):
        raise IncompleteErasureError(remaining_releases)


def redact_pii(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Set the PII columns to null for the customers in ``keys_df``, whose ``customer_tk`` values must be distinct."""
    pii_columns = _get_pii_columns(df)
    if not pii_columns:
        return df
    flagged_df = sparse_lookup_join(
        df, keys_df.withColumn("_erased", F.lit(True)), "customer_tk"
    )
    redacted_columns = {
        name: F.when(F.col("_erased").isNull(), F.col(name)) for name in pii_columns
    }
    return flagged_df.withColumns(redacted_columns).drop("_erased")


def summarize_stored_pii(spark: SparkSession, output: Location) -> DataFrame:
    """Return each customer's stored ID, name and row count for every published dataset with PII columns.

    ``patient_id_rows`` counts the rows with a non-null ``patient_id``. Rows without a customer form one group.
    """

    def summarize_dataset(dataset: str, df: DataFrame) -> DataFrame:
        def get_column_or_null(name: str) -> Column:
            return (
                (F.col(name) if name in df.columns else F.lit(None))
                .cast("string")
                .alias(name)
            )

        grouped = df.groupBy(
            F.lit(dataset).alias("dataset"),
            "customer_tk",
            get_column_or_null("customer_id"),
            get_column_or_null("name"),
        )
        return grouped.agg(
            F.count("*").alias("row_count"),
            F.count(get_column_or_null("patient_id")).alias("patient_id_rows"),
        )

    datasets = _read_datasets(spark, get_current_release(spark, output))
    return stack(
        [
            summarize_dataset(name, df)
            for name, df in datasets.items()
            if _get_pii_columns(df)
        ]
    )


def _read_datasets(spark: SparkSession, release: str) -> dict[str, DataFrame]:
    return run_concurrently(
        spark, lambda name: spark.read.parquet(f"{release}/{name}"), DATASETS
    )


def _get_pii_columns(df: DataFrame) -> list[str]:
    return (
        [name for name in PII_COLUMNS if name in df.columns]
        if "customer_tk" in df.columns
        else []
    )


def _contains_pii(df: DataFrame, keys_df: DataFrame) -> bool:
    pii_columns = _get_pii_columns(df)
    if not pii_columns:
        return False
    customers_with_pii_df = df.dropna(how="all", subset=pii_columns).select(
        "customer_tk"
    )
    return not sparse_lookup_join(
        customers_with_pii_df, keys_df, "customer_tk", "left_semi"
    ).isEmpty()
