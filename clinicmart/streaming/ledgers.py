"""Streaming job that maintains account balances from journal lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.functions.money import total
from clinicmart.operators.columns import stack
from clinicmart.operators.versions import get_latest_versions
from clinicmart.plans.refresh.upserts import current_journal
from clinicmart.storage.scratch import Location
from clinicmart.storage.tables import StoredTable
from clinicmart.streaming.job import StreamingJob, is_batch_pending

_ACCOUNT_KEY = ("ledger", "account_code")


class JournalBalancesStream(StreamingJob):
    """Maintains account balances from a stream of journal lines that have a ``ledger`` column.

    Each batch subtracts the stored versions of its lines from the balances and adds their latest versions. A line
    re-synced under another account therefore moves to that account, and a stale version has no effect.
    """

    def __init__(self, spark: SparkSession, base_dir: Location):
        super().__init__(base_dir, current_journal(spark, base_dir))
        self.balances = StoredTable(spark, f"{base_dir}/balances")

    def update(self, batch_df: DataFrame, progress: dict) -> None:
        if is_batch_pending(self.balances, progress["batch_id"]):
            existing_df = (
                self.table.read_records(batch_df, "journal_line_id")
                if self.table.exists
                else batch_df.limit(0)
            )
            latest_df = get_latest_versions(
                stack([existing_df, batch_df]), self.table.key, self.table.version
            )
            deltas_df = _compute_balance_deltas(latest_df, +1).union(
                _compute_balance_deltas(existing_df, -1)
            )
            balances_df = (
                (
                    self.balances.read().union(deltas_df)
                    if self.balances.exists
                    else deltas_df
                )
                .groupBy(*_ACCOUNT_KEY)
                .agg(
                    F.sum("line_count").alias("line_count"),
                    total("balance").alias("balance"),
                )
                .filter(F.col("line_count") > 0)
            )
            self.balances.replace(balances_df, **progress)
        self.table.append(batch_df, **progress)

    def result(self) -> DataFrame:
        return self.balances.read()


def _compute_balance_deltas(lines_df: DataFrame, sign: int) -> DataFrame:
    return lines_df.select(
        *_ACCOUNT_KEY,
        F.lit(sign).alias("line_count"),
        (F.col("amount") * sign).alias("balance"),
    )
