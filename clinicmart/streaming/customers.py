"""Streaming jobs that track active and lapsed customers."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.defaults import ACTIVE_START_YEAR, LAPSE_MONTHS, LOOK_BACK_MONTHS
from clinicmart.functions.arguments import (
    DateLike,
    resolve_as_of_date,
    validate_integer,
)
from clinicmart.functions.dates import month_index, month_start
from clinicmart.functions.money import revenue, total
from clinicmart.operators.retention import has_purchase_within, get_reporting_months
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import Location
from clinicmart.storage.tables import StoredTable, partition_by_period
from clinicmart.storage.versioned import VersionedTable
from clinicmart.streaming.job import StreamingJob
from clinicmart.streaming.timelines import (
    append_line_counts,
    read_qualifying_line_counts,
)


class ActiveCustomersStream(StreamingJob):
    """Maintains monthly active customers, including subsequent months affected by a late-arriving sale.

    All months are stored, so ``start_year`` and ``as_of`` only filter the result and may change between runs.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        base_dir: Location,
        start_year: int = ACTIVE_START_YEAR,
        months: int = LOOK_BACK_MONTHS,
        as_of: DateLike | None = None,
    ):
        self.warehouse = warehouse
        self.months = validate_integer(months, "months")
        self.start_year, self.as_of = start_year, as_of
        table = StoredTable(
            warehouse.spark,
            f"{base_dir}/months",
            partition_by_period("quarter", "month_start", "quarter"),
        )
        super().__init__(base_dir, table, months=self.months)

    def update(self, batch_df: DataFrame, progress: dict) -> None:
        counts_df = (
            self.warehouse.replacing(f_sales=batch_df)
            .attendance()
            .groupBy("customer_tk", month_start("month_index").alias("month_start"))
            .agg(F.sum("line_count").alias("line_count"))
        )
        active_line_count = F.when(
            has_purchase_within(self.months, month_index("month_start")),
            F.col("line_count"),
        ).otherwise(0)
        append_line_counts(
            self.table,
            counts_df,
            math.ceil(self.months / 3),
            active_line_count,
            progress,
        )

    def result(self) -> DataFrame:
        in_reporting_period = get_reporting_months(
            self.start_year, self.as_of
        ).contains(month_index("month_start"))
        return read_qualifying_line_counts(self.table, "line_count").filter(
            in_reporting_period
        )


class LapseWatchStream(StreamingJob):
    """Maintains one status row per customer: first and last purchase dates, revenue, and lapse status.

    The state is three values per customer regardless of how late a sale arrives, so a native streaming aggregation
    holds it and emits the updated customers. Sales dated after the as-of month are aggregated separately by month.
    Without ``as_of``, the job uses the current date and includes those sales once their month begins.
    """

    output_mode = "update"

    def __init__(
        self, warehouse: Warehouse, base_dir: Location, as_of: DateLike | None = None
    ):
        self.warehouse, self.as_of = warehouse, as_of
        table = VersionedTable(
            warehouse.spark,
            f"{base_dir}/status",
            ("customer_tk", "postdated_to"),
            "batch_id",
        )
        super().__init__(
            base_dir,
            table,
            as_of="today" if as_of is None else str(resolve_as_of_date(as_of)),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        invoice_month = F.trunc("invoice_date", "month")
        return (
            self.warehouse.replacing(f_sales=stream_df)
            .customer_lines()
            .groupBy(
                "customer_tk",
                F.when(
                    invoice_month > resolve_as_of_date(self.as_of), invoice_month
                ).alias("postdated_to"),
            )
            .agg(
                F.min("invoice_date").alias("first_date"),
                F.max("invoice_date").alias("last_date"),
                revenue().alias("revenue"),
            )
        )

    def update(self, batch_df: DataFrame, progress: dict) -> None:
        self.table.append(
            batch_df.withColumn("batch_id", F.lit(progress["batch_id"]).cast("long")),
            **progress,
        )

    def result(self) -> DataFrame:
        """Return customer statuses. ``lapsed`` is computed at read time because it can change without new sales."""
        as_of_date = F.lit(resolve_as_of_date(self.as_of))
        return (
            self.table.read()
            .filter(F.coalesce("postdated_to", as_of_date) <= as_of_date)
            .groupBy("customer_tk")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                total("revenue").alias("revenue"),
            )
            .withColumn(
                "lapsed",
                month_index(as_of_date) - month_index("last_date") >= LAPSE_MONTHS,
            )
        )
