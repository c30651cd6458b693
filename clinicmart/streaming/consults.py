"""Streaming detection of follow-up consults and post-consult dental visits, with support for out-of-order data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.defaults import FOLLOW_UP_DAYS
from clinicmart.functions.arguments import validate_integer
from clinicmart.operators.filters import VISIT_KEY
from clinicmart.operators.retention import get_distinct_customers
from clinicmart.operators.sequences import (
    flag_category_visits,
    customer_day_window,
    compute_days_since,
)
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import Location
from clinicmart.storage.tables import StoredTable, partition_by_period
from clinicmart.streaming.job import StreamingJob, is_batch_pending
from clinicmart.streaming.timelines import (
    append_line_counts,
    read_qualifying_line_counts,
    get_nearby_quarter_partitions,
)


def _open_quarterly_table(warehouse: Warehouse, folder: str) -> StoredTable:
    return StoredTable(
        warehouse.spark,
        folder,
        partition_by_period("quarter", "invoice_date", "quarter"),
    )


def _max_quarter_boundaries(days: int) -> int:
    """Return an upper bound on the number of quarter boundaries that a span of ``days`` can cross."""
    return math.ceil(days / 90)


class FollowUpStream(StreamingJob):
    """Maintains follow-up consult counts per customer and day, even when the earlier consult arrives late.

    If the customer had an earlier consult within ``days``, all of a day's consult lines count as follow-ups.
    Otherwise, all but the first do.
    """

    def __init__(
        self, warehouse: Warehouse, folder: Location, days: int = FOLLOW_UP_DAYS
    ):
        self.warehouse = warehouse
        self.days = validate_integer(days, "days")
        super().__init__(
            folder,
            _open_quarterly_table(warehouse, f"{folder}/consult_days"),
            days=self.days,
        )

    def update(self, batch: DataFrame, progress: dict) -> None:
        daily_counts = (
            self.warehouse.replacing(f_sales=batch)
            .consult_lines()
            .groupBy("customer_tk", "invoice_date")
            .agg(F.count("*").alias("line_count"))
        )
        has_recent_consult = (
            F.datediff(
                "invoice_date", F.lag("invoice_date").over(customer_day_window())
            )
            <= self.days
        )
        follow_up_count = F.col("line_count") - F.when(has_recent_consult, 0).otherwise(
            1
        )
        append_line_counts(
            self.table,
            daily_counts,
            _max_quarter_boundaries(self.days),
            follow_up_count,
            progress,
        )

    def result(self) -> DataFrame:
        return read_qualifying_line_counts(self.table, "follow_up_lines")


class DentalAfterConsultStream(StreamingJob):
    """Emits each dental visit that follows a consult exactly once, as soon as both sales have arrived.

    Later data cannot disqualify a visit, so the result is append-only and can be consumed as a feed.
    """

    def __init__(
        self, warehouse: Warehouse, folder: Location, days: int = FOLLOW_UP_DAYS
    ):
        self.warehouse = warehouse
        self.days = validate_integer(days, "days")
        super().__init__(
            folder,
            _open_quarterly_table(warehouse, f"{folder}/reported"),
            days=self.days,
        )
        self.visits = _open_quarterly_table(warehouse, f"{folder}/visits")

    def update(self, batch: DataFrame, progress: dict) -> None:
        if is_batch_pending(self.visits, progress["batch_id"]):
            batch_warehouse = self.warehouse.replacing(f_sales=batch)
            lines = batch_warehouse.categorized(batch_warehouse.customer_lines())
            self.visits.append(
                flag_category_visits(lines, F.col("is_consult"), F.col("is_dental")),
                **progress,
            )
        _, new_visits = self.visits.last_change()

        quarter_margin = _max_quarter_boundaries(self.days)
        quarters = get_nearby_quarter_partitions(
            self.visits.parts_of(new_visits), quarter_margin, quarter_margin
        )
        candidates = self.visits.read(quarters).join(
            get_distinct_customers(new_visits), "customer_tk", "left_semi"
        )
        matched = (
            compute_days_since(candidates, F.col("first"), F.col("then"))
            .filter(F.col("gap_days") <= self.days)
            .select(*VISIT_KEY)
        )
        self.table.append(
            (
                matched.subtract(self.table.read(quarters))
                if self.table.exists
                else matched
            ),
            **progress,
        )
