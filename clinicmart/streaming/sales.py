"""Streaming jobs for sales enrichment and daily revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.functions.money import revenue, total
from clinicmart.plans.refresh.batches import to_timestamp_literal
from clinicmart.plans.refresh.incremental import enriched_sales_table
from clinicmart.sources.views import sales_view
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import Location
from clinicmart.storage.tables import StoredTable, partition_by_period
from clinicmart.streaming.job import StreamingJob, is_batch_pending


class EnrichedSalesStream(StreamingJob):
    """Enriches sale lines as they arrive and appends them to the dashboard's sales table."""

    def __init__(self, warehouse: Warehouse, base_dir: Location):
        super().__init__(
            base_dir, enriched_sales_table(warehouse.spark, f"{base_dir}/sales")
        )
        self.warehouse = warehouse

    def update(self, batch_df: DataFrame, progress: dict) -> None:
        enriched_df = sales_view(
            self.warehouse.replacing(f_sales=batch_df), arrange=self.table.gather
        )
        self.table.append(enriched_df, gathered=True, **progress)


class DailyRevenueStream(StreamingJob):
    """Maintains daily revenue per clinic, deduplicating redelivered rows.

    A duplicate has the same ``loaded_at`` as its original. Processed rows are therefore partitioned by load time, and
    a batch is compared only with those in its ``loaded_at`` range. For a new load, there are none.
    """

    def __init__(self, warehouse: Warehouse, base_dir: Location):
        super().__init__(base_dir, StoredTable(warehouse.spark, f"{base_dir}/totals"))
        self.warehouse = warehouse
        self.counted = StoredTable(
            warehouse.spark,
            f"{base_dir}/counted",
            partition_by_period("quarter", "loaded_at", "quarter"),
        )

    def update(self, batch_df: DataFrame, progress: dict) -> None:
        if is_batch_pending(self.counted, progress["batch_id"]):
            self.counted.append(self._not_yet_counted(batch_df), **progress)
        _, new_lines_df = self.counted.last_change()

        group_keys = ("clinic_tk", "invoice_date")
        daily_revenue_df = (
            self.warehouse.replacing(f_sales=new_lines_df)
            .lines()
            .groupBy(*group_keys)
            .agg(F.count("*").alias("line_count"), revenue().alias("revenue"))
        )
        agg_exprs = F.sum("line_count").alias("line_count"), total("revenue").alias(
            "revenue"
        )
        self.table.merge(
            daily_revenue_df,
            lambda df: df.groupBy(*group_keys).agg(*agg_exprs),
            **progress,
        )

    def _not_yet_counted(self, batch_df: DataFrame) -> DataFrame:
        if not self.counted.exists:
            return batch_df.distinct()
        quarters, min_loaded_at, max_loaded_at = batch_df.agg(
            F.collect_set(self.counted.part),
            F.min("loaded_at").cast("string"),
            F.max("loaded_at").cast("string"),
        ).first()
        if not quarters:
            return batch_df
        existing_df = self.counted.read(quarters).filter(
            F.col("loaded_at").between(
                to_timestamp_literal(min_loaded_at), to_timestamp_literal(max_loaded_at)
            )
        )
        return (
            batch_df.withColumn("_is_new", F.lit(True))
            .unionByName(existing_df.withColumn("_is_new", F.lit(False)))
            .groupBy(*batch_df.columns)
            .agg(F.bool_and("_is_new").alias("_is_new"))
            .filter(F.col("_is_new"))
            .drop("_is_new")
        )
