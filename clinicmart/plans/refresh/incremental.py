"""Incrementally refresh stored datasets from newly loaded sales."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.defaults import LAPSE_MONTHS, LAPSE_START_YEAR, LOAD_CUTOFFS
from clinicmart.functions.arguments import DateLike, parse_date
from clinicmart.functions.dates import month_start
from clinicmart.functions.money import total
from clinicmart.functions.text import quoted
from clinicmart.operators.columns import stack
from clinicmart.operators.retention import (
    MonthRange,
    get_distinct_customers,
    get_lapse_anchors,
    compute_lapse_intervals,
    get_purchase_months,
)
from clinicmart.plans.refresh.batches import (
    filter_by_arrival_time,
    build_arrival_day_filter,
    normalize_cutoffs,
)
from clinicmart.sources.base import SourceLike
from clinicmart.sources.views import sales_view
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import Location, materialize, resolve_output_folder
from clinicmart.storage.tables import StoredTable, partition_by_period

_LAPSE_KEY = ["anchor_month", "customer_tk"]


def enriched_sales_table(spark: SparkSession, folder: Location) -> StoredTable:
    """Return the stored table of enriched sale lines, partitioned by invoice month."""
    return StoredTable(
        spark, folder, partition_by_period("month", "invoice_date", "invoice_month")
    )


class _NewLoads:
    """The sale ``lines`` for every load date on which the warehouse has more rows than the target table has ingested.

    Each clinic loads separately, so loads may become visible out of timestamp order, or in parts. A high-water mark
    would miss those rows, so the table checkpoints ``rows_per_day``, one row count per calendar day.
    """

    def __init__(
        self, warehouse: Warehouse, table: StoredTable, before: date | str | None
    ):
        loads_df = filter_by_arrival_time(
            warehouse.rows_per_load(), "loaded_at", before=before
        )
        source_counts = dict(
            loads_df.groupBy(F.col("loaded_at").cast("date").cast("string"))
            .sum("count")
            .collect()
        )
        ingested_counts = table.progress.get("rows_per_day", {})
        increased_counts = {
            day: count
            for day, count in source_counts.items()
            if count > ingested_counts.get(day, 0)
        }
        self.rows_per_day = {**ingested_counts, **increased_counts}
        self.lines = warehouse.sales_where(
            build_arrival_day_filter("loaded_at", increased_counts, source_counts)
        )
        self._begun = increased_counts.keys() & ingested_counts.keys()

    def not_in(self, table: StoredTable) -> DataFrame:
        """Return the sale lines that are not already in ``table``."""
        if not self._begun:
            return self.lines
        is_partial_day = build_arrival_day_filter(
            "loaded_at", self._begun, self.rows_per_day
        )
        existing_df = (
            table.read().filter(is_partial_day).select(*map(quoted, self.lines.columns))
        )
        return self.lines.filter(~is_partial_day).union(
            self.lines.filter(is_partial_day).exceptAll(existing_df)
        )


def append_new_sales(
    warehouse: Warehouse, table: StoredTable, loaded_before: DateLike | None = None
) -> None:
    """Enrich the sale lines that ``table`` has not yet ingested, and append them with the next ``run_no``.

    Loads may reach the warehouse in any order. A run whose cutoff the table has already passed is skipped, so that
    a restarted backfill keeps its run numbers.
    """
    cutoff = (
        None
        if loaded_before is None
        else str(parse_date(loaded_before, "loaded_before"))
    )
    high_water_mark = max(
        [table.progress.get("cutoff", ""), *table.progress.get("rows_per_day", ())]
    )
    if cutoff is not None and cutoff <= high_water_mark:
        return
    new_loads = _NewLoads(warehouse, table, cutoff)
    run_no = table.progress.get("run_no", 0) + 1
    enriched_df = sales_view(
        warehouse.replacing(f_sales=new_loads.not_in(table)), arrange=table.gather
    )
    enriched_df = enriched_df.withColumn("run_no", F.lit(run_no))
    table.append(
        enriched_df,
        gathered=True,
        run_no=run_no,
        cutoff=cutoff or high_water_mark,
        rows_per_day=new_loads.rows_per_day,
    )


def incremental_sales_refresh(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: Location | None = None,
    cutoffs: Sequence[DateLike] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh the enriched sales in ``output``, and return the totals per invoice month and run.

    There is one run for each cutoff that the table has not yet passed, and a final run for the remaining loads.
    Late-arriving lines are appended to their invoice month's partition, and no existing file is rewritten.
    """
    warehouse = Warehouse(spark, source)
    table = enriched_sales_table(spark, resolve_output_folder(spark, output, "sales"))
    for cutoff in (*normalize_cutoffs(cutoffs), None):
        append_new_sales(warehouse, table, cutoff)
    return (
        table.read()
        .groupBy(F.trunc("invoice_date", "month").alias("month_start"), "run_no")
        .agg(F.count("*").alias("line_count"), total("total_sale").alias("revenue"))
    )


def _find_lapsed_customers(months_df: DataFrame, anchors: MonthRange) -> DataFrame:
    """Return the lapsed customers per anchor month. Purchases over a year before the first anchor have no effect."""
    relevant_df = months_df.filter(
        F.col("month_index") >= anchors.first - LAPSE_MONTHS
    ).select("customer_tk", "month_index")
    return (
        compute_lapse_intervals(relevant_df.distinct())
        .withColumn("anchor", anchors.each_within(F.col("first"), F.col("last")))
        .select(month_start("anchor").alias("anchor_month"), "customer_tk")
    )


def _diff_lapses(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows present in only one of the two snapshots, labeled ``added`` or ``removed``."""
    return (
        stack(
            [old_df.withColumn("sign", F.lit(-1)), new_df.withColumn("sign", F.lit(1))]
        )
        .groupBy(*_LAPSE_KEY)
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") != 0)
        .select(
            *_LAPSE_KEY,
            F.when(F.col("sign") > 0, "added").otherwise("removed").alias("change"),
        )
    )


class LapseTable:
    """A stored table of lapsed customers per anchor month, with the purchase months it is derived from.

    Persisting the purchase months lets an update read only the sales loaded since the previous one. It then evaluates
    all customers at the new anchors, but recomputes existing anchors only for customers with new sales.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self.months = StoredTable(spark, f"{folder}/purchase_months")
        self.lapses = StoredTable(
            spark,
            f"{folder}/lapses",
            partition_by_period("quarter", "anchor_month", "anchor_quarter"),
        )

    def update(
        self,
        warehouse: Warehouse,
        as_of: DateLike | None,
        start_year: int = LAPSE_START_YEAR,
        loaded_before: DateLike | None = None,
    ) -> DataFrame:
        """Update the table to the ``as_of`` date, and return the rows that were ``added`` or ``removed``.

        Only quarterly partitions with changes are rewritten, so repeating an update leaves every file untouched.
        """
        anchors = get_lapse_anchors(start_year, as_of)
        progress = {
            "anchors": astuple(anchors),
            "run_no": self._record_purchases(warehouse, loaded_before),
        }
        if not self.lapses.exists:
            self.lapses.replace(
                _find_lapsed_customers(self.months.read(), anchors), **progress
            )
            return self.lapses.read().withColumn("change", F.lit("added"))

        changes_df = materialize(self._pending_changes(anchors), "lapse-changes")
        changed_partitions = self.lapses.parts_of(changes_df)
        unchanged_df = self.lapses.read(changed_partitions).join(
            changes_df, _LAPSE_KEY, "left_anti"
        )
        self.lapses.replace(
            unchanged_df.union(
                changes_df.filter(F.col("change") == "added").drop("change")
            ),
            changed_partitions,
            **progress,
        )
        return changes_df

    def _pending_changes(self, anchors: MonthRange) -> DataFrame:
        months_df = self.months.read()
        existing_df = self.lapses.read()
        previous_anchors = MonthRange(*self.lapses.progress["anchors"])
        if (
            not anchors.first
            == previous_anchors.first
            <= previous_anchors.last
            <= anchors.last
        ):
            return _diff_lapses(existing_df, _find_lapsed_customers(months_df, anchors))
        affected_customers_df = get_distinct_customers(
            months_df.filter(F.col("run_no") > self.lapses.progress["run_no"])
        )
        recomputed_lapses_df = _find_lapsed_customers(
            months_df.join(affected_customers_df, "customer_tk"), previous_anchors
        )
        new_lapses_df = _find_lapsed_customers(
            months_df, MonthRange(previous_anchors.last + 1, anchors.last)
        )
        return _diff_lapses(
            existing_df.join(affected_customers_df, "customer_tk"),
            recomputed_lapses_df.union(new_lapses_df),
        )

    def _record_purchases(
        self, warehouse: Warehouse, loaded_before: DateLike | None
    ) -> int:
        """Append the purchase months of newly loaded sales with the next run number, and return that number.

        A load date with new rows is reread in full. This is safe because purchase months are treated as a set.
        """
        cutoff = (
            None
            if loaded_before is None
            else parse_date(loaded_before, "loaded_before")
        )
        new_loads = _NewLoads(warehouse, self.months, cutoff)
        run_no = self.months.progress.get("run_no", 0) + 1
        months_df = get_purchase_months(
            warehouse.replacing(f_sales=new_loads.lines).customer_lines()
        )
        self.months.append(
            months_df.withColumn("run_no", F.lit(run_no)),
            rows_per_day=new_loads.rows_per_day,
            run_no=run_no,
        )
        return run_no


def incremental_lapse_refresh(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: Location | None = None,
    start_year: int = LAPSE_START_YEAR,
    baseline: DateLike = "2025-03-15",
    as_of: DateLike | None = None,
) -> DataFrame:
    """Incrementally refresh the lapsed customers table in ``output``, and return the changes.

    New months add rows, and late-arriving sales can add or remove rows for earlier months. If the table does not exist,
    it is first initialized as of the ``baseline`` date, from the rows loaded by then, as a snapshot to diff against.
    """
    warehouse = Warehouse(spark, source)
    table = LapseTable(spark, resolve_output_folder(spark, output, "lapses"))
    if not table.lapses.exists:
        baseline_date = parse_date(baseline, "baseline")
        table.update(
            warehouse,
            baseline_date,
            start_year,
            loaded_before=baseline_date + timedelta(days=1),
        )
    return table.update(warehouse, as_of, start_year)
