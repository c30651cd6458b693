"""Audits of the nightly loads: duplicates, late-arriving rows and key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.functions.arguments import (
    DateLike,
    resolve_as_of_date,
    validate_integer,
)
from clinicmart.functions.money import line_sale, to_money, safe_divide, total
from clinicmart.functions.text import quoted
from clinicmart.operators.joins import lookup_join, materialize_summary
from clinicmart.operators.versions import add_max_version
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import SALE_KEY, Warehouse

# A sale normally arrives in the next nightly load.
_ON_TIME_DAYS = 1

# Pre-merge the per-partition sketches into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def repeated_sale_ids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return sale IDs found on multiple rows, with counts that distinguish duplicates, reloads and ID collisions.

    Duplicates inflate totals, and an ID collision pulls other customers' lines into the follow-up list.
    """
    sales = Warehouse(spark, source).sales.filter(F.col("sale_id").isNotNull())
    repeated_ids = materialize_summary(
        sales.groupBy("sale_id").count().filter(F.col("count") > 1).select("sale_id")
    )
    return (
        lookup_join(sales, repeated_ids, "sale_id", "left_semi")
        .groupBy(*map(quoted, sales.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy("sale_id")
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("loaded_at").alias("loads"),
            F.count_distinct("visit_id").alias("visits"),
            F.count_distinct("customer_tk").alias("customers"),
        )
    )


def revenue_overstatement(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure how much duplicates and superseded loads inflate each clinic's monthly revenue on the dashboard.

    The extracts count every row. The corrected figures use only the latest load of each sale and deduplicate identical
    rows. Rows with a null sale ID cannot be matched to a reload and count in both.
    """
    warehouse = Warehouse(spark, source)
    has_sale_id = F.col("sale_id").isNotNull()
    is_singleton = (~has_sale_id | F.col("_newest").isNull()).alias("alone")
    # Limit full-row deduplication to the latest rows of the few sales that have multiple rows.
    row_struct = F.struct(*map(quoted, warehouse.sales.columns))
    latest_row = F.when(
        has_sale_id & (F.col("loaded_at") == F.col("_newest")), row_struct
    )
    grouped_sales = (
        add_max_version(warehouse.sales, SALE_KEY, "loaded_at")
        .groupBy(
            "clinic_tk", "invoice_date_tk", is_singleton, latest_row.alias("latest")
        )
        .agg(
            F.count("*").alias("lines"),
            F.sum(line_sale()).alias("billed"),
            F.max(line_sale()).alias("billed_once"),
        )
    )

    def deduplicate_metric(total_col: str, row_value: Column) -> Column:
        return (
            F.when(F.col("alone"), F.col(total_col))
            .when(F.col("latest").isNotNull(), row_value)
            .otherwise(0)
        )

    return (
        warehouse.attach(
            grouped_sales,
            "invoice_date_tk",
            F.trunc("date_field", "month").alias("month_start"),
        )
        .groupBy("clinic_tk", "month_start")
        .agg(
            F.sum("lines").alias("reported_lines"),
            F.sum(deduplicate_metric("lines", F.lit(1))).alias("corrected_lines"),
            total("billed").alias("reported_revenue"),
            total(deduplicate_metric("billed", F.col("billed_once"))).alias(
                "corrected_revenue"
            ),
        )
        .withColumn(
            "overstatement",
            to_money(F.col("reported_revenue") - F.col("corrected_revenue")),
        )
    )


def late_arrival_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Profile each clinic's delay from sale to load, in days, to size the lookback window of a refresh.

    The 99th percentile is exact. It is read from a histogram of delays, which has at most one row per calendar day.
    """
    delay, line_count = F.col("delay"), F.col("count")
    window = Window.partitionBy("clinic_tk")
    reaches_p99 = 100 * F.sum(line_count).over(window.orderBy(delay)) >= 99 * F.sum(
        line_count
    ).over(window)
    return (
        Warehouse(spark, source)
        .dated_lines()
        .groupBy(
            "clinic_tk",
            F.datediff(F.col("loaded_at").cast("date"), "invoice_date").alias("delay"),
        )
        .count()
        .withColumn("covers_99_percent", reaches_p99)
        .groupBy("clinic_tk")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(F.when(delay < 0, line_count).otherwise(0)).alias("postdated_lines"),
            F.sum(F.when(delay > _ON_TIME_DAYS, line_count).otherwise(0)).alias(
                "late_lines"
            ),
            F.min(F.when(F.col("covers_99_percent"), delay)).alias("p99_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def clinic_load_gaps(
    spark: SparkSession,
    source: SourceLike,
    *,
    missing_visits: int = 10,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Find date ranges in which a normally busy clinic has no sales.

    A missing load makes the clinic's customers look lapsed. Expected visits for each day in a gap are the clinic's
    average for that weekday since its first sale, so a weekday on which it is always closed contributes zero. A gap
    is reported if its expected visits reach ``missing_visits``. A gap that ends on the as-of date is ongoing.
    """
    warehouse = Warehouse(spark, source)
    as_of_date = resolve_as_of_date(as_of)
    sale_date = F.col("invoice_date")
    day = F.col("day")
    next_sale_date = F.lead(sale_date).over(
        Window.partitionBy("clinic_tk").orderBy(sale_date)
    )
    gap_end = F.coalesce(F.date_sub(next_sale_date, 1), F.lit(as_of_date))
    window = Window.partitionBy("clinic_tk", F.dayofweek(day))
    avg_visits = safe_divide(
        F.sum(F.when(day == sale_date, F.col("visits"))).over(window),
        F.count("*").over(window),
    )
    return (
        warehouse.with_known(
            warehouse.lines().filter(sale_date <= as_of_date), "clinic_tk"
        )
        .groupBy("clinic_tk", sale_date)
        .agg(F.count_distinct("visit_id").alias("visits"))
        .withColumn("gap_end", gap_end)
        .withColumn("day", F.explode(F.sequence(sale_date, "gap_end")))
        .withColumn("usual", avg_visits)
        .filter(day > sale_date)
        .groupBy("clinic_tk", F.date_add(sale_date, 1).alias("gap_start"), "gap_end")
        .agg(
            F.count("*").cast("int").alias("silent_days"),
            F.round(F.sum("usual"), 6).alias("expected_visits"),
        )
        .filter(
            F.col("expected_visits")
            >= validate_integer(missing_visits, "missing_visits", minimum=1)
        )
    )


def approx_heavy_keys(
    spark: SparkSession,
    source: SourceLike,
    *,
    columns: Sequence[str] = ("customer_tk", "patient_tk", "product_tk"),
    share: float = 0.002,
) -> DataFrame:
    """Find skewed keys in the sale lines, such as shared accounts, placeholder patients and high-volume products.

    A single pass builds a fixed-size frequent-items sketch per column, without shuffling keys. Every value on at least
    ``share`` of the rows is reported, and none below ``share / 2``. The error is under ``share / 4`` of the row count.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must lie from 0.0001 to 1, got {share!r}")
    share_threshold = 0.75 * share
    top_k = F.lit(math.ceil(2 / share) + 1)
    max_tracked = F.lit(math.ceil(12 / share))

    partial_sketches = (
        Warehouse(spark, source)
        .sales.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("rows"),
            *(
                F.call_function(
                    "approx_top_k_accumulate", F.col(name), max_tracked
                ).alias(name)
                for name in columns
            ),
        )
    )
    merged_sketches = (
        partial_sketches.unpivot("rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.call_function("approx_top_k_combine", F.col("sketch")).alias("sketch"),
        )
    )
    return (
        merged_sketches.select(
            "*",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= share_threshold * F.col("rows"))
        )
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("rows_estimate"),
        )
    )
