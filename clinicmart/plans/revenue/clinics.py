"""Clinic sales performance over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.functions.arguments import DateLike, resolve_as_of_date
from clinicmart.functions.dates import (
    days_in_month,
    explode_range,
    date_to_month_index,
    month_end_date,
    month_end,
    month_index,
    month_start,
)
from clinicmart.functions.money import (
    line_cost,
    line_sale,
    to_money,
    safe_divide,
    revenue,
    total,
)
from clinicmart.operators.columns import stack
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

_DRILL_DOWN_COLUMNS = {
    "year": "sale_year",
    "practice": "practice_tk",
    "clinic": "clinic_tk",
}


def _read_clinic_lines(spark: SparkSession, source: SourceLike) -> DataFrame:
    return Warehouse(spark, source).dated_lines().filter(F.col("clinic_tk").isNotNull())


def fill_missing_months(monthly_metrics: DataFrame, final_month: Column) -> DataFrame:
    """Add each clinic's missing months up to ``final_month``, with all metrics set to 0."""
    month = F.col("month_index")
    gap_last_month = (
        F.lead(month).over(Window.partitionBy("clinic_tk").orderBy(month)) - 1
    )
    metrics = [
        name
        for name in monthly_metrics.columns
        if name not in ("clinic_tk", "month_index")
    ]
    return (
        monthly_metrics.withColumn("last", F.coalesce(gap_last_month, final_month))
        .withColumn("each", explode_range(month, F.col("last")))
        .withColumns(
            {
                name: F.when(F.col("each") == month, F.col(name)).otherwise(0)
                for name in metrics
            }
        )
        .select("clinic_tk", F.col("each").alias("month_index"), *metrics)
    )


def sales_month_calendar(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each clinic's monthly trading days and sales line counts, zero-filling months without data."""
    monthly_counts = (
        _read_clinic_lines(spark, source)
        .groupBy("clinic_tk", month_index("invoice_date").alias("month_index"))
        .agg(
            F.count_distinct("invoice_date").cast("int").alias("trading_days"),
            F.count("*").alias("line_count"),
        )
    )
    first_day = month_start("month_index")
    return fill_missing_months(monthly_counts, F.col("month_index")).select(
        "clinic_tk",
        first_day.alias("month_start"),
        month_end("month_index").alias("month_end"),
        days_in_month(F.year(first_day), F.month(first_day)).alias("days_in_month"),
        "trading_days",
        "line_count",
    )


def clinic_monthly_performance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each clinic's monthly visits, customers, revenue and margin, plus consult and dental revenue.

    Lines with a null clinic or date form their own groups, so totals reconcile with the warehouse. Sums and distinct
    counts are aggregated separately; otherwise Spark would expand every line, with all its amounts, once per count.
    """
    warehouse = Warehouse(spark, source)
    group_keys = ("clinic_tk", "month_start")
    lines = warehouse.lines().withColumn(
        "month_start", F.trunc("invoice_date", "month")
    )
    distinct_counts = lines.groupBy(*group_keys).agg(
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("customer_tk").alias("customers"),
    )
    sums = (
        warehouse.categorized(lines)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("line_count"),
            revenue().alias("revenue"),
            total(line_sale() - line_cost()).alias("margin"),
            revenue(F.col("is_consult")).alias("consult_revenue"),
            revenue(F.col("is_dental")).alias("dental_revenue"),
        )
    )
    metrics = (
        "line_count",
        "visits",
        "customers",
        "revenue",
        "margin",
        "consult_revenue",
        "dental_revenue",
    )
    return (
        stack([distinct_counts, sums])
        .groupBy(*group_keys)
        .agg(*(F.max(name).alias(name) for name in metrics))
        .join(warehouse.dimension("clinic_tk", "clinic_name"), "clinic_tk", "left")
        .select(*group_keys, "clinic_name", *metrics)
    )


def revenue_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Roll up revenue and distinct customers at the grand total, year, practice and clinic levels.

    ``level`` distinguishes subtotals from groups with a null key. Lines are pre-aggregated per customer, so only those
    aggregates are expanded across the four levels.
    """
    level = F.lit("total")
    for level_name, key in _DRILL_DOWN_COLUMNS.items():
        level = F.when(F.grouping(key) == 0, level_name).otherwise(level)
    group_keys = list(_DRILL_DOWN_COLUMNS.values())
    return (
        Warehouse(spark, source)
        .lines()
        .withColumn("sale_year", F.year("invoice_date"))
        .groupBy(*group_keys, "customer_tk")
        .agg(F.count("*").alias("lines"), revenue().alias("billed"))
        .rollup(*group_keys)
        .agg(
            level.alias("level"),
            F.sum("lines").alias("line_count"),
            F.count_distinct("customer_tk").alias("customers"),
            total("billed").alias("revenue"),
        )
        .select("level", *group_keys, "line_count", "customers", "revenue")
    )


def revenue_year_over_year(
    spark: SparkSession, source: SourceLike, *, as_of: DateLike | None = None
) -> DataFrame:
    """Compare each clinic's monthly revenue with the prior year, including growth and the trailing 12-month total."""
    final_month = date_to_month_index(resolve_as_of_date(as_of))
    monthly_revenue = (
        _read_clinic_lines(spark, source)
        .filter(F.col("invoice_date") <= month_end_date(final_month))
        .groupBy("clinic_tk", month_index("invoice_date").alias("month_index"))
        .agg(revenue().alias("revenue"))
    )
    clinic_window = Window.partitionBy("clinic_tk").orderBy("month_index")
    prior_revenue = F.col("prior_year_revenue")
    return (
        fill_missing_months(monthly_revenue, F.lit(final_month))
        .select(
            "clinic_tk",
            month_start("month_index").alias("month_start"),
            "revenue",
            to_money(F.lag("revenue", 12).over(clinic_window)).alias(
                "prior_year_revenue"
            ),
            to_money(F.sum("revenue").over(clinic_window.rowsBetween(-11, 0))).alias(
                "trailing_revenue"
            ),
        )
        .withColumn(
            "growth",
            F.when(
                prior_revenue > 0,
                safe_divide(F.col("revenue") - prior_revenue, prior_revenue),
            ),
        )
    )


def approx_visit_value_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the median and upper percentiles of revenue per visit, by clinic and year.

    Each estimate is an observed visit value. A bounded-size sketch avoids sorting entire groups.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        _read_clinic_lines(spark, source)
        .filter(F.col("visit_id").isNotNull())
        .groupBy("clinic_tk", F.year("invoice_date").alias("sale_year"), "visit_id")
        .agg(revenue().alias("value"))
        .groupBy("clinic_tk", "sale_year")
        .agg(F.count("*").alias("visits"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )
