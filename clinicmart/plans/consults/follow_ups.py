"""Follow-up consults: those that occur soon after a previous consult."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.defaults import FOLLOW_UP_DAYS
from clinicmart.functions.arguments import validate_integer
from clinicmart.functions.dates import explode_range
from clinicmart.functions.money import safe_divide
from clinicmart.operators.columns import stack
from clinicmart.operators.sequences import (
    customer_day_window,
    compute_days_since,
    follow_up_lines,
    add_line_gaps,
    count_daily_sale_lines,
    compute_min_gap_per_sale,
)
from clinicmart.sources.base import SourceLike
from clinicmart.sources.views import sales_view
from clinicmart.sources.warehouse import Warehouse


def follow_up_consults(
    spark: SparkSession, source: SourceLike, *, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Return the enriched consult lines of sales within ``days`` days of the customer's previous consult line."""
    warehouse = Warehouse(spark, source)
    product_lines = warehouse.attach(warehouse.lines(), "product_tk", "product_name")
    return sales_view(warehouse, follow_up_lines(product_lines, days))


def consult_gaps(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each consult line with the number of days since the same customer's previous one."""
    return add_line_gaps(Warehouse(spark, source).consult_lines())


def clinician_follow_up_rate(
    spark: SparkSession, source: SourceLike, *, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Compute the share of consults followed by another within ``days`` days, per clinician and year.

    A consult is one clinician seeing one customer on one day. The follow-up may be billed by anyone, on a later day.
    """
    warehouse = Warehouse(spark, source)
    consults = warehouse.attach(warehouse.consult_lines(), "user_tk", "clinician")
    days_to_next = F.datediff(
        F.lead("invoice_date").over(customer_day_window()), "invoice_date"
    )
    clinician_counts = (
        consults.groupBy("customer_tk", "invoice_date")
        # The set size is bounded by the staff dimension, since only keys found there are clinicians.
        .agg(
            F.collect_set(F.when(F.col("clinician") == 1, F.col("user_tk"))).alias(
                "clinicians"
            )
        )
        .withColumn("followed", days_to_next <= validate_integer(days, "days"))
        .withColumn("user_tk", F.explode("clinicians"))
        .groupBy("user_tk", F.year("invoice_date").alias("consult_year"))
        .agg(
            F.count("*").alias("consults"), F.count_if("followed").alias("followed_up")
        )
    )
    return clinician_counts.join(
        warehouse.dimension("user_tk", "user_name"), "user_tk"
    ).select(
        "user_tk",
        "consult_year",
        "user_name",
        "consults",
        "followed_up",
        safe_divide("followed_up", "consults").alias("follow_up_rate"),
    )


def follow_up_threshold_sweep(
    spark: SparkSession, source: SourceLike, *, max_days: int = 60
) -> DataFrame:
    """Count follow-up lines and dental visits for each threshold from 0 to ``max_days`` days.

    To avoid recomputing per threshold, each sale and visit is counted once, at the smallest threshold it satisfies,
    and the counts are then summed cumulatively.
    """
    validate_integer(max_days, "max_days")
    warehouse = Warehouse(spark, source)
    is_consult = F.col("is_consult")
    is_dental = F.col("is_dental")
    lines = warehouse.categorized(warehouse.lines()).filter(is_consult | is_dental)
    daily_counts = count_daily_sale_lines(lines, "clinic_tk", "is_consult", "is_dental")

    sales = compute_min_gap_per_sale(daily_counts.filter(is_consult)).withColumnRenamed(
        "lines", "follow_up_lines"
    )
    visits = compute_days_since(daily_counts, is_consult, is_dental).withColumn(
        "dental_visits", F.lit(1)
    )
    # A placeholder row with a gap of 0 ensures every threshold appears, without affecting the counts.
    placeholder_row = spark.range(1, numPartitions=1).select(F.lit(0).alias("gap_days"))
    agg_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("follow_up_lines", "dental_visits")
    ]
    return (
        stack([sales, visits, placeholder_row])
        .groupBy("gap_days")
        .agg(*agg_exprs)
        .withColumn("days_threshold", explode_range(F.col("gap_days"), max_days))
        .groupBy("days_threshold")
        .agg(*agg_exprs)
    )
