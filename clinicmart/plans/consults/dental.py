"""Dental sales that follow a consult."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.defaults import FOLLOW_UP_DAYS
from clinicmart.functions.arguments import validate_integer
from clinicmart.functions.money import safe_divide, revenue, total
from clinicmart.operators.filters import VISIT_KEY
from clinicmart.operators.sequences import (
    customer_day_window,
    compute_days_since,
    compute_days_until,
)
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse


def _read_categorized_lines(spark: SparkSession, source: SourceLike) -> DataFrame:
    warehouse = Warehouse(spark, source)
    return warehouse.categorized(warehouse.customer_lines())


def dental_after_consult(
    spark: SparkSession, source: SourceLike, *, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Return dental visits within ``days`` days after a consult for the same customer, at any clinic."""
    gaps = compute_days_since(
        _read_categorized_lines(spark, source), F.col("is_consult"), F.col("is_dental")
    )
    return gaps.filter(F.col("gap_days") <= validate_integer(days, "days")).select(
        *VISIT_KEY
    )


def dental_conversion_by_clinic(
    spark: SparkSession, source: SourceLike, *, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Compute the dental conversion rate of consult visits and the mean days to convert, per clinic and month.

    The dental sale may be at any clinic, and one sale can convert several consults.
    """
    days_to_convert = F.when(
        F.col("gap_days") <= validate_integer(days, "days"), F.col("gap_days")
    )
    return (
        compute_days_until(
            _read_categorized_lines(spark, source),
            F.col("is_consult"),
            F.col("is_dental"),
        )
        .groupBy("clinic_tk", F.trunc("invoice_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("consult_visits"),
            F.count(days_to_convert).alias("converted"),
            safe_divide(F.count(days_to_convert), F.count("*")).alias(
                "conversion_rate"
            ),
            F.avg(days_to_convert).alias("mean_days"),
        )
    )


def dental_revenue_attribution(
    spark: SparkSession, source: SourceLike, *, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Attribute dental revenue, by year, to the staff member who billed the customer's latest preceding consult.

    Same-day ties go to the lowest ``user_tk``. Sales without a consult in the last ``days`` days are excluded.
    """
    is_consult = F.col("is_consult")
    is_dental = F.col("is_dental")
    customer_days = (
        _read_categorized_lines(spark, source)
        .filter(is_consult | is_dental)
        .groupBy("customer_tk", "invoice_date")
        .agg(
            F.bool_or(is_consult).alias("consulted"),
            F.min(F.when(is_consult, F.col("user_tk"))).alias("user_tk"),
            F.count_if(is_dental).alias("dental_lines"),
            revenue(is_dental).alias("revenue"),
        )
    )
    latest_consult = F.last(
        F.when(F.col("consulted"), F.struct("invoice_date", "user_tk")),
        ignorenulls=True,
    )
    return (
        customer_days.withColumn("consult", latest_consult.over(customer_day_window()))
        .filter(F.col("dental_lines") > 0)
        .filter(
            F.datediff("invoice_date", "consult.invoice_date")
            <= validate_integer(days, "days")
        )
        .groupBy(
            F.col("consult.user_tk").alias("user_tk"),
            F.year("invoice_date").alias("sale_year"),
        )
        .agg(
            F.sum("dental_lines").alias("dental_lines"),
            F.count_distinct("customer_tk").alias("customers"),
            total("revenue").alias("revenue"),
        )
    )
