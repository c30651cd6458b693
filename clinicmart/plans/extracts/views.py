"""The dashboard's three extracts."""

from pyspark.sql import DataFrame, SparkSession

from clinicmart.functions.arguments import DateLike
from clinicmart.sources.base import SourceLike
from clinicmart.sources.views import roster_view, sales_view, visit_view
from clinicmart.sources.warehouse import Warehouse


def sales_enriched(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return every sale line with its practice, clinic, customer, product, calendar details and totals."""
    return sales_view(Warehouse(spark, source))


def customer_roster(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the open customer accounts with their registration date, home practice and home clinic."""
    return roster_view(Warehouse(spark, source))


def visit_lines(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return sale lines that match the customer, patient, staff, product, clinic, practice and date dimensions."""
    return visit_view(Warehouse(spark, source))


def visit_lines_in_date_range(
    spark: SparkSession,
    source: SourceLike,
    *,
    start: DateLike = "2023-07-01",
    end: DateLike = "2024-06-30"
) -> DataFrame:
    """Return the visit lines in a date range, such as a financial year."""
    return visit_view(Warehouse(spark, source).between(start, end))
