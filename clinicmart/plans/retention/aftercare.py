"""Measure how follow-ups and dental work correlate with customer retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.defaults import FOLLOW_UP_DAYS, LAPSE_MONTHS, LAPSE_START_YEAR
from clinicmart.functions.arguments import DateLike
from clinicmart.functions.dates import month_index, month_start
from clinicmart.operators.columns import stack
from clinicmart.operators.retention import customer_month_window, get_lapse_anchors
from clinicmart.operators.sequences import dental_visits_after_consult, follow_up_lines
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse

_AFTERCARE_FLAGS = ("had_follow_up", "had_dental")


def aftercare_retention(
    spark: SparkSession,
    source: SourceLike,
    *,
    days: int = FOLLOW_UP_DAYS,
    start_year: int = LAPSE_START_YEAR,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Count lapsed customers per anchor month, grouped by whether they had a follow-up or later dental work.

    Visit frequency is a confounder: frequent customers get more aftercare and also lapse less. ``expected_lapsed``
    controls for this by applying the lapse rate of all customers with the same number of visit days in the prior year.
    """
    warehouse = Warehouse(spark, source)
    anchors = get_lapse_anchors(start_year, as_of)
    product_lines_df = warehouse.attach(warehouse.lines(), "product_tk", "product_name")
    month = F.col("month_index")
    anchor = F.col("anchor")
    key_columns = ("customer_tk", month_index("invoice_date").alias("month_index"))
    event_dfs = [
        warehouse.lines().select(
            *key_columns, F.expr("shiftleft(1L, day(invoice_date))").alias("day_bit")
        ),
        follow_up_lines(product_lines_df, days).select(
            *key_columns, F.lit(True).alias("had_follow_up")
        ),
        dental_visits_after_consult(product_lines_df, days).select(
            *key_columns, F.lit(True).alias("had_dental")
        ),
    ]
    aftercare_aggs = [(F.count_if(name) > 0).alias(name) for name in _AFTERCARE_FLAGS]
    is_lapsed = F.coalesce(
        F.max_by("next_month", month) >= anchor + LAPSE_MONTHS, F.lit(True)
    )
    cohort_window = Window.partitionBy(anchor, "visit_days")
    return (
        stack(event_dfs)
        .dropna(subset=["customer_tk", "month_index"])
        .groupBy("customer_tk", month)
        .agg(F.bit_count(F.bit_or("day_bit")).alias("visit_days"), *aftercare_aggs)
        .withColumn("next_month", F.lead(month).over(customer_month_window()))
        .withColumn("anchor", anchors.each_within(month + 1, month + LAPSE_MONTHS))
        .groupBy("customer_tk", anchor)
        .agg(
            F.sum("visit_days").alias("visit_days"),
            *aftercare_aggs,
            is_lapsed.alias("lapsed"),
        )
        .groupBy(anchor, "visit_days", *_AFTERCARE_FLAGS)
        .agg(F.count("*").alias("customers"), F.count_if("lapsed").alias("lapsed"))
        .withColumn(
            "expected",
            F.col("customers")
            * (
                F.sum("lapsed").over(cohort_window)
                / F.sum("customers").over(cohort_window)
            ),
        )
        .groupBy(month_start(anchor).alias("anchor_month"), *_AFTERCARE_FLAGS)
        .agg(
            F.sum("customers").alias("customers"),
            F.sum("lapsed").alias("lapsed_customers"),
            F.sum("expected").alias("expected_lapsed"),
        )
    )
