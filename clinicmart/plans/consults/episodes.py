"""Sessionization of consults into gap-based care episodes and fixed-length windows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.defaults import FOLLOW_UP_DAYS
from clinicmart.functions.arguments import validate_integer
from clinicmart.functions.money import revenue, total
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse


def patient_care_episodes(
    spark: SparkSession, source: SourceLike, *, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Sessionize each patient's consults into care episodes, with all revenue from the first consult to the last.

    Revenue between two consults is derived from a running total of daily revenue, which avoids a range join.
    """
    warehouse = Warehouse(spark, source)
    patient_key = ("customer_tk", "patient_tk")
    window = Window.partitionBy(*patient_key).orderBy("invoice_date")
    consult_days = (
        warehouse.categorized(
            warehouse.customer_lines().filter(F.col("patient_tk").isNotNull())
        )
        .groupBy(*patient_key, "invoice_date")
        .agg(F.bool_or("is_consult").alias("consulted"), revenue().alias("revenue"))
        .withColumn("billed_so_far", F.sum("revenue").over(window))
        .filter(F.col("consulted"))
    )
    same_episode = F.datediff(
        "invoice_date", F.lag("invoice_date").over(window)
    ) <= validate_integer(days, "days")
    revenue_delta = F.col("billed_so_far") - F.lag("billed_so_far").over(window)
    return (
        consult_days.withColumns(
            {
                "opens": F.when(same_episode, 0).otherwise(1),
                "billed": F.when(same_episode, revenue_delta),
            }
        )
        .withColumn("episode", F.sum("opens").over(window))
        .groupBy(*patient_key, "episode")
        .agg(
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
            F.count("*").cast("int").alias("consult_days"),
            total(F.coalesce("billed", "revenue")).alias("revenue"),
        )
        .drop("episode")
    )


def initial_consult_windows(
    spark: SparkSession, source: SourceLike, *, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Group each customer's consults into fixed-length windows of an initial consult and its rechecks.

    Each window's start depends on all earlier windows, so a customer's consult dates are aggregated sequentially. The
    dates are distinct, so the array has at most one element per calendar day, even for the busiest account.
    """
    validate_integer(days, "days")

    def build_window(
        initial_date: Column, last_date: Column, recheck_days: Column
    ) -> Column:
        return F.struct(
            initial_date.alias("initial_date"),
            last_date.alias("last_date"),
            recheck_days.alias("recheck_days"),
        )

    def add_consult_day(windows: Column, day: Column) -> Column:
        last_window = F.try_element_at(windows, F.lit(-1))
        updated_window = build_window(
            last_window["initial_date"], day, last_window["recheck_days"] + 1
        )
        return F.when(
            F.datediff(day, last_window["initial_date"]) <= days,
            F.concat(F.slice(windows, 1, F.size(windows) - 1), F.array(updated_window)),
        ).otherwise(F.concat(windows, F.array(build_window(day, day, F.lit(0)))))

    empty_windows = F.array().cast(
        "array<struct<initial_date: date, last_date: date, recheck_days: int>>"
    )
    return (
        Warehouse(spark, source)
        .consult_lines()
        .groupBy("customer_tk")
        .agg(F.sort_array(F.collect_set("invoice_date")).alias("consult_days"))
        .select(
            "customer_tk",
            F.inline(F.aggregate("consult_days", empty_windows, add_consult_day)),
        )
    )
