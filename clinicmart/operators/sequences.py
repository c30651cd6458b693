"""Event sequence operators that find follow-ups and dental sales within a number of days of a consult.

Windows never run over raw sale lines. Lines are first aggregated to one row per customer and day (or clinic and day),
so window partition size is bounded by the date range, however many lines a shared walk-in account has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clinicmart.defaults import CONSULT, DENTAL, FOLLOW_UP_DAYS
from clinicmart.functions.arguments import require_columns, validate_integer
from clinicmart.functions.text import has_keyword
from clinicmart.operators.filters import VISIT_KEY
from clinicmart.operators.joins import (
    materialize_summary,
    repeat_rows,
    sparse_lookup_join,
)
from clinicmart.storage.scratch import materialize


def customer_day_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by invoice date, ascending."""
    return Window.partitionBy("customer_tk").orderBy("invoice_date")


def _filter_dated_customer_lines(lines_df: DataFrame) -> DataFrame:
    """Keep lines with a non-null customer and date. Null customers must not be treated as one purchase history."""
    dated_df = lines_df.withColumn("invoice_date", F.col("invoice_date").cast("date"))
    return dated_df.filter(
        F.col("customer_tk").isNotNull() & F.col("invoice_date").isNotNull()
    )


def count_daily_sale_lines(lines_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Count lines per customer, day, sale and any ``extra_columns``. The result is materialized for cheap reuse."""
    day = F.col("invoice_date").cast("date").alias("invoice_date")
    counts_df = lines_df.groupBy("customer_tk", day, "sale_id", *extra_columns).agg(
        F.count("*").alias("lines")
    )
    return materialize(counts_df, "sale-days")


def _get_first_daily_lines(lines_df: DataFrame) -> DataFrame:
    """Return the first line (lowest sale ID) per customer and day, with the customer's previous invoice date."""
    return (
        lines_df.groupBy("customer_tk", "invoice_date")
        .agg(F.min("sale_id").alias("sale_id"))
        .withColumn("previous_date", F.lag("invoice_date").over(customer_day_window()))
    )


def add_line_gaps(lines_df: DataFrame) -> DataFrame:
    """For each line, return the date of the same customer's previous line and the gap in days.

    Lines are ordered by date and then by sale ID, nulls last. Only the first line of a day has its predecessor on
    another day, so only that line needs a lag; all others get a gap of 0.
    """
    counts_df = count_daily_sale_lines(_filter_dated_customer_lines(lines_df))
    first_lines_df = _get_first_daily_lines(counts_df)
    remaining_counts_df = (
        counts_df.unionByName(
            first_lines_df.drop("previous_date").withColumn("lines", F.lit(-1))
        )
        .groupBy("customer_tk", "invoice_date", "sale_id")
        .agg(F.sum("lines").alias("lines"))
        .withColumn("previous_date", F.col("invoice_date"))
    )
    return first_lines_df.unionByName(repeat_rows(remaining_counts_df, "lines")).select(
        "customer_tk",
        "sale_id",
        "invoice_date",
        "previous_date",
        F.datediff("invoice_date", "previous_date").alias("gap_days"),
    )


def compute_min_gap_per_sale(counts_df: DataFrame) -> DataFrame:
    """Compute each sale's ``lines`` count and minimum ``gap_days`` from ``count_daily_sale_lines`` output.

    Gaps are defined as in ``add_line_gaps``. If a sale has any line that is not the customer's first of the day, its
    minimum gap is 0. Detecting this from counts avoids sorting the lines. Sales without any gap are excluded.
    """
    first_lines_df = _get_first_daily_lines(
        _filter_dated_customer_lines(counts_df)
    ).select(
        "sale_id",
        F.lit(-1).alias("followers"),
        F.datediff("invoice_date", "previous_date").alias("gap_days"),
    )
    has_customer_and_date = (
        F.col("customer_tk").isNotNull() & F.col("invoice_date").isNotNull()
    )
    min_gap = F.when(F.sum("followers") > 0, 0).otherwise(F.min("gap_days"))
    return (
        counts_df.select(
            "sale_id",
            "lines",
            F.when(has_customer_and_date, F.col("lines")).alias("followers"),
        )
        .unionByName(first_lines_df, allowMissingColumns=True)
        .filter(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(F.sum("lines").alias("lines"), min_gap.alias("gap_days"))
        .filter(F.col("gap_days").isNotNull())
    )


def follow_up_lines(
    sales: DataFrame, days: int = FOLLOW_UP_DAYS, *, keyword: str = CONSULT
) -> DataFrame:
    """Return the consult lines of every sale with a consult within ``days`` of the customer's previous consult.

    Follow-ups can be chained, and a second consult line on the same day counts as a follow-up. The result contains
    every consult line that shares its ``sale_id`` with a follow-up line, with all input columns.
    """
    require_columns(sales, "sale_id", "customer_tk", "invoice_date", "product_name")
    is_follow_up = F.col("gap_days") <= validate_integer(days, "days")
    consults_df = sales.filter(has_keyword("product_name", keyword))
    follow_ups_df = compute_min_gap_per_sale(
        count_daily_sale_lines(consults_df)
    ).filter(is_follow_up)
    return sparse_lookup_join(
        consults_df,
        materialize_summary(follow_ups_df.select("sale_id")),
        "sale_id",
        "left_semi",
    )


def flag_category_visits(
    sales: DataFrame, is_initial: Column, is_subsequent: Column
) -> DataFrame:
    """Return one row per visit (clinic, customer and day) matching either condition, flagged ``first`` and ``then``."""
    return (
        _filter_dated_customer_lines(sales)
        .filter(is_initial | is_subsequent)
        .groupBy(*VISIT_KEY)
        .agg(
            F.bool_or(is_initial).alias("first"), F.bool_or(is_subsequent).alias("then")
        )
    )


def compute_days_since(
    sales: DataFrame, is_initial: Column, is_subsequent: Column
) -> DataFrame:
    """Return ``is_subsequent`` visits, with ``gap_days`` since the customer's latest ``is_initial`` line at any clinic.

    Same-day lines count, and the gap is null if there is no such line. A running maximum avoids a range join.
    """
    latest_date = F.max(F.when(F.col("first"), F.col("invoice_date"))).over(
        customer_day_window()
    )
    visits_df = flag_category_visits(sales, is_initial, is_subsequent).withColumn(
        "gap_days", F.datediff("invoice_date", latest_date)
    )
    return visits_df.filter(F.col("then")).select(*VISIT_KEY, "gap_days")


def compute_days_until(
    sales: DataFrame, is_initial: Column, is_subsequent: Column
) -> DataFrame:
    """Return ``is_initial`` visits with ``gap_days`` until the customer's next ``is_subsequent`` line at any clinic."""
    descending_window = Window.partitionBy("customer_tk").orderBy(
        F.desc("invoice_date")
    )
    next_date = F.min(F.when(F.col("then"), F.col("invoice_date"))).over(
        descending_window
    )
    visits_df = flag_category_visits(sales, is_initial, is_subsequent).withColumn(
        "gap_days", F.datediff(next_date, "invoice_date")
    )
    return visits_df.filter(F.col("first")).select(*VISIT_KEY, "gap_days")


def dental_visits_after_consult(
    sales: DataFrame,
    days: int = FOLLOW_UP_DAYS,
    *,
    consult_keyword: str = CONSULT,
    dental_keyword: str = DENTAL
) -> DataFrame:
    """Return the distinct dental visits 0 to ``days`` days after a consult for the same customer, at any clinic.

    A product that matches both keywords qualifies on its own. The result has the columns ``clinic_tk``,
    ``customer_tk`` and ``invoice_date``.
    """
    require_columns(sales, *VISIT_KEY, "product_name")
    gaps_df = compute_days_since(
        sales,
        has_keyword("product_name", consult_keyword),
        has_keyword("product_name", dental_keyword),
    )
    return gaps_df.filter(F.col("gap_days") <= validate_integer(days, "days")).select(
        *VISIT_KEY
    )
