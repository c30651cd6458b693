"""Customer retention operators that identify lapsed and active customers.

Both statuses are computed from one row per customer and month, for all periods in a single pass. The results are
collected into one small array per customer, bounded by the date range, and only that is joined to the wide sale lines.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from clinicmart.defaults import (
    ACTIVE_START_YEAR,
    LAPSE_MONTHS,
    LAPSE_START_MONTH,
    LAPSE_START_YEAR,
    LOOK_BACK_MONTHS,
)
from clinicmart.functions.arguments import (
    DateLike,
    resolve_as_of_date,
    require_columns,
    validate_integer,
)
from clinicmart.functions.dates import (
    explode_range,
    month_start_date,
    date_to_month_index,
    month_end_date,
    month_end,
    month_index,
    month_start,
    period_label,
)
from clinicmart.operators.joins import flag_candidates, lookup_join, materialize_summary


def customer_month_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by month, ascending."""
    return Window.partitionBy("customer_tk").orderBy("month_index")


def get_purchase_months(
    lines_df: DataFrame, date_column: str = "invoice_date"
) -> DataFrame:
    """Return the distinct ``customer_tk`` and ``month_index`` pairs where neither is null."""
    return (
        lines_df.select("customer_tk", month_index(date_column).alias("month_index"))
        .dropna()
        .distinct()
    )


@dataclass(frozen=True)
class MonthRange:
    """An inclusive, possibly empty range of month indexes from ``first`` to ``last``."""

    first: int
    last: int

    @property
    def days(self) -> tuple[date, date]:
        """The start and end dates of the range."""
        return month_start_date(self.first), month_end_date(self.last)

    def contains(self, index: Column) -> Column:
        return index.between(self.first, self.last)

    def each_within(self, first: Column, last: Column) -> Column:
        """Explode to one row per month in the intersection of this range with ``first`` to ``last``."""
        return explode_range(
            F.greatest(first, F.lit(self.first)), F.least(last, F.lit(self.last))
        )

    def calendar(self, spark: SparkSession, name: str) -> DataFrame:
        """Return one row per month, with its index in the column ``name``."""
        return spark.range(self.first, self.last + 1, numPartitions=1).select(
            F.col("id").cast("int").alias(name)
        )


def get_latest_anchor(as_of: DateLike | None) -> int:
    """Return the index of the first month in the 12-month period ending with the as-of month."""
    return date_to_month_index(resolve_as_of_date(as_of)) - (LAPSE_MONTHS - 1)


def get_comparison_range(anchor: int) -> MonthRange:
    """Return the range covering the year before ``anchor`` and the year starting with it."""
    return MonthRange(anchor - LAPSE_MONTHS, anchor + LAPSE_MONTHS - 1)


def get_lapse_anchors(start_year: int, as_of: DateLike | None) -> MonthRange:
    """Return the anchor months, at which the preceding year is compared with the following year."""
    start_date = date(
        validate_integer(start_year, "start_year", minimum=1), LAPSE_START_MONTH, 1
    )
    return MonthRange(date_to_month_index(start_date), get_latest_anchor(as_of))


def get_reporting_months(start_year: int, as_of: DateLike | None) -> MonthRange:
    """Return the months from January of the start year to December of the as-of year."""
    start_date = date(validate_integer(start_year, "start_year", minimum=1), 1, 1)
    return MonthRange(
        date_to_month_index(start_date),
        date_to_month_index(date(resolve_as_of_date(as_of).year, 12, 1)),
    )


def build_lapse_periods(spark: SparkSession, anchors: MonthRange) -> DataFrame:
    """Build one numbered, labelled period per anchor, with bounds for the year before and the year starting with it."""
    anchor = F.col("anchor")
    period_number = anchor - anchors.first + 1
    later_start = month_start(anchor)
    later_end = month_end(anchor + LAPSE_MONTHS - 1)
    return anchors.calendar(spark, "anchor").select(
        "anchor",
        period_number.alias("period_no"),
        period_label(period_number, later_start, later_end).alias("l_period"),
        month_start(anchor - LAPSE_MONTHS).alias("earlier_start"),
        month_end(anchor - 1).alias("earlier_end"),
        later_start.alias("later_start"),
        later_end.alias("later_end"),
    )


def compute_lapse_intervals(months_df: DataFrame) -> DataFrame:
    """Compute each customer's intervals of lapsed anchors, ``first`` to ``last``, from ``get_purchase_months`` output.

    An interval starts the month after a purchase. It ends when that purchase is over a year old, or when the next
    purchase falls within the year starting at the anchor.
    """
    month = F.col("month_index")
    last_anchor = F.least(
        month + LAPSE_MONTHS, F.lead(month).over(customer_month_window()) - LAPSE_MONTHS
    )
    intervals_df = months_df.select(
        "customer_tk", (month + 1).alias("first"), last_anchor.alias("last")
    )
    return intervals_df.filter(F.col("first") <= F.col("last"))


def collect_lapses_per_customer(lines_df: DataFrame) -> DataFrame:
    """Return one row per customer who ever lapsed, with their lapse intervals (at most one a year) in ``_lapses``."""
    intervals_df = compute_lapse_intervals(get_purchase_months(lines_df))
    return materialize_summary(
        intervals_df.groupBy("customer_tk").agg(
            F.collect_list(F.struct("first", "last")).alias("_lapses")
        )
    )


def filter_lapse_candidates(lines_df: DataFrame, lapses_df: DataFrame) -> DataFrame:
    """Keep lines with a null customer, lines from the year before a customer's lapse, and some false positives.

    ``lapses_df`` comes from ``collect_lapses_per_customer``. Prefiltering reduces the number of lines shuffled, and
    matching by half-year keeps the number of Bloom filter keys low.
    """

    def to_half_year(month: Column) -> Column:
        return F.floor(month / 6)

    def build_key(half_year: Column) -> Column:
        return F.struct("customer_tk", half_year.alias("half")).alias("_key")

    start = F.col("first")
    half_years = F.explode(
        F.sequence(to_half_year(start - LAPSE_MONTHS), to_half_year(start - 1))
    ).alias("half")
    lapse_starts_df = lapses_df.select(
        "customer_tk", F.explode("_lapses.first").alias("first")
    )
    keys_df = lapse_starts_df.select("customer_tk", half_years).select(
        build_key(F.col("half"))
    )
    flagged_df = flag_candidates(
        lines_df.select("*", build_key(to_half_year(month_index("invoice_date")))),
        keys_df,
        "_key",
        "_wanted",
    )
    return flagged_df.filter(F.col("customer_tk").isNull() | F.col("_wanted")).drop(
        "_key", "_wanted"
    )


def explode_lapsed_periods(lines_df: DataFrame, anchors: MonthRange) -> DataFrame:
    """Explode lines joined to their customer's ``_lapses`` into one row per lapsed anchor, labelled ``l_period``."""
    month = F.col("_month")
    full_range = F.array(
        F.struct(F.lit(anchors.first).alias("first"), F.lit(anchors.last).alias("last"))
    )
    intervals = F.when(F.col("customer_tk").isNull(), full_range).otherwise(
        F.col("_lapses")
    )
    lapsed_anchor = anchors.each_within(
        F.greatest("_run.first", month + 1), F.least("_run.last", month + LAPSE_MONTHS)
    )
    exploded_df = (
        lines_df.filter(F.col("invoice_date").isNotNull())
        .withColumn("_month", month_index("invoice_date"))
        .withColumn("_run", F.explode(intervals))
        .withColumn("_anchor", lapsed_anchor)
    )
    labels_df = build_lapse_periods(lines_df.sparkSession, anchors).select(
        F.col("anchor").alias("_anchor"), "l_period"
    )
    return lookup_join(exploded_df, labels_df, "_anchor", "inner").drop(
        "_lapses", "_month", "_run", "_anchor"
    )


def lapsed_customer_lines(
    sales: DataFrame, start_year: int = LAPSE_START_YEAR, as_of: DateLike | None = None
) -> DataFrame:
    """For each anchor month, return the previous year's lines of customers with no purchase in the following year.

    The result has all input columns and ``l_period``, the anchor's label. Periods overlap, so a line appears up to 12
    times. A line with a null customer cannot be linked to a later purchase and always counts as lapsed.
    """
    require_columns(sales, "customer_tk", "invoice_date")
    anchors = get_lapse_anchors(start_year, as_of)
    return explode_lapsed_periods(
        lookup_join(sales, collect_lapses_per_customer(sales), "customer_tk"), anchors
    )


def has_purchase_within(look_back_months: int, month: Column) -> Column:
    """Return whether the customer also purchased in the preceding ``look_back_months``, given customer-month rows."""
    gap_months = month - F.lag(month).over(
        Window.partitionBy("customer_tk").orderBy(month)
    )
    return F.coalesce(
        gap_months <= validate_integer(look_back_months, "months"), F.lit(False)
    )


def collect_active_months_per_customer(
    months_df: DataFrame, look_back_months: int, reporting_months: MonthRange
) -> DataFrame:
    """Collect ``_active_months`` for each customer active in a reporting month, from ``get_purchase_months`` output."""
    return materialize_summary(
        months_df.withColumn(
            "again", has_purchase_within(look_back_months, F.col("month_index"))
        )
        .filter(F.col("again") & reporting_months.contains(F.col("month_index")))
        .groupBy("customer_tk")
        .agg(F.collect_list("month_index").alias("_active_months"))
    )


def is_active_month(month: Column) -> Column:
    """Return whether ``month`` is in the customer's ``_active_months``, which must already be joined to the rows."""
    return F.array_contains("_active_months", month)


def active_customer_lines(
    visits: DataFrame,
    start_year: int = ACTIVE_START_YEAR,
    months: int = LOOK_BACK_MONTHS,
    as_of: DateLike | None = None,
    *,
    date_column: str = "date_field",
) -> DataFrame:
    """Return each month's lines for customers who also purchased in the preceding ``months`` calendar months.

    Reporting months run from January of ``start_year`` to the end of the as-of year; the look-back may start earlier.
    An earlier line in the same month does not count. The schema is unchanged.
    """
    require_columns(visits, "customer_tk", date_column)
    reporting_months = get_reporting_months(start_year, as_of)
    month = month_index(date_column)
    active_df = collect_active_months_per_customer(
        get_purchase_months(visits, date_column), months, reporting_months
    )
    lines_df = lookup_join(
        visits.filter(reporting_months.contains(month)),
        active_df,
        "customer_tk",
        "inner",
    )
    return lines_df.filter(is_active_month(month)).drop("_active_months")


def get_distinct_customers(lines_df: DataFrame) -> DataFrame:
    """Return the distinct non-null customer keys."""
    return lines_df.select("customer_tk").dropna().distinct()


def customers_only_in(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Return the customers present in ``earlier_df`` but not in ``later_df``."""
    return get_distinct_customers(earlier_df).join(
        get_distinct_customers(later_df), "customer_tk", "left_anti"
    )


def customers_in_both(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Return the customers present in both DataFrames."""
    return get_distinct_customers(earlier_df).join(
        get_distinct_customers(later_df), "customer_tk", "left_semi"
    )
