"""Customer retention and cohort analysis across periods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.functions.arguments import DateLike, resolve_as_of_date, parse_date
from clinicmart.functions.dates import month_index, month_start
from clinicmart.functions.money import to_money, safe_divide, revenue, total
from clinicmart.operators.sequences import customer_day_window
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse

Period = tuple[DateLike, DateLike]

EARLIER_PERIOD = ("2023-01-01", "2023-12-31")
LATER_PERIOD = ("2024-01-01", "2024-12-31")


def _compare_periods(warehouse: Warehouse, earlier: Period, later: Period) -> DataFrame:
    """Compute both periods' metrics in a single aggregation, returning one row per customer of the earlier period."""
    earlier = parse_date(earlier[0], "earlier start"), parse_date(
        earlier[1], "earlier end"
    )
    later = parse_date(later[0], "later start"), parse_date(later[1], "later end")
    in_earlier = F.col("invoice_date").between(*earlier)
    in_later = F.col("invoice_date").between(*later)
    return (
        warehouse.between(min(earlier + later), max(earlier + later))
        .customer_lines()
        .filter(in_earlier | in_later)
        .groupBy("customer_tk")
        .agg(
            F.max(F.when(in_earlier, F.col("invoice_date"))).alias("last_date"),
            F.count_if(in_earlier).alias("line_count"),
            F.bool_or(in_later).alias("came_back"),
            revenue(in_earlier).alias("earlier_revenue"),
            revenue(in_later).alias("later_revenue"),
        )
        .filter(F.col("line_count") > 0)
    )


def lost_customers(
    spark: SparkSession,
    source: SourceLike,
    *,
    earlier: Period = EARLIER_PERIOD,
    later: Period = LATER_PERIOD
) -> DataFrame:
    """Return customers who purchased in the earlier period but not the later one, with their earlier revenue."""
    return (
        _compare_periods(Warehouse(spark, source), earlier, later)
        .filter(~F.col("came_back"))
        .select(
            "customer_tk",
            "last_date",
            "line_count",
            F.col("earlier_revenue").alias("revenue"),
        )
    )


def retained_customers(
    spark: SparkSession,
    source: SourceLike,
    *,
    earlier: Period = EARLIER_PERIOD,
    later: Period = LATER_PERIOD
) -> DataFrame:
    """Return customers who purchased in both periods, with their revenue in each."""
    return (
        _compare_periods(Warehouse(spark, source), earlier, later)
        .filter(F.col("came_back"))
        .select("customer_tk", "earlier_revenue", "later_revenue")
    )


def customer_revenue_bridge(
    spark: SparkSession, source: SourceLike, *, as_of: DateLike | None = None
) -> DataFrame:
    """Break down each clinic's year-over-year revenue change by customer segment, for completed years.

    ``revenue = prior_revenue + gained - lost + retained_change + unidentified_change``, where ``gained`` is revenue
    from customers with no purchases at the clinic in the prior year, ``lost`` is prior-year revenue from customers
    who did not return to it, ``retained_change`` is the change for customers active in both years, and
    ``unidentified_change`` is the change for sales lines without a customer.
    """
    this_year = F.col("this_year")
    last_year = F.col("last_year")
    has_customer = F.col("customer_tk").isNotNull()
    return (
        Warehouse(spark, source)
        .dated_lines()
        .groupBy("clinic_tk", "customer_tk", F.year("invoice_date").alias("spent_in"))
        .agg(revenue().alias("spent"))
        .withColumn("sale_year", F.explode(F.array("spent_in", F.col("spent_in") + 1)))
        .filter(F.col("sale_year") < resolve_as_of_date(as_of).year)
        .groupBy("clinic_tk", "customer_tk", "sale_year")
        .agg(
            F.max(
                F.when(F.col("spent_in") == F.col("sale_year"), F.col("spent"))
            ).alias("this_year"),
            F.max(F.when(F.col("spent_in") < F.col("sale_year"), F.col("spent"))).alias(
                "last_year"
            ),
        )
        .groupBy("clinic_tk", "sale_year")
        .agg(
            total(last_year).alias("prior_revenue"),
            total(this_year, has_customer & last_year.isNull()).alias("gained"),
            total(last_year, has_customer & this_year.isNull()).alias("lost"),
            total(this_year - last_year, has_customer).alias("retained_change"),
            total(to_money(this_year) - to_money(last_year), ~has_customer).alias(
                "unidentified_change"
            ),
            total(this_year).alias("revenue"),
        )
    )


def cohort_retention(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    cohort_activity = (
        Warehouse(spark, source)
        .customer_lines()
        .groupBy("customer_tk", month_index("invoice_date").alias("month_index"))
        .agg(revenue().alias("revenue"))
        .withColumn(
            "cohort", F.min("month_index").over(Window.partitionBy("customer_tk"))
        )
        .groupBy(
            "cohort", (F.col("month_index") - F.col("cohort")).alias("months_since")
        )
        .agg(F.count("*").alias("customers"), total("revenue").alias("revenue"))
    )
    cohort_size = F.first("customers").over(
        Window.partitionBy("cohort").orderBy("months_since")
    )
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        month_start("cohort").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "customers",
        safe_divide("customers", "cohort_size").alias("retention"),
        "revenue",
    )


def return_time_curve(
    spark: SparkSession, source: SourceLike, *, as_of: DateLike | None = None
) -> DataFrame:
    """Estimate the probability that a customer has not returned a given number of days after a visit.

    Uses the Kaplan-Meier estimator. Intervals still open on the as-of date are right-censored, so recent visits are
    neither dropped nor treated as lapses.
    """
    as_of_date = resolve_as_of_date(as_of)
    interval_counts = (
        Warehouse(spark, source)
        .customer_lines()
        .filter(F.col("invoice_date") <= as_of_date)
        .select("customer_tk", "invoice_date")
        .distinct()
        .withColumn("next_date", F.lead("invoice_date").over(customer_day_window()))
        .groupBy(
            F.datediff(
                F.coalesce("next_date", F.lit(as_of_date)), "invoice_date"
            ).alias("wait_days")
        )
        .agg(F.count("*").alias("waits"), F.count("next_date").alias("returned"))
    )
    # These unpartitioned windows process one row per interval length, so the date range in days bounds their size.
    at_risk = F.sum("waits").over(Window.orderBy(F.desc("wait_days")))
    survival_probability = F.product(1 - safe_divide("returned", "at_risk")).over(
        Window.orderBy("wait_days")
    )
    return (
        interval_counts.withColumn("at_risk", at_risk)
        .filter(F.col("returned") > 0)
        .select(
            "wait_days", "at_risk", "returned", survival_probability.alias("still_away")
        )
    )
