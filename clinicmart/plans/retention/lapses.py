"""Reports on lapsed customers: those with no purchases for a year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.defaults import LAPSE_MONTHS, LAPSE_START_YEAR
from clinicmart.functions.arguments import DateLike, resolve_as_of_date
from clinicmart.functions.dates import (
    month_start_date,
    date_to_month_index,
    month_end_date,
    month_index,
    month_start,
)
from clinicmart.functions.money import safe_divide, revenue, total
from clinicmart.operators.joins import is_broadcastable, lookup_join
from clinicmart.operators.ranking import add_exclusive_running_total
from clinicmart.operators.retention import (
    MonthRange,
    customer_month_window,
    get_lapse_anchors,
    build_lapse_periods,
    collect_lapses_per_customer,
    get_latest_anchor,
    filter_lapse_candidates,
    get_purchase_months,
    explode_lapsed_periods,
    get_comparison_range,
)
from clinicmart.sources.base import SourceLike
from clinicmart.sources.views import get_open_accounts, sales_view
from clinicmart.sources.warehouse import Warehouse


def lapsed_clients(
    spark: SparkSession,
    source: SourceLike,
    *,
    start_year: int = LAPSE_START_YEAR,
    as_of: DateLike | None = None
) -> DataFrame:
    """Return each monthly period's enriched prior-year sales lines for customers with no purchases the next year."""
    return get_lapsed_customer_lines(
        Warehouse(spark, source), get_lapse_anchors(start_year, as_of)
    )


def get_lapsed_customer_lines(warehouse: Warehouse, anchors: MonthRange) -> DataFrame:
    """Compute ``lapsed_clients`` for a warehouse. Only lines in the year before each anchor are read in full."""
    lapses = collect_lapses_per_customer(warehouse.lines())
    lines = warehouse.between(
        *MonthRange(anchors.first - LAPSE_MONTHS, anchors.last - 1).days
    ).sales
    if is_broadcastable(lapses) and not is_broadcastable(warehouse.customers):
        # Filter out customers who never lapse with a broadcast join, so their lines skip the subsequent shuffle.
        is_lapse_candidate = (
            F.col("customer_tk").isNull() | F.col("_lapses").isNotNull()
        )
        lines = lookup_join(lines, lapses, "customer_tk").filter(is_lapse_candidate)
    elif not is_broadcastable(lapses):
        lines = filter_lapse_candidates(
            warehouse.replacing(f_sales=lines).lines(), lapses
        )
    return explode_lapsed_periods(
        sales_view(warehouse, lines, per_customer=lapses), anchors
    )


def lapse_period_summary(
    spark: SparkSession,
    source: SourceLike,
    *,
    start_year: int = LAPSE_START_YEAR,
    as_of: DateLike | None = None
) -> DataFrame:
    """Return every lapse period with its customer count, lapsed customer count and lapse rate.

    Customers are counted only via their last purchase month before each anchor, so a sum replaces a distinct count.
    """
    anchors = get_lapse_anchors(start_year, as_of)
    month = F.col("month_index")
    next_month = F.col("next_month")
    anchor = F.col("anchor")
    is_lapsed = next_month.isNull() | (next_month >= anchor + LAPSE_MONTHS)
    counts = (
        get_purchase_months(Warehouse(spark, source).customer_lines())
        .withColumn("next_month", F.lead(month).over(customer_month_window()))
        .groupBy(month, next_month)
        .count()
        .withColumn(
            "anchor",
            anchors.each_within(month + 1, F.least(month + LAPSE_MONTHS, next_month)),
        )
        .groupBy(anchor)
        .agg(
            F.sum("count").alias("customers"),
            F.sum(F.when(is_lapsed, F.col("count"))).alias("lapsed_customers"),
        )
    )
    return (
        build_lapse_periods(spark, anchors)
        .join(counts, "anchor", "left")
        .fillna(0, ["customers", "lapsed_customers"])
        .withColumn("lapse_rate", safe_divide("lapsed_customers", "customers"))
        .drop("anchor")
    )


def _with_lapse_range(purchase_months: DataFrame) -> DataFrame:
    """Add the anchor range, ``lapsed_from`` to ``lapsed_to``, in which a month's purchases count as lapsed.

    Each month falls in the prior year of the next 12 anchors. The customer is lapsed at the anchors that follow their
    last purchase in that window and precede their next purchase by at least a year. The range is often empty.
    """
    month = F.col("month_index")
    last_in_window = F.max(month).over(
        customer_month_window().rangeBetween(0, LAPSE_MONTHS - 1)
    )
    return_month = F.min(month).over(
        customer_month_window().rangeBetween(LAPSE_MONTHS, 2 * LAPSE_MONTHS - 1)
    )
    return purchase_months.withColumns(
        {
            "lapsed_from": last_in_window + 1,
            "lapsed_to": F.least(month + LAPSE_MONTHS, return_month - LAPSE_MONTHS),
        }
    )


def lapsed_revenue_by_clinic(
    spark: SparkSession,
    source: SourceLike,
    *,
    start_year: int = LAPSE_START_YEAR,
    as_of: DateLike | None = None
) -> DataFrame:
    """Compute prior-year revenue from customers who then lapsed, by lapse period and clinic.

    Moving to another clinic does not count as lapsing. Customers with the same purchase pattern are pre-aggregated
    before each month is exploded into its twelve periods, so overlapping periods do not multiply per-customer rows.
    """
    anchors = get_lapse_anchors(start_year, as_of)
    month = F.col("month_index")
    anchor = F.col("anchor")
    clinic_months = (
        Warehouse(spark, source)
        .customer_lines()
        .groupBy(
            "customer_tk", "clinic_tk", month_index("invoice_date").alias("month_index")
        )
        .agg(revenue().alias("revenue"))
    )
    customer_clinic_window = Window.partitionBy("customer_tk", "clinic_tk").orderBy(
        month
    )
    pattern_totals = (
        _with_lapse_range(clinic_months)
        .withColumn(
            "counted_to",
            F.least(month + LAPSE_MONTHS, F.lead(month).over(customer_clinic_window)),
        )
        .groupBy("clinic_tk", month, "counted_to", "lapsed_from", "lapsed_to")
        .agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )
    customer_count = F.when(
        anchor <= F.col("counted_to"), F.col("customers")
    ).otherwise(0)
    is_lapsed = anchor.between(F.col("lapsed_from"), F.col("lapsed_to"))
    return (
        pattern_totals.withColumn(
            "anchor", anchors.each_within(month + 1, month + LAPSE_MONTHS)
        )
        .groupBy(month_start(anchor).alias("anchor_month"), "clinic_tk")
        .agg(
            F.sum(customer_count).alias("customers"),
            total("revenue").alias("revenue"),
            F.sum(F.when(is_lapsed, customer_count).otherwise(0)).alias(
                "lapsed_customers"
            ),
            total("revenue", is_lapsed).alias("lapsed_revenue"),
        )
    )


def lapse_spells(
    spark: SparkSession, source: SourceLike, *, as_of: DateLike | None = None
) -> DataFrame:
    """Return each customer's inactivity gaps of at least twelve full months, with their return dates.

    An ongoing gap has a null ``return_date`` and is measured through the as-of month.
    """
    final_month = date_to_month_index(resolve_as_of_date(as_of))
    gap_end = F.coalesce(month_index("return_date"), F.lit(final_month + 1))
    return (
        Warehouse(spark, source)
        .customer_lines()
        .filter(F.col("invoice_date") <= month_end_date(final_month))
        .groupBy("customer_tk", month_index("invoice_date").alias("month_index"))
        .agg(
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
        )
        .withColumn("return_date", F.lead("first_date").over(customer_month_window()))
        .select(
            "customer_tk",
            "last_date",
            "return_date",
            (gap_end - F.col("month_index") - 1).alias("empty_months"),
        )
        .filter(F.col("empty_months") >= LAPSE_MONTHS)
    )


def lapsed_recall_list(
    spark: SparkSession, source: SourceLike, *, as_of: DateLike | None = None
) -> DataFrame:
    """Build each clinic's recall list of open accounts that lapsed in the latest period, ranked by highest revenue."""
    warehouse = Warehouse(spark, source)
    anchor = get_latest_anchor(as_of)
    lapsed_customers = (
        warehouse.between(*get_comparison_range(anchor).days)
        .customer_lines()
        .groupBy("customer_tk")
        .agg(
            F.max("invoice_date").alias("last_date"),
            F.count_distinct("patient_tk").alias("patients"),
            revenue().alias("revenue"),
        )
        .filter(F.col("last_date") < month_start_date(anchor))
    )
    accounts = get_open_accounts(warehouse).select(
        "customer_tk", "customer_id", "name", "clinic_tk"
    )
    recalls = accounts.join(lapsed_customers, "customer_tk")
    ranked = add_exclusive_running_total(
        recalls, ["clinic_tk"], [F.desc("revenue"), "customer_tk"], F.lit(1), "position"
    )
    return ranked.withColumn("position", F.col("position") + 1)
