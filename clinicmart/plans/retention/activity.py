"""Compute active customer and customer base metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.defaults import ACTIVE_START_YEAR, LOOK_BACK_MONTHS
from clinicmart.functions.arguments import DateLike, validate_integer
from clinicmart.functions.dates import month_index, month_start
from clinicmart.functions.money import revenue, total
from clinicmart.operators.joins import lookup_join
from clinicmart.operators.retention import (
    MonthRange,
    collect_active_months_per_customer,
    has_purchase_within,
    customer_month_window,
    is_active_month,
    get_purchase_months,
    get_reporting_months,
)
from clinicmart.sources.base import SourceLike
from clinicmart.sources.views import visit_view
from clinicmart.sources.warehouse import DIMENSIONS, Warehouse
from clinicmart.storage.scratch import Location, materialize, resolve_output_folder
from clinicmart.storage.tables import StoredTable

# 2^13 registers give an HLL sketch of at most 8 KB with a standard error of about 1.2%.
_SKETCH_BITS = 13


def active_customers(
    spark: SparkSession,
    source: SourceLike,
    *,
    start_year: int = ACTIVE_START_YEAR,
    months: int = LOOK_BACK_MONTHS,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Return each month's visit lines for customers who also made a purchase in that month's lookback window."""
    return get_active_customer_lines(
        Warehouse(spark, source), get_reporting_months(start_year, as_of), months
    )


def get_active_customer_lines(
    warehouse: Warehouse, reporting_months: MonthRange, months: int = LOOK_BACK_MONTHS
) -> DataFrame:
    """Compute ``active_customers`` from an existing ``Warehouse`` instance."""
    warehouse.open_sales_with(*DIMENSIONS)
    # Only lines in the visit extract count. The customer key is not checked here because the extract already does so.
    flagged_df = warehouse.flag_known(
        warehouse.catalogued(warehouse.dated_lines()), "patient_tk"
    )
    purchase_months_df = get_purchase_months(
        flagged_df.filter(F.col("_known_patient_tk"))
    )
    active_months_df = collect_active_months_per_customer(
        purchase_months_df, months, reporting_months
    )
    visits_df = visit_view(
        warehouse,
        warehouse.between(*reporting_months.days).sales,
        per_customer=active_months_df,
    )
    return visits_df.filter(is_active_month(month_index("date_field"))).drop(
        "_active_months"
    )


def active_customer_counts(
    spark: SparkSession,
    source: SourceLike,
    *,
    start_year: int = ACTIVE_START_YEAR,
    months: int = LOOK_BACK_MONTHS,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Return customer counts per clinic and month, with the count, patient count and revenue of active customers."""
    reporting_months = get_reporting_months(start_year, as_of)
    month = F.col("month_index")
    attendance_df = materialize(
        Warehouse(spark, source).attendance(revenue().alias("revenue")), "attendance"
    )
    active_months_df = collect_active_months_per_customer(
        attendance_df.select("customer_tk", month).distinct(), months, reporting_months
    )
    is_active = F.col("is_active")
    return (
        lookup_join(
            attendance_df.filter(reporting_months.contains(month)),
            active_months_df,
            "customer_tk",
        )
        .withColumn("is_active", is_active_month(month))
        .groupBy("clinic_tk", month_start("month_index").alias("month_start"))
        .agg(
            F.count_distinct("customer_tk").alias("customers"),
            F.count_distinct(F.when(is_active, F.col("customer_tk"))).alias(
                "active_customers"
            ),
            F.count_distinct(F.when(is_active, F.col("patient_tk"))).alias(
                "active_patients"
            ),
            total("revenue", is_active).alias("active_revenue"),
        )
    )


def trailing_customer_base(
    spark: SparkSession,
    source: SourceLike,
    *,
    start_year: int = ACTIVE_START_YEAR,
    months: int = LOOK_BACK_MONTHS,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Return exact distinct customer and patient counts per clinic over each month's lookback window.

    Each visit month counts for its customer or patient until their next one, or until it leaves the window. A plain
    sum therefore counts each of them once per month, without exploding the sale lines by the window length.
    """
    reporting_months = get_reporting_months(start_year, as_of)
    month = F.col("month_index")
    visit_months_df = (
        Warehouse(spark, source)
        .dated_lines()
        .filter(F.col("clinic_tk").isNotNull())
        .withColumn("month_index", month_index("invoice_date"))
        .filter(
            month.between(
                reporting_months.first - validate_integer(months, "months"),
                reporting_months.last - 1,
            )
        )
        .unpivot(
            ["clinic_tk", "month_index"], ["customer_tk", "patient_tk"], "kind", "key"
        )
        .distinct()
    )
    next_visit_month = F.lead(month).over(
        Window.partitionBy("clinic_tk", "kind", "key").orderBy(month)
    )
    has_key = F.col("key").isNotNull()
    return (
        visit_months_df.withColumn(
            "counted_to", F.least(month + months, next_visit_month)
        )
        .groupBy("clinic_tk", month, "counted_to")
        .agg(
            F.count_if(has_key & (F.col("kind") == "customer_tk")).alias("customers"),
            F.count_if(has_key & (F.col("kind") == "patient_tk")).alias("patients"),
        )
        .withColumn(
            "reported", reporting_months.each_within(month + 1, F.col("counted_to"))
        )
        .groupBy("clinic_tk", month_start("reported").alias("month_start"))
        .agg(F.sum("customers").alias("customers"), F.sum("patients").alias("patients"))
    )


def approx_trailing_customers(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: Location | None = None,
    start_year: int = ACTIVE_START_YEAR,
    months: int = LOOK_BACK_MONTHS,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Estimate distinct customers per clinic over each month's lookback window, using monthly HLL sketches.

    The sketches are written to ``output``, so ``estimate_customers_from_sketches`` can compute any other lookback
    window without rescanning the sales.
    """
    sketch_table = StoredTable(
        spark, resolve_output_folder(spark, output, "customer-sketches")
    )
    sketch_table.replace(
        Warehouse(spark, source)
        .customer_lines()
        .filter(F.col("clinic_tk").isNotNull())
        .groupBy("clinic_tk", F.trunc("invoice_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_tk", _SKETCH_BITS).alias("customers"),
        )
    )
    return estimate_customers_from_sketches(
        sketch_table.read(), start_year, months, as_of
    )


def estimate_customers_from_sketches(
    sketches_df: DataFrame, start_year: int, months: int, as_of: DateLike | None
) -> DataFrame:
    """Estimate distinct customers by merging each clinic's sketches over every lookback window of ``months`` months."""
    month = month_index("month_start")
    reporting_month = get_reporting_months(start_year, as_of).each_within(
        month + 1, month + validate_integer(months, "months")
    )
    return (
        sketches_df.withColumn("reported", reporting_month)
        .groupBy("clinic_tk", month_start("reported").alias("month_start"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
    )


def customer_lifecycle_flows(
    spark: SparkSession,
    source: SourceLike,
    *,
    start_year: int = ACTIVE_START_YEAR,
    months: int = LOOK_BACK_MONTHS,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Return monthly counts of new, continuing, returning and dropped customers, and the size of the customer base.

    A month's base is every customer with a purchase in the ``months`` months ending with that month. Its net change
    is new plus returning customers, minus dropped customers.
    """
    validate_integer(months, "months", minimum=1)
    reporting_months = get_reporting_months(start_year, as_of)
    month = F.col("month_index")
    purchase_patterns_df = (
        get_purchase_months(Warehouse(spark, source).customer_lines())
        .select(
            month,
            F.lag(month).over(customer_month_window()).isNull().alias("is_first"),
            has_purchase_within(months, month).alias("is_recent"),
            F.least(
                month + months, F.lead(month).over(customer_month_window()) - 1
            ).alias("followed_to"),
        )
        .groupBy(month, "is_first", "is_recent", "followed_to")
        .count()
    )
    months_since_purchase = F.col("reported") - month
    flow_conditions = {
        "new_customers": (months_since_purchase == 0) & F.col("is_first"),
        "continuing_customers": (months_since_purchase == 0) & F.col("is_recent"),
        "returning_customers": (months_since_purchase == 0)
        & ~F.col("is_first")
        & ~F.col("is_recent"),
        "dropped_customers": months_since_purchase == months,
        "base_customers": months_since_purchase < months,
    }
    counts_df = (
        purchase_patterns_df.withColumn(
            "reported", reporting_months.each_within(month, F.col("followed_to"))
        )
        .groupBy("reported")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in flow_conditions.items()
            )
        )
    )
    return (
        reporting_months.calendar(spark, "reported")
        .join(counts_df, "reported", "left")
        .select(month_start("reported").alias("month_start"), *flow_conditions)
        .fillna(0)
    )
