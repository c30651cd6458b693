"""Treatment reminders for contacting customers before they lapse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.functions.arguments import (
    DateLike,
    resolve_as_of_date,
    validate_integer,
)
from clinicmart.functions.dates import month_index
from clinicmart.functions.text import has_keyword
from clinicmart.operators.joins import lookup_join
from clinicmart.sources.base import SourceLike
from clinicmart.sources.views import get_open_accounts
from clinicmart.sources.warehouse import Warehouse


def overdue_patients(
    spark: SparkSession,
    source: SourceLike,
    *,
    keyword: str = "vacc",
    months: int = 12,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Return patients overdue for a recurring treatment, by default the annual vaccination.

    Each patient is listed with the customer who paid for the latest treatment (ties go to the highest key), provided
    that account is open. There is no cutoff for long-overdue patients. To select those still likely to return, filter
    on ``missed`` (the number of due dates passed) or ``last_seen`` (the date of the patient's latest sale of any kind).
    """
    warehouse = Warehouse(spark, source)
    as_of_date = resolve_as_of_date(as_of)
    invoice_date = F.col("invoice_date")
    validate_integer(months, "months", minimum=1)
    is_treatment = has_keyword("product_name", keyword).alias("treated")
    lines = warehouse.attach(
        warehouse.lines().filter(invoice_date <= as_of_date), "product_tk", is_treatment
    )
    is_customer_treatment = F.col("treated") & F.col("customer_tk").isNotNull()
    treatment = F.when(
        is_customer_treatment, F.struct(invoice_date.alias("last_date"), "customer_tk")
    )
    overdue = (
        lines.groupBy("patient_tk")
        .agg(F.max(treatment).alias("latest"), F.max(invoice_date).alias("last_seen"))
        .select(
            "patient_tk",
            "latest.*",
            "last_seen",
            F.add_months("latest.last_date", months).alias("due_date"),
        )
        .filter(F.col("due_date") < as_of_date)
        .join(warehouse.dimension("patient_tk", "patient_id"), "patient_tk")
    )
    elapsed_cycles = F.floor(
        (month_index(F.lit(as_of_date)) - month_index("last_date")) / months
    ).cast("int")
    missed_count = elapsed_cycles - (
        F.add_months("last_date", elapsed_cycles * months) >= as_of_date
    ).cast("int")
    owners = get_open_accounts(warehouse).select("customer_tk", "name", "clinic_tk")
    return lookup_join(
        overdue, owners, "customer_tk", "inner", keys_from=warehouse.sales
    ).select(
        "patient_tk",
        "patient_id",
        "customer_tk",
        "name",
        "clinic_tk",
        "last_date",
        "due_date",
        F.datediff(F.lit(as_of_date), "due_date").alias("days_overdue"),
        missed_count.alias("missed"),
        "last_seen",
    )
