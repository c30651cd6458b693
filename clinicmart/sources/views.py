"""The three warehouse extracts that feed the dashboard."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.functions.money import line_cost, line_sale
from clinicmart.functions.text import quoted
from clinicmart.operators.joins import is_broadcastable, lookup_join
from clinicmart.sources.warehouse import DIMENSIONS, Warehouse

_MONTH_COLUMNS = ("year", "month", "month_desc", "month_short_desc")
_NAME_COLUMNS = {
    "product_tk": "product_name",
    "practice_tk": "practice_name",
    "clinic_tk": "clinic_name",
}

_VISIT_COLUMNS = (
    "visit_id",
    "sale_id",
    "clinic_tk",
    "customer_tk",
    "customer_id",
    "active",
    "patient_id",
    "practice_name",
    "clinic_name",
    "user_name",
    "product_name",
    "unit_cost",
    "fixed_cost",
    "unit_sale",
    "fixed_sale",
    "date_tk",
    "date_field",
    "month",
    "year",
    "clinician",
)


def _get_extra_columns(per_customer: DataFrame | None) -> list[str]:
    return [] if per_customer is None else per_customer.drop("customer_tk").columns


def sales_view(
    warehouse: Warehouse,
    lines: DataFrame | None = None,
    per_customer: DataFrame | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Return sale lines with all fact columns, enriched with dimension names, date attributes and totals.

    A null or unmatched key leaves that dimension's columns null and never drops the line. The practice is the one
    that made the sale, which may differ from the clinic's current owner.

    Args:
        lines: the sale lines to enrich. Defaults to all sales.
        per_customer: extra columns keyed by ``customer_tk``, added as part of the customer dimension join.
        arrange: repartitions the lines, for example by ``invoice_date``. Broadcastable dimensions are joined
            afterwards, which preserves the partitioning and keeps their name columns out of the shuffle.
    """
    warehouse.open_sales_with(
        "invoice_date_tk", "product_tk", "practice_tk", "clinic_tk", "customer_tk"
    )
    lines = (
        warehouse.sales
        if lines is None
        else lines.select(*map(quoted, warehouse.sales.columns))
    )
    customers = warehouse.dimension("customer_tk", "customer_id", "name")
    if per_customer is not None:
        customers = customers.join(per_customer, "customer_tk", "full")
    # Only this join may need a shuffle, so run it before the other joins widen the rows with string columns.
    lines = lookup_join(lines, customers, "customer_tk", keys_from=warehouse.sales)
    lines = warehouse.attach(
        lines,
        "invoice_date_tk",
        F.col("date_field").alias("invoice_date"),
        *_MONTH_COLUMNS,
    )
    broadcast_keys = [
        key for key in _NAME_COLUMNS if is_broadcastable(warehouse.dimension(key))
    ]
    for key, name_column in _NAME_COLUMNS.items():
        if key not in broadcast_keys:
            lines = warehouse.attach(lines, key, name_column)
    lines = arrange(lines)
    for key in broadcast_keys:
        lines = warehouse.attach(lines, key, _NAME_COLUMNS[key])
    return lines.select(
        *map(quoted, warehouse.sales.columns),
        "practice_name",
        "clinic_name",
        "customer_id",
        "name",
        "invoice_date",
        line_cost().alias("total_cost"),
        line_sale().alias("total_sale"),
        *_MONTH_COLUMNS,
        "product_name",
        *_get_extra_columns(per_customer),
    )


def get_open_accounts(warehouse: Warehouse) -> DataFrame:
    """Return customers with an open account and a non-null registration date key."""
    return warehouse.customers.filter(
        (F.col("active") == 1) & F.col("created_tk").isNotNull()
    )


def roster_view(warehouse: Warehouse) -> DataFrame:
    """Return open accounts with all customer columns plus registration date, home practice and home clinic."""
    roster = get_open_accounts(warehouse)
    for key, *columns in (
        ("created_tk", "date_field", *_MONTH_COLUMNS),
        ("practice_tk", "practice_name"),
        ("clinic_tk", "clinic_name"),
    ):
        roster = lookup_join(
            roster,
            warehouse.dimension(key, *columns),
            key,
            keys_from=warehouse.customers,
        )
    return roster


def visit_view(
    warehouse: Warehouse,
    lines: DataFrame | None = None,
    per_customer: DataFrame | None = None,
) -> DataFrame:
    """Return sale lines inner-joined to their dimensions. The practice is the clinic's current owner.

    Args:
        lines: the sale lines to join. Defaults to all sales.
        per_customer: the customers to keep, with any extra columns. Applied as part of the customer dimension join.
    """
    warehouse.open_sales_with(*DIMENSIONS)
    lines = warehouse.sales if lines is None else lines
    lines = warehouse.attach(
        lines, "invoice_date_tk", "date_tk", "date_field", "month", "year", how="inner"
    )
    customers = warehouse.dimension("customer_tk", "customer_id", "active")
    if per_customer is not None:
        customers = customers.join(per_customer, "customer_tk")

    def join_patient_and_customer(df: DataFrame) -> DataFrame:
        df = warehouse.attach(df, "patient_tk", "patient_id", how="inner")
        return lookup_join(
            df, customers, "customer_tk", "inner", keys_from=warehouse.sales
        )

    if is_broadcastable(warehouse.dimension("patient_tk")) or is_broadcastable(
        customers
    ):
        lines = join_patient_and_customer(lines)
    else:
        # A patient has few owners, so shuffle the distinct key pairs twice and the many wide fact rows only once.
        keys = ["customer_tk", "patient_tk"]
        lines = lookup_join(
            lines,
            join_patient_and_customer(lines.select(*keys).distinct()),
            keys,
            "inner",
            keys_from=warehouse.sales,
        )

    # The small dimensions filter out few rows and add wide string columns, so join them after any shuffle.
    lines = lookup_join(
        lines,
        warehouse.owned_clinics(),
        "clinic_tk",
        "inner",
        keys_from=warehouse.sales,
    )
    lines = warehouse.attach(lines, "user_tk", "user_name", "clinician", how="inner")
    lines = warehouse.attach(lines, "product_tk", "product_name", how="inner")
    return lines.select(*_VISIT_COLUMNS, *_get_extra_columns(per_customer))
