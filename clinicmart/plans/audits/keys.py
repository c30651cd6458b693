"""Referential integrity audits: unmatched foreign keys and the sales they cause the visit extract to drop."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.functions.money import revenue, total
from clinicmart.functions.text import quoted
from clinicmart.operators.columns import stack
from clinicmart.operators.joins import lookup_join
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import DIMENSIONS, Warehouse
from clinicmart.storage.scratch import Location, resolve_output_folder
from clinicmart.storage.tables import StoredTable

FOREIGN_KEYS = {
    "f_sales": (
        "practice_tk",
        "clinic_tk",
        "customer_tk",
        "patient_tk",
        "user_tk",
        "product_tk",
        "invoice_date_tk",
    ),
    "d_customer": ("created_tk", "practice_tk", "clinic_tk"),
    "d_clinic": ("practice_tk",),
}

# The foreign key of each dimension that a visit line must match. The two growing dimensions come last.
_VISIT_KEYS = {
    "clinic": "clinic_tk",
    "date": "invoice_date_tk",
    "product": "product_tk",
    "user": "user_tk",
    "patient": "patient_tk",
    "customer": "customer_tk",
}


def _audit_foreign_key(warehouse: Warehouse, table_name: str, key: str) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    is_unmatched = F.col(key).isNotNull() & F.col("known").isNull()
    return (
        warehouse.table(table_name)
        .groupBy(key)
        .count()
        .join(warehouse.dimension(key, F.lit(True).alias("known")), key, "left")
        .agg(
            F.lit(table_name).alias("table_name"),
            F.lit(key).alias("column_name"),
            count_rows_where(F.lit(True)).alias("row_count"),
            count_rows_where(F.col(key).isNull()).alias("null_rows"),
            count_rows_where(is_unmatched).alias("unmatched_rows"),
            F.count_if(is_unmatched).alias("unmatched_keys"),
        )
    )


def warehouse_key_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """For each foreign key in the warehouse, count the rows where it is null or matches no dimension row.

    Each check reads one column and pre-aggregates by key before joining to the dimension.
    """
    warehouse = Warehouse(spark, source)
    warehouse.open_sales_with(*DIMENSIONS)
    return stack(
        _audit_foreign_key(warehouse, table, key)
        for table, keys in FOREIGN_KEYS.items()
        for key in keys
    )


def _with_missing_dimensions(warehouse: Warehouse) -> DataFrame:
    """Return all sale lines with their clinic's ``owner_tk`` and ``missing``, a sorted list of unmatched dimensions."""
    warehouse.open_sales_with(*DIMENSIONS)
    lines_df = lookup_join(
        warehouse.sales,
        warehouse.owned_clinics().select("clinic_tk", "owner_tk"),
        "clinic_tk",
    )
    lines_df = warehouse.flag_known(lines_df, *_VISIT_KEYS.values())
    is_unmatched = {name: ~F.col(f"_known_{key}") for name, key in _VISIT_KEYS.items()}
    is_unmatched["practice"] = ~is_unmatched["clinic"] & F.col("owner_tk").isNull()
    missing_dimensions = F.concat_ws(
        ",", *(F.when(is_unmatched[name], name) for name in sorted(is_unmatched))
    )
    return lines_df.select(
        *map(quoted, warehouse.sales.columns),
        "owner_tk",
        missing_dimensions.alias("missing"),
    )


def dropped_visit_lines(
    spark: SparkSession, source: SourceLike, *, output: Location | None = None
) -> DataFrame:
    """Write to ``output`` and return the sale lines dropped by the visit extract, with their unmatched dimensions."""
    lines_df = _with_missing_dimensions(Warehouse(spark, source))
    quarantine = StoredTable(
        spark, resolve_output_folder(spark, output, "dropped-lines")
    )
    quarantine.replace(lines_df.filter(F.col("missing") != "").drop("owner_tk"))
    return quarantine.read()


def practice_attribution_gap(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile each practice's revenue between the sales extract and the visit extract.

    The visit extract drops unmatched lines and attributes the rest to the clinic's current owner instead of the seller:
    ``visit_revenue = sales_revenue - lost_revenue - moved_out + moved_in``.
    """
    credited_owner = F.when(F.col("missing") == "", F.col("owner_tk"))
    attribution_df = (
        _with_missing_dimensions(Warehouse(spark, source))
        .groupBy(F.col("practice_tk").alias("seller"), credited_owner.alias("owner"))
        .agg(revenue().alias("amount"))
        .withColumns(
            {
                "lost": F.col("owner").isNull(),
                "moved": ~F.col("seller").eqNullSafe(F.col("owner")),
            }
        )
    )
    is_seller = F.col("role") == "seller"
    is_dropped = F.col("lost")
    is_reattributed = F.col("moved")
    return (
        attribution_df.unpivot(
            ["amount", "lost", "moved"], ["seller", "owner"], "role", "practice_tk"
        )
        .filter(is_seller | ~is_dropped)
        .groupBy("practice_tk")
        .agg(
            total("amount", is_seller).alias("sales_revenue"),
            total("amount", is_dropped).alias("lost_revenue"),
            total("amount", is_seller & is_reattributed & ~is_dropped).alias(
                "moved_out"
            ),
            total("amount", ~is_seller & is_reattributed).alias("moved_in"),
            total("amount", ~is_seller).alias("visit_revenue"),
        )
    )
