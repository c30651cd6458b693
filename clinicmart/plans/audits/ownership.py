"""Clinic ownership history, derived from the owner on each sale because the dimension stores only the current one."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.functions.arguments import DateLike, resolve_as_of_date
from clinicmart.operators.joins import lookup_join
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import Location, resolve_output_folder
from clinicmart.storage.tables import StoredTable


def clinic_ownership_history(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: Location | None = None,
    as_of: DateLike | None = None
) -> DataFrame:
    """Rebuild each clinic's SCD Type 2 ownership history, overwrite the table in ``output``, and return it.

    A day's owner is the practice with the most lines at the clinic, with ties broken by the lowest key. A version is
    valid through the day before the next version starts. The window functions run on one row per clinic and day.
    """
    warehouse = Warehouse(spark, source)
    day = F.col("invoice_date")
    owner = F.col("practice_tk")
    clinic_window = Window.partitionBy("clinic_tk")
    owner_changed = ~F.lag(owner).over(clinic_window.orderBy(day)).eqNullSafe(owner)
    versions = (
        warehouse.with_known(
            warehouse.lines().filter(day <= resolve_as_of_date(as_of)),
            "clinic_tk",
            "practice_tk",
        )
        .groupBy("clinic_tk", day, owner)
        .count()
        .groupBy("clinic_tk", day)
        .agg(
            F.min_by(owner, F.struct(-F.col("count"), owner)).alias("practice_tk"),
            F.sum("count").alias("lines"),
        )
        .withColumn(
            "version_no",
            F.count_if(owner_changed).over(clinic_window.orderBy(day)).cast("int"),
        )
        .groupBy("clinic_tk", "version_no", owner)
        .agg(F.min(day).alias("valid_from"), F.sum("lines").alias("line_count"))
    )
    history = lookup_join(
        versions,
        warehouse.dimension("clinic_tk", owner.alias("present_tk")),
        "clinic_tk",
    ).select(
        "clinic_tk",
        "version_no",
        "practice_tk",
        "valid_from",
        F.date_sub(
            F.lead("valid_from").over(clinic_window.orderBy("version_no")), 1
        ).alias("valid_to"),
        "line_count",
        owner.eqNullSafe(F.col("present_tk")).alias("present_owner"),
    )
    table = StoredTable(spark, resolve_output_folder(spark, output, "ownership"))
    table.replace(history)
    return table.read()
