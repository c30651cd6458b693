"""Customer acquisition per clinic and transfers between clinics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.operators.joins import lookup_join
from clinicmart.operators.retention import get_distinct_customers
from clinicmart.operators.sequences import customer_day_window
from clinicmart.sources.base import SourceLike
from clinicmart.sources.views import get_open_accounts
from clinicmart.sources.warehouse import Warehouse


def roster_growth(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count open accounts per clinic and registration month, with how many ever bought and the running roster size."""
    warehouse = Warehouse(spark, source)
    months = warehouse.dimension(
        "created_tk", F.trunc("date_field", "month").alias("month_start")
    ).dropna()
    buyers = get_distinct_customers(warehouse.sales).withColumn("bought", F.lit(True))
    return (
        lookup_join(get_open_accounts(warehouse), months, "created_tk", "inner")
        .join(buyers, "customer_tk", "left")
        .groupBy("clinic_tk", "month_start")
        .agg(F.count("*").alias("new_customers"), F.count("bought").alias("buyers"))
        .withColumn(
            "roster_size",
            F.sum("new_customers").over(
                Window.partitionBy("clinic_tk").orderBy("month_start")
            ),
        )
    )


def clinic_transfers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count transfers between clinics on a customer's consecutive visits, flagging those within the same practice.

    A customer who visited several clinics on one day is assigned to the one with the lowest key.
    """
    warehouse = Warehouse(spark, source)
    owners = warehouse.dimension("clinic_tk", "practice_tk")
    transfers = (
        warehouse.with_known(warehouse.customer_lines(), "clinic_tk")
        .groupBy("customer_tk", "invoice_date")
        .agg(F.min("clinic_tk").alias("to_clinic_tk"))
        .withColumn("from_clinic_tk", F.lag("to_clinic_tk").over(customer_day_window()))
        .filter(F.col("from_clinic_tk") != F.col("to_clinic_tk"))
        .groupBy("from_clinic_tk", "to_clinic_tk")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_tk").alias("customers"),
        )
    )
    same_practice = F.coalesce(F.col("from_owner") == F.col("to_owner"), F.lit(False))
    return (
        transfers.join(owners.toDF("from_clinic_tk", "from_owner"), "from_clinic_tk")
        .join(owners.toDF("to_clinic_tk", "to_owner"), "to_clinic_tk")
        .select(*transfers.columns, same_practice.alias("same_practice"))
    )
