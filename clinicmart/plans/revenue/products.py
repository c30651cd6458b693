"""Product rankings and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.functions.arguments import validate_integer
from clinicmart.functions.money import revenue
from clinicmart.operators.itemsets import frequent_itemsets
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse


def top_products_by_clinic(
    spark: SparkSession, source: SourceLike, *, top: int = 10
) -> DataFrame:
    """Return the top products per clinic and year by revenue net of refunds. Ties go to the lower product key."""
    warehouse = Warehouse(spark, source)
    rank_window = Window.partitionBy("clinic_tk", "sale_year").orderBy(
        F.desc("revenue"), "product_tk"
    )
    return (
        warehouse.dated_lines()
        .filter(F.col("clinic_tk").isNotNull() & F.col("product_tk").isNotNull())
        .groupBy("clinic_tk", F.year("invoice_date").alias("sale_year"), "product_tk")
        .agg(F.count("*").alias("line_count"), revenue().alias("revenue"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= validate_integer(top, "top"))
        .join(warehouse.dimension("product_tk", "product_name"), "product_tk", "left")
        .select(
            "clinic_tk",
            "sale_year",
            "position",
            "product_tk",
            "product_name",
            "line_count",
            "revenue",
        )
    )


def frequent_product_bundles(
    spark: SparkSession,
    source: SourceLike,
    *,
    max_size: int = 4,
    min_visits: int = 5,
    min_support: float = 0.0005
) -> DataFrame:
    """Find sets of products frequently billed in the same visit, as candidates for bundles."""
    basket_items = (
        Warehouse(spark, source)
        .sales.select("visit_id", "product_tk")
        .dropna()
        .toDF("basket", "item")
    )
    return frequent_itemsets(basket_items, max_size, min_visits, min_support).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("products"),
        F.size("items").alias("bundle_size"),
        F.col("baskets").alias("visits"),
        "support",
    )
