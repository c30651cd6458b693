"""Products and visits matched by the category keywords."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.defaults import CONSULT, DENTAL
from clinicmart.functions.text import has_keyword
from clinicmart.operators.filters import VISIT_KEY
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse


def _match_product_keywords(keywords: Sequence[str]) -> Column:
    """Return an array column of the keywords found in the product name."""
    if isinstance(keywords, str) or not keywords:
        raise ValueError("keywords must be a list of at least one text")
    matches = (
        F.when(has_keyword("product_name", keyword), keyword)
        for keyword in dict.fromkeys(keywords)
    )
    return F.array_compact(F.array(*matches))


def keyword_products(
    spark: SparkSession,
    source: SourceLike,
    *,
    keywords: Sequence[str] = (CONSULT, DENTAL)
) -> DataFrame:
    """Return the names of sold products that match each keyword, with their line counts.

    Keywords match substrings, so "Accidental" counts as dental. Use this list to spot such false positives.
    """
    warehouse = Warehouse(spark, source)
    matches = warehouse.dimension(
        "product_tk",
        "product_name",
        F.explode(_match_product_keywords(keywords)).alias("keyword"),
    )
    return (
        warehouse.sales.groupBy("product_tk")
        .count()
        .join(matches, "product_tk")
        .groupBy("keyword", "product_name")
        .agg(F.sum("count").alias("line_count"))
    )


def category_visits(
    spark: SparkSession,
    source: SourceLike,
    *,
    keywords: Sequence[str] = (CONSULT, DENTAL)
) -> DataFrame:
    """Count sale lines per category and visit (clinic, customer and day).

    A line in two categories counts under both. An unknown clinic, customer or day is grouped as a separate value.
    """
    warehouse = Warehouse(spark, source)
    lines = warehouse.attach(
        warehouse.lines(),
        "product_tk",
        _match_product_keywords(keywords).alias("found"),
        how="inner",
    )
    return (
        lines.filter(F.size("found") > 0)
        .select(F.explode("found").alias("category"), *VISIT_KEY)
        .groupBy("category", *VISIT_KEY)
        .agg(F.count("*").alias("line_count"))
    )
