"""Row filters by product, by date and by customer."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.functions.arguments import DateLike, parse_date, validate_proportion
from clinicmart.functions.text import has_keyword
from clinicmart.operators.joins import lookup_join

VISIT_KEY = ("clinic_tk", "customer_tk", "invoice_date")


def products_with_keyword(df: DataFrame, keyword: str) -> DataFrame:
    """Return the distinct ``product_name`` values that contain ``keyword`` as a case-insensitive literal substring."""
    return (
        df.select("product_name")
        .filter(has_keyword("product_name", keyword))
        .distinct()
    )


def lines_of_products(
    lines: DataFrame, products: DataFrame | Iterable[str]
) -> DataFrame:
    """Return the lines whose ``product_name`` is in a list of names, or in that column of another DataFrame."""
    if isinstance(products, DataFrame):
        return lookup_join(
            lines,
            products.select("product_name").distinct(),
            "product_name",
            "left_semi",
        )
    return lines.filter(F.col("product_name").isin(list(products)))


def visits_for_products(
    lines: DataFrame, products: DataFrame | Iterable[str]
) -> DataFrame:
    """Return the distinct visits (clinic, customer and day) at which any of the products was sold."""
    product_lines = lines_of_products(lines, products)
    return (
        product_lines.withColumn("invoice_date", F.col("invoice_date").cast("date"))
        .select(*VISIT_KEY)
        .distinct()
    )


def in_date_range(
    df: DataFrame, start: DateLike, end: DateLike, date_column: str = "date_field"
) -> DataFrame:
    """Return the rows dated from ``start`` to ``end`` inclusive. Rows with a null date are excluded."""
    start_date = parse_date(start, "start")
    end_date = parse_date(end, "end")
    return df.filter(F.col(date_column).cast("date").between(start_date, end_date))


def sample_customers(lines: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Sample a ``share`` of the customers and return all their lines.

    Sampling hashes the customer key with the seed, so it is deterministic across runs and tables and needs no shuffle.
    For a given seed, a smaller sample is always a subset of a larger one.
    """
    n_buckets = 2**32
    bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("bigint"), "customer_tk"), F.lit(n_buckets)
    )
    return lines.filter(
        F.col("customer_tk").isNotNull()
        & (bucket < int(validate_proportion(share, "share") * n_buckets))
    )
