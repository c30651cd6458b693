"""Ad hoc extracts for analysts."""

from pyspark.sql import DataFrame, SparkSession

from clinicmart.operators.columns import drop_empty_columns
from clinicmart.operators.filters import sample_customers
from clinicmart.sources.base import SourceLike, as_source, reading
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import materialize

SALES_WITHOUT_PATIENT_SQL = "SELECT * FROM f_sales WHERE patient_tk IS NULL"


def warehouse_query_extract(
    spark: SparkSession,
    source: SourceLike,
    *,
    query: str = SALES_WITHOUT_PATIENT_SQL,
    limit: int | None = None,
    keep_empty_columns: bool = False,
) -> DataFrame:
    """Run a SQL query on the warehouse and return its result, dropping empty columns by default.

    The query is in the source's dialect: the database's own over JDBC, and Spark SQL over stored tables. An empty
    result keeps its schema, and a query that fails raises ``SourceError``.
    """
    result = as_source(source).query(spark, query, limit)
    if keep_empty_columns:
        return result
    with reading("the query's result"):
        # A limit is non-deterministic, so materialize the rows before checking for empty columns.
        return drop_empty_columns(
            result if limit is None else materialize(result, "query")
        )


def customer_history_sample(
    spark: SparkSession, source: SourceLike, *, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return the full sales history of a reproducible random sample of customers.

    A row limit truncates histories and makes active customers look lapsed. Sampling by customer keeps analyses valid.
    """
    return sample_customers(Warehouse(spark, source).sales, share, seed)
