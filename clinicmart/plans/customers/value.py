"""Customer recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.functions.arguments import DateLike, resolve_as_of_date
from clinicmart.functions.money import MONEY_TYPE, revenue
from clinicmart.operators.ranking import add_exclusive_running_total
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import materialize

MAX_SCORE = 5


def compute_customer_value(warehouse: Warehouse, as_of: DateLike | None) -> DataFrame:
    """Compute each customer's ``recency_days``, ``visit_days`` and ``revenue`` on the as-of date."""
    as_of_date = resolve_as_of_date(as_of)
    return (
        warehouse.customer_lines()
        .filter(F.col("invoice_date") <= as_of_date)
        .groupBy("customer_tk")
        .agg(
            F.datediff(F.lit(as_of_date), F.max("invoice_date")).alias("recency_days"),
            F.count_distinct("invoice_date").cast("int").alias("visit_days"),
            revenue().alias("revenue"),
        )
    )


def customer_value_scores(
    spark: SparkSession, source: SourceLike, *, as_of: DateLike | None = None
) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and spending, by percentile rank.

    The scores are exact and ties get the same score. Only distinct values are ranked, giving the lower bound of each
    score. These thresholds (at most 15) are collected to the driver and used to score customers without a join.
    """
    customers = materialize(
        compute_customer_value(Warehouse(spark, source), as_of), "customer-value"
    )
    metrics = {
        "recency_score": -F.col("recency_days").cast(MONEY_TYPE),
        "frequency_score": F.col("visit_days").cast(MONEY_TYPE),
        "spend_score": F.col("revenue"),
    }
    grouped = (
        customers.withColumns(metrics)
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
    )
    ranked = add_exclusive_running_total(
        grouped.count(), ["measure"], ["merit"], F.col("count"), "worse"
    )
    score_expr = 1 + F.call_function(
        "div", MAX_SCORE * F.col("worse"), F.lit(max(customers.count(), 1))
    )
    thresholds = ranked.groupBy("measure", score_expr).agg(F.min("merit")).collect()

    scores = dict.fromkeys(metrics, F.lit(1))
    for metric, score, lower_bound in sorted(thresholds):
        scores[metric] = F.when(metrics[metric] >= lower_bound, score).otherwise(
            scores[metric]
        )
    return customers.withColumns(scores)
