"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession

from clinicmart.functions.arguments import DateLike, validate_integer
from clinicmart.models.clustering import standardize_features, with_cluster
from clinicmart.models.regression import safe_log1p
from clinicmart.plans.customers.value import compute_customer_value
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import materialize


def customer_segments(
    spark: SparkSession,
    source: SourceLike,
    *,
    segments: int = 5,
    seed: int = 0,
    as_of: DateLike | None = None
) -> DataFrame:
    """Cluster customers into segments by recency, visit frequency and spend. Segment 0 has the lowest spend.

    Features are log-transformed; otherwise the walk-in account and a few breeders would take up most of the segments.
    """
    customers = materialize(
        compute_customer_value(Warehouse(spark, source), as_of), "customer-value"
    )
    features = standardize_features(
        customers,
        [safe_log1p(name) for name in ("revenue", "visit_days", "recency_days")],
    )
    return with_cluster(
        customers,
        "segment",
        features,
        validate_integer(segments, "segments", minimum=1),
        seed,
    )
