"""Collaborative filtering recommendations for products that a customer has not yet purchased.

The model is a truncated SVD of the customer-product purchase matrix, computed by subspace iteration. Product and
customer factors stay in DataFrames and the driver collects only a small Gram matrix, so neither side has to fit on one
machine. Scoring is partitioned into customer-by-product tiles, whose top-k results are then merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.defaults import MODEL_CUTOFF
from clinicmart.functions.arguments import DateLike, parse_date, validate_integer
from clinicmart.operators.joins import lookup_join
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import materialize

# Approximate number of products, and of customers, in each scoring tile.
TILE_SIDE = 20_000

_POWER_ITERATIONS = 4
_OVERSAMPLING_DIMENSIONS = 16
# Purchase rows become wide once joined to factors, so use smaller partitions than Spark would choose from input size.
_PURCHASES_PER_TASK = 500_000
# Number of scores that a task holds in memory at a time.
_BLOCK_CELLS = 4_000_000
# Fixed-point quantization makes sums exact, and therefore independent of partitioning.
_QUANTIZATION_SCALE = 2.0**32


def product_recommendations(
    spark: SparkSession,
    source: SourceLike,
    *,
    cutoff: DateLike = MODEL_CUTOFF,
    count: int = 5,
    rank: int = 16,
) -> DataFrame:
    """Recommend the products that each customer is most likely to buy for the first time, ranked by score.

    Only sales before the cut-off are used. ``rank`` is the number of latent factors.
    """
    validate_integer(count, "count")
    names = [
        f"taste{i}"
        for i in range(
            validate_integer(rank, "rank", minimum=1) + _OVERSAMPLING_DIMENSIONS
        )
    ]
    warehouse = Warehouse(spark, source)
    history = warehouse.customer_lines().filter(
        F.col("invoice_date") < parse_date(cutoff, "cutoff")
    )
    keys = (F.col(key).cast("bigint") for key in ("customer_tk", "product_tk"))
    purchases = materialize(
        warehouse.with_known(history, "product_tk").select(*keys).distinct(),
        "purchases",
    )

    buyer_counts = purchases.groupBy("product_tk").count()
    product_count, mean_buyers = buyer_counts.agg(F.count("*"), F.avg("count")).first()
    # Down-weight popular products so that they do not dominate the factors. Adding the mean does so for rare ones too.
    damping = F.sqrt(F.col("count") + (mean_buyers or 0.0)).alias("damping")
    initial_factors = (
        (F.xxhash64("product_tk", F.lit(name)) / 2.0**63).alias(name) for name in names
    )
    products = materialize(
        buyer_counts.select("product_tk", damping, *initial_factors), "products"
    )
    # Partition by customer so that customer factors are computed and used locally, without a shuffle. Purchases are
    # deduplicated, so the catalogue size bounds the skew, even for the walk-in account.
    num_partitions = math.ceil(
        product_count * (mean_buyers or 0.0) / _PURCHASES_PER_TASK
    )
    by_customer = _repartition_by_customer(
        purchases, max(num_partitions, spark.sparkContext.defaultParallelism)
    )
    for _ in range(_POWER_ITERATIONS):
        customer_factors = _tastes(by_customer, products, names)
        sums = by_customer.join(
            customer_factors.hint("shuffle_hash"), "customer_tk"
        ).groupBy("product_tk")
        sums = sums.agg(
            F.count("*").alias("count"), *_map_columns(names, "sum({})")
        ).select("*", damping)
        products = _orthonormalize(
            sums.select("product_tk", "damping", *_map_columns(names, "{} / damping")),
            names,
        )

    names = names[:rank]
    product_factors = products.select(
        "product_tk", *_map_columns(names, "{} * damping")
    )
    customer_factors = materialize(_tastes(by_customer, products, names), "customers")
    return _top_unpurchased_products(
        by_customer, customer_factors, product_factors, product_count, count
    )


def _repartition_by_customer(purchases: DataFrame, num_partitions: int) -> DataFrame:
    # The keys are never null, but an explicit filter gives all joins the same scan, so that they reuse one shuffle.
    keys_not_null = F.col("customer_tk").isNotNull() & F.col("product_tk").isNotNull()
    return purchases.filter(keys_not_null).repartition(num_partitions, "customer_tk")


def _map_columns(names: list[str], sql_template: str) -> list[Column]:
    return [F.expr(f"{sql_template.format(name)} AS {name}") for name in names]


def _tastes(purchases: DataFrame, products: DataFrame, names: list[str]) -> DataFrame:
    """Compute each customer's latent factors as the mean of the damped factors of their purchased products."""
    damped = products.select(
        "product_tk",
        *_map_columns(names, f"rint({{}} / damping * {_QUANTIZATION_SCALE}D)"),
    )
    by_customer = lookup_join(purchases, damped, "product_tk").groupBy("customer_tk")
    return by_customer.agg(
        *_map_columns(names, f"rint(avg({{}})) / {_QUANTIZATION_SCALE}D")
    )


def _orthonormalize(products: DataFrame, names: list[str]) -> DataFrame:
    """Orthonormalise the factor columns, largest singular value first. Rank-deficient directions become zero."""
    products = materialize(products, "products")
    dim = len(names)

    def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack([batch[name] for name in names])

    def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_gram = sum(
            (to_matrix(batch).T @ to_matrix(batch) for batch in batches),
            np.zeros((dim, dim)),
        )
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "value": partial_gram.ravel()}
        )

    cells = (
        products.mapInArrow(compute_gram, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    gram = np.zeros(dim * dim)
    gram[cells[0].to_numpy()] = cells[1].to_numpy()
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram.reshape(dim, dim), hermitian=True)
    whitening = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-10 * eigenvalues[0], eigenvalues, np.inf)
    )

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*batch.columns[:2], *(whitening.T @ to_matrix(batch).T)],
                names=batch.schema.names,
            )

    return materialize(products.mapInArrow(whiten, products.schema), "products")


def _top_unpurchased_products(
    purchases: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    product_count: int,
    count: int,
) -> DataFrame:
    """Return each customer's top unpurchased products, ranked by the dot product of customer and product factors."""
    names = customers.columns[1:]
    num_blocks, num_groups = (
        max(1, math.ceil(size / TILE_SIDE))
        for size in (product_count, customers.count())
    )
    block = (
        F.pmod(F.xxhash64("product_tk"), F.lit(num_blocks)).cast("int").alias("block")
    )
    group = (
        F.pmod(F.xxhash64("customer_tk"), F.lit(num_groups)).cast("int").alias("group")
    )

    def explode_ids(name: str, num_ids: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_ids - 1))).alias(name)

    def score_tile(users: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("product_tk")
        keys = items["product_tk"].to_numpy()
        item_factors = np.vstack([items[name].to_numpy() for name in names])
        candidates = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))
        ]
        for batch in (
            users.to_batches(max(1, _BLOCK_CELLS // len(keys))) if len(keys) else ()
        ):
            # Casting to float32 turns rounding noise into ties, which are broken by the lowest product key.
            scores = (
                np.column_stack([batch[name] for name in names]) @ item_factors
            ).astype(np.float32)
            bought = batch["bought"]
            row_indices = np.arange(len(batch))
            scores[
                bought.value_parent_indices(), np.searchsorted(keys, bought.flatten())
            ] = -np.inf
            for _ in range(count):
                top_idx = scores.argmax(axis=1)
                candidates.append(
                    (
                        batch["customer_tk"].to_numpy(),
                        keys[top_idx],
                        scores[row_indices, top_idx],
                    )
                )
                scores[row_indices, top_idx] = -np.inf
        return pa.table(
            list(map(np.concatenate, zip(*candidates))),
            names=["customer_tk", "product_tk", "score"],
        )

    # The block size bounds each collected list, even for the walk-in account.
    bought = purchases.groupBy("customer_tk", block).agg(
        F.collect_list("product_tk").alias("bought")
    )
    users = customers.select("*", group, explode_ids("block", num_blocks)).join(
        bought, ["customer_tk", "block"], "left"
    )
    items = products.select("*", block, explode_ids("group", num_groups))
    tiles = users.groupBy("group", "block").cogroup(items.groupBy("group", "block"))
    position = F.row_number().over(
        Window.partitionBy("customer_tk").orderBy(F.desc("score"), "product_tk")
    )
    return (
        tiles.applyInArrow(
            score_tile, "customer_tk bigint, product_tk bigint, score float"
        )
        .filter(F.col("score") > -math.inf)
        .select("customer_tk", position.alias("position"), "product_tk")
        .filter(F.col("position") <= count)
    )
