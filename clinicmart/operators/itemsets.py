"""Frequent itemsets up to a maximum size, mined level by level as in Apriori (Agrawal and Srikant, VLDB 1994).

Spark's ``FPGrowth`` cannot limit the itemset size, and would list all 2^100 subsets of a few similar hospital stays.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.functions.arguments import validate_proportion, validate_integer
from clinicmart.operators.columns import stack
from clinicmart.operators.joins import lookup_join
from clinicmart.storage.scratch import materialize


def frequent_itemsets(
    basket_items: DataFrame, max_size: int, min_baskets: int, min_support: float
) -> DataFrame:
    """Find the itemsets of 2 to ``max_size`` items that meet both the ``min_baskets`` and ``min_support`` thresholds.

    Infrequent items are pruned first, which bounds the size of any basket by the mean number of rows per basket divided
    by ``min_support``. Beyond pairs, only frequent itemsets are extended, and only by items that form a frequent pair
    with every member, so the cost of a large basket scales with its frequent itemsets rather than with all its subsets.

    Args:
        basket_items: non-null ``basket`` and ``item`` columns. Duplicate rows do not affect the result.

    Returns:
        ``items`` in ascending order, the number of ``baskets`` containing them all, and their fraction as ``support``.
    """
    validate_integer(max_size, "max_size", minimum=2)
    support_fraction = Fraction(str(validate_proportion(min_support, "min_support")))
    basket_count = basket_items.select("basket").distinct().count()
    min_count = max(
        validate_integer(min_baskets, "min_baskets"),
        math.ceil(support_fraction * basket_count),
    )

    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        lookup_join(
            basket_items, materialize(frequent_items, "items"), "item", "left_semi"
        )
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("rest"))
        .filter(F.size("rest") > 1)
        .select("rest"),
        "baskets",
    )

    def count_frequent(occurrences: DataFrame, *key: str) -> DataFrame:
        counts = occurrences.groupBy(*key).agg(F.count("*").alias("baskets"))
        return materialize(counts.filter(F.col("baskets") >= min_count), "itemsets")

    # An occurrence is an itemset in one basket: a column per item, plus the items that sort after them in ``rest``.
    item_cols = [f"item{i}" for i in range(max_size)]
    levels = {
        2: count_frequent(
            _extend(_extend(baskets, item_cols[0]), item_cols[1]), *item_cols[:2]
        )
    }
    paired_items = levels[2].groupBy(item_cols[0]).agg(F.collect_set(item_cols[1]))

    for k in range(3, max_size + 1):
        occurrences = baskets
        for prefix_size, item_col in enumerate(item_cols[: k - 1], start=1):
            occurrences = _extend(
                occurrences.filter(F.size("rest") > k - prefix_size), item_col
            )
            if prefix_size in levels:
                occurrences = lookup_join(
                    occurrences,
                    levels[prefix_size],
                    item_cols[:prefix_size],
                    "left_semi",
                )
            occurrences = (
                lookup_join(
                    occurrences,
                    paired_items.toDF(item_col, "partners"),
                    item_col,
                    "inner",
                )
                .withColumn("rest", F.array_intersect("rest", "partners"))
                .drop("partners")
            )
        levels[k] = count_frequent(
            _extend(occurrences, item_cols[k - 1]), *item_cols[:k]
        )

    itemsets = stack(
        level.select(F.array(*item_cols[:k]).alias("items"), "baskets")
        for k, level in levels.items()
    )
    return itemsets.withColumn("support", F.try_divide("baskets", F.lit(basket_count)))


def _extend(occurrences: DataFrame, item_col: str) -> DataFrame:
    """Extend each itemset by one item: explode ``rest`` into ``item_col``, keeping the later items in ``rest``."""
    return (
        occurrences.select("*", F.posexplode("rest").alias("_position", item_col))
        .withColumn("rest", F.slice("rest", F.col("_position") + 2, F.size("rest")))
        .drop("_position")
    )
