"""Price outlier detection for sale lines.

Lines have no quantity, so a high price may just be a large pack. Cost also scales with quantity, so lines are compared
by their price-to-cost ratio. Only lines without a cost fall back to the raw price, which has a wider spread.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.operators.joins import lookup_join
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import materialize

# Log prices are bucketed into 1% bins. A histogram of the bins has a bounded size and gives exact medians.
_PRICE_BIN_SCALE = 100
# Groups with fewer lines fall back to the price level and spread of the broader group.
_MIN_LINES = 5
# An outlier must exceed this multiple of its product's 90th-percentile absolute deviation.
_OUTLIER_SPREAD_MULTIPLIER = 3

_BASIS_KEY = ("basis",)
_PRODUCT_KEY = ("basis", "product_tk")
_PRODUCT_CLINIC_YEAR_KEY = (*_PRODUCT_KEY, "clinic_tk", "sale_year")
# The expected log price is additive: a baseline across all products, plus a product effect, a clinic-year effect and a
# product-clinic-year interaction.
_EFFECT_KEYS = (
    _PRODUCT_KEY,
    ("basis", "clinic_tk", "sale_year"),
    _PRODUCT_CLINIC_YEAR_KEY,
)


def _with_quantile(
    histogram: DataFrame, key: tuple[str, ...], value: Column, probability: float
) -> DataFrame:
    """Add the exact ``quantile`` of ``value`` per ``key``, or null for small groups. It is never a unique maximum."""
    line_count = F.sum("count")
    group_window = Window.partitionBy(*key)
    cumulative_count = line_count.over(group_window.orderBy("value"))
    total_count = line_count.over(group_window)
    quantiles = materialize(
        histogram.groupBy(*key, value.alias("value"))
        .agg(line_count.alias("count"))
        .withColumn(
            "reached",
            (cumulative_count > probability * (total_count - 1))
            & (total_count >= _MIN_LINES),
        )
        .filter(F.col("reached"))
        .groupBy(*key)
        .agg(F.min("value").alias("quantile"))
        .select(F.struct(*key).alias("key"), "quantile"),
        "price-quantiles",
    )
    return lookup_join(
        histogram.withColumn("key", F.struct(*key)), quantiles, "key"
    ).drop("key")


def _find_outlier_bins(histogram: DataFrame, factor: float) -> DataFrame:
    """Return the histogram bins that are far from the expected price, with their ``deviation``.

    Each effect is estimated as the median residual after the previous effects, which is robust to pricing errors.
    """
    deviation = F.col("deviation")
    quantile = F.col("quantile")
    pooled = _with_quantile(histogram, _BASIS_KEY, F.col("step"), 0.5)
    histogram = pooled.withColumn(
        "deviation", F.col("step") - F.coalesce(quantile, F.lit(0))
    ).drop("quantile")
    histogram = _with_quantile(
        histogram, _BASIS_KEY, F.abs(deviation), 0.9
    ).withColumnRenamed("quantile", "pooled")
    for key in _EFFECT_KEYS:
        with_effect = _with_quantile(histogram, key, deviation, 0.5)
        histogram = with_effect.withColumn(
            "deviation", deviation - F.coalesce(quantile, F.lit(0))
        ).drop("quantile")
    spread = F.coalesce(quantile, "pooled")
    is_outlier = (F.abs(deviation) > _PRICE_BIN_SCALE * math.log(factor)) & (
        F.abs(deviation) > _OUTLIER_SPREAD_MULTIPLIER * spread
    )
    return _with_quantile(histogram, _PRODUCT_KEY, F.abs(deviation), 0.9).filter(
        is_outlier
    )


def unusual_sale_lines(
    spark: SparkSession, source: SourceLike, *, factor: float = 2.5
) -> DataFrame:
    """Return the sale lines priced far from the expected price for their product, clinic and year.

    A line must deviate by at least ``factor`` in either direction, and by much more than the product's normal spread.
    ``price_ratio`` is ``unit_sale`` divided by ``usual_price``, and ``basis`` indicates whether that price was scaled
    by the line's cost. Refunds are evaluated like sales. Free items and, by default, half prices are treated as
    intentional. Products with fewer than five lines fall back to statistics pooled across all products.
    """
    if factor <= 1:
        raise ValueError(f"factor must be above 1, got {factor!r}")
    warehouse = Warehouse(spark, source)
    price = F.col("unit_sale").cast("double")
    cost = F.col("unit_cost").cast("double")
    measures = {"cost": F.abs(F.try_divide(price, cost)), "price": F.abs(price)}
    lines = (
        warehouse.lines()
        .filter((price != 0) & F.col("product_tk").isNotNull())
        .withColumn("sale_year", F.year("invoice_date"))
        .withColumns(
            {
                basis: F.rint(_PRICE_BIN_SCALE * F.log(measure)).cast("int")
                for basis, measure in measures.items()
            }
        )
    )
    bins = lines.unpivot(
        list(_PRODUCT_CLINIC_YEAR_KEY[1:]), list(measures), "basis", "step"
    ).dropna(subset="step")
    histogram = materialize(
        bins.groupBy(*_PRODUCT_CLINIC_YEAR_KEY, "step").count(), "price-histogram"
    )
    bin_key = F.struct(*_PRODUCT_CLINIC_YEAR_KEY, "step").alias("entry")
    outlier_bins = materialize(
        _find_outlier_bins(histogram, factor).select(bin_key, "deviation"),
        "unusual-prices",
    )

    basis = F.when(F.col("cost").isNotNull(), "cost").otherwise("price")
    binned_lines = lines.withColumns(
        {"basis": basis, "step": F.coalesce("cost", "price")}
    ).select("*", bin_key)
    outlier_lines = lookup_join(binned_lines, outlier_bins, "entry", "inner")
    price_ratio = F.exp(F.col("deviation") / _PRICE_BIN_SCALE)
    return warehouse.attach(outlier_lines, "product_tk", "product_name").select(
        "sale_id",
        "visit_id",
        "clinic_tk",
        "user_tk",
        "invoice_date",
        "product_tk",
        "product_name",
        "unit_cost",
        "unit_sale",
        F.round(price / price_ratio, 2).alias("usual_price"),
        F.round(price_ratio, 4).alias("price_ratio"),
        "basis",
    )
