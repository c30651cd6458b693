"""Infer product categories from product names and sales features to validate the category keywords."""

import math
import string
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.defaults import CONSULT, DENTAL
from clinicmart.functions.money import line_cost, line_sale, safe_divide
from clinicmart.functions.text import has_keyword
from clinicmart.models.clustering import with_cluster
from clinicmart.sources.base import SourceLike
from clinicmart.sources.warehouse import Warehouse
from clinicmart.storage.scratch import materialize

# Words that appear in fewer product names than this are treated as brands rather than product types.
_COMMON_WORD_PRODUCTS = 4
# Weight of the name family's mean, versus the product's own mean, when smoothing sales features.
_FAMILY_WEIGHT = 0.8
# Clusters closer than this, in the scaled units of ``_smoothed_sales_features``, are merged.
_SAME_KIND_DISTANCE = 2
_MIN_FEATURE_SCALE = 0.02
_MAX_GROUPS = 32
# A group is assigned a category if the keyword's lift relative to the whole catalogue exceeds this threshold.
_CATEGORY_LIFT = 5

_CATEGORIES = (CONSULT, DENTAL)
_SALES_FEATURES = ("log_price", "cost_share", "fee_share")


def _tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase words, folding accented and full-width Latin letters to ASCII."""
    latin_chars = map(chr, (*range(0x00C0, 0x0180), *range(0xFF41, 0xFF5B)))
    char_map = {char: unicodedata.normalize("NFKD", char)[0] for char in latin_chars}
    char_map = {
        char: base for char, base in char_map.items() if base in string.ascii_lowercase
    }
    folded = F.translate(
        F.regexp_replace(F.lower(name), r"\p{M}", ""),
        "".join(char_map),
        "".join(char_map.values()),
    )
    return F.regexp_extract_all(folded, F.lit(r"\p{L}{3,}"), 0)


def _with_name_family(products: DataFrame) -> DataFrame:
    """Add ``name_family``: the product name with rare words removed, or null if no words remain."""
    exploded_words = F.posexplode(
        F.array_distinct(_tokenize_name("product_name"))
    ).alias("place", "word")
    words = products.select("product_tk", exploded_words)
    common_words = (
        words.groupBy("word").count().filter(F.col("count") >= _COMMON_WORD_PRODUCTS)
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    families = (
        words.join(common_words, "word")
        .groupBy("product_tk")
        .agg(F.array_join(ordered_words, " ").alias("name_family"))
    )
    return products.join(families, "product_tk", "left")


def _aggregate_sales_features(sales: DataFrame) -> DataFrame:
    """Count paid ``lines`` per product and sum their features: log price, cost-to-sale ratio and fixed-fee flag."""
    features = (
        F.log(line_sale()),
        F.least(F.abs(safe_divide(line_cost(), line_sale())), F.lit(1)),
        (F.col("fixed_sale") != 0).cast("double"),
    )
    return (
        sales.filter((line_sale() > 0) & line_cost().isNotNull())
        .groupBy("product_tk")
        .agg(
            F.count("*").alias("lines"),
            *(
                F.sum(feature).alias(name)
                for name, feature in zip(_SALES_FEATURES, features)
            ),
        )
    )


def _with_family_features(products: DataFrame) -> DataFrame:
    """Add the mean of each feature over all sale lines in the product's name family."""
    means = (
        safe_divide(F.sum(name), F.sum("lines")).alias(f"family_{name}")
        for name in _SALES_FEATURES
    )
    return products.join(
        products.groupBy("name_family").agg(*means), "name_family", "left"
    )


def _smoothed_sales_features(products: DataFrame) -> list[Column]:
    """Return each product's feature means, shrunk towards its name family's. Unsold products use the family means.

    Each feature is scaled by its within-family standard deviation, assuming that products in a family are of the same
    type. This weights each feature by how well it separates product types.
    """
    lines = F.col("lines")
    variances = (
        safe_divide(
            F.sum(lines * (safe_divide(n, lines) - F.col(f"family_{n}")) ** 2),
            F.sum(lines),
        )
        for n in _SALES_FEATURES
    )
    features = []
    for name, variance in zip(_SALES_FEATURES, products.agg(*variances).first()):
        product_mean = safe_divide(name, lines)
        family_mean = F.col(f"family_{name}")
        smoothed = F.coalesce(
            product_mean + _FAMILY_WEIGHT * (family_mean - product_mean),
            product_mean,
            family_mean,
        )
        features.append(smoothed / max(math.sqrt(variance or 0), _MIN_FEATURE_SCALE))
    return features


def _assign_group_categories(clustered: DataFrame) -> DataFrame:
    """Label each group with the keyword that prefixes a word in most of its product names, or that has high lift."""
    words = _tokenize_name("product_name")

    def match_rate(keyword: str) -> Column:
        return F.avg(F.exists(words, lambda word: word.startswith(keyword)).cast("int"))

    baseline_rates = clustered.agg(*map(match_rate, _CATEGORIES)).first()
    labels = (
        F.when(
            match_rate(keyword) > min(0.5, _CATEGORY_LIFT * (baseline_rate or 0)),
            keyword,
        )
        for keyword, baseline_rate in zip(_CATEGORIES, baseline_rates)
    )
    return clustered.groupBy("group_no").agg(F.coalesce(*labels).alias("category"))


def product_name_groups(
    spark: SparkSession, source: SourceLike, *, seed: int = 0
) -> DataFrame:
    """Return every product with its group, the group's category, and a ``finding`` where the keywords disagree.

    Products are clustered on sales features smoothed across similarly named products. A group is labelled consult or
    dental if that keyword is overrepresented in its names. A product in such a group without the keyword, such as
    "Revisit", is flagged ``missed``. A product with a keyword outside such a group, such as "Incidental Supplies", is
    flagged ``wrongly_picked``. A product with no sales of its own or in its name family gets no group.
    """
    warehouse = Warehouse(spark, source)
    with_families = _with_name_family(warehouse.dimension("product_tk", "product_name"))
    with_sales = materialize(
        with_families.join(
            _aggregate_sales_features(warehouse.sales), "product_tk", "left"
        ),
        "products",
    )
    products = materialize(_with_family_features(with_sales), "products")
    features = _smoothed_sales_features(products)
    with_features = products.filter(features[0].isNotNull())
    clustered = with_cluster(
        with_features,
        "group_no",
        features,
        _MAX_GROUPS,
        seed,
        merge_within=_SAME_KIND_DISTANCE,
    )
    groups = clustered.select("product_tk", "group_no").join(
        _assign_group_categories(clustered), "group_no"
    )

    keyword_matches = {
        keyword: has_keyword("product_name", keyword) for keyword in _CATEGORIES
    }
    category = F.col("category")
    is_confirmed = F.coalesce(
        *(
            F.when(is_match & (category == keyword), True)
            for keyword, is_match in keyword_matches.items()
        )
    )
    finding = (
        F.when(is_confirmed | F.col("group_no").isNull(), None)
        .when(category.isNotNull(), "missed")
        .when(keyword_matches[CONSULT] | keyword_matches[DENTAL], "wrongly_picked")
    )
    return products.join(groups, "product_tk", "left").select(
        "product_tk",
        "product_name",
        "name_family",
        F.coalesce("lines", F.lit(0)).alias("paid_lines"),
        "group_no",
        category,
        finding.alias("finding"),
    )
