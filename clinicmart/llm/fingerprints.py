"""Bottom-k sketches of shingle sets (Broder, 1997; Beyer et al., SIGMOD 2007).

A sketch is the sorted array of a text's ``k`` smallest shingle hashes. It is a uniform sample of the shingles that is
consistent across texts, so sketches can be merged and compared without the texts. With fewer than ``k`` shingles it
is the whole set, and every estimate is exact. All functions must be given the ``k`` that the sketches were built with.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.llm.batches import apply_text_udf
from clinicmart.llm.words import (
    SHINGLE_WORDS,
    Lists,
    sizes_to_bounds,
    concat_ranges,
    shingle_sets,
)

SKETCH_SIZE = 128

_MAX_HASH = 2**63 - 1


def compute_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text, ignoring ASCII case and whitespace differences.

    A text shorter than a shingle has one hash. A null text, or one without words, has an empty sketch.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError("k must be at least 2 and shingle_words at least 1")

    def bottom_k_hashes(texts: list[bytes]) -> pa.Array:
        shingles = shingle_sets(texts, shingle_words)
        sizes = np.minimum(shingles.sizes, k)
        return Lists(
            shingles.values[concat_ranges(shingles.bounds[:-1], sizes)],
            sizes_to_bounds(sizes),
        ).to_arrow()

    return apply_text_udf(text, bottom_k_hashes, "array<long>")


def fingerprint_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add each text's ``sketch``, its hex-encoded ``fingerprint`` and its estimated ``distinct_shingles``.

    Identical texts get identical results. A null or empty text gets an empty sketch, an empty fingerprint and 0. Long
    texts are not truncated, and empty input gives empty output. Other columns are preserved unless they share a name
    with an output column.
    """
    sketched = documents.withColumn("sketch", compute_sketch("text", k, shingle_words))
    sketch = F.col("sketch")
    return sketched.withColumns(
        {
            "fingerprint": to_fingerprint(sketch),
            "distinct_shingles": estimate_distinct_count(sketch, k),
        }
    )


def to_fingerprint(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """Decode a fingerprint back into a sketch."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, -10).cast("long"))


def merge(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the exact sketch of the union of their shingle sets."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, k)


def merge_sketches_by_key(
    parts: DataFrame, key: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged ``sketch`` per value of ``key``, including null, e.g. per book from its chapters or per source.

    Shingles that span two parts count only if the parts overlap by one word less than a shingle. Each task emits
    at most ``k`` hashes per group, so a group may have any number of parts.
    """
    hashes = parts.select(
        F.col(key).alias("group"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("place", rank).filter(F.col("place") <= k)
    return (
        bottom_k.groupBy("group")
        .agg(F.sort_array(F.collect_list("hash")))
        .toDF(key, "sketch")
    )


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count, with a relative error of about ``1 / sqrt(k)``."""
    hash_space_fraction = _sketch_threshold(hashes, k) / 2.0**64 + 0.5
    return F.when(F.size(hashes) < k, F.size(hashes)).otherwise(
        F.try_divide(F.lit(k - 1), hash_space_fraction)
    )


def estimate_jaccard(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
    one, other = _truncate_to_common_threshold(one, other, k)
    return _size_ratio(
        F.array_intersect(one, other), F.array_union(one, other), if_empty=F.lit(1.0)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query``'s shingles that are in ``reference``. Returns 1 for an empty query.

    Returns null when the reference set is so much larger that every query hash exceeds its sketch threshold.
    """
    query_sample, reference_sample = _truncate_to_common_threshold(query, reference, k)
    return _size_ratio(
        F.array_intersect(query_sample, reference_sample),
        query_sample,
        if_empty=F.when(F.size(query) == 0, 1.0),
    )


def _sketch_threshold(hashes: Column, k: int) -> Column:
    """Return the hash value up to which a sketch contains every shingle."""
    return F.coalesce(F.get(hashes, k - 1), F.lit(_MAX_HASH))


def _truncate_to_common_threshold(
    one: Column, other: Column, k: int
) -> tuple[Column, Column]:
    """Truncate both sketches to the lower threshold so that they sample their sets at the same rate."""
    threshold = F.least(_sketch_threshold(one, k), _sketch_threshold(other, k))
    return F.filter(one, lambda value: value <= threshold), F.filter(
        other, lambda value: value <= threshold
    )


def _size_ratio(subset: Column, superset: Column, if_empty: Column) -> Column:
    return F.coalesce(F.try_divide(F.size(subset), F.size(superset)), if_empty)
