"""Near-duplicate detection for texts within an edit distance of 1, without an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.storage.scratch import materialize

# Records with the same text are hashed into this many tiles to spread pair generation across tasks.
_TILES = 128


def find_near_duplicate_pairs(records_df: DataFrame) -> DataFrame:
    """Find all pairs of records in the same group whose texts have a Levenshtein distance of at most 1.

    Matching runs on distinct texts, and only the matches are joined back to the records. The result is exact.

    Args:
        records_df: records with a unique ``id``, a ``group`` and a ``text``, all non-null.

    Returns:
        One row per pair, with ``id`` (the lower ID), ``other_id``, ``group`` and ``distance`` (0 or 1).
    """
    tiled_df = records_df.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(_TILES)))
    texts_df = materialize(
        tiled_df.groupBy("group", "text").agg(
            F.min("id").alias("text_id"),
            F.count("*").alias("records"),
            F.collect_set("tile").alias("tiles"),
        ),
        "texts",
    )
    exact_pairs_df = texts_df.filter(F.col("records") > 1).select(
        "text_id", F.col("text_id").alias("other_text_id")
    )
    matches_df = (
        _generate_candidate_pairs(texts_df)
        .union(exact_pairs_df)
        .join(texts_df, "text_id")
        .join(_add_other_prefix(texts_df), "other_text_id")
        .withColumn("distance", F.levenshtein("text", "other_text", threshold=1))
        .filter((F.col("distance") >= 0) & (F.col("group") == F.col("other_group")))
    )
    return (
        matches_df.withColumn("tile", F.explode("tiles"))
        .withColumn("other_tile", F.explode("other_tiles"))
        .join(tiled_df, ["group", "text", "tile"])
        .join(_add_other_prefix(tiled_df), ["other_group", "other_text", "other_tile"])
        .filter((F.col("distance") > 0) | (F.col("id") < F.col("other_id")))
        .select(
            F.least("id", "other_id"), F.greatest("id", "other_id"), "group", "distance"
        )
        .toDF("id", "other_id", "group", "distance")
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _generate_candidate_pairs(texts_df: DataFrame) -> DataFrame:
    """Pair texts that are equal after deleting a character from one, or the character at the same position from both.

    Each text is shuffled as one hash per character. Texts are distinct, so the number sharing a deletion variant is
    bounded by its length times the alphabet size. Barring hash collisions, every candidate is a true match.
    """
    position = F.col("cut")
    variant_text = F.when(position == 0, F.col("text")).otherwise(
        F.overlay("text", F.lit(""), position, F.lit(1))
    )
    variants_df = materialize(
        texts_df.withColumn("cut", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .select(F.xxhash64("group", variant_text).alias("variant"), position, "text_id")
        .withColumn("sharers", F.count("*").over(Window.partitionBy("variant")))
        .filter(F.col("sharers") > 1),
        "variants",
    )
    is_substitution = (position == F.col("other_cut")) & (
        F.col("text_id") < F.col("other_text_id")
    )
    is_insertion = (
        (position == 0)
        & (F.col("other_cut") > 0)
        & (F.col("text_id") != F.col("other_text_id"))
    )
    id_columns = ("text_id", "other_text_id")
    return (
        variants_df.join(
            _add_other_prefix(variants_df), F.col("variant") == F.col("other_variant")
        )
        .filter(is_substitution | is_insertion)
        .select(F.least(*id_columns), F.greatest(*id_columns))
        .toDF(*id_columns)
        .distinct()
    )
