"""Version-based deduplication of records that were delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.operators.joins import (
    is_broadcastable,
    lookup_join,
    materialize_summary,
    split_candidates,
)


def add_max_version(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Add ``_newest``: the maximum ``version_column`` value for the row's key, or null if the key has only one row.

    An aggregation is used instead of a window, so no key has to fit in one task and only the few duplicate keys take
    part in the join. Key comparison is null-safe.
    """
    return _join_max_version(df, keys, _find_duplicate_keys(df, keys, version_column))


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the rows with the latest version for each key, dropping exact duplicates. Key comparison is null-safe.

    Distinct rows that tie on the version are all kept, since a record may span several rows.
    """
    duplicate_keys_df = _find_duplicate_keys(df, keys, version_column)
    is_unique = F.col("_newest").isNull()
    is_latest = F.col(version_column) == F.col("_newest")
    if is_broadcastable(duplicate_keys_df):
        # With a broadcast join, rows with a unique key can skip the shuffle entirely.
        joined_df = _join_max_version(df, keys, duplicate_keys_df)
        return (
            joined_df.filter(is_unique)
            .union(joined_df.filter(is_latest).distinct())
            .drop("_newest")
        )
    keyed_df = df.withColumn("_key", F.struct(*keys))
    candidates_df, unique_df = split_candidates(keyed_df, duplicate_keys_df, "_key")
    joined_df = lookup_join(
        candidates_df, duplicate_keys_df, "_key", keys_from=keyed_df
    )
    return unique_df.drop("_key").union(
        joined_df.filter(is_unique | is_latest).drop("_key", "_newest").distinct()
    )


def _find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    return materialize_summary(
        df.groupBy(*keys)
        .agg(F.max(version_column).alias("_newest"), F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
        .select(F.struct(*keys).alias("_key"), "_newest")
    )


def _join_max_version(
    df: DataFrame, keys: Sequence[str], duplicate_keys_df: DataFrame
) -> DataFrame:
    return lookup_join(
        df.withColumn("_key", F.struct(*keys)), duplicate_keys_df, "_key"
    ).drop("_key")
