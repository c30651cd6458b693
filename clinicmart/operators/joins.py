"""Skew-safe many-to-one joins against a lookup table with one row per join key.

A shared walk-in account, its placeholder patient or a null key can each account for a third of all sale lines.
Shuffling on such a key would send them to one task, so ``lookup_join`` either avoids the shuffle or salts the key.
"""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from clinicmart.functions.text import quoted
from clinicmart.storage.scratch import materialize
from clinicmart.storage.sizes import (
    estimate_decoded_bytes,
    get_or_compute_statistic,
    estimate_source_bytes,
)

BROADCAST_BYTES_SETTING = "spark.clinicmart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

ROWS_PER_KEY_SETTING = "spark.clinicmart.rowsPerKey"
DEFAULT_ROWS_PER_KEY = 100_000

# Any key ranked below this limit holds less than 0.01% of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 65_536
# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS_PER_KEY = 100
# ID columns come first, so a few leading columns distinguish rows while still allowing the rest to be pruned.
_MAX_SALT_COLUMNS = 3
_SALT_TYPES = (
    NumericType,
    StringType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
# Bloom filter size in 64-bit words, and bits set per key within one word. Sized for a few million keys.
_FILTER_WORDS, _FILTER_BITS = 1 << 19, 4


def get_max_rows_per_key(df: DataFrame) -> int:
    """Return the maximum number of rows per key that one task should process before the key is split."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY))
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df``, which must be no larger than its source data, is small enough to broadcast.

    Small files can hold any amount of highly compressible data, so the decoded size is checked as well.
    """
    return is_cheap_to_scan(df) and estimate_decoded_bytes(
        df
    ) <= _get_broadcast_threshold(df)


def is_cheap_to_scan(df: DataFrame) -> bool:
    """Return whether the source data of ``df`` is within the broadcast threshold, regardless of its decoded size."""
    return estimate_source_bytes(df) <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large input so that ``lookup_join`` uses its size rather than the input's."""
    return (
        summary_df
        if is_broadcastable(summary_df)
        else materialize(summary_df, "summary")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key. The columns of ``df`` stay first and keep their order.

    A lookup table known to be small is broadcast. If ``df`` is small instead, as in a nightly batch, its keys are
    broadcast to prefilter the lookup table. Otherwise the join keys are sampled to find hot keys, which are salted.
    Sampling only affects partitioning; the result always equals that of a plain join.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        keys_from: a superset of ``df`` that is cheaper to scan, such as the fact table before its joins.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"lookup cannot do a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    conflicting_columns = sorted(set(lookup_df.columns) & set(df.columns) - set(keys))
    if conflicting_columns and how in ("left", "inner"):
        raise ValueError(
            f"both sides of the join have the columns {', '.join(conflicting_columns)}"
        )

    if is_broadcastable(lookup_df):
        return _join(df, F.broadcast(lookup_df), keys, how)
    if how == "left_semi":
        # Use an equivalent inner join: Spark would push a semi join, and its shuffle, below more selective joins.
        lookup_df, how = lookup_df.select(*keys), "inner"
    # Without the hint, Spark would underestimate the table from its file size and auto-broadcast it.
    strategy = "merge" if is_cheap_to_scan(lookup_df) else None
    if df.isStreaming:
        return _join(df, lookup_df, keys, how, strategy)
    key_source_df = df if keys_from is None else keys_from
    if not is_broadcastable(key_source_df):
        return salted_join(df, lookup_df, keys, how, key_source_df, strategy)
    filtered_lookup_df = lookup_df.join(
        F.broadcast(key_source_df.select(*keys).distinct()), keys, "left_semi"
    )
    return _join(df, filtered_lookup_df, keys, how, strategy)


def flag_candidates(
    df: DataFrame, lookup_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add the boolean column ``name``, true for every row whose ``key`` is in ``lookup_df`` and a few false positives.

    Rows are checked against a broadcast Bloom filter of bounded size, so ``df`` is not shuffled. The false positive
    rate grows with the number of keys, so the flagged rows still need an exact join.
    """
    if (
        df.schema[key].dataType.simpleString()
        != lookup_df.schema[key].dataType.simpleString()
    ):
        # Equal keys of different types have different hashes.
        return df.withColumn(name, F.lit(True))
    key_hash = F.xxhash64(key)
    word = F.pmod(F.shiftright(key_hash, 6 * _FILTER_BITS), F.lit(_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, 6 * bit).bitwiseAND(63).cast("int")
        for bit in range(_FILTER_BITS)
    )
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), map(_bit_mask, bit_positions))
    bloom_df = materialize(
        lookup_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits")),
        "filter",
    )
    hit = F.col(key).isNotNull() & F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return (
        df.join(F.broadcast(bloom_df), word == F.col("_word"), "left")
        .withColumn(name, hit)
        .drop("_word", "_bits")
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` against a table that matches few rows. If it is large, only candidate rows are shuffled.

    In that case, a join that keeps unmatched rows evaluates ``df`` twice, so ``df`` must be deterministic.
    """
    if is_broadcastable(lookup_df):
        return lookup_join(df, lookup_df, key, how)
    candidates_df, unmatched_df = split_candidates(df, lookup_df, key)
    joined_df = lookup_join(candidates_df, lookup_df, key, how, keys_from=df)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def split_candidates(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``lookup_df`` and rows whose key definitely is not."""
    flagged_df = flag_candidates(df, lookup_df, key, "_candidate")
    is_candidate = F.col("_candidate")
    return flagged_df.filter(is_candidate).drop("_candidate"), flagged_df.filter(
        ~is_candidate
    ).drop("_candidate")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    keys_from: DataFrame,
    strategy: str | None = "merge",
) -> DataFrame:
    """Run the shuffle variant of ``lookup_join``, salting the keys that are hot in ``keys_from``."""
    if hot_keys := _find_hot_keys(keys_from.select(*keys)):
        return _join(
            *_salt_hot_keys(df, lookup_df, keys, hot_keys),
            [*keys, "_slice"],
            how,
            strategy,
        ).drop("_slice")
    return _join(df, lookup_df, keys, how, strategy)


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    strategy: str | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` without moving the key columns to the front."""
    aliases = {key: f"_table_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    lookup_df = lookup_df.withColumnsRenamed(aliases)
    return df.join(
        lookup_df.hint(strategy) if strategy else lookup_df, conditions, how
    ).drop(*aliases.values())


def _find_hot_keys(df: DataFrame) -> dict[int, int]:
    """Map the hash of each key with too many rows for one task to the number of salt buckets it needs.

    ``df`` holds only the key columns. The result is bounded and cached, so joins on the same columns share one sample.
    """
    max_rows = get_max_rows_per_key(df)
    fraction = min(1.0, _SAMPLED_ROWS_PER_KEY / max_rows)

    def sample_keys() -> dict[int, int]:
        hot_keys_df = (
            df.sample(fraction, seed=0)
            .groupBy(F.xxhash64(*df.columns))
            .agg(F.ceil(F.count("*") / (fraction * max_rows)).alias("slices"))
            .filter(F.col("slices") > 1)
            .orderBy(F.desc("slices"))
            .limit(_MAX_HOT_KEYS)
        )
        return {
            key_hash: min(buckets, _MAX_SALT_BUCKETS)
            for key_hash, buckets in hot_keys_df.collect()
        }

    return get_or_compute_statistic(
        ("hot keys", df.semanticHash(), estimate_source_bytes(df), max_rows),
        sample_keys,
    )


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], hot_keys: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Distribute each hot key's rows across its salt buckets, and replicate its lookup row to every bucket.

    The salt hashes the row's content, to spread a key that fills one partition, and its partition ID, to separate
    duplicate rows. Unlike a random number or a row position, both are deterministic across task retries.
    """
    hot_key_entries = F.from_json(
        F.lit(json.dumps(list(hot_keys.items()))), "array<array<bigint>>"
    )
    bucket_counts_df = (
        df.sparkSession.range(1)
        .select(F.explode(hot_key_entries).alias("entry"))
        .select(
            F.col("entry")[0].alias("_hot_key"),
            F.col("entry")[1].cast("int").alias("_slices"),
        )
    )
    # Equal keys of different types have different hashes.
    schema = df.schema.toNullable()
    key_hash = F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in keys))

    def add_bucket_count(side_df: DataFrame) -> DataFrame:
        return side_df.join(
            F.broadcast(bucket_counts_df), key_hash == F.col("_hot_key"), "left"
        ).drop("_hot_key")

    salt_fields = [
        field
        for field in df.schema
        if field.name not in keys and isinstance(field.dataType, _SALT_TYPES)
    ]
    salt = F.xxhash64(
        F.spark_partition_id(),
        *(quoted(field.name) for field in salt_fields[:_MAX_SALT_COLUMNS]),
    )
    buckets = F.coalesce("_slices", F.lit(1))
    salted_df = add_bucket_count(df).withColumn(
        "_slice", F.when(buckets > 1, F.pmod(salt, buckets).cast("int")).otherwise(0)
    )
    replicated_df = add_bucket_count(lookup_df).withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), buckets - 1))
    )
    return salted_df.drop("_slices"), replicated_df.drop("_slices")


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``. Large counts are split across tasks."""
    chunk_size = get_max_rows_per_key(df)
    repeat_count = F.col(count_column)
    chunks_df = (
        df.filter(repeat_count > chunk_size)
        .withColumn(
            "_made",
            F.explode(F.sequence(F.lit(0), repeat_count - 1, F.lit(chunk_size))),
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_made")
        .withColumn(
            count_column, F.least(repeat_count - F.col("_made"), F.lit(chunk_size))
        )
        .drop("_made")
    )
    return (
        df.filter(repeat_count <= chunk_size)
        .unionByName(chunks_df)
        .withColumn(
            count_column, F.explode(F.array_repeat(F.lit(0), repeat_count.cast("int")))
        )
        .drop(count_column)
    )
