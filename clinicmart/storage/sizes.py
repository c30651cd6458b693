"""Size estimates for a DataFrame's sources, on disk and in memory."""

from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from clinicmart.functions.text import quoted

Finding = TypeVar("Finding")

_SLOT_BYTES = 8
# Per-row hash table overhead, which dominates the size of narrow rows.
_ROW_BYTES = 64
_MAX_CACHE_ENTRIES = 1_000
_stats_cache: dict[Hashable, object] = {}


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the stored size of all sources of ``df`` without running a job. Unknown sizes count as very large."""
    return sum(map(_get_stored_bytes, _get_leaf_relations(df)))


def estimate_decoded_bytes(df: DataFrame) -> int:
    """Estimate the size of the sources of ``df`` as in-memory hash tables.

    Intended for small sources: each is scanned once and its size is cached.
    """
    spark = df.sparkSession

    def measure_bytes(source) -> int:
        table = DataFrame(
            spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
                spark._jsparkSession, source
            ),
            spark,
        )
        table = table.toDF(*(f"column{i}" for i in range(len(table.columns))))
        row_size_sql = " + ".join(
            [
                f"{_ROW_BYTES}L",
                *(_byte_size_sql(field.name, field.dataType) for field in table.schema),
            ]
        )
        return table.coalesce(1).selectExpr(f"sum({row_size_sql})").collect()[0][0] or 0

    return sum(
        get_or_compute_statistic(
            ("decoded bytes", source.semanticHash(), _get_stored_bytes(source)),
            lambda: measure_bytes(source),
        )
        for source in _get_leaf_relations(df)
    )


def get_or_compute_statistic(
    cache_key: Hashable, compute: Callable[[], Finding]
) -> Finding:
    """Return the cached statistic for ``cache_key``, calling ``compute`` on a cache miss.

    Use only for statistics that affect query plans, never query results.
    """
    statistic = _stats_cache.get(cache_key)
    if statistic is None:
        if len(_stats_cache) >= _MAX_CACHE_ENTRIES:
            _stats_cache.clear()
        statistic = _stats_cache[cache_key] = compute()
    return statistic


def _get_leaf_relations(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _get_stored_bytes(source) -> int:
    return int(source.stats().sizeInBytes())


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for the size of ``expr`` in bytes: a fixed-width slot plus any variable-length or nested data."""
    terms = []
    if isinstance(data_type, StructType):
        terms = [
            _byte_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, MapType):
        item_types = {"map_keys": data_type.keyType, "map_values": data_type.valueType}
        terms = [
            _byte_size_sql(f"{func}({expr})", ArrayType(item_type))
            for func, item_type in item_types.items()
        ]
    elif isinstance(data_type, ArrayType):
        terms = [
            f"coalesce(aggregate({expr}, 0L, (total, item) -> total + {_byte_size_sql('item', data_type.elementType)}), 0)"
        ]
    elif isinstance(data_type, StringType | BinaryType):
        terms = [f"coalesce(octet_length({expr}), 0)"]
    return " + ".join([str(_SLOT_BYTES), *terms])
