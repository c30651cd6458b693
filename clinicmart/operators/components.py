"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.operators.joins import lookup_join
from clinicmart.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the ID of its connected ``component``.

    Each iteration draws a new pseudo-random order and merges every node into its first neighbour, itself included.
    The graph shrinks geometrically for any topology, so even a long chain takes O(log n) iterations, and completed
    components drop out. Each iteration is materialised, so losing an executor recomputes at most one iteration.

    Args:
        edges: undirected edges in the columns ``a`` and ``b``. Duplicate edges and self-loops are ignored.
    """
    mappings = []
    graph = _build_simple_graph(edges)
    for iteration in count():
        if graph.isEmpty():
            break
        mappings.append(_find_merge_targets(graph, iteration))
        graph = _build_simple_graph(
            _remap_nodes(
                _remap_nodes(graph, "a", mappings[-1]),
                "b",
                mappings[-1],
                keys_from=graph,
            )
        )

    labels = mappings.pop() if mappings else graph.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _remap_nodes(mapping, "component", labels)
    return labels


def _build_simple_graph(edges: DataFrame) -> DataFrame:
    pairs = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(pairs.distinct(), "edges")


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    node_pairs = [("a", "a"), ("a", "b"), ("b", "a"), ("b", "b")]
    neighbours = edges.select(
        F.inline(
            F.array(
                *(
                    F.struct(F.col(x).alias("node"), F.col(y).alias("neighbour"))
                    for x, y in node_pairs
                )
            )
        )
    )
    representative = F.min_by("neighbour", F.xxhash64(F.lit(iteration), "neighbour"))
    return materialize(
        neighbours.groupBy("node").agg(representative.alias("component")), "merges"
    )


def _remap_nodes(
    df: DataFrame, node_col: str, mapping: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, leaving unmapped nodes unchanged."""
    joined_df = lookup_join(
        df, mapping.toDF(node_col, "_target"), node_col, keys_from=keys_from
    )
    return joined_df.withColumn(node_col, F.coalesce("_target", node_col)).drop(
        "_target"
    )
