"""Near-duplicate detection with min-max hashing (Ji et al., ICDM 2013). Every edge is verified on full shingle sets.

Texts with identical shingle sets are collapsed into one node. Nodes whose signatures match in a band share an LSH
bucket, and only those are compared. A skewed bucket may hold a third of the corpus, so its pairs are never enumerated.
Instead:

1. Compare each node with one hub node from its buckets. This connects almost every duplicate group as a tree.
2. In buckets that still contain multiple trees, keep a node only if enough of its shingles occur in other trees.
   This prunes texts that only share boilerplate and copies that are too heavily edited, with no false negatives.
3. Compare the remaining candidates exhaustively in bounded-size tiles, emitting only edges that merge two trees.

No match between two nodes that share a bucket is lost, and no caps are applied.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicmart.llm.batches import apply_text_udf, record
from clinicmart.llm.columns import attach, text_key
from clinicmart.llm.words import GOLDEN_GAMMA, SHINGLE_WORDS, Lists, mix64, shingle_sets
from clinicmart.operators.components import connected_components
from clinicmart.operators.joins import lookup_join, salted_join
from clinicmart.storage.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with a probability of at most ``(1 - s ** band_size) ** bands``. By
    default that is 2 in a million at the threshold, and 5 in a billion at 0.8.

    Attributes:
        threshold: minimum Jaccard similarity of the shingle sets.
        bands: number of bands; must be even. Half use minima and half maxima, so each permutation serves two bands.
        tile_shingles: approximate number of shingles on each side of a tile.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    bands: int = 48
    band_size: int = 5
    tile_shingles: int = 250_000

    def __post_init__(self):
        counts = (self.shingle_words, self.bands, self.band_size, self.tile_shingles)
        if not 0 < self.threshold <= 1 or min(counts) < 1 or self.bands % 2:
            raise ValueError(
                "the threshold must lie in (0, 1], all counts must be positive, and bands even"
            )

    def suffices(self, overlap, size, other_size):
        """Check whether the overlap meets the Jaccard threshold, using exact arithmetic on columns or arrays."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return threshold.denominator * overlap >= threshold.numerator * (
            size + other_size - overlap
        )

    def signatures(self, shingles: Lists) -> np.ndarray:
        """Return one signature row per set: its minimum under each permutation, followed by the maxima."""
        num_permutations = self.bands // 2 * self.band_size
        # Multiplication by an odd number is a permutation of the 32-bit integers.
        multipliers = (
            mix64(
                np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).astype(np.uint32)
            | 1
        )
        hashes = shingles.values.astype(np.uint32)
        non_empty = np.flatnonzero(shingles.sizes)
        starts = shingles.bounds[non_empty]
        permuted = np.empty_like(hashes)
        min_max = np.zeros((2, num_permutations, len(shingles.sizes)), np.uint64)
        for index, multiplier in enumerate(multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            min_max[0, index, non_empty] = np.minimum.reduceat(permuted, starts)
            min_max[1, index, non_empty] = np.maximum.reduceat(permuted, starts)
        return min_max.reshape(2 * num_permutations, -1).T

    def buckets(self, shingles: Lists) -> Lists:
        """Return the LSH bucket keys of each set, one per signature band."""
        bands = self.signatures(shingles).reshape(-1, self.bands, self.band_size)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for index in range(self.band_size):
            keys = mix64(keys * GOLDEN_GAMMA + bands[:, :, index])
        return Lists(
            keys.ravel().view(np.int64), np.arange(len(bands) + 1) * self.bands
        )


def find_near_duplicate_groups(
    documents: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is kept. Text that is
    null or has no words has no shingles and matches nothing. Rows are grouped by text only, so duplicate rows get the
    same result; ``component_id`` is null only if the component has no non-null id. Other columns are ignored, long
    texts are compared in full, the threshold is inclusive, and empty input produces empty output.
    """
    with scratch_scope() as persist:
        return persist(
            _build_duplicate_groups(documents, method).drop("text_key"), "groups"
        )


def drop_near_duplicates(
    documents: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, unmodified and deduplicated by id and text."""
    with scratch_scope() as persist:
        key_counts = (
            _build_duplicate_groups(documents, method)
            .groupBy(F.struct("doc_id", "text_key").alias("key"), "kept")
            .count()
        )
        duplicate_keys = persist(
            key_counts.filter(~F.col("kept") | (F.col("count") > 1)), "surplus"
        )
    key = F.struct("doc_id", text_key().alias("text_key"))
    unique_docs = attach(documents, key, duplicate_keys, "left_anti")
    if duplicate_keys.filter("kept").isEmpty():
        return unique_docs
    exact_duplicates = attach(
        documents, key, duplicate_keys.filter("kept"), "left_semi"
    )
    return unique_docs.union(
        exact_duplicates.groupBy(key.alias("key"))
        .agg(F.first(F.struct("*")).alias("row"))
        .select("row.*")
    )


def _build_duplicate_groups(documents: DataFrame, method: MinMaxHash) -> DataFrame:
    texts = documents.select("doc_id", text_key().alias("text_key"), "text")
    signatures = texts.select(
        "doc_id", "text_key", _compute_signature(method).alias("signed")
    ).select("doc_id", "text_key", "signed.*")
    signatures = materialize(signatures, "signatures")
    nodes = materialize(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id"), F.min("text_key"), F.first("buckets"))
        .toDF("set_key", "size", "first_id", "text_key", "buckets")
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    components = _find_components(nodes, texts, method)

    members = lookup_join(
        nodes.select("node", "set_key", "first_id"), components, "node"
    )
    min_ids = (
        members.dropna(subset="tree")
        .groupBy("tree")
        .agg(F.min("first_id").alias("component_id"))
    )
    labels = lookup_join(members, materialize(min_ids, "components"), "tree")
    labels = materialize(
        labels.select(
            "set_key", F.coalesce("component_id", "first_id").alias("component_id")
        ),
        "names",
    )
    component_id = F.coalesce("component_id", "doc_id")
    return lookup_join(signatures.drop("buckets"), labels, "set_key").select(
        "doc_id",
        "text_key",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_signature(method: MinMaxHash) -> Column:
    def hash_batch(texts: list[bytes]) -> pa.Array:
        shingles = shingle_sets(texts, method.shingle_words)
        set_keys = [
            xxhash.xxh3_128_digest(shingles.of(index)) for index in range(len(texts))
        ]
        return record(
            n_shingles=shingles.sizes,
            set_key=set_keys,
            buckets=method.buckets(shingles).to_arrow(),
        )

    return apply_text_udf(
        "text", hash_batch, "n_shingles long, set_key binary, buckets array<long>"
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Label each ``node`` that shares a bucket with its connected component, in the ``tree`` column."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    members = materialize(
        lookup_join(members, materialize(shared_buckets, "buckets"), "bucket", "inner"),
        "members",
    )
    candidates = materialize(
        members.groupBy("node").agg(F.sum("crowd").alias("centrality")), "candidates"
    )
    sets = _compute_node_shingles(
        lookup_join(nodes.select("node", "text_key"), candidates, "node", "left_semi"),
        texts,
        method,
    )

    trees = _build_hub_trees(members, candidates, sets, method)
    unresolved = _find_multi_tree_buckets(
        lookup_join(members.drop("crowd"), trees, "node", "inner")
    )
    if unresolved.isEmpty():
        return trees
    edges = _compare_in_tiles(_prune_candidates(unresolved, sets, method), sets, method)
    merged = lookup_join(
        trees, connected_components(edges).toDF("tree", "component"), "tree"
    )
    return materialize(
        merged.select("node", F.coalesce("component", "tree").alias("tree")), "trees"
    )


def _compute_node_shingles(
    nodes: DataFrame, texts: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Return ``shingles`` for each given ``node``. Recomputing these few is cheaper than storing them for all texts."""
    node_texts = lookup_join(
        texts, materialize(nodes, "wanted"), "text_key", "inner"
    ).select("node", "text")
    shingles = apply_text_udf(
        "text",
        lambda batch: shingle_sets(batch, method.shingle_words).to_arrow(),
        "array<long>",
    )
    return materialize(
        node_texts.dropDuplicates(["node"]).select("node", shingles.alias("shingles")),
        "sets",
    )


def _build_hub_trees(
    members: DataFrame, candidates: DataFrame, sets: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Map each candidate ``node`` to the root of its ``tree``, using one comparison per node.

    A bucket's hub is the member with the largest total bucket size, which among edited copies is the one closest to
    the original. Each node is compared with its most frequent hub. Hubs rank above their members, preventing cycles.
    """
    hubs = lookup_join(members, candidates, "node", "inner").groupBy("bucket")
    hubs = materialize(
        hubs.agg(F.max(F.struct("centrality", "node", "size")).alias("hub")), "hubs"
    )
    size_filter = method.suffices(
        F.least("size", "hub.size"), F.col("size"), F.col("hub.size")
    )
    node_hubs = lookup_join(members, hubs, "bucket", "inner").filter(
        size_filter & (F.col("node") != F.col("hub.node"))
    )
    top_hub = F.max(F.struct("count", "hub"))["hub"]["node"]
    candidate_edges = (
        node_hubs.groupBy("node", "hub")
        .count()
        .groupBy("node")
        .agg(top_hub.alias("tree"))
    )
    candidate_edges = materialize(candidate_edges, "tries")

    # Shingle sets are too large to broadcast. Only hubs can be hot keys, and only the sets being compared are shuffled.
    hub_sets = lookup_join(
        sets.toDF("tree", "others"),
        candidate_edges.select("tree").distinct(),
        "tree",
        "left_semi",
    )
    pairs = salted_join(
        lookup_join(sets, candidate_edges, "node", "inner"),
        hub_sets,
        ["tree"],
        "inner",
        keys_from=candidate_edges,
    )
    sizes = (
        F.size(array_col).cast("long")
        for array_col in (F.array_intersect("shingles", "others"), "shingles", "others")
    )
    parents = materialize(
        pairs.filter(method.suffices(*sizes)).select("node", "tree"), "parents"
    )
    while True:
        grandparents = lookup_join(parents, parents.toDF("tree", "above"), "tree")
        if grandparents.dropna().isEmpty():
            break
        parents = materialize(
            grandparents.select("node", F.coalesce("above", "tree").alias("tree")),
            "parents",
        )
    roots = lookup_join(candidates, parents, "node").select(
        "node", F.coalesce("tree", "node").alias("tree")
    )
    return materialize(roots, "trees")


def _find_multi_tree_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets with multiple trees, adding the bucket's largest tree as the blocking key ``arena``."""
    members = members.select("node", "size", "bucket", "tree")
    blocking_keys = (
        members.groupBy("bucket", "tree")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("trees"),
            F.max(F.struct("count", "tree"))["tree"].alias("arena"),
        )
        .filter(F.col("trees") > 1)
        .drop("trees")
    )
    return lookup_join(members, materialize(blocking_keys, "arenas"), "bucket", "inner")


def _filter_by_shingle_overlap(
    unresolved: DataFrame, sets: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Keep members that share enough shingles with other trees to possibly match the smallest set in their bucket."""
    nodes = materialize(unresolved.select("node", "tree").distinct(), "contested")
    shingles = lookup_join(sets, nodes, "node", "inner").select(
        "node", "tree", F.explode("shingles").alias("shingle")
    )
    shingles = materialize(shingles, "shingles")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("tree") != F.max("tree")).alias("shared"))
        .filter("shared")
    )
    overlaps = lookup_join(
        shingles,
        materialize(shared_shingles.select("shingle"), "widespread"),
        "shingle",
        "left_semi",
    )
    overlaps = materialize(
        overlaps.groupBy("node").agg(F.count("*").alias("reach")), "reach"
    )

    max_overlap, size = F.col("reach"), F.col("size")
    candidates = lookup_join(unresolved, overlaps, "node", "inner").filter(
        method.suffices(max_overlap, size, max_overlap)
    )
    min_sizes = materialize(
        candidates.groupBy("bucket").agg(F.min("size").alias("smallest")), "smallest"
    )
    return lookup_join(candidates, min_sizes, "bucket", "inner").filter(
        method.suffices(max_overlap, size, F.col("smallest"))
    )


def _prune_candidates(
    unresolved: DataFrame, sets: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Return the remaining candidates in each block (``arena``), with the ``rows`` and ``columns`` of its tile grid.

    Pruning a node lowers the overlap of other nodes, which can fully separate two large trees. Pruning therefore
    repeats until it converges or, in every block, the nodes outside the largest tree fit in one row of tiles.
    """
    minority_size = F.sum(F.when(F.col("tree") != F.col("arena"), F.col("size")))
    previous_count = None
    while True:
        unresolved = materialize(
            _find_multi_tree_buckets(
                _filter_by_shingle_overlap(unresolved, sets, method)
            ),
            "members",
        )
        candidates = unresolved.drop("bucket").distinct()
        grids = candidates.groupBy("arena").agg(
            F.ceil(minority_size / method.tile_shingles).alias("rows"),
            F.ceil(F.sum("size") / method.tile_shingles).alias("columns"),
            F.count("*").alias("entrants"),
        )
        grids = materialize(grids, "grids")
        oversized_count, candidate_count = grids.agg(
            F.count_if(F.col("rows") > 1), F.sum("entrants")
        ).first()
        if not oversized_count or candidate_count == previous_count:
            return lookup_join(candidates, grids, "arena", "inner")
        previous_count = candidate_count


def _compare_in_tiles(
    entrants: DataFrame, sets: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Find edges (``a``, ``b``) between trees by comparing nodes outside a block's largest tree with all its nodes."""

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"),
            column.alias("column"),
            F.lit(is_probe).alias("challenger"),
        )

    rows = F.col("rows")
    columns = F.col("columns")
    node_hash = F.xxhash64("node")
    probe_tiles = F.transform(
        F.sequence(F.lit(0), columns - 1),
        lambda i: assign_tile(F.pmod(node_hash, rows), i, True),
    )
    target_tiles = F.transform(
        F.sequence(F.lit(0), rows - 1),
        lambda i: assign_tile(i, F.pmod(node_hash, columns), False),
    )
    assignments = F.when(
        F.col("tree") != F.col("arena"), F.concat(probe_tiles, target_tiles)
    ).otherwise(target_tiles)
    # A node belongs to at most one block per band, so this join has no hot key.
    candidate_sets = lookup_join(
        sets, entrants.select("node").distinct(), "node", "left_semi"
    )
    tile_members = entrants.join(candidate_sets.hint("merge"), "node").select(
        "arena", "tree", "shingles", F.inline(assignments)
    )
    tiles = tile_members.groupBy("arena", "row", "column")
    return tiles.applyInArrow(
        lambda tile: _find_edges_in_tile(tile, method), "a long, b long"
    )


def _find_edges_in_tile(tile: pa.Table, method: MinMaxHash) -> pa.Table:
    tile = tile.sort_by("challenger")
    shingles = tile["shingles"].combine_chunks()
    trees = tile["tree"].to_numpy().copy()
    unique_shingles, codes = np.unique(shingles.values.to_numpy(), return_inverse=True)
    encoded_sets = Lists(codes, shingles.offsets.to_numpy().astype(np.int64))
    num_targets = len(tile) - int(tile["challenger"].to_numpy().sum())
    target_codes = codes[: encoded_sets.bounds[num_targets]]
    sizes = encoded_sets.sizes

    edges = []
    probe_mask = np.zeros(len(unique_shingles), np.int64)
    for probe in range(num_targets, len(tile)):
        probe_mask[encoded_sets.of(probe)] = 1
        overlaps = np.add.reduceat(
            probe_mask[target_codes], encoded_sets.bounds[:num_targets]
        )
        probe_mask[encoded_sets.of(probe)] = 0
        matched_trees = trees[:num_targets][
            method.suffices(overlaps, sizes[probe], sizes[:num_targets])
        ]
        for tree in set(matched_trees.tolist()) - {trees[probe]}:
            edges.append((trees[probe], tree))
            trees[trees == tree] = trees[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
