"""Mix sources to target weights by balanced sampling: the cube method (Deville and Tillé, Biometrika 2004).

A source sampled for 1.4 epochs contributes each document once, and once more with probability 0.4. Independent draws
would miss the target through sampling variance. Instead, the flight phase moves all inclusion probabilities in an
unbiased random walk that preserves the expected word and document counts, until each is 0 or 1. Blocks of a source
run the flight phase in parallel, then pool the two documents that each leaves undecided. Only the last two documents
of a source are rounded, in the landing phase.
"""

import itertools
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicmart.llm.batches import distribute_library
from clinicmart.llm.columns import attach, text_or_empty
from clinicmart.llm.words import WORD_PATTERN
from clinicmart.operators.joins import lookup_join
from clinicmart.operators.ranking import add_exclusive_running_total
from clinicmart.storage.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

BLOCK_DOCUMENTS = 1024

# Word count and document count. The flight phase can leave one document undecided per balancing constraint.
_NUM_CONSTRAINTS = 2
_PROBABILITY_TOLERANCE = 1e-9


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    most_epochs: int = 2,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Add ``size`` (words), ``copies`` and ``taken`` (their product), and the source's ``source_size`` and ``target``.

    Documents are sampled whole. A source's sampled word count differs from its target by less than its largest
    document, and usually by about its smallest. The sample depends on the rows and the seed, not on row order or
    partitioning. A null text has no words, a null source is a separate source, and an id may be null. Duplicate rows
    (same ``doc_id``, ``source`` and ``text``) all count, and are sampled together. Ties in size are broken by a hash of
    these three columns. Empty input gives empty output. Other columns are preserved unless they share a name with an
    output column.

    Args:
        weights: a mapping from source to weight, where unlisted sources get 0; or a list that is assigned cyclically
            to the sources in code point order, null last.
        budget: the word count of the mix relative to that of the corpus, split among the sources by weight.
        most_epochs: the maximum number of copies of a document. A source's shortfall is redistributed to the others.
        block_documents: the number of documents that go through the flight phase together in one task.
    """
    return attach(
        documents,
        _sampling_unit_key(),
        _draw_balanced_sample(
            documents, weights, budget, most_epochs, seed, block_documents
        ),
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    most_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, repeated by the number of ``copies`` that ``plan_mix`` assigns to it."""
    sample = _draw_balanced_sample(
        documents, weights, budget, most_epochs, seed, BLOCK_DOCUMENTS
    )
    rows = documents.select(
        F.struct("*").alias("row"), _sampling_unit_key().alias("key")
    )
    sampled_rows = lookup_join(
        rows, sample.filter(F.col("copies") > 0).select("key", "copies"), "key", "inner"
    )
    return sampled_rows.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def _sampling_unit_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64(text_or_empty()).alias("text_hash"))


def _draw_balanced_sample(
    documents: DataFrame,
    weights: Weights,
    budget: float,
    most_epochs: int,
    seed: int,
    block_documents: int,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget < 0
        or most_epochs < 1
        or block_documents < 4 * _NUM_CONSTRAINTS
    ):
        raise ValueError(
            "weights and budget must not be negative, most_epochs below 1 or block_documents below 8"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    units = documents.groupBy(
        _sampling_unit_key().alias("key"), word_count.alias("size")
    ).agg(F.count("*").alias("rows"))
    # Wrap the source in a struct to make the join key null-safe.
    units = materialize(units.withColumn("stratum", F.struct("key.source")), "sizes")
    sources = units.groupBy("stratum").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.ceil(F.count("*") / block_documents).alias("blocks"),
    )
    sources = _with_targets(
        materialize(_with_weights(sources, weights), "sources"), budget, most_epochs
    )

    epochs = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(most_epochs)),
    )
    unit_hash = F.xxhash64(F.lit(seed), "key")
    units = lookup_join(units, sources, "stratum", "inner").withColumns(
        {
            "sure": F.floor(epochs),
            "chance": epochs - F.floor(epochs),
            "lot": unit_hash,
            "block": F.pmod(unit_hash, "blocks"),
        }
    )
    copies = F.col("sure") + F.col("chance").cast("long")
    return _round_probabilities(units, block_documents // _NUM_CONSTRAINTS).select(
        "key",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source_col = F.col("stratum.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(source_col.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    indexed = add_exclusive_running_total(
        sources, [], [source_col.asc_nulls_last()], F.lit(1), "place"
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return indexed.withColumn(
        "weight", weight_array[(F.col("place") % len(weights)).cast("int")]
    ).drop("place")


def _with_targets(sources: DataFrame, budget: float, most_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    weight = F.col("weight")
    limit = F.col("source_size") * most_epochs
    level = 0.0
    while True:
        is_capped = weight * level > limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level or math.isclose(next_level, level, rel_tol=1e-14):
            return sources.withColumn("target", F.least(weight * level, limit)).drop(
                "weight"
            )
        level = next_level


def _round_probabilities(units: DataFrame, fan_in: int) -> DataFrame:
    """Recursively round ``chance`` to 0 or 1. Each level is materialized, hundreds of times smaller than the last."""
    distribute_library(units.sparkSession)
    undecided = ~F.col("chance").isin(0.0, 1.0)
    rounded = materialize(
        units.groupBy("stratum", "block").applyInArrow(
            _round_block_probabilities, units.schema
        ),
        "flight",
    )
    if rounded.filter(undecided).isEmpty():
        return rounded
    merged_blocks = {
        "block": F.floor(F.col("block") / fan_in),
        "blocks": F.ceil(F.col("blocks") / fan_in),
    }
    return rounded.filter(~undecided).unionByName(
        _round_probabilities(
            rounded.filter(undecided).withColumns(merged_blocks), fan_in
        )
    )


def _round_block_probabilities(block: pa.Table) -> pa.Table:
    block = block.take(
        pc.sort_indices(
            block.select(["size", "lot"]),
            [("size", "descending"), ("lot", "ascending")],
        )
    )
    sizes, row_counts, probs = (
        block[name].to_numpy().astype(float) for name in ("size", "rows", "chance")
    )
    run_flight_phase(
        sizes,
        row_counts,
        probs,
        np.random.default_rng(
            np.bitwise_xor.reduce(block["lot"].to_numpy().view(np.uint64))
        ),
    )
    if block["blocks"][0].as_py() == 1:
        run_landing_phase(sizes, row_counts, probs)
    column_index = block.schema.get_field_index("chance")
    return block.set_column(column_index, block.field(column_index), pa.array(probs))


def run_flight_phase(
    sizes: np.ndarray,
    row_counts: np.ndarray,
    probs: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Update ``probs`` in place until at most two are fractional. Each step fixes at least one at 0 or 1.

    Sizes must be in descending order. The largest documents are handled first, while enough small ones remain to
    balance them, so that the landing phase has only small documents to round.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    while len(undecided) > _NUM_CONSTRAINTS:
        current = probs[undecided]
        weight = row_counts[undecided]
        direction = (
            _null_space_direction(sizes[undecided], current * (1 - current) * weight)
            / weight
        )
        forward_step = (
            1 / np.maximum(direction / (1 - current), -direction / current).max()
        )
        backward_step = (
            1 / np.maximum(direction / current, -direction / (1 - current)).max()
        )
        # These odds make the expected step zero, which preserves every document's inclusion probability.
        current += direction * (
            forward_step
            if rng.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        decided = np.minimum(current, 1 - current) < _PROBABILITY_TOLERANCE
        probs[undecided] = np.where(decided, current > 0.5, current)
        undecided = undecided[~decided]


def _null_space_direction(sizes: np.ndarray, slack: np.ndarray) -> np.ndarray:
    """Return a direction that preserves word and document counts: +1 on a pivot, offset by the rest per ``slack``."""
    # If all the others have the same size, they cannot balance a larger document, but they can balance each other.
    pivot = -1 if sizes[1] == sizes[-1] else 0
    slack[[0, pivot]] = 0
    slack /= slack.sum()
    direction = -slack
    if pivot == 0:
        centred = sizes - slack @ sizes
        direction -= slack * centred * (centred[0] / (slack @ centred**2))
    direction[pivot] = 1
    return direction


def run_landing_phase(
    sizes: np.ndarray, row_counts: np.ndarray, probs: np.ndarray
) -> None:
    """Round the remaining fractional ``probs`` in place, minimizing the error in word count, then in document count."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))

    def imbalance(outcome: tuple[float, ...]) -> tuple[float, float]:
        delta = (np.array(outcome) - probs[undecided]) * row_counts[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    probs[undecided] = min(
        itertools.product((0.0, 1.0), repeat=len(undecided)), key=imbalance
    )
