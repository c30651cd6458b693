"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

Abusive text often names its target, so a naive classifier learns that identity terms are toxic. To reduce this bias,
every labelled sentence with an identity term is paired with counterfactuals that mention other groups, and training
penalises the squared logit difference within each pair.

The model is a logistic regression on words and word prefixes. Their weights are constrained to be non-negative, so
no amount of benign text can offset the contribution of abusive words.
"""

import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicmart.llm.batches import (
    apply_text_udf,
    record,
    distribute_library,
    iter_text_slices,
    encode_utf8,
)
from clinicmart.llm.counterfactuals import (
    IDENTITY_TERMS,
    IdentityTerms,
    IdentityTermSwapper,
)
from clinicmart.llm.words import (
    LOWERCASE_NO_PUNCTUATION_TABLE,
    LOW_BYTE_MASKS,
    Lists,
    Words,
    run_start_mask,
    mix64,
)
from clinicmart.operators.joins import lookup_join
from clinicmart.storage.scratch import materialize, scratch_scope

_STEM_BYTES = range(3, 9)
_FILTER_BITS = 18
_TYPICAL_WORDS = 200
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        most_examples: maximum number of labelled documents to use, sampled by a hash of their ids.
        most_features: maximum number of word and prefix features, ranked by association with the toxic class. The
            training matrix has at most ``most_examples * most_features`` entries.
        pairing: weight of a sentence's squared logit difference, relative to a document's loss. 0 disables it.
        lasso, ridge: L1 and L2 regularization strengths.
    """

    most_examples: int = 20_000
    most_features: int = 1_000
    pairing: float = 1.0
    lasso: float = 1.0
    ridge: float = 0.5
    identity_terms: IdentityTerms = IDENTITY_TERMS


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted model: feature hashes in ascending order, their weights, the text length weight and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    length_weight: float
    intercept: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        counts = _FeatureCounts(texts, self.features)
        weighted_sums = Lists(
            counts.values * self.weights[counts.columns], counts.bounds
        ).reduce(np.add)
        return _sigmoid(
            self.intercept + self.length_weight * counts.lengths + weighted_sums
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``predicted``, which is 1 if ``score >= 0.5``.

    The score depends only on the text, so duplicate rows get the same score. Null or empty text is scored as text with
    no matching features, and empty input gives empty output. Other columns, including their nulls, are preserved
    unless they share a name with an output column.
    """
    score = apply_text_udf(
        "text", lambda texts: pa.array(model.probabilities(texts)), "double"
    )
    return documents.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic and return the rest unchanged."""
    scored = score_toxicity(documents.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("predicted") == 0).select("row.*")


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier on ``documents`` joined by ``doc_id`` to ``labels``, whose ``toxic`` column is 1 or 0.

    Null ids and null labels are ignored. Duplicate ids are reduced to one example with the maximum label and text.
    If there are no toxic examples, the model predicts every text as non-toxic.
    """
    if min(training.most_examples, training.most_features) < 1:
        raise ValueError("most_examples and most_features must be positive")
    distribute_library(documents.sparkSession)
    with scratch_scope():
        examples = _sample_training_examples(documents, labels, training.most_examples)
        features, log_ratios = _select_features(examples, training.most_features)
        rows = examples.select(
            "lot", "toxic", _vectorize_text(features).alias("counts")
        ).select("lot", "toxic", "counts.*")
        rows = rows.toArrow().sort_by("lot").combine_chunks()
        penalty = training.pairing * _counterfactual_penalty_matrix(
            examples, features, training.identity_terms
        )
    weights, length_weight, intercept = _fit_logistic_regression(
        rows, log_ratios, penalty, training
    )
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], length_weight, intercept
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    deduped_labels = (
        labels.groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
        .dropna()
    )
    matched = deduped_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = materialize(
        matched.withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_examples),
        "labels",
    )
    labelled = lookup_join(
        documents.select("doc_id", encode_utf8("text").alias("text")),
        sampled,
        "doc_id",
        "inner",
    )
    return materialize(
        labelled.groupBy("lot", "toxic").agg(F.max("text").alias("text")), "examples"
    )


def _lower(text: bytes) -> bytes:
    return text if text.isascii() else text.decode(errors="replace").lower().encode()


def _iter_feature_occurrences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (feature hashes, text indices) for whole words, then for each prefix length."""
    word_hashes = words.hashes()
    text_indices = word_hashes.owners
    prefixes = words.eight_bytes(words.starts, words.lengths)
    lengths = words.lengths
    yield word_hashes.values.view(np.int64), text_indices
    for prefix_length in _STEM_BYTES:
        long_enough = np.flatnonzero(lengths >= prefix_length)
        text_indices = text_indices[long_enough]
        prefixes = prefixes[long_enough]
        lengths = lengths[long_enough]
        yield mix64(prefixes & LOW_BYTE_MASKS[prefix_length]).view(
            np.int64
        ), text_indices


class _FeatureCounts:
    """A sparse (CSR) document-term matrix of ``log2(1 + count)`` for the given features, and each text's log length."""

    def __init__(self, texts: list[bytes], features: np.ndarray):
        words = Words([_lower(text) for text in texts], LOWERCASE_NO_PUNCTUATION_TABLE)
        bloom_filter = np.zeros(1 << _FILTER_BITS, bool)
        bloom_filter[features & len(bloom_filter) - 1] = True
        cell_keys = []
        for hashes, text_indices in _iter_feature_occurrences(words):
            candidates = np.flatnonzero(bloom_filter[hashes & len(bloom_filter) - 1])
            columns = np.searchsorted(features, hashes[candidates]).clip(
                max=len(features) - 1
            )
            cell_keys.append(
                (text_indices[candidates] << 32 | columns)[
                    features[columns] == hashes[candidates]
                ]
            )
        cell_keys, counts = np.unique(np.concatenate(cell_keys), return_counts=True)
        self.bounds = np.searchsorted(cell_keys >> 32, np.arange(len(texts) + 1))
        self.columns = cell_keys.astype(np.int32)
        self.values = np.log2(1 + counts)
        self.lengths = np.log(1 + np.diff(words.bounds) / _TYPICAL_WORDS)


def _vectorize_text(features: np.ndarray) -> Column:
    def count_features(texts: list[bytes]) -> pa.Array:
        counts = _FeatureCounts(texts, features)
        return record(
            columns=Lists(counts.columns, counts.bounds).to_arrow(),
            values=Lists(counts.values.astype(np.float32), counts.bounds).to_arrow(),
            length=counts.lengths,
        )

    return apply_text_udf(
        "text", count_features, "columns array<int>, values array<float>, length double"
    )


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with the toxic class by a G-test, and their log frequency ratios."""

    def compute_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (True, False):
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["toxic"], label)).to_pylist()
                ):
                    for hashes, text_indices in _iter_feature_occurrences(
                        Words(
                            [_lower(text) for text in texts],
                            LOWERCASE_NO_PUNCTUATION_TABLE,
                        )
                    ):
                        order = np.argsort(hashes, kind="stable")
                        hashes = hashes[order]
                        text_indices = text_indices[order]
                        run_starts = np.flatnonzero(
                            run_start_mask(hashes) | run_start_mask(text_indices)
                        )
                        # Use sublinear term frequency so that one repetitive text cannot dominate feature selection.
                        term_freqs = np.log2(
                            2 * np.diff(run_starts, append=len(hashes))
                        ).astype(np.int64)
                        feature_starts = np.flatnonzero(
                            run_start_mask(hashes[run_starts])
                        )
                        by_feature = Lists(
                            term_freqs, np.append(feature_starts, len(term_freqs))
                        )
                        yield pa.record_batch(
                            [
                                hashes[run_starts[feature_starts]],
                                np.full(len(feature_starts), label),
                                by_feature.reduce(np.add),
                                by_feature.sizes,
                            ],
                            names=["feature", "toxic", "mass", "texts"],
                        )

    def sum_if_toxic(name: str) -> Column:
        return F.sum(F.when(F.col("toxic"), F.col(name)).otherwise(0))

    text_sizes = examples.select("toxic", (F.length("text") + 1).alias("size"))
    toxic_share = text_sizes.agg(
        F.try_divide(sum_if_toxic("size"), F.sum("size"))
    ).first()[0]
    if toxic_share in (None, 0, 1):
        return np.empty(0, np.int64), np.empty(0)
    stats = examples.mapInArrow(
        compute_frequencies, "feature long, toxic boolean, mass long, texts long"
    ).groupBy("feature")
    stats = stats.agg(
        sum_if_toxic("mass").alias("toxic"),
        F.sum("mass").alias("all"),
        sum_if_toxic("texts").alias("texts"),
    )
    toxic = F.col("toxic")
    non_toxic = F.col("all") - F.col("toxic")
    total = F.col("all")
    g_score = toxic * F.log(toxic / (total * toxic_share)) + F.coalesce(
        non_toxic * F.log(non_toxic / (total * (1 - toxic_share))), F.lit(0)
    )
    log_ratio = F.log((toxic / toxic_share + 1) / ((non_toxic + 1) / (1 - toxic_share)))
    top_features = (
        stats.filter((F.col("texts") > 1) & (log_ratio > 0))
        .orderBy(g_score.desc(), "feature")
        .limit(max_features)
    )
    selected = (
        top_features.select("feature", log_ratio.alias("strength"))
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["strength"].to_numpy()


def _counterfactual_penalty_matrix(
    examples: DataFrame, features: np.ndarray, terms: IdentityTerms
) -> np.ndarray:
    """Build the matrix ``M`` such that ``w @ M @ w`` sums squared logit differences over all counterfactual pairs."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        swapper = IdentityTermSwapper(terms)
        sums = Counter()
        for text in (text for batch in batches for text in batch["text"].to_pylist()):
            for sentence, counterfactual, weight in swapper.pairs(
                text.decode(errors="replace").lower()
            ):
                counts = _FeatureCounts(
                    [sentence.encode(), counterfactual.encode()], features
                )
                signs = np.repeat([1, -1], np.diff(counts.bounds))
                delta = np.bincount(counts.columns, signs * counts.values)
                for i, j in itertools.product(np.flatnonzero(delta).tolist(), repeat=2):
                    sums[i, j] += weight * delta[i] * delta[j]
        if sums:
            yield pa.record_batch(
                [*map(list, zip(*sums)), list(sums.values())],
                names=["one", "other", "product"],
            )

    entries = examples.mapInArrow(
        sum_outer_products, "one long, other long, product double"
    ).groupBy("one", "other")
    entries = entries.agg(F.round(F.sum("product"), 6)).toArrow()
    matrix = np.zeros((len(features), len(features)))
    row_indices, column_indices, values = (
        column.to_numpy() for column in entries.columns
    )
    matrix[row_indices, column_indices] = values
    return matrix


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.clip(-30, 30)))


def _fit_logistic_regression(
    rows: pa.Table,
    log_ratios: np.ndarray,
    penalty: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, float, float]:
    """Minimise the penalised log loss by coordinate descent with Newton steps.

    Features with higher log frequency ratios are regularized less.
    """
    weights = np.zeros(len(log_ratios))
    length_weight = 0.0
    intercept = -1.0
    if not rows:
        return weights, length_weight, intercept
    labels = rows["toxic"].to_numpy().astype(float)
    lengths = rows["length"].to_numpy()
    column_lists = rows["columns"].chunk(0)
    columns = column_lists.flatten().to_numpy()
    order = np.argsort(columns, kind="stable")
    bounds = np.searchsorted(columns[order], np.arange(len(log_ratios) + 1))
    feature_rows = Lists(column_lists.value_parent_indices().to_numpy()[order], bounds)
    feature_values = Lists(rows["values"].chunk(0).flatten().to_numpy()[order], bounds)
    lasso = training.lasso / log_ratios
    ridge = training.ridge / log_ratios**2
    logits = np.full(len(labels), intercept)

    def newton_step(
        row_indices: np.ndarray | slice,
        values: np.ndarray,
        gradient: float,
        hessian: float,
        min_delta: float,
    ) -> float:
        probabilities = _sigmoid(logits[row_indices])
        gradient += values @ (probabilities - labels[row_indices])
        hessian += values**2 @ (probabilities * (1 - probabilities))
        delta = min(max(-gradient / hessian, min_delta, -1.0), 1.0)
        logits[row_indices] += delta * values
        return delta

    for iteration in range(_MAX_ITERATIONS):
        prev_logits = logits.copy()
        intercept += newton_step(
            slice(None), np.ones(len(labels)), 0.1 * (intercept + 1), 0.1, -np.inf
        )
        length_weight += newton_step(slice(None), lengths, length_weight, 1.0, -np.inf)
        for column in (
            range(len(weights)) if iteration % 5 == 0 else np.flatnonzero(weights)
        ):
            gradient = (
                lasso[column]
                + ridge[column] * weights[column]
                + 2 * penalty[column] @ weights
            )
            hessian = ridge[column] + 2 * penalty[column, column]
            weights[column] += newton_step(
                feature_rows.of(column),
                feature_values.of(column),
                gradient,
                hessian,
                -weights[column],
            )
        if (
            iteration % 5 == 0
            and np.abs(_sigmoid(logits) - _sigmoid(prev_logits)).max() < 1e-3
        ):
            break
    return weights, length_weight, intercept
