"""BM25 (Robertson and Zaragoza, 2009): corpus-wide statistics and a per-shard inverted index."""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.llm.batches import distribute_library, iter_text_slices, encode_utf8
from clinicmart.llm.words import (
    LOWERCASE_NO_PUNCTUATION_TABLE,
    Lists,
    Words,
    sizes_to_bounds,
    run_start_mask,
    concat_ranges,
)

K1, B = 1.2, 0.75

# Terms in more than this fraction of a group's queries are scored densely, which is faster than per-query updates.
_COMMON_TERM_FRACTION = 1 / 32
# Minimum number of common terms in a document -> number of most frequent terms scored by matrix multiplication.
_BANDS = {0: 0, 24: 192, 96: 768, 256: 1536}
# Matmul rounds differently in a trailing partial tile. Padding rows to a multiple of this keeps identical texts tied.
_TILE_ROWS = 48
# Maximum number of elements in one query group's score matrix.
_MATRIX_CELLS = 5 << 20
# Elements per yielded block of scores, and per processing step (sized so that its arrays fit in the CPU cache).
_BLOCK_CELLS, _STEP_CELLS = 1 << 20, 1 << 17
# Number of most frequent terms used to cluster queries, and the minimum overlap coefficient with a group's seed query.
_TELLING_TERMS, _LIKENESS = 1024, 0.25
# Each group requires a full pass over the shard, so cap the number of groups and set a minimum group size.
_MOST_GROUPS, _LEAST_GROUP = 16, 32


class TermCounts(NamedTuple):
    """Distinct terms (as 64-bit hashes), term frequencies and word count for each text."""

    terms: Lists
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def joined(cls, parts: list["TermCounts"]) -> "TermCounts":
        columns = zip(
            *(
                (part.terms.values, part.terms.sizes, part.counts, part.lengths)
                for part in parts
            )
        )
        terms, sizes, counts, lengths = map(np.concatenate, columns)
        return cls(Lists(terms, sizes_to_bounds(sizes)), counts, lengths)


def count_terms(texts: list[bytes]) -> TermCounts:
    """Count term frequencies per text. Terms are words with ASCII punctuation removed and A to Z lowercased."""
    words = Words(texts, LOWERCASE_NO_PUNCTUATION_TABLE).hashes()
    hashes = words.values.view(np.int64)
    bounds = words.bounds.tolist()
    for start, end in zip(bounds, bounds[1:]):
        hashes[start:end].sort()
    run_starts = np.flatnonzero(run_start_mask(hashes) | run_start_mask(words.owners))
    terms = Lists(hashes[run_starts], np.searchsorted(run_starts, words.bounds))
    return TermCounts(
        terms, _downcast_counts(np.diff(run_starts, append=len(hashes))), words.sizes
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _lookup_terms(
    vocab: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``terms`` found in the sorted ``vocab``, and their positions in ``vocab``."""
    positions = np.searchsorted(vocab, terms)
    matched = (
        np.flatnonzero(vocab.take(positions, mode="clip") == terms)
        if len(vocab)
        else positions[:0]
    )
    return matched, positions.take(matched)


def _bm25_weights(
    idf: np.ndarray, term_freqs: np.ndarray, length_norms: np.ndarray
) -> np.ndarray:
    term_freqs = term_freqs.astype(np.float32)
    return term_freqs * (K1 + 1) / (term_freqs + length_norms) * idf


class CorpusStatistics(NamedTuple):
    """Corpus-wide statistics. All shards score with them, so scores do not depend on the sharding."""

    documents: int
    words: int
    bytes: int
    shared_terms: np.ndarray
    shared_frequencies: np.ndarray

    def frequencies(self, terms: np.ndarray) -> np.ndarray:
        """Return each corpus term's document frequency. Only frequencies above 1 are stored, sorted by term."""
        unique_terms, inverse = np.unique(terms, return_inverse=True)
        (matched, positions), doc_freqs = _lookup_terms(
            self.shared_terms, unique_terms
        ), np.ones(len(unique_terms), np.int64)
        doc_freqs[matched] = self.shared_frequencies[positions]
        return doc_freqs[inverse]

    def rarities(self, doc_freqs: np.ndarray) -> np.ndarray:
        return np.log(
            np.float32(self.documents + 1) / (doc_freqs.astype(np.float32) + 0.5)
        )

    def dampings(self, doc_lengths: np.ndarray) -> np.ndarray:
        return (
            K1 * (1 - B + B * doc_lengths * self.documents / max(self.words, 1))
        ).astype(np.float32)

    def weights(self, term_counts: TermCounts) -> Lists:
        """Return the BM25 weight of each term in each text."""
        idf = self.rarities(self.frequencies(term_counts.terms.values))
        length_norms = np.repeat(
            self.dampings(term_counts.lengths), term_counts.terms.sizes
        )
        return Lists(
            _bm25_weights(idf, term_counts.counts, length_norms),
            term_counts.terms.bounds,
        )


def compute_corpus_statistics(documents_df: DataFrame) -> CorpusStatistics:
    """Compute corpus totals and document frequencies from ``text``. Uses 12 bytes per term in multiple documents."""
    distribute_library(documents_df.sparkSession)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in filter(None, (batch["text"].to_pylist() for batch in batches)):
            term_counts = [
                count_terms(text_slice) for text_slice in iter_text_slices(texts)
            ]
            terms, counts = np.unique(
                np.concatenate([part.terms.values for part in term_counts]),
                return_counts=True,
            )
            yield pa.record_batch(
                {"is_term": np.ones(len(terms), bool), "key": terms, "count": counts}
            )
            totals = [
                len(texts),
                sum(int(part.lengths.sum()) for part in term_counts),
                sum(map(len, texts)),
            ]
            yield pa.record_batch(
                {"is_term": [False] * 3, "key": [0, 1, 2], "count": totals}
            )

    counts_table = (
        documents_df.select(encode_utf8("text").alias("text"))
        .mapInArrow(compute_partial_counts, "is_term boolean, key long, count long")
        .groupBy("is_term", "key")
        .agg(F.sum("count").alias("count"))
        .filter(~F.col("is_term") | (F.col("count") > 1))
        .toArrow()
        .sort_by([("is_term", "ascending"), ("key", "ascending")])
    )
    keys = counts_table["key"].to_numpy()
    counts = counts_table["count"].to_numpy()
    return CorpusStatistics(
        *(counts[:3].tolist() or (0, 0, 0)), keys[3:], counts[3:].astype(np.uint32)
    )


class QueryGroup(NamedTuple):
    """An inverted index over a group of queries. ``terms`` lists the common terms first, by descending frequency.

    The queries containing a term are a bitmap row in ``has_common`` if it is common, or a list in ``askers`` if rare.
    """

    members: np.ndarray
    terms: np.ndarray
    has_common: np.ndarray
    askers: Lists

    @classmethod
    def of(cls, query_ids: np.ndarray, query_terms: Lists) -> "QueryGroup":
        terms = np.concatenate([query_terms.of(query_id) for query_id in query_ids])
        local_ids = np.arange(len(query_ids), dtype=np.min_scalar_type(len(query_ids)))
        local_ids = np.repeat(local_ids, query_terms.sizes[query_ids])[
            np.argsort(terms)
        ]
        terms.sort()
        run_starts = np.flatnonzero(run_start_mask(terms))
        terms, counts = terms[run_starts], np.diff(run_starts, append=len(terms))

        is_common = counts > _COMMON_TERM_FRACTION * len(query_ids)
        common_mask = np.repeat(is_common, counts)
        bitmap = np.zeros((is_common.sum(), math.ceil(len(query_ids) / 8)), np.uint8)
        byte_offsets = np.repeat(
            np.arange(len(bitmap)) * bitmap.shape[1], counts[is_common]
        )
        byte_offsets += local_ids[common_mask] // 8
        np.add.at(
            bitmap.ravel(),
            byte_offsets,
            (128 >> local_ids[common_mask] % 8).astype(np.uint8),
        )
        order = np.argsort(-counts[is_common], kind="stable")
        vocab = np.concatenate([terms[is_common][order], terms[~is_common]])
        return cls(
            query_ids,
            vocab,
            bitmap[order],
            Lists(local_ids[~common_mask], sizes_to_bounds(counts[~is_common])),
        )

    def having(
        self, term_indices: np.ndarray, buffer: np.ndarray | None = None
    ) -> np.ndarray:
        """Unpack the given common terms' bitmaps into 0/1 rows, one column per query, padded to a multiple of eight."""
        bits = np.unpackbits(self.has_common.take(term_indices, axis=0))
        indicators = (
            np.empty(len(bits), np.float32) if buffer is None else buffer[: len(bits)]
        )
        indicators[:] = bits
        return indicators.reshape(*term_indices.shape, 8 * self.has_common.shape[1])


class Queries(NamedTuple):
    """Queries grouped by similar vocabulary, e.g. by language. The grouping is only a performance optimization."""

    groups: list[QueryGroup]

    @classmethod
    def of(cls, query_terms: Lists, max_shard_docs: int) -> "Queries":
        """Build one query per list of distinct terms, for shards of up to ``max_shard_docs`` documents."""
        max_size = max(8, _MATRIX_CELLS // max_shard_docs)
        parts = (
            part
            for ids in _group_similar_queries(query_terms)
            for part in np.array_split(ids, math.ceil(len(ids) / max_size))
        )
        return cls([QueryGroup.of(query_ids, query_terms) for query_ids in parts])


def _group_similar_queries(query_terms: Lists) -> Iterator[np.ndarray]:
    """Yield query IDs clustered by overlap in frequent terms, followed by one group of any unclustered queries."""
    unique_terms, counts = np.unique(query_terms.values[::8], return_counts=True)
    top_terms = unique_terms[np.argsort(-counts, kind="stable")[:_TELLING_TERMS]]
    positions = Lists(
        pc.index_in(query_terms.values, pa.array(top_terms)).fill_null(-1).to_numpy(),
        query_terms.bounds,
    )
    has_term = np.zeros((len(query_terms.sizes), len(top_terms)), bool)
    for query_id, row in enumerate(has_term):
        term_indices = positions.of(query_id)
        row[term_indices[term_indices >= 0]] = True
    sizes = has_term.sum(axis=1)
    pending = np.arange(len(has_term))
    outliers = []
    for _ in range(_MOST_GROUPS):
        if len(pending) < _LEAST_GROUP:
            break
        seed = pending[np.argsort(sizes[pending], kind="stable")[len(pending) // 2]]
        is_similar = (has_term[pending] & has_term[seed]).sum(
            axis=1
        ) >= _LIKENESS * np.minimum(sizes[pending], sizes[seed])
        query_ids = pending[is_similar]
        pending = pending[~is_similar]
        if len(query_ids) < _LEAST_GROUP:
            outliers.append(query_ids)
        else:
            yield query_ids
    if len(pending := np.concatenate([pending, *outliers])):
        yield np.sort(pending)


class _Matches(NamedTuple):
    """Postings matching a query group's terms. Each term is identified by its index in the group."""

    terms: np.ndarray
    documents: np.ndarray
    weights: np.ndarray

    def take(self, indices: np.ndarray) -> "_Matches":
        return _Matches(*(values.take(indices) for values in self))


def _score_bands(scores: np.ndarray, group: QueryGroup, matches: _Matches) -> _Matches:
    """Initialize ``scores`` from the most frequent terms and return the matches that remain to be scored.

    Documents are banded by match count, so short and foreign-language documents need only a small matrix product.
    """
    doc_ids = matches.documents.astype(np.intp)
    widths = np.array([*_BANDS.values()]).clip(max=len(group.has_common))
    bands = (
        np.searchsorted([*_BANDS], np.bincount(doc_ids, minlength=len(scores)), "right")
        - 1
    )
    rows_by_band = [np.flatnonzero(bands == band) for band in range(len(widths))]
    bounds = sizes_to_bounds(
        widths
        * [math.ceil(len(rows) / _TILE_ROWS) * _TILE_ROWS for rows in rows_by_band]
    )
    row_starts = np.empty(len(scores), np.intp)
    for rows, width, start in zip(rows_by_band, widths, bounds):
        row_starts[rows] = start + width * np.arange(len(rows))

    # All band matrices share one flat buffer. An extra trailing element absorbs the matches outside their band's width.
    unscored = np.flatnonzero(matches.terms >= widths[bands].take(doc_ids))
    weights = np.zeros(bounds[-1] + 1, np.float32)
    flat_indices = row_starts.take(doc_ids)
    flat_indices += matches.terms
    flat_indices[unscored] = bounds[-1]
    weights[flat_indices] = matches.weights
    indicators = group.having(np.arange(widths[bands.max()]))
    for rows, width, matrix in zip(rows_by_band, widths, np.split(weights, bounds[1:])):
        scores[rows] = (
            (matrix.reshape(-1, width) @ indicators[:width])[: len(rows)]
            if len(matrix)
            else 0
        )
    return matches.take(unscored)


def _add_common_term_scores(
    scores: np.ndarray, group: QueryGroup, matches: _Matches
) -> None:
    """Add each document's term weights times the query indicator rows to ``scores``, batching by match count."""
    counts = np.bincount(matches.documents, minlength=len(scores))
    order = np.argsort(counts, kind="stable")
    ranks = np.argsort(order).astype(matches.documents.dtype)
    counts = counts[order]
    terms, _, weights = matches.take(
        np.argsort(ranks.take(matches.documents), kind="stable")
    )
    bounds = sizes_to_bounds(counts)
    run_starts = np.flatnonzero(run_start_mask(counts) & (counts > 0)).tolist()
    step = max(1, _STEP_CELLS // scores.shape[1])
    # Arrow buffers are aligned to CPU cache lines, which speeds up the matrix multiplications.
    buffer = np.frombuffer(pa.allocate_buffer(4 * step * scores.shape[1]), np.float32)
    for start, end in zip(run_starts, [*run_starts[1:], len(counts)]):
        count = int(counts[start])
        doc_ids = order[start:end]
        batch = slice(bounds[start], bounds[end])
        batch_terms = terms[batch].reshape(-1, count)
        batch_weights = weights[batch].reshape(-1, 1, count)
        batch_scores = scores[doc_ids, None]
        for rows, cols in itertools.product(
            _batch_slices(end - start, max(1, step // count)),
            _batch_slices(count, step),
        ):
            batch_scores[rows] += batch_weights[rows, :, cols] @ group.having(
                batch_terms[rows, cols], buffer
            )
        scores[doc_ids] = batch_scores[:, 0]


def _add_rare_term_scores(
    scores: np.ndarray, group: QueryGroup, matches: _Matches
) -> None:
    """Scatter-add each weight to the scores of only the queries containing its term, in document order."""
    terms, doc_ids, weights = matches.take(np.argsort(matches.documents, kind="stable"))
    sizes = group.askers.sizes.take(terms)
    # Repeating one structured array is faster than repeating its three fields separately.
    bounds = sizes_to_bounds(sizes)
    records = np.empty(
        len(terms), [("shift", "i8"), ("row_start", "i4"), ("weight", "f4")]
    )
    records["shift"] = group.askers.bounds.take(terms) - bounds[:-1]
    records["row_start"], records["weight"] = (
        doc_ids.astype(np.int32) * scores.shape[1],
        weights,
    )
    for batch in _batch_slices(len(terms), _STEP_CELLS // 64):
        repeated = np.repeat(records[batch], sizes[batch])
        flat_indices = np.arange(
            bounds[batch.start], bounds[batch.start] + len(repeated)
        )
        flat_indices += repeated["shift"]
        np.add(
            repeated["row_start"],
            group.askers.values.take(flat_indices),
            out=flat_indices,
        )
        np.add.at(scores.ravel(), flat_indices, repeated["weight"])


def _batch_slices(length: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]


def _filter_postings(
    posting_mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of the selected postings, the indices of their terms, and the posting count per term."""
    sizes = np.add.reduceat(posting_mask, bounds[:-1], dtype=np.int32)
    term_indices = np.flatnonzero(sizes > 0)
    return np.flatnonzero(posting_mask), term_indices, sizes[term_indices]


class ShardIndex(NamedTuple):
    """An inverted index over ``count`` documents, mapping each term to its documents and their BM25 weights."""

    terms: np.ndarray
    bounds: np.ndarray
    documents: np.ndarray
    weights: np.ndarray
    count: int

    @classmethod
    def of(cls, terms: Lists, weights: np.ndarray) -> "ShardIndex":
        order = np.argsort(terms.values)
        num_docs = len(terms.sizes)
        run_starts = np.flatnonzero(run_start_mask(terms.values[order]))
        bounds = np.append(run_starts, len(order)).astype(np.int32)
        doc_ids = terms.owners.astype(np.min_scalar_type(num_docs))[order]
        return cls(
            terms.values[order[run_starts]],
            bounds,
            doc_ids,
            weights[order].astype(np.float32),
            num_docs,
        )

    def only(self, doc_mask: np.ndarray) -> "ShardIndex":
        """Return the index filtered to the documents selected by ``doc_mask``, renumbered from 0."""
        selected, term_indices, sizes = _filter_postings(
            doc_mask.take(self.documents), self.bounds
        )
        doc_ids = (
            (np.cumsum(doc_mask) - 1)
            .astype(self.documents.dtype)
            .take(self.documents[selected])
        )
        return ShardIndex(
            self.terms[term_indices],
            sizes_to_bounds(sizes),
            doc_ids,
            self.weights[selected],
            int(doc_mask.sum()),
        )

    def terms_of(self, doc_mask: np.ndarray) -> tuple[Lists, np.ndarray]:
        """Return the terms of the documents selected by ``doc_mask``, and the indices of their postings."""
        postings = np.flatnonzero(doc_mask.take(self.documents))
        terms = self.terms[np.searchsorted(self.bounds, postings, "right") - 1]
        doc_ids = self.documents[postings]
        order = np.argsort(doc_ids, kind="stable")
        sizes = np.bincount(doc_ids, minlength=self.count)[doc_mask]
        return Lists(terms[order], sizes_to_bounds(sizes)), postings[order]

    def scores(
        self, queries: Queries, doc_ids: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Score every document against every query, yielding ``(query_ids, scores)`` blocks with one row per query.

        If given, ``doc_ids`` selects the columns. It may contain duplicates; each document is still scored only once.
        """
        doc_ids = np.arange(self.count) if doc_ids is None else doc_ids
        for group in queries.groups:
            common_terms, rare_terms = np.split(group.terms, [len(group.has_common)])
            scores = np.empty((self.count, 8 * group.has_common.shape[1]), np.float32)
            _add_common_term_scores(
                scores, group, _score_bands(scores, group, self._matches(common_terms))
            )
            _add_rare_term_scores(scores, group, self._matches(rare_terms))
            scores = scores[:, : len(group.members)]
            for batch in _batch_slices(
                len(group.members), max(1, _BLOCK_CELLS // len(doc_ids))
            ):
                yield group.members[batch], scores[doc_ids, batch].T

    def _matches(self, terms: np.ndarray) -> _Matches:
        matched, positions = _lookup_terms(self.terms, terms)
        starts = self.bounds.take(positions)
        sizes = self.bounds[1:].take(positions) - starts
        term_indices = np.repeat(np.arange(len(matched)), sizes)
        postings = (starts - sizes_to_bounds(sizes)[:-1]).take(term_indices)
        postings += np.arange(len(postings))
        return _Matches(
            matched.take(term_indices),
            self.documents.take(postings),
            self.weights.take(postings),
        )


class Postings(NamedTuple):
    """The storage format of a shard's index, kept compact because every search rereads it.

    Terms are stored as indices into the corpus's shared terms. Weights are stored as term frequency (``counts``), IDF
    (``rarities``) and document length normalization (``dampings``). Readers that need no weights may omit all three.
    """

    terms: np.ndarray
    term_sizes: np.ndarray
    documents: np.ndarray
    counts: np.ndarray | None
    rarities: np.ndarray | None
    dampings: np.ndarray | None

    @classmethod
    def of(cls, term_counts: TermCounts, statistics: CorpusStatistics) -> "Postings":
        """Build the postings, dropping terms that occur in only one document since they cannot match another."""
        order = np.argsort(term_counts.terms.values)
        run_starts = np.flatnonzero(run_start_mask(term_counts.terms.values[order]))
        matched, term_ids = _lookup_terms(
            statistics.shared_terms, term_counts.terms.values[order[run_starts]]
        )
        sizes = np.diff(run_starts, append=len(order))[matched]
        order = order[concat_ranges(run_starts[matched], sizes)]
        doc_ids = np.repeat(
            _downcast_counts(np.arange(len(term_counts.lengths))),
            term_counts.terms.sizes,
        )
        return cls(
            term_ids.astype(np.uint32),
            _downcast_counts(sizes),
            doc_ids[order],
            term_counts.counts[order],
            statistics.rarities(statistics.shared_frequencies[term_ids]),
            statistics.dampings(term_counts.lengths),
        )

    def only(self, doc_mask: np.ndarray) -> "Postings":
        """Return the postings of the documents selected by ``doc_mask``, without renumbering the documents."""
        selected, term_indices, sizes = _filter_postings(
            doc_mask.take(self.documents), sizes_to_bounds(self.term_sizes)
        )
        doc_ids = self.documents[selected]
        counts = self.counts[selected]
        return Postings(
            self.terms[term_indices],
            _downcast_counts(sizes),
            doc_ids,
            counts,
            self.rarities[term_indices],
            self.dampings,
        )

    def to_index(self, num_docs: int) -> ShardIndex:
        weights = None
        if self.counts is not None:
            idf = np.repeat(self.rarities, self.term_sizes)
            weights = _bm25_weights(
                idf, self.counts, self.dampings.take(self.documents)
            )
        return ShardIndex(
            self.terms,
            sizes_to_bounds(self.term_sizes),
            self.documents,
            weights,
            num_docs,
        )
