"""Exact BM25 search over a corpus: each query runs against every shard of a stored index, and the top hits are merged.

Documents are numbered from 0, ordered by task, shard and row.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from clinicmart.llm.batches import release_memory
from clinicmart.llm.bm25 import Postings, Queries, ShardIndex
from clinicmart.llm.encoding import release_encoders
from clinicmart.llm.words import Lists, sizes_to_bounds, run_start_mask, concat_ranges

_DOCUMENT_COLUMNS = ("sizes", "text_hashes", "term_counts")
_POSTINGS = Postings._fields
_WEIGHT_PARTS = ("counts", "rarities", "dampings")
SHARD_SCHEMA = "task int, first long, " + ", ".join(
    f"{name} binary" for name in (*_DOCUMENT_COLUMNS, *_POSTINGS)
)

# Approximate number of task results that each merge task combines.
_FAN_IN = 16
# Target number of terms per batch of seeds. This bounds the memory used to build their queries.
_QUERY_TERMS = 1 << 21
# Queries are small once built, so one pass over the index serves several batches.
_BATCHES_PER_PASS = 3
# Postings of used documents are pruned whenever they reach this fraction of the full index.
_STALE_FRACTION = 1 / 4
# A hit is packed into one integer (larger is better): score in the high bits, inverted document number in the low bits.
_LOW_32_BITS_MASK = 0xFFFFFFFF
_MIN_SCORE = np.finfo(np.float32).tiny
# Documents are partitioned randomly, so a task keeps only twice its expected share of a query's hits, plus this margin.
_EXTRA_HITS = 32
# Scores within this ratio may differ only by rounding error.
_TIE_SCORE_RATIO = np.float32(0.9999)


class Hits(NamedTuple):
    """A query's top documents by descending score, and whether they include every document matching a query term."""

    documents: np.ndarray
    scores: np.ndarray
    complete: bool


class _Shard(NamedTuple):
    """A subset of documents and their index ``entries``. Duplicate texts may share an entry."""

    numbers: np.ndarray
    text_hashes: np.ndarray
    entries: np.ndarray
    index: ShardIndex

    def entries_of(self, doc_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the entries used by the selected documents, and each document's position among them."""
        entry_mask = np.zeros(self.index.count, bool)
        entry_mask[self.entries[doc_mask]] = True
        return entry_mask, (np.cumsum(entry_mask) - 1)[self.entries[doc_mask]]

    def only(self, doc_mask: np.ndarray) -> "_Shard":
        entry_mask, entries = self.entries_of(doc_mask)
        return _Shard(
            self.numbers[doc_mask],
            self.text_hashes[doc_mask],
            entries,
            self.index.only(entry_mask),
        )


def _entry_indices(text_hashes: np.ndarray) -> np.ndarray:
    return np.cumsum(run_start_mask(text_hashes)) - 1


def build_shard_row(
    task: int,
    first: int,
    sizes: np.ndarray,
    text_hashes: np.ndarray,
    postings: Postings,
) -> pa.RecordBatch:
    """Serialize a shard to a single row. ``first`` is the number of its first document within the task.

    ``sizes`` and ``postings`` have one entry for each run of documents with equal ``text_hashes``.
    """
    term_counts = np.bincount(postings.documents, minlength=len(sizes)).astype(np.int32)
    entries = _entry_indices(text_hashes)
    arrays = (sizes[entries], text_hashes, term_counts[entries], *postings)
    compressed = _compress_columns((*_DOCUMENT_COLUMNS, *_POSTINGS), arrays)
    return pa.record_batch(
        {"task": pa.array([task], pa.int32()), "first": [first], **compressed}
    )


def _compress_columns(
    names: Iterable[str], arrays: Iterable[np.ndarray]
) -> dict[str, list[bytes]]:
    """Compress the columns of one row. Unlike file compression, this keeps them small until they reach the workers."""
    return {
        name: [zstandard.compress(to_bytes(array), 1)]
        for name, array in zip(names, arrays)
    }


def to_bytes(*arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def from_bytes(stored: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize arrays written by ``to_bytes``, decompressing them first if needed."""
    data = stored.as_buffer()
    if data[:4].to_pybytes() == zstandard.FRAME_HEADER:
        data = zstandard.decompress(data)
    reader, arrays = pa.BufferReader(data), []
    while reader.tell() < reader.size():
        arrays.append(np.load(reader))
    return arrays


class CorpusIndex:
    """A sharded corpus index, with each document's size, text hash and number of indexed terms.

    Shards are partitioned evenly across one task per core, up to ``max_tasks``, and persisted on executor disks until
    ``close``. Until then ``shards`` must remain computable, since Spark recomputes the partitions of a lost executor.

    Once the postings still needed fit in ``max_local_bytes``, they are searched on the driver without Spark jobs.
    """

    def __init__(
        self, shards: DataFrame, max_local_bytes: int, max_tasks: float = math.inf
    ):
        self._tasks = min(
            shards.sparkSession.sparkContext.defaultParallelism, max_tasks
        )
        self._persisted = shards.repartitionById(self._tasks, "task").persist(
            StorageLevel.DISK_ONLY
        )
        self._local = None
        self._local_bytes = max_local_bytes
        try:
            metadata = self._persisted.select(
                "task", "first", *_DOCUMENT_COLUMNS
            ).toArrow()
        except BaseException:
            self.close()
            raise

        metadata = metadata.sort_by([("task", "ascending"), ("first", "ascending")])
        columns = [
            [from_bytes(row)[0] for row in metadata[name]] for name in _DOCUMENT_COLUMNS
        ]
        self.sizes, self.text_hashes, self.term_counts = map(np.concatenate, columns)
        counts = [len(sizes) for sizes in columns[0]]
        self.task_starts = sizes_to_bounds(
            np.bincount(metadata["task"].to_numpy(), counts)
        )
        self._largest = max(counts)
        self._stored_postings = self.term_counts.sum()

    @property
    def _stored(self) -> DataFrame:
        return self._persisted.select("task", "first", "text_hashes", *_POSTINGS)

    def close(self) -> None:
        self._persisted.unpersist()

    def search(
        self, seeds: np.ndarray, barred: Lists, unused: np.ndarray, depth: int
    ) -> list[Hits]:
        """Return the top ``depth`` ``unused`` documents for each seed, excluding its ``barred`` text hashes.

        A seed's query consists of all its terms and must not be empty. A document that is neither unused nor a seed
        must not become either in a later search.
        """
        if self._local is None:
            self._shrink(seeds, unused)
        batch_ids = sizes_to_bounds(self.term_counts[seeds])[:-1] // _QUERY_TERMS
        results = []
        for span in _run_slices(batch_ids // _BATCHES_PER_PASS):
            results += self._search(
                seeds[span],
                batch_ids[span],
                _part(barred, span),
                unused,
                depth,
                in_full=False,
            )
            release_memory()
        return results

    def _search(
        self,
        seeds: np.ndarray,
        batch_ids: np.ndarray,
        barred: Lists,
        unused: np.ndarray,
        depth: int,
        in_full: bool,
    ) -> list[Hits]:
        """Run one pass over the index, then retry with ``in_full`` for any seeds that may be missing a top hit."""
        queries = self._queries(seeds, batch_ids)
        spare = depth if in_full else _EXTRA_HITS
        release_memory()
        args = (queries, barred, np.packbits(unused), depth, spare)
        best, omitted_bound = _merge_top_hits(
            self._ask(self._stored, _best_hits, args, merge_to=depth), depth
        )
        decoded = zip(
            _LOW_32_BITS_MASK - (best & _LOW_32_BITS_MASK),
            _decode_hit_scores(best),
            np.count_nonzero(best, axis=1).tolist(),
        )
        results = [
            Hits(documents[:count], scores[:count], count < depth)
            for documents, scores, count in decoded
        ]
        if len(incomplete := np.flatnonzero(omitted_bound > best[:, -1])):
            sizes = barred.sizes[incomplete]
            retry_barred = Lists(
                barred.values[concat_ranges(barred.bounds[incomplete], sizes)],
                sizes_to_bounds(sizes),
            )
            retried = self._search(
                seeds[incomplete],
                batch_ids[incomplete],
                retry_barred,
                unused,
                depth,
                in_full=True,
            )
            for position, hits in zip(incomplete, retried):
                results[position] = hits
        return results

    def _queries(self, seeds: np.ndarray, batch_ids: np.ndarray) -> Queries:
        terms, groups = self._terms_of(seeds)[0], []
        for span in _run_slices(batch_ids):
            batch_queries = Queries.of(_part(terms, span), self._largest)
            groups += [
                group._replace(members=group.members + span.start)
                for group in batch_queries.groups
            ]
        return Queries(groups)

    def _shrink(self, seeds: np.ndarray, unused: np.ndarray) -> None:
        """Collect the needed postings to the driver if they fit; otherwise prune stale ones if there are enough."""
        needed = unused & (self.term_counts > 0)
        needed[seeds] = True
        n_postings = self.term_counts.sum(where=needed)
        if 8 * n_postings <= self._local_bytes:
            numbers = np.flatnonzero(needed)
            index = ShardIndex.of(*self._terms_of(numbers, weighted=True))
            self._local = _Shard(
                numbers, self.text_hashes[numbers], np.arange(len(numbers)), index
            )
            self._largest = len(numbers)
        elif (
            self._stored_postings - n_postings
            >= _STALE_FRACTION * self.term_counts.sum()
        ):
            prune = partial(_prune_postings, np.packbits(needed), self.task_starts)
            pruned = self._stored.mapInArrow(prune, self._stored.schema).persist(
                StorageLevel.DISK_ONLY
            )
            previous, self._persisted, self._stored_postings = (
                self._persisted,
                pruned,
                n_postings,
            )
            try:
                pruned.count()
            finally:
                previous.unpersist()

    def _terms_of(
        self, documents: np.ndarray, weighted: bool = False
    ) -> tuple[Lists, np.ndarray | None]:
        """Fetch the terms of ``documents``, which must be distinct. Weights are read only if ``weighted`` is set."""
        stored = self._stored if weighted else self._stored.drop(*_WEIGHT_PARTS)
        bounds = sizes_to_bounds(self.term_counts[documents])
        order = np.argsort(documents)
        terms = np.empty(bounds[-1], np.uint32)
        weights = np.empty(bounds[-1], np.float32) if weighted else None
        for numbers, sizes, *arrays in self._ask(
            stored, _iter_document_terms, (documents, weighted)
        ):
            positions = concat_ranges(
                bounds[order[np.searchsorted(documents, numbers, sorter=order)]], sizes
            )
            for output, values in zip((terms, weights), arrays):
                output[positions] = values
        return Lists(terms, bounds), weights

    def _ask(
        self, stored: DataFrame, answer: Callable, args: tuple, merge_to: int = 0
    ) -> Iterable:
        """Run ``answer(shards, *args)`` on each partition, reading one shard at a time, and collect the results.

        If ``merge_to`` is set, the results must be hits. When there are many tasks, they are tree-reduced to
        ``merge_to`` hits per query before collection.
        """
        if self._local is not None:
            return answer([self._local], *args)
        broadcast = stored.sparkSession.sparkContext.broadcast((self.task_starts, args))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Spark reuses the workers that built the index, so release their tokenizers to free memory for the search.
            release_encoders()
            task_starts, task_args = broadcast.value
            for arrays in answer(_read_shards(batches, task_starts), *task_args):
                yield pa.record_batch({"answer": [to_bytes(*arrays)]})

        results = stored.mapInArrow(process_partition, "answer binary")
        n_tasks = self._tasks
        while merge_to and n_tasks > _FAN_IN:
            n_tasks = math.ceil(n_tasks / _FAN_IN)
            results = results.repartition(n_tasks).mapInArrow(
                partial(_merge_result_batches, merge_to), "answer binary"
            )
        try:
            return map(from_bytes, results.toArrow()["answer"])
        finally:
            broadcast.destroy()


def _run_slices(sorted_values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values."""
    starts = np.flatnonzero(run_start_mask(sorted_values)).tolist()
    return [
        slice(start, end)
        for start, end in zip(starts, [*starts[1:], len(sorted_values)])
    ]


def _part(lists: Lists, span: slice) -> Lists:
    bounds = lists.bounds[span.start : span.stop + 1]
    return Lists(lists.values[bounds[0] : bounds[-1]], bounds - bounds[0])


def _read_rows(
    batches: Iterator[pa.RecordBatch], task_starts: np.ndarray
) -> Iterator[tuple]:
    """Yield each stored row with its document numbers, text hashes and postings."""
    for row in (
        batch.slice(offset, 1) for batch in batches for offset in range(len(batch))
    ):
        arrays = {name: from_bytes(row[name][0])[0] for name in row.schema.names[2:]}
        numbers = (
            task_starts[row["task"][0].as_py()]
            + row["first"][0].as_py()
            + np.arange(len(arrays["text_hashes"]))
        )
        yield row, numbers, arrays["text_hashes"], Postings(*map(arrays.get, _POSTINGS))


def _read_shards(
    batches: Iterator[pa.RecordBatch], task_starts: np.ndarray
) -> Iterator[_Shard]:
    for _, numbers, text_hashes, postings in _read_rows(batches, task_starts):
        entries = _entry_indices(text_hashes)
        yield _Shard(
            numbers, text_hashes, entries, postings.to_index(int(entries[-1]) + 1)
        )


def _prune_postings(
    needed: np.ndarray, task_starts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the stored rows with postings filtered to the ``needed`` documents. Document numbers are unchanged."""
    needed = np.unpackbits(needed).view(bool)
    for row, numbers, text_hashes, postings in _read_rows(batches, task_starts):
        entry_mask = np.bincount(_entry_indices(text_hashes), needed[numbers]) > 0
        yield pa.record_batch(
            dict(zip(row.schema.names, row.columns))
            | _compress_columns(_POSTINGS, postings.only(entry_mask))
        )


def _iter_document_terms(
    shards: Iterable[_Shard], documents: np.ndarray, weighted: bool
) -> Iterator[tuple]:
    for shard in shards:
        if (doc_mask := np.isin(shard.numbers, documents)).any():
            entry_mask, entries = shard.entries_of(doc_mask)
            terms, postings = shard.index.terms_of(entry_mask)
            positions = concat_ranges(terms.bounds[entries], terms.sizes[entries])
            weights = [shard.index.weights[postings[positions]]] if weighted else []
            yield shard.numbers[doc_mask], terms.sizes[entries], terms.values[
                positions
            ], *weights


def _best_hits(
    shards: Iterable[_Shard],
    queries: Queries,
    barred: Lists,
    unused: np.ndarray,
    depth: int,
    spare: int,
) -> Iterator[tuple]:
    """Yield the flattened top hits in these shards, with each query's hit count and upper bound on omitted hits."""
    unused = np.unpackbits(unused).view(bool)
    best = np.zeros((len(barred.sizes), depth), np.int64)
    barred_sizes = barred.sizes
    floors = np.zeros(len(best), np.float32)
    n_candidates = np.count_nonzero(unused)
    n_searched = 0
    count = 1
    for shard in shards:
        if not unused[shard.numbers].any():
            continue
        shard = shard.only(unused[shard.numbers])
        n_searched += len(shard.numbers)
        count = min(2 * depth * n_searched // n_candidates + spare, depth)
        order = np.argsort(shard.text_hashes)
        starts, ends = (
            np.searchsorted(shard.text_hashes[order], barred.values, side)
            for side in ("left", "right")
        )
        for query_ids, scores in shard.index.scores(queries, shard.entries):
            barred_idx = concat_ranges(
                barred.bounds[query_ids], barred_sizes[query_ids]
            )
            group_best = best[query_ids]
            rows = np.repeat(np.arange(len(query_ids)), barred_sizes[query_ids])
            n_matches = ends[barred_idx] - starts[barred_idx]
            scores[
                np.repeat(rows, n_matches),
                order[concat_ranges(starts[barred_idx], n_matches)],
            ] = 0
            floors[query_ids] = _admit(
                group_best, scores, shard.numbers, floors[query_ids], count
            )
            best[query_ids] = group_best
    scores = _decode_hit_scores(best)
    # Ties are broken by lowest document number, which is not random across partitions, so emit tied hits together.
    emitted = scores >= np.maximum(scores[:, [-count]] * _TIE_SCORE_RATIO, _MIN_SCORE)
    yield best[emitted], emitted.sum(axis=1), np.maximum(
        best.max(axis=1, where=~emitted, initial=0), _min_hit_for_score(floors)
    )


def _admit(
    best: np.ndarray,
    scores: np.ndarray,
    numbers: np.ndarray,
    floors: np.ndarray | float = 0,
    count: int | None = None,
) -> np.ndarray:
    """Merge newly scored documents into each query's top hits in place, keeping them in ascending order.

    Scores below a query's threshold in ``floors`` are skipped. Returns the thresholds, raised as far as possible while
    retaining ``count`` hits.
    """
    count = count or best.shape[1]
    floors = np.maximum(floors, _decode_hit_scores(best[:, -count]) * _TIE_SCORE_RATIO)
    if len(numbers) > count:
        # A query with too few hits has no threshold yet and would otherwise accept every document.
        no_threshold = floors == 0
        floors[no_threshold] = (
            np.sort(scores[no_threshold], axis=1)[:, -count] * _TIE_SCORE_RATIO
        )
    flat_indices = np.flatnonzero(scores.T >= np.maximum(floors, _MIN_SCORE))
    columns = flat_indices // len(scores)
    rows = (flat_indices - columns * len(scores)).astype(
        np.min_scalar_type(len(scores))
    )
    hits = _min_hit_for_score(
        scores.T.take(flat_indices)
    ) | _LOW_32_BITS_MASK - numbers.take(columns)
    hits = hits.take(np.argsort(rows, kind="stable"))
    counts = np.bincount(rows, minlength=len(scores))
    n_existing = max(np.count_nonzero(best.max(axis=0)), 1)
    merged = np.zeros((len(best), n_existing + counts.max()), np.int64)
    merged[:, :n_existing] = best[:, -n_existing:]
    merged.ravel()[
        concat_ranges(np.arange(len(best)) * merged.shape[1] + n_existing, counts)
    ] = hits
    merged.sort(axis=1)
    best[:, -merged.shape[1] :] = merged[:, -best.shape[1] :]
    return floors


def _min_hit_for_score(scores: np.ndarray) -> np.ndarray:
    """Return the smallest packed hit for each score, which is greater than any hit with a lower score."""
    return scores.view(np.int32).astype(np.int64) << 32


def _decode_hit_scores(hits: np.ndarray) -> np.ndarray:
    return (hits >> 32).astype(np.int32).view(np.float32)


def _merge_top_hits(
    results: Iterable, depth: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Merge partial results into each query's top ``depth`` hits, descending, and an upper bound on omitted hits."""
    merged, n_free, omitted_bound = None, 2 * depth, 0
    for hits, counts, partial_bound in results:
        if merged is None:
            merged = np.zeros((len(counts), 2 * depth), np.int64)
        if (width := counts.max()) > n_free:
            merged.sort(axis=1)
            merged[:, :depth], n_free = 0, depth
        merged[:, n_free - width : n_free][np.arange(width) < counts[:, None]] = hits
        n_free = n_free - width
        omitted_bound = np.maximum(omitted_bound, partial_bound)
    if merged is None:
        return None
    merged.sort(axis=1)
    return merged[:, depth:][:, ::-1], omitted_bound


def _merge_result_batches(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if merged := _merge_top_hits(
        (from_bytes(row) for batch in batches for row in batch["answer"]), depth
    ):
        best, omitted_bound = merged
        yield pa.record_batch(
            {
                "answer": [
                    to_bytes(
                        best[best > 0], np.count_nonzero(best, axis=1), omitted_bound
                    )
                ]
            }
        )
