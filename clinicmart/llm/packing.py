"""Pack related documents together into training sequences (Staniszewski et al., 2023).

A sequence starts with a seed document and is filled with the seed's top unused BM25 neighbours from the whole corpus.
The document that overflows is split, and its remainder seeds the next sequence. Many sequences are open at once, so
that one pass over the index serves all their seeds. They consume their hits in turn, and a sequence whose hits were
used by others searches again.
"""

import itertools
import math
import os
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.llm.batches import iter_text_slices, encode_utf8
from clinicmart.llm.bm25 import (
    CorpusStatistics,
    Postings,
    TermCounts,
    compute_corpus_statistics,
    count_terms,
)
from clinicmart.llm.encoding import encoder
from clinicmart.llm.retrieval import (
    SHARD_SCHEMA,
    CorpusIndex,
    Hits,
    from_bytes,
    build_shard_row,
    to_bytes,
)
from clinicmart.llm.vocabulary import resolve_tokenizer_path
from clinicmart.llm.words import Lists, sizes_to_bounds, run_start_mask
from clinicmart.storage.scratch import materialize

# Maximum fraction of sequences open at once, since those still open at the end are concatenated even if unrelated.
_OPEN_SHARE = 1 / 32
# Number of placed pieces to buffer before flushing them to storage.
_MAX_BUFFERED_PIECES = 200_000

_PIECE_COLUMNS = ("copy", "start", "length", "doc_tokens", "sequence_id", "offset")
_PLACEMENT_DTYPE = np.dtype(
    [
        ("document", "i8"),
        ("start", "i4"),
        ("length", "i4"),
        ("score", "f4"),
        ("offset", "i4"),
        ("sequence_id", "i8"),
    ]
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing and neighbour search.

    Attributes:
        window: the sequence length in tokens.
        end_id: the token id appended to each document.
        shard_bytes: the average bytes of text per task. A task that exceeds this by over 25% splits its input into
            several shards, which bounds its memory. Every seed searches all shards.
        open_sequences: the maximum number of sequences being filled at once.
        hits_per_search: the number of hits returned per seed and search. A seed that needs more searches again.
    """

    window: int = 4096
    end_id: int = 2
    shard_bytes: int = 12 * 1024 * 1024
    open_sequences: int = 2048
    hits_per_search: int = 512

    def __post_init__(self):
        sizes = (
            self.window,
            self.shard_bytes,
            self.open_sequences,
            self.hits_per_search,
        )
        if min(sizes) < 1 or self.end_id < 0:
            raise ValueError(
                "end_id must not be negative, and all other settings must be positive"
            )


def pack_documents(
    documents: DataFrame,
    tokenizer: str | os.PathLike | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize all documents, split them into pieces and pack the pieces into sequences.

    Returns one row per piece: ``doc_id``, ``copy``, ``start`` and ``length`` (within the document's ``doc_tokens``),
    ``sequence_id``, ``offset`` (in the sequence), ``score`` (BM25 against the seed; null for a seed) and ``token_ids``
    (little-endian uint32). Sequences that are still open when the documents run out are concatenated and split again,
    so every sequence except the last is full.

    A null or empty text yields only the end id, and a very long one spans several sequences. An id may be null. Rows
    with the same id and text are all packed, numbered by ``copy`` from 0. A text is never retrieved into a sequence
    that already contains it. Ties are broken by hashes of text and id, so the result does not depend on row order or
    partitioning. Other columns are ignored, and empty input gives no pieces.

    Every seed is scored against every unused document, so the cost is quadratic in the corpus size. The driver
    holds about 25 bytes per document. ``documents`` is read three times and must return the same rows each time.

    Args:
        tokenizer: the path of a ``tokenizers`` library file; defaults to the one in ``TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    path = resolve_tokenizer_path(tokenizer)
    corpus_stats = compute_corpus_statistics(documents)
    num_tasks = max(
        1,
        math.ceil(
            _estimate_bytes(corpus_stats.bytes, corpus_stats.documents)
            / packing.shard_bytes
        ),
    )
    rows = documents.select("doc_id", encode_utf8("text").alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    rows = rows.withColumn(
        "task", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(num_tasks)).cast("int")
    )

    piece_fields = ", ".join(f"`{name}` long" for name in _PIECE_COLUMNS)
    schema = f"doc_id {rows.schema[0].dataType.simpleString()}, {piece_fields}, score double, token_ids binary"
    if not corpus_stats.documents:
        return spark.createDataFrame([], schema)
    broadcast_stats = spark.sparkContext.broadcast(corpus_stats)
    del corpus_stats

    def partition_and_sort(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_tasks, "task").sortWithinPartitions(
            "text_hash", "doc_id"
        )

    shards = partition_and_sort(rows).mapInArrow(
        lambda batches: _index(batches, path, broadcast_stats.value, packing),
        SHARD_SCHEMA,
    )
    with closing(CorpusIndex(shards, packing.shard_bytes, num_tasks)) as index:
        broadcast_stats.unpersist()
        plans = [
            materialize(
                spark.createDataFrame(_build_task_plans(pieces, index.task_starts)),
                "placements",
            )
            for pieces in _PackingPlanner(index, packing).pieces()
        ]
    broadcast_stats.destroy()
    # Plans are serialized into the text column. Their hash is null, so they sort before the documents in each task.
    rows_with_plans = rows.unionByName(
        reduce(lambda acc, df: acc.union(df), plans), allowMissingColumns=True
    )
    return partition_and_sort(rows_with_plans).mapInArrow(
        lambda batches: _DocumentSplitter(path, packing).cut(batches), schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence: its ``token_ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _estimate_bytes(text_bytes, num_documents):
    """Return the text size plus a per-document overhead, so that empty documents also count towards shard size."""
    return text_bytes + 256 * num_documents


def _iter_shards(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a task's rows as consecutive shards of bounded size."""
    buffered, size = [], 0
    for batch in batches:
        start = 0
        for end, text in enumerate(batch["text"], start=1):
            size += _estimate_bytes(text.as_buffer().size, 1)
            if size >= max_bytes:
                yield pa.Table.from_batches([*buffered, batch[start:end]])
                buffered, size, start = [], 0, end
        buffered.append(batch[start:])
    if size:
        yield pa.Table.from_batches(buffered)


def _index(
    batches: Iterator[pa.RecordBatch],
    path: str,
    statistics: CorpusStatistics,
    packing: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield one index row per shard of a task. Duplicate texts are adjacent and share a single entry."""
    shard_offset = 0
    for shard in _iter_shards(batches, packing.shard_bytes * 5 // 4):
        sizes, term_counts, text_hashes = [], [], shard["text_hash"].to_numpy()
        for texts in iter_text_slices(
            text.as_py()
            for text in itertools.compress(shard["text"], run_start_mask(text_hashes))
        ):
            sizes.append(encoder(path)(texts).sizes + 1)
            term_counts.append(count_terms(texts))
        sizes = np.concatenate(sizes).astype(np.int32)
        term_counts = TermCounts.joined(term_counts)
        yield build_shard_row(
            shard["task"][0].as_py(),
            shard_offset,
            sizes,
            text_hashes,
            Postings.of(term_counts, statistics),
        )
        shard_offset += len(shard)


@dataclass
class _Sequence:
    """An open sequence. ``held`` contains the hashes of its texts, and ``spent`` those of seeds with no hits left."""

    seed: int | None = None
    filled: int = 0
    pieces: list[tuple] = field(default_factory=list)
    held: set[int] = field(default_factory=set)
    spent: set[int] = field(default_factory=set)


class _PackingPlanner:
    """Assigns documents to sequences. A retrieved document is always its seed's highest-scoring unused match."""

    def __init__(self, index: CorpusIndex, packing: PackingConfig):
        self._index, self._packing = index, packing
        self._unused = unused = np.ones(len(index.sizes), bool)
        # Draw seeds in random order, since duplicate texts are adjacent.
        self._seeds = (
            int(seed)
            for seed in np.random.default_rng(0).permutation(len(unused))
            if unused[seed]
        )
        self._placed, self._sequences = bytearray(), 0

    def pieces(self) -> Iterator[np.ndarray]:
        """Yield the piece placements of all documents in batches of bounded size."""
        packing = self._packing
        num_open = min(
            packing.open_sequences,
            math.ceil(_OPEN_SHARE * self._index.sizes.sum() / packing.window),
        )
        sequences = [_Sequence() for _ in range(num_open)]
        for sequence in sequences:
            self._draw_seed(sequence)
        while self._unused.any():
            seeds, hash_sets = np.array([seq.seed for seq in sequences]), [
                seq.held for seq in sequences
            ]
            excluded = Lists(
                np.fromiter(itertools.chain(*hash_sets), np.int64),
                sizes_to_bounds([len(hashes) for hashes in hash_sets]),
            )
            results = self._index.search(
                seeds, excluded, self._unused, packing.hits_per_search
            )
            for sequence, hits in zip(sequences, results):
                self._fill(sequence, hits)
                self._draw_seed(sequence)
                if (
                    len(self._placed)
                    >= _MAX_BUFFERED_PIECES * _PLACEMENT_DTYPE.itemsize
                ):
                    yield np.frombuffer(self._placed, _PLACEMENT_DTYPE)
                    self._placed = bytearray()
            del results, hits

        tail_sequence = _Sequence()
        for sequence in sequences:
            for document, start, length, score, _ in sequence.pieces:
                self._append(tail_sequence, document, start, start + length, score)
        self._close(tail_sequence)
        if self._placed:
            yield np.frombuffer(self._placed, _PLACEMENT_DTYPE)

    def _fill(self, sequence: _Sequence, hits: Hits) -> None:
        unused = self._unused[hits.documents]
        text_hashes = self._index.text_hashes
        for document, score in zip(hits.documents[unused], hits.scores[unused]):
            if text_hashes[document] not in sequence.held and self._take(
                sequence, int(document), float(score)
            ):
                return
        if hits.complete:
            sequence.spent.add(text_hashes[sequence.seed])
            sequence.seed = None

    def _draw_seed(self, sequence: _Sequence) -> None:
        """If the sequence has no seed, add documents to it until one of them may have neighbours."""
        while (
            sequence.seed is None and (document := next(self._seeds, None)) is not None
        ):
            may_have_hits = (
                self._index.term_counts[document]
                and self._index.text_hashes[document] not in sequence.spent
            )
            if not self._take(sequence, document, 0.0) and may_have_hits:
                sequence.seed = document

    def _take(self, sequence: _Sequence, document: int, score: float) -> bool:
        """Add a document and return whether it closed the sequence. If so, any remainder becomes the next seed."""
        self._unused[document], previous_count = False, self._sequences
        self._append(sequence, document, 0, int(self._index.sizes[document]), score)
        if closed := self._sequences > previous_count:
            sequence.seed = (
                document
                if sequence.filled and self._index.term_counts[document]
                else None
            )
        return closed

    def _append(
        self, sequence: _Sequence, document: int, start: int, end: int, score: float
    ) -> None:
        while start < end:
            length = min(end - start, self._packing.window - sequence.filled)
            sequence.pieces.append((document, start, length, score, sequence.filled))
            sequence.held.add(self._index.text_hashes[document])
            sequence.filled += length
            start += length
            if sequence.filled == self._packing.window:
                self._close(sequence)

    def _close(self, sequence: _Sequence) -> None:
        self._placed += np.array(
            [(*piece, self._sequences) for piece in sequence.pieces], _PLACEMENT_DTYPE
        ).tobytes()
        self._sequences += 1
        sequence.filled, sequence.pieces, sequence.held, sequence.spent = (
            0,
            [],
            set(),
            set(),
        )


def _build_task_plans(pieces: np.ndarray, task_starts: np.ndarray) -> pa.Table:
    """Build one row per task with its serialized piece placements, using task-local document indices."""
    pieces = pieces[np.argsort(pieces["document"])]
    task_ids = np.searchsorted(task_starts, pieces["document"], "right") - 1
    pieces["document"] -= task_starts[task_ids]
    run_starts = np.flatnonzero(run_start_mask(task_ids))
    return pa.table(
        {
            "task": task_ids[run_starts].astype(np.int32),
            "text": [*map(to_bytes, np.split(pieces, run_starts[1:]))],
        }
    )


class _DocumentSplitter:
    """Splits the documents of one task into pieces according to the packing plan."""

    def __init__(self, path: str, packing: PackingConfig):
        self._path, self._packing = path, packing
        self._plan = np.empty(0, _PLACEMENT_DTYPE)
        self._documents_cut = 0
        self._last_row, self._copy = None, 0

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            self._cut,
            _iter_shards(
                map(self._without_plans, batches), self._packing.shard_bytes * 5 // 4
            ),
        )
        self._expect(not len(self._plan))

    def _without_plans(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        if num_plans := batch["text_hash"].null_count:
            plan = np.concatenate(
                [self._plan, *(from_bytes(row)[0] for row in batch["text"][:num_plans])]
            )
            self._plan = plan[np.lexsort((plan["start"], plan["document"]))]
        return batch[num_plans:]

    def _cut(self, shard: pa.Table) -> pa.RecordBatch:
        ids, sizes = [], []
        for texts in iter_text_slices(shard["text"].to_pylist()):
            encoded = encoder(self._path)(texts)
            ids.append(
                np.insert(
                    encoded.values.astype("<u4"),
                    encoded.bounds[1:],
                    self._packing.end_id,
                )
            )
            sizes.append(encoded.sizes + 1)
        stream = np.concatenate(ids)
        sizes = np.concatenate(sizes)

        shard_offset, self._documents_cut = (
            self._documents_cut,
            self._documents_cut + len(shard),
        )
        pieces, self._plan = np.split(
            self._plan, [np.searchsorted(self._plan["document"], self._documents_cut)]
        )
        doc_indices = pieces["document"] - shard_offset
        start = pieces["start"]
        bounds = sizes_to_bounds(pieces["length"])
        self._expect(
            np.array_equal(bounds[np.append(start == 0, True)], sizes_to_bounds(sizes))
        )

        byte_offsets = pa.py_buffer((4 * bounds).astype(np.int32))
        token_ids = pa.Array.from_buffers(
            pa.binary(), len(start), [None, byte_offsets, pa.py_buffer(stream)]
        )
        copy_indices = self._copies(shard)[doc_indices]
        piece_values = (
            copy_indices,
            start,
            pieces["length"],
            sizes[doc_indices],
            pieces["sequence_id"],
            pieces["offset"],
        )
        return pa.record_batch(
            {
                "doc_id": shard["doc_id"].take(doc_indices).combine_chunks(),
                **{
                    name: values.astype(np.int64)
                    for name, values in zip(_PIECE_COLUMNS, piece_values)
                },
                "score": pa.array(
                    pieces["score"].astype(float),
                    mask=(pieces["score"] == 0) | (start > 0),
                ),
                "token_ids": token_ids,
            }
        )

    @staticmethod
    def _expect(matches_plan: bool) -> None:
        if not matches_plan:
            raise RuntimeError(
                "the documents changed while they were being packed; store them first"
            )

    def _copies(self, shard: pa.Table) -> np.ndarray:
        """Count, for each row, the preceding rows with the same id and text. Such duplicates are adjacent."""
        copy_indices = []
        for row in zip(shard["doc_id"].to_pylist(), shard["text_hash"].to_pylist()):
            self._copy, self._last_row = (
                self._copy + 1 if row == self._last_row else 0
            ), row
            copy_indices.append(self._copy)
        return np.array(copy_indices)
