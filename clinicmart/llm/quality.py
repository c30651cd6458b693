"""Quality filtering by compression ratio: prose falls within a band, repetitive text below it and noise above it."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicmart.llm.batches import apply_text_udf, record
from clinicmart.llm.columns import bind_once, with_struct_fields
from clinicmart.llm.words import (
    PRESERVE_CASE_TABLE,
    SHINGLE_WORDS,
    Lists,
    Words,
    rolling_hashes,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
CHUNK_BYTES = 2048

_SYMBOLS = b"#*$%&|<>"
_COMPRESSION_LEVEL = 3


class CompressionBand(NamedTuple):
    """The accepted range of compression ratios (compressed size / raw size) for prose of ``n_bytes``."""

    n_bytes: int
    lowest: float
    highest: float


# Frame and table overhead dominates short texts, so both limits decrease with length. From 256 bytes on, the upper
# limits are below the compression ratio of Base64.
PROSE_BANDS = (
    CompressionBand(16, 0.75, 1.70),
    CompressionBand(64, 0.58, 1.25),
    CompressionBand(256, 0.42, 0.90),
    CompressionBand(1_024, 0.33, 0.72),
    CompressionBand(2_048, 0.29, 0.66),
    CompressionBand(8_192, 0.24, 0.58),
    CompressionBand(65_536, 0.19, 0.53),
)
# Multi-byte scripts compress better (Hindi) or worse (Chinese). Their bands are widened by these factors times the
# fraction of UTF-8 continuation bytes.
_WIDER_BELOW, _WIDER_ABOVE = 0.5, 0.25

# The histogram has two length buckets per doubling, from 2 ** 4 to 2 ** 16 bytes, and ratio bins of width 0.001.
_CLASSES_PER_DOUBLING = 2
_SHORTEST_CLASS = 8
_LONGEST_CLASS = 32
_RATIO_STEPS = 1000
# Distance from the median to a quartile of the normal distribution, in standard deviations.
_QUARTILE_Z_SCORE = 0.6745


def fit_bands(
    documents: DataFrame,
    n_stddevs: float = 3.5,
    base_bands: Sequence[CompressionBand] = PROSE_BANDS,
) -> list[CompressionBand]:
    """Raise the lower limits of ``base_bands`` to fit this corpus's ratios at each length, using every ``text``.

    This catches prose padded with symbols or other filler. Each limit is ``n_stddevs`` robust standard deviations below
    the median ratio, with extra margin for small samples. It is capped at the mean of the limits at half and twice its
    length, so a large group of duplicates cannot narrow its own band. Upper limits are unchanged, since names and rare
    words also make good prose compress poorly. Null and empty texts are ignored, and empty input leaves all limits
    unchanged. Only a histogram of bounded size is collected to the driver.
    """
    ratio = apply_text_udf(
        "text",
        lambda texts: _document_compression_ratios(texts, _create_compressor()),
        "double",
    )
    bucket = F.round(F.log2(F.octet_length("text")) * _CLASSES_PER_DOUBLING)
    bucket = F.least(F.greatest(bucket, F.lit(_SHORTEST_CLASS)), F.lit(_LONGEST_CLASS))
    binned = (
        documents.filter(F.col("text") != "")
        .select(bucket, F.round(ratio * _RATIO_STEPS))
        .toDF("length", "step")
    )
    histogram = binned.groupBy("length", "step").count().toArrow().sort_by("step")
    buckets, steps, counts = (column.to_numpy() for column in histogram.columns)

    bucket_ids = np.arange(_SHORTEST_CLASS, _LONGEST_CLASS + 1)
    fences = [
        _lower_fence(
            steps[buckets == i] / _RATIO_STEPS, counts[buckets == i], n_stddevs
        )
        for i in bucket_ids
    ]
    padded = np.pad(fences, _CLASSES_PER_DOUBLING, mode="reflect")
    fitted = np.minimum(
        fences, (padded[: len(bucket_ids)] + padded[-len(bucket_ids) :]) / 2
    )

    sizes = np.round(2 ** (bucket_ids / _CLASSES_PER_DOUBLING))
    lower, upper = _interpolate_band_limits(base_bands, sizes)
    return list(
        map(
            CompressionBand,
            sizes.astype(int).tolist(),
            np.clip(fitted, lower, upper).tolist(),
            upper.tolist(),
        )
    )


def _lower_fence(ratios: np.ndarray, counts: np.ndarray, n_stddevs: float) -> float:
    """Return the lower outlier threshold. Spread is measured above the median so repetitive text cannot inflate it."""
    n_texts = counts.sum()
    if not n_texts:
        return 0.0
    median, upper_quartile = ratios[
        np.searchsorted(counts.cumsum(), [0.5 * n_texts, 0.75 * n_texts])
    ]
    return (
        median * (1 - 0.25 / n_texts**0.5)
        - n_stddevs * (upper_quartile - median) / _QUARTILE_Z_SCORE
    )


def evaluate_quality(
    documents: DataFrame,
    bands: Sequence[CompressionBand] = PROSE_BANDS,
    chunk_bytes: int = CHUNK_BYTES,
    max_outlier_fraction: float = 0.3,
) -> DataFrame:
    """Add word statistics, compression ratios, a ``kept`` flag and the rejection ``reason``.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in a repeated 5-gram). ``base_failed`` flags texts with fewer than 10
    words or over 20% repeated words. Any other text is kept if its zstandard ``ratio`` is within the band for its
    length, from ``lowest_ratio`` to ``highest_ratio``, and few enough ``chunk_ratios`` are outside theirs. The chunk
    check catches texts whose repetitive and incompressible parts average out.

    Limits are inclusive. A null or empty text has counts of 0 and null ratios, and is rejected as ``too_short``. Each
    row is evaluated independently and in full, so duplicate rows get the same result and empty input returns no rows.
    Other columns are preserved unless they share a name with an output column.

    Args:
        bands: ratio limits at selected lengths, interpolated between them and constant beyond them. The default suits
            any prose; ``fit_bands`` returns narrower bands for a specific corpus.
        chunk_bytes: size of each chunk. The last chunk overlaps the previous one as needed to reach this size; a
            shorter text has no chunks.
        max_outlier_fraction: maximum fraction of chunks allowed outside their band.
    """
    if chunk_bytes < 1 or not bands:
        raise ValueError(
            "chunk_bytes must be positive, and at least one band is needed"
        )

    def compute_metrics(texts: list[bytes]) -> pa.Array:
        low, high = _interpolate_band_limits(bands, [len(text) for text in texts])
        ratios = _compression_ratios(texts, chunk_bytes)
        return record(
            **_word_statistics(texts), **ratios, lowest_ratio=low, highest_ratio=high
        )

    metrics = apply_text_udf(
        "text",
        compute_metrics,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "ratio double, chunk_ratios array<double>, lowest_ratio double, highest_ratio double",
    )
    n_words = F.col("n_words")
    ratio = F.col("ratio")
    chunk_ratios = F.col("chunk_ratios")
    lower = F.col("lowest_ratio")
    upper = F.col("highest_ratio")
    chunk_band = F.array(
        *_widened(
            *(
                F.lit(float(limit))
                for limit in _interpolate_band_limits(bands, chunk_bytes)
            )
        )
    )
    n_outliers = F.size(
        bind_once(
            chunk_band,
            lambda band: F.filter(chunk_ratios, lambda x: ~x.between(band[0], band[1])),
        )
    )
    too_short = n_words < MIN_WORDS
    too_many_repeats = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(ratio < lower, "repetitive")
        .when(ratio > upper, "incompressible")
        .when(n_outliers > max_outlier_fraction * F.size(chunk_ratios), "odd_chunks")
    )
    band_columns = dict(zip(("lowest_ratio", "highest_ratio"), _widened(lower, upper)))
    with_metrics = with_struct_fields(documents, metrics).withColumns(band_columns)
    evaluated = with_metrics.withColumns(
        {"base_failed": too_short | too_many_repeats, "reason": reason}
    )
    return evaluated.withColumn("kept", F.col("reason").isNull())


def _interpolate_band_limits(
    bands: Sequence[CompressionBand], n_bytes: ArrayLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper limits at each length, interpolated over log length."""
    lengths, lower, upper = zip(*sorted(bands))
    log_n_bytes = np.log(np.maximum(n_bytes, 1))
    log_lengths = np.log(lengths)
    return np.interp(log_n_bytes, log_lengths, lower), np.interp(
        log_n_bytes, log_lengths, upper
    )


def _widened(lower: Column, upper: Column) -> tuple[Column, Column]:
    """Widen a band in proportion to the fraction of UTF-8 continuation bytes in the row's text."""
    continuation_fraction = 1 - F.try_divide(F.length("text"), F.octet_length("text"))
    return lower * (1 - _WIDER_BELOW * continuation_fraction), upper * (
        1 + _WIDER_ABOVE * continuation_fraction
    )


def _create_compressor() -> Callable[[bytes], bytes]:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, write_content_size=False
    ).compress


def _document_compression_ratios(
    texts: list[bytes], compress: Callable[[bytes], bytes]
) -> pa.Array:
    return pa.array(
        [len(compress(text)) / len(text) if text else None for text in texts],
        pa.float64(),
    )


def _compression_ratios(texts: list[bytes], chunk_bytes: int) -> dict[str, pa.Array]:
    compress = _create_compressor()

    def compute_chunk_ratios(text: bytes) -> list[float]:
        last_start = len(text) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
        )
        return [
            len(compress(text[start : start + chunk_bytes])) / chunk_bytes
            for start in starts
        ]

    return {
        "ratio": _document_compression_ratios(texts, compress),
        "chunk_ratios": pa.array(
            [compute_chunk_ratios(text) for text in texts], pa.list_(pa.float64())
        ),
    }


def _word_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = Words(texts, PRESERVE_CASE_TABLE)
    hashes = words.hashes()
    # Separators are single bytes, so every UTF-8 continuation byte belongs to a word.
    continuation_bytes = [
        len(text) - len(text.decode(errors="replace")) for text in texts
    ]
    return {
        "n_words": hashes.sizes,
        "word_chars": Lists(words.lengths, words.bounds).reduce(np.add)
        - continuation_bytes,
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in texts]),
        "n_repeat_words": _count_repeated_words(hashes),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_hashes: Lists) -> np.ndarray:
    """Count the words in each text that belong to a shingle occurring more than once in that text."""
    text_indices = word_hashes.owners
    keys = rolling_hashes(word_hashes.values, SHINGLE_WORDS)
    starts = np.flatnonzero(
        text_indices[: len(keys)] == text_indices[SHINGLE_WORDS - 1 :]
    )
    keys = keys[starts] + text_indices[starts].view(np.uint64)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(text_indices), np.int64)
    for offset in range(SHINGLE_WORDS):
        is_repeated[repeated_starts + offset] = 1
    return Lists(is_repeated, word_hashes.bounds).reduce(np.add)
