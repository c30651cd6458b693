"""Split batches of UTF-8 texts into words and word shingles, represented as NumPy arrays of 64-bit hashes."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if fold_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


# Translation tables that define word boundaries: any byte mapped to a space is a separator.
PRESERVE_CASE_TABLE = _build_translation_table(string.whitespace, fold_case=False)
LOWERCASE_TABLE = _build_translation_table(string.whitespace, fold_case=True)
LOWERCASE_NO_PUNCTUATION_TABLE = _build_translation_table(
    string.whitespace + string.punctuation, fold_case=True
)

# SplitMix64 constants (Steele, Lea and Flood, OOPSLA 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian uint64.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    bounds[1:] = np.cumsum(sizes)
    return bounds


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    indices = np.repeat(starts - bounds[:-1], sizes)
    indices += np.arange(bounds[-1])
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


class Lists(NamedTuple):
    """A ragged array with one list per text: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def of(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """Reduce each list with ``operation``, returning 0 for empty lists."""
        non_empty = self.sizes > 0
        reduced = np.zeros(len(non_empty), self.values.dtype)
        reduced[non_empty] = operation.reduceat(
            self.values, self.bounds[:-1][non_empty]
        )
        return reduced

    def distinct(self) -> "Lists":
        """Return a copy with each list sorted and deduplicated."""
        sorted_values = self.values.copy()
        bounds = self.bounds.tolist()
        for start, end in zip(bounds, bounds[1:]):
            sorted_values[start:end].sort()
        is_run_start = run_start_mask(sorted_values)
        is_run_start[self.bounds[:-1][self.sizes > 0]] = True
        unique_indices = np.flatnonzero(is_run_start)
        return Lists(
            sorted_values[unique_indices], np.searchsorted(unique_indices, self.bounds)
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


class Words:
    """A batch of texts split into words, stored as spans of ``data``. ``bounds`` indexes each text's first word."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = edges[0::2] + 1
        self.lengths = edges[1::2] - edges[0::2]
        self.bounds = np.searchsorted(
            self.starts, sizes_to_bounds([len(text) + 1 for text in texts])
        )

    def eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")

    def hashes(self) -> Lists:
        """Hash the full bytes of each word, grouped by text."""
        hashes = mix64(
            self.eight_bytes(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_blocks = (self.lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_blocks)
        offsets = concat_ranges(np.ones_like(n_blocks), n_blocks) << 3
        tail_blocks = self.eight_bytes(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        tail_blocks = mix64(
            tail_blocks
            + (hashes[word_indices] + offsets.view(np.uint64)) * GOLDEN_GAMMA
        )
        np.add.at(hashes, word_indices, tail_blocks)
        return Lists(hashes, self.bounds)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def shingle_sets(texts: Sequence[bytes], width: int = SHINGLE_WORDS) -> Lists:
    """Return the sorted, distinct, signed hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has a single shingle of all its words. A text with no words has none.
    """
    words = Words(texts, LOWERCASE_TABLE).hashes()
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    starts = sizes_to_bounds(words.sizes + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = words.values
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return Lists(
        rolling_hashes(padded, width)[concat_ranges(starts[:-1], counts)].view(
            np.int64
        ),
        sizes_to_bounds(counts),
    ).distinct()
