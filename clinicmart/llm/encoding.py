"""Batch-encode texts to token ids. When the tokenizer allows it, each distinct word is encoded once and cached."""

import functools
import re
from collections.abc import Callable, Iterable
from operator import attrgetter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clinicmart.llm.vocabulary import BYTE_ALPHABET, load_tokenizer, read_word_bpe
from clinicmart.llm.words import (
    PRESERVE_CASE_TABLE,
    Lists,
    Words,
    sizes_to_bounds,
    concat_ranges,
)

# Together these limit each worker's word cache to about 50 MB.
_SLOT_BITS = 21
_MAX_CACHED_IDS = 1 << 23

# Latin letters plus optional punctuation: two pre-tokens with no Unicode composition, contractions or ambiguous casing.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
_GET_ID = attrgetter("id")


@functools.cache
def encoder(path: str) -> Callable[[list[bytes]], Lists]:
    """Return a function that encodes UTF-8 texts with the tokenizer at ``path``, without adding special tokens."""
    tokenizer = load_tokenizer(path)
    if read_word_bpe(path) is not None:
        return _WordCache(tokenizer).encode
    return lambda texts: _encodings_to_lists(
        _encode(tokenizer, text.decode(errors="replace")) for text in texts
    )


def release_encoders() -> None:
    """Release the memory held by this process's tokenizers and word caches to the OS. They are rebuilt on demand."""
    if encoder.cache_info().currsize:
        encoder.cache_clear()
        load_tokenizer.cache_clear()
        pa.system_memory_pool().release_unused()


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encodings_to_lists(encodings: Iterable[Iterable[int]]) -> Lists:
    ids, offsets = [], [0]
    for encoding in encodings:
        ids += encoding
        offsets.append(len(ids))
    return Lists(np.array(ids, np.uint32), np.array(offsets))


class _NormalizedWords(Words):
    """Words with a leading capital lowercased and a trailing period or comma split into a separate word.

    Next to a lowercase letter, neither change affects the token ids, and they cut the distinct words by a third.
    """

    def __init__(self, texts: list[bytes]):
        super().__init__(texts, PRESERVE_CASE_TABLE)
        data = np.frombuffer(self.data, np.uint8).copy()
        last_offsets = self.starts + self.lengths - 1

        def is_letter(offsets: np.ndarray, range_start: str) -> np.ndarray:
            return data[offsets] - np.uint8(ord(range_start)) < 26

        capital_offsets = self.starts[is_letter(self.starts, "A")]
        data[capital_offsets[is_letter(capital_offsets + 1, "a")]] += ord("a") - ord(
            "A"
        )
        last_bytes = data[last_offsets]
        split_indices = np.flatnonzero(
            (last_bytes == ord(".")) | (last_bytes == ord(","))
        )
        split_indices = split_indices[is_letter(last_offsets[split_indices] - 1, "a")]
        self.lengths[split_indices] -= 1
        self.starts = np.insert(
            self.starts, split_indices + 1, last_offsets[split_indices]
        )
        self.lengths = np.insert(self.lengths, split_indices + 1, 1)
        self.bounds += np.searchsorted(split_indices, self.bounds)
        self.data = data.tobytes()


class _WordCache:
    """Cache of token ids keyed by word hash, for tokenizers that treat whitespace only as a word separator."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._merge_punctuation = functools.lru_cache(maxsize=1024)(self._merge)
        self._clear()

    def _clear(self) -> None:
        # Each slot holds a word hash and the packed offset (high 32 bits) and count (low 32 bits) of its token ids.
        self._slots = np.zeros((1 << _SLOT_BITS, 2), np.int64)
        self._ids = np.empty(
            _MAX_CACHED_IDS, np.min_scalar_type(self._tokenizer.get_vocab_size())
        )
        self._stored = 0

    def encode(self, texts: list[bytes]) -> Lists:
        if self._stored > 0.9 * _MAX_CACHED_IDS:
            self._clear()
        words = _NormalizedWords(texts)
        hashes = words.hashes().values.view(np.int64)
        slots = hashes & (len(self._slots) - 1)
        entries = self._slots.take(slots, axis=0)

        misses = np.flatnonzero(entries[:, 0] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        spans = zip(
            words.starts[misses[first_indices]].tolist(),
            words.lengths[misses[first_indices]].tolist(),
        )
        new_ids = _encodings_to_lists(
            self._word_ids(words.data[start : start + length])
            for start, length in spans
        )
        new_entries = np.column_stack(
            [
                new_hashes,
                (self._store(new_ids.values) + new_ids.bounds[:-1]) << 32
                | new_ids.sizes,
            ]
        )
        entries[misses] = new_entries[inverse]
        target_slots, entry_indices = np.unique(
            slots[misses[first_indices]], return_index=True
        )
        self._slots[target_slots] = new_entries[entry_indices]

        starts = entries[:, 1] >> 32
        counts = entries[:, 1] & 0xFFFFFFFF
        return Lists(
            self._ids[concat_ranges(starts, counts)],
            sizes_to_bounds(counts)[words.bounds],
        )

    def _store(self, ids: np.ndarray) -> int:
        start, self._stored = self._stored, self._stored + len(ids)
        if self._stored > len(self._ids):
            self._ids = np.resize(self._ids, self._stored)
        self._ids[start : self._stored] = ids
        return start

    def _word_ids(self, word: bytes) -> Iterable[int]:
        """Encode one word. Plain words go directly to the BPE model, which takes a third of the full encoding time."""
        text = word.decode(errors="replace")
        match = _PLAIN_WORD.fullmatch(text)
        if match is None:
            return _encode(self._tokenizer, text)
        letters = match[1].lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_ALPHABET)
        return map(_GET_ID, self._merge(letters) + self._merge_punctuation(match[2]))
