"""Exact token counting with a data-parallel finite-state transducer (Mytkowicz et al., ASPLOS 2014).

Texts are split into fixed-length chunks, ignoring word boundaries, and all chunks in a batch are processed in parallel.
Each chunk yields a state map from each candidate entry state to its exit state and the number of tokens emitted. Map
composition is associative, so a prefix scan gives the cumulative count at the end of every chunk.
"""

import functools
import os
import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.normalizers import NFC

from clinicmart.llm.batches import apply_text_udf
from clinicmart.llm.columns import text_or_empty
from clinicmart.llm.transducer import START_STATE, Transducer
from clinicmart.llm.vocabulary import (
    load_tokenizer,
    read_word_bpe,
    resolve_tokenizer_path,
)
from clinicmart.llm.words import Lists, sizes_to_bounds

CHUNK_CHARS = 256

# A worker clears its transition cache once it exceeds this many entries (about 200 MB).
_MOST_TRANSITIONS = 2_000_000
# This many trailing characters of the previous chunk are almost always enough to predict a chunk's entry state.
_WARMUP_CHARS = 16
_STATE_BITS = 32


def count_tokens(
    documents: DataFrame,
    tokenizer: str | os.PathLike | None = None,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, the length of the tokenizer's encoding without added special tokens.

    A special token inside a text counts as one token. Both counts are 0 for null or empty text. Each row is counted
    independently and without truncation, so duplicate rows get the same counts and empty input gives empty output.
    Results do not depend on ``chunk_chars``. Other columns, including their nulls, are preserved unless they share a
    name with an output column.

    Args:
        tokenizer: path to a lowercasing BPE tokenizer with an end-of-word suffix. Defaults to the one in
            ``TOKENIZER_DIR``.
    """
    path = resolve_tokenizer_path(tokenizer)
    if read_word_bpe(path) is None:
        raise ValueError(f"{path} is not a lower-casing BPE with word ends")
    if chunk_chars < 1:
        raise ValueError("chunk_chars must be positive")

    def count_batch_tokens(texts: list[bytes]) -> pa.Array:
        cumulative_counts = cumulative_token_counts(texts, path, chunk_chars)
        return pa.array(cumulative_counts.values[cumulative_counts.bounds[1:] - 1])

    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return documents.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": apply_text_udf("text", count_batch_tokens, "long"),
        }
    )


def cumulative_token_counts(
    texts: list[bytes], path: str, chunk_chars: int = CHUNK_CHARS
) -> Lists:
    """Return each text's cumulative token count at the end of every chunk. The last value is the text's total."""
    transducer, special_token_pattern = _compile_tokenizer(path)
    if transducer.transitions > _MOST_TRANSITIONS:
        transducer.forget()
    # Pad each text with at least one space to flush its last pre-token and return the transducer to its start state.
    normalized = [_normalize_text(text, special_token_pattern) for text in texts]
    chunk_counts = np.array([len(text) // chunk_chars + 1 for text in normalized])
    padded = "".join(
        text.ljust(n_chunks * chunk_chars)
        for text, n_chunks in zip(normalized, chunk_counts.tolist())
    )
    chunks = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(-1, chunk_chars)

    totals = _prefix_scan(_build_state_maps(transducer, chunks), len(chunks))
    bounds = sizes_to_bounds(chunk_counts)
    return Lists(totals[1:] - np.repeat(totals[bounds[:-1]], chunk_counts), bounds)


@functools.cache
def _compile_tokenizer(path: str) -> tuple[Transducer, re.Pattern]:
    config = read_word_bpe(path)
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    return Transducer(load_tokenizer(path), config["model"]), re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    )


def _normalize_text(text: bytes, special_token_pattern: re.Pattern) -> str:
    """Replace special tokens with a placeholder and normalize the text to NFC.

    The placeholder is a digit between spaces, which, like a special token, is one token and separates pre-tokens.
    """
    decoded = special_token_pattern.sub(" 0 ", text.decode(errors="replace"))
    return (
        decoded
        if unicodedata.is_normalized("NFC", decoded)
        else NFC().normalize_str(decoded)
    )


class _StateMaps(NamedTuple):
    """State map entries for all chunks, keyed by packed (chunk index, state) pairs and sorted by ``entered``."""

    entered: np.ndarray
    left: np.ndarray
    emitted: np.ndarray


def _read(
    transducer: Transducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    total = np.zeros(len(states), np.int64)
    for code_points in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step(states, code_points)
        total += emitted
    return states, total


def _build_state_maps(transducer: Transducer, chunks: np.ndarray) -> _StateMaps:
    """Build each chunk's state map for its predicted entry state and every exit state of the previous chunk's map."""
    predicted_states, _ = _read(
        transducer, np.full(len(chunks) - 1, START_STATE), chunks[:-1, -_WARMUP_CHARS:]
    )
    pending_keys = np.arange(len(chunks)) << _STATE_BITS | np.append(
        START_STATE, predicted_states
    )
    entries = np.empty((3, 0), np.int64)
    while len(pending_keys):
        chunk_ids, states = np.divmod(pending_keys, 1 << _STATE_BITS)
        states, emitted = _read(transducer, states, chunks[chunk_ids])
        exit_keys = (chunk_ids + 1) << _STATE_BITS | states
        entries = np.hstack([entries, [pending_keys, exit_keys, emitted]])
        pending_keys = np.setdiff1d(exit_keys[chunk_ids + 1 < len(chunks)], entries[0])
    return _StateMaps(*entries[:, np.argsort(entries[0])])


def _prefix_scan(maps: _StateMaps, chunk_count: int) -> np.ndarray:
    """Return the token count before each chunk, followed by the total, in O(log(chunk_count)) array operations.

    Uses pointer jumping: each iteration applies the maps to all known prefixes, doubling their number, and composes
    every map with its successor, doubling the number of chunks it spans.
    """
    # Append a sentinel entry that marks the end of the batch and maps to itself.
    sentinel = len(maps.entered)
    successors = np.append(np.searchsorted(maps.entered, maps.left), sentinel)
    emitted = np.append(maps.emitted, 0)
    visited = np.zeros(1, np.int64)
    totals = np.zeros(1, np.int64)
    while len(visited) <= chunk_count:
        visited, totals = np.append(visited, successors[visited]), np.append(
            totals, totals + emitted[visited]
        )
        successors, emitted = successors[successors], emitted + emitted[successors]
    return totals[: chunk_count + 1]
