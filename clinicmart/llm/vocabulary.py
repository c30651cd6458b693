"""Tokenizer loading, plus constants and validation for lowercasing byte-level BPE with an end-of-word suffix."""

import functools
import json
import os
import re
from pathlib import Path

from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# The expected preprocessing pipeline: normalize to NFC, lowercase, and keep only matches of the pre-tokenizer regex.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_PIECE_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PIECE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
BYTE_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)


def resolve_tokenizer_path(path: str | os.PathLike | None = None) -> str:
    """Return ``path``, or the default tokenizer's path in ``TOKENIZER_DIR``. The path must exist on every executor."""
    if path is not None:
        return os.fspath(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@functools.cache
def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. The result is cached per process."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_word_bpe(path: str) -> dict | None:
    """Return the parsed tokenizer config, or ``None`` if it is not a supported BPE with an end-of-word suffix."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    is_supported = (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    return config if is_supported else None
