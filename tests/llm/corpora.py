"""Helpers for building small test corpora. All texts and source names are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "two words",
    "no break here",
    "nul\x00 café 🐾 İß 日本語",
)

# Names that collide with the operators' output or intermediate columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "kept",
    "reason",
    "size",
    "copies",
    "n_tokens",
    "sketch",
    "pii_spans",
    "count",
    "part",
    "node",
    "start",
    "_slice",
    "_slices",
    "_column0",
    "a.b",
    "with `tick",
)

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo yu ön ég str mpf".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_vocabulary(rng: random.Random, size: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)]


_DEFAULT_VOCABULARY = generate_vocabulary(random.Random(0), 3_000)


def generate_text(
    rng: random.Random, num_words: int, vocabulary: list[str] = _DEFAULT_VOCABULARY
) -> str:
    """Generate ``num_words`` words from a Zipf-like distribution skewed towards the start of the vocabulary."""
    return " ".join(
        vocabulary[int(len(vocabulary) ** rng.random()) - 1] for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_cols,
):
    """Create a documents DataFrame with optional extra string columns. IDs default to a sequence starting at 0."""
    texts = list(texts)
    columns = {
        name: pa.array(list(values), pa.string())
        for name, values in {"text": texts, **extra_cols}.items()
    }
    ids = pa.array(list(range(len(texts)) if ids is None else ids), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, **columns}))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by ``sort_cols`` (``doc_id`` by default)."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or ("doc_id",)])
        .to_pylist()
    )


def shingles_of(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }
