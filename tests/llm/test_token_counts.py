"""Test the compiled transducer and word cache against the reference tokenizer."""

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clinicmart.llm import queries, token_counts
from clinicmart.llm.encoding import encoder
from clinicmart.llm.token_counts import count_tokens, cumulative_token_counts
from clinicmart.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_records,
    add_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aaeeintsrvlmdST'''  .,!19İßΣéÿ̸́ \x1c\x85\n日😀-=*<|>\0",
    "ing",
    "the",
    "aaaa",
    "</w>",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map("".join),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_token_counts(texts: list[str], chunk_chars: int) -> list[int]:
    cumulative_counts = cumulative_token_counts(
        [text.encode() for text in texts], resolve_tokenizer_path(), chunk_chars
    )
    return [cumulative_counts.of(index)[-1] for index in range(len(texts))]


@given(texts=TEXTS, chunk_chars=st.integers(1, 40))
@settings(max_examples=300, deadline=None, database=None)
def test_counts_are_exact_for_any_chunk_size(ids_of, texts, chunk_chars):
    assert get_token_counts(texts, chunk_chars) == [len(ids_of(text)) for text in texts]


@given(texts=TEXTS)
@settings(max_examples=300, deadline=None, database=None)
def test_cached_word_encoding_matches_full_text_encoding(ids_of, texts):
    encoded = encoder(resolve_tokenizer_path())([text.encode() for text in texts])
    assert [encoded.of(index).tolist() for index in range(len(texts))] == [
        ids_of(text) for text in texts
    ]


def test_counts_are_exact_when_chunks_depend_on_all_previous_chunks(ids_of):
    texts = [
        "a" * 50_003,
        "x" + "ha" * 20_000,
        "!" * 4_001,
        "ab" + "-" * 7_777 + "abc" * 900,
    ]
    assert get_token_counts(texts, 101) == [len(ids_of(text)) for text in texts]


def test_counts_are_exact_after_transducer_reset(ids_of, monkeypatch):
    monkeypatch.setattr(token_counts, "_MOST_TRANSITIONS", 10)
    for seed in range(3):
        text = generate_text(random.Random(seed), 2_000)
        assert get_token_counts([text], 64) == [len(ids_of(text))]


def test_count_tokens_handles_edge_case_rows(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 200_000),
        "twice",
        "twice",
        "no id",
    ]
    corpus = add_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 3), 50, 50, None])
    )
    actual = [
        (row["n_bytes"], row["n_tokens"])
        for row in collect_records(count_tokens(corpus))
    ]
    assert actual == [(len((text or "").encode()), len(ids_of(text))) for text in texts]
    assert count_tokens(corpus.limit(0)).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(
            documents(spark, []),
            Path(resolve_tokenizer_path()).with_name("byte_bpe_50k.json"),
        )


def test_sample_counts_match_reference_tokenizer(spark, small, ids_of):
    expected_counts = [
        len(ids_of(row["text"]))
        for row in collect_records(spark.read.parquet(f"{small}/documents.parquet"))
    ]
    actual = [
        (row["n_tokens"], row["over_limit"])
        for row in collect_records(queries.token_counts(spark, small))
    ]
    assert actual == [(count, count > 2048) for count in expected_counts]
