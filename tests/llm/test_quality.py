"""Tests for word statistics (checked against brute force) and compression bands. Low-quality texts are synthetic."""

import base64
import random
from collections import Counter

from clinicmart.llm.quality import (
    PROSE_BANDS,
    CompressionBand,
    fit_bands,
    evaluate_quality,
)
from clinicmart.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_records,
    add_conflicting_columns,
    split_words,
)


def compute_expected_statistics(text: str | None) -> dict:
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": sum(line in lines[:index] for index, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def generate_noise(rng: random.Random, num_words: int) -> str:
    return " ".join(
        base64.b85encode(rng.randbytes(40)).decode() for _ in range(num_words)
    )


def make_templated_text(num_lines: int) -> str:
    """Build a text of near-duplicate lines with no repeated word 5-grams."""
    slogan = "unbeatable_bargains_every_single_day click_here_to_subscribe_now"
    return "\n".join(f"{slogan} {line_number}" for line_number in range(num_lines))


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A ", "\n", "\r\n", "\t", "é🐾 ", "#|", " ", "\x1c"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "1 2 3 4 5",
        "1 2 3 4 5",
        generate_text(rng, 200_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    for text, row in zip(
        texts,
        collect_records(
            evaluate_quality(add_conflicting_columns(documents(spark, texts)))
        ),
        strict=True,
    ):
        assert compute_expected_statistics(text).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])


def test_low_quality_texts_are_rejected_with_expected_reason(spark):
    rng = random.Random(2)
    expected_reasons = {
        None: "too_short",
        "one two three four five six seven eight nine": "too_short",
        "one two three four five six seven eight nine ten": None,
        "buy this now or else " * 30: "repeated_words",
        make_templated_text(20): "repetitive",
        generate_noise(rng, 100): "incompressible",
        f"{make_templated_text(200)}\n{generate_noise(rng, 250)}": "odd_chunks",
        f"{generate_text(rng, 5_000)}\n{make_templated_text(60)}": None,
        **{generate_text(rng, length): None for length in (15, 60, 400, 3_000, 50_000)},
    }
    rows = collect_records(evaluate_quality(documents(spark, expected_reasons)))
    assert [(row["reason"], row["kept"]) for row in rows] == [
        (reason, reason is None) for reason in expected_reasons.values()
    ]


def test_prose_in_multibyte_scripts_is_kept(spark):
    text = generate_text(random.Random(4), 3_000)
    texts = [
        text.translate(
            {codepoint: base + codepoint - 97 for codepoint in range(97, 123)}
        )
        for base in (0x430, 0x915)
    ]
    assert [
        row["reason"]
        for row in collect_records(evaluate_quality(documents(spark, texts)))
    ] == [None, None]


def test_compression_thresholds_depend_on_text_length(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, 30), generate_text(rng, 5_000)]
    rows = collect_records(
        evaluate_quality(
            documents(spark, texts),
            bands=[CompressionBand(8_000, 0.9, 2.0), CompressionBand(500, 0.1, 2.0)],
        )
    )
    assert [row["reason"] for row in rows] == [None, "repetitive"]
    assert [len(row["chunk_ratios"]) for row in rows] == [
        0,
        -(-len(texts[1].encode()) // 2048),
    ]


def test_fitted_bands_reject_padded_prose_and_are_robust_to_near_duplicates(spark):
    rng = random.Random(5)
    clean_texts = [generate_text(rng, int(2 ** rng.uniform(5, 12))) for _ in range(600)]
    padded_texts = [
        generate_text(rng, length).replace(" ", "~~~ ") for length in (400, 800, 1_600)
    ]
    noisy_text = f"{generate_text(rng, 400)} {generate_noise(rng, 10)}"
    corpus = add_conflicting_columns(
        documents(
            spark,
            [
                *clean_texts,
                *padded_texts,
                *EDGE_CASE_TEXTS,
                *(f"{noisy_text} {index}" for index in range(400)),
            ],
        )
    )

    default_rows, fitted_rows = (
        collect_records(evaluate_quality(corpus, bands))[:603]
        for bands in (PROSE_BANDS, fit_bands(corpus))
    )
    assert all(row["kept"] for row in default_rows)
    assert [row["reason"] for row in fitted_rows] == [None] * 600 + ["repetitive"] * 3


def test_fit_bands_falls_back_to_widest_bands_on_empty_corpus(spark):
    corpus = documents(spark, [None, ""], [None, None])
    assert set(fit_bands(corpus)) == set(fit_bands(corpus.limit(0))) >= set(PROSE_BANDS)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    corpus = documents(spark, ["a b"] * 3, [1, 1, None])
    assert [row["n_words"] for row in collect_records(evaluate_quality(corpus))] == [
        2,
        2,
        2,
    ]
    assert evaluate_quality(corpus.limit(0)).collect() == []


def test_bands_keep_high_quality_sample_documents(spark, small):
    high_quality_df = spark.read.parquet(f"{small}/labels.parquet").filter(
        "quality = 1"
    )
    rows = collect_records(
        quality_verdicts(spark, small)
        .join(high_quality_df, "doc_id")
        .filter("NOT base_failed")
    )
    assert len(rows) > 100 and all(row["kept"] for row in rows)


def test_bands_reject_many_low_quality_sample_documents_missed_by_base_rule(
    spark, small
):
    low_quality_df = spark.read.parquet(f"{small}/labels.parquet").filter("quality = 0")
    rows = collect_records(
        quality_verdicts(spark, small)
        .join(low_quality_df, "doc_id")
        .filter("NOT base_failed")
    )
    assert sum(not row["kept"] for row in rows) > len(rows) / 3
