"""Tests for bottom-k sketches, checked against exact shingle sets."""

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from clinicmart.llm import fingerprints
from clinicmart.llm.fingerprints import (
    estimate_containment,
    fingerprint_documents,
    estimate_jaccard,
    compute_sketch,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_records,
    shingles_of,
    add_conflicting_columns,
)


def compute_similarities(spark, pairs: list[tuple]) -> list[dict]:
    df = documents(
        spark, [left for left, _ in pairs], other=[right for _, right in pairs]
    )
    df = df.select(
        "doc_id",
        compute_sketch("text").alias("one"),
        compute_sketch("other").alias("other"),
    )
    left, right = F.col("one"), F.col("other")
    return collect_records(
        df.withColumns(
            {
                "alike": estimate_jaccard(left, right),
                "within": estimate_containment(left, right),
            }
        )
    )


def test_similarity_is_exact_for_short_texts(spark):
    pairs = [
        ("a b c d e f g", "B c\td e f g h"),
        ("a b", "a b"),
        ("a b", "a b c"),
        (None, ""),
        ("", "a"),
        ("a", None),
    ]
    actual = [
        (row["alike"], row["within"]) for row in compute_similarities(spark, pairs)
    ]
    assert actual == [(0.5, 2 / 3), (1, 1), (0, 0), (1, 1), (0, 1), (0, 0)]


def test_estimates_for_long_texts_are_accurate_and_unbiased(spark):
    rng = random.Random(1)
    shared_texts = [generate_text(rng, rng.randrange(3_000)) for _ in range(150)]
    pairs = [
        (
            f"{shared_text} {generate_text(rng, 600)}",
            f"{generate_text(rng, 1_500)} {shared_text}",
        )
        for shared_text in shared_texts
    ]
    jaccard_errors, containment_errors = [], []
    for texts, row in zip(pairs, compute_similarities(spark, pairs)):
        left, right = map(shingles_of, texts)
        jaccard_errors.append(row["alike"] - len(left & right) / len(left | right))
        containment_errors.append(row["within"] - len(left & right) / len(left))
    for errors in (jaccard_errors, containment_errors):
        assert abs(mean(errors)) < 0.012 and max(map(abs, errors)) < 0.2


def test_distinct_counts_are_exact_below_k_and_unbiased_above(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c " * 50_000,
        generate_text(rng, 131),
        generate_text(rng, 300_000),
    ]
    texts += [generate_text(rng, 2_000) for _ in range(99)]
    ratios = []
    for text, row in zip(
        texts,
        collect_records(
            fingerprint_documents(add_conflicting_columns(documents(spark, texts)))
        ),
        strict=True,
    ):
        exact_count = len(shingles_of(text))
        assert (
            len(row["sketch"]) == min(exact_count, 128) == len(row["fingerprint"]) / 16
        )
        if exact_count < 128:
            assert row["distinct_shingles"] == exact_count
        else:
            ratios.append(row["distinct_shingles"] / exact_count)
    assert (
        mean(ratios) == pytest.approx(1, abs=0.03)
        and 0.65 < min(ratios) < max(ratios) < 1.4
    )


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(random.Random(3), 3_000).split()
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 3_000, 100)]
    split_df = documents(
        spark,
        [" ".join(words)],
        front=[" ".join(words[:504])],
        back=[" ".join(words[500:])],
    )
    full_sketch, merged_sketch = split_df.select(
        compute_sketch("text"),
        fingerprints.merge(compute_sketch("front"), compute_sketch("back")),
    ).first()
    assert merged_sketch == full_sketch

    sketches_df = fingerprint_documents(
        documents(spark, [*chunks, None], book=[None] * len(chunks) + ["blank"])
    )
    assert dict(fingerprints.merge_sketches_by_key(sketches_df, "book").collect()) == {
        None: full_sketch,
        "blank": [],
    }


def test_fingerprints_are_deterministic_and_round_trip_to_sketches(spark):
    text = generate_text(random.Random(4), 500)
    sketches_df = fingerprint_documents(
        documents(spark, [text, "between", text, text, None], [1, 2, 1, None, 3])
    )
    rows = collect_records(
        sketches_df.withColumn(
            "read", fingerprints.from_fingerprint(F.col("fingerprint"))
        )
    )
    assert len({row["fingerprint"] for row in rows}) == 3
    assert all(row["read"] == row["sketch"] for row in rows)
    assert fingerprint_documents(documents(spark, [])).collect() == []
