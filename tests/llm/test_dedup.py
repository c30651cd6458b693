"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from clinicmart.llm import dedup
from clinicmart.llm.dedup import (
    MinMaxHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from clinicmart.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from clinicmart.llm.words import shingle_sets
from tests.compare import assert_same_result, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_records,
    shingles_of,
    add_conflicting_columns,
)


def brute_force_dedup(texts: list[str | None]) -> list[dict]:
    shingles, component_ids = [shingles_of(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        intersection_size = len(shingles[i] & shingles[j])
        if intersection_size and 100 * intersection_size >= 75 * (
            len(shingles[i]) + len(shingles[j]) - intersection_size
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = (
                component_ids
                if min_id == max_id
                else [
                    min_id if component_id == max_id else component_id
                    for component_id in component_ids
                ]
            )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": component_id,
            "kept": component_id == doc_id,
        }
        for doc_id, component_id in enumerate(component_ids)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def test_min_max_hash_is_unbiased_and_matches_expected_band_collision_rate():
    hasher = MinMaxHash()
    texts = [
        make_numbered_words(f"t{pair}w", start, start + 74).encode()
        for pair in range(2_000)
        for start in (0, 10)
    ]
    shingles = shingle_sets(texts)
    signatures = hasher.signatures(shingles)
    buckets = hasher.buckets(shingles).values.reshape(-1, hasher.bands)
    jaccard_estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert jaccard_estimates.var() < 1.1 * 0.75 * 0.25 / signatures.shape[1]
    collisions = buckets[0::2] == buckets[1::2]
    assert (
        collisions.mean() == pytest.approx(0.75**hasher.band_size, abs=0.006)
        and collisions.any(axis=1).all()
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    original = generate_text(rng, 200)
    boilerplate = generate_text(rng, 60)
    variant = apply_random_edits(rng, original, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two words more",
        "É a",
        "é a",
    ]
    texts += [
        make_numbered_words("at", 0, 74),
        make_numbered_words("at", 10, 84),
        make_numbered_words("below", 0, 74),
        make_numbered_words("below", 11, 85),
    ]
    texts += [make_numbered_words("tiny", 0, 7), make_numbered_words("tiny", 0, 8)]
    texts += [
        make_numbered_words("chain", start, start + 100) for start in range(0, 400, 10)
    ]
    texts += [original] * 30 + [
        apply_random_edits(rng, base, rng.randrange(12))
        for base in (original, variant)
        for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(5, 40))}" for _ in range(100)
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        add_conflicting_columns(documents(spark, texts)),
        MinMaxHash(tile_shingles=2_000),
    )
    assert collect_records(groups_df) == brute_force_dedup(texts)


def test_handles_skewed_duplicate_groups_and_very_long_text(spark, as_if_huge):
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 50)
    base_text = generate_text(rng, 150)
    long_text = generate_text(rng, 150_000)
    texts = (
        [duplicate_text] * 500
        + [apply_random_edits(rng, base_text, 1) for _ in range(500)]
        + [long_text, apply_random_edits(rng, long_text, 1_000)]
    )
    rows = collect_records(find_near_duplicate_groups(documents(spark, texts)))
    assert [row["component_id"] for row in rows] == [0] * 500 + [500] * 500 + [
        1_000
    ] * 2


def test_separates_similar_groups_outliers_and_boilerplate_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(3)
    candidate_counts = []
    original_compare = dedup._compare_in_tiles
    originals = make_numbered_words("w", 0, 204), make_numbered_words("w", 40, 244)
    texts = [f"{original} own{copy}" for original in originals for copy in range(150)]
    texts += [
        f"{original} {make_numbered_words(f'own{rng.random()}', 0, 75)}"
        for original in originals
        for _ in range(50)
    ]

    def spy_compare(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(dedup, "_compare_in_tiles", spy_compare)
    rows = collect_records(
        find_near_duplicate_groups(
            documents(spark, texts), MinMaxHash(tile_shingles=2_000)
        )
    )
    assert [row["component_id"] for row in rows] == [0] * 150 + [150] * 150 + [
        *range(300, 400)
    ]
    assert candidate_counts == [0]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A B"),
        (None, "a  b"),
        (None, "alone"),
        (7, "other"),
        (8, None),
        (9, None),
    ]
    corpus_df = add_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert [
        (row["doc_id"], row["text"]) for row in collect_records(deduplicated_df)
    ] == [rows[0], *rows[5:], rows[4]]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_tiny_sample_matches_brute_force(spark, tiny):
    texts = [
        row["text"]
        for row in collect_records(spark.read.parquet(f"{tiny}/documents.parquet"))
    ]
    assert collect_records(near_duplicates(spark, tiny)) == brute_force_dedup(texts)


def test_small_sample_matches_reference_sql(spark, small):
    assert_same_result(
        near_duplicates(spark, small), run_sql(small, NEAR_DUPLICATES_SQL)
    )
