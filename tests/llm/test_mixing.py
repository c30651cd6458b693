"""Tests for source mixing: hand-computed targets and balanced sampling invariants."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clinicmart.llm.mixing import (
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    plan_mix,
)
from clinicmart.llm.queries import source_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_records,
    add_conflicting_columns,
    split_words,
)


def group_by_source(rows: list[dict]) -> dict[str | None, list[dict]]:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    return rows_by_source


@pytest.mark.parametrize(
    "sizes",
    [[900, 90, 40, 40, 9, 5, 3, 1, 0, 0], [7] * 6, [50, 7, 7, 7, 7], [9, 9, 9, 2]],
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes = np.array(sizes, float)
    rng = np.random.default_rng(1)
    row_counts = rng.integers(1, 3, len(sizes)).astype(float)
    initial_probabilities = rng.uniform(0.1, 0.9, len(sizes))
    trials = np.tile(initial_probabilities, (2_500, 1))
    for probabilities in trials:
        run_flight_phase(sizes, row_counts, probabilities, rng)
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= 2
    assert trials @ row_counts == pytest.approx(initial_probabilities @ row_counts)
    assert trials @ (row_counts * sizes) == pytest.approx(
        initial_probabilities @ (row_counts * sizes)
    )
    assert trials.mean(axis=0) == pytest.approx(initial_probabilities, abs=0.035)


def test_landing_phase_minimizes_word_count_error():
    probabilities = np.array([1.0, 0.45, 0.4, 0.0])
    run_landing_phase(np.array([500.0, 100, 30, 5]), np.ones(4), probabilities)
    assert probabilities.tolist() == [1, 0, 1, 0]


def test_redistributes_shortfall_from_small_sources(spark):
    counts = {"B": 5, "a": 50, "é": 15, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows_by_source = group_by_source(
        collect_records(
            plan_mix(
                documents(spark, ["w w"] * 100, source=sources), (3, 1, 2), budget=1.5
            )
        )
    )
    assert {
        source: source_rows[0]["target"]
        for source, source_rows in rows_by_source.items()
    } == {"B": 20, "a": 100, "é": 60, None: 120}
    assert all(
        sum(row["taken"] for row in source_rows) == source_rows[0]["target"]
        for source_rows in rows_by_source.values()
    )


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(
    spark, as_if_huge
):
    rng = random.Random(2)
    texts = ["w " * int(rng.lognormvariate(4, 1)) for _ in range(3_000)]
    corpus_df = documents(
        spark, texts, source=rng.choices(["hot", "hot", "hot", "b", "c"], k=3_000)
    )
    settings = {"weights": {"hot": 3, "b": 2}, "budget": 0.6, "block_documents": 16}
    rows = collect_records(plan_mix(corpus_df, **settings))
    assert collect_records(plan_mix(corpus_df.repartition(5), **settings)) == rows
    for source_rows in group_by_source(rows).values():
        epochs = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert {row["copies"] for row in source_rows} <= {int(epochs), int(epochs) + 1}
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], rel=0.01
        )
        assert sum(row["copies"] for row in source_rows) == pytest.approx(
            epochs * len(source_rows), abs=2
        )
    assert group_by_source(rows)["c"][0]["target"] == 0


def test_edge_case_rows_are_replicated_according_to_plan(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 300_000, "same row", "same row", None]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), None, 50, 50, 51]
    corpus_df = add_conflicting_columns(
        documents(
            spark,
            texts,
            doc_ids,
            source=["a"] * (len(texts) - 3) + [None, None, "blank"],
        )
    )
    plan_rows = collect_records(plan_mix(corpus_df, (1,), budget=1.5))
    assert len(plan_rows) == len(texts) and all(
        row["size"] == len(split_words(row["text"])) for row in plan_rows
    )
    duplicate_and_blank_rows = [
        (row["source_size"], row["copies"])
        for row in plan_rows
        if row["doc_id"] in (50, 51)
    ]
    assert duplicate_and_blank_rows == [(4, 2), (4, 2), (0, 0)]

    mixed_df = mix_sources(corpus_df, (1,), budget=1.5)
    assert mixed_df.columns == corpus_df.columns
    expected_copies = Counter(
        row["doc_id"] for row in plan_rows for _ in range(row["copies"])
    )
    assert (
        Counter(row["doc_id"] for row in collect_records(mixed_df)) == expected_copies
    )
    assert plan_mix(corpus_df.limit(0), (1,)).collect() == []


def test_default_mix_meets_targets_on_sample_data(spark, small):
    rows = collect_records(source_mix(spark, small))
    source_groups = group_by_source(rows).values()
    assert sum(
        source_rows[0]["target"] for source_rows in source_groups
    ) == pytest.approx(1.5 * sum(row["size"] for row in rows))
    assert all(row["taken"] <= 2 * row["size"] for row in rows)
    relative_errors = [
        abs(sum(row["taken"] for row in source_rows) / source_rows[0]["target"] - 1)
        for source_rows in source_groups
    ]
    assert max(relative_errors) < 0.02
