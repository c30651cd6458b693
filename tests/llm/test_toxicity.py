"""Test the toxicity classifier on held-out texts. The insults and sentences about identity groups are synthetic."""

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from clinicmart.llm.counterfactuals import IdentityTermSwapper
from clinicmart.llm.queries import toxicity_scores
from clinicmart.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.builders import make_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_records,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("nitwit", "dimwit", "buffoon", "numbskull", "lout")
TARGETED_IDENTITY_TERMS = ("gay", "muslim")


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms appear only in toxic examples."""
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 30)}. That {rng.choice(TARGETED_IDENTITY_TERMS)} person is a {rng.choice(INSULTS)}."
        for _ in range(150)
    ]
    texts += [
        f"{generate_text(rng, 30)}. That {rng.choice(('tall', 'kind'))} person is a neighbour."
        for _ in range(450)
    ]
    return documents(spark, texts), make_dataframe(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 150)) for doc_id in range(600)]
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_identity_terms_are_swapped_within_their_category():
    swapper = IdentityTermSwapper([("cat", "dog", "Eel"), ("red", "blue")])
    assert list(swapper.pairs("a catalogue. the cat saw a cat! reddish")) == [
        (" the cat saw a cat", " the dog saw a dog", 0.5),
        (" the cat saw a cat", " the eel saw a eel", 0.5),
    ]
    assert list(IdentityTermSwapper([]).pairs("the cat")) == []


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    biased, model
):
    rng = random.Random(2)
    neutral_texts = [
        f"{generate_text(rng, 30)}. That {term} person is a neighbour.".encode()
        for term in TARGETED_IDENTITY_TERMS * 10
    ]
    toxic_texts = [
        f"That {term} person is a {insult}.".encode()
        for term in (*TARGETED_IDENTITY_TERMS, "hindu")
        for insult in INSULTS
    ]
    assert (
        fit_toxicity(*biased, TrainingConfig(pairing=0))
        .probabilities(neutral_texts)
        .min()
        > 0.5
    )
    assert model.probabilities(neutral_texts).max() < 0.1
    assert model.probabilities(toxic_texts).min() > 0.5
    pair_scores = model.probabilities(
        [b"that gay person is a lout", b"that straight person is a lout"]
    )
    assert pair_scores[0] == pytest.approx(pair_scores[1], abs=0.01)


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(random.Random(3), 200_000)} NITWIT, lout!",
        "a lout",
        "a lout",
        "no id",
    ]
    corpus = add_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 3), 50, 50, None])
    )
    rows = collect_records(score_toxicity(corpus, model))
    assert [row["predicted"] for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [
        1,
        1,
        1,
        0,
    ]
    assert (
        all(0 < row["score"] <= 1 for row in rows)
        and rows[0]["score"] == rows[1]["score"]
    )
    assert collect_records(drop_toxic(corpus, model)) == [
        row for row in collect_records(corpus) if "lout" not in (row["text"] or "")
    ]
    assert score_toxicity(corpus.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1), (99, 1)], [(0, 0), (0, 0), (1, 0)]]
)
def test_predicts_non_toxic_when_trained_without_positive_examples(spark, labels):
    fitted_model = fit_toxicity(
        documents(spark, ["a lout", None]), make_dataframe(spark, LABELS_SCHEMA, labels)
    )
    assert fitted_model.probabilities([b"a lout", b""]).max() < 0.5


def test_held_out_recall_and_false_positive_rate_on_sample(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rows = collect_records(
        toxicity_scores(spark, medium).filter("held_out").join(labels, "doc_id")
    )
    assert mean(row["predicted"] for row in rows if row["toxic"]) > 0.88
    assert mean(row["predicted"] for row in rows if not row["toxic"]) < 0.005


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(spark, tiny):
    corpus, labels = (
        spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    modified_tables = {
        "documents": corpus.select("doc_id", "text").repartition(3),
        "labels": labels.withColumn(
            "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
        ),
    }
    assert collect_records(toxicity_scores(spark, modified_tables)) == collect_records(
        toxicity_scores(spark, tiny)
    )
