"""Tests for shared operator utilities: word hashing, library distribution and the CLI."""

from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from clinicmart.llm.__main__ import main
from clinicmart.llm.batches import distribute_library
from clinicmart.llm.words import PRESERVE_CASE_TABLE, Words, shingle_sets
from clinicmart.storage.scratch import scratch_scope
from tests.llm.corpora import shingles_of, split_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "\0", "é", "eightlet", " ", " ", " ", "\n", "\xa0"]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), min_size=2, max_size=5
)


@given(TEXTS)
@settings(max_examples=300, deadline=None, database=None)
def test_hash_equality_matches_word_and_shingle_equality(texts):
    encoded = [text.encode() for text in texts]
    words = [word for text in texts for word in split_words(text)]
    hashes = Words(encoded, PRESERVE_CASE_TABLE).hashes().values.tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )

    hashed_sets = shingle_sets(encoded)
    expected_sets = [shingles_of(text) for text in texts]
    assert hashed_sets.sizes.tolist() == [len(shingles) for shingles in expected_sets]
    assert len(set(hashed_sets.of(0)) & set(hashed_sets.of(1))) == len(
        expected_sets[0] & expected_sets[1]
    )


def test_distributed_library_persists_after_scratch_scope_exits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "clinicmart.storage.scratch.shared_folder", lambda spark: str(tmp_path)
    )
    with scratch_scope():
        distribute_library(spark.newSession())
    assert len(list(Path(tmp_path).glob("*/*.zip"))) == 1


def test_cli_runs_job_and_saves_output(spark, tiny, tmp_path):
    main(["document_fingerprints", tiny, "--save", str(tmp_path / "out")], spark)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200
