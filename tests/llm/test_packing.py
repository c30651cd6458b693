"""Tests that sequence packing is lossless and that BM25 scores match the reference formula."""

import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from statistics import mean
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clinicmart.llm import retrieval
from clinicmart.llm.bm25 import (
    Queries,
    ShardIndex,
    compute_corpus_statistics,
    count_terms,
)
from clinicmart.llm.encoding import encoder
from clinicmart.llm.packing import (
    PackingConfig,
    _PackingPlanner,
    _index,
    assemble_sequences,
    pack_documents,
)
from clinicmart.llm.queries import packed_pieces
from clinicmart.llm.vocabulary import resolve_tokenizer_path
from clinicmart.llm.words import Lists
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_records,
    add_conflicting_columns,
)


def encode_text(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


def group_and_check_sequences(pieces: list[dict], window: int) -> list[list[dict]]:
    """Group pieces by sequence, asserting that they are contiguous and fit in the context window."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            previous["length"] for previous in sequences[piece["sequence_id"]]
        )
        assert 0 < piece["length"] <= window - piece["offset"]
        sequences[piece["sequence_id"]].append(piece)
    return list(sequences.values())


def brute_force_bm25(texts: list[str]) -> np.ndarray:
    """Return all-pairs BM25 scores, one row per query text. Texts must be lowercase with no punctuation."""
    term_counts = [Counter(text.split()) for text in texts]
    terms = sorted(set().union(*term_counts))
    tf = np.array(
        [[doc_counts[term] for term in terms] for doc_counts in term_counts], float
    )
    doc_freqs = (tf > 0).sum(axis=0)
    doc_lengths = tf.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return (tf > 0) @ (
        idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_lengths / doc_lengths.mean()))
    ).T


def test_scores_match_bm25_formula(spark):
    texts = ["Tea, tea and cake", "cake and coffee", "tea", "nothing shared here", ""]
    terms = [text.lower().replace(",", "").split() for text in texts]

    def compute_term_weight(term: str, words: list[str]) -> float:
        doc_freq = sum(term in doc_terms for doc_terms in terms)
        tf = words.count(term)
        idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * tf
            * 2.2
            / (tf + 1.2 * (0.25 + 0.75 * len(words) / mean(map(len, terms))))
        )

    term_counts = count_terms([text.encode() for text in texts])
    index = ShardIndex.of(
        term_counts.terms,
        compute_corpus_statistics(documents(spark, texts)).weights(term_counts).values,
    )
    expected = [
        sum(compute_term_weight(term, words) for term in set(terms[0]))
        for words in terms
    ]
    [(_, scores)] = index.scores(Queries.of(term_counts.terms, len(texts)))
    assert scores[0] == pytest.approx(expected, rel=1e-5)


def test_document_frequencies_are_exact_for_large_vocabulary(spark):
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 150_000))
        for start in (0, 100_000)
    ]
    terms = count_terms([texts[0].encode()]).terms.values
    assert Counter(
        compute_corpus_statistics(documents(spark, texts)).frequencies(terms).tolist()
    ) == {1: 100_000, 2: 50_000}


def test_seed_is_packed_with_top_unused_neighbours_across_shards(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randrange(20, 50)) for _ in range(120)]
    pieces_df = pack_documents(
        documents(spark, texts), packing=PackingConfig(window=1024, shard_bytes=4_000)
    )
    scores = brute_force_bm25(texts)
    unused = np.ones(len(texts), bool)
    for piece in collect_records(pieces_df, "sequence_id", "offset"):
        if piece["score"] is None:
            seed = piece["doc_id"]
        else:
            assert piece["score"] == pytest.approx(
                scores[seed, piece["doc_id"]], rel=1e-4
            )
            assert piece["score"] == pytest.approx(scores[seed, unused].max(), rel=1e-4)
        assert piece["score"] is not None or piece["offset"] == 0 or unused.sum() < 10
        unused[piece["doc_id"]] = False


def test_finds_neighbour_sharing_only_lowest_weight_term(spark):
    texts = [
        " ".join([f"{letter}{i}" for i in range(100)] + ["link"]) for letter in "aabb"
    ]
    pieces = collect_records(pack_documents(documents(spark, texts)), "offset")
    seed = pieces[0]["doc_id"]
    neighbour = pieces[1]["doc_id"]
    assert texts[seed] != texts[neighbour]
    assert pieces[1]["score"] == pytest.approx(
        brute_force_bm25(texts)[seed, neighbour], rel=1e-4
    )


def test_competing_sequences_get_top_unused_hits(spark, monkeypatch):
    rng = random.Random(4)
    assignments = []
    original_take = _PackingPlanner._take

    def spy_take(planner, sequence, document, score):
        text_hashes = planner._index.text_hashes
        assignments.append(
            (text_hashes[sequence.seed] if score else None, text_hashes[document])
        )
        return original_take(planner, sequence, document, score)

    monkeypatch.setattr(_PackingPlanner, "_take", spy_take)
    monkeypatch.setattr("clinicmart.llm.packing._OPEN_SHARE", 0.5)
    monkeypatch.setattr(retrieval, "_FAN_IN", 4)
    texts = [generate_text(rng, rng.randrange(20, 50)) for _ in range(150)]
    corpus_df = documents(spark, texts)
    pack_documents(
        corpus_df,
        packing=PackingConfig(window=400, shard_bytes=6_000, hits_per_search=3),
    )
    doc_id_by_hash = dict(corpus_df.selectExpr("xxhash64(text)", "doc_id").collect())
    scores = brute_force_bm25(texts)
    unused = np.ones(len(texts), bool)
    for seed_hash, doc_hash in assignments:
        if seed_hash is not None:
            seed_scores = scores[doc_id_by_hash[seed_hash]]
            assert seed_scores[doc_id_by_hash[doc_hash]] == pytest.approx(
                seed_scores[unused].max(), rel=1e-4
            )
        unused[doc_id_by_hash[doc_hash]] = False
    assert (
        not unused.any()
        and sum(seed_hash is not None for seed_hash, _ in assignments) > 120
    )


def test_worker_tokenizer_cache_is_empty_during_search(spark, monkeypatch):
    def check_cache_and_search(*args):
        assert not encoder.cache_info().currsize
        return original_best_hits(*args)

    original_best_hits = retrieval._best_hits
    rng = random.Random(7)
    monkeypatch.setattr(retrieval, "_best_hits", check_cache_and_search)
    corpus_df = documents(
        spark, [generate_text(rng, 200) for _ in range(24)]
    ).repartition(24)
    assert (
        pack_documents(
            corpus_df, packing=PackingConfig(window=65_536, shard_bytes=1_500)
        ).count()
        == 24
    )


def test_duplicate_texts_share_postings(spark):
    texts = ["tea and cake"] * 3 + ["tea and coffee too"]
    batch = pa.record_batch(
        {
            "task": [0] * 4,
            "text_hash": [5, 5, 5, 6],
            "text": [text.encode() for text in texts],
        }
    )
    [shard] = _index(
        iter([batch]),
        resolve_tokenizer_path(),
        compute_corpus_statistics(documents(spark, texts)),
        PackingConfig(),
    )
    shard_fields = {
        name: retrieval.from_bytes(shard[name][0])[0].tolist()
        for name in ("sizes", "term_counts", "documents")
    }
    assert shard_fields["sizes"] == [4, 4, 4, 5] and shard_fields["term_counts"] == [
        3,
        3,
        3,
        2,
    ]
    assert sorted(shard_fields["documents"]) == [0, 0, 0, 1, 1]


def test_batching_seeds_by_term_limit_matches_unbatched_result(spark, monkeypatch):
    rng = random.Random(5)
    batch_term_counts = []
    original_queries_of = Queries.of

    def spy_queries_of(terms, shard_documents):
        batch_term_counts.append(terms.sizes[:-1].sum())
        return original_queries_of(terms, shard_documents)

    monkeypatch.setattr(Queries, "of", spy_queries_of)
    monkeypatch.setattr("clinicmart.llm.packing._OPEN_SHARE", 0.5)
    corpus_df = documents(
        spark, [generate_text(rng, 20 + i) for i in range(30)] * 2, [*range(30)] * 2
    )
    config = PackingConfig(window=400, shard_bytes=4_000)
    unbatched_pieces = collect_records(
        pack_documents(corpus_df, packing=config), "sequence_id", "offset"
    )
    assert max(batch_term_counts) > 100

    batch_term_counts.clear()
    monkeypatch.setattr(retrieval, "_QUERY_TERMS", 100)
    batched_pieces = collect_records(
        pack_documents(corpus_df, packing=config), "sequence_id", "offset"
    )
    assert max(batch_term_counts) < 100
    assert batched_pieces == [
        piece | {"score": piece["score"] and pytest.approx(piece["score"])}
        for piece in unbatched_pieces
    ]


def build_stored_index(spark, shards: list[list[str]]) -> retrieval.CorpusIndex:
    """Build an index with one task per list of texts. Searches on it always run as Spark jobs."""
    statistics = compute_corpus_statistics(documents(spark, sum(shards, [])))
    rows = []
    for task, texts in enumerate(shards):
        hashes = [task << 32 | i for i in range(len(texts))]
        batch = pa.record_batch(
            {
                "task": [task] * len(texts),
                "text_hash": hashes,
                "text": [*map(str.encode, texts)],
            }
        )
        [shard] = _index(
            iter([batch]), resolve_tokenizer_path(), statistics, PackingConfig()
        )
        rows += shard.to_pylist()
    shards_rdd = spark.sparkContext.parallelize(rows, len(rows))
    return retrieval.CorpusIndex(
        spark.createDataFrame(shards_rdd, retrieval.SHARD_SCHEMA), 0
    )


def assert_search_matches_brute_force(
    index: retrieval.CorpusIndex, texts: list[str], seeds: np.ndarray, top_k: int
) -> None:
    """Assert that each seed's top-k hits, excluding the seed itself, match brute-force BM25."""
    excluded_hashes = Lists(index.text_hashes[seeds], np.arange(len(seeds) + 1))
    scores = brute_force_bm25(texts) * (1 - np.eye(len(texts)))
    for seed, hits in zip(
        seeds,
        index.search(seeds, excluded_hashes, np.ones(len(texts), bool), top_k),
        strict=True,
    ):
        expected_scores = np.sort(scores[seed][scores[seed] > 0])[::-1][:top_k]
        assert hits.scores == pytest.approx(expected_scores, rel=1e-4)
        assert scores[seed, hits.documents] == pytest.approx(expected_scores, rel=1e-4)


def test_hits_collected_to_driver_do_not_scale_with_task_count(spark, monkeypatch):
    rng = random.Random(8)
    collected_bytes = []
    original_to_arrow = type(spark.range(1)).toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        collected_bytes.append(table.nbytes)
        return table

    shards = [
        [generate_text(rng, 30, [f"w{i}" for i in range(200)]) for _ in range(300)]
        for _ in range(8)
    ]
    index = build_stored_index(spark, shards)
    monkeypatch.setattr(type(spark.range(1)), "toArrow", spy_to_arrow)
    assert_search_matches_brute_force(
        index, sum(shards, []), np.arange(0, 2400, 48), 256
    )
    assert max(collected_bytes) < 3.5 * 50 * 256 * 8


@pytest.mark.parametrize("fan_in", [2, 16])
def test_finds_all_hits_when_skewed_to_one_task(spark, monkeypatch, fan_in):
    monkeypatch.setattr(retrieval, "_FAN_IN", fan_in)
    rng = random.Random(9)
    topics = [[f"{letter}{i}" for i in range(40)] for letter in "abcdef"]
    shards = [
        [generate_text(rng, 20, topic) for _ in range(count)]
        for topic, count in zip(topics, [120, 10] * 3)
    ]
    shards += [[generate_text(rng, 20) for _ in range(300)] for _ in range(2)]
    assert_search_matches_brute_force(
        build_stored_index(spark, shards),
        sum(shards, []),
        np.array([385, 3, 125, 140]),
        100,
    )


def measure_searched_bytes(index: retrieval.CorpusIndex) -> int:
    """Return the number of index bytes that the workers read in a search."""
    return index._stored.toArrow().nbytes


def test_search_reads_under_three_bytes_per_posting(spark):
    rng = random.Random(14)
    index = build_stored_index(spark, [[generate_text(rng, 200) for _ in range(600)]])
    assert measure_searched_bytes(index) < 3 * index.term_counts.sum()


def test_prunes_used_documents_from_index_and_keeps_hits_exact(spark):
    rng, seeds = random.Random(15), np.array([3, 250])
    shards = [
        *([generate_text(rng, 100) for _ in range(200)] for _ in range(3)),
        ["", "alone"],
    ]
    index = build_stored_index(spark, shards)
    scores = brute_force_bm25(sum(shards, []))
    for num_used in (260, 420, 590):
        bytes_before = measure_searched_bytes(index)
        unused = np.arange(602) >= num_used
        results = index.search(
            seeds, Lists(index.text_hashes[seeds], np.arange(3)), unused, 5
        )
        assert measure_searched_bytes(index) < 0.7 * bytes_before
        for seed, hits in zip(seeds, results, strict=True):
            assert (
                hits.documents.tolist()
                == np.argsort(-scores[seed] * unused)[:5].tolist()
            )
            assert hits.scores == pytest.approx(scores[seed, hits.documents], rel=1e-5)


def test_task_limits_retained_hits_and_upper_bounds_omitted_scores(monkeypatch):
    retained_counts = []
    original_admit = retrieval._admit
    terms = Lists(np.zeros(300, np.int64), np.arange(301))

    def spy_admit(top_hits, *args):
        thresholds = original_admit(top_hits, *args)
        retained_counts.append(np.count_nonzero(top_hits))
        return thresholds

    monkeypatch.setattr(retrieval, "_admit", spy_admit)
    doc_ids_by_shard = np.arange(900).reshape(3, 300)
    shards = [
        retrieval._Shard(
            doc_ids, doc_ids, np.arange(300), ShardIndex.of(terms, 1_000.0 - doc_ids)
        )
        for doc_ids in doc_ids_by_shard
    ]
    query = Lists(np.array([0]), np.arange(2))
    unused = np.packbits(np.ones(9_000, bool))
    excluded_hashes = Lists(np.array([-1]), np.arange(2))
    [(hits, _, omitted_bounds)] = retrieval._best_hits(
        shards, Queries.of(query, 300), excluded_hashes, unused, 512, 32
    )
    assert max(retained_counts) < 512 / 3
    assert retrieval._decode_hit_scores(hits).tolist() == [
        *range(1_001 - len(hits), 1_001)
    ]
    assert retrieval._decode_hit_scores(omitted_bounds)[0] >= 1_000 - len(hits)


def test_seed_batches_share_one_index_scan(spark, monkeypatch):
    rng = random.Random(16)
    called_funcs = []
    original_ask = retrieval.CorpusIndex._ask

    def spy_ask(index, shards_df, task_func, *args, **kwargs):
        called_funcs.append(task_func)
        return original_ask(index, shards_df, task_func, *args, **kwargs)

    texts = [generate_text(rng, 30) for _ in range(100)]
    seeds = np.arange(0, 100, 5)
    index = build_stored_index(spark, [texts[:50], texts[50:]])
    monkeypatch.setattr(retrieval.CorpusIndex, "_ask", spy_ask)
    monkeypatch.setattr(retrieval, "_QUERY_TERMS", index.term_counts[seeds].sum() // 2)
    assert_search_matches_brute_force(index, texts, seeds, 10)
    assert called_funcs == [retrieval._iter_document_terms, retrieval._best_hits]


def test_large_term_frequencies_do_not_overflow(spark):
    texts = [
        "tea " * 65_536 + "cake",
        "tea " * 256 + "milk",
        "tea cake",
        "milk tea tea",
        "cake",
    ]
    assert_search_matches_brute_force(
        build_stored_index(spark, [texts[:1], texts[1:]]), texts, np.arange(5), 4
    )


def test_packing_unpersists_index(spark):
    rng = random.Random(17)
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_persistent_rdds())
    corpus_df = documents(spark, [generate_text(rng, 30) for _ in range(30)])
    pack_documents(corpus_df, packing=PackingConfig(window=400, shard_bytes=1_000))
    assert set(get_persistent_rdds()) <= rdd_ids_before


def generate_trilingual_texts(rng: random.Random, count: int) -> list[str]:
    """Generate texts of widely varying length, cycling through three synthetic vocabularies that share one word."""
    vocabularies = [["ok", *(f"{letter}{i}" for i in range(1_500))] for letter in "abc"]
    return [
        generate_text(rng, rng.choice([40, 100, 400, 2_000]), vocabularies[doc_id % 3])
        for doc_id in range(count)
    ]


def test_seeds_are_grouped_by_language_for_scoring():
    texts = generate_trilingual_texts(random.Random(10), 300)
    groups = Queries.of(count_terms([*map(str.encode, texts)]).terms, len(texts)).groups
    assert sorted(np.concatenate([group.members for group in groups])) == [*range(300)]
    assert sorted(
        [*set(group.members % 3)] for group in groups if len(group.members) > 90
    ) == [[0], [1], [2]]


@pytest.mark.parametrize("cells", [None, 3_000])
def test_grouped_scores_match_brute_force(spark, monkeypatch, cells):
    for name in ("_MATRIX_CELLS", "_BLOCK_CELLS", "_STEP_CELLS") if cells else ():
        monkeypatch.setattr(f"clinicmart.llm.bm25.{name}", cells)
    texts = [
        *generate_trilingual_texts(random.Random(11), 300),
        "",
        "alone",
        "a1 b1 c1",
    ]
    term_counts = count_terms([*map(str.encode, texts)])
    columns = np.repeat(np.arange(len(texts)), 2)
    index = ShardIndex.of(
        term_counts.terms,
        compute_corpus_statistics(documents(spark, texts)).weights(term_counts).values,
    )
    scores = np.full((len(texts), len(columns)), np.nan)
    for query_indices, block in index.scores(
        Queries.of(term_counts.terms, len(texts)), columns
    ):
        scores[query_indices] = block
    np.testing.assert_allclose(scores, brute_force_bm25(texts)[:, columns], rtol=1e-5)


@pytest.mark.parametrize("seeds", [7, 150])
def test_duplicate_texts_score_identically_regardless_of_position(spark, seeds):
    texts = generate_trilingual_texts(random.Random(13), 151) * 3
    term_counts = count_terms([*map(str.encode, texts)])
    index = ShardIndex.of(
        term_counts.terms,
        compute_corpus_statistics(documents(spark, texts)).weights(term_counts).values,
    )
    for _, block in index.scores(
        Queries.of(count_terms([*map(str.encode, texts[:seeds])]).terms, len(texts))
    ):
        assert np.array_equal(block, np.tile(block[:, :151], 3))


def test_multilingual_search_matches_brute_force(spark):
    texts = generate_trilingual_texts(random.Random(12), 300)
    assert_search_matches_brute_force(
        build_stored_index(spark, [texts[:140], texts[140:]]),
        texts,
        np.arange(299, 0, -2),
        20,
    )


def test_planner_peak_memory_is_under_twice_output_size():
    num_docs = 20_000
    index = SimpleNamespace(
        sizes=np.full(num_docs, 1_000),
        text_hashes=np.arange(num_docs),
        term_counts=np.zeros(num_docs, int),
    )
    planner = _PackingPlanner(index, PackingConfig())
    tracemalloc.start()
    [pieces] = planner.pieces()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert pieces["length"].sum() == 1_000 * num_docs
    assert peak_bytes < 2 * pieces.nbytes


def test_initial_top_k_selection_does_not_materialize_all_candidates():
    scores = (
        np.random.default_rng(6).integers(0, 2_000, (50, 10_000)).astype(np.float32)
    )
    top_hits = np.zeros((50, 8), np.int64)
    tracemalloc.start()
    retrieval._admit(top_hits, scores, np.arange(10_000))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    top_doc_ids = 0xFFFFFFFF - (np.sort(top_hits, axis=1)[:, ::-1] & 0xFFFFFFFF)
    assert (
        top_doc_ids.tolist()
        == np.argsort(-scores, axis=1, kind="stable")[:, :8].tolist()
    )
    assert peak_bytes < 3 * scores.nbytes


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_every_token_of_edge_case_rows_exactly_once(spark, name):
    rng = random.Random(1)
    tokenizer_path = Path(resolve_tokenizer_path()).with_name(name)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        "a " * 127,
        *(generate_text(rng, rng.randrange(200)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(900, "the same row")] * 300]
    corpus_df = add_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    config = PackingConfig(window=128, shard_bytes=40_000)
    pieces = collect_records(
        pack_documents(corpus_df, tokenizer_path, config), "doc_id", "copy", "start"
    )

    reassembled = defaultdict(bytes)
    for piece in pieces:
        assert 4 * piece["start"] == len(reassembled[piece["doc_id"], piece["copy"]])
        assert 4 * piece["length"] == len(piece["token_ids"])
        reassembled[piece["doc_id"], piece["copy"]] += piece["token_ids"]
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    assert reassembled == {
        (doc_id, copy): encode_text(tokenizer, text)
        for (doc_id, text), count in Counter(rows).items()
        for copy in range(count)
    }
    partial_sequences = [
        sequence
        for sequence in group_and_check_sequences(pieces, 128)
        if sum(piece["length"] for piece in sequence) < 128
    ]
    assert len(partial_sequences) <= len(
        {piece["sequence_id"] >> 32 for piece in pieces}
    )
    assert (
        collect_records(
            pack_documents(corpus_df.repartition(3), tokenizer_path, config),
            "doc_id",
            "copy",
            "start",
        )
        == pieces
    )


def test_sequences_mostly_contain_one_topic_and_no_duplicates(spark):
    rng = random.Random(2)
    topics = [
        [f"{prefix}{suffix}" for suffix in "abcdefghijklmnop"]
        for prefix in "qrstuvwxyz"
    ]
    texts = [
        f"{generate_text(rng, 10)} {generate_text(rng, 25, topics[i % 10])}"
        for i in range(400)
    ]
    pieces = collect_records(
        pack_documents(
            documents(spark, texts * 2, [*range(400)] * 2),
            packing=PackingConfig(window=400),
        )
    )
    sequences = [
        [piece["doc_id"] for piece in sequence]
        for sequence in group_and_check_sequences(pieces, 400)
    ]
    assert (
        mean(
            Counter(doc_id % 10 for doc_id in sequence).most_common(1)[0][1]
            / len(sequence)
            for sequence in sequences
        )
        > 0.9
    )
    assert mean(len(set(sequence)) == len(sequence) for sequence in sequences) > 0.97


def test_assembles_sequences_and_handles_empty_input(spark):
    pieces_df = pack_documents(
        documents(spark, ["a b c d e"], [7]), packing=PackingConfig(window=4)
    )
    token_bytes = encode_text(
        Tokenizer.from_file(resolve_tokenizer_path()), "a b c d e"
    )
    assert collect_records(assemble_sequences(pieces_df), "sequence_id") == [
        {
            "sequence_id": 0,
            "token_ids": token_bytes[:16],
            "doc_ids": [7],
            "offsets": [0],
        },
        {
            "sequence_id": 1,
            "token_ids": token_bytes[16:],
            "doc_ids": [7],
            "offsets": [0],
        },
    ]
    assert pack_documents(documents(spark, [])).collect() == []


def test_packs_sample_data_into_minimum_number_of_sequences(spark, small):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    rows = collect_records(spark.read.parquet(f"{small}/documents.parquet"))
    token_bytes_by_doc = {
        row["doc_id"]: encode_text(tokenizer, row["text"]) for row in rows
    }
    pieces = collect_records(packed_pieces(spark, small))
    for piece in pieces:
        token_bytes = token_bytes_by_doc[piece["doc_id"]]
        assert piece["ids_crc32"] == zlib.crc32(
            token_bytes[4 * piece["start"] : 4 * (piece["start"] + piece["length"])]
        )
        assert piece["doc_tokens"] == len(token_bytes) // 4
    total_tokens = sum(map(len, token_bytes_by_doc.values())) // 4
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert len(group_and_check_sequences(pieces, 4096)) == math.ceil(
        total_tokens / 4096
    )
