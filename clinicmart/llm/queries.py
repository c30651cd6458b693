"""Jobs that run each operator over the full corpus tables with production settings."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.llm.chat import render_speaker_perspectives
from clinicmart.llm.dedup import find_near_duplicate_groups
from clinicmart.llm.extraction import extract_main_text
from clinicmart.llm.fingerprints import fingerprint_documents
from clinicmart.llm.mixing import plan_mix
from clinicmart.llm.packing import pack_documents
from clinicmart.llm.pii import SEED_KINDS, find_personal_data
from clinicmart.llm.quality import fit_bands, evaluate_quality
from clinicmart.llm.token_counts import count_tokens
from clinicmart.llm.toxicity import fit_toxicity, score_toxicity
from clinicmart.sources.base import SourceLike, as_source

# Sources, sorted by name, are weighted 3, 1, 2, 3, ... and share a budget of 1.5 times the corpus word count.
STANDARD_MIX = {"weights": (3, 1, 2), "budget": 1.5, "most_epochs": 2}
CONTEXT_TOKENS = 2048
LABEL_FOLDS = 5

# Unoptimized reference implementation of ``near_duplicates`` in DuckDB SQL.
NEAR_DUPLICATES_SQL = (
    files(__package__).joinpath("near_duplicates.sql").read_text(encoding="utf-8")
)


def _read_documents(spark: SparkSession, source: SourceLike) -> DataFrame:
    return as_source(source).table(spark, "documents")


def page_texts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    pages = extract_main_text(as_source(source).table(spark, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def personal_data(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each document's PII seed counts by kind, a hash of its seed spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(_read_documents(spark, source)).documents.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS == 0
    documents = _read_documents(spark, source)
    model = fit_toxicity(
        documents, as_source(source).table(spark, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return pack_documents(_read_documents(spark, source)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def chat_perspectives(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Render each conversation and its mask from the perspective of each speaking role."""
    return render_speaker_perspectives(as_source(source).table(spark, "conversations"))


def source_mix(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    plan = plan_mix(_read_documents(spark, source), **STANDARD_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each document's word statistics, filter result and rejection reason, using bands fitted to the corpus."""
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    documents = _read_documents(spark, source)
    return evaluate_quality(documents, fit_bands(documents)).select(
        "doc_id", *stat_columns, "base_failed", "kept", "reason"
    )


def near_duplicates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained as the group's representative."""
    return find_near_duplicate_groups(_read_documents(spark, source))


def token_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    with_counts = count_tokens(_read_documents(spark, source))
    return with_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_fingerprints(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each document's fingerprint and estimated number of distinct shingles."""
    return fingerprint_documents(_read_documents(spark, source)).select(
        "doc_id", "fingerprint", "distinct_shingles"
    )


JOBS = (
    page_texts,
    personal_data,
    toxicity_scores,
    packed_pieces,
    chat_perspectives,
    source_mix,
    quality_verdicts,
    near_duplicates,
    token_counts,
    document_fingerprints,
)
