"""PII detection by bootstrapping (Riloff and Jones, AAAI 1999), using only DataFrame functions.

Fixed rules match the seeds: e-mail addresses, IP addresses, card numbers and international phone numbers. The words
around each seed, and around every other identifier-like string, are its context patterns. Patterns and instances form a
bipartite graph that is scored iteratively: a pattern is trusted if most of its instances are, and an instance if enough
of its patterns are. For example, "reach me at" is learned from e-mail addresses and then detects a handle that no rule
matches.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.llm.columns import attach, bind_once, text_key, text_or_empty
from clinicmart.operators.joins import lookup_join
from clinicmart.storage.scratch import materialize

# Seed regexes by kind. The lookbehinds and possessive quantifiers do not affect what matches: they keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
_SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SEED_KINDS = tuple(_SEED_REGEXES)
DISCOVERED_KIND = "identifier"
KINDS = (*SEED_KINDS, DISCOVERED_KIND)

# Candidate identifiers of any length: groups of digits, or a word containing a digit or an at sign.
_CANDIDATE_REGEX = (
    r"(?<![\p{L}0-9_.@/+-])(?:\(?[0-9]{2,}+\)?(?:[\x20-][0-9]{2,}+)++"
    r"|(?=[\p{L}_./+-]*+[0-9@])[\p{L}0-9_.@/+-]*[\p{L}0-9])"
)
# Longer instances are keyed by their hash in the graph.
_MAX_UNHASHED_CHARS = 128
# Dates, year ranges, decimals, versions and quantities, which are not treated as PII.
_NON_PII_REGEX = (
    r"^(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}(?:[T\x20][0-9]+)?|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{2,4}"
    r"|[12][0-9]{3}(?:[-/\x20][12][0-9]{3})++|v?[0-9]++(?:\.[0-9]++)++|[0-9.]{1,5}-?[\p{L}/-]+)$"
)
# Every seed and candidate contains one of these characters, so most texts can be filtered out early.
_PREFILTER_REGEX = "[0-9@]"

# Context patterns of a mention: the previous word, the previous two words and the next two, including punctuation.
_WORD, _GAP = r"\p{L}++", r"[^\p{L}\p{N}\n]{1,4}+"
_PATTERNS_BEFORE = (
    rf"(?<!\p{{L}}){_WORD}{_GAP}\z",
    rf"(?<!\p{{L}}){_WORD}{_GAP}{_WORD}{_GAP}\z",
)
_PATTERN_AFTER = rf"\A{_GAP}{_WORD}{_GAP}{_WORD}"
_CONTEXT_CHARS = 64
INSTANCE_PLACEHOLDER = "<*>"

_TEXT_CHUNK_CHARS = 256


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control trust propagation from the seeds.

    Attributes:
        rounds: maximum number of iterations, each of which scores patterns and then instances.
        least_support: minimum total trust of a pattern's distinct instances. A seed has a trust of 1.
        least_confidence: minimum support per instance of a pattern, smoothed by adding one to the instance count.
        least_pattern_share: minimum fraction of an instance's patterns that must be trusted. This prevents a false
            positive when a common product code appears once after a trusted pattern.
        decay: factor applied to the highest pattern confidence to get a discovered instance's trust.
    """

    rounds: int = 3
    least_support: float = 3.0
    least_confidence: float = 0.6
    least_pattern_share: float = 0.25
    decay: float = 0.95


class PiiFindings(NamedTuple):
    """The documents with their PII spans, and the trusted patterns with their ``support`` and ``confidence``."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame,
    known: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> PiiFindings:
    """Add ``pii_spans``: the ``start``, exclusive ``end`` (in code points) and ``kind`` of each PII match.

    Spans are sorted by start and then in ``KINDS`` order. Seeds of different kinds may overlap; a discovered span never
    overlaps a seed. Texts are scanned in full, in linear time. A null or empty text has no spans. Spans depend only on
    the text, so ids may be null or duplicated, and duplicate texts do not increase a pattern's support. Empty input
    returns no rows and no patterns. Other columns are preserved, but an existing ``pii_spans`` is overwritten.

    Candidates have no length limit: short PINs and long access tokens are both classified by their patterns. Strings
    that look like dates, decimals, versions or quantities are excluded.

    Args:
        known: additional seeds in a ``value`` column, such as customer numbers.
    """
    if bootstrap.rounds < 1:
        raise ValueError("at least one round is needed")
    mentions = materialize(_extract_mentions(documents), "mentions")
    is_seed = F.col("kind") != DISCOVERED_KIND
    seeds = mentions.filter(is_seed).select("instance")
    if known is not None:
        seeds = seeds.union(
            known.select(_instance_key(F.col("value").cast("string"))).dropna()
        )
    edges = materialize(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct(),
        "contexts",
    )
    patterns, trusted = _propagate_trust(
        edges, seeds.withColumn("trust", F.lit(1.0)), bootstrap
    )

    sortable_span = F.struct(
        "start", F.array_position(F.lit(list(KINDS)), F.col("kind")), "end", "kind"
    )
    spans = (
        lookup_join(mentions, trusted, "instance", "left_semi")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(sortable_span)).alias("found"))
        .select(
            "key",
            F.transform(
                "found", lambda span: _span(span.start, span.end, span.kind)
            ).alias("pii_spans"),
        )
    )
    annotated = attach(documents, text_key(), materialize(spans, "spans"))
    return PiiFindings(
        annotated.withColumn("pii_spans", F.coalesce("pii_spans", F.array())), patterns
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a tag for its kind, such as ``[EMAIL]``. Overlapping spans produce a single tag."""
    # With starts and ends sorted independently, the text to preserve runs from each end to the next start.
    ends = F.array_prepend(F.sort_array(spans.end), F.lit(0).cast("long"))

    def redact_chunks(chunks: Column) -> Column:
        def render_segment(span: Column, prev_end: Column) -> Column:
            start = F.coalesce(span.start, F.size(chunks) * _TEXT_CHUNK_CHARS)
            tag = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                start >= prev_end,
                F.concat_ws("", _substring_from_chunks(chunks, prev_end, start), tag),
            )

        return F.array_join(F.zip_with(spans, ends, render_segment), "")

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_TEXT_CHUNK_CHARS}}}+"), 0)
    return F.when(F.size(spans) > 0, bind_once(chunks, redact_chunks)).otherwise(text)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunked text. ``substring`` on the full text would scan from its beginning."""
    first, last = (
        F.floor(offset / _TEXT_CHUNK_CHARS).cast("int") for offset in (start, end)
    )
    joined_chunks = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return F.substring(
        joined_chunks,
        (start % _TEXT_CHUNK_CHARS + 1).cast("int"),
        (end - start).cast("int"),
    )


def _span(start: Column, end: Column, kind: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), kind.alias("kind"))


def _propagate_trust(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and instances once trust converges or the iteration limit is reached."""

    def merge_with_seeds(discovered: DataFrame) -> DataFrame:
        return materialize(
            seeds.union(discovered)
            .groupBy("instance")
            .agg(F.max("trust").alias("trust")),
            "instances",
        )

    trusted = merge_with_seeds(seeds.limit(0))
    total_trust = trusted.agg(F.sum("trust")).first()
    for _ in range(bootstrap.rounds):
        support = F.sum("trust")
        patterns = materialize(
            lookup_join(edges, trusted, "instance")
            .groupBy("pattern")
            .agg(
                support.alias("support"),
                (support / (F.count("*") + 1)).alias("confidence"),
            )
            .filter(F.col("support") >= bootstrap.least_support)
            .filter(F.col("confidence") >= bootstrap.least_confidence),
            "patterns",
        )
        trusted = merge_with_seeds(
            lookup_join(edges, patterns, "pattern")
            .groupBy("instance")
            .agg(
                F.max("confidence").alias("best"),
                (F.count("confidence") / F.count("*")).alias("share"),
            )
            .filter(
                F.col("best").isNotNull()
                & (F.col("share") >= bootstrap.least_pattern_share)
            )
            # Round to multiples of a power of two so that floating-point sums are exact and independent of row order.
            .select("instance", F.round(F.col("best") * bootstrap.decay * 1024) / 1024)
        )
        total_trust, prev_total_trust = trusted.agg(F.sum("trust")).first(), total_trust
        if total_trust == prev_total_trust:
            break
    return patterns, trusted


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract seeds and candidates that overlap no seed, each with its text's ``key``, offsets and patterns."""
    text = F.col("text")
    regexes = {**_SEED_REGEXES, DISCOVERED_KIND: _CANDIDATE_REGEX}
    segments = (
        documents.select(text_or_empty().alias("text"))
        .filter(text.rlike(_PREFILTER_REGEX))
        .select(
            text_key().alias("key"),
            F.concat(*(_pieces(text, *item) for item in regexes.items())).alias(
                "pieces"
            ),
        )
        .select("key", F.inline_outer("pieces"))
        # Deduplicate identical texts so that each window below contains the matches of a single text.
        .distinct()
        .filter(F.col("kind").isNotNull())
    )
    segment_window = Window.partitionBy("key").orderBy("kind", "place")
    kind_window = Window.partitionBy("key", "kind").orderBy("place")
    before = F.lower("gap_end")
    after = F.lower(F.lead("gap_start").over(segment_window))
    patterns = F.array(
        *(
            F.concat(F.regexp_extract(before, pattern, 0), F.lit(INSTANCE_PLACEHOLDER))
            for pattern in _PATTERNS_BEFORE
        ),
        F.concat(
            F.lit(INSTANCE_PLACEHOLDER), F.regexp_extract(after, _PATTERN_AFTER, 0)
        ),
    )
    end = F.sum(F.col("gap_chars") + F.length("instance")).over(kind_window)
    matches = (
        segments.withColumn("patterns", F.array_remove(patterns, INSTANCE_PLACEHOLDER))
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("instance"))
        .filter(_is_valid(F.col("kind"), F.col("instance")))
    )

    is_seed = F.col("kind") != DISCOVERED_KIND
    text_window = Window.partitionBy("key")
    starts_in_seed = F.max(F.when(is_seed, F.col("end"))).over(
        text_window.orderBy("start")
    ) > F.col("start")
    spans_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    ) < F.col("end")
    return (
        matches.withColumn(
            "in_seed", F.coalesce(starts_in_seed | spans_seed_start, F.lit(False))
        )
        .filter(is_seed | ~F.col("in_seed"))
        .select(
            "key",
            "start",
            "end",
            "kind",
            _instance_key(F.col("instance")).alias("instance"),
            "patterns",
        )
    )


def _instance_key(instance: Column) -> Column:
    digest = F.concat(F.lit("sha256:"), F.sha2(instance, 256))
    return F.when(F.length(instance) > _MAX_UNHASHED_CHARS, digest).otherwise(instance)


def _pieces(text: Column, kind: str, regex: str) -> Column:
    """Split text into segments, each holding a match and the length, prefix and suffix of the preceding gap.

    The last segment has only a gap. Offsets and contexts can be derived from the gaps without rescanning the text.
    """

    def build_segment(pair: Column, position: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            position.alias("place"),
            pair.instance.alias("instance"),
            F.length(pair.gap).alias("gap_chars"),
            F.left(pair.gap, F.lit(_CONTEXT_CHARS)).alias("gap_start"),
            F.right(pair.gap, F.lit(_CONTEXT_CHARS)).alias("gap_end"),
        )

    pairs = F.arrays_zip(
        F.split(text, regex).alias("gap"),
        F.regexp_extract_all(text, F.lit(regex), 0).alias("instance"),
    )
    return F.when(text.rlike(regex), F.transform(pairs, build_segment)).otherwise(
        F.array()
    )


def _is_valid(kind: Column, instance: Column) -> Column:
    digits = F.regexp_replace(instance, "[^0-9]", "")
    return (
        F.when(instance.isNull(), False)
        .when(
            kind == "ip",
            F.forall(
                F.split(instance, r"\."), lambda octet: octet.try_cast("double") <= 255
            ),
        )
        .when(kind == "card", F.length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == DISCOVERED_KIND, ~instance.rlike(_NON_PII_REGEX))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def luhn_value(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).try_cast("int")

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_value),
            F.lit(0),
            lambda a, b: a + b,
        )
        % 10
        == 0
    )
