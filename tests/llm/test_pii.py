"""Tests for PII detection and redaction. All addresses, numbers and handles are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from clinicmart.llm.pii import BootstrapConfig, find_personal_data, redact
from clinicmart.llm.queries import personal_data
from tests.builders import make_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_records,
    add_conflicting_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_expected_seed_spans(text: str | None) -> list[dict]:
    spans = [
        {"start": match.start(), "end": match.end(), "kind": kind}
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])


def collect_discovered_pii(spark, texts: list[str], **options) -> set[str]:
    rows = collect_records(
        find_personal_data(documents(spark, texts), **options).documents
    )
    spans = [
        (row["text"], span)
        for row in rows
        for span in row["pii_spans"]
        if span["kind"] == "identifier"
    ]
    return {text[span["start"] : span["end"]] for text, span in spans}


CHAINED_CONTEXT_TEXTS = [
    *(f"Please reach me at person{number}@example.com today." for number in range(30)),
    *(
        f"Or reach me at @handle_{number} instead, {number} times."
        for number in range(8)
    ),
    *(f"Nickname: @handle_{number}" for number in range(8)),
    "Nickname: zorro77x",
    "We sold model XK-2000 and model XK-3000.",
    "You could reach me at 2024-05-17 or so.",
]


def test_seed_spans_match_reference_rules(spark):
    rng = random.Random(1)
    fragments = [
        "a.b@example.com",
        "x@y",
        "@",
        ".",
        " ",
        "-",
        "+",
        "_",
        "é🐾",
        "\n",
        "10.0.0.255",
        "1.2.3.256",
        "007",
        "4",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (202) 555-0100",
        "+378282246310005",
        " and ",
    ]
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8"] + [
        "".join(rng.choices(fragments, k=12)) for _ in range(600)
    ]
    rows = collect_records(
        find_personal_data(add_conflicting_columns(documents(spark, texts))).documents
    )
    for text, row in zip(texts, rows, strict=True):
        seeds = find_expected_seed_spans(text)
        assert [span for span in row["pii_spans"] if span["kind"] in RULES] == seeds
        for span in row["pii_spans"]:
            assert span in seeds or all(
                span["end"] <= seed["start"] or seed["end"] <= span["start"]
                for seed in seeds
            )


def test_bootstrapping_discovers_more_identifiers_in_later_rounds(spark, as_if_huge):
    handles = {f"@handle_{number}" for number in range(8)}
    assert (
        collect_discovered_pii(
            spark, CHAINED_CONTEXT_TEXTS, bootstrap=BootstrapConfig(rounds=1)
        )
        == handles
    )
    assert collect_discovered_pii(spark, CHAINED_CONTEXT_TEXTS) == handles | {
        "zorro77x"
    }


def test_patterns_classify_candidates_of_any_length(spark):
    # The PIN and tokens are synthetic. The tokens differ only in their last character.
    token, known_token, unrelated_token = (
        "tok_" + "a1" * 200 + suffix for suffix in "xyz"
    )
    texts = [
        *CHAINED_CONTEXT_TEXTS[:30],
        *(f"Please reach me at {value} today." for value in ("@bob1", "4821", token)),
    ]
    texts += [
        f"We sold 77 of {unrelated_token}",
        known_token,
        "Version 1" + ".999" * 20_000,
    ]
    known_df = make_dataframe(spark, "value string", [(known_token,)])
    assert collect_discovered_pii(spark, texts, known=known_df) == {
        "@bob1",
        "4821",
        token,
        known_token,
    }


def test_duplicates_and_low_precision_contexts_yield_no_identifiers(spark):
    texts = ["Write to only@example.com"] * 20 + ["Write to ABC-123456"]
    texts += [f"See the p{number}@example.com" for number in range(4)] + [
        f"See the part-{n:04}" for n in range(40)
    ]
    assert collect_discovered_pii(spark, texts) == set()


def test_known_values_are_used_as_seeds(spark):
    texts = [f"Account no. KD-{number:05}" for number in range(7)]
    known_df = make_dataframe(
        spark, "value string", [(f"KD-{number:05}",) for number in range(5)] + [(None,)]
    )
    findings = find_personal_data(documents(spark, texts), known_df)
    assert [
        row["pattern"] for row in collect_records(findings.patterns, "pattern")
    ] == ["account no. <*>", "no. <*>"]
    spans = [row["pii_spans"] for row in collect_records(findings.documents)]
    assert spans == [[{"start": 12, "end": 20, "kind": "identifier"}]] * 7


def test_redaction_handles_overlaps_edge_cases_and_long_texts(spark):
    long_texts = [
        "a" * 500_000 + " 1",
        "1" * 500_000,
        "12 " * 200_000,
        "1." * 5 + "x@" + "y" * 300_000,
    ]
    expected = {
        "🐾 a@b.cd, +378282246310005 and 10.0.0.1": "🐾 [EMAIL], [PHONE] and [IP]",
        "x.10.0.0.1.y-4111111111111111-z@example.com!": "[EMAIL]!",
        "é a@b.cd" * 30_000: "é [EMAIL]" * 30_000,
        "x@y" + ".z" * 200_000: "[EMAIL]",
        **{text: text for text in (*EDGE_CASE_TEXTS, *long_texts[:3])},
        long_texts[3]: "[IP]" + long_texts[3][7:],
    }
    texts = [*expected, *expected]
    annotated_df = find_personal_data(
        documents(spark, texts, [None, 1] * len(expected))
    ).documents
    rows = annotated_df.select(
        "text", redact(F.col("text"), F.col("pii_spans"))
    ).collect()
    assert len(rows) == len(texts) and all(
        redacted == expected[text] for text, redacted in rows
    )
    assert find_personal_data(documents(spark, [])).documents.collect() == []


def test_sample_report_matches_reference_rules(spark, small):
    sample_documents = collect_records(spark.read.parquet(f"{small}/documents.parquet"))
    for document, row in zip(
        sample_documents, collect_records(personal_data(spark, small)), strict=True
    ):
        expected_spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in find_expected_seed_spans(document["text"])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind in RULES
        )
