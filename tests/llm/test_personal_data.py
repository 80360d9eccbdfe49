"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import re
from hashlib import sha256

from ladderlake.llm.personal_data import find_personal_data, mask_personal_data
from ladderlake.llm.queries import personal_data_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_random_strings,
    uses_python_udf,
)

CARD_NUMBER = "4111111111111111"


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for _, _, span in sorted(spans)]


def test_base_pii_spans_match_reference_detectors(spark, tmp_path, sample_documents):
    fragments = [
        *"@@...- +(_😀\n",
        "a",
        "b.c",
        "1",
        "25",
        "0256",
        "9" * 12,
        "+1",
        "1.2.3",
        CARD_NUMBER,
        "5555 5555 5555 4444",
    ]
    texts = (
        [row["text"] for row in sample_documents]
        + EDGE_CASE_TEXTS
        + generate_random_strings(fragments, 3000, 30)
    )
    texts += ["a@b.c_d@e.f", "0000000000000001.2.3.4.5.6.7.8", "1.2.3.4@5.6.7.8"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = personal_data_spans(spark, str(tmp_path))
    assert not uses_python_udf(result_df)
    for row, text in zip(collect_sorted(result_df), texts, strict=True):
        expected = find_reference_spans(text)
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in REFERENCE_DETECTORS
        ] == expected
        assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        for kind in REFERENCE_DETECTORS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_detection_validates_checksums_and_scores_by_context(spark):
    cases = {
        CARD_NUMBER: [("card", 70)],
        f"Visa: {CARD_NUMBER}": [("card", 100)],
        f"{CARD_NUMBER} is the order": [("card", 40)],
        f"visa {'.' * 40} {CARD_NUMBER}": [("card", 70)],
        "card 4111111111111112": [],
        "pay to GB82 WEST 1234 5698 7654 32 now": [("iban", 80)],
        "IBAN DE89370400440532013000": [("iban", 100)],
        "IBAN DE89370400440532013001": [],
        "part 123-45-6789": [],
        "SSN 123-45-6789": [("ssn", 70)],
        "SSN 666-45-6789": [],
        "Teléfono 202-555-0143": [("local_phone", 80)],
        "invoice 202-555-0143": [],
        "+1 (202) 555-0143": [("phone", 60)],
        f"+1 (202) 555-0143 {CARD_NUMBER}": [("local_phone", 50), ("issued_card", 60)],
        "version 1.2.3.4": [("ip", 30)],
    }
    rows = collect_sorted(
        find_personal_data(documents(spark, list(cases), spans=list(cases)))
    )
    assert {
        row["text"]: [(span["kind"], span["score"]) for span in row["spans"]]
        for row in rows
    } == cases


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = [
        (None, None),
        ("", ""),
        ("In 2024, 3.5 of 1,000 ran.", "In 2024, 3.5 of 1,000 ran."),
        ("😀 ann@example.com, 192.0.2.1!", "😀 [EMAIL], [IP]!"),
        ("😀 ann@example.com, 192.0.2.1!", "😀 [EMAIL], [IP]!"),
        (f"x{CARD_NUMBER}@192.0.2.1.example", "[EMAIL]"),
        ("é" * 509 + CARD_NUMBER + "😀" * 600, "é" * 509 + "[CARD]" + "😀" * 600),
        ("to ann@example.com é " * 20_000, "to [EMAIL] é " * 20_000),
        *[
            (text, text)
            for text in (
                "1 " * 300_000,
                "7" * 500_000,
                "a" * 500_000 + " @",
                "+1" + "(" * 500_000,
            )
        ],
        ("a@b" + ".c" * 200_000, "[EMAIL]"),
    ]
    df = documents(
        spark,
        [text for text, _ in cases],
        spans=["mine"] * len(cases),
        input=[None] * len(cases),
    )
    masked_df = mask_personal_data(df)
    assert masked_df.columns == df.columns
    assert [(row["text"], row["spans"]) for row in collect_sorted(masked_df)] == [
        (text, "mine") for _, text in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
