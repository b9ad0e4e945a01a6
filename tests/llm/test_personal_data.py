"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from growthloom.llm.personal_data import find_spans, redact
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, evaluate_per_text

TEST_CARD_NUMBER = "4111111111111111"


def luhn(text: str) -> bool:
    digits = re.sub(r"\D", "", text)[::-1]
    doubled = "".join(str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits))
    return 12 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(re.sub(r"\D", "", text)) <= 15,
    ),
}


def test_common_pii_types_match_reference_regexes_in_any_context(spark):
    rng = random.Random(0)
    fragments = [*"a@._%+- ()é😀1", "a@b.c", "0.", "255.", "256.", "0007.", "1.2.3"]
    fragments += [TEST_CARD_NUMBER, "+1 (555) 01", " example "]
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(3000)),
    ]
    for text, spans in zip(
        texts, evaluate_per_text(spark, texts, find_spans("text")), strict=True
    ):
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        expected.sort(key=lambda span: span[1])
        assert [span[:3] for span in spans if span.kind in REFERENCE_RULES] == expected


def test_other_pii_types_are_validated_by_checksum_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "pay GB83 WEST 1234 5698 7654 32 now": None,
        "SSN: 123-45-6789": "SSN: [SSN]",
        "SSN: 666-45-6789": None,
        "part 123-45-6789": None,
        "routing 111000025": "routing [ROUTING_NUMBER]",
        "routing 111000026": None,
        "call (555) 010-0199": "call [LOCAL_PHONE]",
        "call about order 555-010-0199": None,
        f"10.0.0.1 {TEST_CARD_NUMBER}": "[IP] [CARD_AMONG_DIGITS]",
        f"é {TEST_CARD_NUMBER}@bank.test é": "é [EMAIL] é",
    }
    redacted = evaluate_per_text(spark, expected, redact("text"))
    assert redacted == [after or before for before, after in expected.items()]


def test_iban_span_end_is_determined_by_checksum(spark):
    expected = {
        "ES91 2100 0418 4502 0005 1332 BIC CAIXESBB": "[IBAN] BIC CAIXESBB",
        "BE68539007547034 1500 EUR": "[IBAN] 1500 EUR",
        "BE68 5390 0754 7034 BE71 0961 2345 6769": "[IBAN] [IBAN]",
        "ES92 2100 0418 4502 0005 1332 BIC": "ES92 2100 0418 4502 0005 1332 BIC",
    }
    assert evaluate_per_text(spark, expected, redact("text")) == list(expected.values())


def test_redacts_ipv6_but_not_times_code_or_key_fingerprints(spark):
    addresses = ["from 2001:db8::8a2e:370:7334.", "from 2001:DB8:0:0:0:0:2:1."]
    non_addresses = ["at 12:30:45", "add::face:bad", "1:2:3:4", "a1:" * 10**5 + "ff"]
    assert (
        evaluate_per_text(spark, addresses + non_addresses, redact("text"))
        == ["from [IPV6]."] * 2 + non_addresses
    )


def test_context_words_adjust_confidence_score(spark):
    results = evaluate_per_text(
        spark,
        [f"visa {TEST_CARD_NUMBER}", TEST_CARD_NUMBER, f"serial {TEST_CARD_NUMBER}"],
        find_spans("text"),
    )
    assert [[span.score for span in spans] for spans in results] == [
        [1.0],
        [0.8],
        [0.6],
    ]


def test_redact_preserves_edge_case_texts_and_scans_long_runs_in_linear_time(spark):
    runs = " x ".join(
        ["a" * 10**6, "1" * 10**6, "+1" + " " * 10**6, "0" * 5000 + "999.1.1.1", ""]
    )
    *edge_case_results, long_result = evaluate_per_text(
        spark, [*EDGE_CASE_TEXTS, runs + "me@mail.test"], redact("text")
    )
    assert (
        edge_case_results == [text or "" for text in EDGE_CASE_TEXTS]
        and long_result == runs + "[EMAIL]"
    )


def test_handles_empty_input_duplicate_rows_and_column_name_collisions(spark):
    assert evaluate_per_text(spark, [], find_spans("text")) == []
    docs_df = create_documents_df(spark, ["me@mail.test"]).withColumns(
        {"kind": F.lit(1), "start": F.lit(2)}
    )
    assert (
        docs_df.union(docs_df).withColumn("text", redact("text")).collect()
        == [(0, "[EMAIL]", 1, 2)] * 2
    )
