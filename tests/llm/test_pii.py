"""Tests for PII detection and masking. All addresses, keys, card and account numbers are synthetic or published test values."""

import random

from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_documents
from vacancyflow.llm.pii import BASE_RECOGNIZERS, detect_pii, mask_pii

EDGE_CASE_TEXTS = [
    "a@b.c+d@e.f a@b@c.d x@y. 😀é jo@ex.org, .@-.-",
    "1.2.3.4.5.6.7.8 256.1.1.1 1.1.1.0000000255 9999999999999999999999.1.1.1 1.2.3",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, 14111111111111111",
    "+1 (555) 010-9999. +12345 +4111111111111111 +49.30.123.456.78 4111111111111111@card.org",
    "7" * 8000,
    "a" * 3000 + " b@" + "c." * 5000 + "d",
    "10.0.0.1 " * 5000,
]


def collect_pii_spans(spark, texts, **options) -> list[list[tuple]]:
    result = detect_pii(documents(spark, enumerate(texts)), **options).orderBy("doc_id")
    return [[tuple(span) for span in row.pii] for row in result.collect()]


def test_base_recognizer_spans_match_brute_force(spark):
    rng = random.Random(5)
    fragments = [
        "1",
        "25",
        "255",
        "4111",
        "1111 ",
        ".",
        ".",
        "-",
        " ",
        "+",
        "@",
        "a",
        "(",
        "é",
        "😀",
        "b.c",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=60)) for _ in range(400)
    ]
    actual = [
        [span[:3] for span in spans]
        for spans in collect_pii_spans(spark, texts, recognizers=BASE_RECOGNIZERS)
    ]
    assert actual == [brute_force.find_pii_spans(text) for text in texts]


def test_checksums_validate_matches_and_context_adjusts_score(spark):
    cases = {
        "DE89 3704 0044 0532 0130 00": [("iban", 0.7)],
        "IBAN: GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN: GB83WEST12345698765432": [],
        "tracking GB82WEST12345698765432": [],
        "My SSN is 078-05-1120": [("ssn", 0.7)],
        "078-05-1120": [],
        "SSN 666-05-1120": [],
        "call (555) 010-9999": [("local_phone", 0.6)],
        "recall 555-010-9999": [],
        "call +1 (555) 010-9999": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.55)],
    }
    assert [
        [(span[0], span[3]) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_masks_card_and_phone_numbers_adjacent_to_other_numbers(spark):
    cases = {
        "4111 1111 1111 1111 12/29": "[ADJOINED_CARD] 12/29",
        "4111111111111111 5555555555554444": "[ADJOINED_CARD] [ADJOINED_CARD]",
        "10.0.0.1 378282246310005 ends": "[IP] [ADJOINED_CARD] ends",
        "+1 (555) 010-9999 192.168.10.10": "[ADJOINED_PHONE] [IP]",
        "+4930123456789. 2024 was it": "[ADJOINED_PHONE]. 2024 was it",
        "4111111111111112 4111111111111113": "4111111111111112 4111111111111113",
        "invoice 4111111111111111 12": "invoice 4111111111111111 12",
        "2019 2020 2021 2022 2023 2024": "2019 2020 2021 2022 2023 2024",
    }
    masked_df = mask_pii(documents(spark, enumerate(cases))).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == list(cases.values())


def test_iban_matches_stop_at_expected_length_and_secrets_require_context(spark):
    key = "0a1b2c3d4e5f60718293a4b5"
    cases = {
        "BE68 5390 0754 7034 BIC GKCC": "[IBAN] BIC GKCC",
        "ES91 2100 0418 4502 0005 1332 EUR": "[IBAN] EUR",
        "BE68 5390 0754 7034 AT61 1904 3002 3457 3201": "[IBAN] [IBAN]",
        "3782 822463 10005 12 25": "[ADJOINED_CARD] 12 25",
        f'API_TOKEN = "{key}"': 'API_TOKEN = "[SECRET]"',
        f"Authorization: Bearer {key}==": "Authorization: Bearer [SECRET]",
        f"commit {key}": f"commit {key}",
        "the key to internationalisation-in-2024": "the key to internationalisation-in-2024",
    }
    masked_df = mask_pii(documents(spark, enumerate(cases))).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == list(cases.values())


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "😀 jo@ex.org and 10.0.0.1.": "😀 [EMAIL] and [IP].",
        "4111111111111111@card.org!": "[EMAIL]!",
        "a +49.30.123.45 678 b": "a [PHONE] b",
        "10.0.0.1 " * 5000: "[IP] " * 5000,
    }
    masked_df = mask_pii(documents(spark, enumerate(cases))).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == list(cases.values())


def test_edge_case_rows_and_extra_columns_pass_through_unchanged(spark):
    docs = documents(spark, make_edge_case_documents())
    assert mask_pii(docs).toArrow().equals(docs.toArrow())
    assert collect_sorted(detect_pii(docs), "pii", "score") == [([], "kept")] * len(
        make_edge_case_documents()
    )
    assert detect_pii(documents(spark, [])).isEmpty()
