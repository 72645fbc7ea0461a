"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronkit.llm import pii, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    format_spans,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"+.@- (a0é😀​",
    "12",
    "256",
    "0007",
    "10.0.0.1",
    "555-0100",
    "x.org",
    "one",
    CARD_NUMBER,
]


def is_valid(kind, candidate):
    digits = [int(character) for character in candidate if character.isdigit()]
    if kind == "card":
        doubled = [
            digit * (1 + index % 2) for index, digit in enumerate(reversed(digits))
        ]
        return (
            14 <= len(digits) <= 19 and sum(n - 9 * (n > 9) for n in doubled) % 10 == 0
        )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_report_includes_all_unobfuscated_spans(spark, untidy_dir):
    findings = collect_by_id(queries.personal_data_findings(spark, untidy_dir))
    seen_kinds = set()
    for doc in read_sample_rows(untidy_dir, "documents"):
        spans, row = reference_pii_spans(doc["text"] or ""), findings[doc["doc_id"]]
        kinds = [span[0] for span in spans]
        formatted_spans = format_spans(spans, pii.PII_KINDS)
        assert [row[f"n_{kind}"] for kind in pii.PII_KINDS] == list(
            map(kinds.count, pii.PII_KINDS)
        )
        assert row.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        assert not spans or set(formatted_spans.split(",")) <= set(row.spans.split(","))
        seen_kinds.update(kinds)
    assert seen_kinds == set(pii.PII_KINDS)


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
def test_unobfuscated_spans_match_reference_patterns(text):
    actual = [
        (span.kind, span.start, span.end)
        for span in pii.identifiers(text)
        if span.is_plain
    ]
    assert sorted(actual) == sorted(reference_pii_spans(text))


OBFUSCATED_PII_CASES = [
    ("email", "jo.doe [at] example [dot] com"),
    ("email", "jo at mail dot example dot org"),
    ("email", "jo(AT)example.com"),
    ("email", "jo at example[.]com"),
    ("email", "jо@ехаmрlе.соm"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "jo​@exam‍ple.com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("card", "four one one one 1111 1111 1111"),
    ("card", "41l1–1111–1111–1111"),
    ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
    ("phone", "plus one two zero two five five five zero one zero zero"),
    ("phone", "+1 2O2 555 0100"),
]


@pytest.mark.parametrize(("kind", "disguise"), OBFUSCATED_PII_CASES)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    prefix = "😀 one​ two, then write: "
    spans = pii.identifiers(f"{prefix}{disguise}; thanks")
    assert spans == [(len(prefix), len(prefix) + len(disguise), kind, False)]


def test_redacts_obfuscated_pii_and_preserves_other_text(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Meet at noon. Two or three dots at example.com",
        "999." * 100_000,
    ]
    redactions = {
        f"See {text}, ok": f"See [{kind.upper()}], ok"
        for kind, text in OBFUSCATED_PII_CASES
    }
    redactions[f"{CARD_NUMBER} {CARD_NUMBER}"] = "[CARD] [CARD]"
    redactions[f"{generate_text(1, 80_000)} jo@192.0.2.1"] = (
        f"{generate_text(1, 80_000)} [EMAIL]"
    )
    actual = collect_by_id(pii.redact(documents(spark, [*clean_texts, *redactions])))
    assert [actual[n].text for n in range(len(actual))] == [
        *clean_texts,
        *redactions.values(),
    ]


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [CARD_NUMBER, None]), "identifiers"
    )
    actual = pii.find_identifiers(docs.union(docs)).orderBy("doc_id").collect()
    assert [row.identifiers for row in actual] == [[(0, 19, "card", True)]] * 2 + [
        []
    ] * 2
    assert pii.redact(pii.find_identifiers(documents(spark, []))).collect() == []


def test_spelled_out_email_requires_plausible_domain():
    assert pii.identifiers("meet me at home dot then we leave") == []
