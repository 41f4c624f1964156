"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.deobfuscation import standard_transducers
from rollbook.llm.pii import KINDS, find_personal_data, find_spans, mask_personal_data
from rollbook.llm.queries import personal_data
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    collect_by_key,
    read_sample_column,
)
from tests.support.tables import assert_same_rows, collect_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.-+ ()é😀0",
    "@b.c",
    "1.2",
    ".256",
    "4242",
    "424242424242",
    " dot ",
    "１",
]


def is_valid_match(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])
    )
    return (
        kind == "email"
        or (kind == "ip" and max(map(int, matched_text.split("."))) <= 255)
        or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
        or (kind == "phone" and 9 <= len(digits) <= 15)
    )


def reference_regex_spans(text):
    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(text):
    return find_spans(pa.array([text]), standard_transducers())[0]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=3).map("".join), min_size=10)
)
def test_unobfuscated_spans_match_regex_reference(texts):
    for text, spans in zip(texts, find_spans(pa.array(texts), standard_transducers())):
        assert [
            span[:3] for span in spans if not span.disguised
        ] == reference_regex_spans(text)
        assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jo [at] example [dot] test"),
        ("email", "jo(AT)example.test"),
        ("email", "jo dot doe at mail dot example dot test"),
        ("email", "jo.81 at example.test"),
        ("email", "jo arroba example punto test"),
        ("email", "ｊｏ＠ехаmple．test"),
        ("email", "ﬁona@exam​ple.test"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("card", "𝟒𝟐𝟒𝟐–4242–4242–٤٢٤٢"),
        ("card", "Four Two four two 4242 4242 42 vier zwei"),
        ("phone", "plus one two one two five five five zero one two three"),
        ("phone", "+1 (212) five-five-five 0123"),
    ],
)
def test_detects_obfuscated_pii_at_original_offsets(kind, disguised):
    prefix = "½ 😀 one two … señor: "
    expected_span = (kind, len(prefix), len(prefix + disguised), True)
    assert expected_span in detect_spans(f"{prefix}{disguised}, thanks")


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon. One or two looked at some point in the plan.",
        "It is available at example.test, plus 2 more.",
        "Version 1.2.3 of 2024, room 256.1.1.1, order 4242 4242 4242 4241.",
        "Привет, это обычный текст.",
    ],
)
def test_text_without_pii_has_no_spans(text):
    assert detect_spans(text) == []


def test_repetitive_input_is_scanned_in_linear_time():
    for fragment in ("a", "1", "1.", "a@", "+1 ", " at a.", "one "):
        text = fragment * 100_000 + "; @ 9.8.7.6 jo@example.test"
        assert detect_spans(text)[-1][:3] == ("email", len(text) - 15, len(text))


def test_sample_data_matches_reference(spark, sample_data):
    expected = {}
    for doc_id, text in read_sample_column(sample_data, "documents", "text").items():
        spans = reference_regex_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected[doc_id] = {
            f"n_{kind}": sum(span[0] == kind for span in spans) for kind in KINDS
        }
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected[doc_id] |= {"base_sha256": digest, "spans": serialized_spans}
    assert collect_by_key(personal_data(spark, sample_data)) == expected
    assert all(any(row[f"n_{kind}"] for row in expected.values()) for kind in KINDS)


def test_masks_only_pii_in_edge_case_documents(spark):
    pii_text = "😀 jo [at] example.test, 192.0.2.1 or 192.0.2.1@example.test."
    documents_df = make_documents_df(
        spark, [*make_edge_case_documents(), (20, pii_text)]
    )
    expected_df = make_documents_df(
        spark, [*make_edge_case_documents(), (20, "😀 <EMAIL>, <IP> or <EMAIL>.")]
    )
    assert_same_rows(mask_personal_data(documents_df), expected_df)
    expected_counts = [
        {"doc_id": doc_id, "n": 0} for doc_id, _ in make_edge_case_documents()
    ]
    expected_counts.append({"doc_id": 20, "n": 4})
    assert_same_rows(
        find_personal_data(documents_df).selectExpr("doc_id", "size(spans) AS n"),
        expected_counts,
    )


def test_no_documents(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        collect_rows(find_personal_data(empty_df))
        == collect_rows(mask_personal_data(empty_df))
        == []
    )
