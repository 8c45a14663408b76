"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from daybook.llm.kernels.pii_parsers import find_spans
from daybook.llm.pii import find_personal_data, redact_personal_data
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
)

TEXT_FRAGMENTS = [
    *"@@..--  +(a_é😀٣019",
    "255",
    "256",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 (555) 01",
    "x@y.z",
]


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@example(
    "a@b.c@d.e a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1 0001.2.3.4 +4111111111111111"
)
def test_base_pii_types_match_reference_regexes(text):
    base_spans = [
        span
        for span in find_spans(text)
        if span.kind in ("email", "ip", "card", "phone")
    ]
    assert base_spans == brute_force.find_pii_spans(text)


@pytest.mark.parametrize(
    ("kind", "before", "value", "after"),
    [
        ("masked_email", "write to ", "ana [at] example [dot] org", " soon"),
        ("joined_card", "room 12 ", "4111 1111 1111 1111", " 2024"),
        ("joined_phone", "", "+1 (555) 010-0199", " 555 010 0198"),
        ("login", "ftp://", "ana:made-up", "@host/path"),
        ("ipv6", "from ", "2001:db8::ff00:42", "."),
        ("iban", "pay ", "GB82 WEST 1234 5698 7654 32", " now"),
        ("account", "Account no. ", "12-345678", ","),
        ("identity", "SSN: ", "000-12-3456", ""),
        ("local_phone", "tel:", "(555) 010-0199", ")"),
        ("secret", 'access_token = "', "made-up-0123", '"'),
        ("access_key", "use ", "AKIA" + "MADEUP00" * 2, "!"),
        ("street", "lives 2 doors from ", "12 Old Mill Road", ", I think"),
    ],
)
def test_detects_additional_pii_types_from_anchors(kind, before, value, after):
    assert find_spans(before + value + after) == [
        (kind, len(before), len(before + value))
    ]


def test_no_false_positives_on_pii_like_text():
    text = (
        "At 12:30:45 on 2024-01-30, version 1.2.3 of std::vector cost 1+1 @home; "
        "the hotel 5550100199, my account of 1999, the secret: happiness. "
        "GB00 WEST 1234 5698 7654 32 https://example.org:80/a"
    )
    assert find_spans(text) == []


def test_scans_repeated_anchors_in_linear_time():
    anchors = ["9", "1.", "@", "a@", "+", "://a", "token=", "a:", " Road"]
    assert all(
        span.kind in ("ip", "secret")
        for anchor in anchors
        for span in find_spans(anchor * 20_000)
    )
    assert find_spans("a" * 500_000 + "@") == []


def test_preserves_edge_case_rows_and_reports_code_point_offsets(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, f"😀{LONG_TEXT} a@b.example")] * 2]
    email_start = len(LONG_TEXT) + 2
    assert sorted_tuples(find_personal_data(documents(spark, rows))) == [
        *((n, []) for n in range(len(EDGE_CASE_TEXTS))),
        *[(None, [("email", email_start, email_start + 11)])] * 2,
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_columns(spark):
    docs_df = documents(
        spark, ["é root@10.0.0.1 or +1 555 010 0199.", None, "", "clean"]
    )
    redacted_texts = ["é [EMAIL] or [PHONE].", None, "", "clean"]
    expected = [
        (n, text, None, *CONFLICTING_COLUMNS) for n, text in enumerate(redacted_texts)
    ]
    assert sorted_tuples(redact_personal_data(docs_df)) == expected
