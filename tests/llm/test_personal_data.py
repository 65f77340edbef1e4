"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published format examples."""

import random
import re

from chatshelf.llm.personal_data import find_personal_data, redact_personal_data
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in "0123456789"]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    doubled = extract_digits("".join(str(2 * digit) for digit in digits[1::2]))
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: all(float(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
_TEXT_FRAGMENTS = [
    *"@..+- ()a1😀٣",
    "b.org",
    "25",
    "0255.",
    "256",
    "1.2.",
    "4111 1111 ",
]
TEXTS = [
    *("".join(random.Random(n).choices(_TEXT_FRAGMENTS, k=60)) for n in range(3000)),
    "a@b.c@d.e",
    "1.2.3.4.5.6.7.8 999.1.1.1.1",
    "0" * 5000 + "1.1.1.1",
    "4111-1111-1111-1111 1",
    "write to a@b.example " * 20_000,
    "@" * 50_000 + "1." * 50_000 + "+1" * 50_000,
    None,
    "",
]
ROWS = [
    *enumerate(TEXTS),
    (None, "a@b.example"),
    (0, "+1 202 555 0100"),
    (0, "+1 202 555 0100"),
]


def find_pii_with_regex(text: str | None) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_parsers_match_reference_regexes_for_common_pii_types(spark):
    expected = [(doc_id, find_pii_with_regex(text)) for doc_id, text in ROWS]
    assert {span[0] for _, spans in expected[:3000] for span in spans} == set(PII_RULES)
    rows = check_and_drop_clashing_columns(
        find_personal_data(with_clashing_columns(make_documents(spark, ROWS)))
    )
    actual_spans = [
        [
            tuple(span.values())
            for span in row["personal_data"]
            if span["kind"] in PII_RULES
        ]
        for row in rows
    ]
    assert_same_rows(
        zip((row["doc_id"] for row in rows), actual_spans, strict=True), expected
    )


def test_redacts_context_dependent_pii_without_false_positives(spark):
    cases = {
        "é jo@mail.example, +44 20 7946 0958.": "é <email>, <phone>.",
        "Tel: (202) 555-0100 or phone +1 202 555 0100": "Tel: <local_phone> or phone <phone>",
        "IBAN: GB82 WEST 1234 5698 7654 32 OK": "IBAN: <iban> OK",
        "SSN 123-45-6789, account no. 12345678": "SSN <ssn>, account no. <account>",
        "at 2001:db8::1 and ftp://jo:pw@host/x": "at <ipv6> and ftp://<url_user>@host/x",
        "jo@192.0.2.1": "<email>",
        None: "",
    }
    non_pii_texts = [
        "IBAN GB82 WEST 1234 5698 7654 33",
        "ssn 000-45-6789",
        "at 12:30:45, a::b::c",
        "https://a.example/",
    ]
    cases |= {text: text for text in [*non_pii_texts, "account number 12", "phone"]}
    assert_same_rows(
        redact_personal_data(make_documents(spark, enumerate(cases))),
        enumerate(cases.values()),
    )
