"""Detect personal data (PII) by parsing outwards from anchor matches.

A single Aho-Corasick pass finds anchors: at-signs, digits, URL schemes and keywords. Each anchor is dispatched to
the parser for its kind, which expands it without backtracking, determines the span boundaries and validates the span.

Within a kind, candidates are leftmost and non-overlapping, and a candidate that fails validation is dropped entirely.
Spans of different kinds may overlap. Rows are scanned independently, regardless of id. Null text is treated as empty.
"""

import ipaddress
import string
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from chatshelf.llm.texts import block_udf, text_or_empty

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters) | _DIGITS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_URL_USERINFO_CHARS = _EMAIL_LOCAL_CHARS | frozenset(":~!$&*=")
_IBAN_CHARS = frozenset(string.ascii_uppercase) | _DIGITS
_KEYWORD_SEPARATORS = frozenset(" :#.=")

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


class _Candidate(NamedTuple):
    start: int
    end: int
    is_valid: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``: the ``kind``, ``start`` and ``end`` of each span, in ``DETECTORS`` order, then by start.

    Offsets are zero-based code point positions, and the end is exclusive.
    """

    def scan_batch(automaton: ahocorasick.Automaton, texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan(automaton, text) for text in texts.to_pylist()], pa.list_(_SPAN_TYPE)
        )

    scan_udf = block_udf(
        lambda: partial(scan_batch, _build_anchor_automaton()),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("personal_data", scan_udf(text_or_empty()))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each detected span in ``text`` with its kind, e.g. ``<email>``. Overlaps merge into the first span."""

    def redact_batch(automaton: ahocorasick.Automaton, texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_spans(text, _scan(automaton, text)) for text in texts.to_pylist()],
            pa.string(),
        )

    return docs.withColumn(
        "text",
        block_udf(lambda: partial(redact_batch, _build_anchor_automaton()), "string")(
            text_or_empty()
        ),
    )


def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (anchors, parse) in DETECTORS.items():
        for anchor in anchors:
            automaton.add_word(anchor, (kind, len(anchor), parse))
    automaton.make_automaton()
    return automaton


def _scan(automaton: ahocorasick.Automaton, text: str) -> list[tuple[str, int, int]]:
    """Return the valid spans. Anchors and parsers are limited to the text after the previous candidate of their kind."""
    min_starts = dict.fromkeys(DETECTORS, 0)
    spans_by_kind = {kind: [] for kind in DETECTORS}
    for last_index, (kind, length, parse) in automaton.iter(text):
        start = last_index + 1 - length
        if start >= min_starts[kind] and (
            candidate := parse(text, start, last_index + 1, min_starts[kind])
        ):
            min_starts[kind] = candidate.end
            if candidate.is_valid:
                spans_by_kind[kind].append((kind, candidate.start, candidate.end))
    return [span for spans in spans_by_kind.values() for span in spans]


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    pieces, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            pieces += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*pieces, text[cursor:]])


def _scan_right(text: str, pos: int, allowed: frozenset[str]) -> int:
    """Return the end of the run of allowed characters starting at ``pos``."""
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_left(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    """Return the start of the run of allowed characters ending at ``pos``, scanning no further left than ``floor``."""
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _parse_groups(
    text: str,
    pos: int,
    allowed: frozenset[str],
    separators: str,
    most: int | None = None,
) -> tuple[list[str], int]:
    """Return up to ``most`` runs of allowed characters delimited by single separators, and the last run's end."""
    groups, end = [], pos
    while len(groups) != most and (group_end := _scan_right(text, pos, allowed)) > pos:
        groups.append(text[pos:group_end])
        end, pos = group_end, group_end + 1
        if end == len(text) or text[end] not in separators:
            break
    return groups, end


def _parse_email(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    local_start = _scan_left(text, start, _EMAIL_LOCAL_CHARS, floor)
    labels, end = _parse_groups(text, end, _HOST_LABEL_CHARS, ".")
    return (
        _Candidate(local_start, end, True)
        if local_start < start and len(labels) > 1
        else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    start = _scan_left(text, start, _DIGITS, floor)
    octets, end = _parse_groups(text, start, _DIGITS, ".", most=4)
    if len(octets) < 4:
        return None
    return _Candidate(
        start,
        end,
        all(len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> _Candidate:
    groups, end = _parse_groups(text, start, _DIGITS, " -")
    digits = "".join(groups)
    return _Candidate(start, end, 13 <= len(digits) <= 19 and _passes_luhn(digits))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_phone(text: str, start: int, end: int, floor: int) -> _Candidate:
    number = text[start : _scan_right(text, end, _PHONE_CHARS)].rstrip(" ().-")
    return _Candidate(
        start, start + len(number), 9 <= sum(map(str.isdigit, number)) <= 15
    )


def _parse_phone_after_keyword(
    text: str, start: int, end: int, floor: int
) -> _Candidate:
    start = _scan_right(text, end, _KEYWORD_SEPARATORS)
    return _parse_phone(text, start, start, floor)


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> _Candidate:
    start = _scan_left(text, start, _IPV6_CHARS, floor)
    end = _scan_right(text, end, _IPV6_CHARS)
    address = text[start:end]
    # Require at least three groups and one digit to avoid matching scoped names in source code.
    is_plausible = sum(map(bool, address.split(":"))) >= 3 and not _DIGITS.isdisjoint(
        address
    )
    return _Candidate(
        start,
        end,
        is_plausible and _has_word_boundaries(text, start, end) and _is_ipv6(address),
    )


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True


def _parse_url_userinfo(text: str, start: int, end: int, floor: int) -> _Candidate:
    userinfo_end = _scan_right(text, end, _URL_USERINFO_CHARS)
    return _Candidate(
        end, userinfo_end, userinfo_end > end and text.startswith("@", userinfo_end)
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    """Match the longest run of groups that passes the mod-97 check, since an uppercase word may follow the IBAN."""
    start = _scan_right(text, end, _KEYWORD_SEPARATORS)
    groups, _ = _parse_groups(text[start : start + 64], 0, _IBAN_CHARS, " ")
    while groups:
        iban = "".join(groups)
        has_valid_format = (
            15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit()
        )
        if (
            has_valid_format
            and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
        ):
            return _Candidate(start, start + len(" ".join(groups)), True)
        groups.pop()
    return None


def _parse_ssn(text: str, start: int, end: int, floor: int) -> _Candidate:
    start = _scan_right(text, end, _KEYWORD_SEPARATORS)
    groups, end = _parse_groups(text, start, _DIGITS, " -", most=3)
    has_valid_format = [len(group) for group in groups] == [3, 2, 4]
    return _Candidate(
        start,
        end,
        has_valid_format
        and all(map(int, groups))
        and groups[0] != "666"
        and groups[0] < "900",
    )


def _parse_account(text: str, start: int, end: int, floor: int) -> _Candidate:
    start = _scan_right(text, end, _KEYWORD_SEPARATORS)
    groups, end = _parse_groups(text, start, _DIGITS, " -")
    return _Candidate(
        start,
        end,
        6 <= sum(map(len, groups)) <= 20 and _has_word_boundaries(text, start, end),
    )


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )


def _case_variants(*keywords: str) -> set[str]:
    return {
        convert_case(keyword)
        for keyword in keywords
        for convert_case in (str.lower, str.upper, str.title, str.capitalize)
    }


# Maps kind to (anchors, parser). A parser takes the text, the anchor's start and end, and the minimum start offset.
DETECTORS: dict[
    str, tuple[Iterable[str], Callable[[str, int, int, int], _Candidate | None]]
] = {
    "email": (["@"], _parse_email),
    "ip": ([f"{digit}." for digit in string.digits], _parse_ipv4),
    "card": (string.digits, _parse_card),
    "phone": ([f"+{digit}" for digit in string.digits], _parse_phone),
    "local_phone": (
        _case_variants("tel:", "tel.", "phone", "phone number", "fax"),
        _parse_phone_after_keyword,
    ),
    "ipv6": ([f":{digit}" for digit in string.hexdigits], _parse_ipv6),
    "url_user": (["://"], _parse_url_userinfo),
    "iban": (_case_variants("iban"), _parse_iban),
    "ssn": (_case_variants("ssn", "social security number"), _parse_ssn),
    "account": (_case_variants("account number", "account no", "acct"), _parse_account),
}
