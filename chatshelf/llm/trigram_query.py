"""Convert a regular expression into a trigram query that every matching text satisfies.

Based on Russ Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase ASCII,
so a query is valid for both case-sensitive and case-insensitive patterns. It may produce false positives,
but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of alternative strings to enumerate before converting them into a query.
_MAX_ALTERNATIVES = 32
# Syntax that Spark's (Java's) regex engine and Python's parser both accept but interpret differently.
_UNSUPPORTED_SYNTAX = re.compile(r"&&|\\[v0]|\[(?:\\.|[^\]\\])*\[|\(\?[a-zA-Z]*[ux]")


@dataclass(frozen=True)
class Query:
    """A boolean query: the AND of its terms if ``needs_all``, otherwise the OR. A term is a trigram or a subquery."""

    needs_all: bool
    terms: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a pattern. Returns ``MATCH_ALL`` if it requires no trigrams or uses unsupported syntax."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _all_of(terms: Iterable[str | Query]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(queries: Iterable[Query]) -> Query:
    queries = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in queries else Query(False, queries)


def _contains_any(strings: set[str]) -> Query:
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in strings
    )


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    """Split a node sequence into segments with few enough matches to enumerate, and AND their queries together."""
    terms, segment_matches = [], {""}
    for node in nodes:
        node_matches = _enumerate_matches(node)
        if extended_matches := _concatenations([segment_matches, node_matches]):
            segment_matches = extended_matches
        else:
            terms += [
                _contains_any(segment_matches),
                MATCH_ALL if node_matches else _node_query(node),
            ]
            segment_matches = node_matches or {""}
    return _all_of([*terms, _contains_any(segment_matches)])


def _node_query(node: tuple) -> Query:
    match node:
        case syntax.SUBPATTERN, (_, _, _, inner):
            return _sequence_query(inner)
        case syntax.BRANCH, (_, branches):
            return _any_of(map(_sequence_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_repeats,
            _,
            inner,
        ):
            return _sequence_query(list(inner) * min(min_repeats, 3))
    return MATCH_ALL


def _enumerate_matches(node: tuple) -> set[str] | None:
    """Return all strings a node matches, lowercased, or None if there are too many or any is non-ASCII."""
    match node:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
        case syntax.IN, members:
            return _union([_enumerate_matches(member) for member in members])
        case syntax.SUBPATTERN, (_, _, _, inner):
            return _concatenations(map(_enumerate_matches, inner))
        case syntax.BRANCH, (_, branches):
            return _union(
                [
                    _concatenations(map(_enumerate_matches, branch))
                    for branch in branches
                ]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, inner):
            return _union([{""}, _concatenations(map(_enumerate_matches, inner))])
    return None


def _union(parts: list[set[str] | None]) -> set[str] | None:
    return None if None in parts else set().union(*parts)


def _concatenations(parts: Iterable[set[str] | None]) -> set[str] | None:
    strings = {""}
    for part in parts:
        if part is None or len(strings) * len(part) > _MAX_ALTERNATIVES:
            return None
        strings = {prefix + suffix for prefix in strings for suffix in part}
    return strings
