"""Detect credentials with a trigram index, using only DataFrame functions.

Each rule's regex is compiled to a Boolean trigram query. The postings of those trigrams select the candidate
documents, and the regex runs only on those. Rules without required trigrams and rows with a null id bypass this
prefilter. Every row gets its own result, even if its id is duplicated. Null text yields no secrets.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatshelf.functions.arrays import bind
from chatshelf.llm.tables import temp_column_names
from chatshelf.llm.texts import text_or_empty
from chatshelf.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from chatshelf.runtime.scratch import materialize

_SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule: the leftmost, non-overlapping matches of a regex, which must not match the empty string.

    A match whose ``group`` has fewer than ``min_length`` characters is dropped, and its text is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Credentials identifiable by their documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return the distinct ``(trigram, doc_id)`` postings for the byte trigrams of the lowercased texts.

    Storing the index sorted by ``trigram`` lets any later rule set read only the postings it references.
    """
    return _extract_trigrams(docs).distinct()


def find_candidate_rules(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return ``doc_id`` and ``rules`` for documents whose postings match any query. Queries are keyed by rule id."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    trigram = F.col("trigram").cast("string")
    doc_trigrams = (
        index.filter(trigram.isin(query_trigrams))
        .groupBy("doc_id")
        .agg(F.collect_set(trigram).alias("trigrams"))
    )
    matched_rule_ids = [
        F.when(_matches_query(query, F.col("trigrams")), rule_id)
        for rule_id, query in queries.items()
    ]
    rules = F.array_compact(F.array(*matched_rule_ids).cast("array<int>"))
    return doc_trigrams.select("doc_id", rules.alias("rules")).filter(
        F.size("rules") > 0
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each secret, sorted by start, then by rule order.

    Offsets are zero-based code point positions, and the end is exclusive. Spans of different kinds may overlap.
    ``index`` is the stored :func:`build_trigram_index` of ``docs``; if omitted, only the required postings are built.
    """
    (candidates_col,) = temp_column_names("candidates")
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    postings = _extract_trigrams(docs) if index is None else index
    candidates = materialize(find_candidate_rules(postings, queries)).withColumnRenamed(
        "rules", candidates_col
    )

    def apply_rule(text: Column, rule_id: int, rule: Rule) -> Column:
        is_candidate = F.col("doc_id").isNull() | F.array_contains(
            candidates_col, rule_id
        )
        should_scan = is_candidate if rule_id in queries else F.lit(True)
        spans = F.when(
            F.coalesce(should_scan, F.lit(False)) & text.rlike(rule.pattern),
            _find_match_spans(text, rule_id, rule),
        )
        return F.coalesce(spans, F.array().cast(_SPANS_SCHEMA))

    def apply_all_rules(text: Column) -> Column:
        return F.concat(
            F.array().cast(_SPANS_SCHEMA),
            *(apply_rule(text, *indexed_rule) for indexed_rule in enumerate(rules))
        )

    secrets = F.transform(
        F.sort_array(bind(text_or_empty(), apply_all_rules)),
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return (
        docs.join(candidates, "doc_id", "left")
        .withColumn("secrets", secrets)
        .drop(candidates_col)
    )


def _extract_trigrams(docs: DataFrame) -> DataFrame:
    # Cast to binary, because substring on a string scans from the beginning to find the offset.
    lowercased = docs.select(
        "doc_id", F.lower(text_or_empty()).cast("binary").alias("folded")
    )
    last_start = F.greatest(F.length("folded") - 2, F.lit(1))
    starts = lowercased.select(
        "*", F.explode_outer(F.sequence(F.lit(1), last_start)).alias("start")
    )
    return starts.select(
        F.substring("folded", F.col("start"), 3).alias("trigram"), "doc_id"
    )


def _matches_query(query: Query | str, trigrams: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(trigrams, query)
    combine = operator.and_ if query.needs_all else operator.or_
    return reduce(
        combine,
        (_matches_query(term, trigrams) for term in query.terms),
        F.lit(query.needs_all),
    )


def _find_match_spans(text: Column, rule_id: int, rule: Rule) -> Column:
    """Return the spans of a rule's matches. End offsets are the prefix sums of the gap and match lengths."""

    def extract_group_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(rule.pattern), group),
            lambda capture: F.length(capture),
        )

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - match["length"],
            "rule": F.lit(rule_id),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        is_long_enough = match["secret"] >= rule.min_length
        return F.when(
            is_long_enough,
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    def locate_matches(matches: Column) -> Column:
        ends = _prefix_sums(
            F.transform(matches, lambda match: match["gap"] + match["length"])
        )
        return F.array_compact(F.zip_with(matches, ends, build_span))

    # There is one more gap than there are matches. The trailing gap has a null match length, so it yields no span.
    gap_lengths = F.transform(
        F.split(text, rule.pattern), lambda gap: F.length(gap)
    ).alias("gap")
    return bind(
        F.arrays_zip(
            gap_lengths,
            extract_group_lengths(0).alias("length"),
            extract_group_lengths(rule.group).alias("secret"),
        ),
        locate_matches,
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in O(log n) passes. Each pass adds a shifted copy of the array, doubling the shift."""

    def add_shifted(totals: Column, exponent: Column) -> Column:
        padding = F.array_repeat(F.lit(0), F.pow(2, exponent).cast("int"))
        return F.zip_with(
            totals,
            F.slice(F.concat(padding, totals), 1, F.size(totals)),
            lambda total, shifted: total + shifted,
        )

    def accumulate(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial)).cast("int")),
            initial,
            add_shifted,
        )

    return bind(values, accumulate)
