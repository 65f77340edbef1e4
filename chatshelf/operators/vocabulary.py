"""Vocabulary statistics for the chat and its authors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatshelf.functions.text import tokenize
from chatshelf.operators.inference import ModelLoader, apply_model
from chatshelf.operators.joins import lookup_join, materialize_if_large
from chatshelf.operators.ranking import top_per_group
from chatshelf.operators.sessions import SEGMENT_KEY, SESSION_KEY
from chatshelf.operators.words import explode_words, most_likely_lemmas
from chatshelf.runtime.scratch import materialize

KEYWORDS_PER_AUTHOR = 20
MIN_TERM_LENGTH = 2

# Regular Russian inflections, as (word form suffix pattern, candidate lemma suffixes) pairs.
RUSSIAN_ENDINGS = (
    ("(?<=[ая])(?:ю|ешь|ет|ем|ете|ют|л|ла|ло|ли)", ("ть",)),
    ("(?:ая|ое|ые|ого|ому|ым|ую|ых|ыми)", ("ый",)),
    ("(?:ом|ов)", ("",)),
    ("ой", ("а", "ый")),
    ("(?:ы|и|е|у|ам|ами|ах)", ("а", "")),
)
_MIN_STEM_LENGTH = 3

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
_SKETCH_GROUPS = 512


def count_session_words(segments: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each lowercased ``word`` in session segments and the ``sessions`` containing it."""
    words = explode_words(segments, tokenize(F.lower("content"))).filter(
        "word IS NOT NULL"
    )
    segment_counts = words.groupBy(*SEGMENT_KEY, "n_pieces", "word").count()
    # Only multi-segment sessions can be double-counted, so only their keys need to be shuffled.
    session_key = F.when(F.col("n_pieces") > 1, F.struct(*SESSION_KEY)).alias("session")
    session_counts = segment_counts.groupBy("word", session_key).agg(
        F.expr("sum(count) AS n"), F.expr("count(*) AS pieces")
    )
    n_sessions = F.expr("sum(if(session IS NULL, pieces, 1)) AS sessions")
    return session_counts.groupBy("word").agg(
        F.sum("n").alias("occurrences"), n_sessions
    )


def dictionary_coverage(word_counts: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Add the number of dictionary ``parses`` (0 if not found) and the ``lemma`` to each distinct ``word``."""
    return word_counts.join(most_likely_lemmas(word_forms), "word", "left").fillna(
        0, ["parses"]
    )


def guess_lemmas_by_suffix(
    word: Column, suffix_rules: Sequence[tuple[str, Sequence[str]]] = RUSSIAN_ENDINGS
) -> Column:
    """Return heuristic lemma candidates based only on the word's suffix, most likely first."""
    candidates = []
    for pattern, lemma_suffixes in suffix_rules:
        stem = F.get(
            F.regexp_extract_all(
                word, F.lit(rf"\A(.{{{_MIN_STEM_LENGTH},}}?){pattern}\z"), 1
            ),
            0,
        )
        candidates += [F.concat(stem, F.lit(suffix)) for suffix in lemma_suffixes]
    return F.array_compact(F.array(*candidates))


def analyze_words(
    texts: DataFrame, load_analyzer: ModelLoader | None = None
) -> DataFrame:
    """Build a ``word_forms`` table by running an analyzer once per distinct word rather than per occurrence.

    The analyzer returns a list of lemmas for each word, most likely first (see ``inference.apply_model``).
    Without an analyzer, lemmas are inferred from suffixes. A word with no lemmas falls back to itself.
    """
    words = texts.select(
        F.explode(tokenize(F.lower("content"))).alias("word")
    ).distinct()
    word = F.col("word")
    lemmas = (
        apply_model(word, load_analyzer, "array<string>")
        if load_analyzer
        else guess_lemmas_by_suffix(word)
    )
    analyzed = words.withColumn("lemmas", lemmas)
    parses_expr = "posexplode(if(size(lemmas) > 0, array_distinct(lemmas), array(word))) AS (index, lemma)"
    return analyzed.selectExpr("word", parses_expr).selectExpr(
        "word", "index + 1 AS parse_no", "lemma"
    )


def guess_lemmas(
    words: DataFrame,
    word_forms: DataFrame,
    max_suffix_length: int = 5,
    min_support: int = 3,
) -> DataFrame:
    """Add an inferred ``lemma`` to distinct words, with the number of dictionary words that ``support`` it.

    Suffix rewrite rules are learned from the dictionary. Each word uses the most frequent rule for its longest
    suffix that has a rule with at least ``min_support`` entries. If no rule applies, the lemma is the word itself.
    """
    lengths_expr = f"sequence(1, least({max_suffix_length}, length(word)))"
    suffixes_expr = (
        f"explode_outer(transform({lengths_expr}, n -> right(word, n))) AS ending"
    )
    stem_length_expr = (
        "size(filter(sequence(1, length(word)), n -> left(word, n) = left(lemma, n)))"
    )
    examples = most_likely_lemmas(word_forms).selectExpr(
        "word", "lemma", f"{stem_length_expr} AS stem"
    )
    rewrites = examples.selectExpr(
        suffixes_expr, "length(word) - stem AS cut", "substr(lemma, stem + 1) AS added"
    )
    rules = (
        rewrites.filter("cut <= length(ending)")
        .groupBy("ending", "cut", "added")
        .agg(F.count("*").alias("support"))
    )
    rules = rules.filter(F.col("support") >= min_support)
    rules = top_per_group(rules, ["ending"], [F.desc("support"), "cut", "added"], 1)

    candidates = lookup_join(
        words.selectExpr("*", suffixes_expr), materialize(rules), "ending"
    )
    candidate_expr = "struct(length(ending), concat(left(word, length(word) - cut), added) AS lemma, support)"
    best_matches = candidates.groupBy(words.columns).agg(
        F.expr(f"max({candidate_expr}) FILTER (WHERE cut < length(word)) AS best")
    )
    output_exprs = [
        "coalesce(best.lemma, word) AS lemma",
        "coalesce(best.support, 0) AS support",
    ]
    return best_matches.selectExpr(*words.columns, *output_exprs)


def author_keywords(
    words: DataFrame, n_keywords: int = KEYWORDS_PER_AUTHOR
) -> DataFrame:
    """Return each author's top terms by TF-IDF ``score``, treating all of their words as one document.

    ``words`` has ``(author, word)`` rows, with a null word for authors who would otherwise have no row.
    """
    term = F.when(F.length("word") >= MIN_TERM_LENGTH, F.col("word")).alias("term")
    by_author_term = words.filter("author IS NOT NULL").groupBy("author", term)
    counts = materialize(by_author_term.agg(F.count("*").alias("occurrences")))
    n_authors = counts.select(F.count_distinct("author")).scalar()
    term_freqs = counts.filter("term IS NOT NULL")
    doc_freqs = materialize_if_large(
        term_freqs.groupBy("term").agg(F.count("*").alias("n_users"))
    )
    tf_idf = F.col("occurrences") * (F.ln((1 + n_authors) / (1 + F.col("n_users"))) + 1)
    scored = lookup_join(term_freqs, doc_freqs, "term").withColumn("score", tf_idf)
    top_terms = top_per_group(scored, ["author"], [F.desc("score"), "term"], n_keywords)
    return top_terms.select("author", "place", "term", "occurrences", "score")


def estimate_cardinality(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the exact ``total`` of non-null values and a HyperLogLog estimate of the ``distinct`` count per key."""
    # Hash the values first, because the sketch ignores empty strings.
    hashed = F.when(F.col(value_col).isNotNull(), F.xxhash64(value_col))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _HLL_REGISTER_BITS))
    return df.groupBy(key_col).agg(
        F.count(value_col).alias("total"),
        F.least(estimate, F.count(value_col)).alias("distinct"),
    )


def frequent_words(words: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return ``(word, occurrences, total_words)`` for every word with a relative frequency of at least ``min_share``.

    Frequencies come from a sketch with an error under a tenth of ``min_share``, so a few words just below the
    threshold may also be included.
    """
    share_threshold = 0.9 * min_share
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total.
    n_counters = int(35 / min_share)
    # Merge the per-task sketches in two stages, because a large input produces too many for one task.
    grouped = words.filter("word IS NOT NULL").groupBy(
        (F.spark_partition_id() % _SKETCH_GROUPS).alias("group")
    )
    partial_sketches = grouped.agg(
        F.expr(f"approx_top_k_accumulate(word, {n_counters}) AS sketch"),
        F.count("*").alias("n"),
    )
    # Group by a constant so that tasks with no sketches emit nothing; Spark cannot serialize an empty merge.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.sum("n").alias("total_words"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)}))"
    top_words = merged_sketch.selectExpr(
        f"{top_k_expr} AS (word, occurrences)", "total_words"
    )
    return top_words.filter(
        F.col("occurrences") >= F.col("total_words") * share_threshold
    )
