"""Usage statistics for the words in a lexicon, such as a profanity list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatshelf.functions.text import extract_normalized_words, tokenize
from chatshelf.operators.ranking import number_rows
from chatshelf.operators.sessions import SESSION_KEY
from chatshelf.operators.words import WordRows, flag_listed_words


def lexicon_word_features(lexicon: DataFrame) -> DataFrame:
    """Return each lexicon ``word`` with the ``is_hit`` feature set to true."""
    return lexicon.selectExpr("word", "true AS is_hit")


def flag_lexicon_hits(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add an ``is_hit`` column indicating whether each word is in the lexicon."""
    return flag_listed_words(words, lexicon, "is_hit")


def hit_aggregates() -> dict[str, Column]:
    """Return aggregates over flagged words, keyed by name: lexicon ``hits`` and total ``words``."""
    return {"hits": F.count_if("is_hit"), "words": F.count("word")}


def hit_count_columns() -> list[Column]:
    """Return :func:`hit_aggregates` as aliased columns."""
    return [agg_expr.alias(name) for name, agg_expr in hit_aggregates().items()]


def lemmas_affecting_counts(
    lemmas: DataFrame, stop_words: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return the lemma dictionary entries for which lemmatization changes :func:`hit_count_columns`.

    This subset gives the same counts as the full dictionary for any text. Most entries only replace one
    ordinary word with another and do not affect the counts.
    """
    lemma_form = F.struct(F.col("lemma_words").alias("reading"), F.lit(1).alias("sign"))
    surface_form = F.struct(
        extract_normalized_words(F.col("word")).alias("reading"),
        F.lit(-1).alias("sign"),
    )
    forms = lemmas.select(
        "word", "lemma_words", F.inline(F.array(lemma_form, surface_form))
    )
    words = forms.selectExpr(
        "word AS written", "lemma_words", "sign", "explode(reading) AS word"
    )
    flagged_words = flag_lexicon_hits(
        flag_listed_words(words, stop_words, "is_stop").filter("NOT is_stop"), lexicon
    )
    count_deltas = flagged_words.groupBy("written", "lemma_words").agg(
        F.expr("sum(sign) AS words"), F.expr("sum(if(is_hit, sign, 0)) AS hits")
    )
    return count_deltas.filter("words != 0 OR hits != 0").selectExpr(
        "written AS word", "lemma_words"
    )


def count_hits_by_author(flagged_words: DataFrame) -> DataFrame:
    """Aggregate flagged words into ``(author, hits, words, rate)``. The rate is total hits over total words."""
    return with_hit_rate(
        flagged_words.filter("author IS NOT NULL")
        .groupBy("author")
        .agg(*hit_count_columns())
    )


def count_hits_by_session(flagged_words: DataFrame) -> DataFrame:
    """Return ``(author, created_at, words, hits, matched)`` per session from the flagged words of its segments."""
    matched = F.expr("sort_array(collect_set(word) FILTER (WHERE is_hit)) AS matched")
    totals = flagged_words.groupBy(*SESSION_KEY, "created_at").agg(
        *hit_count_columns(), matched
    )
    return totals.select("author", "created_at", "words", "hits", "matched")


def with_hit_counts(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``hits`` and ``words`` counts to each normalized text."""
    word_rows = WordRows(
        texts, tokenize(F.col("content")), lexicon_word_features(lexicon)
    )
    return word_rows.regroup(word_rows.words, *hit_count_columns())


def with_hit_rate(counts: DataFrame) -> DataFrame:
    """Add ``rate``, the ratio of hits to words, or null if there are no words."""
    return counts.withColumn("rate", F.try_divide("hits", "words"))


def rank_authors(counts: DataFrame) -> DataFrame:
    """Add the ``hits_place`` and ``rate_place`` ranks to the output of :func:`count_hits_by_author`."""
    ranked_by_hits = number_rows(counts, [F.desc("hits"), "author"], "hits_place")
    return number_rows(
        ranked_by_hits, [F.desc_nulls_last("rate"), "author"], "rate_place"
    )
