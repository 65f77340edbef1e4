"""A combined lookup table of lemmas, stop words and word features, so that each word is looked up only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatshelf.functions.arrays import collect_in_order
from chatshelf.functions.text import extract_normalized_words, tokenize
from chatshelf.operators.joins import prepare_lookup
from chatshelf.operators.words import WordRows, explode_words, most_likely_lemmas
from chatshelf.runtime.partitioning import fits_broadcast, get_shuffle_partitions
from chatshelf.runtime.scratch import materialize


def count_raw_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each lowercased ``word`` in ``content``. Texts with no words count under null."""
    return (
        texts.select(F.explode_outer(tokenize(F.lower("content"))).alias("word"))
        .groupBy("word")
        .count()
    )


def merge_word_features(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two word feature tables so that :class:`WordLookup` needs only one join for both."""
    rows = left.unionByName(right, allowMissingColumns=True)
    return rows.groupBy("word").agg(
        *(F.max(name).alias(name) for name in rows.columns if name != "word")
    )


class WordLookup:
    """Lookup table from each distinct word in ``texts`` to its lemmas and their features, excluding stop words.

    Each feature table has one row per ``word`` and its own columns, such as a flag or weights. Unchanged words
    with no features are omitted, so the size of the lookup table is bounded by the reference tables.
    ``texts`` should be materialized: it is scanned for distinct words, and again for hot keys on each join with a
    large lookup table, unless ``word_counts`` provides the output of :func:`count_raw_words`.
    """

    def __init__(
        self,
        texts: DataFrame,
        stop_words: DataFrame,
        word_forms: DataFrame,
        feature_tables: Sequence[DataFrame] = (),
        word_counts: DataFrame | None = None,
    ):
        self._traits = [
            name for table in feature_tables for name in table.columns if name != "word"
        ]
        self._counts = count_raw_words(texts) if word_counts is None else word_counts

        vocabulary = (
            self._counts.select("word")
            .dropna()
            .repartition(get_shuffle_partitions(texts), "word")
        )
        lemmatized = most_likely_lemmas(vocabulary.join(word_forms, "word", "left"))
        replacements = F.posexplode_outer(
            extract_normalized_words(F.coalesce("lemma", "word"))
        ).alias("part", "word")
        tokens = lemmatized.select(F.col("word").alias("written"), replacements)
        for table in (
            stop_words.select("word", F.lit(True).alias("is_stop")),
            *feature_tables,
        ):
            tokens = tokens.join(table, "word", "left")

        lemma = F.when(
            F.expr("word IS NOT NULL AND is_stop IS NULL"),
            F.struct("word", *self._traits),
        )
        conditions = [
            "NOT word <=> written",
            *(f"{name} IS NOT NULL" for name in ["is_stop", *self._traits]),
        ]
        entries = tokens.groupBy("written").agg(
            collect_in_order(lemma, "part").alias("lemmas"),
            F.expr(f"bool_or({' OR '.join(conditions)}) AS matters"),
        )
        self._entries = materialize(
            entries.filter("matters").selectExpr("written AS word", "lemmas AS _lemmas")
        )

    def words(self, texts: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Explode ``content`` into one row per lemma, with its ``position``, ``word`` and features.

        Removed words become null, so every text keeps a row at position 0.

        Joining with a large lookup table shuffles the words. They are then repartitioned by ``partition_by``
        with all their features, so that steps which read different features can reuse that shuffle.
        """
        raw_words = explode_words(texts, tokenize(F.lower("content")))
        joined = prepare_lookup(
            raw_words, self._entries, "word", key_counts=self._counts
        )(self._entries)
        if partition_by and not fits_broadcast(self._entries):
            joined = joined.repartition(*partition_by)
        return joined.selectExpr(
            "*", "posexplode_outer(_lemmas) AS (_part, _lemma)"
        ).selectExpr(
            *(name for name in texts.columns if name != "content"),
            "shiftleft(bigint(position), 32) + coalesce(_part, 0) AS position",
            "if(_lemmas IS NULL, word, _lemma.word) AS word",
            *(f"_lemma.{name}" for name in self._traits),
        )

    def with_normalized(
        self, texts: DataFrame, output_col: str = "content"
    ) -> DataFrame:
        """Set ``output_col`` to the lemmas of ``content``, in order and joined by single spaces."""
        other_cols = [column for column in texts.columns if column != output_col]
        rows = WordRows(
            texts,
            tokenize(F.lower("content")),
            self._entries,
            columns=other_cols,
            word_counts=self._counts,
        )
        lemmas = F.expr(
            "if(size(_lemmas) = 0, NULL, coalesce(array_join(_lemmas.word, ' '), word))"
        )
        return rows.regroup(
            rows.words,
            F.array_join(collect_in_order(lemmas, "position"), " ").alias(output_col),
        )
