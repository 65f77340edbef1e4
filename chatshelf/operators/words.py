"""Word-level operations on a ``content`` column: lemmatization, stop word removal and word counts.

Texts are exploded to one row per word and joined with the lookup tables, so dictionaries can be of
any size. Steps that return one row per text group by all other input columns. No shuffle is needed if
the input is partitioned by a subset of those columns and the lookup tables are small enough to broadcast.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatshelf.functions.arrays import collect_in_order
from chatshelf.functions.text import (
    extract_normalized_words,
    tokenize,
    trim_white_space,
)
from chatshelf.operators.joins import lookup_join, prepare_lookup
from chatshelf.operators.sessions import TIME_RANGE_KEY
from chatshelf.runtime.literals import distinct_values_table
from chatshelf.runtime.partitioning import (
    ROW_ID,
    fits_broadcast,
    needs_shuffle,
    with_row_id,
)
from chatshelf.runtime.scratch import materialize

# Colloquial spellings of "what" that standard Russian stop lists lack.
CHAT_STOP_WORDS = ("чё", "че")


def build_stop_list(
    stop_words: DataFrame, language: str, extra_words: Iterable[str] = ()
) -> DataFrame:
    """Return the distinct ``word`` values from one language's stop words and ``extra_words``."""
    custom_stop_words = distinct_values_table(
        stop_words.sparkSession, extra_words, "word string"
    )
    return (
        stop_words.filter(F.col("lang") == language)
        .select("word")
        .union(custom_stop_words)
        .distinct()
    )


def lexicon_from_lines(lines: DataFrame) -> DataFrame:
    """Convert a single column of lines to distinct, non-empty ``word`` values, trimmed and lowercased."""
    entries = lines.select(F.lower(trim_white_space(lines[0])).alias("word"))
    return entries.filter(F.col("word") != "").distinct()


def most_likely_lemmas(word_forms: DataFrame) -> DataFrame:
    """Return one row per ``word`` with the ``lemma`` of its most likely parse and its number of ``parses``."""
    return word_forms.groupBy("word").agg(
        F.min_by("lemma", "parse_no").alias("lemma"), F.count("*").alias("parses")
    )


def build_lemma_dictionary(word_forms: DataFrame) -> DataFrame:
    """Map each ``word`` to its ``lemma_words``. Stripping punctuation can leave a lemma with zero or several words."""
    return most_likely_lemmas(word_forms).select(
        "word", extract_normalized_words(F.col("lemma")).alias("lemma_words")
    )


def explode_words(texts: DataFrame, words: Column | None = None) -> DataFrame:
    """Explode ``content`` to one row per ``word`` and ``position``. A text with no words gets a null at position 0."""
    words = tokenize(F.col("content")) if words is None else words
    return _with_word_rows(texts, words).drop("content")


class WordRows:
    """Texts exploded to one row per word, so results can be aggregated back per text without a second pass.

    ``words`` contains ``position``, ``word`` and the matching ``lookup_table`` columns. If ``look_ahead`` is set,
    ``ahead`` holds up to that many words starting at each position. The original ``columns`` (all by default) are
    stored only on each text's first row. Texts still partitioned as merged sessions are regrouped without a shuffle.
    """

    def __init__(
        self,
        texts: DataFrame,
        words: Column,
        lookup_table: DataFrame,
        look_ahead: int | None = None,
        columns: Sequence[str] | None = None,
        word_counts: DataFrame | None = None,
    ):
        if word_counts is None:
            # A large lookup table needs a pass to find hot keys; texts are much cheaper to materialize than word rows.
            texts = (
                materialize(texts)
                if not fits_broadcast(lookup_table) and needs_shuffle(texts)
                else texts
            )
            word_counts = texts.select(
                F.explode_outer(words).alias("word"), F.lit(1).alias("count")
            )
        self._keys = [
            ROW_ID,
            *(name for name in TIME_RANGE_KEY if name in texts.columns),
        ]
        self._columns = texts.columns if columns is None else columns
        payload = F.struct(
            [name for name in self._columns if name not in self._keys]
        ).alias("_row")
        rows = _with_word_rows(
            with_row_id(texts).select(*self._keys, payload, words.alias("_words")),
            F.col("_words"),
        )
        if look_ahead is not None:
            rows = rows.withColumn(
                "ahead", F.slice("_words", F.col("position") + 1, look_ahead)
            )
        rows = rows.withColumn("_row", F.expr("if(position = 0, _row, NULL)")).drop(
            "_words"
        )
        self.words = prepare_lookup(rows, lookup_table, "word", key_counts=word_counts)(
            lookup_table
        )

    def regroup(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Group ``rows`` back to one row per text with named aggregates. Each text's first row must be present."""
        # first() and max() would copy the whole text for every subsequent row.
        grouped = rows.groupBy(self._keys).agg(
            F.expr("get(collect_list(_row), 0) AS _row"), *aggregates
        )
        original_columns = (
            name if name in self._keys else f"_row.{name}" for name in self._columns
        )
        return grouped.select(
            *original_columns, *grouped.columns[len(self._keys) + 1 :]
        )


def flag_listed_words(
    words: DataFrame, word_list: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether ``word`` is in ``word_list``, which must be deduplicated."""
    flagged = lookup_join(
        words, word_list.select("word", F.lit(True).alias(flag_column)), "word"
    )
    return flagged.withColumn(flag_column, F.col(flag_column).isNotNull())


def explode_normalized_words(
    texts: DataFrame, stop_words: DataFrame, lemmas: DataFrame | None = None
) -> DataFrame:
    """Explode texts to lowercase words without punctuation, optionally lemmatized via :func:`build_lemma_dictionary`.

    Stop words are nulled rather than dropped, so every text keeps at least one row.
    """
    if lemmas is None:
        words = explode_words(texts, extract_normalized_words(F.col("content")))
    else:
        with_lemmas = lookup_join(
            explode_words(texts, tokenize(F.lower("content"))), lemmas, "word"
        )
        parts = F.posexplode_outer(
            F.coalesce("lemma_words", extract_normalized_words(F.col("word")))
        ).alias("_part_no", "_part")
        position = F.expr("shiftleft(bigint(position), 32) + coalesce(_part_no, 0)")
        words = with_lemmas.select("*", parts).withColumns(
            {"position": position, "word": F.col("_part")}
        )
    flagged = flag_listed_words(words, stop_words, "_is_stop")
    return flagged.select(
        *_non_content_columns(texts),
        "position",
        F.when(~F.col("_is_stop"), F.col("word")).alias("word"),
    )


def normalize_texts(
    texts: DataFrame, stop_words: DataFrame, lemmas: DataFrame | None = None
) -> DataFrame:
    """Replace ``content`` with the words from :func:`explode_normalized_words`, joined in order by single spaces."""
    texts_with_id = with_row_id(texts)
    return _reassemble_texts(
        explode_normalized_words(texts_with_id, stop_words, lemmas).filter(
            "word IS NOT NULL OR position = 0"
        ),
        texts_with_id,
    )


def lemmatize_texts(texts: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Lowercase ``content`` and replace each word with its most likely lemma. Out-of-vocabulary words are kept."""
    texts_with_id = with_row_id(texts)
    words = lookup_join(
        explode_words(texts_with_id, tokenize(F.lower("content"))),
        most_likely_lemmas(word_forms),
        "word",
    )
    return _reassemble_texts(
        words.withColumn("word", F.coalesce("lemma", "word")), texts_with_id
    )


def count_words(texts: DataFrame, words: Column) -> DataFrame:
    """Count total ``occurrences`` and document frequency (``texts``) for each ``word`` in the ``words`` arrays."""
    word_arrays = texts.select(words.alias("words")).select(
        "words", F.size("words").alias("n_words")
    )
    # Append each text's distinct words to its word array so that a single aggregation yields both counts.
    exploded = word_arrays.selectExpr(
        "n_words", "posexplode(concat(words, array_distinct(words))) AS (index, word)"
    )
    is_occurrence = F.col("index") < F.col("n_words")
    return exploded.groupBy("word").agg(
        F.count_if(is_occurrence).alias("occurrences"),
        F.count_if(~is_occurrence).alias("texts"),
    )


def _with_word_rows(texts: DataFrame, words: Column) -> DataFrame:
    rows = texts.select("*", F.posexplode_outer(words).alias("position", "word"))
    return rows.withColumn("position", F.expr("coalesce(position, 0)"))


def _non_content_columns(texts: DataFrame) -> list[str]:
    return [column for column in texts.columns if column != "content"]


def _reassemble_texts(words: DataFrame, texts_with_id: DataFrame) -> DataFrame:
    content = F.array_join(collect_in_order(F.col("word"), "position"), " ")
    return (
        words.groupBy(_non_content_columns(texts_with_id))
        .agg(content.alias("content"))
        .select(texts_with_id.columns)
        .drop(ROW_ID)
    )
