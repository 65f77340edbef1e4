"""Dictionary-based spelling correction by edit distance.

An edit is an insertion, deletion, substitution or adjacent transposition. Two words within two edits become equal
after deleting at most two characters from each, so candidates come from an equi-join on these deletion variants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatshelf.operators.ranking import top_per_group
from chatshelf.operators.words import most_likely_lemmas
from chatshelf.runtime.partitioning import get_shuffle_partitions

MAX_EDITS = 2
CYRILLIC_LETTER = r"[\p{IsCyrillic}&&\p{L}]"


def correct_words(
    word_counts: DataFrame,
    word_forms: DataFrame,
    correctable_pattern: str = CYRILLIC_LETTER,
) -> DataFrame:
    """Return out-of-vocabulary ``(word, occurrences)`` rows with a ``correction``, its ``distance`` and its ``lemma``.

    Ties on distance are broken by highest frequency, then code point order. A word is left unchanged if it does
    not match ``correctable_pattern`` or has no dictionary word within two edits.
    """
    dictionary = most_likely_lemmas(word_forms).join(word_counts, "word", "left")
    dictionary = dictionary.selectExpr(
        "word AS correction", "coalesce(occurrences, 0) AS usage", "lemma"
    )
    unknown_words = word_counts.join(word_forms, "word", "left_anti")

    max_word_length = word_forms.select(F.max(F.length("word"))).scalar()
    correctable_words = unknown_words.filter(
        F.col("word").rlike(correctable_pattern)
        & (F.length("word") <= max_word_length + MAX_EDITS)
    )
    pairs = _with_deletion_variants(correctable_words, "word").join(
        _with_deletion_variants(dictionary, "correction"), "variant"
    )
    # Use a generator so that filter pushdown cannot compute the distance twice or before deduplication.
    distance = F.explode_outer(
        F.array(edit_distance(F.col("word"), F.col("correction")))
    )
    pair_distances = pairs.drop("variant").distinct().withColumn("distance", distance)
    candidates = pair_distances.dropna().join(dictionary, "correction")
    best_matches = top_per_group(
        candidates, ["word"], ["distance", F.desc("usage"), "correction"], 1
    )
    return unknown_words.join(best_matches, "word", "left").selectExpr(
        "word",
        "occurrences",
        "coalesce(correction, word) AS correction",
        "distance",
        "lemma",
    )


def edit_distance(source: Column, target: Column) -> Column:
    """Return the Damerau-Levenshtein distance between two different words, or null if it exceeds two."""

    def is_one_edit_apart(left: Column, right: Column) -> Column:
        distance = F.levenshtein(left, right)
        return (distance == 1) | (
            (distance == 2) & F.array_contains(_transpositions(left), right)
        )

    def is_one_edit_after_transpose(left: Column, right: Column) -> Column:
        return F.exists(
            _transpositions(left),
            lambda transposed: is_one_edit_apart(transposed, right),
        )

    # A two-edit sequence is either two Levenshtein edits, or starts or ends with a transposition.
    is_two_edits_apart = (
        (F.levenshtein(source, target) == 2)
        | is_one_edit_after_transpose(source, target)
        | is_one_edit_after_transpose(target, source)
    )
    return F.when(is_one_edit_apart(source, target), 1).when(is_two_edits_apart, 2)


def _transpositions(word: Column) -> Column:
    def transpose_at(pos: Column) -> Column:
        return F.concat(
            F.left(word, pos - 1),
            F.reverse(F.substring(word, pos, 2)),
            F.substr(word, pos + 2),
        )

    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(word) - 1, F.lit(1))), transpose_at
    )


def _with_deletion_variants(words: DataFrame, word_col: str) -> DataFrame:
    """Return one row per ``variant``, the hash of the word with zero, one or two characters deleted."""
    partitioned = words.select(word_col).repartition(
        get_shuffle_partitions(words), F.reverse(word_col)
    )
    # Deleting at a position past the end of the word is a no-op.
    first_positions = partitioned.selectExpr(
        word_col, f"explode(sequence(1, length({word_col}) + 1)) AS i"
    )
    position_pairs = first_positions.selectExpr(
        "*", f"explode(sequence(i + 1, greatest(i, length({word_col})) + 1)) AS j"
    )
    variant_expr = f"concat(left({word_col}, i - 1), substr({word_col}, i + 1, j - i - 1), substr({word_col}, j + 1))"
    return position_pairs.selectExpr(word_col, f"xxhash64({variant_expr}) AS variant")
