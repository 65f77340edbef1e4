import random

from pyspark.sql import functions as F

from chatshelf.functions.splits import is_held_out
from chatshelf.operators.spelling import correct_words
from chatshelf.operators.vocabulary import (
    analyze_words,
    estimate_cardinality,
    frequent_words,
    guess_lemmas,
)
from chatshelf.operators.words import lemmatize_texts, most_likely_lemmas
from chatshelf.plans import words
from chatshelf.plans.definitions import sql_definition
from chatshelf.sources.tables import read_table
from tests.helpers import assert_same_rows, make_df, collect_rows, run_sql


def test_analyzer_output_works_as_lemma_dictionary(spark):
    def load_analyzer():
        return lambda batch: [
            [word[:-1], word[:-1], word] if word.endswith("s") else [] for word in batch
        ]

    texts_df = make_df(spark, [("Cats chase cats",), ("",)], "content string")
    word_forms_df = analyze_words(texts_df, load_analyzer)
    assert_same_rows(
        word_forms_df, [("cats", 1, "cat"), ("cats", 2, "cats"), ("chase", 1, "chase")]
    )
    assert_same_rows(
        lemmatize_texts(texts_df, word_forms_df), [("cat chase cat",), ("",)]
    )


def test_default_analyzer_lemmatizes_regular_forms(spark):
    lemmas_df = analyze_words(
        make_df(spark, [("читали красного столом мы cat",)], "content string")
    ).filter("parse_no = 1")
    assert_same_rows(
        lemmas_df.select("lemma"), zip(["читать", "красный", "стол", "мы", "cat"])
    )


def generate_single_edits(word, alphabet):
    for left, right in ((word[:i], word[i:]) for i in range(len(word) + 1)):
        yield from (left + right[1:], left + right[1::-1] + right[2:])
        yield from (
            left + letter + suffix
            for letter in alphabet
            for suffix in (right, right[1:])
        )


def test_corrections_match_brute_force_within_edit_distance_two(spark):
    rng, alphabet = random.Random(3), "абвеё"
    vocabulary = sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(500)}
    )
    known_words = set(rng.sample(vocabulary, 50))
    counts = {word: rng.randint(1, 3) for word in rng.sample(vocabulary, 300)}
    expected = [
        ("x", 1, "x", None, None),
        ("я" * 100_000, 1, "я" * 100_000, None, None),
    ]
    for word in counts.keys() - known_words:
        single_edits = set(generate_single_edits(word, alphabet))
        double_edits = {
            candidate
            for edit in single_edits
            for candidate in generate_single_edits(edit, alphabet)
        }
        candidates = sorted(
            (1 + (candidate not in single_edits), -counts.get(candidate, 0), candidate)
            for candidate in (single_edits | double_edits) & known_words
        )
        best_match = (
            (candidates[0][2], candidates[0][0], candidates[0][2].upper())
            if candidates
            else (word, None, None)
        )
        expected.append((word, counts[word], *best_match))
    word_counts_df = make_df(
        spark,
        [*counts.items(), *(row[:2] for row in expected[:2])],
        "word string, occurrences bigint",
    )
    word_forms_df = make_df(
        spark,
        [
            row
            for word in known_words
            for row in ((word, 2, word.upper()), (word, 3, "-"))
        ],
        "word_forms",
    )
    assert_same_rows(correct_words(word_counts_df, word_forms_df), expected)


def test_default_analyzer_covers_every_word_once(spark, awkward_dir):
    cleaned_texts = run_sql(awkward_dir, sql_definition("clean_messages"))[
        "content"
    ].to_pylist()
    first_parses_df = (
        words.analyze_vocabulary(spark, awkward_dir)
        .filter("parse_no = 1")
        .select("word")
    )
    assert_same_rows(
        first_parses_df,
        zip({word for text in cleaned_texts for word in text.lower().split()}),
    )


def test_predicted_lemmas_outperform_identity_baseline_on_held_out_words(
    spark, tiny_dir
):
    word_forms_df = read_table(spark, tiny_dir, "word_forms")
    held_out_df = most_likely_lemmas(
        word_forms_df.filter(is_held_out("word"))
    ).selectExpr("word", "lemma AS truth")
    predictions_df = guess_lemmas(
        held_out_df, word_forms_df.filter(~is_held_out("word"))
    )
    accuracy, baseline_accuracy = predictions_df.selectExpr(
        "avg(int(lemma = truth))", "avg(int(word = truth))"
    ).first()
    assert accuracy > max(0.7, baseline_accuracy + 0.3)


def test_cardinality_estimates_are_close_to_exact_counts(spark, small_dir):
    exact = {
        row[0]: row[1:]
        for row in collect_rows(
            run_sql(small_dir, sql_definition("exact_author_variety"))
        )
    }
    estimated = {
        row[0]: row[1:]
        for row in collect_rows(words.estimate_author_cardinality(spark, small_dir))
    }
    assert estimated.keys() == exact.keys()
    for author, counts in exact.items():
        assert estimated[author][:2] == counts[:2]
        assert all(
            abs(a - b) <= max(1, 0.05 * b)
            for a, b in zip(estimated[author][2:], counts[2:], strict=True)
        )


def test_cardinality_counts_empty_strings_but_not_nulls(spark):
    df = make_df(
        spark,
        [("a", ""), ("a", ""), ("a", None), ("b", None)],
        "author string, image string",
    )
    assert_same_rows(
        estimate_cardinality(df, "author", "image"), [("a", 2, 1), ("b", 0, 0)]
    )


def test_frequent_word_estimates_are_close_to_exact_counts(spark, small_dir):
    exact = {
        word: (n, total)
        for word, n, total in collect_rows(
            run_sql(small_dir, sql_definition("word_frequencies"))
        )
    }
    estimated = collect_rows(words.frequent_words(spark, small_dir))
    assert {word for word, (n, total) in exact.items() if n >= 0.002 * total} <= {
        row[0] for row in estimated
    }
    for word, estimate, total in estimated:
        assert exact[word][1] == total
        assert exact[word][0] >= 0.001 * total
        assert abs(estimate - exact[word][0]) <= 0.0002 * total


def test_frequent_words_returns_no_rows_for_empty_input(spark, empty_dir):
    assert collect_rows(words.frequent_words(spark, empty_dir)) == []


def test_finds_frequent_word_in_high_cardinality_input(spark, as_if_large):
    word_col = F.expr(
        "CASE WHEN id % 500 = 0 THEN 'common' WHEN id % 1001 = 1 THEN 'rare' ELSE string(id) END AS word"
    )
    [(word, estimate, total)] = collect_rows(
        frequent_words(spark.range(1_000_000).select(word_col))
    )
    assert (word, total) == ("common", 1_000_000)
    assert abs(estimate - 2000) <= 200
