import re

from hypothesis import given, settings
from hypothesis import strategies as st

from chatshelf.functions import text
from chatshelf.operators.words import normalize_texts
from tests.helpers import assert_same_rows, evaluate_column_function, make_df

TEXT_FRAGMENTS = [
    *"aZя Ёé7_-!<>\n\r\t\x1c\x85\u00a0\u200b\u2028🦊",
    "http://",
    "https://",
    "HTTP://",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=60,
    max_size=60,
)


@given(TEXTS)
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
def test_functions_match_unicode_aware_python_reference(spark, texts):
    reference_impls = {
        text.strip_tags: lambda value: re.sub(r"<[^>\n]*>", "", value),
        text.strip_urls: lambda value: re.sub(r"https?://\S+", "", value),
        text.strip_punctuation: lambda value: "".join(
            c for c in value if c.isalnum() or c.isspace() or c == "_"
        ),
        text.trim_white_space: str.strip,
        text.tokenize: str.split,
        lambda column: text.has_min_words(column, 2): lambda value: len(value.split())
        >= 2,
    }
    for column_fn, reference_fn in reference_impls.items():
        assert evaluate_column_function(spark, column_fn, texts) == [
            reference_fn(value) for value in texts
        ]


def test_whitespace_matches_python_isspace(spark):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    assert evaluate_column_function(spark, text.word_count, characters) == [
        0 if c.isspace() else 1 for c in characters
    ]


def test_alphabet_filter_removes_characters_without_inserting_spaces(spark):
    assert evaluate_column_function(
        spark, text.keep_alphabet, ["Ёж, café_1!", "a-b", "!!!", None]
    ) == ["Ёж caf1", "ab", "", None]
    assert evaluate_column_function(
        spark, lambda column: text.keep_alphabet(column, "a-zé"), ["Ёж café"]
    ) == [" café"]


def test_has_min_words_counts_long_word_once(spark):
    assert evaluate_column_function(
        spark, lambda column: text.has_min_words(column, 4), ["abcdefgh", " a b c d"]
    ) == [False, True]


def test_stop_word_removal_preserves_order_and_duplicates(spark):
    texts_df = make_df(spark, [("Кот, И пёс и кот!",), ("и",)], "content string")
    assert_same_rows(
        normalize_texts(texts_df, make_df(spark, [("и",)], "word string")),
        [("кот пёс кот",), ("",)],
    )


def test_regexes_avoid_quadratic_backtracking_on_repeated_characters(spark):
    brackets = "<" * 1_000_000
    spaces = "a" + " " * 1_000_000 + "b"
    assert evaluate_column_function(spark, text.strip_tags, [brackets]) == [brackets]
    assert evaluate_column_function(spark, text.trim_white_space, [spaces]) == [spaces]
