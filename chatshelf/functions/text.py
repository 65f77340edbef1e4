"""Column expressions that clean and tokenize text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bodies of regex character classes. The JVM's \s and \w cover ASCII only, which would miss
# no-break spaces and delete all Cyrillic text.
WHITE_SPACE = r"\p{IsWhite_Space}\x1C-\x1F"
WORD_CHARACTERS = r"\p{L}\p{N}_"
CHAT_ALPHABET = "а-яА-ЯёЁa-zA-Z0-9"

WORD = f"[^{WHITE_SPACE}]+"


def strip_tags(text: Column) -> Column:
    """Remove tags such as mentions and custom emoji, matching from ``<`` to the next ``>`` on the same line."""
    # The second alternative preserves the rest of the line after an unclosed "<" in one match, so "<<<<" takes linear time.
    stripped = F.regexp_replace(text, r"<[^>\n]*+>|(<[^>\n]*+)", "$1")
    return F.when(text.contains("<"), stripped).otherwise(text)


def strip_urls(text: Column) -> Column:
    """Remove each http(s) URL up to the next whitespace."""
    return F.when(
        text.contains("://"), F.regexp_replace(text, f"https?://{WORD}", "")
    ).otherwise(text)


def keep_alphabet(text: Column, alphabet: str = CHAT_ALPHABET) -> Column:
    """Keep only whitespace and characters in ``alphabet``, the body of a regex character class."""
    return F.regexp_replace(text, f"[^{alphabet}{WHITE_SPACE}]+", "")


def strip_punctuation(text: Column) -> Column:
    """Keep only Unicode letters, numbers, underscores and whitespace."""
    return keep_alphabet(text, WORD_CHARACTERS)


def trim_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    space = f"[{WHITE_SPACE}]"
    return F.regexp_replace(text, rf"\A{space}++|(?<!{space}){space}++\z", "")


def tokenize(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for blank text."""
    return F.array_size(tokenize(text))


def has_min_words(text: Column, min_words: int) -> Column:
    """Check whether the text has at least ``min_words`` words, stopping as soon as that many are found."""
    return text.rlike(rf"\A(?:[{WHITE_SPACE}]*+{WORD}+){{{min_words}}}")


def extract_normalized_words(text: Column) -> Column:
    """Tokenize text into lowercase words with punctuation removed."""
    # Fast path: most dictionary entries and single tokens are already one normalized word.
    is_normalized = text.rlike(r"\A[\p{Ll}0-9]++\z")
    return F.when(is_normalized, F.array(text)).otherwise(
        tokenize(F.lower(strip_punctuation(text)))
    )
