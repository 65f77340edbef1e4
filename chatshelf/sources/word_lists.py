"""Load lexicons from text files and default stop words from Spark ML."""

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from chatshelf.operators.words import lexicon_from_lines
from chatshelf.runtime.literals import literal_table
from chatshelf.sources.tables import SCHEMAS


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct ``word`` entries from UTF-8 text files with one entry per line."""
    return lexicon_from_lines(spark.read.text(path))


def standard_stop_words(spark: SparkSession, languages: Iterable[str]) -> DataFrame:
    """Return Spark ML's default stop words for the given languages, using the ``stop_words`` schema."""
    rows = [
        (word, language)
        for language in languages
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    return literal_table(spark, rows, SCHEMAS["stop_words"])
